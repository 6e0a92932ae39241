"""Read a folder of raw exports as numbered lines, so errors can be traced to a file and line.

To allow parallel writes, a large export ``day.csv`` may be split into part files named after their
first line number, such as ``day.from-line-1.csv`` and ``day.from-line-500001.csv``.
"""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, monotonically_increasing_id

from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.storage import StoragePath, materialize, materialize_as_parquet
from riskloom.sources.tables import FILE_STREAM_OPTIONS

_CSV_LISTING_OPTIONS = {
    "recursiveFileLookup": "true",
    "pathGlobFilter": "*.[cC][sS][vV]{,.gz,.bz2}",
}

_PART_SUFFIX_PATTERN = r"\.from-line-(\d+)(?=\.[^/]*$)"

# Covers a million input splits (about 100 TB of text) before the join needs to shuffle the lines.
_BROADCAST_BYTES = 128 << 20


def read_export_text(spark: SparkSession, folder: str) -> DataFrame:
    """Read each ``raw_line`` with its folder-relative ``file_name``, for ``add_line_numbers``."""
    return _with_file_metadata(
        spark.read.options(**_CSV_LISTING_OPTIONS).text(folder), folder
    )


def list_export_files(spark: SparkSession, folder: str) -> DataFrame:
    """List the ``file_name`` of every non-empty export in the folder without opening any files."""
    files = spark.read.options(**_CSV_LISTING_OPTIONS).format("binaryFile").load(folder)
    return files.selectExpr(_file_name_sql(spark, folder))


def stream_export_text(spark: SparkSession, folder: str) -> DataFrame:
    """Stream lines as files land in the folder. Apply ``add_line_numbers`` to each micro-batch."""
    reader = spark.readStream.options(**_CSV_LISTING_OPTIONS, **FILE_STREAM_OPTIONS)
    return _with_file_metadata(reader.text(folder), folder)


def add_line_numbers(lines: DataFrame, manifest: DataFrame | None = None) -> DataFrame:
    """Add a 1-based ``line_no`` column without shuffling each file into a single task.

    Large files are read in input splits. Lines get consecutive ids within a split, and a per-split
    offset table converts those ids to line numbers. The scan is materialized first, because a
    rescan could use different splits if executors are added or removed. Parse the lines before
    calling this, without dropping any rows, so that the parsed columns are materialized too.

    If a ``manifest`` of ``file_id`` and ``file_name`` is given, only the listed files are kept, and
    ``file_id`` replaces ``file_name`` in the output.
    """
    part_keys = ["file_name", "part_start"]
    split_keys = [*part_keys, "split_start"]
    scanned_df = materialize_as_parquet(
        lines.withColumn("scan_id", monotonically_increasing_id())
    )
    cumulative_lines = F.sum("n_lines").over(
        Window.partitionBy(part_keys).orderBy("split_start")
    )
    offsets = (
        scanned_df.groupBy(split_keys)
        .agg(count("*").alias("n_lines"), F.max("scan_id").alias("last_id"))
        .select(
            *split_keys,
            (cumulative_lines + expr("part_start - 1 - last_id")).alias("shift"),
        )
    )
    if manifest is not None:
        file_ids = manifest.groupBy("file_name").agg(F.min("file_id").alias("file_id"))
        offsets = offsets.join(file_ids, "file_name")
    offsets = broadcast_if_small(materialize(offsets), _BROADCAST_BYTES)
    return scanned_df.join(offsets, split_keys).selectExpr(
        "file_name" if manifest is None else "file_id",
        "scan_id + shift AS line_no",
        *lines.drop(*split_keys).columns,
    )


def _with_file_metadata(lines: DataFrame, folder: str) -> DataFrame:
    first_line_sql = f"try_cast(regexp_extract(_metadata.file_path, r'{_PART_SUFFIX_PATTERN}', 1) AS BIGINT)"
    return lines.selectExpr(
        _file_name_sql(lines.sparkSession, folder),
        f"coalesce({first_line_sql}, 1) AS part_start",
        "_metadata.file_block_start AS split_start",
        "value AS raw_line",
    )


def _file_name_sql(spark: SparkSession, folder: str) -> str:
    prefix = StoragePath(spark, folder).uri().rstrip("/") + "/"
    # Plus signs are literal in paths, so escape them to stop url_decode turning them into spaces.
    relative_path_sql = (
        f"replace(substr(_metadata.file_path, {len(prefix) + 1}), '+', '%2B')"
    )
    return f"url_decode(regexp_replace({relative_path_sql}, r'{_PART_SUFFIX_PATTERN}', '')) AS file_name"
