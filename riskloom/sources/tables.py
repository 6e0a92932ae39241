"""Read tables from a data folder, each stored as a file or folder named ``<table>.parquet``."""

from collections.abc import Iterable, Sequence
from functools import partial, reduce

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from riskloom.functions.columns import nan_to_null, standardize_names
from riskloom.operators.time_features import with_typed_time
from riskloom.schema import PAYMENT_FIELDS, TIME_COLUMNS
from riskloom.sources.csv_files import read_csv_as_strings, cast_columns
from riskloom.sources.storage import StoragePath

# Session config keys for CSV tables: the timestamp format, if it isn't year-first, and
# whether quoted fields may contain line breaks.
CSV_DATE_FORMAT = "spark.riskloom.csv.dateFormat"
CSV_MULTI_LINE = "spark.riskloom.csv.multiLine"

# Timestamps remain strings until explicitly parsed.
_CSV_TYPES = PAYMENT_FIELDS | dict.fromkeys(
    [*TIME_COLUMNS, "transaction_date"], "string"
)

FILE_STREAM_OPTIONS = {
    # Process a backlog in micro-batches of about this size rather than in one huge batch.
    "maxBytesPerTrigger": 64 << 30,
    # By default, Spark silently skips files timestamped over a week before the newest file.
    "maxFileAge": "36500d",
}


def has_table(spark: SparkSession, data_dir: str, name: str) -> bool:
    """Return whether the table exists in a format that ``read_table`` supports."""
    paths = [
        StoragePath(spark, f"{data_dir}/{name}.{extension}")
        for extension in ("parquet", "csv")
    ]
    return any(path.exists() for path in paths)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, converting NaN to null so operators handle only one kind of missing value.

    If only ``<table>.csv`` exists, it is read with standardized column names. Known columns use
    their declared types, so ids such as 007 and 7 remain distinct. Other types are inferred.
    """
    parquet_path = f"{data_dir}/{name}.parquet"
    csv_path = f"{data_dir}/{name}.csv"
    if (
        not StoragePath(spark, parquet_path).exists()
        and StoragePath(spark, csv_path).exists()
    ):
        multi_line = spark.conf.get(CSV_MULTI_LINE, "false").lower() == "true"
        typed_df = cast_columns(
            standardize_names(read_csv_as_strings(spark, csv_path, multi_line)),
            _CSV_TYPES,
        )
        parse_timestamp = partial(
            with_typed_time, date_format=spark.conf.get(CSV_DATE_FORMAT, None)
        )
        return reduce(parse_timestamp, TIME_COLUMNS, typed_df)
    return nan_to_null(spark.read.parquet(parquet_path))


def stream_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Stream the table's existing and newly arriving files, converting NaN to null."""
    path = f"{data_dir}/{name}.parquet"
    schema = spark.read.parquet(path).schema
    if StoragePath(spark, path).is_file():
        # The file stream source accepts a folder or a glob pattern, but not a plain file path.
        path = f"{data_dir}/{{{name}}}.parquet"
    return nan_to_null(
        spark.readStream.schema(schema).options(**FILE_STREAM_OPTIONS).parquet(path)
    )


def create_local_table(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Create a local relation from a few rows of fitted state, without using a Python worker."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
