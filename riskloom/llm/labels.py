"""Helpers for labelled data: fold assignment, label cleaning and stratified sampling."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import (
    avg,
    col,
    crc32,
    create_map,
    lit,
    pmod,
    row_number,
    xxhash64,
)

MAX_CLASSES = 1000

_HASH_RANGE = 1 << 40


def in_fold(n_folds: int, fold: int) -> Column:
    """Check whether ``doc_id``, as a string, hashes to ``fold`` by CRC-32. False for a null id."""
    return (crc32(col("doc_id").cast("string")) % n_folds).eqNullSafe(fold)


def binary_labels(labels: DataFrame, label_column: str) -> DataFrame:
    """Return ``doc_id`` and ``label`` for each document labelled 0 or 1 in ``label_column``.

    Rows are deduplicated. Null ids, other values and documents with conflicting labels are dropped.
    """
    numeric_labels = labels.select(
        "doc_id", col(label_column).cast("double").alias("label")
    )
    return (
        numeric_labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
        .groupBy("doc_id")
        .agg(avg("label").alias("label"))
        .where("label IN (0, 1)")
        .withColumn("label", col("label").cast("int"))
    )


def class_sizes(examples: DataFrame) -> dict:
    """Return the row count for each ``label``, sorted by label."""
    sizes = examples.groupBy("label").count().orderBy("label").take(MAX_CLASSES + 1)
    if len(sizes) > MAX_CLASSES:
        raise ValueError(f"There are more than {MAX_CLASSES} distinct labels")
    return dict(sizes)


def sample_per_class(examples: DataFrame, sizes: dict, max_rows: int) -> DataFrame:
    """Sample up to ``max_rows`` distinct rows per ``label``, independently of input order.

    Adds a 1-based ``rank`` that can be filtered to get a smaller sample. ``sizes`` holds each
    class's distinct row count. It is used to first downsample each class by row hash to slightly
    more than ``max_rows``, which keeps the shuffle and its tasks small.
    """
    hash_cutoffs = [
        lit(value)
        for label, size in sizes.items()
        for value in (
            label,
            int(_HASH_RANGE * min(1, (max_rows + 4 * max_rows**0.5) / size)),
        )
    ]
    row_hash = pmod(xxhash64(*examples.columns), _HASH_RANGE)
    downsampled = (
        examples.where(row_hash < create_map(*hash_cutoffs)[col("label")])
        if sizes
        else examples
    )
    rank = row_number().over(Window.partitionBy("label").orderBy(row_hash))
    return (
        downsampled.distinct().withColumn("rank", rank).where(f"rank <= {max_rows:d}")
    )
