"""Skew-aware left joins from a large DataFrame to lookup tables of unknown size."""

from collections.abc import Sequence
from functools import partial
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import broadcast, desc, explode, expr, xxhash64

from riskloom.functions.columns import quote, text_columns
from riskloom.session import run_concurrently

BROADCAST_THRESHOLD_BYTES = 32 << 20

_HOT_KEYS = 1000
_HOT_KEY_SAMPLE_FRACTION = 0.01


class Lookup(NamedTuple):
    """A lookup ``table`` and the left-side join ``key`` to match against its first column.

    That column must be unique, and the join is null-safe. The table is scanned for its size before
    the join, so it should be stored or materialized.
    """

    key: Column
    table: DataFrame


def join_lookups(
    df: DataFrame,
    lookups: Sequence[Lookup],
    broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES,
) -> DataFrame:
    """Left join each lookup table to ``df``, adding its non-key columns.

    Tables of at most ``broadcast_bytes`` are broadcast. Larger ones use a shuffle join with salted
    hot keys: their rows are spread across partitions and their lookup rows replicated per salt.
    """
    spark = df.sparkSession
    sizes = run_concurrently(
        spark, *[partial(_size_in_bytes, lookup.table) for lookup in lookups]
    )
    joined_df = df
    for (key, table), size in zip(lookups, sizes):
        left = joined_df.withColumn("_row_key", key)
        right = table.withColumnRenamed(table.columns[0], "_entry_key")
        condition = "_row_key <=> _entry_key"
        if size <= broadcast_bytes:
            right = broadcast(right)
        elif not df.isStreaming and (hot_hashes := _hot_key_hashes(df, key)):
            left, right = _salt_hot_keys(left, right, hot_hashes)
            condition += " AND _row_salt = _entry_salt"
        joined_df = left.join(right, expr(condition), "left").drop(
            "_row_key", "_row_salt", "_entry_key", "_entry_salt"
        )
    return joined_df


def broadcast_if_small(
    table: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> DataFrame:
    """Add a broadcast hint to a stored or materialized table if it fits the size threshold."""
    return broadcast(table) if fits_broadcast(table, broadcast_bytes) else table


def fits_broadcast(
    table: DataFrame, broadcast_bytes: int = BROADCAST_THRESHOLD_BYTES
) -> bool:
    """Return whether a stored or materialized table is small enough to broadcast."""
    return _size_in_bytes(table) <= broadcast_bytes


def _size_in_bytes(table: DataFrame) -> int:
    fixed_size = str(16 * (len(table.columns) + 1))
    string_sizes = [
        f"coalesce(octet_length({quote(name)}), 0)" for name in text_columns(table)
    ]
    return table.selectExpr(
        f"coalesce(sum({' + '.join([fixed_size, *string_sizes])}), 0)"
    ).first()[0]


def _hot_key_hashes(df: DataFrame, key: Column) -> list[int]:
    """Return hot key hashes from a sample. Sampling affects partitioning, never join results."""
    counts = df.sample(_HOT_KEY_SAMPLE_FRACTION, seed=0).groupBy(xxhash64(key)).count()
    return [row[0] for row in counts.orderBy(desc("count")).take(_HOT_KEYS)]


def _salt_hot_keys(
    left: DataFrame, right: DataFrame, hot_hashes: list[int]
) -> tuple[DataFrame, DataFrame]:
    """Salt hot keys by input partition ID, which unlike a random salt is stable across retries."""
    n_salts = int(left.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    in_clause = f"IN ({', '.join(f'{key_hash}L' for key_hash in hot_hashes)})"
    left_salt = (
        f"if(xxhash64(_row_key) {in_clause}, spark_partition_id() % {n_salts}, 0)"
    )
    right_salts = f"sequence(0, if(xxhash64(_entry_key) {in_clause}, {n_salts - 1}, 0))"
    return (
        left.withColumn("_row_salt", expr(left_salt)),
        right.withColumn("_entry_salt", explode(expr(right_salts))),
    )
