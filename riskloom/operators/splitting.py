"""Train/test splitting by key or by arrival time."""

from collections.abc import Collection, Sequence
from datetime import datetime
from itertools import pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit, pmod, when, xxhash64

from riskloom.functions.columns import column
from riskloom.functions.temporal import timestamp_literal
from riskloom.schema import ARRIVAL_TIME, CUSTOMER

SPLIT = "data_split"
IS_TRAIN = f"{SPLIT} = 'train'"
IS_TEST = f"{SPLIT} = 'test'"

# By default, jobs that fit on a training period use the rows that arrived before this date.
TRAINING_CUTOFF = "2024-07-01"

_HASH_BUCKETS = 1 << 32
_MIN_TIMESTAMP = datetime.min


def split_by_key(
    df: DataFrame, key: str = CUSTOMER, test_fraction: float = 0.2, seed: int = 42
) -> DataFrame:
    """Add ``data_split`` based only on a hash of the key and seed.

    Unlike ``randomSplit``, assignments are stable when the data grows or is repartitioned.
    """
    bucket = _hash_bucket("split", key, seed, _HASH_BUCKETS)
    return df.withColumn(SPLIT, _side(bucket < int(test_fraction * _HASH_BUCKETS)))


def split_by_arrival(
    df: DataFrame, test_start: str, arrival_col: str = ARRIVAL_TIME
) -> DataFrame:
    """Add ``data_split``, assigning rows that arrived at or after ``test_start`` to 'test'."""
    return df.withColumn(
        SPLIT, _side(column(arrival_col) >= timestamp_literal(test_start))
    )


def assign_fold(key: str, n_folds: int, seed: int = 42) -> Column:
    """Return a key's zero-based cross-validation fold, stable and independent of its split."""
    return _hash_bucket("fold", key, seed, n_folds).cast("int")


def arrived_before(df: DataFrame, cutoff: str) -> DataFrame:
    """Return the rows that arrived before ``cutoff``."""
    return df.where(col(ARRIVAL_TIME) < timestamp_literal(cutoff))


def training_rows(df: DataFrame, cutoff: str | None) -> DataFrame:
    """Return the rows that arrived before ``cutoff``.

    Returns all rows if ``cutoff`` is empty or the table has no arrival time column.
    """
    return arrived_before(df, cutoff) if cutoff and ARRIVAL_TIME in df.columns else df


def loads_by_arrival(
    df: DataFrame, cutoffs: Sequence[str], started_loads: Collection[str] = ()
) -> dict[str, DataFrame]:
    """Split a log into ordered incremental loads, keyed by the arrival time range each covers.

    The ``started_loads`` of earlier runs come first and keep their boundaries, so replays can be
    detected. Newer rows are split at the cutoffs, and the final load ends just after the latest
    arrival. Rows must be appended to the log in arrival order.
    """
    end_times = sorted(
        {datetime.fromisoformat(name.partition("..")[2]) for name in started_loads}
    )
    watermark = max(end_times, default=_MIN_TIMESTAMP)
    arrival = col(ARRIVAL_TIME)
    max_arrival = (
        df.where(arrival >= timestamp_literal(str(watermark)))
        .select(F.max(arrival))
        .first()[0]
    )
    if max_arrival is not None:
        cutoff_times = sorted(set(map(datetime.fromisoformat, cutoffs)))
        end_times += [time for time in cutoff_times if watermark < time <= max_arrival]
        end_times.append(max_arrival + datetime.resolution)
    return {
        f"{start}..{end}": arrived_before(df, end).where(
            arrival >= timestamp_literal(start)
        )
        for start, end in pairwise(
            map(str, [_MIN_TIMESTAMP, *(end_times or [_MIN_TIMESTAMP])])
        )
    }


def _hash_bucket(salt: str, key: str, seed: int, n_buckets: int) -> Column:
    return pmod(xxhash64(lit(f"{salt}-{seed}"), column(key)), lit(n_buckets))


def _side(is_test: Column) -> Column:
    return when(is_test, "test").otherwise("train")
