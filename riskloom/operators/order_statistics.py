"""Exact medians and quantiles of columns of any size, without sorting or shuffling their rows.

Spark's exact ``percentile`` collects every distinct value in one task, and its approximate version
can't interpolate. Here the first scan counts values in logarithmic buckets to locate each requested
rank. Each later scan splits only the buckets containing those ranks, until every rank falls on a
bucket's minimum or maximum. Two scans are usually enough; a trillion distinct values take four.
"""

import math
from bisect import bisect_right
from collections import defaultdict
from collections.abc import Iterable, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from riskloom.operators.reshape import stack_numbers
from riskloom.sources.tables import create_local_table

# The logarithm of a double is below 710, so a column has at most 91,000 of these buckets.
_BUCKET_EXPR = "floor(64 * signum(value) * log1p(abs(value)))"
_BUCKET_AGGREGATES = (
    "count(*) AS size",
    "min(value) AS least",
    "max(value) AS greatest",
)


class _Bucket(NamedTuple):
    """A contiguous range of one column's sorted values, starting at zero-based rank ``below``."""

    position: int
    below: int
    band: int
    size: int
    least: float
    greatest: float

    def value_at(self, rank: int) -> float | None:
        if rank == self.below or self.least == self.greatest:
            return self.least
        return self.greatest if rank == self.below + self.size - 1 else None


class RankedColumns:
    """Look up the non-null values of numeric columns by zero-based rank.

    ``df`` is scanned more than once, so it should be stored or materialized.
    """

    def __init__(self, df: DataFrame, columns: Sequence[str], fan_out: int = 16384):
        self._positions = {name: position for position, name in enumerate(columns)}
        self._fan_out = fan_out
        self._values = (
            stack_numbers(df, columns)
            .where("value IS NOT NULL AND NOT isnan(value)")
            .selectExpr("*", f"{_BUCKET_EXPR} AS band")
        )
        bucket_stats = self._values.groupBy("position", "band").agg(
            *map(expr, _BUCKET_AGGREGATES)
        )
        self._counts = [0] * len(columns)
        self._cells = []
        for position, band, size, min_value, max_value in sorted(
            bucket_stats.collect()
        ):
            self._cells.append(
                _Bucket(
                    position, self._counts[position], band, size, min_value, max_value
                )
            )
            self._counts[position] += size

    def count(self, name: str) -> int:
        """Return the number of values in the column, excluding nulls and NaNs."""
        return self._counts[self._positions[name]]

    def distinct_if_few(self, name: str, max_distinct: int) -> list[float] | None:
        """Return the sorted distinct values, or None if there are more than ``max_distinct``."""
        position = self._positions[name]
        buckets = [bucket for bucket in self._cells if bucket.position == position]
        values = {
            bound for bucket in buckets for bound in (bucket.least, bucket.greatest)
        }
        if len(buckets) < len(values) <= max_distinct:
            distinct_df = (
                self._values.where(f"position = {position}").select("value").distinct()
            )
            values = {row.value for row in distinct_df.take(max_distinct + 1)}
        return sorted(values) if len(values) <= max_distinct else None

    def values_at(
        self, ranks: Mapping[str, Iterable[int]]
    ) -> dict[str, dict[int, float]]:
        """Return the values at the requested ranks, keyed by column name and rank."""
        resolved = {name: {} for name in ranks}
        pending = {(name, rank) for name in ranks for rank in ranks[name]}
        for name, rank in pending:
            if not 0 <= rank < self.count(name):
                raise IndexError(
                    f"{name} has {self.count(name)} values, so none at rank {rank}"
                )
        buckets = self._cells
        while True:
            ranks_by_bucket = defaultdict(list)
            for name, rank in sorted(pending):
                search_key = (self._positions[name], rank)
                bucket = buckets[
                    bisect_right(buckets, search_key, key=lambda bucket: bucket[:2]) - 1
                ]
                if (value := bucket.value_at(rank)) is None:
                    ranks_by_bucket[bucket].append(rank)
                else:
                    resolved[name][rank] = value
                    pending.remove((name, rank))
            if not pending:
                return resolved
            buckets = self._split(ranks_by_bucket)

    def _split(self, ranks_by_bucket: Mapping[_Bucket, list[int]]) -> list[_Bucket]:
        """Split each bucket into about ``fan_out`` sub-buckets; return those containing its ranks."""
        parent_buckets = create_local_table(
            self._values.sparkSession,
            [(*bucket, ranks) for bucket, ranks in ranks_by_bucket.items()],
            "position int, start long, band long, n long, lo double, hi double, ranks array<long>",
        )
        equal_width_sql = f"floor((value - lo) / (hi - lo) * {self._fan_out})"
        sub_bucket_key = expr(
            f"if(n <= {self._fan_out}, value, {equal_width_sql}) AS part"
        )
        start_rank_sql = (
            "start + sum(size) OVER (PARTITION BY position, start ORDER BY part) - size"
        )
        sub_buckets = (
            self._values.join(broadcast(parent_buckets), ["position", "band"])
            .where("value BETWEEN lo AND hi")
            .groupBy("position", "start", "band", "ranks", sub_bucket_key)
            .agg(*map(expr, _BUCKET_AGGREGATES))
            .withColumn("below", expr(start_rank_sql))
            .where("exists(ranks, rank -> rank >= below AND rank < below + size)")
        )
        return sorted(
            _Bucket(*row) for row in sub_buckets.selectExpr(*_Bucket._fields).collect()
        )


def quantiles(
    df: DataFrame, columns: Sequence[str], probabilities: Sequence[float]
) -> dict[str, list[float | None]]:
    """Compute exact quantiles, linearly interpolated at rank ``p * (n - 1)``; None if no values."""
    ranked = RankedColumns(df, columns)
    ranks_by_column = {
        name: [probability * (ranked.count(name) - 1) for probability in probabilities]
        for name in columns
        if ranked.count(name)
    }
    values = ranked.values_at(
        {
            name: [*map(math.floor, ranks), *map(math.ceil, ranks)]
            for name, ranks in ranks_by_column.items()
        }
    )

    def interpolate(name: str, rank: float) -> float:
        lower = values[name][math.floor(rank)]
        upper = values[name][math.ceil(rank)]
        return lower if lower == upper else lower * (1 - rank % 1) + upper * (rank % 1)

    results = {
        name: [interpolate(name, rank) for rank in ranks]
        for name, ranks in ranks_by_column.items()
    }
    return {name: results.get(name, [None] * len(probabilities)) for name in columns}


def medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float | None]:
    """Compute exact medians, averaging the two middle values when the count is even."""
    return {name: median for name, (median,) in quantiles(df, columns, [0.5]).items()}


def cut_ranks(n_values: int, n_bins: int) -> list[int]:
    """Return the ranks that split ``n_values`` sorted values into ``n_bins`` right-closed bins."""
    return [(n_values - 1) * i // n_bins for i in range(1, n_bins)] if n_values else []
