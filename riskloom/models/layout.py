"""Deterministic partitioning for reproducible model training."""

import math
from collections.abc import Sequence

from pyspark.sql import DataFrame

from riskloom.functions.columns import quote

_ROWS_PER_LARGE_TASK = 500_000


def repartition_deterministically(
    df: DataFrame, keys: Sequence[str], n_rows: int
) -> DataFrame:
    """Repartition and sort by unique ``keys`` so the layout depends only on the data.

    MLlib seeds its RNG per partition, so a seed only reproduces a model given the same partitioning
    and row order. Small inputs get few partitions, because a fit runs hundreds of short jobs.
    """
    target_partitions = max(1, math.sqrt(n_rows / 4000), n_rows / _ROWS_PER_LARGE_TASK)
    # A power of two tends to fill whole waves of tasks.
    n_partitions = 2 ** round(math.log2(target_partitions))
    key_cols = list(map(quote, keys))
    return df.repartition(n_partitions, *key_cols).sortWithinPartitions(*key_cols)
