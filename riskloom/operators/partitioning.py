"""Size partitions by row count.

Spark sizes scans and shuffles by compressed bytes. Rows of mostly nulls and repeated values are
dozens of times larger in memory, so a task that sorts them needs a row limit instead.
"""

import math

from pyspark.sql import DataFrame

ROWS_PER_TASK = 500_000


def fits_one_task(n_rows: int) -> bool:
    return n_rows <= ROWS_PER_TASK


def repartition_by_size(df: DataFrame, n_rows: int, *keys: str) -> DataFrame:
    """Repartition by ``keys``, sized for about ``n_rows`` rows. No-op if they fit in one task."""
    if fits_one_task(n_rows):
        return df
    n_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(max(math.ceil(n_rows / ROWS_PER_TASK), n_cores), *keys)
