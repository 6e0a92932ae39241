"""Running totals over groups of any size."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, spark_partition_id

from riskloom.functions.columns import quote
from riskloom.sources.storage import materialize


def running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    """Add ``<col>_before`` (sum of the group's preceding rows) and ``<col>_total`` (group sum).

    A plain window would sort each group in a single task. Instead, rows are range-partitioned, and
    each partition's running sum is offset by the totals of the preceding partitions. Group keys
    must be non-null, and ``order_cols`` must be unique within a group.
    """
    # Range bounds are sampled, so materialize to give both branches the same partitions.
    partitioned_df = materialize(
        df.repartitionByRange(*map(quote, [*group_cols, *order_cols])).withColumn(
            "_slice", spark_partition_id()
        )
    )
    n_partitions = partitioned_df.rdd.getNumPartitions()
    if n_partitions <= 1:
        return _window_totals(partitioned_df, group_cols, order_cols, sum_cols).drop(
            "_slice"
        )

    partition_key = [*group_cols, "_slice"]
    partition_sums = partitioned_df.groupBy(partition_key).agg(
        *[F.sum(c).alias(f"_{c}") for c in sum_cols]
    )
    offsets = _window_totals(
        partition_sums, group_cols, ["_slice"], [f"_{c}" for c in sum_cols]
    )
    total_exprs = [(f"{c}_before + _{c}_before", f"{c}_before") for c in sum_cols]
    total_exprs += [(f"_{c}_total", f"{c}_total") for c in sum_cols]
    return (
        _window_totals(
            partitioned_df.repartitionById(n_partitions, "_slice"),
            partition_key,
            order_cols,
            sum_cols,
        )
        .join(offsets.repartitionById(n_partitions, "_slice"), partition_key)
        .selectExpr(
            *map(quote, df.columns),
            *[f"{expr} AS {name}" for expr, name in total_exprs],
        )
    )


def _window_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_cols: Sequence[str],
    sum_cols: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*group_cols).orderBy(*map(quote, order_cols))
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return df.withColumns(
        {f"{c}_before": F.sum(c).over(running_window) - col(c) for c in sum_cols}
        | {f"{c}_total": F.sum(c).over(full_window) for c in sum_cols}
    )
