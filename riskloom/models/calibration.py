"""Exact isotonic calibration of risk scores, for any number of models at once.

MLlib's isotonic regression fits a single model, and keeps its result on the driver.
"""

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, explode, expr, lead, row_number, when

from riskloom.operators.evaluation import RUN_KEYS, is_valid_prediction
from riskloom.operators.joins import broadcast_if_small
from riskloom.sources.storage import materialize

# Number of bins over [0, 1] used to equi-join scores to steps. It does not affect the results.
_N_BINS = 256


def fit_calibration(predictions: DataFrame, by: Sequence[str] = RUN_KEYS) -> DataFrame:
    """Fit a least-squares isotonic regression of ``outcome`` on ``score`` for each model.

    Invalid predictions are ignored. Returns one row per step, covering scores from ``lo`` to
    ``hi``, with ``n_cases``, ``n_bad`` and ``bad_rate``. Adjacent violators can be pooled in any
    order, so distinct scores are first pooled within range partitions, and only a model's remaining
    steps are shuffled to a single task. The ``by`` columns must not be null.
    """
    counts = (
        predictions.where(is_valid_prediction())
        .groupBy(*by, "score")
        .agg(expr("count(*) AS n_cases"), expr("count_if(outcome = 1) AS n_bad"))
        .selectExpr(*by, "score AS lo", "score AS hi", "n_cases", "n_bad")
    )
    partial_steps = _pool_violators(counts.repartitionByRange(*by, "lo"), by)
    steps = _pool_violators(partial_steps.repartition(*by), by)
    return steps.selectExpr("*", "n_bad / n_cases AS bad_rate")


def calibrate(
    predictions: DataFrame, steps: DataFrame, by: Sequence[str] = RUN_KEYS
) -> DataFrame:
    """Add ``calibrated``: the bad rate of the score's step, linearly interpolated between steps.

    Scores outside the fitted range get the rate of the nearest step. The result is null if the
    model has no steps or the score is not in [0, 1].
    """
    window = Window.partitionBy(*by).orderBy("lo")
    ranges = steps.select(
        *by,
        when(row_number().over(window) > 1, col("lo")).otherwise(0.0).alias("start"),
        "hi",
        "bad_rate",
        lead("lo").over(window).alias("next_lo"),
        lead("bad_rate").over(window).alias("next_rate"),
    )
    bins_sql = (
        f"sequence(floor(start * {_N_BINS}), floor(coalesce(next_lo, 1) * {_N_BINS}))"
    )
    binned = broadcast_if_small(
        materialize(ranges.withColumn("cell", explode(expr(bins_sql))))
    )
    join_conditions = [
        *[f"p.{name} = s.{name}" for name in by],
        f"floor(if(p.score BETWEEN 0 AND 1, p.score, -1) * {_N_BINS}) = s.cell",
        "p.score >= s.start AND coalesce(p.score < s.next_lo, true)",
    ]
    delta_sql = "(s.next_rate - s.bad_rate) * (greatest(p.score - s.hi, 0) / (s.next_lo - s.hi))"
    return (
        predictions.drop("calibrated")
        .alias("p")
        .join(binned.alias("s"), expr(" AND ".join(join_conditions)), "left")
        .selectExpr("p.*", f"s.bad_rate + coalesce({delta_sql}, 0) AS calibrated")
    )


def _pool_violators(steps: DataFrame, by: Sequence[str]) -> DataFrame:
    """Pool adjacent violators (PAVA) per model and partition until bad rates strictly increase.

    A task holds one batch plus the accumulated steps of one model in memory. Step rates are
    distinct fractions, so n cases produce at most about n^(2/3) steps.
    """

    def group_start_mask(table: pa.Table) -> np.ndarray:
        key_changes = [
            pc.not_equal(table[name][1:], table[name][:-1]).to_numpy() for name in by
        ]
        return np.append(True, np.any(key_changes, axis=0))

    def pool_table(table: pa.Table) -> pa.Table:
        is_group_start = group_start_mask(table)
        starts = np.arange(len(table))
        counts = table["n_cases"].to_numpy()
        bads = table["n_bad"].to_numpy()
        while not (
            keep := is_group_start[starts] | (np.diff(bads / counts, prepend=0) > 0)
        ).all():
            i = np.flatnonzero(keep)
            starts = starts[i]
            counts = np.add.reduceat(counts, i)
            bads = np.add.reduceat(bads, i)
        ends = np.append(starts[1:], len(table)) - 1
        key_columns = table.select([*by, "lo"]).take(starts).columns
        return pa.table(
            [*key_columns, table["hi"].take(ends), counts, bads], schema=table.schema
        )

    def pool_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pending_batches = []
        for batch in filter(len, batches):
            pooled = pool_table(pa.Table.from_batches([*pending_batches, batch]))
            last_group_start = np.flatnonzero(group_start_mask(pooled))[-1]
            yield from pooled[:last_group_start].to_batches()
            pending_batches = pooled[last_group_start:].to_batches()
        yield from pending_batches

    return steps.sortWithinPartitions(*by, "lo").mapInArrow(
        pool_partition, steps.schema
    )
