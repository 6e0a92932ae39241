"""Centroid initialization for K-Means.

Spend and frequency are so heavy-tailed that a single random initialization often converges to two
tiny clusters of high spenders and one with everyone else, which would label nearly all customers
high risk. Restarts on the full data would cost hundreds of scans. Instead, one aggregation reduces
the customers to weighted grid cells, the restarts run on all of those cells, and the best result is
refined on the full data. All restarts are batched into one aggregation per iteration.
"""

import math
from collections import Counter, defaultdict
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array, expr, inline

from riskloom.functions.columns import array_literal
from riskloom.sources.storage import materialize_as_parquet

Centres = list[list[float]]

_CELLS_PER_STDDEV = 16
_CELLS_PER_TASK = 10_000
_RESTARTS = 12

# A restart has converged when an iteration reduces its cost by less than this fraction.
_TOLERANCE = 1e-3

# Stop a restart early if, at its current rate, it needs more iterations than this to match the best.
_PATIENCE = 10


class GridSummary:
    """Customers on a grid; ``cells`` has each non-empty cell's ``weight`` and ``mean`` z-scores."""

    def __init__(self, df: DataFrame, z_score_cols: Sequence[str]):
        # Cells widen away from the mean, so that long tails need few of them.
        cell_coords = [
            expr(f"floor({_CELLS_PER_STDDEV} * asinh({z}))") for z in z_score_cols
        ]
        means_sql = ", ".join(f"round(avg({z}), 12)" for z in z_score_cols)
        cells = materialize_as_parquet(
            df.groupBy(array(cell_coords).alias("cell")).agg(
                expr("count(*) AS weight"), expr(f"array({means_sql}) AS mean")
            )
        )
        n_tasks = math.ceil(cells.count() / _CELLS_PER_TASK)
        self.cells = (
            cells.repartition(n_tasks, "cell") if n_tasks > 1 else cells.coalesce(1)
        )
        self._axes = range(len(z_score_cols))

    def best_centres(self, k_values: Sequence[int], seed: int) -> list[Centres]:
        """For each k, return up to k centroids (z-scores) from the lowest-cost k-means++ run."""
        k_by_run = [k for k in k_values for _ in range(_RESTARTS)]
        results = self._converge(self._spread(k_by_run, seed), k_by_run)
        return [
            min(
                (result for run, result in results.items() if k_by_run[run] == k),
                default=(0, []),
            )[1]
            for k in k_values
        ]

    def _spread(self, k_by_run: Sequence[int], seed: int) -> dict[int, Centres]:
        """Sample initial centroids with k-means++, in proportion to weight * squared distance."""
        runs = {run: [] for run in range(len(k_by_run))}
        for step in range(max(k_by_run, default=0)):
            uniform = f"(pmod(xxhash64({seed:d}, run, {step}, cell), {1 << 40}) + 1) / {1 << 40}"
            # Weighted sampling: a cell draws the smallest exponential key in proportion to its rate.
            sampling_key = f"-ln({uniform}) / (weight * coalesce(nearest.distance, 1))"
            samples = (
                self._assigned({run: runs[run] for run in runs if step < k_by_run[run]})
                .where("nearest IS NULL OR nearest.distance > 0")
                .groupBy("run")
                .agg(expr(f"min_by(mean, {sampling_key})"))
            )
            for run, centre in samples.collect():
                runs[run].append(centre)
        return runs

    def _converge(
        self, active_runs: dict[int, Centres], k_by_run: Sequence[int]
    ) -> dict[int, tuple[float, Centres]]:
        """Return each run's cost and centroids after Lloyd's algorithm, pruning poor runs per k."""
        centre_sql = ", ".join(
            f"sum(weight * mean[{axis}]) / sum(weight)" for axis in self._axes
        )
        results, best_costs = {}, dict.fromkeys(k_by_run, math.inf)
        while active_runs:
            cluster_stats = (
                self._assigned(active_runs)
                .groupBy("run", "nearest.number")
                .agg(
                    expr("sum(weight * nearest.distance)"), expr(f"array({centre_sql})")
                )
            )
            costs, new_centres = Counter(), defaultdict(list)
            for run, _, cost, mean in sorted(cluster_stats.collect()):
                costs[run] += cost
                new_centres[run].append(mean)
            improvements = {
                run: results.get(run, [math.inf])[0] - costs[run] for run in new_centres
            }
            results |= {
                run: (costs[run], centres) for run, centres in new_centres.items()
            }
            for run in new_centres:
                best_costs[k_by_run[run]] = min(best_costs[k_by_run[run]], costs[run])
            cost_gaps = {
                run: costs[run] - best_costs[k_by_run[run]] for run in new_centres
            }
            active_runs = {
                run: centres
                for run, centres in new_centres.items()
                if improvements[run]
                > max(_TOLERANCE * costs[run], cost_gaps[run] / _PATIENCE)
            }
        return results

    def _assigned(self, runs: dict[int, Centres]) -> DataFrame:
        """Return each cell per run, with its ``nearest`` centroid's ``number`` and ``distance``."""
        entries = [{"run": run, "centres": centres} for run, centres in runs.items()]
        runs_literal = array_literal(
            entries, "struct<run int, centres array<array<double>>>"
        )
        distance = " + ".join(
            f"pow(mean[{axis}] - c[{axis}], 2)" for axis in self._axes
        )
        candidates = (
            f"transform(centres, (c, i) -> struct({distance} AS distance, i AS number))"
        )
        return self.cells.select("*", inline(runs_literal)).selectExpr(
            "* EXCEPT (centres)", f"array_min({candidates}) AS nearest"
        )
