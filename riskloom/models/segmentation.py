"""K-Means customer segmentation on recency, frequency and spend (RFM), and the proxy risk label.

A payment log has no default labels, so the least engaged segment is used as a proxy for high risk.
Distances are computed on z-scores, and constant measures do not contribute to them.
MLlib's K-Means does not accept initial centres, so each Lloyd iteration runs as an aggregation.
"""

from collections import Counter, defaultdict
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from functools import partial
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count, expr, lit

from riskloom.features.base import FeatureModel, param
from riskloom.features.scaling import Standardizer
from riskloom.functions.columns import double_sql
from riskloom.models.starting_centres import GridSummary
from riskloom.operators.running_totals import running_totals
from riskloom.schema import RFM_MEASURES, RISK_LABEL
from riskloom.session import cached, run_concurrently

# A point is (recency, frequency, monetary), in unscaled units.
Point = Sequence[float]

# Longer inactivity raises risk; frequent and large payments lower it.
_RISK_SIGNS = (1, -1, -1)

_MAX_ITERATIONS = 1000

# Convergence tolerance: the maximum share of a cluster's customers reassigned into or out of it.
_SETTLED_SHARE = 0.003


class SegmentModel(FeatureModel):
    """Adds ``segment``, the index of the nearest centre (lowest on ties), and ``is_high_risk``."""

    means = param("means", "the mean of each measure")
    deviations = param("deviations", "the population deviation of each measure")
    centres = param("centres", "each segment's centre, in the measures' own units")
    highRisk = param("highRisk", "the number of the high-risk segment")

    @property
    def n_segments(self) -> int:
        return len(self.getOrDefault("centres"))

    def segment_sql(self) -> str:
        """Return the SQL expression that assigns a row to its segment."""
        return _nearest_centre_index_sql(
            self.getOrDefault("centres"), self.getOrDefault("deviations")
        )

    def _apply(self, df: DataFrame) -> DataFrame:
        is_high_risk = col("segment") == lit(self.getOrDefault("highRisk"))
        segmented = df.withColumn("segment", expr(self.segment_sql()))
        return segmented.withColumn(RISK_LABEL, is_high_risk.cast("bigint"))


class DeterministicFit(NamedTuple):
    """Models with the centres before (``assigning``) and after (``moved``) the last update step."""

    assigning: SegmentModel
    moved: SegmentModel


def fit_segments(
    measures: DataFrame, ks: Sequence[int] = (3,), seed: int = 42
) -> list[SegmentModel]:
    """Fit K-Means to convergence for each k, numbering the segments by ascending risk.

    No segment is empty, so a model has fewer than k only if there are fewer distinct points.
    """
    with _cached_points(measures) as points:
        grid = GridSummary(points.df, points.z_sql())
        inits = [
            [points.from_z(z) for z in centres]
            for centres in grid.best_centres(ks, seed)
        ]
        fit_tasks = [partial(points.settle, init, k) for init, k in zip(inits, ks)]
        return run_concurrently(measures.sparkSession, *fit_tasks)


def fit_deterministic_segments(
    measures: DataFrame, k: int = 3, iterations: int = 20
) -> DeterministicFit:
    """Run Lloyd's algorithm with a deterministic initialisation that auditors can reproduce.

    Customers are sorted by their measures and split into k equal-sized buckets. The middle
    customer of each bucket is an initial centre, so the result does not depend on the tool used.
    """
    with _cached_points(measures) as points:
        centres = updated_centres = points.evenly_ranked(k)
        means = {}
        for _ in range(iterations):
            centres, means = updated_centres, points.assign(updated_centres).means
            updated_centres = [
                means.get(cluster, centre) for cluster, centre in enumerate(centres)
            ]
            if updated_centres == centres:
                break
        high_risk = max(
            means, key=lambda cluster: points.risk(means[cluster]), default=None
        )
        return DeterministicFit(
            points.model(centres, high_risk), points.model(updated_centres, high_risk)
        )


def describe_segments(measures: DataFrame, models: Sequence[SegmentModel]) -> DataFrame:
    """Compute each segment's size, mean measures and standardised within-cluster sum of squares.

    All models are aggregated together and identified by ``k``. They must have been fitted on
    ``measures``.
    """
    map_entries = ", ".join(
        f"{model.n_segments}L, {model.segment_sql()}" for model in models
    )
    assignments = (
        f"explode(CAST(map({map_entries}) AS MAP<BIGINT, BIGINT>)) AS (k, segment)"
    )
    deviations = models[0].getOrDefault("deviations") if models else []
    variances = [
        f"var_pop({x} / {double_sql(s)})" for x, s in zip(RFM_MEASURES, deviations) if s
    ]
    n_total = "sum(n_customers) OVER (PARTITION BY k) AS n_total"
    return (
        measures.selectExpr(*RFM_MEASURES, assignments)
        .where("segment IS NOT NULL")
        .groupBy("k", "segment")
        .agg(
            count("*").alias("n_customers"),
            *[expr(f"avg({name}) AS mean_{name}") for name in RFM_MEASURES],
            expr(f"count(*) * ({' + '.join(['0D', *variances])}) AS within_ss"),
        )
        .selectExpr("k", "segment", n_total, "* EXCEPT (k, segment)")
    )


class _Assignment(NamedTuple):
    """The mean of each non-empty cluster, and whether the assignments have converged."""

    means: dict[int, Point]
    has_settled: bool


class _Points:
    """Cached customer RFM measures, with their means and standard deviations."""

    def __init__(self, df: DataFrame):
        scaler = Standardizer(RFM_MEASURES).fit(df)
        self.df = df
        self.means = scaler.getOrDefault("means")
        self.deviations = scaler.getOrDefault("deviations")

    def z_sql(self) -> list[str]:
        stats = zip(RFM_MEASURES, self.means, self.deviations)
        return [
            f"({x} - {double_sql(mean)}) / {double_sql(s or 1)}" for x, mean, s in stats
        ]

    def from_z(self, z_scores: Sequence[float]) -> Point:
        return [
            mean + z * s for z, mean, s in zip(z_scores, self.means, self.deviations)
        ]

    def risk(self, point: Point) -> float:
        terms = zip(_RISK_SIGNS, point, self.means, self.deviations)
        return sum(sign * (x - mean) / s for sign, x, mean, s in terms if s)

    def model(self, centres: Sequence[Point], high_risk: int | None) -> SegmentModel:
        return SegmentModel(
            inputCols=RFM_MEASURES,
            means=self.means,
            deviations=self.deviations,
            centres=list(centres),
            highRisk=high_risk,
        )

    def evenly_ranked(self, k: int) -> list[Point]:
        """Sort customers by their measures and return the middle point of each of k buckets."""
        point_counts = self.df.groupBy(*RFM_MEASURES).agg(count("*").alias("n"))
        midpoints = (
            running_totals(point_counts, [], RFM_MEASURES, ["n"])
            .selectExpr("*", f"explode(sequence(0, {k - 1})) AS part")
            .where(
                f"(2 * part + 1) * n_total DIV {2 * k} - n_before BETWEEN 0 AND n - 1"
            )
            .select("part", *RFM_MEASURES)
        )
        return [list(map(float, point)) for _, *point in sorted(midpoints.collect())]

    def assign(
        self, centres: Sequence[Point], previous: Sequence[Point] = ()
    ) -> _Assignment:
        """Assign points to their nearest centre and check convergence against ``previous``."""
        transitions = self.df.groupBy(
            expr(_nearest_centre_index_sql(previous, self.deviations)).alias("before"),
            expr(_nearest_centre_index_sql(centres, self.deviations)).alias("after"),
        ).agg(count("*"), *[expr(f"sum(double({name}))") for name in RFM_MEASURES])
        totals = defaultdict(lambda: np.zeros(1 + len(RFM_MEASURES)))
        unchanged, changed = Counter(), Counter()
        for before, after, n, *sums in transitions.collect():
            totals[after] += [n, *sums]
            (unchanged if before == after else changed).update({before: n, after: n})
        return _Assignment(
            {
                cluster: (sums[1:] / sums[0]).tolist()
                for cluster, sums in sorted(totals.items())
            },
            all(
                changed[cluster] <= _SETTLED_SHARE * unchanged[cluster]
                for cluster in changed
            ),
        )

    def settle(self, start: Sequence[Point], k: int) -> SegmentModel:
        """Iterate until convergence, reinitialising empty clusters at the farthest point."""
        centres, means = [], list(start)
        for _ in range(_MAX_ITERATIONS):
            if len(means) < k and (outlier := self._farthest_from(means)):
                means.append(outlier)
            assignment = self.assign(means, centres)
            if assignment.has_settled and len(means) == len(centres):
                break
            centres, means = means, list(assignment.means.values())
        else:
            raise RuntimeError(
                f"{k} clusters have not settled in {_MAX_ITERATIONS} iterations"
            )
        risk_order = sorted(
            range(len(centres)), key=lambda cluster: self.risk(means[cluster])
        )
        return self.model(
            [centres[cluster] for cluster in risk_order], len(risk_order) - 1
        )

    def _farthest_from(self, centres: Sequence[Point]) -> Point | None:
        if not centres:
            return None
        distance = expr(f"{_nearest_centre_sql(centres, self.deviations)}.distance")
        farthest = (
            self.df.where(distance > 0).orderBy(distance.desc(), *RFM_MEASURES).first()
        )
        return farthest and list(map(float, farthest))


@contextmanager
def _cached_points(measures: DataFrame) -> Iterator[_Points]:
    with cached(measures.select(*RFM_MEASURES).dropna()) as non_null_df:
        yield _Points(non_null_df)


def _distance_sql(centre: Point, deviations: Point) -> str:
    """Build SQL for the squared z-score distance. Subtracting before scaling keeps ties exact."""
    axes = zip(RFM_MEASURES, centre, deviations)
    squares = [
        f"pow(({x} - {double_sql(c)}) * {double_sql(1 / s)}, 2)"
        for x, c, s in axes
        if s
    ]
    return " + ".join(squares or ["0D"])


def _nearest_centre_sql(centres: Sequence[Point], deviations: Point) -> str:
    """Build SQL for a struct of the nearest centre's ``distance`` and index (``number``)."""
    candidates = [
        f"struct({_distance_sql(centre, deviations)} AS distance, {index}L AS number)"
        for index, centre in enumerate(centres)
    ]
    return f"array_min(array({', '.join(candidates)}))"


def _nearest_centre_index_sql(centres: Sequence[Point], deviations: Point) -> str:
    if not centres:
        return "bigint(NULL)"
    has_nulls = " OR ".join(f"{name} IS NULL" for name in RFM_MEASURES)
    return f"if({has_nulls}, NULL, {_nearest_centre_sql(centres, deviations)}.number)"
