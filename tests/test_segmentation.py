"""Tests for K-Means segments and the proxy label against NumPy and synthetic clusters."""

import numpy as np
import pytest

from riskloom.models import segmentation
from riskloom.models.segmentation import (
    SegmentModel,
    fit_deterministic_segments,
    fit_segments,
)
from riskloom.models.starting_centres import GridSummary
from riskloom.plans import segments
from riskloom.plans.segments_sql import RFM_METRICS
from riskloom.sources.tables import create_local_table
from tests.support import assert_same_rows, sql_rows

RFM_SCHEMA = "recency long, frequency long, monetary long"
RISK_SIGNS = np.array([1, -1, -1])


def standardize(points: np.ndarray, population: np.ndarray) -> np.ndarray:
    stddevs = population.std(axis=0)
    return (points - population.mean(axis=0)) / np.where(stddevs > 0, stddevs, 1)


def nearest(z: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return ((z[:, None] - centroids) ** 2).sum(axis=2).argmin(axis=1)


def test_proxy_label_clusters_converge_and_are_ordered_by_risk(spark, data_dir, output):
    rows = segments.proxy_risk_label(spark, data_dir, output.root).collect()
    assert_same_rows([row[:4] for row in rows], sql_rows(RFM_METRICS, data_dir))
    loaded_model = SegmentModel.load(output.current("segment_model"))
    assert_same_rows(
        loaded_model.transform(segments.rfm_metrics(spark, data_dir)), rows
    )
    if not rows:
        return
    points = np.array([row[1:4] for row in rows])
    labels = np.array([row[4] for row in rows])
    z = standardize(points, points)
    centroids = np.array([z[labels == segment].mean(axis=0) for segment in range(3)])
    assert np.mean(nearest(z, centroids) == labels) >= 0.99
    assert list(centroids @ RISK_SIGNS) == sorted(centroids @ RISK_SIGNS)
    assert all(row.is_high_risk == (row.segment == 2) for row in rows)
    report = output.read("segments").orderBy("segment").collect()
    assert [row.n_customers for row in report] == list(np.bincount(labels))


@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "sf0.1"])
def test_heavy_tails_do_not_make_most_customers_high_risk(spark, tables, scale):
    labelled_df = segments.proxy_risk_label(spark, tables(scale))
    assert 0.1 < labelled_df.selectExpr("avg(is_high_risk)").first()[0] < 0.5


def test_initial_centroids_use_all_grid_cells(spark):
    axes = [f"sinh((id DIV {30**axis} % 30 + 0.5) / 16)" for axis in range(3)]
    df = spark.range(27_000).union(spark.range(900))
    grid = GridSummary(df, axes)
    assert grid.cells.selectExpr("count(*)", "sum(weight)").first() == (27_000, 27_900)
    ((centroid,),) = grid.best_centres([1], seed=1)
    assert centroid == pytest.approx(
        list(df.selectExpr(*map("avg({})".format, axes)).first())
    )


def test_fit_segments_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(segmentation, "_MAX_ITERATIONS", 1)
    with pytest.raises(RuntimeError, match="not settled"):
        fit_segments(
            create_local_table(spark, [(r, 1, 1) for r in range(9)], RFM_SCHEMA)
        )


def test_cluster_count_sweep_reports_converged_clusters(spark, data_dir):
    rows = sorted(segments.rfm_cluster_count_sweep(spark, data_dir).collect())
    points = np.array([row[1:] for row in sql_rows(RFM_METRICS, data_dir)])
    k_values = [k for k in range(2, 7) if k <= len(np.unique(points, axis=0))]
    assert [row[:3] for row in rows] == [
        (k, n, len(points)) for k in k_values for n in range(k)
    ]
    for k in k_values:
        cluster_stats = np.array([row[3:] for row in rows if row.k == k])
        sizes = cluster_stats[:, 0]
        means = cluster_stats[:, 1:4]
        wcss = cluster_stats[:, 4]
        z = standardize(points, points)
        centroids = standardize(means, points)
        labels = nearest(z, centroids)
        assert sizes @ means == pytest.approx(points.sum(axis=0))
        assert np.bincount(labels) == pytest.approx(sizes, abs=0.01 * len(z) + 1)
        assert ((z - centroids[labels]) ** 2).sum() == pytest.approx(
            wcss.sum(), rel=0.01
        )
        assert list(centroids @ RISK_SIGNS) == sorted(centroids @ RISK_SIGNS)


def test_synthetic_dormant_cluster_is_high_risk_regardless_of_partitioning(spark):
    rng = np.random.default_rng(5)
    clusters = {(5, 60, 9000): 80, (20, 12, 1500): 300, (250, 2, 100): 120}
    rows = [
        rng.poisson(centroid).tolist()
        for centroid, n in clusters.items()
        for _ in range(n)
    ]
    df = create_local_table(spark, rows, RFM_SCHEMA)
    (model,), (repartitioned_model,) = fit_segments(df.coalesce(1)), fit_segments(
        df.repartition(7)
    )
    labelled_rows = model.transform(df).collect()
    assert [row.segment for row in labelled_rows] == [0] * 80 + [1] * 300 + [2] * 120
    assert repartitioned_model.transform(df).collect() == labelled_rows


@pytest.mark.parametrize(
    ("rows", "n_segments"),
    [
        ([(1, 1, 0)] * 50 + [(1, 1, 1), (1, 1, 10**12)], 3),
        ([(1, 1, 5), (1, 1, 5), (9, 1, 5)], 2),
        ([(3, 3, 3)] * 4, 1),
    ],
    ids=["points_in_one_grid_cell", "two_points", "one_point"],
)
def test_no_segment_is_empty(spark, rows, n_segments):
    df = create_local_table(spark, rows, RFM_SCHEMA)
    (model,) = fit_segments(df)
    actual = {row[3:] for row in model.transform(df).collect()}
    assert actual == {
        (segment, segment == n_segments - 1) for segment in range(n_segments)
    }


def test_deterministic_fit_breaks_ties_by_lowest_index_and_keeps_empty_cluster_centroid(
    spark,
):
    df = create_local_table(spark, [(r, 1, 1) for r in (1, 1, 1, 1, 4, 7)], RFM_SCHEMA)
    fit = fit_deterministic_segments(df, iterations=1)
    assert [row.segment for row in fit.assigning.transform(df).collect()] == [0] * 5 + [
        2
    ]
    assert [centroid[0] for centroid in fit.moved.getOrDefault("centres")] == [
        1.6,
        1,
        7,
    ]
