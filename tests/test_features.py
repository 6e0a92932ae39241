"""Tests for feature transformers: expected output, unseen values, high cardinality, persistence."""

import math
import statistics

import pytest
from pyspark.ml import Pipeline, PipelineModel

from riskloom.features.imputation import Imputer
from riskloom.features.one_hot import OneHotEncoder
from riskloom.features.preprocessors import one_hot_preprocessor, woe_preprocessor
from riskloom.features.scaling import Standardizer
from riskloom.features.woe import AutoWoeEncoder, WoeEncoder
from riskloom.functions.columns import SchemaError
from riskloom.sources.tables import create_local_table
from tests.support import assert_same_rows, physical_plan, settings


@pytest.fixture
def example(spark):
    rows = [
        (1, 1, 2.0, 7, "b", 0),
        (2, 2, 1.0, 7, "a", 1),
        (3, 4, math.nan, 7, "b", 0),
        (4, 10, 8.0, 7, "a", 0),
        (5, None, 5.0, 7, None, 1),
    ]
    return create_local_table(
        spark, rows, "id int, x long, y double, k long, c string, label long"
    )


@pytest.fixture
def evidence(spark):
    labels = {"x": [0, 0, 0, 1, None], "y": [0, 1, 1], "z": [0, 0], None: [1]}
    rows = [(category, label) for category in labels for label in labels[category]]
    return create_local_table(spark, rows, "c string, label long")


def values(df, column: str) -> list:
    return [row[column] for row in df.collect()]


@pytest.mark.parametrize(
    ("name", "options", "fill"),
    [
        ("x", {"strategy": "mean"}, 4.25),
        ("x", {"strategy": "median"}, 3.0),
        ("x", {"strategy": "most_frequent"}, 1),
        ("c", {"strategy": "most_frequent"}, "a"),
        ("x", {"strategy": "constant"}, 0),
        ("c", {"strategy": "constant"}, "MISSING"),
        ("x", {"strategy": "constant", "fillValue": "it's ${x}"}, "it's ${x}"),
    ],
)
def test_imputer_strategies(example, name, options, fill):
    actual = values(Imputer([name], **options).fit(example).transform(example), name)[
        -1
    ]
    assert (actual, type(actual)) == (fill, type(fill))


def test_imputer_rejects_unknown_strategy():
    with pytest.raises(ValueError, match="choose from"):
        Imputer(strategy="mode")


def test_scaling_uses_population_stddev_of_imputed_column(example):
    pipeline = Pipeline(stages=[Imputer(["x"], "median"), Standardizer(["x", "k"])])
    scaled = pipeline.fit(example).transform(example)
    expected = [-0.948683, -0.632456, 0, 1.897367, -0.316228]
    assert values(scaled, "x") == pytest.approx(expected, abs=1e-6)
    assert values(scaled, "k") == [0.0] * 5


def test_constant_column_scales_to_zero_despite_rounding_error(spark):
    constant_df = spark.range(0, 1001, 1, 7).selectExpr("0.1D + id * 0 AS x")
    assert set(values(Standardizer().fit(constant_df).transform(constant_df), "x")) == {
        0.0
    }


def test_drop_first_keeps_null_as_last_category(example):
    model = OneHotEncoder(["k", "c"], dropFirst=True).fit(example)
    wide_df = model.to_wide(model.transform(example.select("id", "k", "c")))
    assert wide_df.columns == ["id", "c_b", "c_nan"]
    assert wide_df.collect() == [(1, 1, 0), (2, 0, 0), (3, 1, 0), (4, 0, 0), (5, 0, 1)]


def test_one_hot_column_names_are_unique_and_parquet_compatible(spark, tmp_path):
    df = create_local_table(
        spark, zip(["A", "a", "a__1", "nan", "x.`y`, z", None]), "c string"
    )
    model = OneHotEncoder(["c"]).fit(df)
    model.to_wide(model.transform(df)).write.parquet(str(tmp_path / "wide"))
    stored = spark.read.parquet(str(tmp_path / "wide"))
    assert stored.columns == [
        "c_A",
        "c_a__1",
        "c_a__1__2",
        "c_nan",
        "c_x.`y`, z",
        "c_nan__5",
    ]
    assert sorted(row.index(1) for row in stored.collect()) == list(range(6))


def test_one_hot_preprocessor_drops_unused_columns_and_ignores_unseen_values(
    spark, example
):
    model = one_hot_preprocessor(["k"], ["c"]).fit(example)
    test_df = create_local_table(
        spark, [(9, "new", "x"), (None, None, "x")], "k long, c string, z string"
    )
    encoded = model.transform(test_df)
    assert "z" not in encoded.columns
    vectors = encoded.select(model.stages[-1].as_array(["k"]).alias("v"))
    assert values(vectors, "v") == [[2, 0, 0], [0, 1, 0]]


def test_large_vocabulary_is_fully_indexed_and_joined(spark):
    df = spark.range(1500).selectExpr(
        "id", "nullif(1499 - id, 1499) AS code", "id % 2 AS side"
    )
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        model = OneHotEncoder(["code", "side"], dropFirst=True).fit(df)
    assert model.table.inline_rows is None
    expected = [
        (i, [1498 - i] * (i < 1499) + [1499] * (i % 2), 1500) for i in range(1500)
    ]
    assert_same_rows(model.to_sparse(model.transform(df)), expected)


def test_smoothed_woe_matches_expected_values(spark, evidence):
    model = WoeEncoder(["c"], "label").fit(evidence)
    test_df = create_local_table(
        spark, zip(["x", "y", "z", None, "MISSING", "new"]), "c string"
    )
    expected = [0.479573, -0.878550, 1.241713, -1.466337, -1.466337, -0.199489]
    assert values(model.transform(test_df), "c_woe") == pytest.approx(
        expected, abs=1e-6
    )
    assert sum(values(model.table.rows, "iv_part")) == pytest.approx(1.099313, abs=1e-6)
    assert "Join" not in physical_plan(model.transform(test_df.repartition(2)))


def test_swapping_labels_negates_woe(evidence):
    swapped = evidence.selectExpr("c", "1 - label AS label")
    encoder = WoeEncoder(["c"], "label")
    original, negated = (encoder.fit(df).transform(df) for df in (evidence, swapped))
    assert values(original, "c_woe") == pytest.approx(
        [-woe for woe in values(negated, "c_woe")]
    )


def test_large_woe_table_uses_exact_median_for_unseen_values(spark):
    df = spark.range(5000).selectExpr(
        "pmod(xxhash64(id), 800) AS c", "int(id % 3 = 0) AS label"
    )
    model = WoeEncoder(["c"], "label").fit(df)
    assert model.table.inline_rows is None
    unseen_woe = (
        model.transform(create_local_table(spark, [(-1,)], "c long")).first().c_woe
    )
    assert unseen_woe == pytest.approx(
        statistics.median(values(model.table.rows, "woe"))
    )


def test_auto_woe_increases_with_risk_and_is_zero_when_no_bin_matches(spark):
    df = spark.range(2000).selectExpr(
        "double(id) size",
        "id % 3 plan",
        "string(id % 2) kind",
        "int(id * 37 % 2000 < id) y",
    )
    model = AutoWoeEncoder(labelCol="y").fit(df)
    rows = [(size, 9, "new") for size in (-1e9, 0.0, 1000.0, 1999.0, 1e9, None)]
    encoded = model.transform(
        create_local_table(spark, rows, "size double, plan long, kind string")
    )
    below_range_woe, min_woe, mid_woe, max_woe, above_range_woe, null_woe = values(
        encoded, "size_woe"
    )
    assert below_range_woe == min_woe < mid_woe < max_woe == above_range_woe
    assert {null_woe, *values(encoded, "plan_woe"), *values(encoded, "kind_woe")} == {
        0.0
    }
    assert model.information_values().orderBy("iv").collect()[-1].feature == "size"


@pytest.mark.parametrize(
    "build",
    [
        lambda df: one_hot_preprocessor(["x.1", "value"], ["position", "feature"]),
        lambda df: woe_preprocessor(df, "the label", "id", categorical=["position"]),
        lambda df: Pipeline(stages=[AutoWoeEncoder(labelCol="the label")]),
    ],
    ids=["one_hot", "woe", "auto_woe"],
)
def test_pipeline_save_load_round_trip_with_special_column_names(
    example, tmp_path, build
):
    df = example.toDF("id", "x.1", "value", "position", "feature", "the label")
    model = build(df).fit(df)
    model.save(str(tmp_path / "model"))
    loaded_model = PipelineModel.load(str(tmp_path / "model"))
    assert_same_rows(loaded_model.transform(df), model.transform(df), tolerance=0)
    with pytest.raises(SchemaError, match="lacks: value"):
        loaded_model.transform(df.drop("value"))


@pytest.mark.parametrize("columns", [["x"], ["c"]], ids=["numbers_only", "text_only"])
def test_preprocessors_accept_numeric_only_or_categorical_only_features(
    example, columns
):
    df = example.select(*columns, "label")
    numeric = [c for c in columns if c == "x"]
    categorical = [c for c in columns if c == "c"]
    for estimator in (
        one_hot_preprocessor(numeric, categorical),
        woe_preprocessor(df, "label"),
        AutoWoeEncoder(labelCol="label"),
    ):
        assert len(estimator.fit(df).transform(df).collect()) == 5


def test_unfitted_pipeline_can_be_saved_loaded_and_fitted(example, tmp_path):
    path = str(tmp_path / "pipeline")
    Pipeline(stages=[Imputer(strategy="median"), WoeEncoder(["c"], "label")]).save(path)
    encoded = Pipeline.load(path).fit(example).transform(example)
    assert values(encoded, "y")[2] == 3.5
    assert encoded.columns == ["id", "x", "y", "k", "c_woe", "label"]
