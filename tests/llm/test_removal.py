"""Tests for removing documents by key."""

import pytest
from pyspark.sql.functions import col

from riskloom.llm import removal
from tests.support import shuffle_write_bytes


@pytest.mark.parametrize(
    ("n_words", "most_bytes"), [(1 << 20, 200_000), (1, 9_000_000)]
)
def test_removal_is_exact_even_when_filter_is_saturated(
    spark, monkeypatch, n_words, most_bytes
):
    monkeypatch.setattr(removal, "_FILTER_WORDS", n_words)
    docs_df = spark.range(30_000).selectExpr(
        "nullif(id, 7) AS doc_id", "sha2(string(id), 512) AS key"
    )
    excluded_keys_df = spark.range(0, 40_000, 100).toDF("key")
    bytes_before = shuffle_write_bytes(spark)
    result = removal.without(docs_df, col("doc_id"), excluded_keys_df).toArrow()
    assert shuffle_write_bytes(spark) - bytes_before < most_bytes
    assert result.column_names == docs_df.columns and len(result) == 29_700
    assert set(result["doc_id"].to_pylist()) == {
        n for n in range(30_000) if n % 100
    } ^ {7, None}
