"""Remove documents by key without shuffling the entire corpus."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import bit_or, broadcast, col, expr, md5, struct, unhex, when

from riskloom.functions.columns import column
from riskloom.llm.columns import text_or_empty

# Maximum number of Bloom filter rows (two longs each), which caps the broadcast size.
_FILTER_WORDS = 1 << 20


def text_id() -> Column:
    """Return a 128-bit content hash (MD5) of the ``text`` column."""
    return unhex(md5(text_or_empty()))


def without(docs: DataFrame, key: Column, excluded_keys: DataFrame) -> DataFrame:
    """Return the rows whose ``key`` is not in the ``key`` column of ``excluded_keys``.

    ``excluded_keys`` should be materialized. It grows with the corpus, so only a Bloom filter of it
    is broadcast. Rows that miss the filter skip the shuffle; the rest go through an exact anti
    join. Beyond tens of millions of keys, the filter saturates and more rows fall back to the join.
    """
    word_index = expr(f"pmod(shiftright(xxhash64(key), 6), {_FILTER_WORDS})")
    bit_mask = expr("shiftleft(1L, int(xxhash64(key) & 63))")
    bloom = broadcast(
        excluded_keys.groupBy(word_index.alias("word")).agg(
            bit_or(bit_mask).alias("bits")
        )
    )
    probed_docs = (
        docs.select(key.alias("key"), struct(*map(column, docs.columns)).alias("row"))
        .join(bloom, word_index == col("word"), "left")
        .select(
            when(bit_mask.bitwiseAND(col("bits")) != 0, col("key")).alias("key"), "row"
        )
    )
    false_positives = probed_docs.where("key IS NOT NULL").join(
        excluded_keys.hint("merge"), "key", "anti"
    )
    return probed_docs.where("key IS NULL").union(false_positives).select("row.*")
