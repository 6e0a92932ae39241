"""An exact self-join of documents on the Jaccard similarity of their word shingles.

1. Deduplicate texts and sort each text's shingles by ascending frequency (``shingle_sets``).
   Most texts are pruned here because no other text shares any of their prefix shingles.
2. Collapse identical sets into one node and partition the nodes into bounded blocks, mostly
   co-locating similar ones. Count links among close members of large families with an overlap
   bound (``families``).
3. Join the blocks on their prefix shingles. Each matching pair of blocks forms a tile (``tiles``).
4. Apply the length, positional and suffix filters to each tile and verify the remaining candidates
   (``prefix_filter``).
5. Merge the links from all tiles into connected components (``components``).
"""

from fractions import Fraction

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    min_by,
    struct,
    xxhash64,
    zeroifnull,
)

from riskloom.functions.columns import column
from riskloom.llm.families import find_family_members
from riskloom.llm.removal import text_id, without
from riskloom.llm.shingle_sets import build_frequency_ordered_sets
from riskloom.llm.tiles import find_all_links, find_components
from riskloom.operators.reshape import union_by_name
from riskloom.operators.running_totals import running_totals
from riskloom.sources.storage import materialize_as_parquet

# A block has ``block_size`` slots. A set with more shingles than this occupies multiple slots.
_SHINGLES_PER_SLOT = 1024


def jaccard_classes(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
    count_links: bool = True,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``n_links`` for each input row.

    Words are split on ASCII whitespace, with A-Z lowercased. A text's shingle set is its distinct
    n-grams of ``shingle_size`` words, or the whole word sequence if it is shorter. Two rows are
    linked if their sets' Jaccard similarity is at least ``threshold``. ``n_links`` counts the other
    rows linked to a row, and ``component_id`` is the smallest ``doc_id`` in its connected component.
    Disabling ``count_links`` omits ``n_links`` and is much cheaper for huge near-duplicate families.

    A text that is null or has no words has an empty set and no links. Rows are compared by text, so
    duplicate rows are linked, while a shared id alone creates no link. Rows with a null id can be
    linked but never supply the component id. Other columns are ignored, and empty input produces an
    empty result.
    """
    rows = _assign_components(docs, shingle_size, threshold, block_size, count_links)
    return rows.select(
        "doc_id", "n_shingles", "component_id", *["n_links"] * count_links
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    block_size: int = 512,
) -> DataFrame:
    """Keep one row per ``jaccard_classes`` component, preserving all columns.

    The row with the smallest ``doc_id`` is kept, with nulls sorted last and ties broken by content
    hash. Rows without words have no links, so they are all kept.
    """
    rows = _assign_components(
        docs, shingle_size, threshold, block_size, count_links=False
    )
    root_counts = materialize_as_parquet(
        rows.where("root IS NOT NULL")
        .groupBy(struct("doc_id", "text_id").alias("key"))
        .agg(count_if(expr("node = root")).alias("n_first"))
    )
    join_key = struct(
        col("doc_id").cast("long").alias("doc_id"), text_id().alias("text_id")
    )
    unique_docs = without(docs, join_key, root_counts.where("n_first != 1"))
    duplicate_keys = root_counts.where("n_first > 1")
    if duplicate_keys.isEmpty():
        return unique_docs
    # If several rows share a root's id and text, all were removed above. Restore one per key.
    keyed_docs = docs.select(
        join_key.alias("key"), struct(*map(column, docs.columns)).alias("row")
    )
    min_hash_row = min_by("row", xxhash64(col("row").cast("string"))).alias("row")
    restored_docs = (
        keyed_docs.join(duplicate_keys, "key", "semi").groupBy("key").agg(min_hash_row)
    )
    return unique_docs.union(restored_docs.select("row.*"))


def _assign_components(
    docs: DataFrame,
    shingle_size: int,
    threshold: float,
    block_size: int,
    count_links: bool,
) -> DataFrame:
    if not 0 < threshold <= 1:
        raise ValueError("The threshold must be above 0 and at most 1")
    exact_threshold = Fraction(threshold).limit_denominator(1_000_000)
    texts = materialize_as_parquet(
        build_frequency_ordered_sets(docs, shingle_size, exact_threshold)
    )
    # Fall back to text_id so that exact duplicates of a text with no other links share a set.
    text_metadata = texts.selectExpr(
        "text_id", "n_shingles", "coalesce(set_id, text_id) AS set_id"
    )
    doc_keys = docs.select(col("doc_id").cast("long"), text_id().alias("text_id"))
    rows = materialize_as_parquet(doc_keys.join(text_metadata, "text_id")).withColumn(
        "node", expr("struct(doc_id IS NULL AS unnamed, doc_id, text_id)")
    )
    sets = materialize_as_parquet(
        rows.where("n_shingles > 0")
        .groupBy("set_id")
        .agg(F.min("node").alias("node"), count("*").alias("n_rows"))
        .where("n_rows > 1 OR set_id != node.text_id")
    )

    join_blocks = find_all_links if count_links else find_components
    blocks = _assign_blocks(
        sets, texts, exact_threshold, block_size, by_family=count_links
    )
    intra_set_links = sets.selectExpr(
        "set_id", "node", "node AS root", "n_rows - 1 AS n_links"
    )
    components = materialize_as_parquet(
        union_by_name(intra_set_links, join_blocks(blocks, exact_threshold, block_size))
        .groupBy("node")
        .agg(
            F.max("set_id").alias("set_id"),
            F.min("root").alias("root"),
            F.sum("n_links").alias("n_links"),
        )
        .drop("node")
    )
    return rows.join(components, "set_id", "left").withColumns(
        {
            "component_id": coalesce("root.doc_id", "doc_id"),
            "n_links": zeroifnull("n_links"),
        }
    )


def _assign_blocks(
    sets: DataFrame,
    texts: DataFrame,
    threshold: Fraction,
    block_size: int,
    by_family: bool,
) -> DataFrame:
    """Assign a unique ``slot`` and a ``block`` to each set that could have a link.

    With ``by_family``, members of a family larger than a block are contiguous and sorted by slack.
    """
    candidates = texts.where("set_id IS NOT NULL")
    sizes = candidates.selectExpr(
        "text_id",
        "locality",
        f"ceil(n_shingles / {_SHINGLES_PER_SLOT}) AS slots",
        "0 AS corpus",
    )
    if by_family:
        sizes = sizes.join(
            find_family_members(candidates, threshold, block_size), "text_id", "left"
        )
        sizes = sizes.withColumn("locality", coalesce("centre_locality", "locality"))
    else:
        sizes = sizes.selectExpr("*", "bigint(NULL) AS centre", "bigint(NULL) AS slack")
    sets_with_sizes = sets.select("node", "n_rows", "node.text_id").join(
        sizes, "text_id"
    )
    sort_columns = ["locality", "centre", "slack", "text_id"]
    slot_offsets = running_totals(sets_with_sizes, ["corpus"], sort_columns, ["slots"])
    return materialize_as_parquet(
        slot_offsets.selectExpr(
            "text_id", "node", "n_rows", "centre", "slack", "slots_before AS slot"
        )
        .join(candidates.select("text_id", "n_shingles", "shared"), "text_id")
        .withColumn("block", expr(f"slot DIV {block_size:d}"))
        .drop("text_id")
    )
