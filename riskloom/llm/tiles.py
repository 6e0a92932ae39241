"""Block-based set similarity join on prefix shingles, without materializing pairs of sets.

Two blocks that share a prefix shingle form a tile, and each contributes only its candidate sets.
Each pair of sets therefore maps to exactly one tile, and tile size is bounded regardless of the
number of near-duplicates. Each tile outputs link counts and a spanning forest.

``blocks`` is a materialized table of sets: ``node``, ``n_rows``, ``n_shingles``, the ``shared``
keys, a unique ``slot``, its ``block`` of ``block_size`` slots, and ``centre`` and ``slack``, which
are null for sets that belong to no family (see ``families``).
"""

from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, expr, struct

from riskloom.llm.arrays import Ragged
from riskloom.llm.components import connected_components
from riskloom.llm.families import guaranteed_links
from riskloom.llm.prefix_filter import similar_pairs
from riskloom.llm.shingle_sets import prefix_shingles
from riskloom.operators.reshape import union_by_name
from riskloom.sources.storage import materialize_as_parquet


def find_all_links(
    blocks: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Find all similarity links and return rows of ``node``, ``root`` and ``n_links``.

    A node may have several rows; aggregate them with the minimum root and the sum of links. Links
    guaranteed by a family's slack values are counted without comparison. Every other candidate pair
    is compared once.
    """
    postings = _build_postings(_prefixes(blocks, threshold), block_size)
    assignments = _assign_candidate_tiles(
        postings, postings, "a.block < b.block", block_size
    ).union(_diagonal_tiles(blocks))
    forests = union_by_name(
        _compute_links(assignments, blocks, threshold),
        materialize_as_parquet(guaranteed_links(blocks)),
    )
    return union_by_name(forests, connected_components(forests.select("node", "root")))


def find_components(
    blocks: DataFrame, threshold: Fraction, block_size: int
) -> DataFrame:
    """Return ``node`` and ``root`` as in ``find_all_links``, skipping already connected pairs.

    The first pass compares each set with its own block and the leader of each of its prefix
    shingles, which connects a cluster of near-duplicates in linear time. The second pass compares
    only the sets not yet connected to a shingle's leader with the other sets that have that
    shingle. ``centre`` must be null for every set.
    """
    prefixes = _prefixes(blocks, threshold)
    cross_block_flags = prefixes.groupBy("shingle").agg(
        expr("min(block) < max(block) AS crosses")
    )
    # Materialize both sides of each shingle join so that AQE can split skewed partitions.
    prefixes = materialize_as_parquet(
        prefixes.join(
            materialize_as_parquet(cross_block_flags.where("crosses")), "shingle"
        )
    )
    leader_expr = F.max(struct("typical", "slot", "block")).alias("leader")
    leaders = materialize_as_parquet(prefixes.groupBy("shingle").agg(leader_expr))
    with_leaders = materialize_as_parquet(prefixes.join(leaders, "shingle"))
    leader_assignments = with_leaders.where("block != leader.block").selectExpr(
        "explode(array(slot, leader.slot))",
        "least(block, leader.block)",
        "greatest(block, leader.block)",
    )
    forests = _compute_links(
        _diagonal_tiles(blocks).union(leader_assignments.distinct()), blocks, threshold
    )
    roots = connected_components(forests.select("node", "root"))

    component_ids = blocks.join(roots, "node", "left").selectExpr(
        "slot", "xxhash64(nvl(root, node))"
    )
    followers = materialize_as_parquet(
        with_leaders.where("slot != leader.slot")
        .join(component_ids.toDF("slot", "family"), "slot")
        .join(
            component_ids.toDF("leading_slot", "leading_family"),
            expr("leader.slot = leading_slot"),
        )
    )
    unconnected_postings = _build_postings(
        followers.where("family != leading_family"), block_size
    )
    assignments = _assign_candidate_tiles(
        unconnected_postings,
        _build_postings(followers, block_size),
        "a.block != b.block",
        block_size,
    )
    extra_links = _compute_links(assignments, blocks, threshold)
    return (
        roots
        if extra_links.isEmpty()
        else connected_components(roots.union(extra_links.drop("n_links")))
    )


def _prefixes(blocks: DataFrame, threshold: Fraction) -> DataFrame:
    return prefix_shingles(blocks, threshold, "slot", "block", "centre", "slack")


def _build_postings(prefixes: DataFrame, block_size: int) -> DataFrame:
    """Build a posting per shingle and block: a bitmap of the matching sets and their size bounds.

    If all the sets are in one family, the posting also has its ``centre`` and their ``least_slack``.
    """
    bit_position = f"int(slot % {block_size:d})"
    word_exprs = [
        expr(
            f"bit_or(if({bit_position} DIV 64 = {word}, shiftleft(1L, {bit_position} % 64), 0L))"
        )
        for word in _bitmap_words(block_size)
    ]
    is_single_family = "count(centre) = count(*) AND min(centre) = max(centre)"
    return prefixes.groupBy("shingle", "block").agg(
        array(*word_exprs).alias("bitmap"),
        F.min("n_needed").alias("least_needed"),
        F.max("n_shingles").alias("largest"),
        expr(f"if({is_single_family}, min(centre), NULL) AS centre"),
        F.min("slack").alias("least_slack"),
    )


def _bitmap_words(block_size: int) -> range:
    return range((block_size + 63) // 64)


def _diagonal_tiles(blocks: DataFrame) -> DataFrame:
    return blocks.selectExpr("slot", "block AS low_block", "block AS high_block")


def _assign_candidate_tiles(
    left: DataFrame, right: DataFrame, condition: str, block_size: int
) -> DataFrame:
    """Assign each set's slot to every tile where it has candidate pairs to verify.

    Bitmaps are merged per tile first, so a set appears once per tile even if many shingles match.
    """
    sizes_compatible = "a.largest >= b.least_needed AND b.largest >= a.least_needed"
    needs_verification = (
        "(a.centre = b.centre AND a.least_slack + b.least_slack >= 0) IS NOT TRUE"
    )
    merged_words = [
        expr(f"bit_or(bitmap[{word}])") for word in _bitmap_words(block_size)
    ]
    is_bit_set = "place -> bit_get(bitmap[int(place DIV 64)], place % 64) = 1"
    return (
        left.alias("a")
        .join(
            right.alias("b"),
            expr(
                f"a.shingle = b.shingle AND {sizes_compatible} AND {needs_verification} AND {condition}"
            ),
        )
        .selectExpr(
            "least(a.block, b.block) AS low_block",
            "greatest(a.block, b.block) AS high_block",
            "inline(array(struct(a.block, a.bitmap), struct(b.block, b.bitmap)))",
        )
        .groupBy("low_block", "high_block", "block")
        .agg(array(*merged_words).alias("bitmap"))
        .withColumn(
            "place",
            expr(f"explode(filter(sequence(0, {block_size - 1:d}), {is_bit_set}))"),
        )
        .selectExpr(
            f"block * {block_size:d} + place AS slot", "low_block", "high_block"
        )
    )


def _compute_links(
    assignments: DataFrame, blocks: DataFrame, threshold: Fraction
) -> DataFrame:
    def process_tile(tile: pa.Table) -> pa.Table:
        return _link_tile(tile, threshold)

    node_type = blocks.schema["node"].dataType.simpleString()
    tiles = assignments.join(blocks, "slot").groupBy("low_block", "high_block")
    return materialize_as_parquet(
        tiles.applyInArrow(
            process_tile, f"node {node_type}, root {node_type}, n_links long"
        )
    )


def _link_tile(tile: pa.Table, threshold: Fraction) -> pa.Table:
    """Return the tile-local component root and linked row count for each linked set in the tile."""
    tile = tile.sort_by("slot")
    row_indices = np.arange(len(tile))
    n_low = np.count_nonzero(tile["block"].to_numpy() < tile["high_block"][0].as_py())
    n_partners = np.where(row_indices < n_low, 0, n_low) if n_low else row_indices
    sets = Ragged.from_arrow(tile["shared"])
    sizes = tile["n_shingles"].to_numpy()
    left, right = _drop_guaranteed_links(
        tile, *similar_pairs(sets, sizes, n_partners, threshold)
    )

    sources = np.concatenate([left, right])
    targets = np.concatenate([right, left])
    n_links = np.zeros(len(tile), np.int64)
    np.add.at(n_links, sources, tile["n_rows"].to_numpy()[targets])
    # Root each tree at its smallest node, so a component contained in one tile is already final.
    nodes = tile["node"].combine_chunks()
    node_order = pc.sort_indices(
        nodes, [(field.name, "ascending") for field in nodes.type]
    ).to_numpy()
    labels = np.argsort(node_order)
    while (labels[sources] != labels[targets]).any():
        np.minimum.at(labels, sources, labels[targets])
        labels = labels[node_order[labels]]
    forest = pa.table(
        {"node": nodes, "root": nodes.take(node_order[labels]), "n_links": n_links}
    )
    return forest.filter(n_links > 0)


def _drop_guaranteed_links(
    tile: pa.Table, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Drop the links already counted by ``guaranteed_links``."""
    centres, slacks = (
        tile[name].fill_null(-1).to_numpy() for name in ("centre", "slack")
    )
    is_uncounted = (centres[left] != centres[right]) | (
        slacks[left] + slacks[right] < 0
    )
    return left[is_uncounted], right[is_uncounted]
