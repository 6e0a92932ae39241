"""Tests for the Jaccard similarity join and its stages against brute-force results."""

import random
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import Ragged
from riskloom.llm.components import connected_components
from riskloom.llm.jaccard_join import drop_near_duplicates, jaccard_classes
from riskloom.llm.jobs_sql import NEAR_DUPLICATE_CLASSES
from riskloom.llm.prefix_filter import similar_pairs
from riskloom.llm.shingle_sets import build_frequency_ordered_sets
from riskloom.sources.tables import read_table, create_local_table
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words,
    write_corpus,
)
from tests.support import (
    assert_matches_sql,
    assert_same_rows,
    shuffle_write_bytes,
    sql_rows,
)


def generate_near_duplicate_chains(seed: int) -> list[str | None]:
    """Generate clusters where each text is a small edit of an earlier one, with a common footer."""
    rng = random.Random(seed)
    footer, texts = words(rng, 12), []
    for size in (1, 2, 5, 30, 90):
        cluster = [words(rng, rng.randint(30, 90))]
        while len(cluster) < size:
            edited = list(rng.choice(cluster))
            pos = rng.randrange(len(edited))
            edited[pos : pos + rng.randint(0, 2)] = words(rng, rng.randint(0, 2))
            cluster.append(edited)
        texts += [" ".join(member + footer) for member in cluster]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "ONE\n",
        texts[40].upper(),
        texts[41].replace(" ", "\t "),
    ]
    rng.shuffle(texts)
    return texts


@settings(deadline=None, database=None, derandomize=True, max_examples=300)
@given(
    st.lists(
        st.tuples(st.sets(st.integers(0, 13), min_size=1), st.integers(0, 2)),
        min_size=1,
    ),
    st.fractions(Fraction(1, 10), 1, max_denominator=10),
)
def test_similar_pairs_has_no_false_negatives_or_positives(entries, threshold):
    shared = [sorted(members) for members, _ in entries]
    sizes = np.array([len(members) + n_unique for members, n_unique in entries])
    sets = Ragged.from_lengths(np.concatenate(shared), [*map(len, shared)])
    expected = [
        (x, y)
        for x in range(len(sets))
        for y in range(x)
        if (n := len(entries[x][0] & entries[y][0]))
        >= threshold * int(sizes[x] + sizes[y] - n)
    ]
    assert (
        list(zip(*similar_pairs(sets, sizes, np.arange(len(sets)), threshold)))
        == expected
    )


@pytest.mark.parametrize("block_size", [1, 7, 512])
def test_clusters_and_link_counts_match_brute_force_for_any_block_size(
    spark, tmp_path, block_size
):
    rows = [
        (i, text, None, None, None)
        for i, text in enumerate(generate_near_duplicate_chains(block_size))
    ]
    folder = write_corpus(tmp_path, {"documents": rows})
    docs = read_table(spark, folder, "documents").repartition(3)
    assert_matches_sql(
        jaccard_classes(docs, block_size=block_size), NEAR_DUPLICATE_CLASSES, folder
    )
    root_ids = sql_rows(
        f"SELECT DISTINCT component_id FROM ({NEAR_DUPLICATE_CLASSES})", folder
    )
    assert_same_rows(
        drop_near_duplicates(docs, block_size=block_size).select("doc_id"), root_ids
    )


def test_threshold_is_inclusive_for_very_long_texts(spark):
    tokens = [f"w{i}" for i in range(125_006)]
    texts = [" ".join(tokens[: n + 4]) for n in (80_000, 100_000, 125_001)]
    actual = collect_sorted_by_id(jaccard_classes(documents(spark, texts)))
    assert actual == [(0, 80_000, 0, 1), (1, 100_000, 0, 1), (2, 125_001, 2, 0)]


def test_connects_large_cluster_without_pairwise_comparison(spark):
    original = [f"w{i}" for i in range(100)]
    variants = [
        [*original[: n % 100], f"own{n}", *original[n % 100 + 1 :]] for n in range(3000)
    ]
    docs = documents(spark, map(" ".join, [*variants, original]))
    bytes_before = shuffle_write_bytes(spark)
    clusters = jaccard_classes(docs, block_size=16, count_links=False)
    assert clusters.groupBy("component_id").count().collect() == [(0, 3001)]
    # Replicating each set to every block would shuffle several hundred megabytes.
    assert shuffle_write_bytes(spark) - bytes_before < 20 << 20


def test_counts_links_in_large_cluster_without_pairwise_comparison(spark):
    original = [f"w{i}" for i in range(100)]
    variants = [
        [*original[: n % 100], f"own{n}", *original[n % 100 + 1 :]] for n in range(2000)
    ]
    docs = documents(spark, map(" ".join, [*variants, original, original]))
    bytes_before = shuffle_write_bytes(spark)
    clusters = jaccard_classes(docs, block_size=16)
    assert clusters.groupBy("component_id", "n_links").count().collect() == [
        (0, 2001, 2002)
    ]
    assert shuffle_write_bytes(spark) - bytes_before < 6 << 20


def test_large_clusters_with_mixed_similarity_match_brute_force(spark, tmp_path):
    rng, texts = random.Random(5), []
    for original in (words(rng, 150), words(rng, 110)):
        for _ in range(170):
            edited = list(original)
            for pos in rng.sample(range(len(original) - 5), rng.randint(0, 4)):
                edited[pos : pos + 1] = rng.choice(
                    [[], ["x"], ["x", "y"], [f"own{len(texts)}"]]
                )
            texts += [" ".join(edited)] * rng.choice([1, 1, 1, 2])
    rows = [(i, text, None, None, None) for i, text in enumerate(texts)]
    folder = write_corpus(tmp_path, {"documents": rows})
    clusters = jaccard_classes(read_table(spark, folder, "documents"), block_size=70)
    assert_matches_sql(clusters, NEAR_DUPLICATE_CLASSES, folder)


def test_shared_boilerplate_produces_no_candidates(spark):
    rng = random.Random(2)
    boilerplate = generate_text(rng, 60)
    docs = documents(
        spark, [f"{boilerplate} u{n} {generate_text(rng, 30)}" for n in range(200)]
    )
    sets = build_frequency_ordered_sets(docs, 5, Fraction(4, 5), chunk_bytes=10_000)
    assert sets.selectExpr("count(*)", "count(shared)").first() == (200, 0)


def test_connected_components_of_shuffled_chain_and_star(spark):
    chain = random.Random(3).sample(range(60), 60)
    edges = [
        *zip(chain, chain[1:]),
        *((200, leaf) for leaf in range(100, 140)),
        (7, 7),
        (300, 300),
    ]
    roots = connected_components(
        create_local_table(spark, edges + edges[:5], "a long, b long")
    )
    expected = [(n, 0) for n in range(1, 60)] + [
        (n, 100) for n in [*range(101, 140), 200]
    ]
    assert_same_rows(roots, expected)


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    rows = [
        *[
            (3, "a b", "x"),
            (3, "a b", "x"),
            (3, "A B", "y"),
            (4, "a b", "z"),
            (None, "a b", "n"),
        ],
        *[
            (None, "c", "x"),
            (None, "c", "x"),
            (4, "d", "x"),
            (5, "", "x"),
            (5, "", "x"),
        ],
    ]
    deduplicated = drop_near_duplicates(
        create_local_table(spark, rows, "doc_id int, text string, key string")
    )
    assert deduplicated.dtypes == [
        ("doc_id", "int"),
        ("text", "string"),
        ("key", "string"),
    ]
    expected = [(3, "a b"), (None, "c"), (4, "d"), (5, ""), (5, "")]
    assert_same_rows(deduplicated.selectExpr("doc_id", "lower(text)"), expected)
