"""Tests for SimHash windows, the Hamming index and leak detection against brute-force results."""

import math
import random
from collections import Counter

import numpy as np
import pytest

from riskloom.llm.decontamination import find_leaks, window_size
from riskloom.llm.simhash import HammingIndex, window_fingerprints
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words,
)


def make_benchmark_items(spark, texts):
    return documents(spark, texts).withColumnRenamed("doc_id", "item_id")


def shingle_set(sequence: list[str]) -> set[tuple]:
    return {tuple(sequence[i : i + 5]) for i in range(len(sequence) - 4)}


@pytest.mark.parametrize("sizes", [[1, 13, 255], [7, 301]])
def test_fingerprint_is_bitwise_majority_of_window(sizes):
    hashes = np.random.default_rng(1).integers(0, 2**64, 9000, np.uint64)
    hashes[500:1000] = hashes[0]
    shifts = np.arange(64, dtype=np.uint64)
    bits = (hashes[:, None] >> shifts) & np.uint64(1)
    for size, actual in zip(sizes, window_fingerprints(hashes, sizes)):
        votes = np.lib.stride_tricks.sliding_window_view(bits, size, axis=0).sum(axis=2)
        assert np.array_equal(
            actual, ((2 * votes > size).astype(np.uint64) << shifts).sum(axis=1)
        )


@pytest.mark.parametrize("radius", [0, 3, 7, 10])
def test_hamming_index_returns_each_pair_within_radius_once(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 300, np.uint64)
    flip_masks = [
        sum(1 << int(bit) for bit in rng.choice(64, n % 14, False)) for n in range(3000)
    ]
    queries = np.tile(fingerprints, 10) ^ np.array(flip_masks, np.uint64)
    distances = np.bitwise_count(queries[:, None] ^ fingerprints)
    expected = [
        (*pair, distances[pair]) for pair in zip(*np.nonzero(distances <= radius))
    ]
    batches = HammingIndex.build(fingerprints, radius).search(queries)
    assert sorted(entry for batch in batches for entry in zip(*batch)) == expected


def test_window_size_covers_most_of_item():
    assert all(0.75 * n <= window_size(n) <= n for n in range(5, 3000))


@pytest.mark.parametrize("index_bytes", [8000, 1 << 26], ids=["in_parts", "whole"])
def test_detects_copied_items_at_any_offset(spark, index_bytes):
    rng = random.Random(4)
    items = [generate_text(rng, n) for n in (5, 6, 12, 16, 40, 59, 400)]
    paddings = [(0, 0), (0, 30), (30, 0), (70_000, 9)]
    cases = [
        (item_id, before, after)
        for item_id in range(len(items))
        for before, after in paddings
    ]
    prefix = words(rng, 70_000, "es")
    texts = [
        " ".join(
            [
                *prefix[:before],
                items[item_id].upper().replace(" ", ",\n"),
                *words(rng, after),
            ]
        )
        for item_id, before, after in cases
    ]
    item_halves = [items[4][: len(items[4]) // 2], items[4][len(items[4]) // 2 :]]
    docs = documents(spark, [*texts, *item_halves, *EDGE_CASE_TEXTS], n_partitions=1)
    rows = collect_sorted_by_id(
        find_leaks(
            docs,
            make_benchmark_items(spark, [*items, "one", None]),
            index_bytes=index_bytes,
        )
    )
    for row, (item_id, before, _) in zip(rows, cases):
        assert row.leaks == [(item_id, before, len(items[item_id].split()), 1.0, 0)]
    other_leaks = [(row.text, row.leaks) for row in rows[len(cases) :] if row.leaks]
    assert other_leaks == [("one", [(len(items), 0, 1, 1.0, 0)])]


def test_detects_edited_items_with_exact_similarity(spark):
    rng = random.Random(5)
    boilerplate = "which of the following best describes the passage".split()
    items = [boilerplate + words(rng, rng.randint(20, 70)) for _ in range(150)]
    texts = []
    for item in items:
        edited = list(item)
        edited[rng.randrange(len(edited))] = "changed"
        texts.append(words(rng, 20, "fr") + edited + words(rng, 20, "fr"))
    counts = Counter(shingle for item in items for shingle in shingle_set(item))

    def sum_weights(shingles: set) -> float:
        return sum(math.log(1 + len(items) / counts[shingle]) for shingle in shingles)

    scores = [
        sum_weights(shingle_set(item) & shingle_set(text))
        / sum_weights(shingle_set(item))
        for item, text in zip(items, texts)
    ]
    docs = documents(spark, map(" ".join, [*texts, boilerplate + words(rng, 50)]))
    *rows, boilerplate_only = collect_sorted_by_id(
        find_leaks(docs, make_benchmark_items(spark, map(" ".join, items)))
    )
    leaks = {row.doc_id: leak for row in rows for leak in row.leaks}
    for doc_id, leak in leaks.items():
        assert (leak.item_id, leak.similarity) == (
            doc_id,
            pytest.approx(scores[doc_id], abs=1e-3),
        )
    assert len(leaks) >= 0.9 * sum(score >= 0.8 for score in scores) > 100
    assert not boilerplate_only.leaks


def exact_containment_scores(
    items: list[list[str]], texts: list[list[str]], threshold: float
) -> dict:
    """Return the weighted shingle containment of each (text, item) pair meeting ``threshold``."""
    item_sets = [shingle_set(item) for item in items]
    counts = Counter(shingle for item_set in item_sets for shingle in item_set)
    weights = {
        shingle: round(1000 * math.log1p(len(items) / n))
        for shingle, n in counts.items()
    }
    scores = {
        (doc_id, item_id): sum(map(weights.get, item_set & doc_set))
        / sum(map(weights.get, item_set))
        for doc_id, doc_set in enumerate(map(shingle_set, texts))
        for item_id, item_set in enumerate(item_sets)
    }
    return {pair: score for pair, score in scores.items() if score >= threshold}


def find_leaks_by_pair(
    spark, items: list[list[str]], texts: list[list[str]], **options
) -> dict:
    docs = documents(spark, map(" ".join, texts))
    benchmark = make_benchmark_items(spark, map(" ".join, items))
    rows = find_leaks(docs, benchmark, **options).collect()
    return {(row.doc_id, leak.item_id): leak for row in rows for leak in row.leaks}


@pytest.mark.parametrize("threshold", [0.5, 0.8])
def test_detects_all_truncated_or_reworded_items_above_threshold(spark, threshold):
    # The items and their modified copies are synthetic test data.
    rng = random.Random(6)
    boilerplate = words(rng, 8)
    items = [boilerplate + words(rng, n) for n in range(6, 70)]
    copies = []
    for item in items:
        n_kept = math.ceil(0.85 * len(item))
        pos = rng.randrange(len(item) - 2)
        copies += [
            item[:n_kept],
            item[-n_kept:],
            item[:pos] + words(rng, 3, "de") + item[pos + 3 :],
        ]
    texts = [
        *copies,
        *(words(rng, 20, "fr") + copy + words(rng, 20, "fr") for copy in copies),
    ]
    expected = exact_containment_scores(items, texts, threshold)
    leaks = find_leaks_by_pair(spark, items, texts, threshold=threshold)
    assert len(expected) > 250
    assert {pair: leak.similarity for pair, leak in leaks.items()} == expected


def test_detects_items_with_inserted_words(spark):
    # The items and the words inserted into their copies are synthetic test data.
    rng = random.Random(7)
    items = [words(rng, n) for n in range(20, 60)]
    texts = []
    for item in items:
        for n_inserted in (1, 5, 10, 500):
            pos = rng.randint(5, len(item) - 5)
            copy = item[:pos] + words(rng, n_inserted, "de") + item[pos:]
            texts.append(words(rng, 20, "fr") + copy + words(rng, 20, "fr"))
    expected = exact_containment_scores(items, texts, 0.8)
    leaks = find_leaks_by_pair(spark, items, texts)
    assert 100 < len(expected) < len(texts)
    assert {pair: leak.similarity for pair, leak in leaks.items()} == expected
    for (doc_id, _), leak in leaks.items():
        assert (leak.first_word, leak.n_words) == (20, len(texts[doc_id]) - 40)


def test_reports_first_shortest_span_covering_all_shared_shingles(spark):
    rng = random.Random(8)
    items = [rng.choices("ab", k=rng.randint(5, 14)) for _ in range(12)]
    texts = [rng.choices("ab", k=rng.randint(5, 60)) for _ in range(30)]
    leaks = find_leaks_by_pair(spark, items, texts)
    assert (
        leaks.keys() == exact_containment_scores(items, texts, 0.8).keys()
        and len(leaks) > 50
    )
    for (doc_id, item_id), leak in leaks.items():
        text = texts[doc_id]
        shared = shingle_set(text) & shingle_set(items[item_id])
        assert (leak.first_word, leak.n_words) == next(
            (start, n)
            for n in range(5, len(text) + 1)
            for start in range(len(text) - n + 1)
            if shared <= shingle_set(text[start : start + n])
        )


@pytest.mark.parametrize("index_bytes", [300, 1 << 26], ids=["in_parts", "whole"])
def test_item_shorter_than_shingle_requires_full_match(spark, index_bytes):
    items = [list(item) for item in ("a", "bc", "def", "ghij", "ghijk", "?")]
    texts = [
        list(text)
        for text in ("a", "xbc", "defx", "xxghijkbc", "cb", "dexf", "ghi", "j?")
    ]
    leaks = find_leaks_by_pair(spark, items, texts, index_bytes=index_bytes)
    expected_offsets = {
        (0, 0): 0,
        (1, 1): 1,
        (2, 2): 0,
        (3, 1): 7,
        (3, 3): 2,
        (3, 4): 2,
    }
    assert leaks == {
        (doc_id, item_id): (item_id, offset, len(items[item_id]), 1.0, 0)
        for (doc_id, item_id), offset in expected_offsets.items()
    }
