"""Detect benchmark contamination in training documents.

Every document shingle is looked up in a benchmark index. A document containing one of an item's
rarest shingles becomes a candidate and is verified by exact weighted overlap. This prefix filter
indexes enough shingles that a document with none of them cannot reach the threshold. The corpus is
read once and never shuffled.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    concat,
    count,
    explode,
    pmod,
    sort_array,
    struct,
    xxhash64,
)

from riskloom.llm.arrays import (
    Ragged,
    balanced_slices,
    find,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    struct_of,
)
from riskloom.llm.columns import with_fields
from riskloom.llm.simhash import window_fingerprints
from riskloom.llm.words import split_normalized_words, mix64, shingles
from riskloom.llm.workers import apply_text_udf
from riskloom.sources.storage import materialize_as_parquet

_LEAK = "struct<item_id long, first_word long, n_words long, similarity double, distance long>"
_LEAKS = f"array<{_LEAK}>"

_INTEGER_FIELDS = ("text", "item", "first_word", "n_words", "distance")
_MATCH = np.dtype(
    [*((name, np.int64) for name in _INTEGER_FIELDS), ("similarity", np.float64)]
)

_SLICE_BYTES = 2 << 20
_WORDS_PER_BATCH = 1 << 18
_INDEX_BYTES_PER_WORD = 56

# Integer pairs are packed as ``high << 32 | low`` into a composite key for sorting and searching.
_LOW_32_MASK = 0xFFFFFFFF


class _Hits(NamedTuple):
    """Benchmark shingles found in texts: sorted (text, shingle) keys and their word positions."""

    cells: np.ndarray
    places: Ragged


@dataclass(frozen=True)
class _BenchmarkIndex:
    """Search index over benchmark items. A shingle's ID is its index in the sorted ``hashes``.

    ``occupied`` is a bitmap over the low hash bits that avoids most lookups. ``sets`` holds each
    item's shingle IDs, and ``leads`` is an inverted index from shingle ID to candidate items.
    """

    item_ids: pa.Array
    words: Ragged
    hashes: np.ndarray
    occupied: np.ndarray
    weights: np.ndarray
    sets: Ragged
    leads: Ragged
    total_weights: np.ndarray
    shingle_sizes: np.ndarray
    threshold: float


def find_leaks(
    docs: DataFrame,
    benchmark: DataFrame,
    shingle_size: int = 5,
    threshold: float = 0.8,
    index_bytes: int = 64 << 20,
) -> DataFrame:
    """Add a ``leaks`` column listing the ``benchmark`` items (``item_id``, ``text``) in each text.

    A leak's ``similarity`` is the fraction of the item's shingle weight present in the text,
    regardless of gaps between the shingles. Every item that reaches ``threshold`` is reported.
    Shingles have IDF weight ``ln(1 + items / items with the shingle)``, which downweights benchmark
    boilerplate. Case and punctuation are ignored. Each leak also includes the shortest span with
    all shared shingles (zero-based ``first_word``, ``n_words``) and its SimHash ``distance`` from
    the item.

    The benchmark is sized and broadcast in shards of about ``index_bytes``, one pass per shard.

    An item shorter than ``shingle_size`` is treated as one shingle and matches wherever its words
    appear consecutively, so a single common word matches many texts. Null or empty texts and items
    never match. Duplicate documents get the same result, and items are deduplicated. Ties between
    shortest spans resolve to the earliest. An existing ``leaks`` column is overwritten.
    """
    spark = docs.sparkSession
    schema = "struct<words array<long>, shingles array<long>>"
    distinct_items = benchmark.select(col("item_id").cast("long"), "text").distinct()
    items = materialize_as_parquet(
        with_fields(
            distinct_items, apply_text_udf(spark, _hash_items, shingle_size, schema)
        )
        .where(F.size("words") > 0)
        .select(
            "item_id", "words", "shingles", xxhash64("item_id", "text").alias("draw")
        )
    )
    item_bytes = _INDEX_BYTES_PER_WORD * F.size("words").cast("long")
    n_items, n_bytes = items.select(count("*"), F.sum(item_bytes)).first()
    n_shards = math.ceil((n_bytes or 0) / index_bytes)
    postings = items.select(explode("shingles").alias("shingle"), "draw")

    result = docs.withColumn("leaks", array().cast(_LEAKS))
    for shard in range(n_shards):
        in_shard = pmod("draw", n_shards) == shard
        counts = postings.groupBy("shingle").agg(
            count("*").alias("n"), F.max(in_shard).alias("needed")
        )
        shard_items = items.where(in_shard).toArrow()
        if not shard_items.num_rows:
            continue
        shared_counts = counts.where("needed AND n > 1").toArrow().sort_by("shingle")
        index = _build_benchmark_index(
            shard_items, shared_counts, n_items, shingle_size, threshold
        )
        shard_leaks = apply_text_udf(spark, _search, index, _LEAKS, _SLICE_BYTES)
        # Materialize the intermediate result so a task never holds two shards in memory.
        result = materialize_as_parquet(result) if shard else result
        all_leaks = sort_array(concat("leaks", shard_leaks))
        result = with_fields(result, struct(all_leaks.alias("leaks")))
    return result


def window_size(n_words: int) -> int:
    """Round ``n_words`` down to a window size from a sequence of odd sizes about 25% apart.

    Bucketing sizes keeps the work per word logarithmic in the range of item lengths.
    """
    size = 1
    while (next_size := max(size + 2, int(1.25 * size) | 1)) <= n_words:
        size = next_size
    return size


def _hash_items(shingle_size: int, texts: pa.StringArray) -> pa.StructArray:
    words = split_normalized_words(texts).hashes()
    sets = shingles(words, shingle_size).sorted_distinct()
    # Shingle a short item at its own length so its hash matches the same words in a longer text.
    for size in range(1, shingle_size):
        short_items = np.flatnonzero(words.lengths == size)
        sets.values[sets.offsets[short_items]] = shingles(
            words.take(short_items), size
        ).values
    return struct_of(
        words=Ragged(words.values.view(np.int64), words.offsets).to_lists(),
        shingles=Ragged(sets.values.view(np.int64), sets.offsets).to_lists(),
    )


def _build_benchmark_index(
    items: pa.Table,
    shared_counts: pa.Table,
    n_items: int,
    shingle_size: int,
    threshold: float,
) -> _BenchmarkIndex:
    words = Ragged.from_arrow(items["words"])
    sets = Ragged.from_arrow(items["shingles"])
    hashes, shingle_ids = np.unique(sets.values, return_inverse=True)
    sets = Ragged(shingle_ids.astype(np.int32), sets.offsets)
    bitmap = np.zeros(8 << len(hashes).bit_length(), bool)
    bitmap[hashes & (len(bitmap) - 1)] = True
    doc_freqs = np.append(shared_counts["n"], 1)[
        find(shared_counts["shingle"].to_numpy(), hashes)
    ]
    # Use integer weights so rounding error cannot drop a match exactly at the threshold.
    weights = np.round(1000 * np.log1p(n_items / doc_freqs)).astype(np.int64)
    return _BenchmarkIndex(
        items["item_id"].combine_chunks(),
        Ragged(words.values.view(np.uint64), words.offsets),
        hashes,
        bitmap,
        weights,
        sets,
        _build_prefix_index(sets, weights, threshold),
        Ragged(weights[sets.values], sets.offsets).sums(),
        np.minimum(words.lengths, shingle_size),
        threshold,
    )


def _build_prefix_index(sets: Ragged, weights: np.ndarray, threshold: float) -> Ragged:
    """Index each item by its top-weighted shingles until the rest cannot reach the threshold."""
    items = sets.owners()
    shingle_ids = sets.values[np.lexsort((-weights[sets.values], items))]
    cum_weights = lengths_to_offsets(weights[shingle_ids])
    starts = cum_weights[sets.offsets[items]]
    ends = cum_weights[sets.offsets[items + 1]]
    in_prefix = (ends - cum_weights[:-1]) / (ends - starts) >= threshold
    items = items[in_prefix]
    shingle_ids = shingle_ids[in_prefix]
    n_items = np.bincount(shingle_ids, minlength=len(weights))
    return Ragged.from_lengths(items[np.argsort(shingle_ids)], n_items)


def _search(benchmark: _BenchmarkIndex, texts: pa.StringArray) -> pa.ListArray:
    words = split_normalized_words(texts).hashes()
    hits = _find_hits(benchmark, words)
    batches = [np.empty(0, _MATCH)]
    for candidates in _generate_candidates(benchmark, hits):
        for matches in _verify_candidates(benchmark, hits, candidates):
            matches["distance"] = _min_hamming_distances(benchmark, words, matches)
            batches.append(matches)
    all_matches = np.concatenate(batches)
    leaks = struct_of(
        item_id=benchmark.item_ids.take(all_matches["item"]),
        first_word=all_matches["first_word"],
        n_words=all_matches["n_words"],
        similarity=all_matches["similarity"],
        distance=all_matches["distance"],
    )
    offsets = np.searchsorted(all_matches["text"], np.arange(len(texts) + 1))
    return pa.ListArray.from_arrays(pa.array(offsets, pa.int32()), leaks)


def _find_hits(benchmark: _BenchmarkIndex, words: Ragged) -> _Hits:
    sizes = np.unique(benchmark.shingle_sizes).tolist()
    occurrences = [
        _find_shingle_occurrences(benchmark, shingles(words, size)) for size in sizes
    ]
    keys, positions = map(np.concatenate, zip(*occurrences))
    order = np.argsort(keys, kind="stable")
    starts = np.flatnonzero(run_starts(keys[order]))
    return _Hits(
        keys[order[starts]], Ragged(positions[order], np.append(starts, len(keys)))
    )


def _find_shingle_occurrences(
    benchmark: _BenchmarkIndex, text_shingles: Ragged
) -> tuple[np.ndarray, np.ndarray]:
    """Return the (text, shingle) key and word position of each benchmark shingle occurrence."""
    hashes = text_shingles.values.view(np.int64)
    indices = np.flatnonzero(benchmark.occupied[hashes & (len(benchmark.occupied) - 1)])
    shingle_ids = find(benchmark.hashes, hashes[indices])
    indices = indices[shingle_ids >= 0]
    shingle_ids = shingle_ids[shingle_ids >= 0]
    text_ids = np.searchsorted(text_shingles.offsets, indices, "right") - 1
    return text_ids << 32 | shingle_ids, indices - text_shingles.offsets[text_ids]


def _generate_candidates(
    benchmark: _BenchmarkIndex, hits: _Hits
) -> Iterator[np.ndarray]:
    """Yield all distinct (text, item) pairs that could reach the threshold, in sorted batches."""
    text_ids = hits.cells >> 32
    shingle_ids = hits.cells & _LOW_32_MASK
    bounds = np.append(np.flatnonzero(run_starts(text_ids)), len(text_ids))
    n_postings = (
        benchmark.leads.offsets[shingle_ids + 1] - benchmark.leads.offsets[shingle_ids]
    )
    for text_slice in balanced_slices(
        Ragged(n_postings, bounds).sums(), _WORDS_PER_BATCH
    ):
        hit_slice = slice(bounds[text_slice.start], bounds[text_slice.stop])
        postings = benchmark.leads.take(shingle_ids[hit_slice])
        pairs = np.unique(
            text_ids[hit_slice][postings.owners()] << 32 | postings.values
        )
        candidates = np.zeros(len(pairs), _MATCH)
        candidates["text"], candidates["item"] = pairs >> 32, pairs & _LOW_32_MASK
        for batch in balanced_slices(
            benchmark.words.lengths[candidates["item"]], _WORDS_PER_BATCH
        ):
            yield candidates[batch]


def _verify_candidates(
    benchmark: _BenchmarkIndex, hits: _Hits, candidates: np.ndarray
) -> Iterator[np.ndarray]:
    """Yield batches of candidates that reach the threshold, with their similarity and span."""
    sets = benchmark.sets.take(candidates["item"])
    hit_idx = find(hits.cells, candidates["text"][sets.owners()] << 32 | sets.values)
    weights = Ragged(
        np.where(hit_idx >= 0, benchmark.weights[sets.values], 0), sets.offsets
    ).sums()
    candidates["similarity"] = weights / benchmark.total_weights[candidates["item"]]
    matched = np.flatnonzero(candidates["similarity"] >= benchmark.threshold)
    shared = Ragged(hit_idx, sets.offsets).where(hit_idx >= 0)
    n_hits = hits.places.offsets[shared.values + 1] - hits.places.offsets[shared.values]
    for batch in balanced_slices(
        Ragged(n_hits, shared.offsets).sums()[matched], _WORDS_PER_BATCH
    ):
        matches = candidates[matched[batch]]
        first, last = _shortest_spans(hits.places, shared.take(matched[batch]))
        matches["first_word"] = first
        matches["n_words"] = last - first + benchmark.shingle_sizes[matches["item"]]
        yield matches


def _shortest_spans(positions: Ragged, shared: Ragged) -> tuple[np.ndarray, np.ndarray]:
    """Return the first and last position of the shortest span covering each row of shingles."""
    hits = positions.take(shared.values)
    bounds = hits.offsets[shared.offsets]
    rows = Ragged(hits.values, bounds).owners()
    next_positions = np.roll(hits.values, -1)
    next_positions[hits.offsets[1:] - 1] = _LOW_32_MASK
    order = np.argsort(rows << 32 | hits.values)
    # A span must extend to every shingle's first occurrence, and to the next occurrence of any
    # shingle that appears before its start.
    min_ends = np.roll(next_positions[order], 1)
    min_ends[bounds[:-1]] = np.maximum.reduceat(
        hits.values[hits.offsets[:-1]], shared.offsets[:-1]
    )
    starts = hits.values[order]
    ends = np.maximum.accumulate(rows << 32 | min_ends) & _LOW_32_MASK
    best = np.lexsort((ends - starts, rows))[bounds[:-1]]
    return starts[best], ends[best]


def _min_hamming_distances(
    benchmark: _BenchmarkIndex, words: Ragged, matches: np.ndarray
) -> np.ndarray:
    """Return the minimum item-to-span Hamming distance over the first, middle and last windows."""
    items = benchmark.words.take(matches["item"])
    starts = words.offsets[matches["text"]] + matches["first_word"]
    lengths = matches["n_words"]
    sizes = np.array(
        [window_size(n) for n in np.minimum(lengths, items.lengths).tolist()]
    )
    distances = np.zeros(len(matches), np.int64)
    for size in np.unique(sizes).tolist():
        rows = np.flatnonzero(sizes == size)
        span_hashes = _fingerprints(words.values, starts[rows], lengths[rows], size)
        item_hashes = _fingerprints(
            items.values, items.offsets[rows], items.lengths[rows], size
        )
        distances[rows] = np.bitwise_count(span_hashes ^ item_hashes).min(axis=1)
    return distances


def _fingerprints(
    words: np.ndarray, starts: np.ndarray, lengths: np.ndarray, size: int
) -> np.ndarray:
    offsets = (starts[:, None] + (lengths - size)[:, None] * np.arange(3) // 2).ravel()
    (hashes,) = window_fingerprints(
        words[concat_ranges(offsets, np.full(len(offsets), size))], [size]
    )
    return hashes[::size].reshape(-1, 3)
