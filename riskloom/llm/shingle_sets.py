"""Build the word shingle set of each distinct text, sorted by ascending corpus frequency.

Exploding to one row per document and shingle would be several times the corpus size, so texts are
hash-partitioned into chunks instead. Each chunk emits each distinct shingle once, as four bytes and
a partial count. Buckets sum these counts and return only the shingles that occur more than once.
This limits skew: however common a shingle is, its bucket receives at most one entry per chunk.
"""

import hashlib
import math
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import pmod

from riskloom.llm.arrays import (
    Ragged,
    find,
    lengths_to_offsets,
    run_starts,
    text_slices,
)
from riskloom.llm.columns import text_or_empty
from riskloom.llm.prefix_filter import prefix_lengths
from riskloom.llm.words import NOT_SPACE, mix64, shingles, split_words
from riskloom.llm.workers import ship_library

CHUNK_BYTES = 8 << 20
_SLICE_BYTES = 1 << 20

# If there are more chunks than this, tasks process multiple chunks sequentially.
_MAX_TASKS = 100_000

# A shingle key packs the frequency class above this many hash bits, so rare shingles sort first.
_HASH_BITS = 56

_COUNTS_SCHEMA = "bucket int, chunk int, residues binary, counts binary"
_REPLY_SCHEMA = "chunk int, bucket int, residues binary, classes binary"
_SETS_SCHEMA = (
    "text_id binary, n_shingles long, set_id binary, locality long, shared array<long>"
)


def build_frequency_ordered_sets(
    docs: DataFrame,
    shingle_size: int,
    threshold: Fraction,
    chunk_bytes: int = CHUNK_BYTES,
) -> DataFrame:
    """Return one row per distinct text, with ``text_id``, ``n_shingles`` and columns for matching.

    A text is a match candidate if a shingle in its prefix occurs in another text. For candidates,
    ``shared`` holds the ascending keys of the shingles shared with other texts, ``set_id``
    identifies the full set, and ``locality`` is a MinHash that similar sets tend to share. All
    three are null for other texts.
    """
    spark = docs.sparkSession
    ship_library(spark)
    texts = docs.select(text_or_empty().alias("text"))
    n_bytes = texts.selectExpr("coalesce(sum(octet_length(text)), 0)").first()[0]
    n_chunks = max(
        math.ceil(n_bytes / chunk_bytes), spark.sparkContext.defaultParallelism
    )
    n_tasks = min(n_chunks, _MAX_TASKS)

    def count_shingles(chunk: pa.Table) -> pa.Table:
        return _count_chunk_shingles(chunk, shingle_size, n_chunks)

    def sort_shingles(chunk: pa.Table, frequencies: pa.Table) -> pa.Table:
        return _sort_chunk_shingles(
            chunk, frequencies, shingle_size, n_chunks, threshold
        )

    # Deduplicate per batch before the shuffle and globally after it. Both consumers reuse the shuffle.
    chunks = (
        texts.mapInArrow(_distinct_in_batches, texts.schema)
        .withColumn("chunk", pmod(F.hash("text"), n_chunks))
        .repartitionById(n_tasks, "chunk")
        .distinct()
    )
    frequencies = (
        chunks.groupBy("chunk")
        .applyInArrow(count_shingles, _COUNTS_SCHEMA)
        .repartitionById(n_tasks, "bucket")
        .groupBy("bucket")
        .applyInArrow(_aggregate_bucket_counts, _REPLY_SCHEMA)
        .repartitionById(n_tasks, "chunk")
    )
    return (
        chunks.groupBy("chunk")
        .cogroup(frequencies.groupBy("chunk"))
        .applyInArrow(sort_shingles, _SETS_SCHEMA)
    )


def prefix_shingles(
    sets: DataFrame, threshold: Fraction, *passthrough_cols: str
) -> DataFrame:
    """Explode each set into one row per shared prefix shingle, retaining ``passthrough_cols``."""
    min_overlap_sql = (
        f"(n_shingles * {threshold.numerator} - 1) DIV {threshold.denominator} + 1"
    )
    return sets.selectExpr(
        *passthrough_cols,
        "n_shingles",
        f"{min_overlap_sql} AS n_needed",
        # The source of a near-duplicate cluster has no unique shingles; even its rarest is common.
        "struct(size(shared) - n_shingles AS own, shared[0] AS rarest) AS typical",
        f"explode(slice(shared, 1, int(size(shared) - ({min_overlap_sql}) + 1))) AS shingle",
    )


def _distinct_in_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield pa.record_batch({"text": pc.unique(batch["text"])})


def _build_shingle_sets(texts: pa.StringArray, shingle_size: int) -> Ragged:
    hashes = shingles(
        split_words(pc.ascii_lower(texts), NOT_SPACE).hashes(), shingle_size
    )
    truncated_hashes = (hashes.values >> np.uint64(64 - _HASH_BITS)).view(np.int64)
    return Ragged(truncated_hashes, hashes.offsets).sorted_distinct()


def _bucketed_keys(hashes: np.ndarray, n_buckets: int) -> np.ndarray:
    """Map hashes to keys with the bucket in the high bits and a 32-bit residue in the low bits.

    The few shingles whose keys collide are counted together. This only affects their sort position,
    and the result is exact as long as all sets use the same ordering.
    """
    return ((hashes >> 32) * n_buckets >> (_HASH_BITS - 32)) << 32 | hashes & 0xFFFFFFFF


def _count_chunk_shingles(
    chunk: pa.Table, shingle_size: int, n_buckets: int
) -> pa.Table:
    slices = text_slices(chunk["text"].combine_chunks(), _SLICE_BYTES)
    slice_keys = [
        _bucketed_keys(_build_shingle_sets(texts, shingle_size).values, n_buckets)
        for texts in slices
    ]
    keys, counts = np.unique(np.concatenate(slice_keys), return_counts=True)
    bucket_starts = np.flatnonzero(run_starts(keys >> 32))
    offsets = np.append(bucket_starts, len(keys))
    return pa.table(
        {
            "bucket": (keys[bucket_starts] >> 32).astype(np.int32),
            "chunk": pa.repeat(chunk["chunk"][0], len(bucket_starts)),
            "residues": Ragged(keys.astype(np.uint32), offsets).to_blobs(),
            "counts": Ragged(counts.astype(np.uint32), offsets).to_blobs(),
        }
    )


def _aggregate_bucket_counts(tallies: pa.Table) -> pa.Table:
    residues = Ragged.from_arrow(tallies["residues"], np.uint32)
    counts = Ragged.from_arrow(tallies["counts"], np.uint32).values
    # Sorting residues packed with their positions is several times faster than an argsort.
    sorted_keys = np.sort(
        residues.values.astype(np.int64) << 31 | np.arange(len(counts))
    )
    positions = sorted_keys & 0x7FFFFFFF
    group_starts = np.flatnonzero(run_starts(sorted_keys >> 31))
    counts_by_shingle = Ragged(counts[positions], np.append(group_starts, len(counts)))
    totals = np.empty(len(counts), np.int64)
    totals[positions] = np.repeat(counts_by_shingle.sums(), counts_by_shingle.lengths)
    repeated_residues = residues.where(totals > 1)
    freq_classes = np.ceil(3 * np.log2(totals[totals > 1])).astype(np.uint8)
    frequencies = {
        "chunk": tallies["chunk"],
        "bucket": tallies["bucket"],
        "residues": repeated_residues.to_blobs(),
        "classes": Ragged(freq_classes, repeated_residues.offsets).to_blobs(),
    }
    return pa.table(frequencies).filter(repeated_residues.lengths > 0)


def _sort_chunk_shingles(
    chunk: pa.Table,
    frequencies: pa.Table,
    shingle_size: int,
    n_buckets: int,
    threshold: Fraction,
) -> pa.Table:
    frequencies = frequencies.sort_by("bucket")
    residues = Ragged.from_arrow(frequencies["residues"], np.uint32)
    buckets = frequencies["bucket"].to_numpy().astype(np.int64)
    repeated_keys = buckets[residues.owners()] << 32 | residues.values
    freq_classes = np.append(
        Ragged.from_arrow(frequencies["classes"]).values, 0
    ).astype(np.int64)

    tables = []
    for texts in text_slices(chunk["text"].combine_chunks(), _SLICE_BYTES):
        sets = _build_shingle_sets(texts, shingle_size)
        shingle_classes = freq_classes[
            find(repeated_keys, _bucketed_keys(sets.values, n_buckets))
        ]
        keys = Ragged(shingle_classes << _HASH_BITS | sets.values, sets.offsets).where(
            shingle_classes > 0
        )
        is_candidate = prefix_lengths(keys.lengths, sets.lengths, threshold) > 0
        candidate_rows = np.flatnonzero(is_candidate)
        shared = keys.take(candidate_rows).sorted_distinct()
        min_hashes = np.minimum.reduceat(
            mix64(shared.values.view(np.uint64)), shared.offsets[:-1]
        )
        nullable_indices = pa.array(
            lengths_to_offsets(is_candidate)[:-1], mask=~is_candidate
        )
        columns = {
            "text_id": _digests(Ragged.from_arrow(texts)),
            "n_shingles": sets.lengths,
            "set_id": _digests(sets.take(candidate_rows)).take(nullable_indices),
            "locality": pa.array(min_hashes.view(np.int64)).take(nullable_indices),
            "shared": shared.to_lists().take(nullable_indices),
        }
        tables.append(pa.table(columns))
    return pa.concat_tables(tables)


def _digests(rows: Ragged) -> pa.BinaryArray:
    digests = [
        hashlib.md5(rows.row(i), usedforsecurity=False).digest()
        for i in range(len(rows))
    ]
    return pa.array(digests, pa.binary())
