"""Sequence packing by power-of-two decomposition, with no padding or cross-document sequences.

Based on Pouransari et al., "Dataset Decomposition" (2024).
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, count

from riskloom.llm.arrays import Ragged, concat_ranges, text_slices
from riskloom.llm.columns import text_or_empty
from riskloom.llm.tokenizer import BATCH_BYTES, Vocabulary
from riskloom.llm.workers import ship_library
from riskloom.operators.joins import broadcast_if_small
from riskloom.operators.running_totals import running_totals
from riskloom.sources.storage import materialize_as_parquet

_PIECE_SCHEMA = "doc_id long, start long, doc_tokens long, bucket long, task long, place long, ids binary"


def pack(
    docs: DataFrame,
    vocabulary: Vocabulary,
    eos_id: int,
    max_length: int = 2048,
    batch_tokens: int = 1 << 19,
) -> DataFrame:
    """Tokenize each document, append ``eos_id`` and split it into power-of-two-length sequences.

    A document yields as many ``max_length`` sequences as fit, then one per set bit of the
    remainder, longest first: 4,107 tokens yield 2048, 2048, 8, 2 and 1. Returns a row per sequence:

    - ``doc_id``, ``doc_tokens``, ``start`` and ``length``: its position in the source document;
    - ``bucket``: log2 of its length;
    - ``sequence_id``: consecutive from 0, ordered by descending bucket, then by input order;
    - ``batch``: 0-based per bucket; all but a bucket's last batch have ``batch_tokens`` tokens;
    - ``ids``: little-endian uint32 token IDs, readable with ``np.frombuffer(ids, "<u4")``.

    Each input row is a separate document, even if its ``doc_id`` is duplicated or null. Null text
    is treated as empty and yields only the EOS token. Other columns are ignored, and an empty
    input yields no sequences.
    """
    if max_length < 1 or max_length & (max_length - 1):
        raise ValueError("max_length must be a power of two")
    if batch_tokens < 1 or batch_tokens % max_length:
        raise ValueError("batch_tokens must be a multiple of max_length")
    ship_library(docs.sparkSession)
    broadcast_vocab = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def split_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return _split_documents(
            batches, broadcast_vocab.value, eos_id, max_length.bit_length()
        )

    texts = docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
    # Materialize so the per-task piece indices stay stable even if an executor is lost.
    pieces = materialize_as_parquet(
        texts.mapInArrow(split_partition, _PIECE_SCHEMA), compression="zstd"
    )
    length_sql = "shiftleft(1L, int(bucket))"
    return pieces.join(
        broadcast_if_small(_compute_piece_offsets(pieces)), ["bucket", "task"]
    ).selectExpr(
        "doc_id",
        "doc_tokens",
        "start",
        f"{length_sql} AS length",
        "bucket",
        "first_id + place AS sequence_id",
        f"(first_in_bucket + place) * {length_sql} DIV {batch_tokens:d} AS batch",
        "ids",
    )


def _split_documents(
    batches: Iterator[pa.RecordBatch],
    vocabulary: Vocabulary,
    eos_id: int,
    n_buckets: int,
) -> Iterator[pa.RecordBatch]:
    """Tokenize and split a partition's documents, indexing the pieces within each length bucket."""
    buckets_desc = np.arange(n_buckets)[::-1]
    running_counts = np.zeros(n_buckets, np.int64)
    for batch in batches:
        doc_ids = batch["doc_id"]
        for texts in text_slices(batch["text"], BATCH_BYTES):
            token_ids = vocabulary.encoder().encode(texts, eos_id)
            counts = token_ids.lengths[:, None] >> buckets_desc
            counts[:, 1:] &= 1
            doc_indices = np.repeat(np.arange(len(token_ids)), counts.sum(axis=1))
            buckets = np.repeat(np.tile(buckets_desc, len(token_ids)), counts.ravel())
            pieces = Ragged.from_lengths(token_ids.values, 1 << buckets)
            start_indices = running_counts + counts.cumsum(axis=0) - counts
            yield pa.record_batch(
                {
                    "doc_id": doc_ids.take(doc_indices),
                    "start": pieces.offsets[:-1] - token_ids.offsets[doc_indices],
                    "doc_tokens": token_ids.lengths[doc_indices],
                    "bucket": buckets,
                    "task": np.full(len(pieces), TaskContext.get().partitionId()),
                    "place": concat_ranges(start_indices.ravel(), counts.ravel()),
                    "ids": pieces.to_blobs(),
                }
            )
            running_counts += counts.sum(axis=0)
            doc_ids = doc_ids[len(texts) :]


def _compute_piece_offsets(pieces: DataFrame) -> DataFrame:
    """Return the within-bucket and global index of the first piece for each (bucket, task)."""
    counts = pieces.groupBy("bucket", "task").agg(count("*").alias("n"))
    totals = materialize_as_parquet(running_totals(counts, ["bucket"], ["task"], ["n"]))
    bucket_sizes = totals.select("bucket", "n_total").distinct().collect()
    offset_sql = " + ".join(
        ["0", *(f"if(bucket < {bucket}, {size}L, 0)" for bucket, size in bucket_sizes)]
    )
    return totals.selectExpr(
        "bucket",
        "task",
        "n_before AS first_in_bucket",
        f"n_before + {offset_sql} AS first_id",
    )
