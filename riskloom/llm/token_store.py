"""Tokenized corpus storage: a folder of bit-packed shard files and a manifest that lists them."""

import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit, spark_partition_id, xxhash64

from riskloom.llm.arrays import text_slices
from riskloom.llm.columns import text_or_empty
from riskloom.llm.token_shard import ShardReader, ShardWriter, min_bit_width
from riskloom.llm.tokenizer import BATCH_BYTES, Vocabulary
from riskloom.llm.workers import ship_library
from riskloom.operators.running_totals import running_totals
from riskloom.sources.storage import StoragePath, materialize_as_parquet

_SHARD_SCHEMA = "shard long, file string, first_doc_id long, last_doc_id long, n_docs long, n_tokens long"


class TokenStore:
    """Reads and writes a tokenized corpus. PyArrow must be able to access it from every executor.

    Each task attempt writes its own file, and only the attempts that Spark commits are added to the
    manifest. A lost executor may leave an orphaned file behind, but that file is never read.
    """

    def __init__(self, spark: SparkSession, folder: str):
        self._spark = spark
        self._manifest = f"{folder.rstrip('/')}/manifest"
        self._shards = StoragePath(spark, f"{folder.rstrip('/')}/shards").uri()
        ship_library(spark)

    def write(
        self, docs: DataFrame, vocabulary: Vocabulary, end_id: int
    ) -> "TokenStore":
        """Tokenize ``text``, append ``end_id`` to each document, and write in ``doc_id`` order.

        Texts are shuffled once, before encoding, because they are smaller than their token ids.
        Null text is treated as empty and produces only ``end_id``. Each row is one document: null
        ids sort first, and rows with duplicate ids are ordered by text hash. Empty input produces a
        store with no shards. Raises ``FileExistsError`` if the folder already contains a store.
        """
        if StoragePath(self._spark, self._manifest).exists():
            raise FileExistsError(self._manifest)
        shards_uri = self._shards
        broadcast_vocabulary = self._spark.sparkContext.broadcast(vocabulary)

        def write_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            if (first_batch := next(batches, None)) is not None:
                yield _write_shard(
                    chain([first_batch], batches),
                    shards_uri,
                    broadcast_vocabulary.value,
                    end_id,
                )

        # The last key acts as a salt, so heavily duplicated rows can be spread over several shards.
        sort_keys = ["doc_id", "text_hash", "origin"]
        sorted_docs = (
            docs.select(col("doc_id").cast("long"), text_or_empty().alias("text"))
            .withColumns(
                {"text_hash": xxhash64("text"), "origin": spark_partition_id()}
            )
            .repartitionByRange(*sort_keys)
            .sortWithinPartitions(*sort_keys)
        )
        shards = materialize_as_parquet(
            sorted_docs.select("doc_id", "text").mapInArrow(write_shard, _SHARD_SCHEMA)
        )
        with_group_key = shards.withColumn("corpus", lit(0))
        with_offsets = running_totals(
            with_group_key, ["corpus"], ["shard"], ["n_tokens"]
        )
        manifest = with_offsets.select(
            *shards.columns, col("n_tokens_before").alias("start")
        )
        manifest.write.parquet(self._manifest)
        return self

    def manifest(self) -> DataFrame:
        """Return one row per shard: file name, ``doc_id`` range, counts and first token offset."""
        return self._spark.read.schema(f"{_SHARD_SCHEMA}, start long").parquet(
            self._manifest
        )

    def documents(self) -> DataFrame:
        """Read all documents as ``doc_id``, ``start`` (token offset), ``n_tokens`` and ``ids``.

        ``ids`` holds little-endian uint32 values; decode it with ``np.frombuffer(ids, "<u4")``.
        """
        shards_uri = self._shards

        def read_shards(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for shard in chain.from_iterable(batch.to_pylist() for batch in batches):
                yield from _read_shard(f"{shards_uri}/{shard['file']}", shard["start"])

        n_partitions = int(self._spark.conf.get("spark.sql.shuffle.partitions"))
        partitioned_manifest = self.manifest().repartitionById(
            n_partitions, (col("shard") % n_partitions).cast("int")
        )
        return partitioned_manifest.mapInArrow(
            read_shards, "doc_id long, start long, n_tokens long, ids binary"
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start`` to ``stop`` - 1, clipped to the corpus."""
        overlapping_shards = self.manifest().where(
            f"start < {stop:d} AND start + n_tokens > {start:d}"
        )
        parts = [np.empty(0, np.uint32)]
        for shard in sorted(overlapping_shards.collect()):
            with _open(f"{self._shards}/{shard.file}") as file:
                local_start, local_stop = np.clip(
                    [start - shard.start, stop - shard.start], 0, shard.n_tokens
                )
                parts.append(ShardReader(file).tokens(local_start, local_stop))
        return np.concatenate(parts)


def _write_shard(
    batches: Iterator[pa.RecordBatch],
    folder_uri: str,
    vocabulary: Vocabulary,
    end_id: int,
) -> pa.RecordBatch:
    shard_id = TaskContext.get().partitionId()
    file_name = f"{shard_id:06d}-{uuid.uuid4().hex}.tokens"
    filesystem, folder = FileSystem.from_uri(folder_uri)
    filesystem.create_dir(folder)
    with filesystem.open_output_stream(f"{folder}/{file_name}") as file:
        writer = ShardWriter(
            file, min_bit_width(max(vocabulary.encoder().n_ids, end_id + 1))
        )
        for batch in batches:
            doc_ids = batch["doc_id"]
            for texts in text_slices(batch["text"], BATCH_BYTES):
                writer.append(
                    doc_ids[: len(texts)], vocabulary.encoder().encode(texts, end_id)
                )
                doc_ids = doc_ids[len(texts) :]
        doc_ids, n_tokens = writer.finish()
    return pa.record_batch(
        {
            "shard": [shard_id],
            "file": [file_name],
            "first_doc_id": doc_ids[:1].combine_chunks(),
            "last_doc_id": doc_ids[-1:].combine_chunks(),
            "n_docs": [len(doc_ids)],
            "n_tokens": [n_tokens],
        }
    )


def _read_shard(uri: str, token_offset: int) -> Iterator[pa.RecordBatch]:
    with _open(uri) as file:
        reader = ShardReader(file)
        for doc_slice, token_ids in reader.scan():
            yield pa.record_batch(
                {
                    "doc_id": reader.doc_ids[doc_slice],
                    "start": token_offset + reader.starts[doc_slice],
                    "n_tokens": token_ids.lengths,
                    "ids": token_ids.to_blobs(),
                }
            )


def _open(uri: str) -> pa.NativeFile:
    filesystem, path = FileSystem.from_uri(uri)
    return filesystem.open_input_file(path)
