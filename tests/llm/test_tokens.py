"""Tests for token counts, shards and packing against library tokenization of unsplit texts."""

import json
import random
import threading
import weakref
from collections import defaultdict
from functools import cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from riskloom.llm import tokenizer
from riskloom.llm.arrays import Ragged
from riskloom.llm.packing import pack
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_shard import (
    ShardReader,
    ShardWriter,
    min_bit_width,
    pack_bits,
    unpack_bits,
)
from riskloom.llm.token_store import TokenStore
from riskloom.llm.tokenizer import Encoder, Vocabulary
from riskloom.sources.tables import create_local_table
from tests import support
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
)

WORDS, BYTES, PIECES = FILES = [
    "word_bpe_49k.json",
    "byte_bpe_50k.json",
    "piece_bpe_32k.model",
]
TEXTS = [
    *EDGE_CASE_TEXTS,
    *(generate_text(random.Random(n), n, "fr") for n in (3, 40, 700, 20_000)),
]
FRAGMENTS = [
    *" \n\t\r.,'!$<|>aAsé1語\xa0\u2028\x85\x1c\u0301▁",
    "  ",
    "'ll",
    "<|endoftext|>",
]


@cache
def whole_text_encoder(name: str):
    content = Vocabulary.load(name).content
    if name == PIECES:
        processor = SentencePieceProcessor(model_proto=content)
        return lambda text: processor.encode(text or "")
    hf_tokenizer = Tokenizer.from_buffer(content)
    return lambda text: hf_tokenizer.encode(text or "", add_special_tokens=False).ids


@cache
def encoder(name: str) -> Encoder:
    return Encoder(Vocabulary.load(name))


def as_lists(rows: Ragged) -> list[list[int]]:
    return [rows.row(i).tolist() for i in range(len(rows))]


def ids_of(row) -> list[int]:
    return np.frombuffer(row.ids, "<u4").tolist()


@pytest.mark.parametrize("name", FILES)
@settings(deadline=None, database=None, derandomize=True, max_examples=200)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=14).map("".join) | st.text())
)
def test_splitting_at_safe_boundaries_preserves_token_ids(name, texts):
    expected = list(map(whole_text_encoder(name), texts))
    batch = pa.array(texts, pa.string())
    assert encoder(name).boundaries
    assert as_lists(encoder(name).encode(batch)) == expected
    assert list(encoder(name).count(batch)) == list(map(len, expected))


def test_fully_encodes_text_larger_than_batch_and_cache(monkeypatch):
    monkeypatch.setattr(tokenizer, "BATCH_BYTES", 5000)
    monkeypatch.setattr(tokenizer, "_CACHE_BYTES", 40_000)
    actual = encoder(BYTES).encode(pa.array(TEXTS[-2:]), end_id=2)
    assert as_lists(actual) == [
        [*whole_text_encoder(BYTES)(text), 2] for text in TEXTS[-2:]
    ]


def test_encoder_is_cached_and_evicted_when_idle(monkeypatch):
    vocabulary = Vocabulary.load(PIECES)
    encoder_ref = weakref.ref(vocabulary.encoder())
    assert vocabulary.encoder() is encoder_ref()
    monkeypatch.setattr(tokenizer, "_IDLE_SECONDS", 0.01)
    finalized = threading.Event()
    weakref.finalize(vocabulary.encoder(), finalized.set)
    assert finalized.wait(timeout=30)


def test_prepend_normalizer_disables_text_splitting():
    config = json.loads(Vocabulary.load(BYTES).content)
    config["normalizer"] = {"type": "Prepend", "prepend": "#"}
    prefix_encoder = Encoder(Vocabulary("marked.json", json.dumps(config).encode()))
    assert not prefix_encoder.boundaries
    assert as_lists(prefix_encoder.encode(pa.array(["a b."]))) == [
        whole_text_encoder(BYTES)("#a b.")
    ]


@pytest.mark.parametrize("name", FILES)
def test_token_counts_match_reference_tokenizer(spark, name):
    rows = collect_sorted_by_id(
        count_tokens(documents(spark, TEXTS), Vocabulary.load(name), limit=1)
    )
    lengths = [len(whole_text_encoder(name)(text)) for text in TEXTS]
    assert [row[1:] for row in rows] == [
        (text, len((text or "").encode()), n, n > 1) for text, n in zip(TEXTS, lengths)
    ]


@pytest.mark.parametrize("bits", range(1, 33))
def test_packed_ids_form_little_endian_bit_stream(bits):
    ids = np.random.default_rng(bits).integers(0, 1 << bits, 21).astype(np.uint32)
    stream = sum(int(value) << i * bits for i, value in enumerate(ids))
    packed = pack_bits(ids, bits).tobytes()
    assert packed == stream.to_bytes(3 * bits, "little")
    assert list(unpack_bits(packed, bits)) == [*ids, 0, 0, 0]


def test_bit_width_is_minimal_and_overflow_is_rejected():
    assert [min_bit_width(n) for n in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]
    with pytest.raises(ValueError, match="fit"):
        pack_bits(np.array([8], np.uint32), 3)


def test_shard_reader_reads_arbitrary_ranges():
    rng = np.random.default_rng(0)
    ids = Ragged.from_lengths(
        rng.integers(0, 1 << 13, 12_288).astype(np.uint32), [5, 0, 12_283]
    )
    sink = pa.BufferOutputStream()
    writer = ShardWriter(sink, 13)
    writer.append(pa.array([None, 4, 9]), ids)
    writer.finish()
    content = sink.getvalue()
    reader = ShardReader(pa.BufferReader(content))
    assert reader.doc_ids.to_pylist() == [None, 4, 9]
    assert [list(reader.document(i)) for i in range(3)] == as_lists(ids)
    for start, stop in [
        (0, 0),
        (4095, 4097),
        (4096, 8192),
        (12_288, 12_288),
        (1, 12_288),
    ]:
        assert list(reader.tokens(start, stop)) == list(ids.values[start:stop])
    with pytest.raises(IndexError):
        reader.tokens(0, 12_289)
    with pytest.raises(ValueError, match="complete"):
        ShardReader(pa.BufferReader(content[:-1]))


@pytest.mark.parametrize(("name", "bits"), [(BYTES, 16), (PIECES, 15)])
def test_token_store_round_trips_ids_in_document_order(spark, tmp_path, name, bits):
    expected = [[*whole_text_encoder(name)(text), 2] for text in TEXTS]
    all_ids = sum(expected, [])
    store = TokenStore(spark, str(tmp_path / "a store"))
    with support.settings(
        spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}
    ):
        store.write(documents(spark, TEXTS), Vocabulary.load(name), end_id=2)
    files = list(Path(tmp_path, "a store/shards").iterdir())
    assert len(files) > 3
    assert sum(file.stat().st_size for file in files) < len(all_ids) * bits / 8 + 2000
    # Simulate a partial shard left by a task attempt on a lost executor.
    files[0].with_name("000000-orphan.tokens").write_bytes(files[0].read_bytes()[:9])

    rows = collect_sorted_by_id(store.documents())
    assert list(map(ids_of, rows)) == expected
    assert all(
        all_ids[row.start : row.start + row.n_tokens] == ids_of(row) for row in rows
    )
    assert list(store.tokens(3, 9000)) == all_ids[3:9000]
    with pytest.raises(FileExistsError):
        store.write(documents(spark, TEXTS), Vocabulary.load(name), end_id=2)


def test_token_store_sorts_null_ids_first_and_keeps_duplicates(spark, tmp_path):
    docs_df = create_local_table(
        spark, [(5, "a"), (None, "b c"), (5, "a")], "doc_id long, text string"
    )
    store = TokenStore(spark, str(tmp_path)).write(
        docs_df, Vocabulary.load(BYTES), end_id=2
    )
    support.assert_same_rows(
        store.documents().drop("ids"), [(None, 0, 3), (5, 3, 2), (5, 5, 2)]
    )


def test_pack_splits_documents_into_power_of_two_sequences(spark):
    rows = pack(
        documents(spark, TEXTS), Vocabulary.load(WORDS), 1, 64, batch_tokens=128
    ).collect()
    for doc_id, text in enumerate(TEXTS):
        ids = [*whole_text_encoder(WORDS)(text), 1]
        doc_rows = sorted(
            (row for row in rows if row.doc_id == doc_id), key=lambda row: row.start
        )
        remainder_lengths = [size for size in (32, 16, 8, 4, 2, 1) if len(ids) & size]
        assert [row.length for row in doc_rows] == [64] * (
            len(ids) // 64
        ) + remainder_lengths
        assert [token for row in doc_rows for token in ids_of(row)] == ids
        assert all(ids[row.start :][: row.length] == ids_of(row) for row in doc_rows)
        assert {row.doc_tokens for row in doc_rows} == {len(ids)}

    rows.sort(key=lambda row: row.sequence_id)
    assert [row.sequence_id for row in rows] == list(range(len(rows)))
    assert [2**row.bucket for row in rows] == sorted(
        (row.length for row in rows), reverse=True
    )
    batch_ids_by_length = defaultdict(list)
    for row in rows:
        batch_ids_by_length[row.length].append(row.batch)
    for length, batch_ids in batch_ids_by_length.items():
        assert batch_ids == [i * length // 128 for i in range(len(batch_ids))]


def test_pack_requires_power_of_two_max_length(spark):
    with pytest.raises(ValueError, match="power of two"):
        pack(documents(spark, []), Vocabulary.load(WORDS), 1, max_length=1000)
