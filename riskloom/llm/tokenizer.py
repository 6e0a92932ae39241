"""Fast, exact batch encoding with a ``tokenizers`` (.json) or SentencePiece (.model) vocabulary.

Texts are split at safe boundaries, which no token crosses. The resulting pieces are mostly words
and repeat often, so the library encodes each distinct piece once and a bounded cache serves repeats.
"""

import os
import string
from collections.abc import Callable, Iterator, Sequence
from dataclasses import dataclass, field
from itertools import chain, product
from threading import Timer
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import Ragged, balanced_slices, lengths_to_offsets
from riskloom.llm.words import hash_spans

# Bytes of text per cache lookup batch and per tokenizer library call.
BATCH_BYTES = 1 << 20
_CALL_BYTES = 16 << 10

_IDLE_SECONDS = 5
_CACHE_BYTES = 48 << 20
_CACHE_SLOTS = 1 << 21
_ID_LISTS = pa.list_(pa.uint32())


class _Boundary(NamedTuple):
    """A split point preceded by a byte in ``after`` and followed by a byte in ``before``."""

    after: bytes
    before: bytes


_VISIBLE = bytes([*range(0x21, 0x7F), *range(0x80, 0xC0)])
_BOUNDARIES = (
    _Boundary(_VISIBLE, b" "),
    _Boundary(_VISIBLE, b"\t\n\r"),
    _Boundary(string.ascii_letters.encode(), b'!"#$%&()*,.:;?'),
)

# Non-ASCII characters that a tokenizer may treat as whitespace: Unicode whitespace, zero-width
# spaces, and SentencePiece's space marker. Texts are never split directly after one of these.
_WIDE_SPACES = [
    *map(
        chr,
        (0x85, 0xA0, 0x1680, 0x180E, *range(0x2000, 0x200C), 0x2028, 0x2029, 0x202F),
    ),
    *map(chr, (0x205F, 0x2581, 0x3000, 0xFEFF)),
]

# A boundary type is used only if splitting on it preserves the token ids for all pairs of probes.
_PROBES = (
    *("", "The cat", "it's", "a.b,c", "end.", "42", "é", "語", "wow!!", "f(x)"),
    *(
        " ",
        "  ",
        "\n",
        "\n\n",
        " \n",
        "\r\n",
        "\t",
        "\xa0 ",
        "\N{COMBINING ACUTE ACCENT}",
    ),
)


@dataclass(frozen=True)
class Vocabulary:
    """The contents of a tokenizer file, read once so that executors don't need a local copy."""

    name: str
    content: bytes = field(repr=False)

    @classmethod
    def load(cls, name: str, folder: str | None = None) -> "Vocabulary":
        """Load a tokenizer file by path, or by name from ``folder`` (default: ``$TOKENIZER_DIR``)."""
        if not name.endswith((".json", ".model")):
            raise ValueError(f"{name} is neither a .json nor a .model vocabulary")
        with open(
            os.path.join(folder or os.environ.get("TOKENIZER_DIR", ""), name), "rb"
        ) as file:
            return cls(os.path.basename(name), file.read())

    def encoder(self) -> "Encoder":
        """Return the per-process cached encoder, which is evicted after an idle timeout."""
        return _KEEPER.get(self)


class Encoder:
    """Produces the same token ids as the library does for full texts, without adding special tokens."""

    def __init__(self, vocabulary: Vocabulary):
        backend_cls = (
            _HuggingFaceBackend
            if vocabulary.name.endswith(".json")
            else _SentencePieceBackend
        )
        self._library = backend_cls(vocabulary.content)
        self.n_ids = self._library.n_ids
        self.boundaries: list[_Boundary] = []
        for boundary in _BOUNDARIES:
            if self._is_safe([*self.boundaries, boundary]):
                self.boundaries.append(boundary)
        self._cache = _PieceCache()

    def count(self, texts: pa.StringArray) -> np.ndarray:
        """Return the token count of each text without materializing its token ids."""
        pieces, piece_offsets = self._cut(texts, self.boundaries)
        counts = [
            ids.offsets[indices + 1] - ids.offsets[indices]
            for ids, indices in self._look_up(pieces)
        ]
        return Ragged(
            pa.chunked_array(counts, pa.int32()).to_numpy(), piece_offsets
        ).sums()

    def encode(self, texts: pa.StringArray, end_id: int | None = None) -> Ragged:
        """Return the uint32 token ids of each text, followed by ``end_id`` if given."""
        pieces, piece_offsets = self._cut(texts, self.boundaries)
        id_chunks = [
            ids.to_lists().take(indices) for ids, indices in self._look_up(pieces)
        ]
        ids_by_piece = Ragged.from_arrow(pa.chunked_array(id_chunks, _ID_LISTS))
        ids = Ragged(ids_by_piece.values, ids_by_piece.offsets[piece_offsets])
        if end_id is None:
            return ids
        return Ragged.from_lengths(
            np.insert(ids.values, ids.offsets[1:], end_id), ids.lengths + 1
        )

    def _cut(
        self, texts: pa.StringArray, boundaries: Sequence[_Boundary]
    ) -> tuple[pa.BinaryArray, np.ndarray]:
        """Split the texts and return all pieces and the index of each text's first piece."""
        if boundaries and self._library.implied_start:
            prefixed = pc.binary_join_element_wise(
                self._library.implied_start, texts, ""
            )
            texts = pc.if_else(pc.equal(texts, ""), texts, prefixed)
        text_bytes = Ragged.from_arrow(texts)
        data = text_bytes.values.tobytes()
        is_split = np.zeros(len(data) + 1, bool)
        for after, before in boundaries:
            is_split[1:-1] |= (
                _byte_membership_mask(data, after)[:-1]
                & _byte_membership_mask(data, before)[1:]
            )
        for space in _WIDE_SPACES:
            is_split[list(_find_match_ends(space.encode(), data))] = False
        is_split[text_bytes.offsets] = True
        split_offsets = np.flatnonzero(is_split)
        return Ragged(text_bytes.values, split_offsets).to_blobs(), np.searchsorted(
            split_offsets, text_bytes.offsets
        )

    def _look_up(self, pieces: pa.BinaryArray) -> Iterator[tuple[Ragged, np.ndarray]]:
        """For each batch of pieces, yield the cached id lists and each piece's index into them."""
        for batch in balanced_slices(pc.binary_length(pieces).to_numpy(), BATCH_BYTES):
            if self._cache.pieces.nbytes + self._cache.ids.nbytes > _CACHE_BYTES:
                self._cache = _PieceCache()
            entries = self._cache.entries(pieces[batch], self._encode_new)
            yield self._cache.ids.rows(), entries

    def _encode_new(self, pieces: pa.BinaryArray) -> list[Ragged]:
        encode = (
            self._library.encode_pieces
            if self.boundaries
            else self._library.encode_texts
        )
        batches = balanced_slices(pc.binary_length(pieces).to_numpy(), _CALL_BYTES)
        texts = pieces.cast(pa.string()).to_numpy(zero_copy_only=False).tolist()
        return [encode(texts[batch]) for batch in batches]

    def _is_safe(self, boundaries: Sequence[_Boundary]) -> bool:
        texts = [f"{a}{b}{a}" for a, b in product(_PROBES, repeat=2)]
        texts += [
            f"a {token} b{token}\n{token}." for token in self._library.added_tokens
        ]
        pieces, piece_offsets = self._cut(pa.array(texts), boundaries)
        actual = self._library.encode_pieces(pieces.cast(pa.string()).to_pylist())
        expected = self._library.encode_texts(texts)
        return np.array_equal(actual.values, expected.values) and np.array_equal(
            actual.offsets[piece_offsets], expected.offsets
        )


class _EncoderCache:
    """Caches one encoder across tasks and evicts it when idle to free memory for other stages."""

    def __init__(self):
        self._held: dict[Vocabulary, Encoder] = {}
        self._timer = Timer(_IDLE_SECONDS, self._release)

    def get(self, vocabulary: Vocabulary) -> Encoder:
        self._timer.cancel()
        if (encoder := self._held.get(vocabulary)) is None:
            self._release()
            encoder = self._held[vocabulary] = Encoder(vocabulary)
        self._timer = Timer(_IDLE_SECONDS, self._release)
        self._timer.daemon = True
        self._timer.start()
        return encoder

    def _release(self) -> None:
        self._held.clear()
        pa.default_memory_pool().release_unused()
        pa.system_memory_pool().release_unused()


_KEEPER = _EncoderCache()


class _RowBuffer:
    """Growable row buffer, preallocated so that appends avoid copying existing rows."""

    def __init__(self, dtype: type):
        # Row 0 is empty. Reserved capacity uses no physical memory until it is written.
        self._values = np.empty(_CACHE_BYTES // np.dtype(dtype).itemsize, dtype)
        self._offsets = np.zeros(_CACHE_SLOTS, np.int32)
        self.n_rows = 1

    @property
    def nbytes(self) -> int:
        return self.rows().values.nbytes + self.rows().offsets.nbytes

    def rows(self) -> Ragged:
        return Ragged(
            self._values[: self._offsets[self.n_rows]], self._offsets[: self.n_rows + 1]
        )

    def extend(self, rows: Ragged) -> None:
        end = int(self._offsets[self.n_rows])
        self._values = self._written(self._values, end, rows.values)
        self._offsets = self._written(self._offsets, self.n_rows, end + rows.offsets)
        self.n_rows += len(rows)

    @staticmethod
    def _written(array: np.ndarray, offset: int, values: np.ndarray) -> np.ndarray:
        if offset + len(values) > len(array):
            array = np.resize(array, 2 * (offset + len(values)))
        array[offset : offset + len(values)] = values
        return array


class _PieceCache:
    """Maps pieces to token ids using two hash tables. Hits are verified by comparing the bytes."""

    def __init__(self):
        # Unused slots point to the empty piece, a sentinel that never occurs in the input.
        self.pieces = _RowBuffer(np.uint8)
        self.ids = _RowBuffer(np.uint32)
        self._tables = np.zeros((2, _CACHE_SLOTS), np.int32)

    def entries(
        self, pieces: pa.BinaryArray, encode: Callable[[pa.BinaryArray], list[Ragged]]
    ) -> np.ndarray:
        """Return each piece's cache entry index, encoding and inserting each distinct miss once."""
        primary, secondary = self._tables
        primary_slots, secondary_slots = self._slots(pieces)
        entries = primary[primary_slots]
        misses = self._mismatches(entries, pieces)
        entries[misses] = secondary[secondary_slots[misses]]
        misses = misses[self._mismatches(entries[misses], pieces.take(misses))]

        new_pieces = pieces.take(misses).dictionary_encode()
        new_entries = self.pieces.n_rows + np.arange(len(new_pieces.dictionary))
        entries[misses] = new_entries[new_pieces.indices.to_numpy()]
        for ids in encode(new_pieces.dictionary):
            self.ids.extend(ids)
        self.pieces.extend(Ragged.from_arrow(new_pieces.dictionary))
        primary_slots, secondary_slots = self._slots(new_pieces.dictionary)
        is_free = primary[primary_slots] == 0
        primary[primary_slots[is_free]] = new_entries[is_free]
        has_collision = primary[primary_slots] != new_entries
        secondary[secondary_slots[has_collision]] = new_entries[has_collision]
        return entries

    def _mismatches(self, entries: np.ndarray, pieces: pa.BinaryArray) -> np.ndarray:
        return np.flatnonzero(
            pc.not_equal(self.pieces.rows().to_blobs().take(entries), pieces)
        )

    @staticmethod
    def _slots(pieces: pa.BinaryArray) -> np.ndarray:
        data = Ragged.from_arrow(pieces)
        hashes = hash_spans(data.values, data.offsets[:-1], data.offsets[1:])
        return (hashes.view(np.uint32) & (_CACHE_SLOTS - 1)).reshape(-1, 2).T


class _HuggingFaceBackend:
    implied_start = ""

    def __init__(self, content: bytes):
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_buffer(content)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.n_ids = max(self._tokenizer.get_vocab().values()) + 1
        self.added_tokens = [
            t.content for t in self._tokenizer.get_added_tokens_decoder().values()
        ]

    def encode_texts(self, texts: list[str]) -> Ragged:
        return _to_ragged(
            [self._tokenizer.encode(t, add_special_tokens=False).ids for t in texts]
        )

    def encode_pieces(self, pieces: list[str]) -> Ragged:
        encoded = self._tokenizer.encode(
            pieces, is_pretokenized=True, add_special_tokens=False
        )
        lengths = np.bincount(
            np.array(encoded.word_ids, np.int64), minlength=len(pieces)
        )
        return Ragged.from_lengths(np.array(encoded.ids, np.uint32), lengths)


class _SentencePieceBackend:
    """SentencePiece adapter. The space it prepends to each input must apply only to a text's first piece."""

    implied_start = " "
    added_tokens = ()

    def __init__(self, content: bytes):
        from sentencepiece import SentencePieceProcessor

        self._processor = SentencePieceProcessor(model_proto=content)
        self.n_ids = self._processor.vocab_size()

    def encode_texts(self, texts: list[str]) -> Ragged:
        return _to_ragged(self._processor.encode(texts, num_threads=1))

    def encode_pieces(self, pieces: list[str]) -> Ragged:
        prefix_ids, *rows = self._processor.encode(
            [f"\n{p}" for p in ["", *pieces]], num_threads=1
        )
        return _to_ragged([row[len(prefix_ids) :] for row in rows])


def _to_ragged(rows: list[list[int]]) -> Ragged:
    return Ragged(
        np.fromiter(chain(*rows), np.uint32), lengths_to_offsets([*map(len, rows)])
    )


def _byte_membership_mask(data: bytes, members: bytes) -> np.ndarray:
    return np.frombuffer(
        data.translate(bytes(byte in members for byte in range(256))), bool
    )


def _find_match_ends(needle: bytes, data: bytes) -> Iterator[int]:
    # Check the first byte up front: single-byte search is much faster, and most texts don't have it.
    position = data.find(needle[:1])
    while position >= 0 and (position := data.find(needle, position)) >= 0:
        position += len(needle)
        yield position
