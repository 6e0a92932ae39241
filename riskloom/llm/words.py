"""Vectorized tokenization, code point conversion and shingle hashing for batches of text."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from riskloom.llm.arrays import Ragged, lengths_to_offsets, concat_ranges

# Lookup tables that flag which byte values are part of a word. All non-ASCII bytes are.
NOT_SPACE = bytes(not (byte == 32 or 9 <= byte <= 13) for byte in range(256))
ALPHANUMERIC = bytes(byte > 127 or chr(byte).isalnum() for byte in range(256))

_NON_ASCII_SEPARATOR = r"[^\x00-\x7F\pL\pM\pN]"
_SCRIPT_WITHOUT_SPACES = (
    r"([\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}])"
)

# The increment and the two multipliers of the SplitMix64 generator.
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
_MIX_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)

_LOW_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)


class Words(NamedTuple):
    """Word ``j`` is ``data[starts[j]:ends[j]]``; text ``i`` starts at word ``offsets[i]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    def hashes(self) -> Ragged:
        return Ragged(hash_spans(self.data, self.starts, self.ends), self.offsets)


def split_words(texts: pa.StringArray, word_bytes: bytes) -> Words:
    """Tokenize texts into maximal runs of the bytes flagged in ``word_bytes``."""
    delimited = Ragged.from_arrow(pc.binary_join_element_wise(texts, "", " "))
    in_word = np.frombuffer(delimited.values.tobytes().translate(word_bytes), bool)
    boundaries = np.flatnonzero(np.diff(in_word, prepend=False))
    starts = boundaries[::2].copy()
    ends = boundaries[1::2].copy()
    return Words(
        delimited.values, starts, ends, np.searchsorted(starts, delimited.offsets)
    )


def split_normalized_words(texts: pa.StringArray) -> Words:
    """Lowercase, strip punctuation and tokenize. Scripts without spaces are split per character."""
    texts = pc.replace_substring(pc.utf8_lower(texts), "ß", "ss")
    texts = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR, " ")
    texts = pc.replace_substring_regex(texts, _SCRIPT_WITHOUT_SPACES, r" \1 ")
    return split_words(texts, ALPHANUMERIC)


def code_points(utf8: Ragged) -> Ragged:
    """Decode rows of UTF-8 bytes into rows of Unicode code points."""
    characters = np.frombuffer(
        utf8.values.tobytes().decode().encode("utf-32-le"), "<u4"
    )
    continuations = np.flatnonzero(utf8.values >> 6 == 0b10)
    return Ragged(
        characters, utf8.offsets - np.searchsorted(continuations, utf8.offsets)
    )


def utf8_bytes(characters: Ragged) -> Ragged:
    """Encode rows of code points as UTF-8 bytes. The inverse of ``code_points``."""
    text = characters.values.astype("<u4").tobytes().decode("utf-32-le")
    data = np.frombuffer(text.encode(), np.uint8)
    starts = np.append(np.flatnonzero(data >> 6 != 0b10), len(data))
    return Ragged(data, starts[characters.offsets])


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the bijective SplitMix64 finalizer, so each output bit depends on every input bit."""
    values = values ^ (values >> np.uint64(30))
    values *= _MIX_MULTIPLIERS[0]
    values ^= values >> np.uint64(27)
    values *= _MIX_MULTIPLIERS[1]
    values ^= values >> np.uint64(31)
    return values


def hash_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hash byte spans of any length, reading each in 8-byte blocks."""
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    blocks = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))

    def hash_blocks(offsets: np.ndarray, remaining_bytes: np.ndarray) -> np.ndarray:
        content = blocks[offsets] & _LOW_BYTES[np.minimum(remaining_bytes, 8)]
        return mix64(content + remaining_bytes.astype(np.uint64) * _GOLDEN_RATIO_64)

    hashes = hash_blocks(starts, ends - starts)
    long_idx = np.flatnonzero(ends - starts > 8)
    if len(long_idx):
        n_tail = (ends[long_idx] - starts[long_idx] - 1) // 8
        pos = np.repeat(starts[long_idx], n_tail) + 8 * concat_ranges(
            np.ones_like(n_tail), n_tail
        )
        tail_hashes = hash_blocks(pos, np.repeat(ends[long_idx], n_tail) - pos)
        hashes[long_idx] += np.add.reduceat(
            tail_hashes, lengths_to_offsets(n_tail)[:-1]
        )
    return hashes


def shingles(words: Ragged, size: int) -> Ragged:
    """Hash every window of ``size`` consecutive words, in text order.

    A text with fewer words yields a single shingle of all its words. An empty one yields none.
    """
    lengths = words.lengths
    starts = words.offsets[:-1] + (size - 1) * np.arange(len(words))
    padded = np.zeros(len(words.values) + (size - 1) * (len(words) + 1), np.uint64)
    padded[concat_ranges(starts, lengths)] = words.values
    window_hashes = np.zeros(len(padded) - size + 1, np.uint64)
    for offset in range(size):
        window_hashes *= _GOLDEN_RATIO_64
        window_hashes += padded[offset : offset + len(window_hashes)]
    counts = np.maximum(lengths - size + 1, np.minimum(lengths, 1))
    return Ragged.from_lengths(
        mix64(window_hashes[concat_ranges(starts, counts)]), counts
    )
