"""Shard file format for document token ids, bit-packed at the vocabulary's minimum bit width.

All numbers are little-endian::

    blocks          BLOCK_IDS ids each (the last may hold fewer), least significant bit first
    block offsets   int64 x (blocks + 1): byte offset of each block, then the end of the last one
    document starts int64 x (documents + 1): token offset of each document, then the total count
    document ids    int64 x documents
    validity flags  uint8 x documents: 0 if the document id is null
    trailer         documents, blocks, ids per block, bits per id, MAGIC

Reading requires only NumPy and PyArrow, so a training data loader can use ``ShardReader`` directly.
"""

import struct
from collections.abc import Iterator

import numpy as np
import pyarrow as pa

from riskloom.llm.arrays import Ragged, balanced_slices, lengths_to_offsets

MAGIC = b"RLTOKEN1"
BLOCK_IDS = 4096

_TRAILER = struct.Struct("<qqii8s")
_READ_IDS = 1 << 20


def min_bit_width(n_ids: int) -> int:
    """Return the minimum number of bits needed to represent ids 0 to ``n_ids`` - 1."""
    return max(1, (n_ids - 1).bit_length())


def pack_bits(ids: np.ndarray, bit_width: int) -> np.ndarray:
    """Pack the ids into a bit stream, zero-padded to a multiple of eight ids."""
    if len(ids) and int(ids.max()) >> bit_width:
        raise ValueError(f"Id {ids.max()} doesn't fit into {bit_width} bits")
    # Eight ids fill exactly ``bit_width`` bytes, so each lane has the same offset in every group.
    groups = np.pad(ids, (0, -len(ids) % 8)).reshape(-1, 8)
    words = np.zeros((len(groups), -(-bit_width // 8)), "<u8")
    for lane in range(8):
        word_index, shift = divmod(lane * bit_width, 64)
        values = groups[:, lane].astype(np.uint64)
        words[:, word_index] |= values << np.uint64(shift)
        if shift + bit_width > 64:
            words[:, word_index + 1] |= values >> np.uint64(64 - shift)
    return words.view(np.uint8)[:, :bit_width].ravel()


def unpack_bits(packed: bytes, bit_width: int) -> np.ndarray:
    """Unpack the output of ``pack_bits`` into unsigned 32-bit integers, including the padding."""
    ids = np.empty((len(packed) // bit_width, 8), "<u4")
    padded = packed + bytes(bit_width + 8)
    for lane in range(8):
        byte_offset, shift = divmod(lane * bit_width, 8)
        words = np.ndarray(
            len(ids), "<u8", padded, offset=byte_offset, strides=(bit_width,)
        )
        ids[:, lane] = (words >> np.uint64(shift)) & np.uint64((1 << bit_width) - 1)
    return ids.ravel()


class ShardWriter:
    """Streams documents to a shard file, keeping only their index in memory."""

    def __init__(self, file: pa.NativeFile, bit_width: int):
        self._file, self._bits = file, bit_width
        self._waiting = np.empty(0, np.uint32)
        self._doc_ids: list[pa.Array] = []
        self._lengths = [np.empty(0, np.int64)]

    def append(self, doc_ids: pa.Int64Array, token_ids: Ragged) -> None:
        self._doc_ids.append(
            pa.concat_arrays([doc_ids])
        )  # Copy so the batch's texts can be freed.
        self._lengths.append(token_ids.lengths)
        pending = np.concatenate([self._waiting, token_ids.values])
        n_to_flush = len(pending) - len(pending) % BLOCK_IDS
        self._file.write(pack_bits(pending[:n_to_flush], self._bits))
        self._waiting = pending[n_to_flush:].copy()

    def finish(self) -> tuple[pa.ChunkedArray, int]:
        """Write the last block and the index, and return the document ids and the token count."""
        self._file.write(pack_bits(self._waiting, self._bits))
        data_size = self._file.tell()
        block_offsets = np.append(
            np.arange(0, data_size, BLOCK_IDS * self._bits // 8), data_size
        )
        starts = lengths_to_offsets(np.concatenate(self._lengths))
        doc_ids = pa.chunked_array(self._doc_ids, pa.int64())
        for section in (block_offsets, starts, doc_ids.fill_null(0).to_numpy()):
            self._file.write(section.astype("<i8").tobytes())
        self._file.write(doc_ids.is_valid().to_numpy().tobytes())
        n_blocks = len(block_offsets) - 1
        self._file.write(
            _TRAILER.pack(len(doc_ids), n_blocks, BLOCK_IDS, self._bits, MAGIC)
        )
        return doc_ids, int(starts[-1])


class ShardReader:
    """Random-access shard reader that fetches and unpacks only the blocks each read needs."""

    def __init__(self, file: pa.NativeFile):
        self._file = file
        trailer_offset = file.size() - _TRAILER.size
        if trailer_offset < 0 or not (
            trailer := file.read_at(_TRAILER.size, trailer_offset)
        ).endswith(MAGIC):
            raise ValueError("This isn't a complete token shard")
        n_docs, n_blocks, self._block_ids, self.bits, _ = _TRAILER.unpack(trailer)
        n_index_values = n_blocks + 2 * n_docs + 2
        index = file.read_at(
            8 * n_index_values + n_docs, trailer_offset - 8 * n_index_values - n_docs
        )
        self._block_offsets, self.starts, doc_ids = np.split(
            np.frombuffer(index, "<i8", n_index_values),
            [n_blocks + 1, n_blocks + n_docs + 2],
        )
        self.doc_ids = pa.array(
            doc_ids, mask=~np.frombuffer(index, bool)[8 * n_index_values :]
        )

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions ``start`` to ``stop`` - 1 of this shard."""
        if not 0 <= start <= stop <= self.starts[-1]:
            raise IndexError(
                f"{start} to {stop} isn't within the {self.starts[-1]} tokens"
            )
        first_block, offset_in_block = divmod(start, self._block_ids)
        byte_start, byte_end = self._block_offsets[
            [first_block, -(-stop // self._block_ids)]
        ]
        ids = unpack_bits(
            self._file.read_at(byte_end - byte_start, byte_start), self.bits
        )
        return ids[offset_in_block : offset_in_block + stop - start]

    def document(self, doc_index: int) -> np.ndarray:
        """Return the token ids of the document at zero-based position ``doc_index``."""
        return self.tokens(self.starts[doc_index], self.starts[doc_index + 1])

    def scan(self) -> Iterator[tuple[slice, Ragged]]:
        """Yield all documents in order, as batches of (document index slice, token ids)."""
        for doc_slice in balanced_slices(np.diff(self.starts), _READ_IDS):
            starts = self.starts[doc_slice.start : doc_slice.stop + 1]
            yield doc_slice, Ragged(
                self.tokens(starts[0], starts[-1]), starts - starts[0]
            )
