"""SimHash fingerprints of sliding windows, and an exact search within a Hamming radius."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np

from riskloom.llm.arrays import Ragged, balanced_slices, lengths_to_offsets

_N_BLOCKS = 4
_BLOCK_VALUES = 1 << 16

_WINDOWS_PER_BATCH = 1 << 12
_PROBES_PER_BATCH = 1 << 20


def window_fingerprints(
    word_hashes: np.ndarray, window_sizes: Sequence[int]
) -> list[np.ndarray]:
    """Compute the SimHash (bitwise majority of word hashes) of every window, for each window size.

    Prefix sums make the cost per window independent of its size. Several counters are packed into
    one machine word; carries between them cancel when two prefix sums are subtracted.
    """
    max_size = max(window_sizes, default=1)
    counter_dtype = np.min_scalar_type(max_size)
    fingerprints = [
        np.empty(max(len(word_hashes) - size + 1, 0), np.uint64)
        for size in window_sizes
    ]
    for start in range(0, len(word_hashes), _WINDOWS_PER_BATCH):
        batch_hashes = word_hashes[start : start + _WINDOWS_PER_BATCH + max_size - 1]
        bits = np.unpackbits(np.append(np.uint64(0), batch_hashes).view(np.uint8))
        prefix_sums = (
            bits.astype(counter_dtype, copy=False)
            .reshape(-1, 64)
            .view(np.uint64)
            .cumsum(axis=0)
        )
        for size, output in zip(window_sizes, fingerprints):
            batch = output[start : start + _WINDOWS_PER_BATCH]
            bit_counts = (
                prefix_sums[size : size + len(batch)] - prefix_sums[: len(batch)]
            ).view(counter_dtype)
            batch[:] = np.packbits(bit_counts.ravel() > size // 2).view(np.uint64)
    return fingerprints


@dataclass(frozen=True)
class HammingIndex:
    """Multi-index hashing (Norouzi, Punjani and Fleet 2012) over four 16-bit blocks.

    Two fingerprints within ``radius`` differ by at most ``radius // 4`` bits in some block. Each
    fingerprint is indexed under every value within that distance of its blocks, so four lookups
    find all matches.
    """

    fingerprints: np.ndarray
    radius: int
    tables: tuple[Ragged, ...]

    @classmethod
    def build(cls, fingerprints: np.ndarray, radius: int) -> "HammingIndex":
        flip_masks, tables = _bit_flip_masks(radius), []
        for block in _split_into_blocks(fingerprints):
            keys = (block[:, None] ^ flip_masks).ravel()
            entries = (np.argsort(keys, kind="stable") // len(flip_masks)).astype(
                np.int32
            )
            offsets = lengths_to_offsets(np.bincount(keys, minlength=_BLOCK_VALUES))
            tables.append(Ragged(entries, offsets.astype(np.int32)))
        return cls(fingerprints, radius, tuple(tables))

    @staticmethod
    def bytes_per_fingerprint(radius: int) -> int:
        return 8 + 4 * _N_BLOCKS * len(_bit_flip_masks(radius))

    def search(
        self, queries: np.ndarray
    ) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray]]:
        """Yield each pair within the radius once, in batches of (query, entry, distance) arrays."""
        for block_index, (block, table) in enumerate(
            zip(_split_into_blocks(queries), self.tables)
        ):
            bucket_sizes = table.lengths
            probe_ids = np.flatnonzero((bucket_sizes > 0).take(block))
            for batch in balanced_slices(
                bucket_sizes[block[probe_ids]], _PROBES_PER_BATCH
            ):
                candidates = table.take(block[probe_ids[batch]].astype(np.int64))
                query_ids = np.repeat(probe_ids[batch], candidates.lengths)
                diff_bits = queries[query_ids] ^ self.fingerprints[candidates.values]
                matches = np.flatnonzero(np.bitwise_count(diff_bits) <= self.radius)
                block_dists = np.bitwise_count(_split_into_blocks(diff_bits[matches]))
                is_new = (block_dists[:block_index] > self.radius // _N_BLOCKS).all(
                    axis=0
                )
                yield query_ids[matches[is_new]], candidates.values[
                    matches[is_new]
                ], block_dists.sum(axis=0)[is_new]


def _split_into_blocks(fingerprints: np.ndarray) -> np.ndarray:
    return fingerprints.view(np.uint16).reshape(-1, _N_BLOCKS).T


def _bit_flip_masks(radius: int) -> np.ndarray:
    values = np.arange(_BLOCK_VALUES, dtype=np.uint16)
    return values[np.bitwise_count(values) <= radius // _N_BLOCKS]
