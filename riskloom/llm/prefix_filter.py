"""Exact Jaccard similarity join of two small groups of sets: vectorized PPJoin+ (Xiao et al. 2008).

Each set is represented by its size and the ascending keys of the elements it shares with any other
set. Unshared elements would sort first and can never match, so only their count matters.
"""

from fractions import Fraction
from typing import NamedTuple

import numpy as np

from riskloom.llm.arrays import Ragged, balanced_slices, concat_ranges, run_starts

_SUFFIX_DEPTH = 2
_MATCHES_PER_BATCH = 1 << 20


class _Pairs(NamedTuple):
    """Candidate pairs (x, y), their prefix overlap, and each set's offset after the last match."""

    x: np.ndarray
    y: np.ndarray
    common: np.ndarray
    x_rest: np.ndarray
    y_rest: np.ndarray

    def where(self, mask: np.ndarray) -> "_Pairs":
        return _Pairs(*(field[mask] for field in self))


def prefix_lengths(
    n_shared: np.ndarray, sizes: np.ndarray, threshold: Fraction
) -> np.ndarray:
    """Count the shared elements in each set's prefix of ``size - ceil(threshold * size) + 1``."""
    return np.clip(n_shared - _ceil_multiply(sizes, threshold) + 1, 0, n_shared)


def similar_pairs(
    sets: Ragged, sizes: np.ndarray, n_candidates: np.ndarray, threshold: Fraction
) -> tuple[np.ndarray, np.ndarray]:
    """Return all pairs (x, y) with ``y < n_candidates[x]`` and Jaccard similarity >= threshold."""
    elements, ranks = np.unique(sets.values, return_inverse=True)
    sets = Ragged(ranks, sets.offsets)
    ends = sets.offsets[1:]

    def required_suffix_overlap(pairs: _Pairs) -> np.ndarray:
        return (
            _ceil_multiply(sizes[pairs.x] + sizes[pairs.y], threshold / (1 + threshold))
            - pairs.common
        )

    pairs = _join_on_prefixes(
        sets, prefix_lengths(sets.lengths, sizes, threshold), n_candidates
    )
    smaller, larger = np.sort([sizes[pairs.x], sizes[pairs.y]], axis=0)
    pairs = pairs.where(smaller >= _ceil_multiply(larger, threshold))
    max_suffix_overlap = np.minimum(
        ends[pairs.x] - pairs.x_rest, ends[pairs.y] - pairs.y_rest
    )
    pairs = pairs.where(max_suffix_overlap >= required_suffix_overlap(pairs))
    pairs = pairs.where(
        _suffix_bounds(sets, len(elements), pairs) >= required_suffix_overlap(pairs)
    )
    pairs = pairs.where(
        _suffix_overlaps(sets, len(elements), pairs) >= required_suffix_overlap(pairs)
    )
    return pairs.x, pairs.y


def _ceil_multiply(values: np.ndarray, factor: Fraction) -> np.ndarray:
    return -(-values * factor.numerator // factor.denominator)


def _join_on_prefixes(
    sets: Ragged, lengths: np.ndarray, n_candidates: np.ndarray
) -> _Pairs:
    """Self-join the sets on their prefix elements and return the distinct candidate pairs."""
    n_sets = len(sets)
    positions = concat_ranges(sets.offsets[:-1], lengths)
    set_indices = np.repeat(np.arange(n_sets), lengths)
    base_keys = sets.values[positions] * n_sets
    order = np.argsort(base_keys + set_indices)
    postings = (base_keys + set_indices)[order]
    posting_starts = np.searchsorted(postings, base_keys)
    n_matches = (
        np.searchsorted(postings, base_keys + n_candidates[set_indices])
        - posting_starts
    )

    width = int(n_candidates.max(initial=1))
    overlaps, x_last, y_last = np.zeros((3, n_sets * width), np.int64)
    for batch in balanced_slices(n_matches, _MATCHES_PER_BATCH):
        matched = order[concat_ranges(posting_starts[batch], n_matches[batch])]
        pair_ids = (
            np.repeat(set_indices[batch] * width, n_matches[batch])
            + set_indices[matched]
        )
        overlaps += np.bincount(pair_ids, minlength=len(overlaps))
        np.maximum.at(x_last, pair_ids, np.repeat(positions[batch], n_matches[batch]))
        np.maximum.at(y_last, pair_ids, positions[matched])
    pair_ids = np.flatnonzero(overlaps)
    return _Pairs(
        *np.divmod(pair_ids, width),
        overlaps[pair_ids],
        x_last[pair_ids] + 1,
        y_last[pair_ids] + 1
    )


def _suffix_bounds(sets: Ragged, n_elements: int, pairs: _Pairs) -> np.ndarray:
    """Upper-bound the suffix overlap by recursively splitting both suffixes at x's median."""
    sorted_keys = np.append(
        sets.owners() * n_elements + sets.values, len(sets) * n_elements
    )

    def upper_bound(x_start, x_end, y_start, y_end, depth: int) -> np.ndarray:
        if not depth:
            return np.minimum(x_end - x_start, y_end - y_start)
        x_mid = (x_start + x_end) // 2
        pivot = pairs.y * n_elements + sorted_keys[x_mid] % n_elements
        y_split = np.clip(np.searchsorted(sorted_keys, pivot), y_start, y_end)
        pivot_found = (
            (x_mid < x_end) & (y_split < y_end) & (sorted_keys[y_split] == pivot)
        )
        left = upper_bound(x_start, x_mid, y_start, y_split, depth - 1)
        right = upper_bound(
            np.minimum(x_mid + 1, x_end), x_end, y_split + pivot_found, y_end, depth - 1
        )
        return left + pivot_found + right

    ends = sets.offsets[1:]
    return upper_bound(
        pairs.x_rest, ends[pairs.x], pairs.y_rest, ends[pairs.y], _SUFFIX_DEPTH
    )


def _suffix_overlaps(sets: Ragged, n_elements: int, pairs: _Pairs) -> np.ndarray:
    """Count exactly how many elements of y's suffix are in x. ``pairs`` must be sorted by x."""
    overlaps = np.zeros(len(pairs.x), np.int64)
    in_x = np.zeros(n_elements, bool)
    lengths = sets.offsets[pairs.y + 1] - pairs.y_rest
    group_offsets = np.append(np.flatnonzero(run_starts(pairs.x)), len(pairs.x))
    for group in map(slice, group_offsets, group_offsets[1:]):
        x_elements = sets.row(pairs.x[group.start])
        in_x[x_elements] = True
        is_match = in_x[sets.values[concat_ranges(pairs.y_rest[group], lengths[group])]]
        overlaps[group] = Ragged.from_lengths(is_match, lengths[group]).sums()
        in_x[x_elements] = False
    return overlaps
