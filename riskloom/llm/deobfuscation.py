"""Normalize leetspeak, inserted spaces and repeated characters with a noisy-channel model.

Each run of identical characters can have several decodings: "1" may be i, l or itself, a dot or
space between letters may be deleted, and "ooo" may be o or oo. These candidates form a lattice, and
the Viterbi algorithm finds the path with the lowest combined cost under the channel model and a
character language model. Decoding is vectorized across all lattices in a batch.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache
from itertools import product
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from riskloom.llm.arrays import (
    Ragged,
    balanced_slices,
    lengths_to_offsets,
    concat_ranges,
    run_starts,
    text_slices,
)
from riskloom.llm.columns import text_or_empty
from riskloom.llm.words import NOT_SPACE, Words, code_points, split_words, utf8_bytes
from riskloom.llm.workers import apply_text_udf, ship_library

# Letters that each digit or symbol can represent. An asterisk masks a vowel.
LEETSPEAK = {
    "0": "o",
    "1": "il",
    "2": "z",
    "3": "e",
    "4": "a",
    "5": "s",
    "6": "g",
    "7": "t",
    "8": "b",
    "9": "g",
    "!": "i",
    "$": "s",
    "(": "c",
    "*": "aeiou",
    "+": "t",
    "@": "a",
    "|": "il",
    "€": "e",
}

# Separator characters inserted between letters to obfuscate a word.
FILLERS = "*,-./_~\N{SOFT HYPHEN}\N{MIDDLE DOT}\N{ZERO WIDTH SPACE}"

# A word with at least this many ambiguous runs is treated as obfuscated.
OBFUSCATION_THRESHOLD = 3

# Model vocabulary: 0 is a word boundary, 1 to 26 are a to z, and all other letters share the rest.
N_SYMBOLS = 40
ORDER = 4
_N_STATES = N_SYMBOLS ** (ORDER - 1)

# Costs are negative log-probabilities in hundredths, so that sums are exact and ties stable.
_COST_SCALE = 100

# Channel cost of a single space inside a word, which occurs in about one word in 20,000.
_STRAY_SPACE_COST = 10 * _COST_SCALE

# No real word exceeds the maximum segment length, so longer segments are decoded in chunks. The
# batch size bounds the number of paths in memory even if every character is ambiguous.
_MAX_SEGMENT_LENGTH = 512
_BYTES_PER_BATCH = 1 << 17

_SPECIAL = "".join(dict.fromkeys([" ", *LEETSPEAK, *FILLERS]))
_OTHER, _LETTER, _SPACE = 0, 1, 2
_AS_WRITTEN = -1


class LatticeArc(NamedTuple):
    """An arc emitting ``copies`` of ``letter`` (0 for the input character) at a channel cost."""

    letter: int
    copies: int
    cost: int


@dataclass(frozen=True)
class CharacterModel:
    """A within-word character 4-gram language model, stored as a flat cost table."""

    costs: np.ndarray

    @classmethod
    def from_counts(cls, counts: np.ndarray) -> "CharacterModel":
        """Build a model from n-gram counts using interpolated Witten-Bell smoothing."""
        probs = np.full(N_SYMBOLS, 1 / N_SYMBOLS)
        for order in range(1, ORDER + 1):
            freqs = counts.reshape(-1, *[N_SYMBOLS] * order).sum(axis=0)
            n_distinct = np.maximum((freqs > 0).sum(axis=-1, keepdims=True), 1)
            probs = (freqs + n_distinct * probs) / (
                freqs.sum(axis=-1, keepdims=True) + n_distinct
            )
        costs = np.round(-_COST_SCALE * np.log(probs)).astype(np.int16).ravel()
        costs[0] = 0  # Additional separators between words have zero cost.
        return cls(costs)

    def restore(self, docs: DataFrame) -> DataFrame:
        """Add a ``restored`` column with the most likely deobfuscated full text, in lower case.

        Nulls are treated as empty strings. Words without letters, such as numbers, are unchanged.
        """
        return docs.withColumn(
            "restored", apply_text_udf(docs.sparkSession, restore, self, "string")
        )


def fit_character_model(docs: DataFrame) -> CharacterModel:
    """Fit a character 4-gram model. Counts are pre-aggregated per task, over at most 40^4 keys."""
    ship_library(docs.sparkSession)
    partial_counts = docs.select(text_or_empty()).mapInArrow(
        _count_partition, "cell long, n long"
    )
    ngram_ids, counts = map(
        np.asarray, partial_counts.groupBy("cell").sum("n").toArrow().columns
    )
    return CharacterModel.from_counts(np.bincount(ngram_ids, counts, N_SYMBOLS**ORDER))


def count_ngrams(texts: pa.StringArray) -> np.ndarray:
    """Count character n-grams, resetting the context at each word boundary."""
    padded = pc.binary_join_element_wise(
        " " * (ORDER - 1), pc.utf8_lower(texts), " ", ""
    )
    symbols = _build_alphabet().symbols[code_points(Ragged.from_arrow(padded)).values]
    ngram_ids = symbols[ORDER - 1 :].astype(np.int32)
    in_word = np.ones(len(ngram_ids), bool)
    for lag in range(1, ORDER):
        prev_symbols = symbols[ORDER - 1 - lag : -lag]
        in_word &= prev_symbols > 0
        ngram_ids += (prev_symbols * in_word) * np.int32(N_SYMBOLS**lag)
    counts = np.bincount(ngram_ids, minlength=N_SYMBOLS**ORDER)
    counts[0] = 0
    return counts


def build_lattice_arcs(
    char: str, repeats: int, obfuscated: bool = False
) -> list[LatticeArc]:
    """Build the lattice arcs for a run of one character, with the run length capped at three.

    In a normal word, a double letter or a dot is most likely genuine. In an ``obfuscated`` word,
    one with at least ``OBFUSCATION_THRESHOLD`` ambiguous runs, it is most likely noise.
    """

    def make_arc(letter: int, copies: int, cost: float) -> LatticeArc:
        return LatticeArc(letter, copies, int(_COST_SCALE * cost))

    def make_letter_arcs(letter: int, cost: float) -> list[LatticeArc]:
        penalties = {1: {1: 0}, 2: {2: 0, 1: 0 if obfuscated else 8}, 3: {1: 0, 2: 0.5}}
        return [
            make_arc(letter, n, cost + extra)
            for n, extra in penalties[min(repeats, 3)].items()
        ]

    if char.isalpha():
        return make_letter_arcs(0, 0)
    if char == " ":
        # Between spaced-out letters, one space is probably filler and several mark a word boundary.
        keep_cost, drop_cost = (1, 0) if repeats == 1 else (0, 2)
        return [make_arc(0, _AS_WRITTEN, keep_cost), make_arc(0, 0, drop_cost)]
    if char in "0123456789$@":
        arcs = [make_arc(0, _AS_WRITTEN, 6 * min(repeats, 2))]
    elif char in FILLERS:
        keep_cost, drop_cost = (5, 0) if obfuscated else (1, 3)
        arcs = [make_arc(0, _AS_WRITTEN, keep_cost), make_arc(0, 0, drop_cost)]
    else:
        arcs = [make_arc(0, _AS_WRITTEN, 1)]
    return arcs + [
        a
        for letter in LEETSPEAK.get(char, "")
        for a in make_letter_arcs(ord(letter), 2)
    ]


def restore(model: CharacterModel, texts: pa.StringArray) -> pa.StringArray:
    """Deobfuscate a batch of texts, decoding each distinct segment only once."""
    lowered = pc.utf8_lower(texts)
    words = split_words(lowered, NOT_SPACE)
    text_starts = lengths_to_offsets(pc.binary_length(lowered).to_numpy() + 1)
    bounds = _find_segment_starts(model, words, text_starts)
    segments = Ragged(words.data, bounds).to_blobs().dictionary_encode()
    distinct = segments.dictionary
    decoded = [
        utf8_bytes(
            _decode(model, code_points(Ragged.from_arrow(distinct[batch])))
        ).to_blobs()
        for batch in balanced_slices(
            pc.binary_length(distinct).to_numpy(), _BYTES_PER_BATCH
        )
    ]
    joined = Ragged.from_arrow(pa.concat_arrays(decoded).take(segments.indices))
    padded = Ragged(
        joined.values, joined.offsets[np.searchsorted(bounds, text_starts)]
    ).to_blobs()
    return pc.binary_slice(padded, 0, -1).cast(pa.string())


class _Alphabet(NamedTuple):
    """Flat lookup tables of the symbol and kind per code point, and the lattice arcs per kind."""

    symbols: np.ndarray
    kinds: np.ndarray
    first_arcs: np.ndarray
    letters: np.ndarray
    copies: np.ndarray
    costs: np.ndarray


@cache
def _build_alphabet() -> _Alphabet:
    codes = np.arange(0x110000, dtype=np.uint32)
    is_letter = np.char.isalpha(codes.view("U1"))
    symbols = np.where(is_letter, 27 + codes % (N_SYMBOLS - 27), 0).astype(np.uint8)
    symbols[ord("a") : ord("z") + 1] = np.arange(1, 27)
    kinds = np.where(is_letter, _LETTER, _OTHER).astype(np.uint8)
    kinds[[*map(ord, _SPECIAL)]] = _SPACE + np.arange(len(_SPECIAL))
    cases = product(f"?a{_SPECIAL}", (False, True), (1, 2, 3))
    arcs = [
        build_lattice_arcs(char, repeats, obfuscated)
        for char, obfuscated, repeats in cases
    ]
    fields = np.array([arc for row in arcs for arc in row]).T.copy()
    return _Alphabet(symbols, kinds, lengths_to_offsets([*map(len, arcs)]), *fields)


def _count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    counts = np.zeros(N_SYMBOLS**ORDER, np.int64)
    for batch in batches:
        for texts in text_slices(batch[0]):
            counts += count_ngrams(texts)
    yield pa.record_batch({"cell": np.flatnonzero(counts), "n": counts[counts > 0]})


def _find_segment_starts(
    model: CharacterModel, words: Words, text_starts: np.ndarray
) -> np.ndarray:
    """Return the start offset of each word or spaced-out word, splitting oversized segments."""
    is_boundary = np.zeros(len(words.data) + 1, bool)
    is_continuation = _continues_spacing(words) | _follows_stray_space(model, words)
    is_boundary[words.starts[~is_continuation]] = is_boundary[text_starts] = True
    bounds = np.flatnonzero(is_boundary)
    n_splits = (np.diff(bounds) - 1) // _MAX_SEGMENT_LENGTH
    splits = np.repeat(bounds[:-1], n_splits) + _MAX_SEGMENT_LENGTH * concat_ranges(
        1, n_splits
    )
    while (is_continuation_byte := words.data[splits] >> 6 == 0b10).any():
        splits -= is_continuation_byte
    return np.insert(bounds, np.searchsorted(bounds, splits), splits)


def _continues_spacing(words: Words) -> np.ndarray:
    """Flag all but the first of three or more spaced-out characters, as in "b a d!"."""
    data = words.data
    starts = words.starts
    ends = words.ends
    widths = np.searchsorted([0xC0, 0xE0, 0xF0], data[starts], "right") + 1
    is_single = ends - starts == widths
    can_end = is_single | (
        (ends - starts == widths + 1) & np.isin(data[ends - 1], [*b"!,.:;?"])
    )
    is_continuation = np.zeros(len(starts) + 1, bool)
    is_continuation[1:-1] = is_single[:-1] & can_end[1:]
    is_continuation[words.offsets] = False
    return is_continuation[:-1] & (
        is_continuation[1:] | np.roll(is_continuation, 1)[:-1]
    )


def _follows_stray_space(model: CharacterModel, words: Words) -> np.ndarray:
    """Flag tokens that continue a word split by a space, as in "stu pid".

    A space affects the language model costs only for the next three symbols, so it is added to the
    lattice only if deleting it saves more on those symbols than its channel cost.
    """
    chars = code_points(Ragged(words.data, np.append(words.starts, len(words.data))))
    symbols = np.pad(_build_alphabet().symbols[chars.values], ORDER)
    window = {
        pos: symbols[ORDER + pos :][chars.offsets[:-1]]
        for pos in range(-ORDER, ORDER - 1)
    }

    def score(state: np.ndarray, positions: range) -> tuple[np.ndarray, np.ndarray]:
        cost = np.zeros_like(state)
        for pos in positions:
            ngram_ids = state * N_SYMBOLS + window[pos]
            state = ngram_ids % _N_STATES * (window[pos] > 0)
            cost = cost + model.costs[ngram_ids]
        return state, cost

    context, _ = score(np.zeros(len(words.starts), np.int32), range(-ORDER, -1))
    (_, split), (_, joined) = score(context, range(-1, ORDER - 1)), score(
        context, range(ORDER - 1)
    )
    between_letters = (
        (window[-2] > 0) & (window[0] > 0) & (words.data[words.starts - 1] == 32)
    )
    is_continuation = np.append(
        between_letters & (split - joined > _STRAY_SPACE_COST), False
    )
    is_continuation[words.offsets] = False
    return is_continuation[:-1]


def _decode(model: CharacterModel, segments: Ragged) -> Ragged:
    """Decode each segment, preserving trailing whitespace and any period or comma before it."""
    alphabet = _build_alphabet()
    is_first = run_starts(segments.values)
    is_first[segments.offsets[:-1]] = True
    runs = segments.where(is_first)
    repeats = np.diff(np.flatnonzero(is_first), append=len(is_first))
    kinds = alphabet.kinds[runs.values]
    last_runs = runs.offsets[1:] - 1
    kinds[last_runs] = _OTHER
    kinds[last_runs[np.isin(runs.values[last_runs - 1], [*b",."])] - 1] = _OTHER
    rows = 6 * kinds.astype(np.int64) + np.minimum(repeats, 3) - 1
    n_arcs = np.diff(alphabet.first_arcs)[rows]
    n_ambiguous, n_letters = (
        Ragged(m, runs.offsets).sums() for m in (n_arcs > 1, kinds == _LETTER)
    )
    arcs = alphabet.first_arcs[
        rows + np.repeat(3 * (n_ambiguous >= OBFUSCATION_THRESHOLD), runs.lengths)
    ]

    ambiguous_segments = np.flatnonzero((n_ambiguous > 0) & (n_letters > 0))
    starts = runs.offsets[ambiguous_segments]
    ends = runs.offsets[ambiguous_segments + 1]
    for pos, best_arcs in _viterbi(
        model, runs.values, arcs.copy(), n_arcs, starts, ends
    ):
        arcs[pos] = best_arcs

    letters = alphabet.letters[arcs]
    copies = alphabet.copies[arcs]
    copies = np.where(copies == _AS_WRITTEN, repeats, copies)
    chars = np.repeat(np.where(letters > 0, letters, runs.values), copies)
    return Ragged(chars, lengths_to_offsets(copies)[runs.offsets])


def _viterbi(
    model: CharacterModel,
    chars: np.ndarray,
    first_arcs: np.ndarray,
    n_arcs: np.ndarray,
    starts: np.ndarray,
    ends: np.ndarray,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield run indices and arcs on the lowest-cost path of each lattice ``starts[i]:ends[i]``."""
    alphabet = _build_alphabet()
    # One entry per path: last run index, lattice end, model state and cumulative cost.
    pos = starts - 1
    state = np.zeros_like(starts)
    cost = np.zeros_like(starts)
    steps = []
    while len(active := np.flatnonzero(pos + 1 < ends)):
        arcs = concat_ranges(first_arcs[pos[active] + 1], n_arcs[pos[active] + 1])
        backpointers = np.repeat(active, n_arcs[pos[active] + 1])
        pos = pos[backpointers] + 1
        ends = ends[backpointers]
        state = state[backpointers]
        cost = cost[backpointers] + alphabet.costs[arcs]
        letters, n_emitted = alphabet.letters[arcs], np.abs(alphabet.copies[arcs])
        symbols = alphabet.symbols[np.where(letters > 0, letters, chars[pos])]
        for emitting in (np.flatnonzero(n_emitted >= n) for n in (1, 2)):
            ngram_ids = state[emitting] * N_SYMBOLS + symbols[emitting]
            cost[emitting] += model.costs[ngram_ids]
            state[emitting] = np.where(symbols[emitting] > 0, ngram_ids % _N_STATES, 0)

        # Keep only the lowest-cost path into each state, or into the end of each lattice.
        merge_keys = pos * _N_STATES + np.where(pos + 1 < ends, state, 0)
        order = np.argsort(merge_keys << 24 | cost, kind="stable")
        best = order[run_starts(merge_keys[order])]
        pos = pos[best]
        ends = ends[best]
        state = state[best]
        cost = cost[best]
        steps.append(
            (pos, arcs[best], backpointers[best], np.flatnonzero(pos + 1 == ends))
        )

    best_paths = np.empty(0, np.int64)
    for pos, arcs, backpointers, finished in reversed(steps):
        best_paths = np.concatenate([best_paths, finished])
        yield pos[best_paths], arcs[best_paths]
        best_paths = backpointers[best_paths]
