"""Tests for the array helpers against plain Python reference implementations."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.arrays import Ragged, balanced_slices, text_slices
from riskloom.llm.words import (
    NOT_SPACE,
    code_points,
    split_normalized_words,
    shingles,
    split_words,
    utf8_bytes,
)


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text("ab \n\x00é🙂", max_size=40), max_size=6))
def test_shingle_hashes_match_iff_words_match(texts):
    hashed = shingles(split_words(pa.array(texts, pa.string()), NOT_SPACE).hashes(), 3)
    expected = [
        [tuple(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))]
        for words in (re.findall("[^ \n]+", text) for text in texts)
    ]
    assert list(hashed.lengths) == list(map(len, expected))
    pairs = set(zip(hashed.values, sum(expected, [])))
    assert len(pairs) == len(set(hashed.values)) == len(set(sum(expected, [])))


def test_long_word_hashes_depend_on_every_byte_and_its_position():
    words = ["a" * i + "b" + "a" * (99 - i) for i in range(100)] + [
        "a" * n for n in range(1, 99)
    ]
    assert len(set(split_words(pa.array(words), NOT_SPACE).hashes().values)) == len(
        words
    )


@settings(deadline=None, database=None, derandomize=True)
@given(st.lists(st.text(max_size=9), max_size=5))
def test_code_points_round_trip(texts):
    characters = code_points(Ragged.from_arrow(pa.array(["skipped", *texts])[1:]))
    assert list(characters.lengths) == list(map(len, texts))
    assert utf8_bytes(characters).to_blobs().cast(pa.string()).to_pylist() == texts


def test_normalized_words_ignore_case_and_punctuation():
    hashes = split_normalized_words(
        pa.array(["Straße—“Été”, 日本!", "STRASSE été 日 本"])
    ).hashes()
    assert len(hashes.row(0)) == 4 and list(hashes.row(0)) == list(hashes.row(1))


def test_slices_respect_size_budget_and_cover_all_rows():
    sizes = np.array([4, 4, 0, 30, 2, 9, 1])
    assert [list(sizes[s]) for s in balanced_slices(sizes, 10)] == [
        [4, 4, 0],
        [30],
        [2],
        [9, 1],
    ]
    chunks = text_slices(pa.array(["abc", None, "de"]), 3)
    assert [chunk.to_pylist() for chunk in chunks] == [["abc", ""], ["de"]]
