"""Tests for deobfuscation and toxicity scoring. All insults and obfuscations are synthetic."""

import random
import tracemalloc
from itertools import groupby, product

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from riskloom.llm.deobfuscation import (
    OBFUSCATION_THRESHOLD,
    N_SYMBOLS,
    CharacterModel,
    count_ngrams,
    fit_character_model,
    build_lattice_arcs,
    restore,
)
from riskloom.llm.toxicity import fit_toxicity
from riskloom.sources.tables import create_local_table
from tests.llm.made_up_corpus import (
    EDGE_CASE_TEXTS,
    collect_sorted_by_id,
    documents,
    generate_text,
    words,
)

INSULTS = ["nitwit", "blockhead", "simpleton"]
OBFUSCATED_INSULTS = [
    "n1tw1t",
    "bl0ckh3@d",
    "$imp1eton",
    "n i t w i t",
    "b.l.o.c.k.h.e.a.d",
    "NIIIITWIIIT",
]
OBFUSCATED_INSULTS += ["ni twit", "blo ckhead", "sim ple ton"]
SENTENCES = (
    "you are a silly nitwit and a simpleton. look at this good book, it is well known. "
)


@pytest.fixture(scope="module")
def characters():
    return CharacterModel.from_counts(count_ngrams(pa.array([SENTENCES] * 50)))


def generate_toxic_text(rng: random.Random, insults: list[str], n_words: int) -> str:
    tokens = words(rng, n_words)
    for _ in range(2):
        tokens.insert(rng.randrange(len(tokens)), f"{rng.choice(insults)} and")
    return " ".join(tokens)


@pytest.fixture(scope="module")
def model(spark):
    rng = random.Random(9)
    texts = [
        generate_toxic_text(rng, INSULTS, 80) if n % 8 == 0 else generate_text(rng, 80)
        for n in range(600)
    ]
    labels_df = spark.range(400).selectExpr("id AS doc_id", "int(id % 8 = 0) AS toxic")
    return fit_toxicity(documents(spark, texts), labels_df, max_examples=200)


@pytest.mark.parametrize(
    ("written", "meant"),
    [
        ("Y0u 4re a $i11y N1TW!T!", "you are a silly nitwit!"),
        ("you n i t w i t.", "you nitwit."),
        ("y o u  a r e", "you  are"),
        ("é, a sil ly nit wit and sim ple ton", "é, a silly nitwit and simpleton"),
        ("a nit\nwit, a nit  wit", "a nit\nwit, a nit  wit"),
        ("s-i-m-p-l-e-t-o-n, s*lly", "simpleton, silly"),
        ("loooook at thiiiis niitwit", "look at this nitwit"),
        ("nniittwwiitt, n.i.t.w.i.t.", "nitwit, nitwit."),
        ("a good book, well-known in 2014.\n", "a good book, well-known in 2014.\n"),
    ],
)
def test_restore_deobfuscates_and_preserves_plain_text(characters, written, meant):
    assert restore(characters, pa.array([" ", written, ""])).to_pylist() == [
        " ",
        meant,
        "",
    ]


def test_restore_does_not_merge_words_across_documents(characters):
    assert restore(characters, pa.array(["a nit", "wit"])).to_pylist() == [
        "a nit",
        "wit",
    ]


@settings(deadline=None, database=None, derandomize=True)
@given(st.text("ilost10$.!", max_size=6))
def test_viterbi_finds_minimum_cost_path(characters, infix):
    runs = [(character, len(list(run))) for character, run in groupby(f"s{infix}t")]
    is_obfuscated = (
        sum(len(build_lattice_arcs(*run)) > 1 for run in runs) >= OBFUSCATION_THRESHOLD
    )
    costs = {}
    for path in product(*(build_lattice_arcs(*run, is_obfuscated) for run in runs)):
        text = "".join(
            (chr(arc.letter) if arc.letter else character)
            * (n if arc.copies < 0 else arc.copies)
            for arc, (character, n) in zip(path, runs)
        )
        cost, state = sum(arc.cost for arc in path), 0
        for character in f"{text} ":
            symbol = ord(character) - 96 if character.isalpha() else 0
            cost += int(characters.costs[state * N_SYMBOLS + symbol])
            state = symbol and (state * N_SYMBOLS + symbol) % N_SYMBOLS**3
        costs[text] = min(cost, costs.get(text, cost))
    (decoded,) = restore(characters, pa.array([f"s{infix}t"])).to_pylist()
    assert costs[decoded] == min(costs.values())


def test_restore_decodes_highly_ambiguous_text_in_bounded_memory(characters):
    texts = pa.array(["a1*" * 200_000 + " n1tw1t", "語" * 1000 + "é" * 1000])
    tracemalloc.start()
    decoded, _ = restore(characters, texts).to_pylist()
    peak_bytes = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert decoded.endswith(" nitwit") and peak_bytes < 150 << 20


def test_character_model_counts_ngrams_from_all_documents(spark):
    texts = [*EDGE_CASE_TEXTS, SENTENCES, "a1" * 40_000]
    docs_df = documents(spark, texts)
    char_model = fit_character_model(docs_df)
    counts = sum(count_ngrams(pa.array([text or ""])) for text in texts)
    assert np.array_equal(char_model.costs, CharacterModel.from_counts(counts).costs)
    probability_sums = np.exp(-char_model.costs.reshape(-1, N_SYMBOLS)[1:] / 100).sum(
        axis=1
    )
    assert np.abs(probability_sums - 1).max() < 0.01
    assert [row.restored for row in collect_sorted_by_id(char_model.restore(docs_df))][
        :4
    ] == ["", *EDGE_CASE_TEXTS[1:4]]


def test_detects_obfuscated_insults_when_trained_on_plain_text(spark, model):
    rng = random.Random(10)
    toxic = [
        generate_toxic_text(rng, [insult], n)
        for insult in INSULTS + OBFUSCATED_INSULTS
        for n in (5, 200)
    ]
    clean = [
        *EDGE_CASE_TEXTS,
        *(generate_text(rng, n) for n in (3, 80, 80, 80, 50_000)),
    ]
    rows = collect_sorted_by_id(model.score(documents(spark, toxic + clean)))
    assert [row.predicted for row in rows] == [1] * len(toxic) + [0] * len(clean)
    assert all(0 < row.score < 1 for row in rows)


def test_detects_insults_at_end_of_long_text(spark, model):
    text = f"{generate_text(random.Random(11), 20_000)} {' '.join(INSULTS * 20)}"
    assert model.score(documents(spark, [text])).first().predicted == 1


def test_scores_fall_back_to_prior_without_labels(spark):
    docs_df = documents(spark, ["some text", None])
    prior_model = fit_toxicity(
        docs_df, create_local_table(spark, [], "doc_id long, toxic int")
    )
    assert [round(row.score, 2) for row in prior_model.score(docs_df).collect()] == [
        0.25,
        0.25,
    ]


def test_detects_short_toxic_passage_in_long_text(spark, model):
    rng = random.Random(12)
    passage = generate_toxic_text(rng, INSULTS[:1], 20)
    padding = words(rng, 50_000)
    texts = [
        " ".join([*padding[:offset], passage, *padding[offset:n]])
        for n in (2000, 50_000)
        for offset in (0, 190, 995, n)
    ]
    rows = collect_sorted_by_id(
        model.score(documents(spark, [*texts, " ".join(padding)], n_partitions=1))
    )
    assert [row.predicted for row in rows] == [1] * len(texts) + [0]
    assert model.score(documents(spark, texts[-1:])).first().score == rows[-2].score


def test_long_text_score_equals_max_passage_score(spark, model):
    tokens = words(random.Random(13), 20_000)
    for offset, insult in zip((0, 200, 399, 400, 450), INSULTS * 2):
        tokens[offset] = insult
    passages = [tokens[start : start + 200] for start in range(460)]
    doc_row, *passage_rows = collect_sorted_by_id(
        model.score(documents(spark, map(" ".join, [tokens, *passages])))
    )
    assert 1 - doc_row.score == pytest.approx(
        1 - max(row.score for row in passage_rows)
    )
