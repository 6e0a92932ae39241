"""Detect licence notices with a positional index of rare words, using only Spark built-ins.

The index maps each template's rarest words to their positions in it. When a text contains an
indexed word, each of its postings votes for a template start position. A start on which two
postings agree is a candidate, which is then verified against the template's text and key phrases.
"""

import json
import math
import re
import string
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_append,
    array_compact,
    array_contains,
    array_distinct,
    array_intersect,
    array_join,
    array_max,
    array_min,
    array_remove,
    coalesce,
    concat,
    concat_ws,
    explode,
    flatten,
    forall,
    from_json,
    get,
    greatest,
    lit,
    size,
    sort_array,
    split,
    struct,
    transform,
    translate,
    when,
)

from riskloom.functions.columns import array_literal
from riskloom.llm.columns import let, positions, text_or_empty, with_fields
from riskloom.llm.license_templates import BASE_PHRASES, Template, default_templates

# Maximum number of inserted or deleted words for two words to still count as aligned.
POSITION_TOLERANCE = 4

_SEPARATOR = r"[\x00-\x2F\x3A-\x60\x7B-\x7F]"
_TO_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)
_VOTE = "struct<template int, start int, place int>"
_TEMPLATE = "struct<label string, words array<string>, weights array<long>, phrases array<string>>"


def scan_licenses(
    docs: DataFrame,
    templates: Sequence[Template] | None = None,
    base_phrases: Mapping[str, str] = BASE_PHRASES,
    min_score: float = 0.7,
) -> DataFrame:
    """Scan each full text and add licence columns, in two passes without shuffling documents.

    Words are split on ASCII punctuation, spaces and control characters, with A-Z lowercased.

    - ``n_words``: the word count;
    - ``n_base``, ``first_word``, ``last_word``, ``base_labels``: the number of base phrase matches,
      their first and last start positions (0-based, null if there are none), and their labels;
    - ``notices``: each verified template's label, start and score. The score is the IDF-weighted
      fraction of its words found at their expected positions, and is at least ``min_score``;
    - ``labels``: the distinct base phrase and notice labels, sorted and comma-separated;
    - ``score``: the highest notice score, or 0 if there are no notices.

    Null text is treated as empty and has no labels. Every row, including duplicates, is scanned and
    counts towards the IDF. Existing columns with these names are replaced.
    """
    templates = default_templates() if templates is None else templates
    if any(len(_split_words(template.text)) < 2 for template in templates):
        raise ValueError("A template needs at least two words")
    lowered = translate(text_or_empty(), string.ascii_uppercase, string.ascii_lowercase)
    words = array_remove(split(lowered, _SEPARATOR), "")
    idf = _compute_idf(
        docs, words, {w for t in templates for w in _split_words(t.text)}
    )
    index = _rare_word_index(templates, idf)
    lookup_words = sorted(
        {*index, *(_split_words(phrase)[0] for phrase in base_phrases)}
    )

    def scan(words: Column) -> Column:
        hits = F.filter(
            positions(size(words)), lambda pos: words[pos].isin(lookup_words)
        )
        return let(hits, lambda hits: build_summary(words, hits))

    def build_summary(words: Column, hits: Column) -> Column:
        notices = _verify_candidates(
            words, _find_candidates(words, hits, index), templates, idf, min_score
        )
        phrase_matches = _find_base_phrase_matches(words, hits, base_phrases)
        return let(
            phrase_matches,
            lambda p: let(notices, lambda n: _summarize_matches(words, p, n)),
        )

    return with_fields(docs, let(words, scan))


def _split_words(text: str) -> list[str]:
    return [word for word in re.split(_SEPARATOR, text.translate(_TO_LOWER)) if word]


def _compute_idf(
    docs: DataFrame, words: Column, vocabulary: set[str]
) -> dict[str, int]:
    """Compute the smoothed IDF of each licence word over all documents, scaled by 1000."""
    matched_words = array_intersect(words, array_literal(sorted(vocabulary), "string"))
    # Append an empty-string sentinel to each document to get the document count in the same pass.
    occurrences = docs.select(explode(array_append(matched_words, "")).alias("word"))
    counts = defaultdict(int, occurrences.groupBy("word").count().collect())
    return {
        w: round(1000 * math.log1p((counts[""] + 1) / (counts[w] + 1)))
        for w in vocabulary
    }


def _rare_word_index(
    templates: Sequence[Template], idf: Mapping[str, int]
) -> dict[str, list]:
    """Build postings for the rarest third of each template's words, with a minimum of three."""
    index = defaultdict(list)
    for template_id, template in enumerate(templates):
        words = _split_words(template.text)
        # Rank words repeated in the template last, since they imply an ambiguous start position.
        by_rarity = sorted(
            set(words), key=lambda word: (words.count(word) > 1, -idf[word], word)
        )
        anchors = by_rarity[: max(3, len(by_rarity) // 3)]
        for pos, word in enumerate(words):
            if word in anchors:
                index[word].append({"template": template_id, "place": pos})
    return index


def _find_candidates(words: Column, hits: Column, index: Mapping[str, list]) -> Column:
    """Return the sorted (template, start) pairs on which two words agree within the tolerance."""
    index_schema = "map<string, array<struct<template int, place int>>>"
    postings = from_json(lit(json.dumps(index)), index_schema)

    def get_votes(pos: Column) -> Column:
        return transform(
            postings[words[pos]],
            lambda p: struct(p.template, pos - p.place, p.place).cast(_VOTE),
        )

    def votes_agree(a: Column, b: Column) -> Column:
        return (
            (a.template == b.template)
            & (a.place != b.place)
            & (b.start - a.start <= POSITION_TOLERANCE)
        )

    def select_candidates(votes: Column) -> Column:
        confirmed_votes = F.filter(
            votes, lambda vote, i: votes_agree(vote, get(votes, i + 1))
        )
        return transform(confirmed_votes, lambda vote: vote.dropFields("place"))

    def deduplicate_sorted(entries: Column) -> Column:
        # Compare adjacent entries, since ``array_distinct`` is quadratic on structs.
        return F.filter(
            entries, lambda entry, i: ~entry.eqNullSafe(get(entries, i - 1))
        )

    votes = sort_array(flatten(array_compact(transform(hits, get_votes))))
    return let(let(votes, select_candidates), deduplicate_sorted)


def _verify_candidates(
    words: Column,
    candidates: Column,
    templates: Sequence[Template],
    idf: Mapping[str, int],
    min_score: float,
) -> Column:
    entries = [
        {
            "label": template.label,
            "words": _split_words(template.text),
            "weights": [idf[word] for word in _split_words(template.text)],
            "phrases": [
                f" {' '.join(_split_words(phrase))} " for phrase in template.key_phrases
            ],
        }
        for template in templates
    ]
    template_array = array_literal(entries, _TEMPLATE)

    def slice_with_tolerance(start: Column, length: Column | int) -> Column:
        first = greatest(start - POSITION_TOLERANCE, lit(0))
        return F.slice(
            words,
            first + 1,
            greatest(start + length + 2 * POSITION_TOLERANCE - first, lit(0)),
        )

    def sum_weights(weights: Column) -> Column:
        return aggregate(weights, lit(0).cast("long"), lambda acc, weight: acc + weight)

    def score_candidate(template: Column, start: Column) -> Column:
        passage = concat_ws(
            " ", lit(""), slice_with_tolerance(start, size(template.words)), lit("")
        )
        has_phrases = forall(template.phrases, lambda phrase: passage.contains(phrase))
        matched_weights = F.filter(
            template.weights,
            lambda _, i: array_contains(
                slice_with_tolerance(start + i, 1), template.words[i]
            ),
        )
        return struct(
            template.label.alias("label"),
            greatest(start, lit(0)).cast("long").alias("first_word"),
            when(
                has_phrases,
                sum_weights(matched_weights) / sum_weights(template.weights),
            ).alias("score"),
        )

    scored = transform(
        candidates,
        lambda c: let(
            template_array[c.template],
            lambda template: score_candidate(template, c.start),
        ),
    )
    verified = sort_array(F.filter(scored, lambda notice: notice.score >= min_score))
    return let(verified, _deduplicate_notices)


def _deduplicate_notices(notices: Column) -> Column:
    """Deduplicate nearby notices with the same label, keeping the top score, or the first if tied."""

    def is_duplicate(notice: Column, other: Column, outranked: Column) -> Column:
        is_nearby = F.abs(notice.first_word - other.first_word) <= POSITION_TOLERANCE
        return ((notice.label == other.label) & is_nearby & outranked).eqNullSafe(True)

    def should_keep(notice: Column, i: Column) -> Column:
        previous = get(notices, i - 1)
        following = get(notices, i + 1)
        duplicates_previous = is_duplicate(
            notice, previous, previous.score >= notice.score
        )
        return ~duplicates_previous & ~is_duplicate(
            notice, following, following.score > notice.score
        )

    return F.filter(notices, should_keep)


def _find_base_phrase_matches(
    words: Column, hits: Column, base_phrases: Mapping[str, str]
) -> Column:
    entries = [
        {"words": _split_words(text), "label": label}
        for text, label in base_phrases.items()
    ]

    def find_matches(phrase: Column) -> Column:
        length = size(phrase.words)
        starts = F.filter(
            hits, lambda pos: F.slice(words, pos + 1, length) == phrase.words
        )
        return transform(
            starts,
            lambda pos: struct(
                pos.cast("long").alias("start"), phrase.label.alias("label")
            ),
        )

    phrases = array_literal(entries, "struct<words array<string>, label string>")
    return flatten(transform(phrases, find_matches))


def _summarize_matches(
    words: Column, phrase_matches: Column, notices: Column
) -> Column:
    def format_labels(labels: Column) -> Column:
        return array_join(sort_array(array_distinct(labels)), ",")

    return struct(
        size(words).cast("long").alias("n_words"),
        size(phrase_matches).cast("long").alias("n_base"),
        array_min(phrase_matches.start).alias("first_word"),
        array_max(phrase_matches.start).alias("last_word"),
        format_labels(phrase_matches.label).alias("base_labels"),
        format_labels(concat(phrase_matches.label, notices.label)).alias("labels"),
        coalesce(array_max(notices.score), lit(0.0)).alias("score"),
        notices.alias("notices"),
    )
