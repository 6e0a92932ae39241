"""Word, line and character statistics for text, using only built-in Spark functions."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_distinct,
    array_remove,
    concat_ws,
    get,
    least,
    length,
    lit,
    octet_length,
    regexp_count,
    replace,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
)

from riskloom.llm.columns import let, positions, text_or_empty, with_fields

REPEAT_WINDOW = 8

_SPACE = r"\x20\x09-\x0D"

COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_echo_words",
    "n_capitals",
    "n_digits",
    "n_exclamations",
)

# Input features for the quality rules and classifiers, as SQL expressions over the counts.
FEATURES = {
    "n_words": "double(n_words)",
    "mean_word_length": "word_chars / greatest(n_words, 1)",
    "words_per_line": "n_words / greatest(n_lines, 1)",
    "symbols_per_word": "n_symbols / greatest(n_words, 1)",
    "exclamations_per_word": "n_exclamations / greatest(n_words, 1)",
    "capital_share": "n_capitals / greatest(word_chars, 1)",
    "digit_share": "n_digits / greatest(word_chars, 1)",
    "echo_word_share": "n_echo_words / greatest(n_words, 1)",
    "repeat_word_share": "n_repeat_words / greatest(n_words, 1)",
    "dup_line_share": "n_dup_lines / greatest(n_lines, 1)",
}


def with_statistics(docs: DataFrame) -> DataFrame:
    """Add the ``COUNTS`` columns, computed over each full text in one pass without a shuffle.

    Words are split on ASCII whitespace, and blank lines are ignored. ``word_chars`` counts code
    points in words, ``n_symbols`` counts the characters ``#*$%&|<>``, and ``n_dup_lines`` counts
    duplicates of earlier lines. ``n_repeat_words`` counts words covered by an eight-word window
    that occurs more than once, including its first occurrence. ``n_echo_words`` counts words equal
    to the preceding word.

    All counts are 0 for null or empty text. Existing columns with the same names are overwritten.
    """
    text = text_or_empty()
    words = array_remove(split(text, f"[{_SPACE}]"), "")
    lines = F.filter(split(text, "\n"), lambda line: line.rlike(f"[^{_SPACE}]"))
    return with_fields(
        docs, let(words, lambda ws: let(lines, lambda ls: _counts(text, ws, ls)))
    )


def _counts(text: Column, words: Column, lines: Column) -> Column:
    counts = {
        "n_words": size(words),
        "word_chars": length(concat_ws("", words)),
        "n_symbols": regexp_count(text, lit("[#*$%&|<>]")),
        "n_dup_lines": size(lines) - size(array_distinct(lines)),
        "n_repeat_words": let(_window_hashes(words), _words_in_repeated_windows),
        "n_lines": size(lines),
        "n_echo_words": size(
            F.filter(words, lambda word, i: word == get(words, i - 1))
        ),
        "n_capitals": regexp_count(text, lit(r"\p{Lu}")),
        "n_digits": regexp_count(text, lit("[0-9]")),
        "n_exclamations": octet_length(text) - octet_length(replace(text, lit("!"))),
    }
    return struct(*[counts[name].cast("long").alias(name) for name in COUNTS])


def _window_hashes(words: Column) -> Column:
    return let(
        transform(words, lambda word: xxhash64(word)),
        lambda hashes: transform(
            positions(size(hashes) - REPEAT_WINDOW + 1),
            lambda start: xxhash64(F.slice(hashes, start + 1, REPEAT_WINDOW)),
        ),
    )


def _words_in_repeated_windows(windows: Column) -> Column:
    """Count the words covered by duplicate windows.

    Sorting by hash makes duplicates adjacent. Most texts have none and skip the sort.
    """

    def find_duplicate_starts(sorted_windows: Column) -> Column:
        duplicates = F.filter(
            sorted_windows,
            lambda window, i: (window.hash == get(sorted_windows, i - 1).hash)
            | (window.hash == get(sorted_windows, i + 1).hash),
        )
        return sort_array(duplicates.start)

    def count_covered_words(starts: Column) -> Column:
        new_word_counts = transform(
            starts,
            lambda start, i: least(start - get(starts, i - 1), lit(REPEAT_WINDOW)),
        )
        return aggregate(new_word_counts, lit(0), lambda acc, x: acc + x)

    indexed_windows = transform(
        windows, lambda h, i: struct(h.alias("hash"), i.alias("start"))
    )
    all_distinct = size(array_distinct(windows)) == size(windows)
    return when(all_distinct, 0).otherwise(
        let(
            let(sort_array(indexed_windows), find_duplicate_starts), count_covered_words
        )
    )
