"""DuckDB reference queries for testing the exactly specified outputs of the corpus jobs."""

_LOWERED = "translate(body, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz')"
_NOT_SPACE = r"[^\x20\x09-\x0D]+"
_NOT_PUNCTUATION = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def _word_ngrams_sql(text_expr: str, word_pattern: str, ngram_size: int) -> str:
    """Build the CTEs ``docs`` and ``runs`` (up to ``ngram_size`` words from each ``start``)."""
    return f"""
docs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, doc_id, coalesce(text, '') AS body,
        regexp_extract_all({text_expr}, '{word_pattern}') AS w
    FROM documents
), runs AS (
    SELECT row_no, start, list(word) OVER (
        PARTITION BY row_no ORDER BY start ROWS BETWEEN CURRENT ROW AND {ngram_size - 1} FOLLOWING
    ) AS run
    FROM (SELECT row_no, unnest(range(len(w))) AS start, unnest(w) AS word FROM docs)
)"""


NEAR_DUPLICATE_CLASSES = f"""
WITH RECURSIVE {_word_ngrams_sql(_LOWERED, _NOT_SPACE, 5)}, postings AS MATERIALIZED (
    SELECT *, count(*) OVER (PARTITION BY row_no) AS size
    FROM (SELECT DISTINCT row_no, run FROM runs WHERE len(run) = 5 OR start = 0)
), links AS MATERIALIZED (
    SELECT a.row_no, b.row_no AS other
    FROM postings a JOIN postings b ON a.run = b.run AND a.row_no <> b.row_no
    GROUP BY a.row_no, b.row_no, a.size, b.size
    HAVING 100 * count(*) >= 80 * (a.size + b.size - count(*))
), reached(row_no, doc_id) AS (
    SELECT row_no, doc_id FROM docs
    UNION
    SELECT links.other, reached.doc_id FROM reached JOIN links USING (row_no)
)
SELECT doc_id,
    (SELECT count(*) FROM postings WHERE postings.row_no = docs.row_no) AS n_shingles,
    (SELECT min(doc_id) FROM reached WHERE reached.row_no = docs.row_no) AS component_id,
    (SELECT count(*) FROM links WHERE links.row_no = docs.row_no) AS n_links
FROM docs
"""

BASE_QUALITY_COUNTS = f"""
WITH {_word_ngrams_sql("body", _NOT_SPACE, 8)}, repeated AS (
    SELECT * FROM runs WHERE len(run) = 8 QUALIFY count(*) OVER (PARTITION BY row_no, run) > 1
), covered AS (
    SELECT row_no, count(DISTINCT place) AS n
    FROM (SELECT row_no, unnest(range(start, start + 8)) AS place FROM repeated) GROUP BY row_no
), duplicates AS (
    SELECT row_no, count(*) - count(DISTINCT line) AS n
    FROM (SELECT row_no, unnest(string_split(body, chr(10))) AS line FROM docs)
    WHERE regexp_matches(line, '{_NOT_SPACE}') GROUP BY row_no
)
SELECT doc_id, len(w) AS n_words,
    coalesce(length(array_to_string(w, '')), 0) AS word_chars,
    len(regexp_extract_all(body, '[#*$%&|<>]')) AS n_symbols,
    coalesce(duplicates.n, 0) AS n_dup_lines,
    coalesce(covered.n, 0) AS n_repeat_words,
    n_words < 20 OR 100 * n_repeat_words > 30 * n_words AS base_failed
FROM docs LEFT JOIN covered USING (row_no) LEFT JOIN duplicates USING (row_no)
"""

BASE_LICENSE_PHRASES = f"""
WITH {_word_ngrams_sql(_LOWERED, _NOT_PUNCTUATION, 3)}, places AS (
    SELECT row_no, start,
        CASE WHEN run[1:2] = ['cc', 'by'] THEN 'cc-by'
             WHEN run = ['general', 'public', 'license'] THEN 'gpl'
             WHEN run = ['all', 'rights', 'reserved'] THEN 'reserved' END AS label
    FROM runs WHERE label IS NOT NULL
)
SELECT doc_id, len(w) AS n_words, count(start) AS n_base,
    min(start) AS first_word, max(start) AS last_word,
    coalesce(string_agg(DISTINCT label, ',' ORDER BY label), '') AS base_labels
FROM docs LEFT JOIN places USING (row_no) GROUP BY row_no, doc_id, n_words
"""
