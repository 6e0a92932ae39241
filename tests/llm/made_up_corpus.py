"""Small test corpora. All texts, including the toxic and low-quality samples, are synthetic."""

import random
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from riskloom.sources.tables import create_local_table

SYLLABLES = {
    "en": "the ing and th er ly wh ou ed sh",
    "de": "sch ung ein keit ß ü er ge ach zu",
    "nl": "ij oe aa sch ge ui van lijk er en",
    "fr": "eau é que oi ment aux è le ç on",
    "es": "ción ñ ado que ll os ez la í ra",
}

EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "12 34 !!",
    "Two  Words\n\nTwo  Words\r\nTwo  Words\n",
    "\x00 nul\x1c \xa0wide \u2003 spaces\x85 \u3000",
    "İSTANBUL \N{KELVIN SIGN} ΟΔΟΣ e\N{COMBINING ACUTE ACCENT} 🙂🙂 日本語の文章です。",
    "<|endoftext|> it's <|startoftext|>.<s> we'll",
    "x" * 3000,
    "a b c d e f g h i " * 5 + "j",
    "CC BY, cc-by; All Rights_Reserved. General\nPublic License cc",
]

_SCHEMAS = {
    "documents": {
        "doc_id": "i8",
        "text": "str",
        "lang": "str",
        "source": "str",
        "n_chars": "i8",
    },
    "labels": {"doc_id": "i8", "quality": "i4", "toxic": "i4"},
    "benchmark": {"item_id": "i8", "text": "str"},
}

# Extra document columns whose names collide with the operators' output and intermediate columns.
CONFLICTING_COLUMN_NAMES = (
    "score predicted held_out n_words N_Tokens labels label rank kept leaks chunk text_id row key "
    "original start offset ids restored point family a.b"
).split()


def words(rng: random.Random, n_words: int, lang: str = "en") -> list[str]:
    syllables = SYLLABLES[lang].split()
    return [
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    ]


def generate_text(rng: random.Random, n_words: int, lang: str = "en") -> str:
    return " ".join(words(rng, n_words, lang))


def documents(
    spark: SparkSession, texts: Iterable[str | None], n_partitions: int = 3
) -> DataFrame:
    """Create a DataFrame of ``texts`` with sequential ``doc_id`` values starting at 0."""
    df = create_local_table(spark, enumerate(texts), "doc_id long, text string")
    return df.repartition(n_partitions, "doc_id")


def collect_sorted_by_id(df: DataFrame) -> list:
    return sorted(df.collect(), key=lambda row: row.doc_id)


def awkward_tables() -> dict[str, list[tuple]]:
    """Build a corpus of normal, edge-case and long texts, with null and duplicate rows and keys."""
    rng = random.Random(1)
    langs = [["en", "fr"][i % 2] for i in range(60)]
    texts = [generate_text(rng, 60, lang) for lang in langs]
    texts[:12] = [text.replace(" ", " $$$ ") for text in texts[:12]]
    texts[12:24] = [f"{text} you dunce" for text in texts[12:24]]
    item = generate_text(rng, 25)
    texts[30] += f" {item}"
    texts[42], texts[44] = texts[40], f"{texts[40]} more"
    texts += [*EDGE_CASE_TEXTS, generate_text(rng, 3000)]
    langs += [None] * len(EDGE_CASE_TEXTS) + ["en"]
    rows = [
        (i, text, langs[i], None, len(text or "") or None)
        for i, text in enumerate(texts)
    ]
    rows += [
        rows[50],
        rows[60],
        (52, generate_text(rng, 40), "en", "s", 1),
        (None, *rows[54][1:]),
    ]
    rows += [
        (None, generate_text(rng, 40), "en", None, None),
        (-7, generate_text(rng, 40), None, None, None),
    ]
    cyrillic_text = " ".join(f"язык{letter}" for letter in "абвгдежзиклмнопрстуфхцчш")
    rows.append((-8, cyrillic_text, None, None, None))
    labels = [(i, int(i >= 12), int(12 <= i < 24)) for i in range(60)]
    labels += [
        labels[0],
        (None, 0, 1),
        (59, 0, 1),
        (60, None, None),
        (61, 0, 7),
        (999, 1, 1),
    ]
    items = [
        (1, item),
        (1, item),
        (None, generate_text(rng, 20)),
        (3, None),
        (4, ""),
        (5, "one"),
    ]
    return {"documents": rows, "labels": labels, "benchmark": items}


def write_corpus(folder: Path, tables: dict[str, list[tuple]]) -> str:
    """Write all three corpus tables as Parquet; any missing from ``tables`` is written empty."""
    for name, schema in _SCHEMAS.items():
        records = [dict(zip(schema, row, strict=True)) for row in tables.get(name, [])]
        table = pa.Table.from_pylist(records, pa.schema(schema))
        for column in CONFLICTING_COLUMN_NAMES if name == "documents" else ():
            table = table.append_column(
                column, pa.array(["mine"] * len(table), pa.string())
            )
        pq.write_table(table, folder / f"{name}.parquet")
    return str(folder)
