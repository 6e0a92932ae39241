"""Pipeline that filters, deduplicates, decontaminates and packs documents into training sequences.

Each stage takes a SparkSession, the previous stage's output and the data directory. Every stage
except the last filters rows and preserves the input schema.
"""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct

from riskloom.functions.columns import column
from riskloom.llm.decontamination import find_leaks
from riskloom.llm.jaccard_join import drop_near_duplicates
from riskloom.llm.jobs import WORD_VOCABULARY
from riskloom.llm.language_id import fit_language_identifier
from riskloom.llm.packing import pack
from riskloom.llm.quality_rules import learn_decision_list
from riskloom.llm.removal import text_id, without
from riskloom.llm.text_statistics import COUNTS, with_statistics
from riskloom.llm.tokenizer import Vocabulary
from riskloom.sources.storage import OutputFolder, ResumableRun, materialize_as_parquet
from riskloom.sources.tables import read_table

MIN_LANGUAGE_SCORE = 0.5
END_ID = 1


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the base quality rule or the rules learned from ``labels``.

    Null, empty and very short texts are dropped. Without labels, only the base rule applies.
    """
    text_counts = with_statistics(docs).select(
        "doc_id", text_id().alias("key"), *COUNTS
    )
    statistics = materialize_as_parquet(text_counts)
    rules = learn_decision_list(statistics, read_table(spark, sf_dir, "labels"))
    rejected_keys = rules.apply(statistics).where("NOT kept").select("key").distinct()
    return without(docs, text_id(), materialize_as_parquet(rejected_keys))


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that aren't identified as one of the languages in the ``lang`` column.

    Null texts and texts without letters are dropped. ``lang`` may be null for individual rows; if
    it is null for every row, there are no training labels and the input is returned unchanged.
    """
    identifier = fit_language_identifier(docs)
    if not identifier.languages:
        return docs
    predictions = identifier.predict(_with_original_row(docs))
    return predictions.where(col("score") >= MIN_LANGUAGE_SCORE).select("original.*")


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact and near duplicates, including repeated rows, keeping each group's smallest ID."""
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts are kept."""
    docs_with_leaks = find_leaks(
        _with_original_row(docs), read_table(spark, sf_dir, "benchmark")
    )
    return docs_with_leaks.where("size(leaks) = 0").select("original.*")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenize and pack documents into sequences of up to 2,048 IDs. Null text counts as empty."""
    return pack(docs, Vocabulary.load(WORD_VOCABULARY), END_ID)


STAGES: list[tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]] = [
    ("quality_rules", keep_good_quality),
    ("language_id", keep_known_languages),
    ("jaccard_join", keep_one_of_each_class),
    ("decontamination", keep_uncontaminated),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table and return the packed sequences.

    Each stage's output is checkpointed as Parquet and read back by the next stage. Rerunning with
    the same ``output_dir`` resumes from the first incomplete stage.
    """
    resumable_run = ResumableRun(OutputFolder(spark, output_dir))
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = resumable_run.stage(name, partial(stage, spark, docs, sf_dir))
    return docs


def _with_original_row(docs: DataFrame) -> DataFrame:
    """Select the operator inputs, and nest the full row in a struct to avoid name collisions."""
    return docs.select(
        "doc_id", "text", struct(*map(column, docs.columns)).alias("original")
    )
