"""Jobs that read the ``documents``, ``labels`` and ``benchmark`` tables from a data directory."""

from pyspark.sql import DataFrame, SparkSession

from riskloom.llm.decontamination import find_leaks
from riskloom.llm.jaccard_join import jaccard_classes
from riskloom.llm.labels import in_fold
from riskloom.llm.language_id import fit_language_identifier
from riskloom.llm.licenses import scan_licenses
from riskloom.llm.packing import pack
from riskloom.llm.quality_classifier import fit_quality_classifier
from riskloom.llm.quality_rules import learn_decision_list
from riskloom.llm.text_statistics import COUNTS, with_statistics
from riskloom.llm.token_counts import count_tokens
from riskloom.llm.token_store import TokenStore
from riskloom.llm.tokenizer import Vocabulary
from riskloom.llm.toxicity import fit_toxicity
from riskloom.sources.storage import new_scratch_path, materialize_as_parquet
from riskloom.sources.tables import read_table

WORD_VOCABULARY = "word_bpe_49k.json"
BYTE_VOCABULARY = "byte_bpe_50k.json"


def toxicity_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.5
) -> DataFrame:
    """Predict each document's toxicity probability after normalizing obfuscated spellings.

    One fifth of the documents are marked ``held_out``. Their labels are excluded from training so
    that they can be used for evaluation.
    """
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(5, 0)
    model = fit_toxicity(docs, read_table(spark, data_dir, "labels").where(~held_out))
    scored = model.score(docs, threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def near_duplicate_classes(
    spark: SparkSession,
    data_dir: str,
    shingle_size: int = 5,
    threshold: float = 0.8,
    classes_only: bool = False,
) -> DataFrame:
    """Return each document's near-duplicate cluster and link count by exact Jaccard similarity."""
    docs = read_table(spark, data_dir, "documents")
    return jaccard_classes(docs, shingle_size, threshold, count_links=not classes_only)


def benchmark_leaks(
    spark: SparkSession, data_dir: str, threshold: float = 0.8
) -> DataFrame:
    """Flag documents that contain benchmark items, reporting the best match and all ``leaks``."""
    docs, items = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    best_match = (
        "get(filter(leaks, leak -> leak.similarity = array_max(leaks.similarity)), 0)"
    )
    match_columns = [
        f"{best_match}.{name} AS {name}"
        for name in ("item_id", "similarity", "first_word")
    ]
    return find_leaks(docs, items, threshold=threshold).selectExpr(
        "doc_id",
        "size(leaks) > 0 AS contaminated",
        "bigint(size(leaks)) AS n_items",
        *match_columns,
        "leaks",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base and learned rules."""
    statistics = _stored_statistics(spark, data_dir)
    rules = learn_decision_list(statistics, read_table(spark, data_dir, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return rules.apply(statistics).select(
        "doc_id", *count_columns, "base_failed", "kept", "rejected_by"
    )


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's language, training on ``lang`` from the 75% not ``held_out``."""
    docs = read_table(spark, data_dir, "documents")
    held_out = in_fold(4, 2)
    predictions = fit_language_identifier(docs.where(~held_out)).predict(docs)
    return predictions.select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "family"
    )


def token_counts(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_VOCABULARY,
    limit: int = 2048,
) -> DataFrame:
    """Count each document's bytes and tokens, and flag documents over the token limit."""
    docs = read_table(spark, data_dir, "documents")
    counts = count_tokens(docs, Vocabulary.load(tokenizer), limit)
    return counts.select("doc_id", "n_bytes", "n_tokens", "over_limit")


def token_files(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    tokenizer: str = BYTE_VOCABULARY,
    end_id: int = 2,
) -> DataFrame:
    """Write bit-packed token ids and return each stored document's offset and checksum."""
    store = TokenStore(spark, output_dir or new_scratch_path(spark))
    store.write(
        read_table(spark, data_dir, "documents"), Vocabulary.load(tokenizer), end_id
    )
    return store.documents().selectExpr(
        "doc_id", "start", "n_tokens", "crc32(ids) AS ids_crc32"
    )


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the licence phrases and verified licence notices in each document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return scan_licenses(docs).drop("text", "notices")


def packed_sequences(
    spark: SparkSession,
    data_dir: str,
    tokenizer: str = WORD_VOCABULARY,
    end_id: int = 1,
    max_length: int = 2048,
) -> DataFrame:
    """Pack the corpus into training sequences of power-of-two lengths, with their checksums."""
    docs = read_table(spark, data_dir, "documents")
    return pack(docs, Vocabulary.load(tokenizer), end_id, max_length).selectExpr(
        "doc_id",
        "start",
        "length",
        "crc32(ids) AS ids_crc32",
        "doc_tokens",
        "sequence_id",
        "0L AS offset",
        "bucket",
        "batch",
    )


def quality_scores(
    spark: SparkSession, data_dir: str, threshold: float = 0.7
) -> DataFrame:
    """Predict the calibrated probability that each document is of good quality.

    One quarter of the documents are marked ``held_out``. Their labels are excluded from training.
    """
    statistics = _stored_statistics(spark, data_dir)
    held_out = in_fold(4, 2)
    labels = read_table(spark, data_dir, "labels").where(~held_out)
    scored = fit_quality_classifier(statistics, labels).score(statistics, threshold)
    return scored.select("doc_id", held_out.alias("held_out"), "score", "predicted")


def _stored_statistics(spark: SparkSession, data_dir: str) -> DataFrame:
    docs = read_table(spark, data_dir, "documents")
    return materialize_as_parquet(with_statistics(docs).select("doc_id", *COUNTS))
