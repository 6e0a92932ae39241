"""Per-document token counts."""

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import octet_length, struct

from riskloom.llm.columns import let, text_or_empty, with_fields
from riskloom.llm.tokenizer import BATCH_BYTES, Vocabulary
from riskloom.llm.workers import apply_text_udf


def count_tokens(
    docs: DataFrame, vocabulary: Vocabulary, limit: int = 2048
) -> DataFrame:
    """Add ``n_bytes`` (UTF-8), ``n_tokens`` and ``over_limit`` (more than ``limit`` tokens).

    Runs in a single pass with no shuffle. An Arrow UDF receives batches sized by bytes rather than
    row count, splits the texts at boundaries that no token crosses, and returns only lengths. The
    counts match the tokenizer library's output for the full texts, without added special tokens.

    Each input row produces one output row, including duplicates. Null text is treated as empty and
    has no tokens. Existing columns with the same names are replaced.
    """
    token_count = apply_text_udf(
        docs.sparkSession, _count, vocabulary, "long", BATCH_BYTES
    )
    result = let(
        token_count,
        lambda n_tokens: struct(
            octet_length(text_or_empty()).cast("long").alias("n_bytes"),
            n_tokens.alias("n_tokens"),
            (n_tokens > limit).alias("over_limit"),
        ),
    )
    return with_fields(docs, result)


def _count(vocabulary: Vocabulary, texts: pa.StringArray) -> pa.Array:
    return pa.array(vocabulary.encoder().count(texts))
