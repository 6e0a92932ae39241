"""Detection and removal of duplicate payment records."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, row_number

from riskloom.functions.columns import quote
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.schema import ARRIVAL_TIME, PAYMENT_FIELDS, TRANSACTION
from riskloom.sources.storage import materialize

FIRST_RECEIVED_AT = "first_received_at"


def deduplicate(
    df: DataFrame,
    keys: Sequence[str] | None = None,
    order_by: Sequence[Column] | None = None,
) -> DataFrame:
    """Drop exact duplicates or, given ``keys``, keep the first row per key sorted by ``order_by``.

    The default ordering uses all columns, so the result never depends on partitioning. Spark also
    applies the rank limit before the shuffle, so a hot key shuffles only one row per task.
    """
    if not keys:
        return df.distinct()
    window = Window.partitionBy(*map(quote, keys)).orderBy(
        *(order_by or map(quote, df.columns))
    )
    ranked = df.withColumn("_place", row_number().over(window))
    return ranked.where("_place = 1").drop("_place")


def latest_versions(payments: DataFrame) -> DataFrame:
    """Return each payment's latest version by arrival time, along with ``first_received_at``.

    Ties are broken by comparing values in column order and keeping the greatest. The result can be
    passed back in with newer rows: merging is associative, commutative and idempotent.
    """
    first_arrival = (
        FIRST_RECEIVED_AT if FIRST_RECEIVED_AT in payments.columns else ARRIVAL_TIME
    )
    value_cols = [
        name
        for name in payments.columns
        if name not in (TRANSACTION, FIRST_RECEIVED_AT)
    ]
    fields_sql = ", ".join(map(quote, dict.fromkeys([ARRIVAL_TIME, *value_cols])))
    return (
        payments.groupBy(TRANSACTION)
        .agg(
            expr(f"max(struct({fields_sql})) AS latest"),
            F.min(first_arrival).alias(FIRST_RECEIVED_AT),
        )
        .selectExpr(
            TRANSACTION,
            *[f"latest.{quote(name)}" for name in value_cols],
            FIRST_RECEIVED_AT,
        )
    )


def duplicate_id_lookup(payments: DataFrame) -> Lookup:
    """Build a lookup that sets ``is_repeated`` on rows with a duplicate transaction ID."""
    counts = payments.where(col(TRANSACTION).isNotNull()).groupBy(TRANSACTION).count()
    duplicate_ids = counts.where("count > 1").selectExpr(
        TRANSACTION, "true AS is_repeated"
    )
    return Lookup(col(TRANSACTION), materialize(duplicate_ids))


def describe_duplicates(payments: DataFrame) -> DataFrame:
    """Report the row count, distinct version count and differing fields for each duplicate ID.

    Duplicates are detected from the ID column alone, so only their rows are compared in full.
    """
    versions = (
        join_lookups(payments, [duplicate_id_lookup(payments)])
        .where("is_repeated")
        .groupBy(*PAYMENT_FIELDS)
        .agg(
            count("*").alias("n_rows"),
            F.min(ARRIVAL_TIME).alias("first"),
            F.max(ARRIVAL_TIME).alias("last"),
        )
    )
    differing_fields_sql = ", ".join(
        f"if(min({name}) < max({name}) OR count({name}) NOT IN (0, count(*)), '{name}', NULL)"
        for name in PAYMENT_FIELDS
        if name != TRANSACTION
    )
    return versions.groupBy(TRANSACTION).agg(
        F.sum("n_rows").alias("n_rows"),
        count("*").alias("n_versions"),
        expr(f"concat_ws(',', {differing_fields_sql}) AS differing_fields"),
        F.min("first").alias(FIRST_RECEIVED_AT),
        F.max("last").alias("last_received_at"),
    )
