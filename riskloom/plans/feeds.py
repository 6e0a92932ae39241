"""Jobs that combine the payment log, the archived exports and the ledger."""

import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from riskloom.functions.columns import require_columns
from riskloom.functions.temporal import YEAR_FIRST
from riskloom.operators.customers import customer_features
from riskloom.operators.exports import accepted_records, validate_lines
from riskloom.operators.feeds import Feed, merge_feeds, recency_across_feeds
from riskloom.plans.customers import store_profile
from riskloom.schema import CUSTOMER, EVENT_TIME
from riskloom.sources.storage import OutputFolder
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)

# Source column names for each feed, in (customer, amount, timestamp) order.
PAYMENT_COLUMNS = (CUSTOMER, "amount", EVENT_TIME)
LEDGER_COLUMNS = (CUSTOMER, "transaction_amount", "transaction_date")

DATE_FORMATS = (YEAR_FIRST, "dd.MM.yyyy")


def merge_payment_feeds(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    payment_columns: Sequence[str] = PAYMENT_COLUMNS,
    export_columns: Sequence[str] = PAYMENT_COLUMNS,
    ledger_columns: Sequence[str] = LEDGER_COLUMNS,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> DataFrame:
    """Union the payment log, valid export lines and ledger, and write them as one payment table.

    Each column list names a feed's customer, amount and timestamp columns. String timestamps are
    parsed with the first matching format in ``date_formats``. Rows that match no format are kept
    with a null timestamp and reported with their raw text in ``malformed_dates``.
    """
    feeds = _read_feeds(
        spark, data_dir, payment_columns, export_columns, ledger_columns, date_formats
    )
    merged_df = merge_feeds(feeds)
    output = OutputFolder(spark, output_dir)
    stored_df, malformed_df = output.write_all(
        merged_payments=merged_df.drop("date_text"),
        malformed_dates=merged_df.where("date_status = 'malformed'").drop(
            "paid_at", "date_status"
        ),
    )
    if n_malformed := malformed_df.count():
        log.warning(
            "%d dates are malformed; see %s",
            n_malformed,
            output.path("malformed_dates"),
        )
    return stored_df


def profile_with_supplied_recency(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    recency: DataFrame | None = None,
) -> DataFrame:
    """Write the customer profile using a separate recency table, such as one covering all feeds.

    The payment log alone makes customers who have moved to another feed appear inactive.
    ``recency`` has one row per ``customer_id``, with ``recency`` and optionally ``last_feed``; both
    are null for unmatched customers. If omitted, it is built from all three feeds and written out.
    """
    output = OutputFolder(spark, output_dir)
    if recency is None:
        merged_df = merge_feeds(_read_feeds(spark, data_dir))
        recency = output.write("recency", recency_across_feeds(merged_df))
    require_columns(recency, [CUSTOMER, "recency"], "The recency table")
    recency_lookup = recency.select(
        CUSTOMER, "recency", *{"last_feed"}.intersection(recency.columns)
    )
    payments = read_table(spark, data_dir, "payments")
    return store_profile(customer_features(payments, recency_lookup), output)


def _read_feeds(
    spark: SparkSession,
    data_dir: str,
    payment_columns: Sequence[str] = PAYMENT_COLUMNS,
    export_columns: Sequence[str] = PAYMENT_COLUMNS,
    ledger_columns: Sequence[str] = LEDGER_COLUMNS,
    date_formats: Sequence[str] = DATE_FORMATS,
) -> list[Feed]:
    payments, export_lines, ledger = (
        read_table(spark, data_dir, name)
        for name in ("payments", "export_lines", "ledger_entries")
    )
    return [
        Feed("payments", payments, *payment_columns, date_formats=date_formats),
        Feed(
            "exports", accepted_records(validate_lines(export_lines)), *export_columns
        ),
        Feed("ledger", ledger, *ledger_columns, date_formats=date_formats),
    ]
