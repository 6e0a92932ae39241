"""Jobs for the ledger, a secondary payment feed with few columns and mixed-format date strings."""

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskloom.functions.temporal import CALENDAR_PARTS, date_parts
from riskloom.operators import customers
from riskloom.operators.time_features import add_date_parts, parse_times
from riskloom.schema import CUSTOMER
from riskloom.sources.storage import OutputFolder
from riskloom.sources.tables import read_table

log = logging.getLogger(__name__)

_AMOUNT = "transaction_amount"
_DATE = "transaction_date"


def standardize_ledger_dates(
    spark: SparkSession,
    data_dir: str,
    strict: bool = False,
    date_format: str | None = None,
) -> DataFrame:
    """Parse ledger date strings into timestamps and date parts, flagging malformed dates.

    ``date_format`` is a pattern such as ``dd/MM/yyyy`` for dates that don't start with the year.
    With ``strict``, a malformed date fails the job instead of being flagged.
    """
    part_cols = [f"transaction_{part}" for part in CALENDAR_PARTS]
    entries = _read_dated_entries(spark, data_dir, date_format, strict)
    return entries.select(CUSTOMER, _DATE, "date_status", "parsed_time", *part_cols)


def ledger_amount_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the sum, mean, count and standard deviation of ledger amounts per customer."""
    return customers.amount_stats(
        read_table(spark, data_dir, "ledger_entries"), _AMOUNT
    )


def ledger_features(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    date_format: str | None = None,
) -> DataFrame:
    """Compute amount statistics and the date parts of the latest valid date per ledger customer.

    Also writes all entries with their date parts, and a table of entries with malformed dates.
    """
    output = OutputFolder(spark, output_dir)
    entries = output.write(
        "dated_entries", _read_dated_entries(spark, data_dir, date_format)
    )
    stats = customers.amount_stats(
        entries, _AMOUNT, extra=[F.max("parsed_time").alias("latest")]
    )
    features, malformed = output.write_all(
        ledger_features=stats.withColumns(date_parts("latest", "transaction")).drop(
            "latest"
        ),
        malformed_entries=entries.where("date_status = 'malformed'"),
    )
    if n_malformed := malformed.count():
        log.warning("%d ledger entries have a malformed date", n_malformed)
    return features


def ledger_stats_with_recency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join payment recency onto the ledger statistics, keeping customers with no payments."""
    payments = read_table(spark, data_dir, "payments")
    stats = ledger_amount_stats(spark, data_dir)
    return (
        customers.with_recency(stats, customers.recency(payments))
        .select(CUSTOMER, "transaction_count", f"total_{_AMOUNT}", "recency")
        .withColumn("snapshot_time", customers.snapshot_time(payments))
    )


def _read_dated_entries(
    spark: SparkSession, data_dir: str, date_format: str | None, strict: bool = False
) -> DataFrame:
    parsed = parse_times(
        read_table(spark, data_dir, "ledger_entries"), _DATE, strict, date_format
    )
    return add_date_parts(parsed, "parsed_time", "transaction")
