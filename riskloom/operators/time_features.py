"""Row-level calendar features."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, concat, lit, raise_error, when

from riskloom.functions.columns import column, text_columns
from riskloom.functions.temporal import (
    CALENDAR_PARTS,
    YEAR_FIRST,
    date_parts,
    parse_with_formats,
)
from riskloom.schema import EVENT_TIME


def parse_times(
    df: DataFrame,
    col_name: str,
    strict: bool = False,
    date_format: str | Sequence[str] | None = None,
) -> DataFrame:
    """Parse a string column into ``parsed_time`` and add ``date_status``.

    The status is 'ok', 'missing' or 'malformed'. Values must match ``date_format``, a Spark
    datetime pattern, or a year-first format by default. Given a list of formats, the first match
    is used. With ``strict``, a malformed value fails the job and is included in the error message.
    """
    raw_value = column(col_name)
    formats = date_format or YEAR_FIRST
    parsed = parse_with_formats(
        raw_value, [formats] if isinstance(formats, str) else formats
    )
    if strict:
        parse_error = raise_error(
            concat(lit(f"Malformed time in {col_name}: "), raw_value)
        )
        parsed = coalesce(parsed, when(raw_value.isNotNull(), parse_error))
    status = (
        when(raw_value.isNull(), "missing")
        .when(col("parsed_time").isNull(), "malformed")
        .otherwise("ok")
    )
    return df.withColumn("parsed_time", parsed).withColumn("date_status", status)


def with_typed_time(
    df: DataFrame, time: str = EVENT_TIME, date_format: str | None = None
) -> DataFrame:
    """Strictly parse and replace the ``time`` column if it is a string, e.g. when read from CSV."""
    if time not in text_columns(df):
        return df
    parsed = parse_times(df, time, strict=True, date_format=date_format)
    return parsed.withColumn(time, col("parsed_time")).drop(
        "parsed_time", "date_status"
    )


def add_date_parts(
    df: DataFrame,
    time: str = EVENT_TIME,
    prefix: str = "trans",
    parts: Sequence[str] = CALENDAR_PARTS,
    date_format: str | None = None,
) -> DataFrame:
    """Add ``<prefix>_<part>`` columns. A string ``time`` is strictly parsed and replaced first."""
    parsed = with_typed_time(df, time, date_format)
    return parsed.withColumns(date_parts(column(time), prefix, parts))


def payment_time_features(payments: DataFrame) -> DataFrame:
    """Add hour, weekday and date parts, and drop ``amount``, which is redundant with ``abs_value``.

    Each step is skipped if its input column is missing.
    """
    if EVENT_TIME in payments.columns:
        payments = add_date_parts(
            payments, parts=("hour", "weekday", "day", "month", "year")
        )
    return payments.drop("amount")
