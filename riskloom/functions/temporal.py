"""Date and time helpers. Timestamps are ``timestamp_ntz``, independent of the session time zone."""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    coalesce,
    dayofmonth,
    expr,
    extract,
    from_json,
    hour,
    lit,
    make_dt_interval,
    month,
    regexp_extract,
    replace,
    struct,
    to_date,
    to_json,
    trunc,
    weekday,
    when,
    year,
)

_HOUR_MINUTE = r"(?:[01]\d|2[0-3]):[0-5]\d"
_TIME_OF_DAY = rf"[T ]{_HOUR_MINUTE}:[0-5]\d(?:\.\d{{1,6}})?"
_ZONE = rf"(?:Z|[+-]{_HOUR_MINUTE})?"
_YEAR = r"(?!0000)\d{4}"
_LONG_YEAR = r"(?<![\d ])\+\d{5}"

# In both patterns, group 1 captures the value without its UTC offset.
_ISO_TIMESTAMP = rf"\A({_YEAR}-\d\d-\d\d{_TIME_OF_DAY}){_ZONE}\z"
_DATE_OR_TIMESTAMP = rf"\A({_YEAR}([-/])\d\d\2\d\d(?:{_TIME_OF_DAY}|\z)){_ZONE}\z"

# Sentinel date format that covers everything ``parse_date_or_timestamp`` accepts.
YEAR_FIRST = "year-first"

_PART_FUNCTIONS = {
    "hour": hour,
    "weekday": weekday,
    "day": dayofmonth,
    "month": month,
    "year": year,
}
CALENDAR_PARTS = ("hour", "day", "month", "year")


def parse_iso_timestamp(text: Column) -> Column:
    """Parse an ISO timestamp, ignoring any UTC offset; null if malformed."""
    return regexp_extract(text, _ISO_TIMESTAMP, 1).try_cast("timestamp_ntz")


def parse_date_or_timestamp(text: Column) -> Column:
    """Parse like ``parse_iso_timestamp``, also allowing ``yyyy/MM/dd`` and dates (as midnight)."""
    local_time = regexp_extract(text, _DATE_OR_TIMESTAMP, 1)
    return replace(local_time, lit("/"), lit("-")).try_cast("timestamp_ntz")


def parse_formatted(text: Column, date_format: str) -> Column:
    """Parse a timestamp with a Spark pattern such as ``dd/MM/yyyy HH:mm``; null if malformed."""
    # ``try_to_timestamp`` uses the session time zone, which would shift times in a DST gap.
    record = to_json(struct(text.alias("time")))
    parsed = from_json(
        record, "time timestamp_ntz", {"timestampNTZFormat": date_format}
    ).time
    # Spark's ``yyyy`` also accepts year 0, negative years and longer years with a leading plus.
    return when((year(parsed) > 0) & ~text.rlike(_LONG_YEAR), parsed)


def parse_with_formats(text: Column, date_formats: Sequence[str]) -> Column:
    """Parse with the first format (a Spark pattern or ``YEAR_FIRST``) matching the full string."""
    return coalesce(
        *[
            (
                parse_date_or_timestamp(text)
                if fmt == YEAR_FIRST
                else parse_formatted(text, fmt)
            )
            for fmt in date_formats
        ]
    )


def timestamp_literal(text: str) -> Column:
    """Create a ``timestamp_ntz`` literal from an ISO date or timestamp string."""
    return lit(text).cast("timestamp_ntz")


def date_parts(
    ts: Column | str, prefix: str, parts: Sequence[str] = CALENDAR_PARTS
) -> dict[str, Column]:
    """Build ``<prefix>_<part>`` columns. 'day' is the day of month; 'weekday' is 0 for Monday."""
    return {
        f"{prefix}_{part}": _PART_FUNCTIONS[part](ts).cast("bigint") for part in parts
    }


def days(n_days: int) -> Column:
    """Return an interval of ``n_days`` 24-hour days."""
    return expr(f"INTERVAL {n_days:d} DAYS")


def whole_days_between(start: Column, end: Column) -> Column:
    """Count full 24-hour periods from ``start`` to ``end``; ``datediff`` counts calendar days."""
    return extract(lit("DAY"), end - start).cast("bigint")


def hour_start(ts: Column | str) -> Column:
    """Truncate a timestamp to the hour; ``date_trunc`` would depend on the session time zone."""
    return to_date(ts).cast("timestamp_ntz") + make_dt_interval(hours=hour(ts))


def period_start(ts: Column | str, period: str) -> Column:
    """Return the first day of the timestamp's 'month', 'quarter' or 'year'."""
    return trunc(to_date(ts), period)
