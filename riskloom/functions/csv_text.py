"""Strict parsing and validation of single CSV lines.

Spark's CSV reader repairs malformed quoting and accepts numbers such as ``+1e3``. A malformed
payment feed must instead be rejected, with a reason that the sender can act on.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_contains,
    concat,
    lit,
    regexp_replace,
    replace,
    split,
    substr,
    when,
)

from riskloom.functions.columns import array_literal
from riskloom.functions.temporal import parse_iso_timestamp

# Strings that represent null in exported files.
NULL_TOKENS = ("", "NA", "N/A", "NaN", "NULL")

INTEGER_PATTERN = r"\A-?\d{1,18}\z"
DECIMAL_PATTERN = r"\A-?\d{1,18}(?:\.\d+)?\z"

# Possessive quantifiers keep matching linear and prevent stack overflows on long lines.
_FIELD = r'(?>"([^"]*+(?:""[^"]*+)*+)"|([^",]*+))'
_LINE = rf"\A{_FIELD}(?:,{_FIELD})*+\z"


def split_fields(line: Column) -> Column:
    """Split a CSV line into unquoted fields; null if quotes don't enclose an entire field."""
    # A line never contains a newline, so it is safe to use as a temporary field delimiter.
    delimited = regexp_replace(concat(lit(","), line), f",{_FIELD}", "\n$1$2")
    unquoted = replace(substr(delimited, lit(2)), lit('""'), lit('"'))
    fast_path = when(~line.contains('"'), split(line, ","))
    return fast_path.when(line.rlike(_LINE), split(unquoted, "\n"))


def nullify_tokens(text: Column, tokens: Sequence[str] = NULL_TOKENS) -> Column:
    """Replace values that match one of ``tokens`` with null."""
    return when(~array_contains(array_literal(tokens, "string"), text), text)


def parse_strictly(text: Column, data_type: str) -> Column:
    """Parse a string column as ``data_type``, returning null for invalid values."""
    if data_type == "string":
        return text
    if data_type == "timestamp_ntz":
        return parse_iso_timestamp(text)
    pattern = {"bigint": INTEGER_PATTERN, "double": DECIMAL_PATTERN}[data_type]
    return when(text.rlike(pattern), text.try_cast(data_type))
