"""Weight of Evidence and related metrics over counts of goods (label 0) and bads (label 1)."""

from pyspark.sql import Column
from pyspark.sql.functions import col, expr, log, when

from riskloom.functions.columns import quote
from riskloom.schema import MISSING

DEFAULT_SMOOTHING = 0.5


def is_labelled(label_col: str) -> Column:
    """Return true where the label is 0 or 1."""
    return expr(f"{quote(label_col)} IN (0, 1)")


def count_classes(label_col: str) -> list[Column]:
    """Return the ``goods`` and ``bads`` count aggregates, ignoring nulls and other labels."""
    return [
        expr(f"count_if({quote(label_col)} = 0) AS goods"),
        expr(f"count_if({quote(label_col)} = 1) AS bads"),
    ]


def as_category(name: str) -> Column:
    """Cast the column to string, preserving nulls as a separate category."""
    return expr(f"string({quote(name)})")


def as_filled_category(name: str) -> Column:
    """Cast the column to string, merging nulls into the 'MISSING' category."""
    return expr(f"coalesce(string({quote(name)}), '{MISSING}')")


def smoothed_share(
    count_col: str, total_col: str, smoothing: float = DEFAULT_SMOOTHING
) -> Column:
    """Return a smoothed, nonzero share. The total is smoothed once, so shares may not sum to 1."""
    return (col(count_col) + smoothing) / (col(total_col) + smoothing)


def divergence_term(p: Column, q: Column) -> Column:
    """Return one bin's contribution to the Information Value or Population Stability Index."""
    return (p - q) * log(p / q)


def risk_weight() -> Column:
    """Return the unsmoothed log ratio of bad share to good share; 0 if the bin lacks a class.

    Positive values indicate higher risk. The smoothed weights use the opposite sign convention.
    """
    return expr(
        "if(goods > 0 AND bads > 0, ln((bads / all_bads) / (goods / all_goods)), 0D)"
    )


def information_value_term() -> Column:
    """Return a bin's unsmoothed Information Value contribution; 0 if the bin lacks a class."""
    term = divergence_term(expr("goods / all_goods"), expr("bads / all_bads"))
    return when(expr("goods > 0 AND bads > 0"), term).otherwise(0.0)
