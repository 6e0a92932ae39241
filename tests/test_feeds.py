"""Tests for merging feeds and computing cross-feed recency, using synthetic records."""

from datetime import datetime

import pytest

from riskloom.functions.columns import SchemaError
from riskloom.functions.temporal import YEAR_FIRST
from riskloom.operators.feeds import Feed, merge_feeds, recency_across_feeds
from riskloom.plans import feeds
from riskloom.sources.tables import create_local_table
from tests.support import assert_same_rows, stored_plans


def make_feed(spark, name, rows, date_formats=(YEAR_FIRST,)):
    df = create_local_table(spark, rows, "`who.id` string, day string").selectExpr(
        "*", "1 AS sum"
    )
    return Feed(name, df, "who.id", "sum", "day", date_formats)


def test_day_first_parsing_requires_valid_date_and_full_match(spark):
    malformed = [
        "",
        "5.3.2024",
        "05.03.24",
        " 05.03.2024",
        "05.03.2024\n",
        "05.03.2024 10:00:00",
    ]
    malformed += [
        "29.02.2023",
        "05.03.0000",
        "05.03.-2024",
        "05.03.+02024",
        "05.03.20245",
    ]
    malformed += ["\N{ARABIC-INDIC DIGIT ONE}5.03.2024"]
    expected = {text: (None, "malformed") for text in malformed} | {
        "29.02.2024": (datetime(2024, 2, 29), "ok"),
        "2024/03/10 02:30:00+03:00": (datetime(2024, 3, 10, 2, 30), "ok"),
        None: (None, "missing"),
    }
    feed = make_feed(
        spark, "till", [("c", text) for text in expected], feeds.DATE_FORMATS
    )
    rows = merge_feeds([feed]).collect()
    assert {row.date_text: (row.paid_at, row.date_status) for row in rows} == expected


def test_each_feed_uses_first_matching_date_format(spark):
    rows = [("c", "01/02/2024"), ("d", "13/02/2024")]
    formats = ["dd/MM/yyyy", "MM/dd/yyyy"]
    input_feeds = [
        make_feed(spark, "a", rows, formats),
        make_feed(spark, "b", rows, formats[::-1]),
    ]
    months = merge_feeds(input_feeds).selectExpr(
        "feed", "customer_id", "month(paid_at)"
    )
    assert_same_rows(
        months, [("a", "c", 2), ("a", "d", 2), ("b", "c", 1), ("b", "d", 2)]
    )
    with pytest.raises(SchemaError, match="total"):
        merge_feeds([input_feeds[0]._replace(amount="total")])


def test_recency_accounts_for_all_feeds_and_null_customer_rows(spark):
    till_rows = [
        ("tied", "2024-03-01"),
        ("later", "2024-03-05 10:00:01"),
        (None, "2024-03-10"),
    ]
    app_rows = [
        ("tied", "2024-03-01"),
        ("later", "2024-03-05 10:00:00"),
        ("undated", "soon"),
    ]
    merged = merge_feeds(
        [make_feed(spark, "till", till_rows), make_feed(spark, "app", app_rows)]
    )
    assert_same_rows(
        recency_across_feeds(merged), [("tied", 10, "app"), ("later", 5, "till")]
    )


def test_reports_malformed_dates_without_reparsing_exports(spark, tables, output):
    with stored_plans(spark) as plans:
        merged = feeds.merge_payment_feeds(spark, tables("awkward"), output.root)
    reported = output.read("malformed_dates").where("date_text IS NOT NULL")
    assert reported.count() == merged.where("date_status = 'malformed'").count() > 0
    assert sum("raw_line" in plan for plan in plans) == 1


def test_supplied_recency_table_is_not_recomputed(spark, tables, output):
    first = feeds.profile_with_supplied_recency(spark, tables("awkward"), output.root)
    negated = output.read("recency").selectExpr(
        "customer_id", "-recency AS recency", "last_feed"
    )
    second = feeds.profile_with_supplied_recency(
        spark, tables("awkward"), output.root, negated
    )
    assert_same_rows(second, first.withColumn("recency", -first.recency))
    assert output.current("recency").endswith("v1")
