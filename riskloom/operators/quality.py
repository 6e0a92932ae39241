"""Data quality checks that validate the payment log against its data dictionary."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr

from riskloom.functions.columns import infer_column_roles
from riskloom.operators.deduplication import duplicate_id_lookup
from riskloom.operators.joins import Lookup, join_lookups
from riskloom.operators.modes import compute_modes
from riskloom.operators.profiling import distinct_counts
from riskloom.operators.reshape import stack
from riskloom.session import run_concurrently
from riskloom.sources.storage import materialize
from riskloom.sources.tables import create_local_table

# Maps each rule name to the SQL predicate that matches violating rows.
RULES = {
    "missing_key": "transaction_id IS NULL OR customer_id IS NULL",
    "missing_time": "transaction_start_time IS NULL",
    "repeated_id": "is_repeated",
    "value_mismatch": "abs(abs_value - abs(amount)) >= 1",
    "bad_fraud_flag": "fraud_result NOT IN (0, 1)",
    "shared_account": "is_shared",
    "odd_category": "product_category <> usual_category",
}


def failing_payments(payments: DataFrame) -> DataFrame:
    """Return the rows that violate any rule, with the rule names in ``broken_rules``."""
    lookups = run_concurrently(
        payments.sparkSession,
        lambda: duplicate_id_lookup(payments),
        lambda: _shared_account_lookup(payments),
        lambda: _product_category_mode_lookup(payments),
    )
    violations_sql = ", ".join(
        f"if({condition}, '{rule}', NULL)" for rule, condition in RULES.items()
    )
    return (
        join_lookups(payments, lookups)
        .where(" OR ".join(f"({condition})" for condition in RULES.values()))
        .selectExpr(
            *payments.columns,
            f"split(concat_ws(',', {violations_sql}), ',') AS broken_rules",
        )
    )


def count_failures(failed_df: DataFrame, payments: DataFrame) -> DataFrame:
    """Return ``n_failed`` and total ``n_rows`` for each rule, including rules with no failures."""
    counts = failed_df.selectExpr(
        *[
            f"count_if(array_contains(broken_rules, '{rule}')) AS {rule}"
            for rule in RULES
        ]
    )
    rule_counts = stack(
        counts, {rule: col(rule) for rule in RULES}, names=("rule_name", "n_failed")
    )
    return rule_counts.withColumn("n_rows", payments.select(count("*")).scalar())


def match_dictionary(
    df: DataFrame, data_dictionary: DataFrame, key: str, target: str
) -> DataFrame:
    """Return each column's data dictionary entries, modelling role and distinct count.

    Fields that appear only in the data dictionary get the role 'absent'.
    """
    roles = create_local_table(
        df.sparkSession,
        infer_column_roles(df, key, target).items(),
        "field_name string, role string",
    )
    entries = (
        data_dictionary.where("field_name IS NOT NULL")
        .groupBy("field_name")
        .agg(count("*").alias("n_entries"), F.min("meaning").alias("meaning"))
    )
    return (
        roles.join(distinct_counts(df), "field_name", "left")
        .join(entries, "field_name", "full")
        .selectExpr(
            "field_name",
            "coalesce(n_entries, 0) AS n_entries",
            "meaning",
            "coalesce(role, 'absent') AS feature_role",
            "if(role IS NULL, NULL, coalesce(n_distinct, 0)) AS n_distinct",
        )
    )


def _shared_account_lookup(payments: DataFrame) -> Lookup:
    shared_accounts = (
        payments.where("account_id IS NOT NULL")
        .groupBy("account_id")
        .agg(expr("count(DISTINCT customer_id) > 1 AS is_shared"))
        .where("is_shared")
    )
    return Lookup(col("account_id"), materialize(shared_accounts))


def _product_category_mode_lookup(payments: DataFrame) -> Lookup:
    modes_df = compute_modes(
        payments.where("product_id IS NOT NULL"), ["product_category"], ["product_id"]
    )
    return Lookup(
        col("product_id"), materialize(modes_df.toDF("product_id", "usual_category"))
    )
