"""Jobs that incrementally update stored tables from successive payment loads.

``upsert_payment_load`` and ``refresh_profile`` each process one load. Both are idempotent, and an
interruption at any point leaves the previous version of the table readable.
"""

from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, when

from riskloom.functions.temporal import timestamp_literal
from riskloom.operators import customers
from riskloom.operators.deduplication import latest_versions
from riskloom.operators.partitioning import repartition_by_size
from riskloom.operators.reshape import union_by_name
from riskloom.operators.splitting import loads_by_arrival
from riskloom.schema import (
    ARRIVAL_TIME,
    CUSTOMER,
    PROFILE_CATEGORICAL_FEATURES,
    TRANSACTION,
)
from riskloom.session import run_concurrently
from riskloom.sources.incremental_table import IncrementalTable
from riskloom.sources.storage import OutputFolder
from riskloom.sources.tables import read_table

ARRIVAL_AGGREGATES = {"first_arrival": "min", "last_arrival": "max"}


def upsert_processed_payments(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-04-01", "2024-08-01"),
) -> DataFrame:
    """Upsert each load of the payment log into a table with the latest version of every payment.

    A rerun with the same ``output_dir`` merges only newly arrived rows, regardless of ``cutoffs``.
    """
    output = OutputFolder(spark, output_dir)
    tables = processed_payments(output), unidentified_payments(output)
    for load_id, load in _pending_loads(
        read_table(spark, data_dir, "payments"), cutoffs, tables
    ):
        upsert_payment_load(load, load_id, output)
    return processed_payments(output).read()


def refresh_customer_profile(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    cutoffs: Sequence[str] = ("2024-09-01",),
) -> DataFrame:
    """Build the stored customer profile from the first load and refresh it with each later load.

    A rerun with the same ``output_dir`` adds only newly arrived rows, regardless of ``cutoffs``.
    ``refresh_action`` indicates whether a customer was 'inserted' or 'updated' by payments that
    arrived at or after the last cutoff, or 'kept' with only their recency recomputed.
    """
    output = OutputFolder(spark, output_dir)
    tables = _state_table(output), profile_table(output)
    for load_id, load in _pending_loads(
        read_table(spark, data_dir, "payments"), cutoffs, tables
    ):
        refresh_profile(load, load_id, output)
    last_cutoff = timestamp_literal(
        str(max(map(datetime.fromisoformat, cutoffs), default=datetime.min))
    )
    action = (
        when(col("first_arrival") >= last_cutoff, "inserted")
        .when(col("last_arrival") >= last_cutoff, "updated")
        .otherwise("kept")
    )
    return (
        profile_table(output)
        .read()
        .withColumn("refresh_action", action)
        .drop(*ARRIVAL_AGGREGATES)
    )


def processed_payments(output: OutputFolder) -> IncrementalTable:
    """Return the target table of ``upsert_payment_load``."""
    return IncrementalTable(output.spark, output.path("merged_payments"), [TRANSACTION])


def unidentified_payments(output: OutputFolder) -> IncrementalTable:
    """Return the table where ``upsert_payment_load`` quarantines rows without a transaction ID."""
    return IncrementalTable(output.spark, output.path("unidentified_payments"))


def profile_table(output: OutputFolder) -> IncrementalTable:
    """Return the target table of ``refresh_profile``."""
    return IncrementalTable(output.spark, output.path("refreshed_profile"))


def upsert_payment_load(load: DataFrame, load_id: str, output: OutputFolder) -> None:
    """Upsert a load of payments by transaction ID and quarantine rows without one.

    Loads can be applied in any order, because versions are compared by their own arrival times.
    """
    has_id = col(TRANSACTION).isNotNull()
    latest_df = latest_versions(load.where(has_id))
    run_concurrently(
        output.spark,
        lambda: processed_payments(output).merge(
            latest_df, load_id, latest_versions, load.count
        ),
        lambda: unidentified_payments(output).append(load.where(~has_id), load_id),
    )


def refresh_profile(load: DataFrame, load_id: str, output: OutputFolder) -> None:
    """Merge a load into the stored sums and category counts, then rebuild the profile from them.

    Earlier payments are never reread. The profile also includes each customer's
    ``ARRIVAL_AGGREGATES`` columns.
    """
    state_table = _state_table(output)
    state_table.merge(
        _profile_state(load),
        load_id,
        _merge_profile_state,
        partial(_estimate_state_rows, load),
    )

    state_df = state_table.read()
    partitioned_df = repartition_by_size(
        state_df, state_table.n_stored_rows(), CUSTOMER
    )
    profile = customers.profile_from_counts(
        partitioned_df.where("holds_moments"),
        partitioned_df.where("NOT holds_moments"),
        customers.snapshot_time(state_df.where("holds_moments"), "last_time"),
        extra=list(map(col, ARRIVAL_AGGREGATES)),
    )
    profile_table(output).replace(profile, load_id)


def _state_table(output: OutputFolder) -> IncrementalTable:
    return IncrementalTable(
        output.spark, output.path("profile_state"), [CUSTOMER, "entry"]
    )


def _pending_loads(
    payments: DataFrame, cutoffs: Sequence[str], tables: Sequence[IncrementalTable]
) -> list[tuple[str, DataFrame]]:
    """Return the loads not yet applied to every table, including any from an interrupted run."""
    applied_ids = [set(table.loads()) for table in tables]
    loads = loads_by_arrival(payments, cutoffs, set.union(*applied_ids))
    return [
        load for load in loads.items() if not all(load[0] in ids for ids in applied_ids)
    ]


def _profile_state(load: DataFrame) -> DataFrame:
    """Aggregate a load's moments and category counts into one table so they commit atomically.

    The ``entry`` hash distributes a customer's rows across many keys; collisions are harmless.
    """
    arrival_aggs = [
        expr(f"{agg}({ARRIVAL_TIME}) AS {name}")
        for name, agg in ARRIVAL_AGGREGATES.items()
    ]
    moments = customers.payment_moments(load, arrival_aggs).selectExpr(
        "*", "true AS holds_moments"
    )
    category_counts = customers.count_categories(load).selectExpr(
        "*", "false AS holds_moments"
    )
    return union_by_name(moments, category_counts).withColumn(
        "entry", F.hash("holds_moments", *PROFILE_CATEGORICAL_FEATURES)
    )


def _estimate_state_rows(load: DataFrame) -> int:
    """Estimate ``_profile_state`` rows: one per customer, plus one per category value they used."""
    key_exprs = [
        CUSTOMER,
        *(f"xxhash64({CUSTOMER}, {name})" for name in PROFILE_CATEGORICAL_FEATURES),
    ]
    return sum(
        load.selectExpr(
            *(f"approx_count_distinct({e}, 0.1)" for e in key_exprs)
        ).first()
    )


def _merge_profile_state(states: DataFrame) -> DataFrame:
    aggregations = {
        **dict.fromkeys([*customers.MOMENT_SUMS, "n_rows"], "sum"),
        **dict.fromkeys(customers.MOMENT_MAXIMA, "max"),
        **ARRIVAL_AGGREGATES,
    }
    return states.groupBy(
        CUSTOMER, "entry", "holds_moments", *PROFILE_CATEGORICAL_FEATURES
    ).agg(*[expr(f"{agg}({name}) AS {name}") for name, agg in aggregations.items()])
