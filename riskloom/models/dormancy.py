"""Customer dormancy prediction with point-in-time correct features and labels."""

from dataclasses import replace

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, expr, lit

from riskloom.functions.temporal import days, timestamp_literal
from riskloom.models.classifiers import CUSTOMER_RISK, score, train
from riskloom.operators.customers import customer_profile
from riskloom.operators.splitting import arrived_before
from riskloom.schema import ARRIVAL_TIME, CUSTOMER, EVENT_TIME

CUTOFF = "cutoff_time"
DORMANCY = replace(CUSTOMER_RISK, label="went_dormant", keys=[CUTOFF, CUSTOMER])


def build_examples_as_of(
    payments: DataFrame, cutoff: str, inactivity_days: int
) -> DataFrame:
    """Build customer profiles as of ``cutoff``, labelled by subsequent activity.

    Profiles use only payments whose event and arrival times both precede the cutoff.
    ``went_dormant`` is 1 if there is no payment in the ``inactivity_days`` starting at the cutoff.
    ``known_active_at`` is the earliest arrival time of a payment in that window, which allows the
    label to be reconstructed as of any later time.
    """
    start = timestamp_literal(cutoff)
    event_time = col(EVENT_TIME)
    profiles = customer_profile(
        arrived_before(payments, cutoff).where(event_time < start), cutoff
    )
    active_customers = (
        payments.where(
            (event_time >= start) & (event_time < start + days(inactivity_days))
        )
        .groupBy(CUSTOMER)
        .agg(F.min(ARRIVAL_TIME).alias("known_active_at"))
    )
    return profiles.join(active_customers, CUSTOMER, "left").select(
        start.alias(CUTOFF),
        "*",
        expr(f"bigint(known_active_at IS NULL) AS {DORMANCY.label}"),
    )


def get_examples_known_before(examples: DataFrame, cutoff: str) -> DataFrame:
    """Return earlier cutoffs' examples, relabelled from payments that arrived before ``cutoff``."""
    was_active = coalesce(
        col("known_active_at") < timestamp_literal(cutoff), lit(False)
    )
    history = examples.where(col(CUTOFF) < timestamp_literal(cutoff))
    return history.withColumn(DORMANCY.label, (~was_active).cast("bigint")).drop(
        "known_active_at"
    )


def predict_at(examples: DataFrame, cutoff: str, classifier: str) -> DataFrame:
    """Score the stored examples for ``cutoff`` with a model trained only on earlier data."""
    model = train(get_examples_known_before(examples, cutoff), [classifier], DORMANCY)[
        classifier
    ]
    return score(model, examples.where(col(CUTOFF) == timestamp_literal(cutoff)))
