"""Portfolio risk breakdowns by customer segment."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr

from riskloom.functions.moments import total
from riskloom.operators.customers import category_modes, with_label
from riskloom.schema import CUSTOMER, RISK_LABEL


def risk_by_segment(payments: DataFrame, labels: DataFrame) -> DataFrame:
    """Cube customer count, spend and high-risk rate by modal product category and channel.

    ``grain`` identifies the columns each row is grouped by; rolled-up columns contain 'ALL'.
    """
    segment_cols = ["product_category", "channel_id"]
    spend = payments.groupBy(CUSTOMER).agg(total("abs_value").alias("spend"))
    customers = with_label(
        category_modes(payments, segment_cols).join(spend, CUSTOMER), labels
    )
    cube_df = customers.cube(*segment_cols).agg(
        expr(
            "array('both', 'category', 'channel', 'total')[int(grouping_id())] AS grain"
        ),
        *_label_counts(),
        expr("sum(spend) AS value_sum"),
        expr(f"sum(if({RISK_LABEL} = 1, spend, 0)) AS high_risk_value"),
    )
    return cube_df.selectExpr(
        "grain",
        *[f"coalesce({name}, 'ALL') AS {name}" for name in segment_cols],
        "n_customers",
        "n_labelled",
        "n_high_risk",
        "try_divide(n_high_risk, n_labelled) AS high_risk_rate",
        "value_sum",
        "high_risk_value",
    )


def proxy_agreement(segments: DataFrame, labels: DataFrame) -> DataFrame:
    """Compute each engagement segment's reviewed high-risk rate and share of high-risk customers.

    The proxy label is only useful for training if the flagged segment stands out on both metrics.
    """
    proxy_labels = segments.withColumnRenamed(RISK_LABEL, "proxy_high_risk")
    counts = (
        with_label(proxy_labels, labels)
        .groupBy("segment", "proxy_high_risk")
        .agg(*_label_counts())
    )
    return counts.selectExpr(
        "*",
        "try_divide(n_high_risk, n_labelled) AS high_risk_rate",
        "try_divide(n_high_risk, sum(n_high_risk) OVER ()) AS high_risk_share",
    )


def _label_counts() -> list[Column]:
    return [
        expr("count(*) AS n_customers"),
        expr(f"count_if({RISK_LABEL} IN (0, 1)) AS n_labelled"),
        expr(f"count_if({RISK_LABEL} = 1) AS n_high_risk"),
    ]
