"""Count links within large families of near-duplicates without pairwise comparisons.

Each member is compared once, with the family's centre C. Two sets that contain ``x`` and ``y`` of
C's shingles overlap in at least ``x + y - |C|``. At a threshold of p/q they are therefore linked if
their slacks, ``(p + q) (2 x - |C|) - 2 p size``, sum to at least 0, so those links can be counted
from a slack histogram. All other pairs are compared in tiles, so the choice of centres affects only
performance, never the result.
"""

from fractions import Fraction

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, expr, monotonically_increasing_id, struct

from riskloom.llm.shingle_sets import prefix_shingles
from riskloom.operators.reshape import union_by_name
from riskloom.sources.storage import materialize_as_parquet


def find_family_members(
    sets: DataFrame, threshold: Fraction, size_cutoff: int
) -> DataFrame:
    """Return ``text_id``, ``centre``, ``centre_locality`` and ``slack`` for sets in large families.

    ``centre`` identifies the set with the highest ``typical`` score among those that share a prefix
    shingle with the member. Only families with more than ``size_cutoff`` members are included.
    """
    prefixes = prefix_shingles(sets, threshold, "text_id")
    most_typical = F.max(struct("typical", "text_id")).alias("leader")
    # Materialize aggregates before joining so that adaptive execution can split skewed keys.
    leaders = materialize_as_parquet(prefixes.groupBy("shingle").agg(most_typical))
    assignments = materialize_as_parquet(
        prefixes.join(leaders, "shingle")
        .groupBy("text_id")
        .agg(expr("max(leader).text_id AS centre_id"))
    )
    large_families = (
        assignments.groupBy("centre_id").count().where(col("count") > size_cutoff)
    )
    candidates = sets.selectExpr(
        "text_id AS centre_id", "locality AS centre_locality", "shared AS core"
    )
    centres = materialize_as_parquet(
        candidates.join(large_families, "centre_id", "semi").withColumn(
            "centre", monotonically_increasing_id()
        )
    )
    p, q = threshold.as_integer_ratio()
    surplus_expr = "2L * size(array_intersect(shared, core)) - size(core)"
    slack_expr = f"{p + q} * ({surplus_expr}) - {2 * p} * n_shingles AS slack"
    return materialize_as_parquet(
        assignments.join(centres, "centre_id")
        .join(sets, "text_id")
        .selectExpr("text_id", "centre", "centre_locality", slack_expr)
    )


def guaranteed_links(sets: DataFrame) -> DataFrame:
    """Return the ``n_links`` implied by the slack bound and a linked ``root`` for each ``node``."""
    members = sets.where("centre IS NOT NULL").select(
        "node", "n_rows", "centre", "slack"
    )
    histogram = members.groupBy("centre", "slack").agg(
        F.sum("n_rows").alias("n_rows"), F.min("node").alias("node")
    )
    available_slack = histogram.selectExpr(
        "centre", "slack AS level", "n_rows", "(slack, node) AS hub"
    )
    required_slack = histogram.selectExpr("centre", "-slack AS level", "slack")
    cumulative_window = Window.partitionBy("centre").orderBy(desc("level"))
    link_counts = materialize_as_parquet(
        union_by_name(available_slack, required_slack)
        .select(
            "centre",
            "slack",
            F.sum("n_rows").over(cumulative_window).alias("n_reached"),
            F.max("hub").over(cumulative_window).alias("hub"),
        )
        .where("slack IS NOT NULL AND n_reached > 0")
    )
    return members.join(link_counts, ["centre", "slack"]).selectExpr(
        "node", "hub.node AS root", "n_reached - if(slack >= 0, n_rows, 0) AS n_links"
    )
