"""Connected components of a graph represented as an edge list."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import expr, greatest, least

from riskloom.sources.storage import materialize_as_parquet


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``root``, the smallest node in its component.

    ``input_edges`` has two columns of the same orderable type. In each iteration, a node selects
    its smallest neighbour as its parent, moves its other edges to that parent and shortcuts to its
    grandparent (Liu and Tarjan 2019), so a chain converges in about O(log n) iterations. Each
    iteration is materialized to shared storage. Skewed keys from a giant component are either
    combined map-side or split by adaptive query execution in joins of the materialized tables.
    """
    edges = materialize_as_parquet(_orient_edges(input_edges, *input_edges.columns))
    while True:
        parents = materialize_as_parquet(
            edges.groupBy("high").agg(
                F.min("low").alias("parent"), F.max("low").alias("other")
            )
        )
        low_parents = parents.selectExpr("high AS low", "parent AS above")
        has_other_edges = parents.where("other != parent").select("high")
        has_grandparent = parents.join(
            low_parents, expr("parent = low"), "semi"
        ).select("high")
        if not has_other_edges.union(has_grandparent).count():
            return parents.selectExpr("high AS node", "parent AS root")
        rewired_edges = (
            edges.distinct()
            .join(parents, "high")
            .join(low_parents, "low", "left")
            .selectExpr(
                "if(low = parent, high, parent) AS a", "coalesce(above, low) AS b"
            )
        )
        edges = materialize_as_parquet(_orient_edges(rewired_edges, "a", "b"))


def _orient_edges(edges: DataFrame, src: str, dst: str) -> DataFrame:
    endpoints = [greatest(src, dst).alias("high"), least(src, dst).alias("low")]
    return edges.select(endpoints).where("high != low")
