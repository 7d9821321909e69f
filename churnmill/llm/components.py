"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnmill.llm.workspace import Workspace


def connected_components(edges: DataFrame, workspace: Workspace) -> DataFrame:
    """Map each node to the minimum node in its component, given undirected edges between ``node`` and ``root``.

    The minimum node itself has no row. Neighbours are only ever reduced to their minimum, so high-degree nodes are
    aggregated before the shuffle. A path of length n converges in O(log n) iterations.
    """
    for iteration in count():
        oriented = edges.select(
            F.greatest("node", "root").alias("node"),
            F.least("node", "root").alias("root"),
        )
        edges = workspace.store(
            f"stars_{iteration}", oriented.filter("node != root").distinct()
        )
        bidirectional = edges.unionByName(edges.toDF("root", "node"))
        degrees = bidirectional.groupBy("node").agg(
            F.min("root").alias("least"), F.count("*").alias("degree")
        )
        if not degrees.filter("least < node AND degree > 1").count():
            return edges
        edges = _small_star(_large_star(edges))


def _min_neighbours(edges: DataFrame) -> DataFrame:
    return edges.groupBy("node").agg(F.min("root").alias("least"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Reconnect each node's larger neighbours to the minimum of the node and its neighbours."""
    # Rebalance so that the join does not reuse the aggregate's partitioning, which lets Spark split skewed keys.
    min_neighbours = _min_neighbours(edges).toDF("root", "least").hint("rebalance")
    return (
        edges.join(min_neighbours, "root", "left")
        .select("node", F.coalesce("least", "root").alias("root"))
        .distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    joined = edges.join(_min_neighbours(edges), "node")
    return joined.selectExpr("IF(root = least, node, root) AS node", "least AS root")
