"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tideloom.llm.frames import stage, with_group_aggregates


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(
        edges, "node", "neighbour", least=(F.min, F.least("node", "neighbour"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    symmetric_edges = edges.union(edges.select("neighbour", "node"))
    larger_neighbours = _with_min_neighbour(symmetric_edges).filter("neighbour > node")
    return larger_neighbours.selectExpr("neighbour AS node", "least AS neighbour")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    rewired_edges = _with_min_neighbour(edges).selectExpr(
        "IF(neighbour = least, node, neighbour)", "least"
    )
    return rewired_edges.toDF("node", "neighbour").distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether no node has multiple parents or is both a parent and a child."""
    with_self_loops = edges.union(edges.select("neighbour", "neighbour"))
    conflict_flags = with_self_loops.groupBy("node").agg(
        (F.min("neighbour") != F.max("neighbour")).alias("torn")
    )
    return conflict_flags.filter("torn").count() == 0


def connected_components(edge_list: DataFrame) -> DataFrame:
    """Label each ``node`` in a two-column edge list with its ``component``, identified by its minimum node.

    The minimum nodes themselves are omitted. The edge count never grows, and the number of iterations is logarithmic
    in component size. Each step is checkpointed to shared storage, and high-degree nodes are spread across all tasks
    to avoid skew.
    """
    endpoints = edge_list.toDF("one", "other").filter("one != other")
    edges = stage(
        endpoints.selectExpr(
            "greatest(one, other) AS node", "least(one, other) AS neighbour"
        ),
        "links",
    )
    while not _is_star_forest(edges):
        edges = stage(_large_star(stage(_small_star(edges), "links")), "links")
    return edges.selectExpr("node", "neighbour AS component").distinct()
