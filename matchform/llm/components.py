"""Connected components using the alternating large-star/small-star algorithm (Kiveris et al., 2014)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from matchform.llm.staging import StagedTable
from matchform.operators.joins import with_group_aggregates


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each node's minimum neighbour as ``least``.

    The minimum is pre-aggregated and joined back with a salted key, so no task gets all edges of a high-degree node.
    """
    return with_group_aggregates(
        edges, ["node"], "other", [F.min("other").alias("least")]
    )


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.selectExpr("stack(2, node, other, other, node) AS (node, other)")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum node in its neighbourhood."""
    neighbours = _with_min_neighbour(_symmetrize_edges(edges)).where("other > node")
    return neighbours.selectExpr("other AS node", "least(node, least) AS other")


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    neighbours = _with_min_neighbour(edges)
    return neighbours.selectExpr(
        "if(other = least, node, other) AS node", "least AS other"
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has degree one."""
    node_stats = (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(count("*").alias("degree"), F.min("other").alias("least"))
    )
    return node_stats.where("least < node AND degree > 1").count() == 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to ``root``, the minimum node in its component.

    Nodes with no edge to another node are omitted. Each iteration is materialized in the shared directory, and the
    edge count never grows.
    """
    edges = (
        edges.toDF("a", "b")
        .where("a != b")
        .selectExpr("greatest(a, b) AS node", "least(a, b) AS other")
    )
    current = StagedTable(edges.distinct(), "links")
    while not _is_star_forest(current.rows):
        previous = current
        current = StagedTable(_small_star(_large_star(current.rows)), "links")
        previous.discard()
    roots = current.rows.selectExpr("other AS node", "other AS root").distinct()
    return current.rows.selectExpr("node", "other AS root").union(roots)
