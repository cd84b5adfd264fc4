"""Connected components of a graph stored as an edge list DataFrame."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfcast.llm.frames import with_group_aggregates
from shelfcast.runtime import checkpoint_rows


def find_connected_components(edges: DataFrame) -> DataFrame:
    """Map each vertex to its component's minimum vertex, given ``(vertex, root)`` edges with ``root < vertex``.

    Returns one row per vertex, excluding the minimum of each component. Alternates large-star and
    small-star steps (Kiveris et al., "Connected components in MapReduce and beyond", 2014), so even
    long chains converge in few iterations. Vertices may be of any orderable type.
    """
    edges = checkpoint_rows(edges.select("vertex", "root").distinct())
    while not _is_star_forest(edges):
        symmetric_edges = edges.selectExpr(
            "stack(2, vertex, root, root, vertex) AS (vertex, root)"
        )
        larger_neighbours = _with_min_neighbour(symmetric_edges).where("root > vertex")
        large_star = larger_neighbours.selectExpr(
            "root AS vertex", "least(vertex, least_neighbour) AS root"
        )
        small_star = _with_min_neighbour(large_star).selectExpr(
            "if(root = least_neighbour, vertex, root) AS vertex",
            "least_neighbour AS root",
        )
        edges = checkpoint_rows(small_star.distinct())
    return edges


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    """Add each vertex's minimum ``root``. Edges are salted to avoid skew from high-degree vertices."""
    return with_group_aggregates(edges, "vertex", "root", least_neighbour=F.min("root"))


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex has at most one root and no root points to another vertex."""
    endpoints = edges.selectExpr(
        "stack(2, vertex, 1, 0, root, 0, 1) AS (vertex, roots, is_root)"
    )
    return (
        endpoints.groupBy("vertex")
        .agg((F.sum("roots") + F.max("is_root")).alias("roles"))
        .where("roles > 1")
        .isEmpty()
    )
