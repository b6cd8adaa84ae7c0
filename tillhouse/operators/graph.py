"""Graph algorithms as iterative joins. They run to convergence and materialize each iteration to shared storage."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.operators.joins import attach
from tillhouse.session import materialize

HOPS_PER_STEP = 6
MAX_STORED_STEPS = 16


def connected_components(edges: DataFrame) -> DataFrame:
    """Map nodes to the smallest node of their component, given undirected edges as two columns.

    Returns ``node`` and ``component`` for every node except the smallest of each component. Uses the
    alternating large-star and small-star algorithm (Kiveris et al., "Connected Components in MapReduce
    and Beyond", 2014): path lengths halve in each iteration, and the number of edges never grows.
    """
    endpoint_cols = edges.columns
    directed_edges = edges.select(
        F.greatest(*endpoint_cols).alias("node"),
        F.least(*endpoint_cols).alias("parent"),
    )
    parent_edges = materialize(directed_edges.filter("node != parent").distinct())
    while True:
        parent_edges = materialize(
            _small_star(_large_star(parent_edges.select("node", "parent")))
        )
        if parent_edges.filter("moved").isEmpty():
            return parent_edges.selectExpr("node", "parent AS component")


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node to the smallest parent of its parent."""
    grandparents = edges.groupBy(F.col("node").alias("parent")).agg(
        F.min("parent").alias("smallest")
    )
    return attach(edges, grandparents, ["parent"], "left").selectExpr(
        "node", "coalesce(smallest, parent) AS parent", "smallest IS NOT NULL AS moved"
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Keep each node's edge to its smallest parent, and relink its other parents to that parent."""
    min_parents = edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    relinked_edges = attach(edges, min_parents, ["node"]).selectExpr(
        "if(parent = smallest, node, parent) AS node",
        "smallest AS parent",
        "moved OR parent != smallest AS moved",
    )
    return relinked_edges.groupBy("node", "parent").agg(F.max("moved").alias("moved"))


def find_nearest_sources(edges: DataFrame, sources: DataFrame) -> DataFrame:
    """Run a multi-source breadth-first search over edges directed from the first column to the second.

    Returns each reachable ``node``, its minimum distance in ``hops``, and the smallest ``source`` at that distance.
    Only newly visited nodes are expanded and materialized, several hops at a time.
    """
    edges = materialize(edges.toDF("node", "target").dropna().distinct())
    frontier = materialize(
        sources.toDF("node")
        .distinct()
        .selectExpr("node", "0 AS hops", "node AS source")
    )
    visited_dfs, depth = [frontier], 0
    while not frontier.isEmpty():
        if len(visited_dfs) > MAX_STORED_STEPS:
            visited_dfs = [materialize(reduce(DataFrame.union, visited_dfs))]
        hop_frontiers = []
        for _ in range(HOPS_PER_STEP):
            neighbours = attach(edges, frontier, ["node"]).selectExpr(
                "target AS node", "hops + 1 AS hops", "source"
            )
            frontier = _keep_shortest_paths(neighbours)
            hop_frontiers.append(frontier)
        reached_nodes = _keep_shortest_paths(reduce(DataFrame.union, hop_frontiers))
        visited_dfs.append(
            materialize(
                reached_nodes.join(
                    reduce(DataFrame.union, visited_dfs), "node", "left_anti"
                )
            )
        )
        depth += HOPS_PER_STEP
        frontier = visited_dfs[-1].filter(F.col("hops") == depth)
    return reduce(DataFrame.union, visited_dfs)


def _keep_shortest_paths(paths: DataFrame) -> DataFrame:
    return (
        paths.groupBy("node")
        .agg(F.min(F.struct("hops", "source")).alias("best"))
        .select("node", "best.*")
    )
