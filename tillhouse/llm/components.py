"""Distributed and in-memory connected components algorithms."""

from collections.abc import Callable

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.llm.runtime import store
from tillhouse.operators.joins import lookup_join


def connected_components(edges_df: DataFrame) -> DataFrame:
    """Map each non-root ``node`` to its ``component``, identified by its root (the smallest node in it).

    ``edges_df`` holds undirected edges in two columns; self-loops, duplicates and nulls are ignored. Large-star and
    small-star steps alternate until every component is a star, as in Kiveris et al., "Connected Components in
    MapReduce and Beyond" (2014). No step increases the edge count. Adjacency lists are never collected: the minimum
    neighbour is aggregated and joined back, so nodes may have any degree. Each iteration is materialized to truncate
    the lineage.
    """
    src, dst = edges_df.columns
    pairs_df = edges_df.select(
        F.greatest(src, dst).alias("high"), F.least(src, dst).alias("low")
    )
    pairs_df = store(pairs_df.where("high > low").distinct())
    while not _is_star_forest(pairs_df):
        pairs_df = store(_small_star(_large_star(pairs_df)))
    return pairs_df.toDF("node", "component")


def _large_star(pairs_df: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of its neighbourhood, including the node itself."""
    min_neighbour_df = (
        pairs_df.groupBy("high")
        .agg(F.min("low").alias("least"))
        .withColumnRenamed("high", "low")
    )
    return lookup_join(pairs_df, min_neighbour_df, ["low"]).select(
        "high", F.coalesce("least", "low").alias("low")
    )


def _small_star(pairs_df: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum of those neighbours."""
    min_neighbour_df = pairs_df.groupBy("high").agg(F.min("low").alias("least"))
    joined_df = lookup_join(pairs_df, min_neighbour_df, ["high"], "inner")
    return joined_df.selectExpr(
        "if(low = least, high, low) AS high", "least AS low"
    ).distinct()


def _is_star_forest(pairs_df: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree 1."""
    endpoints_df = pairs_df.selectExpr(
        "stack(2, high, true, low, false) AS (node, is_high)"
    )
    nodes_df = endpoints_df.groupBy("node").agg(
        F.expr("bool_or(is_high) AND count(*) > 1").alias("is_unsettled")
    )
    return not nodes_df.select(F.bool_or("is_unsettled")).first()[0]


def local_components(
    n_nodes: int, are_adjacent: Callable[[int, np.ndarray], np.ndarray]
) -> np.ndarray:
    """Return the smallest node index in each node's connected component.

    ``are_adjacent(node, candidates)`` is only called with unvisited candidates, so a complete graph needs just
    one call.
    """
    roots = np.arange(n_nodes)
    unvisited = np.arange(n_nodes)
    while len(unvisited) > 1:
        root, unvisited = unvisited[0], unvisited[1:]
        frontier = [root]
        while frontier and len(unvisited):
            is_neighbour = are_adjacent(frontier.pop(), unvisited)
            neighbours = unvisited[is_neighbour]
            unvisited = unvisited[~is_neighbour]
            roots[neighbours] = root
            frontier.extend(neighbours)
    return roots
