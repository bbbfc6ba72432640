"""Resolve parent-child chains of any depth to their root nodes."""

from pyspark.sql import DataFrame

from tillhouse.operators.joins import union_all
from tillhouse.session import materialize


def find_roots(edges: DataFrame) -> DataFrame:
    """Return the ``root`` and ``depth`` of each ``node``; both are null if no root is reachable.

    ``edges`` has one row per ``node``, whose ``parent`` is another row's node, or null for a root.

    Uses pointer jumping: each iteration points an unresolved node at its ancestor's ancestor, doubling
    the distance covered, so a chain of a million edges takes twenty iterations. If an iteration resolves
    no nodes, the remaining ones are in a cycle or lead into one. Only unresolved nodes are rewritten,
    and both sides of each join are materialized, which lets adaptive execution split the skewed
    partition when many nodes share an ancestor.
    """
    frontier = materialize(
        edges.selectExpr(
            "node",
            "coalesce(parent, node) AS ancestor",
            "if(parent IS NULL, 0L, 1L) AS depth",
            "parent IS NULL AS at_root",
        )
    )
    resolved: list[DataFrame] = []
    while _is_partially_resolved(frontier):
        next_hops = union_all([*resolved, frontier]).selectExpr(
            "node AS ancestor",
            "ancestor AS next_ancestor",
            "depth AS further",
            "at_root",
        )
        resolved.append(frontier.where("at_root"))
        frontier = materialize(
            frontier.where("NOT at_root")
            .drop("at_root")
            .join(next_hops, "ancestor")
            .selectExpr(
                "node",
                "next_ancestor AS ancestor",
                "depth + further AS depth",
                "at_root",
            )
        )
    return union_all([*resolved, frontier]).selectExpr(
        "node",
        "if(at_root, ancestor, NULL) AS root",
        "if(at_root, depth, NULL) AS depth",
    )


def _is_partially_resolved(frontier: DataFrame) -> bool:
    return bool(
        frontier.selectExpr("bool_or(at_root) AND NOT bool_and(at_root)").first()[0]
    )
