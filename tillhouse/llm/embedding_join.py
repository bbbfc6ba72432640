"""Near-duplicate vector detection using an exact range join in metric space.

On the unit sphere, a cosine similarity threshold is equivalent to a Euclidean radius. Pivots partition each label's
vectors into Voronoi cells, and vectors near a boundary are replicated to the neighbouring cell. The triangle inequality
gives the margin that guarantees every similar pair shares a cell, so cells can be joined independently. See Das Sarma,
He and Chaudhuri, "ClusterJoin" (2014). Pruning efficiency depends on the data: for vectors distributed uniformly in
64 dimensions, each is assigned to about 23 of 1024 cells.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillhouse.llm.batches import sizes_to_bounds
from tillhouse.llm.components import connected_components, local_components
from tillhouse.llm.runtime import ship_library, steps, store
from tillhouse.operators.joins import lookup_join
from tillhouse.session import broadcast_if_small

# Distances between nearly identical vectors have rounding errors of about 1e-8.
_ROUNDING_TOLERANCE = 1e-6
_ROWS_PER_MATMUL = 512


def find_similar_vectors(
    vectors_df: DataFrame,
    threshold: float = 0.98,
    cell_rows: int = 512,
    max_pivots: int = 1024,
    block_rows: int = 2048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
    label_column: str | None = "label",
) -> DataFrame:
    """Return one row per vector with its ID, ``n_links``, ``component_id`` (the smallest connected ID) and ``kept``.

    Two vectors match if they share a label and their cosine similarity, in double precision, is at least
    ``threshold``. Without a ``label_column``, all vectors are compared. Each label gets one pivot per ``cell_rows``
    distinct vectors, up to ``max_pivots``, and cells are joined in blocks of about ``block_rows`` rows. These three
    parameters affect performance only.

    A row has no matches if its ID, label or vector is null, or if its vector is empty, all zeros, or has a null or
    non-finite element. Vectors of different dimensions never match. Identical vectors, such as those in duplicate
    rows, match each other and are deduplicated before comparison. Other columns are ignored, and empty input
    produces empty output.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("the threshold must be a cosine")
    ship_library(vectors_df.sparkSession)
    input_df = vectors_df.select(
        F.col(id_column).cast("long").alias("id"),
        (F.col(label_column) if label_column else F.lit(0)).alias("label"),
        F.col(vector_column).alias("vector"),
    )
    is_valid = (
        F.isnotnull("id") & F.isnotnull("label") & _is_finite_nonzero(F.col("vector"))
    )
    content_hash = F.array(
        *(F.xxhash64(F.lit(seed), "label", "vector") for seed in range(2))
    )
    input_df = input_df.withColumn("content", F.when(is_valid, content_hash))

    with steps() as keep_result:
        points_df = store(
            input_df.where("content IS NOT NULL")
            .groupBy("label", "vector", "content")
            .agg(F.min("id").alias("id"), F.count("*").alias("copies"))
            .withColumns(
                {
                    "point": F.monotonically_increasing_id(),
                    "dimensions": F.size("vector"),
                }
            )
        )
        assigned_df = store(
            _place(
                _assign_spaces(points_df, cell_rows, max_pivots, block_rows), threshold
            )
        )
        matches_df = store(
            _join_cells(_build_block_pairs(assigned_df, block_rows), threshold)
        )

        neighbour_counts_df = matches_df.groupBy("point").agg(
            F.sum("neighbours").alias("neighbours")
        )
        link_counts_df = points_df.join(
            neighbour_counts_df, "point", "left"
        ).selectExpr(
            "content", "id AS root", "copies - 1 + ifnull(neighbours, 0) AS n_links"
        )
        nodes_df = store(
            lookup_join(
                input_df.select("id", "content"), link_counts_df, ["content"]
            ).drop("content")
        )
        components_df = connected_components(
            nodes_df.select("id", "root").unionByName(matches_df.select("id", "root"))
        )
        return keep_result(
            lookup_join(
                nodes_df, components_df.withColumnRenamed("node", "id"), ["id"]
            ).select(
                F.col("id").alias(id_column),
                F.coalesce("n_links", F.lit(0)).alias("n_links"),
                F.coalesce("component", "id").alias("component_id"),
                F.isnull("component").alias("kept"),
            )
        )


def _is_finite_nonzero(vector: Column) -> Column:
    # Spark orders NaN above infinity, so this comparison also rejects NaN.
    return F.forall(vector, lambda x: F.abs(x) < float("inf")) & F.exists(
        vector, lambda x: x != 0
    )


def _assign_spaces(
    points_df: DataFrame, cell_rows: int, max_pivots: int, block_rows: int
) -> DataFrame:
    """Add a ``space`` ID for each (label, dimensions) group, along with its point, pivot and slice counts."""
    spaces_df = store(
        points_df.groupBy("label", "dimensions")
        .count()
        .withColumns(
            {
                "space": F.monotonically_increasing_id(),
                "pivots": F.least(
                    F.ceil(F.col("count") / cell_rows), F.lit(max_pivots)
                ),
                "slices": F.ceil(F.col("count") / block_rows),
            }
        )
    )
    return points_df.join(spaces_df, ["label", "dimensions"])


def _place(points_df: DataFrame, threshold: float) -> DataFrame:
    """Assign each point its Voronoi ``cells``, home cell first. Pivots are replicated to every slice of a space."""
    radius = np.sqrt(2 - 2 * threshold) + _ROUNDING_TOLERANCE

    def assign_cells(points: pa.Table, pivots: pa.Table) -> pa.Table:
        cells = pa.array([[0]] * len(points), pa.list_(pa.int32()))
        if len(points) and len(pivots):
            cells = assign_voronoi_cells(
                _to_unit_vectors(points),
                _to_unit_vectors(pivots.sort_by("draw")),
                radius,
            )
        return points.drop_columns("slice").append_column("cells", cells)

    # Hash-sample a small multiple of the required pivot count to keep the ranking window small.
    candidates_df = points_df.where(
        F.pmod(F.col("content")[0], "count") < 4 * F.col("pivots")
    )
    pivots_df = store(
        candidates_df.withColumn(
            "draw", F.row_number().over(Window.partitionBy("space").orderBy("content"))
        )
        .where("draw <= pivots")
        .select("space", "slices", "draw", "vector")
    )
    sliced_df = points_df.selectExpr(
        "space",
        "pmod(xxhash64(point), slices) AS slice",
        "point",
        "id",
        "copies",
        "vector",
    )
    replicated_df = pivots_df.selectExpr(
        "space", "explode(sequence(0, slices - 1)) AS slice", "draw", "vector"
    )
    schema = f"{sliced_df.drop('slice').schema.toDDL()}, cells array<int>"
    return (
        sliced_df.groupBy("space", "slice")
        .cogroup(replicated_df.groupBy("space", "slice"))
        .applyInArrow(assign_cells, schema)
    )


def assign_voronoi_cells(
    points: np.ndarray, pivots: np.ndarray, radius: float
) -> pa.Array:
    """Return each unit vector's home cell (its nearest pivot), followed by the cells it is replicated to.

    Every pair of vectors within ``radius`` must share a cell. If their home cells differ, one lies within half the
    radius of the hyperplane between the pivots, and replicating that one is enough. When pivots are close, as in a
    dense cluster of near-duplicates, nearly all vectors would be replicated in both directions, so only the
    lower-numbered cell replicates, using the full radius as its margin. By the triangle inequality, a vector within
    a given margin of the hyperplane is at most twice that margin further from the other pivot than from its own.
    """
    cosines = points @ pivots.T
    pivot_dist = _cosine_to_euclidean(pivots @ pivots.T)
    distances = _cosine_to_euclidean(cosines)
    home_cells = cosines.argmax(axis=1)
    is_one_way = np.triu(pivot_dist <= 2 * radius)
    margin = np.select([is_one_way, is_one_way.T], [radius, -np.inf], radius / 2)

    point, cell = (
        distances - distances.min(axis=1, keepdims=True) <= 2 * margin[home_cells]
    ).nonzero()
    home = home_cells[point]
    in_margin = (
        cosines[point, home] - cosines[point, cell]
        <= margin[home, cell] * pivot_dist[home, cell] + _ROUNDING_TOLERANCE
    )
    point, cell = point[in_margin], cell[in_margin]
    sort_order = np.lexsort((cell != home_cells[point], point))
    return pa.ListArray.from_arrays(
        sizes_to_bounds(np.bincount(point)), cell[sort_order].astype(np.int32)
    )


def _cosine_to_euclidean(cosines: np.ndarray) -> np.ndarray:
    return np.sqrt(np.maximum(2 - 2 * cosines, 0))


def _to_unit_vectors(table: pa.Table) -> np.ndarray:
    vectors = (
        table["vector"]
        .combine_chunks()
        .flatten()
        .to_numpy()
        .astype(np.float64)
        .reshape(len(table), -1)
    )
    # Rescale first to avoid overflow or underflow when squaring very large or very small elements.
    vectors /= np.abs(vectors).max(axis=1, keepdims=True)
    return vectors / np.linalg.norm(vectors, axis=1, keepdims=True)


def _build_block_pairs(assigned_df: DataFrame, block_rows: int) -> DataFrame:
    """Split each cell into block pairs: a block of home points (``hosts``) and a probe block (``visitors``).

    Within a cell, home blocks are numbered before replica blocks, and each block is paired with every home block
    before it. Home blocks are also paired with themselves, in which case their rows are emitted only once. For a
    home point, ``earlier_cells`` lists the lower-numbered cells it is replicated to.
    """
    exploded_df = assigned_df.select("*", F.posexplode("cells").alias("place", "cell"))
    block_counts_df = exploded_df.groupBy("space", "cell").agg(
        F.ceil(F.count_if(F.col("place") == 0) / block_rows).alias("home_blocks"),
        F.ceil(F.count_if(F.col("place") > 0) / block_rows).alias("guest_blocks"),
    )
    block_expr = "if(place = 0, pmod(xxhash64(point), home_blocks), home_blocks + pmod(xxhash64(point), guest_blocks))"
    paired_block_expr = (
        "explode(sequence(0, home_blocks + if(place = 0, guest_blocks, 0) - 1))"
    )
    return (
        lookup_join(
            exploded_df,
            broadcast_if_small(block_counts_df.where("home_blocks > 0")),
            ["space", "cell"],
            "inner",
        )
        .selectExpr("*", f"{block_expr} AS block", f"{paired_block_expr} AS partner")
        .selectExpr(
            "space",
            "cell",
            "least(block, partner) AS hosts",
            "greatest(block, partner) AS visitors",
            "block",
            "point",
            "id",
            "copies",
            "vector",
            "cells[0] AS home",
            "if(place = 0, filter(cells, other -> other < cell), array()) AS earlier_cells",
        )
    )


def _join_cells(blocks_df: DataFrame, threshold: float) -> DataFrame:
    """Join each block pair, returning each matched point's ``neighbours`` count and local component ``root`` ID.

    Two points that are replicated to each other's cells are counted as neighbours only in the lower-numbered cell.
    """

    def join_block_pair(table: pa.Table) -> pa.Table:
        table = table.sort_by("id")
        unit_vectors = _to_unit_vectors(table)
        block_ids = table["block"].to_numpy()
        home_rows, probe_rows = (
            np.flatnonzero(block_ids == table[side].to_numpy())
            for side in ("hosts", "visitors")
        )
        home_cells = table["home"].to_numpy()
        earlier_cells = table["earlier_cells"].combine_chunks()
        is_replicated = np.zeros((len(table), home_cells.max() + 1), bool)
        is_replicated[
            earlier_cells.value_parent_indices().to_numpy(),
            earlier_cells.flatten().to_numpy(),
        ] = True

        adjacency = np.zeros((len(table), len(table)), bool)
        for start in range(0, len(home_rows), _ROWS_PER_MATMUL):
            chunk = home_rows[start : start + _ROWS_PER_MATMUL]
            is_similar = unit_vectors[chunk] @ unit_vectors[probe_rows].T >= threshold
            home_idx, probe_idx = (
                is_similar & ~is_replicated[chunk].take(home_cells[probe_rows], axis=1)
            ).nonzero()
            adjacency[chunk[home_idx], probe_rows[probe_idx]] = adjacency[
                probe_rows[probe_idx], chunk[home_idx]
            ] = True
        np.fill_diagonal(adjacency, False)

        matched_rows = np.flatnonzero(adjacency.any(axis=1))
        table, adjacency = (
            table.take(matched_rows),
            adjacency[np.ix_(matched_rows, matched_rows)],
        )
        roots = local_components(
            len(matched_rows), lambda node, candidates: adjacency[node, candidates]
        )
        neighbour_counts = np.einsum("ij,j->i", adjacency, table["copies"].to_numpy())
        ids = table["id"]
        return pa.table(
            {
                "point": table["point"],
                "id": ids,
                "neighbours": neighbour_counts,
                "root": ids.take(roots),
            }
        )

    block_pairs = blocks_df.groupBy("space", "cell", "hosts", "visitors")
    return block_pairs.applyInArrow(
        join_block_pair, "point long, id long, neighbours long, root long"
    )
