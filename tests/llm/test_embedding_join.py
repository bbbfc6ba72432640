import math
from collections import Counter
from itertools import combinations

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from tests.llm.corpus import (
    reference_components,
    with_conflicting_columns,
    write_corpus,
)
from tests.support.tables import assert_rows_equal, collect_rows
from tillhouse.llm.embedding_join import find_similar_vectors, assign_voronoi_cells
from tillhouse.llm.queries import near_duplicate_embeddings
from tillhouse.session import create_literal_df

SCHEMA = "vec_id long, embedding array<double>, label int"


def expected_similar_vectors(rows: list[tuple], threshold: float) -> list[dict]:
    normalized = {
        index: np.array(vector) / math.hypot(*vector)
        for index, (vec_id, vector, label) in enumerate(rows)
        if None not in (vec_id, vector, label) and None not in vector
        if all(map(math.isfinite, vector)) and any(vector)
    }
    edges = [
        (a, b)
        for a, b in combinations(normalized, 2)
        if rows[a][2] == rows[b][2]
        and len(normalized[a]) == len(normalized[b])
        and normalized[a] @ normalized[b] >= threshold
    ]
    degree = Counter(index for edge in edges for index in edge)
    ids = [row[0] for row in rows]
    roots = reference_components(ids, [(ids[a], ids[b]) for a, b in edges])
    return [
        {
            "vec_id": vec_id,
            "n_links": degree[index],
            "component_id": roots[vec_id],
            "kept": roots[vec_id] == vec_id,
        }
        for index, vec_id in enumerate(ids)
    ]


def test_edge_case_vectors_match_brute_force(spark, tmp_path):
    max_angle = math.acos(0.98)
    rotated = [
        [math.cos(angle), math.sin(angle)]
        for angle in (max_angle - 1e-9, 2 * max_angle - 2e-9, 3 * max_angle + 1e-9)
    ]
    invalid = [None, [], [0.0, 0.0], [1.0, None], [math.nan, 0.0], [math.inf, 0.0]] * 2
    vectors = [
        *rotated,
        [1.0, 0.0],
        [1.0, -0.0],
        [1e200, 0.0],
        [1e-200, 0.0],
        [-1.0, 0.0],
        [1.0, 0.0, 0.0],
        *invalid,
    ]
    rows = [(vec_id, vector, 1) for vec_id, vector in enumerate(vectors)]
    rows += [
        rows[3],
        (None, [1.0, 0.0], 1),
        (50, [1.0, 0.0], 2),
        (51, [1.0, 0.0], None),
        (52, [1.0, 0.0], None),
    ]
    corpus_dir = write_corpus(
        tmp_path,
        embeddings=with_conflicting_columns(create_literal_df(spark, rows, SCHEMA)),
    )
    assert_rows_equal(
        near_duplicate_embeddings(spark, corpus_dir),
        expected_similar_vectors(rows, 0.98),
    )


def test_every_pair_is_counted_once_across_cells_and_blocks(spark):
    rng = np.random.default_rng(1)
    scattered = rng.normal(size=(300, 3))
    clustered = 1 + rng.normal(size=(150, 3)) / 8
    rows = [
        (i, vector.tolist(), i % 2)
        for i, vector in enumerate([*scattered, *clustered, *scattered[:40]])
    ]
    actual_df = find_similar_vectors(
        create_literal_df(spark, rows, SCHEMA), cell_rows=20, block_rows=12
    )
    assert_rows_equal(actual_df, expected_similar_vectors(rows, 0.98))


def unit_vectors_from_angles(*angles: float) -> np.ndarray:
    return np.array([[math.cos(angle), math.sin(angle)] for angle in angles])


def test_only_vectors_within_half_the_radius_of_a_boundary_are_replicated():
    points = unit_vectors_from_angles(0.0, 0.5, 0.65, 0.7, 0.85, 0.9)
    assert assign_voronoi_cells(points, np.eye(2), radius=0.2).to_pylist() == [
        [0],
        [0],
        [0],
        [0, 1],
        [1, 0],
        [1],
    ]


def test_replication_between_close_pivots_is_one_directional():
    cells = assign_voronoi_cells(
        unit_vectors_from_angles(-0.2, -0.1, 0.04, 0.06),
        unit_vectors_from_angles(0.0, 0.1),
        radius=0.2,
    )
    assert cells.to_pylist() == [[0], [0, 1], [0, 1], [1]]


@settings(max_examples=200, deadline=None, database=None)
@given(st.integers(0, 2**32), st.integers(1, 6), st.integers(1, 30), st.floats(0.01, 2))
def test_close_pairs_are_colocated_in_primary_cell_of_either_vector(
    seed, dimensions, n_pivots, radius
):
    rng = np.random.default_rng(seed)
    points = rng.normal(size=(120, dimensions))
    points /= np.linalg.norm(points, axis=1, keepdims=True)
    cells = assign_voronoi_cells(
        points, rng.choice(points, n_pivots), radius
    ).to_pylist()
    close_pairs = np.argwhere(
        np.linalg.norm(points[:, None] - points, axis=2) <= radius
    )
    assert all(
        cells[a][0] in cells[b] or cells[b][0] in cells[a]
        for a, b in close_pairs.tolist()
    )


def test_empty_input_returns_no_rows(spark):
    assert not collect_rows(
        find_similar_vectors(create_literal_df(spark, [], SCHEMA), label_column=None)
    )
