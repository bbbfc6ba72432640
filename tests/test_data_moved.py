"""Check that shuffle volume scales with the size of the change rather than the size of the table."""

import pytest
from pyspark.sql import DataFrame

from tests.support.tables import assert_rows_equal, track_rows_shuffled
from tillhouse import session
from tillhouse.operators import sieve
from tillhouse.operators.joins import semi_join
from tillhouse.plans.star.holds import hold_files, exclude_held_rows
from tillhouse.session import materialize
from tillhouse.sources.table import TableLayout, Table
from tillhouse.sources.warehouse import Warehouse

ROWS = 120_000
CHANGED_ROW_COUNT = 6_000


def make_keyed_rows(spark, count: int, shift: int = 0) -> DataFrame:
    """Build `count` rows: one with a null key and the rest with sequential keys starting at 1."""
    return materialize(
        spark.range(count).selectExpr(
            "string(nullif(id, 0)) AS key", f"id + {shift} AS value"
        )
    )


@pytest.mark.parametrize("most_words", [3, sieve.MOST_WORDS])
def test_prefilter_has_no_false_negatives_even_when_saturated(
    spark, monkeypatch, most_words
):
    monkeypatch.setattr(sieve, "MOST_WORDS", most_words)
    candidates_df, unmatched_df = sieve.prefilter_by_keys(
        make_keyed_rows(spark, ROWS), make_keyed_rows(spark, CHANGED_ROW_COUNT), ["key"]
    )
    assert (
        candidates_df.where(f"value < {CHANGED_ROW_COUNT}").count() == CHANGED_ROW_COUNT
    )
    assert candidates_df.count() + unmatched_df.count() == ROWS


def test_semi_join_matches_keys_of_different_types(spark):
    assert (
        semi_join(
            spark.range(ROWS),
            spark.range(CHANGED_ROW_COUNT).selectExpr("int(id) AS id"),
            ["id"],
        ).count()
        == CHANGED_ROW_COUNT
    )


def test_semi_join_on_many_keys_avoids_full_table_shuffle(spark, many_partitions):
    df = make_keyed_rows(spark, ROWS)
    lookup_df = make_keyed_rows(spark, CHANGED_ROW_COUNT)
    with track_rows_shuffled(spark) as rows_shuffled:
        matched_df = materialize(semi_join(df, lookup_df, ["key"]))
    assert_rows_equal(matched_df, lookup_df.dropna())
    assert rows_shuffled() < ROWS / 4


def test_merge_into_every_partition_avoids_full_table_shuffle(
    spark, tmp_path, many_partitions
):
    layout = TableLayout(("key",), {"digit": "value % 10"}, rebalance=True)
    table = Table(spark, str(tmp_path / "t"), layout).overwrite(
        make_keyed_rows(spark, ROWS)
    )
    updates_df = make_keyed_rows(spark, CHANGED_ROW_COUNT, shift=1)
    scope_df = make_keyed_rows(spark, CHANGED_ROW_COUNT + 10).select("key")
    with track_rows_shuffled(spark) as rows_shuffled:
        table.merge(updates_df, scope_df)
    assert_rows_equal(
        table.read(),
        updates_df.union(
            make_keyed_rows(spark, ROWS).where(f"value >= {CHANGED_ROW_COUNT + 10}")
        ),
    )
    assert rows_shuffled() < ROWS / 2


def test_held_files_over_broadcast_limit_avoid_full_history_shuffle(
    spark, tmp_path, many_partitions, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", -1)
    warehouse = Warehouse.open(spark, str(tmp_path))
    history_df = make_keyed_rows(spark, ROWS).toDF("_source_file", "value")
    hold_files(
        warehouse,
        make_keyed_rows(spark, CHANGED_ROW_COUNT)
        .selectExpr("key AS source_file")
        .dropna(),
    )
    with track_rows_shuffled(spark) as rows_shuffled:
        released_df = materialize(exclude_held_rows(warehouse, history_df))
    assert_rows_equal(
        released_df,
        history_df.where(f"_source_file IS NULL OR value >= {CHANGED_ROW_COUNT}"),
    )
    assert rows_shuffled() < ROWS / 4
