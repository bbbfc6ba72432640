"""Check end to end that jobs return correct results at scale without repeatedly shuffling the order lines."""

from datetime import date

import pytest

from tests.support.large_shop import (
    CHANGED_LINE_COUNT,
    TOTAL_ID_BYTES,
    LINE_COUNT,
    make_item_history,
    items,
    make_large_shop_tables,
)
from tests.support.shop import inbox, make_order_item, make_shop_tables, validated_file
from tests.support.tables import (
    append_rows,
    at,
    counting_bytes_shuffled,
    track_task_count,
    write_source,
)
from tillhouse.cli import discover_jobs
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def run(spark, many_partitions):
    """Provide a job runner that returns the output rows and the ratio of shuffled bytes to total item ID bytes."""

    def run_job(name: str, folder: str, **options) -> tuple[list, float]:
        with counting_bytes_shuffled(spark) as bytes_shuffled:
            rows = discover_jobs()[name](spark, folder, **options).collect()
        return rows, bytes_shuffled() / TOTAL_ID_BYTES

    return run_job


def make_tables_with_price_updates(*extra_items: dict) -> dict:
    pending_file = validated_file(
        "order_items", "2026-04-02", *items(CHANGED_LINE_COUNT, 2.0), *extra_items
    )
    return make_large_shop_tables() | {"validated_files": [pending_file]}


def test_all_marts_refresh(spark, tmp_path, lasting, run):
    folder = lasting(
        write_source(tmp_path / "source", make_tables_with_price_updates())
    )
    _, shuffle_ratio = run("all_marts_refresh", folder)
    assert (
        Warehouse.open(spark, folder).read("mart_revenue").first().total_revenue
        == LINE_COUNT + CHANGED_LINE_COUNT
    )
    assert shuffle_ratio < 4


def test_stream_revenue_mart_processes_backlog_in_large_batches(tmp_path, run):
    tables = make_large_shop_tables()
    append_rows(tmp_path, "order_item_history", tables.pop("order_item_history"))
    append_rows(
        tmp_path,
        "order_item_history",
        make_item_history(
            "2026-03-06",
            "second",
            items(LINE_COUNT, 2.0, LINE_COUNT - CHANGED_LINE_COUNT),
        ),
    )
    (row,), shuffle_ratio = run(
        "stream_revenue_mart", write_source(tmp_path, tables), files_per_batch=1
    )
    assert row.total_revenue == 3 * LINE_COUNT - CHANGED_LINE_COUNT
    assert shuffle_ratio < 6


def test_delta_refresh(tmp_path, run):
    (row,), shuffle_ratio = run(
        "delta_refresh", write_source(tmp_path, make_tables_with_price_updates())
    )
    assert (row.old_revenue, row.new_revenue) == (
        LINE_COUNT,
        LINE_COUNT + CHANGED_LINE_COUNT,
    )
    assert shuffle_ratio < 3


def test_stream_delta_refresh(tmp_path, run):
    (row,), shuffle_ratio = run(
        "stream_delta_refresh", write_source(tmp_path, make_tables_with_price_updates())
    )
    assert row.total_revenue == LINE_COUNT + CHANGED_LINE_COUNT
    assert shuffle_ratio < 3


def test_held_file_release(spark, tmp_path, lasting, run):
    folder = lasting(
        write_source(
            tmp_path / "source",
            make_tables_with_price_updates(
                make_order_item("faulty", "o1", 1.0, quantity=0)
            ),
        )
    )
    (row,), shuffle_ratio = run("held_file_release", folder)
    assert not Warehouse.open(spark, folder).table("order_items_by_order_id").exists
    assert (row.stage, row.lines_out, row.lines_in) == (
        "manual",
        CHANGED_LINE_COUNT,
        CHANGED_LINE_COUNT + 1,
    )
    assert row.new_revenue == LINE_COUNT + CHANGED_LINE_COUNT
    assert shuffle_ratio < 3


def test_quarantine_backout(tmp_path, run):
    tables = make_large_shop_tables()
    tables["order_item_history"] += make_item_history(
        "2026-03-06", "bad", items(CHANGED_LINE_COUNT, 2.0)
    )
    tables["ingestion_log"] = [
        dict(
            run_id=1, source_file="bad", started_at=at("2026-03-06"), bytes_processed=1
        )
    ]
    tables["quality_failures"] = [
        dict(
            assertion_id=1,
            run_id=1,
            assertion_name="assert_no_null_order_item_ids",
            failed_row_count=101,
        )
    ]
    rows, shuffle_ratio = run("quarantine_backout", write_source(tmp_path, tables))
    assert [(row.effect, row.old_revenue, row.new_revenue) for row in rows] == [
        ("reverted", 2.0, 1.0)
    ] * CHANGED_LINE_COUNT
    assert shuffle_ratio < 3


def test_contract_migration_uses_actual_size_of_quarantined_files(spark, tmp_path):
    # Synthetic input: a tiny file whose metadata reports a size of 500 GB.
    files = [
        file | {"size_bytes": 500 * 2**30}
        for file in inbox({"orders_20260404.csv": "order_id"})
    ]
    with track_task_count(spark) as task_count:
        result_df = discover_jobs()["contract_migration"](
            spark, write_source(tmp_path, make_shop_tables() | {"inbox_files": files})
        )
    assert {(row.old_rows, row.new_rows) for row in result_df.collect()} == {(1, 0)}
    assert task_count() < 2_000


def test_load_lineage_traces_revenue_to_source_files(tmp_path, lasting, run):
    folder = lasting(write_source(tmp_path / "source", make_large_shop_tables()))
    rows, shuffle_ratio = run("load_lineage", folder)
    assert [(row.source_file, row.line_count, row.revenue) for row in rows] == [
        ("first", LINE_COUNT, LINE_COUNT)
    ] * 2
    assert shuffle_ratio < 2

    run("fact_orders", folder)
    assert sorted(run("load_lineage", folder)[0]) == sorted(rows)


def test_fact_orders_merge_applies_incremental_loads(tmp_path, run):
    tables = make_large_shop_tables()
    tables["order_item_history"] += make_item_history(
        "2026-03-20", "second", items(CHANGED_LINE_COUNT, 2.0)
    )
    rows, shuffle_ratio = run(
        "fact_orders_merge", write_source(tmp_path, tables), since=date(2026, 3, 10)
    )
    assert [(row.change, row.line_revenue) for row in rows] == [
        ("update", 2.0)
    ] * CHANGED_LINE_COUNT
    assert shuffle_ratio < 3
