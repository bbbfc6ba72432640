"""Test that migration steps have low overhead per historical row and per routed file."""

from tests.support.large_shop import (
    TOTAL_ID_BYTES,
    LINE_COUNT,
    make_item_history,
    items,
    make_large_shop_tables,
)
from tests.support.shop import make_order_item, loaded, make_shop_tables, validated_file
from tests.support.tables import (
    counting_bytes_shuffled,
    track_rows_shuffled,
    read_bucket_files,
    write_source,
)
from tillhouse.entities import ORDER_ITEMS
from tillhouse.plans.curated.loading import curate_order_items
from tillhouse.plans.migration import _build_column_report, diff_contract_columns
from tillhouse.session import create_literal_df
from tillhouse.sources.loose_files import write_files
from tillhouse.sources.warehouse import Warehouse


def test_column_report_counts_values_without_shuffling_them(
    spark, tmp_path, many_partitions
):
    tables = make_large_shop_tables()
    tables["order_item_history"] += make_item_history(
        "2026-04-04",
        "released",
        [make_order_item("a", "o1", 1.0), make_order_item("b", None, 1.0)],
    )
    warehouse = Warehouse.open(spark, write_source(tmp_path, tables))
    contract = warehouse.source.contract(1)
    changes = diff_contract_columns(contract, contract, ORDER_ITEMS)
    released_files_df = create_literal_df(spark, [("released",)], "source_file string")
    with counting_bytes_shuffled(spark) as bytes_shuffled:
        report = _build_column_report(
            warehouse.history(ORDER_ITEMS), ORDER_ITEMS, changes, released_files_df
        ).collect()
    counts = {
        row.column_name: (row.old_rows, row.new_rows, row.old_values, row.new_values)
        for row in report
    }
    assert counts["order_id"] == (LINE_COUNT, 2, LINE_COUNT, 1)
    assert counts["_delta_type"] == (LINE_COUNT, 2, 0, 0)
    assert bytes_shuffled() < TOTAL_ID_BYTES / 4


def test_first_load_does_not_shuffle_all_imported_file_names(
    spark, tmp_path, many_partitions
):
    imported_file, pending_file = (
        validated_file("order_items", day, make_order_item(day, "o1", 1.0))
        for day in ("2026-04-01", "2026-04-02")
    )
    history = [
        loaded("2026-04-01", f"{n}-{imported_file['source_file']}", **row)
        for n, row in enumerate(items(4_000, 1.0))
    ]
    history.append(
        loaded(
            "2026-04-01",
            imported_file["source_file"],
            **make_order_item("2026-04-01", "o1", 1.0),
        )
    )
    tables = make_shop_tables() | {
        "order_item_history": history,
        "validated_files": [imported_file, pending_file],
    }
    with track_rows_shuffled(spark) as rows_shuffled:
        appended_rows = curate_order_items(
            spark, write_source(tmp_path, tables)
        ).collect()
    assert [row.order_item_id for row in appended_rows] == ["2026-04-02"]
    assert rows_shuffled() < len(history) / 4


def test_write_tasks_use_multiple_staging_directories(spark, tmp_path):
    location_expr = f"'file:{tmp_path}/buckets/' || id % 3 || '/' || id AS location"
    files_df = spark.range(40, numPartitions=8).selectExpr(
        location_expr, "binary(string(id)) AS content"
    )
    results = write_files(files_df, f"file:{tmp_path}/drafts").collect()
    assert [row.error_message for row in results] == [None] * 40
    assert read_bucket_files(tmp_path) == {f"{i % 3}/{i}": b"%d" % i for i in range(40)}
    staging_paths = list((tmp_path / "drafts").rglob("*"))
    assert len(staging_paths) > 1 and all(path.is_dir() for path in staging_paths)
