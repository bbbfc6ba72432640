"""Tests for refresh, correction and migration jobs on a persistent warehouse, with data small enough to verify by hand."""

from datetime import date

import pytest

from tests.support.awkward import make_csv
from tests.support.shop import (
    inbox,
    make_order_item,
    loaded,
    make_shop_tables,
    validated_file,
)
from tests.support.tables import at, stopped_before_writing, write_source
from tillhouse.entities import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.plans.corrections import held_file_release, quarantine_backout
from tillhouse.plans.insights.summaries import customer_narrative_generation
from tillhouse.plans.marts.retention import RETENTION_COLUMNS, mart_customer_retention
from tillhouse.plans.marts.segments import mart_customer_segments
from tillhouse.plans.migration import diff_contract_columns, contract_migration
from tillhouse.plans.refresh import all_marts_refresh, inbox_to_mart_refresh
from tillhouse.sources.contracts import Contract, ContractColumn
from tillhouse.sources.warehouse import Warehouse

MARCH_5 = date(2026, 3, 5)
APRIL_2 = date(2026, 4, 2)
SECOND_ORDER = dict(
    order_id="o2", customer_id="c1", order_date="2026-04-02", total_amount=7
)


def collect_sorted_tuples(df, *columns: str) -> list[tuple]:
    return sorted(map(tuple, (df.select(*columns) if columns else df).collect()))


def test_valid_inbox_files_reach_mart_and_invalid_files_raise_alerts(
    spark, tmp_path, lasting
):
    tables = make_shop_tables()
    tables["column_contracts"] = [
        row for row in tables["column_contracts"] if row["entity_type"] != "products"
    ]
    tables["inbox_files"] = inbox(
        {
            "orders_20260404.csv": make_csv("orders", "full", SECOND_ORDER),
            "ORDERS_20260404.csv": make_csv(
                "orders", "full", SECOND_ORDER | {"order_date": "03/04/2026"}
            ),
            "order_items_20260404.csv": make_csv(
                "order_items", "full", make_order_item("i2", "o2", 7.0)
            ),
            "order_items_20260405.csv": make_csv(
                "order_items", "full", make_order_item("i3", "o2", 5.0, quantity=-1)
            ),
            "customers_20260404.csv": "id;name\n1;x\n",
            "products_20260404.csv": make_csv("products", "full", {"product_id": "p2"}),
        }
    )
    warehouse_dir = lasting(write_source(tmp_path / "source", tables))
    with stopped_before_writing("loaded_files"):
        inbox_to_mart_refresh(spark, warehouse_dir)
    assert collect_sorted_tuples(inbox_to_mart_refresh(spark, warehouse_dir)) == [
        (APRIL_2, "North", "Toys", "added", None, 7.0, None, 1)
    ]

    warehouse = Warehouse.open(spark, warehouse_dir)
    assert collect_sorted_tuples(
        warehouse.read("failure_alerts"), "quarantine_path", "failed_check"
    ) == [
        ("shop/quarantine/ORDERS_20260404.csv", "date_format"),
        ("shop/quarantine/customers_20260404.csv", "column_count"),
        ("shop/quarantine/products_20260404.csv", "unknown_entity_type"),
    ]
    assert (
        warehouse.table("curated_customers").version
        == warehouse.table("curated_products").version
        == 0
    )
    assert collect_sorted_tuples(warehouse.history(ORDER_ITEMS), "order_item_id") == [
        ("i1",),
        ("i2",),
        ("i3",),
    ]
    runs_df = warehouse.read("ingestion_log").join(
        warehouse.read("validation_log"), "validation_id"
    )
    assert dict(collect_sorted_tuples(runs_df, "filename", "status")) == {
        "orders_20260404.csv": "SUCCESS",
        "order_items_20260404.csv": "SUCCESS",
        "order_items_20260405.csv": "FAILED",
    }
    assert (
        warehouse.read("mart_system_adoption").count()
        == warehouse.read("mart_run_performance").count()
        == 3
    )

    unchanged_tables = (
        "fact_orders",
        "mart_customer_retention",
        "column_scans",
        "mart_scans",
    )
    versions = [warehouse.table(name).version for name in unchanged_tables]
    assert inbox_to_mart_refresh(spark, warehouse_dir).isEmpty()
    assert (
        all(versions)
        and [warehouse.table(name).version for name in unchanged_tables] == versions
    )


def test_all_marts_refresh_scores_all_customers_and_preserves_columns(
    spark, tmp_path, lasting
):
    reassigned_order = dict(
        order_id="o1", customer_id="c2", order_date="2026-04-03", total_amount=10
    )
    files = [validated_file("orders", "2026-04-03", reassigned_order)]
    warehouse_dir = lasting(
        write_source(
            tmp_path / "source", make_shop_tables() | {"validated_files": files}
        )
    )
    customer_narrative_generation(spark, warehouse_dir)

    removed, added = collect_sorted_tuples(
        all_marts_refresh(spark, warehouse_dir, stop_on_failure=False)
    )
    assert removed == ("c1", "dormant", *[None] * 9)
    assert (
        added[:6] == ("c2", None, "dormant", 1, 1, 1)
        and added[7:10] == (1, 10.0, True)
        and 0 < added[10] < 0.01
    )

    warehouse = Warehouse.open(spark, warehouse_dir)
    assert collect_sorted_tuples(
        warehouse.read("mart_customer_segments"), "customer_id", "summary_source"
    ) == [("c2", "template")]
    assert collect_sorted_tuples(
        warehouse.read("mart_system_adoption"), "status", "assertion_failures"
    ) == [("PARTIAL", 1)]
    assert mart_customer_retention(spark, warehouse_dir).columns == list(
        RETENTION_COLUMNS
    )
    assert "summary" not in mart_customer_segments(spark, warehouse_dir).columns
    assert (
        warehouse.read("mart_customer_retention").first().churn_risk_score == added[10]
    )


def test_held_files_are_retried_once_then_released_manually(spark, tmp_path, lasting):
    early_file = validated_file(
        "order_items", "2026-04-01", make_order_item("i2", "o2", 7.0)
    )
    orphan_file = validated_file(
        "order_items",
        "2026-04-03",
        make_order_item("i3", "nowhere", 1.0),
        make_order_item("i4", "o2", 2.0),
    )
    negative_quantity_file = validated_file(
        "order_items", "2026-04-04", make_order_item("i1", "o1", 10.0, quantity=-1)
    )
    files = [
        early_file,
        validated_file("orders", "2026-04-02", SECOND_ORDER),
        orphan_file,
        negative_quantity_file,
    ]
    warehouse_dir = lasting(
        write_source(
            tmp_path / "source", make_shop_tables() | {"validated_files": files}
        )
    )
    with stopped_before_writing("escalations"):
        held_file_release(spark, warehouse_dir)
    assert collect_sorted_tuples(held_file_release(spark, warehouse_dir)) == [
        ("manual", MARCH_5, "North", "Toys", 1, 1, 10.0, -10.0, 1, 1),
        ("manual", APRIL_2, "North", "Toys", 0, 1, 7.0, 9.0, 1, 1),
        ("retry", APRIL_2, "North", "Toys", 0, 1, None, 7.0, None, 1),
    ]

    warehouse = Warehouse.open(spark, warehouse_dir)
    follow_up_runs_df = warehouse.read("ingestion_log").where("rows_processed = 0")
    assert collect_sorted_tuples(
        follow_up_runs_df, "job_name", "source_file", "status"
    ) == [
        ("release_order_items", orphan_file["source_file"], "SUCCESS"),
        ("release_order_items", negative_quantity_file["source_file"], "SUCCESS"),
        ("retry_order_items", early_file["source_file"], "SUCCESS"),
        ("retry_order_items", orphan_file["source_file"], "FAILED"),
    ]
    assert collect_sorted_tuples(warehouse.read("escalations"), "source_file") == [
        (f["source_file"],) for f in (orphan_file, negative_quantity_file)
    ]
    assert (
        warehouse.read("quality_failures").count() == 3
        and warehouse.history(ORDER_ITEMS).count() == 5
    )
    assert warehouse.read("held_files").isEmpty()


def test_quarantine_backout_reverts_models_without_changing_curated_data(
    spark, tmp_path, lasting
):
    tables = make_shop_tables()
    tables["customer_history"] += [
        loaded("2026-02-01", "bad", customer_id="c1", country="South")
    ]
    tables["product_history"] += [
        loaded("2025-12-01", "bad", product_id="p1", category="Books")
    ]
    tables["order_item_history"] += [
        loaded(
            "2026-03-06",
            "bad",
            1,
            **make_order_item("i1", "o1", 10.0),
            _delta_type="DELETE"
        ),
        loaded("2026-03-06", "bad", 2, **make_order_item("i2", "o1", 99.0)),
        loaded("2026-03-06", "bad", 3, **make_order_item(None, "o1", 1.0)),
    ]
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
    warehouse_dir = lasting(write_source(tmp_path / "source", tables))
    for _ in range(2):
        assert collect_sorted_tuples(quarantine_backout(spark, warehouse_dir)) == [
            ("customers", "c1", "reverted", "first", 1, 99.0, 10.0),
            ("order_items", "i1", "restored", "first", None, 0.0, 10.0),
            ("order_items", "i2", "removed", None, None, 99.0, 0.0),
            ("products", "p1", "unchanged", "first", 1, 99.0, 10.0),
        ]
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert collect_sorted_tuples(
        warehouse.read("mart_revenue"), "region", "total_revenue"
    ) == [("North", 10.0)]
    assert (
        warehouse.read("escalations").count()
        == warehouse.read("quarantine_alerts").count()
        == 1
    )
    assert warehouse.table("curated_order_items").version == 0


def test_migration_renames_and_adds_columns_and_loads_newly_valid_files(
    spark, tmp_path, lasting
):
    tables = make_shop_tables()
    for column in tables["column_contracts"]:
        if (column["contract_version"], column["column_name"]) == (2, "brand"):
            column["column_name"] = "maker"
    tables["inbox_files"] = inbox(
        {
            "orders_20260404.csv": make_csv(
                "orders", "full", SECOND_ORDER | {"note": "gift"}, version=2
            ),
            "ORDERS_20260404.csv": make_csv(
                "orders", "full", {"order_id": "passed before"}
            ),
        }
    )
    warehouse_dir = lasting(write_source(tmp_path / "source", tables))
    with stopped_before_writing("loaded_files"):
        contract_migration(spark, warehouse_dir)
    report_df = contract_migration(spark, warehouse_dir)
    assert collect_sorted_tuples(
        report_df.where(
            "column_name = 'maker' OR entity_type = 'orders' AND new_values > 0"
        )
    ) == [
        ("orders", "customer_id", "kept", "customer_id", 1, 1, 1, 1),
        ("orders", "note", "added", None, 1, 1, 0, 1),
        ("orders", "order_date", "kept", "order_date", 1, 1, 1, 1),
        ("orders", "order_id", "kept", "order_id", 1, 1, 1, 1),
        ("orders", "total_amount", "kept", "total_amount", 1, 1, 1, 1),
        ("products", "maker", "renamed", "brand", 1, 0, 1, 0),
    ]
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert collect_sorted_tuples(warehouse.history(ORDERS), "order_id", "note") == [
        ("o1", None),
        ("o2", "gift"),
    ]
    assert "brand" not in warehouse.history(PRODUCTS).columns
    assert warehouse.read("dim_date").count() == (APRIL_2 - MARCH_5).days + 1


def test_rejects_contract_that_renames_column_required_by_models():
    old, new = (
        Contract(1, {"orders": [ContractColumn(name, "FLOAT")]})
        for name in ("total_amount", "total")
    )
    with pytest.raises(ValueError, match="total_amount"):
        diff_contract_columns(old, new, ORDERS)
