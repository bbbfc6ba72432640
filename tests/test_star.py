from datetime import date

from pyspark.sql import functions as F

from tests.support.tables import (
    append_rows,
    assert_rows_equal,
    at,
    run_sql_definition,
    only,
    collect_rows,
    read_source_rows,
    without,
    write_source,
)
from tillhouse.entities import CUSTOMERS, ENTITIES, REPORTING_DATE
from tillhouse.plans.star.dimensions import (
    CUSTOMER_DIMENSION,
    LOW_STOCK_THRESHOLD,
    dim_customer,
    dim_customer_merge,
    dim_product,
    merge_dimension_batch,
)
from tillhouse.plans.star.fact import SALE_COLUMNS, fact_orders, fact_orders_merge
from tillhouse.sources.warehouse import Warehouse


def test_customer_dimension(spark, source):
    versions = collect_rows(dim_customer(spark, source))
    assert_rows_equal(
        without(versions, "customer_key", "customer_age_band"),
        run_sql_definition("customer_versions", source),
    )
    assert len({version["customer_key"] for version in versions} - {None}) == len(
        versions
    )


def test_age_band_changes_on_birthday(spark, tmp_path):
    birth_dates = {
        "adult": date(2008, 4, 1),
        "minor": date(2008, 4, 2),
        "senior": date(1950, 1, 1),
        "unknown": None,
    }
    history = [
        dict(customer_id=name, date_of_birth=dob, _loaded_at=at("2026-01-01"))
        for name, dob in birth_dates.items()
    ]
    versions = dim_customer(
        spark, write_source(tmp_path, {"customer_history": history})
    ).collect()
    bands = {version.customer_id: version.customer_age_band for version in versions}
    assert bands == {
        "adult": "18-24",
        "minor": "under 18",
        "senior": "65+",
        "unknown": None,
    }


def test_product_dimension(spark, source):
    versions = collect_rows(dim_product(spark, source))
    assert_rows_equal(
        without(versions, "product_key", "is_low_stock", "stock_band"),
        run_sql_definition("product_versions", source),
    )
    assert len({version["product_key"] for version in versions} - {None}) == len(
        versions
    )
    for version in versions:
        stock = version["stock_quantity"]
        assert version["is_low_stock"] == (
            None if stock is None else stock < LOW_STOCK_THRESHOLD
        )
        assert (version["stock_band"] is None) == (stock is None)


def test_fact_keys_reference_effective_dimension_versions(spark, source, lasting):
    warehouse_dir = lasting(source)
    fact_rows = collect_rows(fact_orders(spark, warehouse_dir))
    warehouse = Warehouse.open(spark, warehouse_dir)
    amounts = {
        order["order_id"]: order["total_amount"]
        for order in run_sql_definition("current_orders", source)
    }
    for row in fact_rows:
        assert (row.pop("order_value_band") is None) == (
            amounts[row["order_id"]] is None
        )
    for dimension in ("customer", "product"):
        versions = collect_rows(warehouse.read(f"dim_{dimension}"))
        valid_from_by_key = {
            (version[f"{dimension}_id"], version[f"{dimension}_key"]): version[
                "valid_from"
            ]
            for version in versions
        }
        for row in fact_rows:
            key = row.pop(f"{dimension}_key")
            row[f"{dimension}_from"] = (
                None if key is None else valid_from_by_key[row[f"{dimension}_id"], key]
            )
    assert_rows_equal(fact_rows, run_sql_definition("order_lines", source))


def test_monthly_merges_match_full_rebuild(spark, awkward, tmp_path, lasting):
    history = read_source_rows(awkward, "customer_history")
    source = tmp_path / "source"
    cutoff = at("2026-03-15")
    append_rows(
        source,
        "customer_history",
        [row for row in history if row["_loaded_at"] < cutoff],
    )
    warehouse_dir = lasting(source)
    initial_keys = {
        row.customer_key for row in dim_customer_merge(spark, warehouse_dir).collect()
    }

    append_rows(
        source,
        "customer_history",
        [row for row in history if row["_loaded_at"] >= cutoff],
    )
    merged = collect_rows(dim_customer_merge(spark, warehouse_dir))
    assert_rows_equal(
        without(merged, "customer_key"),
        run_sql_definition("merged_customer_versions", awkward),
    )
    assert initial_keys < {version["customer_key"] for version in merged}
    warehouse = Warehouse.open(spark, warehouse_dir)
    table = warehouse.table("dim_customer")
    assert_rows_equal(
        table.read(), CUSTOMER_DIMENSION.build(warehouse.history(CUSTOMERS))
    )

    april = date(2026, 4, 1)
    latest_month_df = warehouse.history(CUSTOMERS).where(F.col("_loaded_at") >= april)
    merge_dimension_batch(
        table, CUSTOMER_DIMENSION, latest_month_df, april, REPORTING_DATE
    )
    assert table.last_write().isEmpty()


def test_fact_merge_reports_changes_and_matches_full_rebuild(spark, awkward, lasting):
    def get_sales_by_item(**table_overrides) -> dict[str, dict]:
        lines = only(
            run_sql_definition("order_lines", awkward, **table_overrides),
            "order_item_id",
            *SALE_COLUMNS,
        )
        return {line["order_item_id"]: line for line in lines}

    histories = {
        entity.history_source: read_source_rows(awkward, entity.history_source)
        for entity in ENTITIES
    }
    old = get_sales_by_item(
        **{
            name: [r for r in rows if r["_loaded_at"] < at("2026-03-01")]
            for name, rows in histories.items()
        }
    )
    new = get_sales_by_item()
    expected = [
        (new.get(item_id) or old[item_id])
        | {
            "change": (
                "delete"
                if item_id not in new
                else "update" if item_id in old else "insert"
            )
        }
        for item_id in old | new
        if old.get(item_id) != new.get(item_id)
    ]

    warehouse_dir = lasting(awkward)
    assert_rows_equal(fact_orders_merge(spark, warehouse_dir), expected)
    assert fact_orders_merge(spark, warehouse_dir).isEmpty()
    assert_rows_equal(
        Warehouse.open(spark, warehouse_dir).read("fact_orders"),
        fact_orders(spark, awkward),
    )
