import uuid
from collections import Counter
from datetime import date, timedelta
from pathlib import Path

from tests.support.awkward import contracts, make_csv, make_validated_path
from tests.support.by_hand import (
    expected_curated_rows,
    files_by_destination,
    expected_inbox_results,
    expected_pending_files,
    expected_pending_rows,
    expected_history_after_load,
)
from tests.support.tables import (
    Rows,
    append_rows,
    assert_rows_equal,
    at,
    track_rows_read,
    run_sql_definition,
    only,
    read_source_rows,
    stopped_before_writing,
    write_source,
)
from tillhouse.entities import (
    CUSTOMERS,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.plans.curated.validated_area import get_validated_files
from tillhouse.plans.marts.revenue import MART_KEY
from tillhouse.plans.operations.audit_trail import governance_audit_trail
from tillhouse.plans.quality.assertions import stopped_entities
from tillhouse.plans.refresh import (
    delta_refresh,
    delta_run_outcomes,
    full_refresh,
    initial_load,
)
from tillhouse.plans.star.fact import SALE_COLUMNS, refresh_star
from tillhouse.plans.star.holds import hold_files, release_files
from tillhouse.session import get_shared_folder
from tillhouse.sources.warehouse import Warehouse


def expected_history_tables(source: str, files: Rows) -> dict[str, Rows]:
    column_contracts = read_source_rows(source, "column_contracts")
    return {
        entity.history_source: expected_curated_rows(
            files, column_contracts, entity.name
        )
        for entity in ENTITIES
    }


def assert_fact_equals(warehouse: Warehouse, expected_rows: Rows) -> None:
    columns = ("order_item_id", *SALE_COLUMNS, "date_id")
    assert_rows_equal(
        warehouse.read("fact_orders").select(*columns), only(expected_rows, *columns)
    )


def test_initial_load_builds_all_tables_from_inbox(spark, awkward, lasting):
    files = [
        {
            "source_file": path,
            "validated_at": file["arrived_at"],
            "content": file["text"],
        }
        for path, file in files_by_destination(expected_inbox_results(awkward)).items()
        if file["passed"]
    ]
    history = expected_history_tables(awkward, files)
    customer_ids = {
        order["customer_id"]
        for order in run_sql_definition("current_orders", awkward, **history)
        if order["customer_id"] is not None
        and order["order_date"]
        and order["order_date"] < at("2026-04-06")
    }
    definitions = {
        "dim_customer": "customer_versions",
        "dim_product": "product_versions",
        "dim_date": "dim_date",
    }
    definitions |= {"fact_orders": "order_lines", "mart_revenue": "mart_revenue"}
    expected_counts = {
        **{
            entity.curated_table: len(history[entity.history_source])
            for entity in ENTITIES
        },
        **{
            table: len(run_sql_definition(name, awkward, **history))
            for table, name in definitions.items()
        },
        **dict.fromkeys(
            ["mart_customer_retention", "mart_customer_segments"], len(customer_ids)
        ),
    }

    warehouse_dir = lasting(awkward)
    with stopped_before_writing("curated_orders"):
        initial_load(spark, warehouse_dir, stop_on_failure=False)
    assert (
        dict(initial_load(spark, warehouse_dir, stop_on_failure=False).collect())
        == expected_counts
    )
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert_rows_equal(warehouse.history(ORDERS), history["order_history"])
    runs = (
        warehouse.read("ingestion_log")
        .where("startswith(job_name, 'initial_load')")
        .collect()
    )
    assert (
        sorted((f"curated_{run.entity_type}", run.rows_processed) for run in runs)
        == sorted(expected_counts.items())[:4]
    )

    validation_ids = {
        row.validation_id for row in get_validated_files(warehouse).listing.collect()
    }
    outcomes = {
        row.outcome
        for row in governance_audit_trail(spark, warehouse_dir).collect()
        if row.validation_id in validation_ids
    }
    assert len(validation_ids) == len(files) and "not_loaded" not in outcomes
    assert all(
        warehouse.table(mart).exists
        for mart in ("mart_system_adoption", "mart_run_performance")
    )
    assert warehouse.reporting_day(None) == date(2026, 4, 6)


def test_full_refresh_overwrites_existing_data(spark, sample, lasting):
    history = expected_history_tables(
        sample, read_source_rows(sample, "validated_files")
    )
    warehouse_dir = lasting(sample)
    hold_files(
        Warehouse.open(spark, warehouse_dir),
        spark.read.parquet(f"{sample}/validated_files.parquet"),
    )
    assert full_refresh(spark, warehouse_dir).isEmpty() and stopped_entities(
        Warehouse.open(spark, warehouse_dir)
    )
    assert_rows_equal(
        full_refresh(spark, warehouse_dir, stop_on_failure=False),
        run_sql_definition("mart_revenue", sample, **history),
    )
    for entity in ENTITIES:
        assert_rows_equal(
            Warehouse.open(spark, warehouse_dir).history(entity),
            history[entity.history_source],
        )


def test_delta_refresh_matches_rebuild_after_two_interruptions(spark, awkward, lasting):
    history = expected_history_after_load(awkward)
    old_totals, new_totals = (
        {
            tuple(row[c] for c in MART_KEY): (row["total_revenue"], row["order_count"])
            for row in mart
        }
        for mart in (
            run_sql_definition("mart_revenue", awkward),
            run_sql_definition("mart_revenue", awkward, **history),
        )
    )
    expected = [
        dict(zip(MART_KEY, key))
        | {
            "change": (
                "added"
                if key not in old_totals
                else "changed" if key in new_totals else "removed"
            )
        }
        | dict(
            zip(["old_revenue", "old_order_count"], old_totals.get(key, [None, None]))
        )
        | dict(
            zip(["new_revenue", "new_order_count"], new_totals.get(key, [None, None]))
        )
        for key in old_totals | new_totals
        if old_totals.get(key) != new_totals.get(key)
    ]
    assert {row["change"] for row in expected} == {"added", "changed", "removed"}

    warehouse_dir = lasting(awkward)
    for table in ("loaded_files", "mart_revenue"):
        with stopped_before_writing(table):
            delta_refresh(spark, warehouse_dir, stop_on_failure=False)
    assert_rows_equal(
        delta_refresh(spark, warehouse_dir, stop_on_failure=False), expected
    )

    warehouse = Warehouse.open(spark, warehouse_dir)
    assert_rows_equal(warehouse.history(ORDER_ITEMS), history["order_item_history"])
    assert_rows_equal(
        warehouse.read("mart_revenue"),
        run_sql_definition("mart_revenue", awkward, **history),
    )
    assert_rows_equal(
        warehouse.read("dim_date"), run_sql_definition("dim_date", awkward, **history)
    )
    assert_fact_equals(warehouse, run_sql_definition("order_lines", awkward, **history))
    runs_df = warehouse.table("ingestion_log").changes_since(0).select("source_file")
    assert_rows_equal(
        runs_df,
        only(
            (
                file
                for entity in ENTITIES
                for file in expected_pending_files(awkward, entity)
            ),
            "source_file",
        ),
    )


def add_validated_file(source: Path, entity: Entity, day: str, **record) -> None:
    file = {
        "source_file": make_validated_path("shop", entity.name, "full", day, "full"),
        "validated_at": at(day),
    }
    append_rows(
        source,
        "validated_files",
        [file | {"content": make_csv(entity.name, "full", record)}],
    )


def test_failing_entity_blocks_downstream_models_until_overridden(
    spark, tmp_path, lasting
):
    source = tmp_path / "source"
    metadata = {
        "_loaded_at": at("2026-01-01"),
        "_source_file": "old",
        "load_type": "full",
    }
    item = {
        "order_id": "o1",
        "product_id": "p1",
        "quantity": 1,
        "unit_price_at_purchase": 10.0,
    }
    tables = {
        "column_contracts": contracts(),
        "product_history": [metadata | {"product_id": "p1", "category": "Toys"}],
        "order_history": [
            metadata
            | {"order_id": "o1", "customer_id": "c1", "order_date": at("2026-01-01")}
        ],
        "order_item_history": [metadata | item | {"order_item_id": "i1"}],
    }
    warehouse_dir = lasting(write_source(source, tables))
    warehouse = Warehouse.open(spark, warehouse_dir)
    add_validated_file(
        source, CUSTOMERS, "2026-04-01", customer_id="c1", country="Ostmark"
    )
    add_validated_file(
        source,
        ORDER_ITEMS,
        "2026-04-01",
        **item | {"order_item_id": "i2", "quantity": -3},
    )

    assert delta_refresh(spark, warehouse_dir).isEmpty()
    assert stopped_entities(warehouse) == [ORDER_ITEMS]
    assert warehouse.read("dim_customer").count() == 1
    statuses = dict(
        warehouse.read("ingestion_log").select("entity_type", "status").collect()
    )
    assert statuses == {"customers": "SUCCESS", "order_items": "FAILED"}

    changes_df = delta_refresh(spark, warehouse_dir, stop_on_failure=False)
    changes = changes_df.select(
        "change", "region", "old_revenue", "new_revenue"
    ).collect()
    assert sorted(map(tuple, changes)) == [
        ("added", "Ostmark", None, -20.0),
        ("removed", None, 10.0, None),
    ]
    assert (
        warehouse.table("dim_product").version
        == warehouse.table("dim_date").version
        == 1
    )


def test_single_order_delta_avoids_full_scan_of_history_and_fact_tables(
    spark, tmp_path, lasting
):
    source = tmp_path / "source"
    metadata = {
        "_loaded_at": at("2026-01-01"),
        "_source_file": "old",
        "load_type": "full",
    }
    order_ids = [uuid.uuid5(uuid.NAMESPACE_OID, str(i)).hex for i in range(60_000)]
    item = {"product_id": "p1", "quantity": 1, "unit_price_at_purchase": 10.0}
    tables = {
        "column_contracts": contracts(),
        "customer_history": [metadata | {"customer_id": "c1"}],
        "order_history": [
            metadata
            | {
                "order_id": key,
                "customer_id": "c1",
                "order_date": at(f"2025-{i % 12 + 1:02}-01"),
            }
            for i, key in enumerate(order_ids)
        ],
        "order_item_history": [
            metadata | item | {"order_item_id": key[::-1], "order_id": key}
            for key in order_ids
        ],
    }
    warehouse_dir = lasting(write_source(source, tables))
    add_validated_file(
        source,
        ORDERS,
        "2026-04-01",
        order_id=order_ids[0],
        customer_id="c1",
        order_date="2025-01-02",
    )
    delta_refresh(spark, warehouse_dir)

    add_validated_file(
        source,
        ORDERS,
        "2026-04-02",
        order_id=order_ids[1],
        customer_id="c1",
        order_date="2025-02-02",
    )
    scratch_before = set(Path(get_shared_folder(spark)).glob("scratch-*"))
    with track_rows_read(spark) as rows_read:
        changes = (
            delta_refresh(spark, warehouse_dir)
            .select("order_date", "new_revenue")
            .collect()
        )
    assert dict(changes) == {date(2025, 2, 1): 49_990.0, date(2025, 2, 2): 10.0}
    assert 0 < rows_read() < len(order_ids) / 2
    assert set(Path(get_shared_folder(spark)).glob("scratch-*")) == scratch_before


def test_failed_runs_are_excluded_from_star_schema_until_released(
    spark, sample, lasting
):
    history = expected_history_after_load(sample)
    first_seen_at = {}
    for entity in ENTITIES:
        for row in sorted(
            expected_pending_rows(sample, entity),
            key=lambda row: row["_loaded_at"],
            reverse=True,
        ):
            first_seen_at[entity, row[entity.id_column]] = row["_loaded_at"]
        for row in read_source_rows(sample, entity.history_source):
            first_seen_at[entity, row[entity.id_column]] = at("0001-01-01")

    def get_failed_assertions(
        entity: Entity, row: dict, id_counts: Counter
    ) -> list[str]:
        def is_orphan(parent: Entity) -> bool:
            after_load = row["_loaded_at"] + timedelta(1)
            parent_id = row[parent.id_column]
            return (
                parent_id is None
                or first_seen_at.get((parent, parent_id), after_load)
                > row["_loaded_at"]
            )

        rules = {f"no_null_{entity.id_column}s": row[entity.id_column] is None}
        if entity == PRODUCTS:
            rules = {
                "product_price_non_negative": row["unit_price"] is None
                or row["unit_price"] < 0
            }
        if entity == ORDERS:
            rules["order_amounts_positive"] = (
                row["order_status"] == "completed" and (row["total_amount"] or 0) <= 0
            )
            rules["referential_integrity_orders"] = is_orphan(CUSTOMERS)
        if entity == ORDER_ITEMS:
            rules["order_item_quantities_positive"] = (row["quantity"] or 0) <= 0
            rules["referential_integrity_order_items"] = is_orphan(ORDERS)
            rules["referential_integrity_products"] = is_orphan(PRODUCTS)
            rules["no_duplicate_order_items"] = (
                row["order_item_id"] is not None and id_counts[row["order_item_id"]] > 1
            )
        return [f"assert_{name}" for name, is_violated in rules.items() if is_violated]

    expected, failure_counts = [], []
    for entity in ENTITIES:
        for file in expected_pending_files(sample, entity):
            rows = [
                row
                for row in history[entity.history_source]
                if row["_source_file"] == file["source_file"]
            ]
            id_counts = Counter(row[entity.id_column] for row in rows)
            row_failures = [
                names
                for row in rows
                if (names := get_failed_assertions(entity, row, id_counts))
            ]
            counts = Counter(name for names in row_failures for name in names)
            failure_counts += [
                (file["source_file"], name, count, len(rows))
                for name, count in counts.items()
            ]
            expected.append(
                {
                    "source_file": file["source_file"],
                    "entity_type": entity.name,
                    "rows_loaded": len(rows),
                }
                | {
                    "failed_assertions": sorted(counts),
                    "failed_rows": len(row_failures),
                }
                | {"status": "FAILED" if row_failures else "SUCCESS"}
            )

    warehouse_dir = lasting(sample)
    assert_rows_equal(delta_run_outcomes(spark, warehouse_dir), expected)
    warehouse = Warehouse.open(spark, warehouse_dir)
    runs_df = warehouse.read("ingestion_log").where("startswith(job_name, 'delta_run')")
    failures_df = runs_df.join(warehouse.read("quality_failures"), "run_id")
    recorded_failures = failures_df.select(
        "source_file", "assertion_name", "failed_row_count", "total_row_count"
    ).collect()
    assert sorted(map(tuple, recorded_failures)) == sorted(failure_counts)

    held_files = {run["source_file"] for run in expected if run["status"] == "FAILED"}
    assert 0 < len(held_files) < len(expected)
    accepted_history = {
        name: [row for row in rows if row["_source_file"] not in held_files]
        for name, rows in history.items()
    }
    assert_fact_equals(
        warehouse, run_sql_definition("order_lines", sample, **accepted_history)
    )

    release_files(warehouse, warehouse.read("held_files"))
    refresh_star(warehouse)
    assert_fact_equals(warehouse, run_sql_definition("order_lines", sample, **history))
