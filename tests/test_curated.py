from datetime import date

import pytest

from tests.support import by_hand
from tests.support.by_hand import (
    data_lines,
    partition,
    expected_pending_files,
    expected_pending_rows,
)
from tests.support.tables import (
    assert_rows_equal,
    at,
    run_sql_definition,
    only,
    collect_rows,
    read_source_rows,
    stopped_before_writing,
    read_bucket_files,
)
from tillhouse.entities import CUSTOMERS, ENTITIES, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.plans.curated import loading
from tillhouse.plans.curated.current_state import (
    upsert_current_records,
    current_orders_upsert,
)
from tillhouse.plans.curated.maintenance import curated_cull
from tillhouse.plans.curated.privacy import (
    PII_COLUMNS,
    pii_restricted_customers,
    select_permitted_columns,
)
from tillhouse.plans.curated.text_tables import (
    cast_failure_report,
    external_table_scan,
    validated_width_errors,
)
from tillhouse.plans.curated.validated_area import archive_loaded_files, validated_files
from tillhouse.plans.star.dimensions import CUSTOMER_DIMENSION, dim_customer_merge
from tillhouse.sources.warehouse import Warehouse


def parse_all_lines(source: str, files: list[dict] | None = None) -> list[dict]:
    contracts = read_source_rows(source, "column_contracts")
    return [
        {
            "source_file": file["source_file"],
            "source_row": row_number,
            "values": values,
            "fits": width_ok,
            **partition(file),
        }
        for file in (
            read_source_rows(source, "validated_files") if files is None else files
        )
        for row_number, values, width_ok in data_lines(file, contracts)
    ]


def test_external_scan_returns_fields_by_position(spark, source):
    lines = parse_all_lines(source)
    expected = [
        line
        | {
            "partition_date": date.fromisoformat(line["date"]),
            "fields": [v or None for v in line["values"]],
        }
        for line in lines
        if line["fits"]
    ]
    scanned_df = external_table_scan(spark, source)
    assert_rows_equal(scanned_df, only(expected, *scanned_df.columns))

    amounts = [
        {"total_amount": line["fields"][14]}
        for line in expected
        if line["entity_type"] == "orders"
    ]
    assert_rows_equal(spark.sql("SELECT total_amount FROM ext_orders"), amounts)
    rejected = only(
        (line for line in lines if not line["fits"]), "source_file", "source_row"
    )
    assert_rows_equal(
        validated_width_errors(spark, source).select("source_file", "source_row"),
        rejected,
    )


def test_cast_failures_are_counted_per_column(spark, source):
    lines = [line for line in parse_all_lines(source) if line["fits"]]
    expected = []
    for column in read_source_rows(source, "column_contracts"):
        if column["contract_version"] == 1 and column["data_type"] != "STRING":
            non_blank = [
                (value, line["source_file"])
                for line in lines
                if line["entity_type"] == column["entity_type"]
                for value in line["values"][column["ordinal"] - 1 : column["ordinal"]]
                if not by_hand.is_blank(value)
            ]
            failures = [
                (value, file)
                for value, file in non_blank
                if by_hand.cast(value, column["data_type"]) is None
            ]
            expected.append(
                only([column], "entity_type", "column_name", "data_type")[0]
                | {
                    "values_seen": len(non_blank),
                    "values_lost": len(failures),
                    "example_value": min(failures)[0] if failures else None,
                }
                | {"files_affected": len({file for _, file in failures})}
            )
    assert_rows_equal(cast_failure_report(spark, source), expected)


@pytest.mark.parametrize(
    ("entity", "job"),
    [
        (CUSTOMERS, loading.curate_customers),
        (PRODUCTS, loading.curate_products),
        (ORDERS, loading.curate_orders),
        (ORDER_ITEMS, loading.curate_order_items),
    ],
)
def test_pending_files_are_loaded_as_typed_rows(spark, awkward, entity, job):
    assert_rows_equal(job(spark, awkward), expected_pending_rows(awkward, entity))


@pytest.mark.parametrize("table", ["curated_orders", "loaded_files"])
def test_retrying_interrupted_load_appends_no_duplicates(
    spark, awkward, lasting, table
):
    folder = lasting(awkward)
    with stopped_before_writing(table):
        loading.curate_orders(spark, folder)
    assert_rows_equal(
        loading.curate_orders(spark, folder), expected_pending_rows(awkward, ORDERS)
    )
    assert loading.curate_orders(spark, folder).isEmpty()

    warehouse = Warehouse.open(spark, folder)
    files = expected_pending_files(awkward, ORDERS)
    assert_rows_equal(
        warehouse.history(ORDERS),
        read_source_rows(awkward, "order_history")
        + expected_pending_rows(awkward, ORDERS),
    )
    rejected = only(
        (line for line in parse_all_lines(awkward, files) if not line["fits"]),
        "source_file",
        "source_row",
    )
    assert_rows_equal(
        warehouse.read("rejected_lines").select("source_file", "source_row"), rejected
    )
    runs_df = warehouse.read("ingestion_log").where(
        "job_name = 'curate_orders' AND status = 'SUCCESS'"
    )
    assert_rows_equal(runs_df.select("source_file"), only(files, "source_file"))


def test_interrupted_load_is_not_duplicated_by_load_with_different_scope(
    spark, awkward, lasting
):
    folder = lasting(awkward)
    with stopped_before_writing("ingestion_log"):
        loading.curate_orders(spark, folder)
    loading.curated_delta_load(spark, folder, entities=["orders"])
    loading.curate_orders(spark, folder)
    expected = read_source_rows(awkward, "order_history") + expected_pending_rows(
        awkward, ORDERS
    )
    assert_rows_equal(Warehouse.open(spark, folder).history(ORDERS), expected)


def test_delta_load_accounts_for_every_line_of_its_partition(spark, awkward, lasting):
    def in_partition(path: str) -> bool:
        return "/load_type=delta/" in path and "/date=2026-04-02/" in path

    pending_paths = {
        file["source_file"]
        for entity in ENTITIES
        for file in expected_pending_files(awkward, entity)
    }
    expected = []
    for file in read_source_rows(awkward, "validated_files"):
        if in_partition(file["source_file"]):
            lines = (
                parse_all_lines(awkward, [file])
                if file["source_file"] in pending_paths
                else []
            )
            valid_rows = [line["values"] for line in lines if line["fits"]]
            expected.append(
                {
                    "source_file": file["source_file"],
                    "entity_type": partition(file)["entity_type"],
                    "already_loaded": file["source_file"] not in pending_paths,
                    "rows_appended": sum(map(any, valid_rows)),
                    "rows_rejected": len(lines) - len(valid_rows),
                    "rows_dropped": sum(not any(values) for values in valid_rows),
                    "rows_deleting": sum(
                        values[-3] == "DELETE" for values in valid_rows
                    ),
                }
            )

    folder = lasting(awkward)
    assert_rows_equal(loading.curated_delta_load(spark, folder), expected)
    assert (
        loading.curated_delta_load(spark, folder).where("NOT already_loaded").isEmpty()
    )
    for entity in ENTITIES:
        appended = [
            row
            for row in expected_pending_rows(awkward, entity)
            if in_partition(row["_source_file"])
        ]
        assert_rows_equal(
            Warehouse.open(spark, folder).history(entity),
            read_source_rows(awkward, entity.history_source) + appended,
        )


def test_validated_files_are_removed_only_after_archiving(spark, awkward, lasting):
    folder = lasting(awkward)
    contents = {
        file["source_file"]: file["content"].encode()
        for file in read_source_rows(awkward, "validated_files")
    }
    with stopped_before_writing("archived_files"):
        archive_loaded_files(spark, folder)
    warehouse = Warehouse.open(spark, folder)
    assert validated_files(warehouse).listing.count() == len(contents)

    locations = run_sql_definition("archive_loaded_files", awkward)
    for _ in range(2):
        assert_rows_equal(archive_loaded_files(spark, folder), locations)
    remaining = {
        row["source_file"]: row["content"]
        for row in collect_rows(validated_files(warehouse).read())
    }
    assert read_bucket_files(folder) | remaining == {
        row["final_path"]: contents[row["source_file"]] for row in locations
    }
    all_files = collect_rows(validated_files(warehouse, with_archive=True).read())
    assert sorted((row["source_file"], row["content"]) for row in all_files) == sorted(
        contents.items()
    )


def test_retention_purges_only_expired_deltas_and_resumes_after_interruption(
    spark, awkward, lasting
):
    folder = lasting(awkward)
    with stopped_before_writing("curated_orders"):
        curated_cull(spark, folder, as_of=date(2026, 3, 31), retention_days=30)
    retry_df = curated_cull(spark, folder, as_of=date(2026, 3, 31), retention_days=30)
    assert [row.entity_type for row in retry_df.where("rows_culled > 0").collect()] == [
        "orders"
    ]
    for entity in ENTITIES:
        history = read_source_rows(awkward, entity.history_source)
        retained = [
            row
            for row in history
            if row["load_type"] == "full" or row["_loaded_at"] >= at("2026-03-01")
        ]
        assert_rows_equal(Warehouse.open(spark, folder).history(entity), retained)


def test_upsert_is_idempotent(spark, awkward, lasting):
    folder = lasting(awkward)
    current_orders_upsert(spark, folder, since=date(2026, 3, 2))
    warehouse = Warehouse.open(spark, folder)
    table = warehouse.table("current_orders")
    version = table.version
    assert_rows_equal(
        current_orders_upsert(spark, folder),
        run_sql_definition("current_orders", awkward),
    )
    assert table.version == version

    upsert_current_records(
        table, warehouse.history(ORDERS).where("_loaded_at >= '2026-04-01'"), ORDERS
    )
    assert table.last_write().isEmpty()


def test_both_monthly_merges_include_backfilled_day(spark, sample, lasting):
    folder = lasting(sample)
    for day in (date(2026, 4, 3), date(2026, 4, 2)):
        loading.curated_delta_load(spark, folder, day, entities=["customers", "orders"])
        orders_df = current_orders_upsert(spark, folder, since=date(2026, 4, 1))
        dim_customer_merge(spark, folder, since=date(2026, 4, 1))
    warehouse = Warehouse.open(spark, folder)
    assert_rows_equal(
        orders_df,
        run_sql_definition(
            "current_orders",
            sample,
            order_history=collect_rows(warehouse.history(ORDERS)),
        ),
    )
    assert_rows_equal(
        warehouse.read("dim_customer"),
        CUSTOMER_DIMENSION.build(warehouse.history(CUSTOMERS)),
    )


def test_restricted_roles_cannot_read_pii_columns(spark, awkward, lasting):
    folder = lasting(awkward)
    restricted_df = pii_restricted_customers(spark, folder, role="ai")
    assert set(PII_COLUMNS).isdisjoint(
        spark.read.parquet(*restricted_df.inputFiles()).columns
    )

    customers_df = pii_restricted_customers(spark, folder, role="transformation")
    assert_rows_equal(customers_df, read_source_rows(awkward, "customer_history"))
    assert select_permitted_columns(
        customers_df, "dashboard", columns=["city"]
    ).columns == ["city"]
    with pytest.raises(PermissionError, match="email"):
        select_permitted_columns(customers_df, "dashboard", columns=["city", "email"])
    for invalid_kwargs in (
        {"columns": ["EMAIL"]},
        {"columns": ["*"]},
        {"tagged": ["e_mail"]},
    ):
        with pytest.raises(ValueError, match="no such columns"):
            select_permitted_columns(customers_df, "dashboard", **invalid_kwargs)
    with pytest.raises(ValueError, match="role"):
        select_permitted_columns(customers_df, "intern")
