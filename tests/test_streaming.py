"""Tests that streams produce the same tables regardless of batching, input order, duplicates and restarts."""

import random
from collections.abc import Callable
from functools import partial
from pathlib import Path

import pytest
from pyspark.sql import DataFrame

from tests.support.by_hand import (
    get_contract_columns,
    expected_curated_rows,
    files_by_destination,
    expected_inbox_results,
    expected_history_after_load,
)
from tests.support.tables import (
    append_rows,
    assert_rows_equal,
    at,
    run_sql_definition,
    only,
    read_source_rows,
    stopped_before_writing,
    read_bucket_files,
)
from tillhouse.entities import ENTITIES, ENTITY_NAMES
from tillhouse.plans.intake.audit import validation_log_append
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.files import (
    curated_stream_append,
    inbox_stream_gate,
    stream_delta_refresh,
)
from tillhouse.streaming.monitors import stream_delta_latency, stream_failure_alerts
from tillhouse.streaming.star import stream_dim_product, stream_revenue_mart


@pytest.fixture
def rough_ride(
    spark, awkward, tmp_path, lasting
) -> Callable[..., tuple[DataFrame, str]]:
    """Return a function that streams the edge-case tables in random order over three micro-batches.

    The stream is restarted after the first batch, and again after an injected failure during the second.
    """

    def run_with_restarts(
        job,
        streamed_tables: list[str],
        fail_before: str,
        static_tables=("column_contracts",),
        imported=(),
    ):
        source = tmp_path / "source"
        for table in static_tables:
            append_rows(source, table, read_source_rows(awkward, table))
        tables = {table: read_source_rows(awkward, table) for table in streamed_tables}
        for rows in tables.values():
            random.Random(11).shuffle(rows)

        def append_batch(batch_index: int) -> None:
            for table, rows in tables.items():
                append_rows(source, table, rows[batch_index::3])

        append_batch(0)
        warehouse_dir = lasting(source, imported=imported)
        job(spark, warehouse_dir, files_per_batch=1)
        append_batch(1)
        append_batch(2)
        with stopped_before_writing(fail_before):
            job(spark, warehouse_dir, files_per_batch=1)
        result_df = job(spark, warehouse_dir, files_per_batch=1)
        assert len(list(Path(warehouse_dir).glob("streams/*/commits/[0-9]"))) == 3
        return result_df, warehouse_dir

    return run_with_restarts


def test_inbox_stream(rough_ride, awkward):
    log_df, warehouse_dir = rough_ride(
        inbox_stream_gate, ["inbox_files"], fail_before="routing_log"
    )
    results = expected_inbox_results(awkward)
    expected = [
        result
        | {
            "validation_status": "PASS" if result["passed"] else "FAIL",
            "file_size_bytes": result["size_bytes"],
        }
        | {"failed_check": next(iter(result["failed_checks"]), None)}
        for result in results
    ]
    assert_rows_equal(log_df, only(expected, *log_df.columns))
    assert Warehouse.open(log_df.sparkSession, warehouse_dir).read(
        "validation_log"
    ).count() == len(results)
    assert read_bucket_files(warehouse_dir) == {
        path: file["content"] for path, file in files_by_destination(results).items()
    }


def test_curated_stream(spark, rough_ride, awkward):
    summary_df, warehouse_dir = rough_ride(
        curated_stream_append, ["validated_files"], fail_before="curated_orders"
    )
    contracts = read_source_rows(awkward, "column_contracts")
    expected = []
    for entity in ENTITIES:
        rows = expected_curated_rows(
            read_source_rows(awkward, "validated_files"), contracts, entity.name
        )
        assert_rows_equal(Warehouse.open(spark, warehouse_dir).history(entity), rows)
        base_columns = [
            column["column_name"]
            for column in get_contract_columns(contracts, entity.name, "full")
        ]
        for path in {row["_source_file"] for row in rows}:
            file_rows = [row for row in rows if row["_source_file"] == path]
            expected.append(
                {
                    "source_file": path,
                    "entity_type": entity.name,
                    "load_type": file_rows[0]["load_type"],
                    "row_count": len(file_rows),
                    "distinct_ids": len(
                        {row[entity.id_column] for row in file_rows} - {None}
                    ),
                    "delete_rows": sum(
                        row["_delta_type"] == "DELETE" for row in file_rows
                    ),
                    "null_values": sum(
                        row[column] is None
                        for row in file_rows
                        for column in base_columns
                    ),
                }
            )
    assert_rows_equal(summary_df, expected)


def test_streamed_files_refresh_revenue_mart(rough_ride, awkward):
    mart_df, _ = rough_ride(
        partial(stream_delta_refresh, stop_on_failure=False),
        ["validated_files"],
        fail_before="fact_orders",
        static_tables=[
            "column_contracts",
            *(entity.history_source for entity in ENTITIES),
        ],
        imported=ENTITY_NAMES,
    )
    assert_rows_equal(
        mart_df,
        run_sql_definition(
            "mart_revenue", awkward, **expected_history_after_load(awkward)
        ),
    )


def test_product_stream(rough_ride, awkward):
    versions_df, _ = rough_ride(
        stream_dim_product, ["product_history"], fail_before="dim_product"
    )
    assert_rows_equal(versions_df, run_sql_definition("stream_dim_product", awkward))


def test_imported_history_is_not_streamed_again(spark, awkward, lasting):
    with pytest.raises(ValueError, match="twice"):
        stream_dim_product(spark, lasting(awkward))


def test_revenue_stream(rough_ride, awkward):
    mart_df, _ = rough_ride(
        stream_revenue_mart,
        ["order_history", "order_item_history"],
        fail_before="mart_revenue",
        static_tables=["customer_history", "product_history"],
        imported=["customers", "products"],
    )
    assert_rows_equal(mart_df, run_sql_definition("stream_revenue_mart", awkward))


def test_alert_stream_processes_imported_and_locally_written_records(
    spark, rough_ride, awkward
):
    static_tables = ["column_contracts", "inbox_files"]
    alerts_df, warehouse_dir = rough_ride(
        stream_failure_alerts,
        ["validation_log"],
        fail_before="failure_alerts",
        static_tables=static_tables,
    )
    assert_rows_equal(alerts_df, run_sql_definition("stream_failure_alerts", awkward))

    validation_log_append(spark, warehouse_dir)
    rejected = [
        result for result in expected_inbox_results(awkward) if not result["passed"]
    ]
    paths = [
        {"quarantine_path": f"{file['bucket_name']}/{file['destination_path']}"}
        for file in rejected
    ]
    assert_rows_equal(
        stream_failure_alerts(spark, warehouse_dir)
        .exceptAll(alerts_df)
        .select("quarantine_path"),
        paths,
    )


def test_alert_stream_ignores_uncommitted_records_and_late_duplicates(
    spark, tmp_path, lasting
):
    def make_failure_record(validation_id: str, day: str) -> dict:
        return {
            "validation_id": validation_id,
            "validation_status": "FAIL",
            "validation_timestamp": at(day),
        }

    source = tmp_path / "source"
    for record in (
        make_failure_record("a", "2025-01-01"),
        make_failure_record("b", "2025-09-01"),
        make_failure_record("a", "2025-01-01"),
    ):
        append_rows(source, "validation_log", [record])
    warehouse_dir = lasting(source)
    log = Warehouse.open(spark, warehouse_dir).table("validation_log")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(log, "_publish", lambda entry: None)
        log.append(log.read().replace("b", "unpublished"))
    alerts_df = stream_failure_alerts(spark, warehouse_dir, files_per_batch=1)
    assert sorted(alert.validation_id for alert in alerts_df.collect()) == ["a", "b"]


def test_latency_stream(rough_ride, awkward):
    latencies_df, _ = rough_ride(
        stream_delta_latency,
        ["validation_log", "ingestion_log"],
        fail_before="delta_latency",
    )
    assert_rows_equal(latencies_df, run_sql_definition("stream_delta_latency", awkward))
