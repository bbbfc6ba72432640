import json
from datetime import date

from tests.support.tables import (
    assert_rows_equal,
    at,
    run_sql_definition,
    only,
    collect_rows,
    without,
    write_source,
)
from tillhouse.entities import ENTITIES
from tillhouse.plans.quality.assertions import assertion_suite, stopped_entities
from tillhouse.plans.quality.response import assertion_failure_response
from tillhouse.plans.quality.scans import daily_quality_scan, mart_quality_scan
from tillhouse.sources.warehouse import Warehouse


def test_assertion_suite_counts_samples_and_records_failures(spark, source, lasting):
    warehouse_dir = lasting(source)
    results = collect_rows(assertion_suite(spark, warehouse_dir))
    assert_rows_equal(
        without(results, "sample_failing_values"),
        run_sql_definition("assertion_counts", source),
    )

    violations = run_sql_definition("value_rule_violations", source)
    for result in results:
        sample = json.loads(result["sample_failing_values"])
        assert len(sample) == min(result["failed_row_count"], 10)
        if rule_violations := [
            row
            for row in violations
            if row["assertion_name"] == result["assertion_name"]
        ]:
            locations = only(rule_violations, "_source_file", "_source_row")
            assert all(
                location in locations
                for location in only(sample, "_source_file", "_source_row")
            )

    warehouse = Warehouse.open(spark, warehouse_dir)
    failed_results = [result for result in results if not result["passed"]]
    failures_df = (
        warehouse.table("quality_failures").last_write().where("run_id IS NOT NULL")
    )
    assert_rows_equal(
        failures_df.drop("assertion_id", "execution_time", "run_id"),
        without(failed_results, "passed"),
    )
    assert stopped_entities(warehouse) == [
        e for e in ENTITIES if any(r["entity_type"] == e.name for r in failed_results)
    ]


def test_valid_tables_pass_without_recording_failures(spark, tmp_path, lasting):
    row = dict(
        customer_id="c",
        product_id="p",
        order_id="o",
        order_item_id="i",
        unit_price=0.0,
        quantity=1,
    )
    row |= dict(
        order_status="refunded",
        total_amount=-5.0,
        _loaded_at=at("2026-01-01"),
        _source_file="f",
    )
    warehouse_dir = lasting(
        write_source(
            tmp_path / "source", {entity.history_source: [row] for entity in ENTITIES}
        )
    )
    assert [
        result.passed for result in assertion_suite(spark, warehouse_dir).collect()
    ] == [True] * 10
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert warehouse.read("quality_failures").isEmpty()
    assert stopped_entities(warehouse) == []


def test_escalation_and_quarantine_writes_are_idempotent(spark, awkward, lasting):
    warehouse_dir = lasting(awkward)
    for _ in range(2):
        assertion_failure_response(spark, warehouse_dir, hold=True)
    decisions = run_sql_definition("assertion_failure_response", awkward)
    warehouse = Warehouse.open(spark, warehouse_dir)
    escalations = [decision for decision in decisions if decision["action"] != "retry"]
    assert_rows_equal(
        warehouse.read("escalations").select("assertion_id"),
        only(escalations, "assertion_id"),
    )
    quarantined_files = {
        d["source_file"] for d in decisions if d["action"] == "quarantine_and_escalate"
    } - {None}
    for table in ("files_to_quarantine", "held_files"):
        assert sorted(
            row.source_file for row in warehouse.read(table).collect()
        ) == sorted(quarantined_files)


def test_daily_scans_are_retained_by_scan_date(spark, awkward, lasting):
    warehouse_dir = lasting(awkward)
    scan_dates = [date(2026, 4, 1), date(2026, 4, 2)]
    row_counts = {
        day: daily_quality_scan(spark, warehouse_dir, scan_date=day).count()
        for day in scan_dates
    }
    assert (
        dict(
            Warehouse.open(spark, warehouse_dir)
            .read("column_scans")
            .groupBy("scan_date")
            .count()
            .collect()
        )
        == row_counts
    )


def test_mart_scan_counts_nulls_and_reports_no_duplicate_keys(spark, awkward):
    profile = mart_quality_scan(spark, awkward).collect()
    key_stats = [row for row in profile if row.distinct_keys is not None]
    assert len(key_stats) == 7 and all(
        (row.distinct_keys, row.repeated_key_rows) == (row.row_count, 0)
        for row in key_stats
    )
    mart_rows = run_sql_definition("mart_revenue", awkward)
    null_counts = {
        row.column_name: row.null_count
        for row in profile
        if row.table_name == "mart_revenue"
    }
    assert null_counts == {
        column: sum(row[column] is None for row in mart_rows) for column in mart_rows[0]
    }
