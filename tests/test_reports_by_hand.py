"""Compare reports with hand-computed results to catch mistakes shared by a job and its SQL definition.

The synthetic data covers ties, null grouping keys, duplicates, deletes, a returned item, and window boundaries.
"""

from concurrent.futures import ThreadPoolExecutor
from datetime import date

import pytest

from tests.support.shop import make_order_item, loaded
from tests.support.tables import Rows, assert_rows_equal, at, collect_rows, write_source
from tillhouse.cli import discover_jobs

day = date.fromisoformat
MIB = 2**20


def make_history_rows(loaded_at: str, source_file: str, *records: dict) -> Rows:
    return [
        loaded(loaded_at, source_file, row_number, **record)
        for row_number, record in enumerate(records, 1)
    ]


def table(columns: str, *rows: tuple, **constant_columns) -> Rows:
    return [
        dict(zip(columns.split(), row, strict=True)) | constant_columns for row in rows
    ]


def make_source_tables() -> dict[str, Rows]:
    a, b, c, d, null_id_customer, updated_a = table(
        "customer_id country customer_tier referral_source_id",
        ("a", "North", "silver", None),
        ("b", "North", "gold", "a"),
        ("c", None, None, "c"),
        ("d", "North", None, None),
        (None, "North", None, None),
        ("a", "South", "gold", None),
    )
    delete_marker = {"_delta_type": "DELETE", "_batch_date": at("2026-01-31")}
    second_batch = make_history_rows(
        "2026-02-01", "second", updated_a, b | delete_marker, d | delete_marker
    )
    orders = table(
        "order_id customer_id order_date total_amount",
        ("o1", "a", at("2026-01-05"), 10.0),
        ("o2", "a", at("2026-03-02"), 20.0),
        ("o3", "b", at("2026-01-01"), 30.0),
        ("o4", "c", at("2025-12-31 23:59:59"), None),
        ("o5", None, at("2026-03-01 23:59:59"), 5.0),
        ("o6", "a", at("2026-04-01"), 99.0),
        ("o7", "b", at("2026-02-10"), 70.0),
    )
    items = [
        make_order_item("i1", "o1", 10.0),
        make_order_item("i2", "o2", 10.0, 2),
        make_order_item("i2", "o2", 10.0, 2),
        make_order_item("i3", "o3", 10.0, 3),
        make_order_item("i4", "o4", 1.0, None) | {"product_id": "p9"},
        make_order_item("i5", "o5", 5.0),
        make_order_item("i7", "o7", 70.0),
    ]
    validations = table(
        "validation_id task_id entity_type validation_status failed_check validation_timestamp file_size_bytes"
        " processing_time_ms",
        ("v1", "t1", "orders", "PASS", None, at("2026-03-25"), MIB, 500),
        ("v2", "t1", "orders", "PASS", None, at("2026-03-25 00:00:01"), MIB, 0),
        (
            "v3",
            "t1",
            "orders",
            "PASS",
            None,
            at("2026-03-25 00:00:01.5"),
            3 * MIB,
            None,
        ),
        (
            "v4",
            "t0",
            "orders",
            "FAIL",
            "column_count",
            at("2026-03-01 23:59:59"),
            None,
            1000,
        ),
        ("v5", "t0", None, "FAIL", None, at("2026-03-02"), 10, None),
        bucket_name="shop",
        load_type="delta",
    )
    routing_attempts = table(
        "validation_id routed_at routing_type success duration_ms destination_path",
        ("v1", at("2026-03-26"), "passed", True, 30, "there"),
        ("v1", at("2026-03-25"), "error", False, 0, None),
        ("v2", at("2026-03-25"), "passed", False, 60, "elsewhere"),
        task_id="t1",
    )
    runs = table(
        "run_id validation_id status source_file rows_processed bytes_processed started_at completed_at",
        (
            2,
            "v1",
            "SUCCESS",
            "orders",
            8,
            2**39,
            at("2026-03-25 00:02"),
            at("2026-03-25 00:05"),
        ),
        (1, "v1", "FAILED", "orders", 0, 2**40, at("2026-03-25 00:01"), None),
        (3, "v2", "PARTIAL", "items", 9, 0, at("2026-03-31"), at("2026-03-31")),
        entity_type="orders",
        load_type="delta",
    )
    return {
        "customer_history": [
            *make_history_rows("2026-01-01", "first", a, b, c, d, null_id_customer),
            *second_batch,
            second_batch[0],
            *make_history_rows(
                "2026-03-01", "late", b | {"_batch_date": at("2026-01-15")}
            ),
        ],
        "product_history": make_history_rows(
            "2026-01-01",
            "products",
            *table("product_id tags", ("p1", " Red|red||wood"), ("p2", "wood")),
        ),
        "order_history": make_history_rows(
            "2026-03-31", "orders", *orders, orders[-1] | {"_delta_type": "DELETE"}
        ),
        "order_item_history": [
            *make_history_rows("2026-03-31", "items", *items),
            *make_history_rows(
                "2026-03-31 12:00", "returns", items[0] | {"is_returned": True}
            ),
        ],
        "validation_log": [*validations, validations[0]],
        "routing_log": [*routing_attempts, routing_attempts[0]],
        "ingestion_log": [*runs, runs[0]],
        "quality_failures": table(
            "assertion_id assertion_name failed_row_count",
            (1, "assert_no_null_order_ids", 101),
            (2, "assert_referential_integrity_orders", 100),
            run_id=3,
            execution_time=at("2026-03-31"),
        ),
    }


DECEMBER = day("2025-12-01")
JANUARY = day("2026-01-01")
MARCH = day("2026-03-01")
EXPECTED_RESULTS = {
    "current_customers": table(
        "customer_id country versions_seen",
        ("a", "South", 2),
        ("b", "North", 3),
        ("c", None, 1),
    ),
    "stale_overwrite_audit": table(
        "record_id winner_file newest_file undoes_delete", ("b", "late", "second", True)
    ),
    "loyalty_tier_migration": table(
        "month from_tier to_tier moves", (day("2026-02-01"), "silver", "gold", 1)
    ),
    "referral_chains": table(
        "customer_id status root_customer_id depth network_size",
        ("a", "rooted", "a", 0, 2),
        ("b", "rooted", "a", 1, 2),
        ("c", "loop", None, None, None),
    ),
    "order_sequence_numbers": table(
        "order_id sequence_id customer_order_no",
        ("o4", 1, 1),
        ("o3", 2, 1),
        ("o1", 3, 1),
        ("o5", 4, None),
        ("o2", 5, 2),
        ("o6", 6, 3),
    ),
    "mart_customer_retention": table(
        "customer_id cohort_month months_since_first_order is_active_30d is_active_90d lifetime_value",
        ("a", JANUARY, 3, True, True, 30.0),
        ("b", JANUARY, 3, False, True, 30.0),
        ("c", DECEMBER, 4, False, False, 0.0),
    ),
    "mart_customer_segments": table(
        "customer_id rfm_recency_score rfm_frequency_score rfm_monetary_score rfm_segment",
        ("a", 3, 3, 2, "promising"),
        ("b", 2, 1, 3, "dormant"),
        ("c", 1, 2, 1, "dormant"),
    ),
    "cohort_retention_heatmap": table(
        "cohort_month month_offset retention_percent",
        (DECEMBER, 0, 100.0),
        (DECEMBER, 1, 0.0),
        (DECEMBER, 2, 0.0),
        (DECEMBER, 3, 0.0),
        (JANUARY, 0, 100.0),
        (JANUARY, 1, 0.0),
        (JANUARY, 2, 50.0),
    ),
    "revenue_by_region": table(
        "region total_revenue order_count customer_count revenue_rank",
        ("North", 40.0, 2, 2, 1),
        ("South", 20.0, 1, 1, 2),
        (None, 5.0, 2, 1, 3),
    ),
    "revenue_by_tier_at_order": table(
        "tier_at_order tier_now total_revenue",
        ("silver", "gold", 10.0),
        ("gold", "gold", 50.0),
        (None, None, 5.0),
    ),
    "revenue_trend": table(
        "grain period_start total_revenue order_count",
        ("month", DECEMBER, 0.0, 1),
        ("month", JANUARY, 40.0, 2),
        ("month", MARCH, 25.0, 2),
        ("week", day("2025-12-29"), 30.0, 2),
        ("week", day("2026-01-05"), 10.0, 1),
        ("week", day("2026-02-23"), 5.0, 1),
        ("week", day("2026-03-02"), 20.0, 1),
        ("day", day("2025-12-31"), 0.0, 1),
        ("day", JANUARY, 30.0, 1),
        ("day", day("2026-01-05"), 10.0, 1),
        ("day", MARCH, 5.0, 1),
        ("day", day("2026-03-02"), 20.0, 1),
    ),
    "region_weekly_change": table(
        "week_start region revenue_change change_rank",
        (day("2025-12-29"), "North", 30.0, 1),
        (day("2025-12-29"), None, 0.0, 2),
        (day("2026-01-05"), "North", -20.0, 1),
        (day("2026-01-05"), None, 0.0, 2),
        (day("2026-01-12"), "North", -10.0, 1),
        (day("2026-02-23"), None, 5.0, 1),
        (day("2026-03-02"), "South", 20.0, 1),
        (day("2026-03-02"), None, -5.0, 2),
        (day("2026-03-09"), "South", -20.0, 1),
    ),
    "product_tag_revenue": table(
        "tag product_count line_count units revenue",
        ("red", 1, 4, 7, 65.0),
        ("wood", 2, 4, 7, 65.0),
    ),
    "duplicate_order_items": table(
        "order_item_id load_count cause",
        ("i1", 2, "new_version"),
        ("i2", 1, "duplicate_in_load"),
    ),
    "orphan_references": table(
        "relation parent_id orphan_rows",
        ("orders_to_customers", None, 1),
        ("items_to_products", "p9", 1),
    ),
    "load_reconciliation": table(
        "source_file rows_found status",
        ("orders", 8, "balanced"),
        ("items", 7, "shortfall"),
        ("first", 5, "not_logged"),
        ("second", 4, "not_logged"),
        ("late", 1, "not_logged"),
        ("products", 2, "not_logged"),
        ("returns", 1, "not_logged"),
    ),
    "star_quality_scan": table(
        "check_name total_rows failed_rows",
        ("item_has_order", 6, 1),
        ("order_has_items", 6, 1),
        ("fact_has_date", 5, 0),
        ("fact_has_customer", 5, 1),
        ("fact_has_product", 5, 1),
        ("fact_has_revenue", 5, 1),
    ),
    "assertion_failure_response": table(
        "assertion_id action", (1, "quarantine_and_escalate"), (2, "retry")
    ),
    "batch_trend_30d": table(
        "processing_date avg_throughput avg_success_rate total_files_processed",
        (day("2026-03-02"), 1.0, 0.0, 2),
        (day("2026-03-25"), 1.5, 100.0, 3),
    ),
    "routing_summary": table(
        "total_files successful_routes passed_files error_files avg_duration_ms unrouted_files",
        (3, 1, 1, 1, 30.0, 1),
    ),
    "file_throughput": table(
        "validation_id throughput_mb_per_second destination_path",
        ("v1", 2.0, "there"),
        ("v2", 0.0, None),
        ("v3", None, None),
        ("v4", None, None),
        ("v5", None, None),
    ),
    "governance_entity_counts": table(
        "entity_type pass_count fail_count top_failed_check",
        ("orders", 3, 1, "column_count"),
        (None, 0, 1, None),
    ),
    "validation_success_rate_7d": table(
        "entity_type total_validations success_rate_percent", ("orders", 3, 100.0)
    ),
    "large_delta_warning": table("validation_id size_ratio", ("v3", 3.0)),
    "governance_audit_trail": table(
        "validation_id run_count outcome",
        ("v1", 2, "trusted"),
        ("v2", 1, "quality_failed"),
        ("v3", 0, "not_loaded"),
        ("v4", 0, "rejected"),
        ("v5", 0, "rejected"),
    ),
    "recent_failures": table(
        "source position check_name",
        ("validation", 1, None),
        ("validation", 2, "column_count"),
        ("assertion", 1, "assert_no_null_order_ids"),
        ("assertion", 2, "assert_referential_integrity_orders"),
    ),
    "coordinator_run_plan": table(
        "entity_type pending_files failed_runs scope", ("orders", 1, 0, "delta")
    ),
    "data_freshness": table("latest_status hours_stale", ("PARTIAL", 7 * 24 - 5 / 60)),
    "run_history_by_day": table(
        "run_date total_runs rows_processed_7d",
        (day("2026-03-25"), 2, 8),
        (day("2026-03-31"), 1, 17),
    ),
    "mart_system_adoption": table(
        "run_id assertion_failures failed_rows", (1, 0, 0), (2, 0, 0), (3, 2, 201)
    ),
    "mart_run_performance": table(
        "run_id cumulative_cost_usd delta_latency_seconds within_target",
        (1, 5.0, None, None),
        (2, 7.5, 300.0, False),
        (3, 7.5, 6 * 86_400 - 1.0, False),
    ),
}


@pytest.fixture(scope="module")
def reports(spark, tmp_path_factory):
    """Run all reports in a thread pool, since a single small job leaves most cores idle."""
    source = write_source(tmp_path_factory.mktemp("by_hand"), make_source_tables())
    jobs = discover_jobs()

    def run_report(name: str) -> Rows:
        return collect_rows(
            jobs[name](spark, source).select(*EXPECTED_RESULTS[name][0])
        )

    with ThreadPoolExecutor(4) as pool:
        yield {name: pool.submit(run_report, name) for name in EXPECTED_RESULTS}
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", EXPECTED_RESULTS)
def test_report_matches_expected_results(reports, name):
    assert_rows_equal(reports[name].result(), EXPECTED_RESULTS[name])
