"""Check that sketch-based reports match the exact results within their stated error bounds."""

import math
import random
from bisect import bisect_left
from datetime import timedelta

import pytest

from tests.support.tables import (
    assert_rows_equal,
    at,
    run_sql_definition,
    only,
    collect_rows,
    write_source,
)
from tillhouse.plans.marts.retention import approx_active_customers
from tillhouse.plans.marts.segments import RFM_SCORES, approx_rfm_scores
from tillhouse.plans.operations.run_reports import approx_latency_percentiles
from tillhouse.plans.quality.scans import approx_key_profile


@pytest.fixture(scope="module")
def crowded(tmp_path_factory) -> str:
    """Write a source with high enough ID cardinality that the sketches no longer count exactly."""
    randrange = random.Random(7).randrange
    orders = [
        dict(
            order_id=f"o{n}",
            customer_id=f"c{randrange(40_000)}",
            total_amount=randrange(9_000) / 100,
        )
        | dict.fromkeys(
            ["order_date", "_loaded_at"],
            at("2026-01-01") + timedelta(minutes=randrange(120_000)),
        )
        for n in range(80_000)
    ]
    empty_tables = dict.fromkeys(
        ["customer_history", "product_history", "order_item_history"], []
    )
    return write_source(
        tmp_path_factory.mktemp("crowded"), {"order_history": orders, **empty_tables}
    )


@pytest.fixture(params=["awkward", "crowded"])
def orders_source(request) -> str:
    return request.getfixturevalue(request.param)


def is_within_tolerance(estimate: int, exact: int) -> bool:
    return abs(estimate - exact) <= max(0.05 * exact, 2) if exact else estimate == 0


def test_key_profile(spark, orders_source):
    exact = {
        (row["entity_type"], row["load_month"]): row
        for row in run_sql_definition("exact_key_profile", orders_source)
    }
    for row in approx_key_profile(spark, orders_source).collect():
        expected = exact.pop((row.entity_type, row.load_month))
        assert row.row_count == expected["row_count"]
        assert is_within_tolerance(
            row.approx_keys, expected["keys"]
        ) and is_within_tolerance(row.approx_keys_to_date, expected["keys_to_date"])
    assert not exact


def test_active_customers(spark, orders_source):
    exact = {
        row["as_of"]: row
        for row in run_sql_definition("exact_active_customers", orders_source)
    }
    for row in approx_active_customers(spark, orders_source).collect():
        expected = exact.pop(row.as_of)
        assert row.orders_30d == expected["orders_30d"]
        assert is_within_tolerance(
            row.active_30d, expected["active_30d"]
        ) and is_within_tolerance(row.active_90d, expected["active_90d"])
    assert not exact


def test_rfm_scores(spark, orders_source):
    customers = collect_rows(approx_rfm_scores(spark, orders_source))
    exact_columns = ("customer_id", *RFM_SCORES.values())
    assert_rows_equal(
        only(customers, *exact_columns),
        only(
            run_sql_definition("mart_customer_segments", orders_source), *exact_columns
        ),
    )
    tolerance = 0.01 + 1 / len(customers)
    for score_column, measure_column in RFM_SCORES.items():
        values = sorted(customer[measure_column] for customer in customers)
        scored_values = sorted(
            {
                (customer[measure_column], customer[score_column])
                for customer in customers
            }
        )
        assert len(scored_values) == len(set(values))
        assert [score for _, score in scored_values] == sorted(
            score for _, score in scored_values
        )
        for value, score in scored_values:
            quantile = bisect_left(values, value) / len(values)
            assert (
                1 + int(5 * max(quantile - tolerance, 0))
                <= score
                <= min(1 + int(5 * (quantile + tolerance)), 5)
            )


def test_latency_percentiles(spark, source):
    exact = {
        (row["month"], row["entity_type"]): row["latencies"]
        for row in run_sql_definition("sorted_latencies", source)
    }
    for row in approx_latency_percentiles(spark, source).collect():
        latencies = exact.pop((row.month, row.entity_type))
        count = len(latencies)
        assert (row.run_count, row.runs_over_target) == (
            count,
            sum(latency >= 300 for latency in latencies),
        )
        for quantile, estimate in (
            (0.5, row.p50_seconds),
            (0.95, row.p95_seconds),
            (0.99, row.p99_seconds),
        ):
            min_rank = max(math.floor((quantile - 0.01) * count), 1)
            max_rank = min(math.ceil((quantile + 0.01) * count), count)
            assert latencies[min_rank - 1] <= estimate <= latencies[max_rank - 1]
    assert not exact
