"""Tests that optimizations for large or skewed data take effect without changing results."""

import re
from datetime import date

import pytest
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tests.support.by_hand import expected_pending_rows
from tests.support.tables import (
    assert_rows_equal,
    run_sql_definition,
    collect_rows,
    settings,
)
from tillhouse import session
from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.plans.curated.loading import curate_orders, curated_delta_load
from tillhouse.plans.curated.text_tables import external_table_scan
from tillhouse.plans.intake.audit import (
    validate_and_log,
    read_own_validation_records,
    since_first_arrival,
)
from tillhouse.plans.intake.drift import format_drift_checks, row_format_errors
from tillhouse.plans.intake.gate import validate_files, filename_metadata
from tillhouse.plans.marts.revenue import mart_revenue
from tillhouse.plans.marts.revenue_reports import region_weekly_change, revenue_trend
from tillhouse.plans.quality.audits import orphan_references
from tillhouse.plans.star.dimensions import VERSIONED_DIMENSIONS
from tillhouse.plans.star.fact import build_fact, fact_orders
from tillhouse.sources import file_set
from tillhouse.sources.source_folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse


@pytest.fixture
def plan_of(spark, capsys):
    def explain(df: DataFrame) -> str:
        with settings(spark, {"spark.sql.maxMetadataStringLength": "9999"}):
            df.explain()
        return capsys.readouterr().out.partition("== Initial Plan ==")[0]

    return explain


@pytest.fixture
def nothing_is_small(many_partitions, monkeypatch):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", -1)


def test_all_three_fact_joins_split_skewed_partitions(
    spark, awkward, nothing_is_small, plan_of
):
    def make_history(entity, row_count: int, **column_exprs: str) -> DataFrame:
        df = spark.range(row_count, numPartitions=8).withColumns(
            {name: F.expr(sql) for name, sql in column_exprs.items()}
        )
        df = df.withColumns(
            {
                entity.id_column: F.expr("md5(string(id))"),
                "_loaded_at": F.expr("timestamp(0)"),
            }
        )
        return (
            SourceFolder(spark, awkward)
            .read(entity.history_source)
            .limit(0)
            .unionByName(df, True)
        )

    def skewed_key_expr(key_count: int) -> str:
        return f"md5(string(if(id % 3 = 0, 1, id % {key_count})))"

    histories = {
        CUSTOMERS: make_history(CUSTOMERS, 2_000),
        PRODUCTS: make_history(PRODUCTS, 2_000),
        ORDERS: make_history(
            ORDERS,
            20_000,
            customer_id=skewed_key_expr(2_000),
            order_date="timestamp(id)",
        ),
        ORDER_ITEMS: make_history(
            ORDER_ITEMS,
            60_000,
            order_id=skewed_key_expr(20_000),
            product_id=skewed_key_expr(2_000),
        ),
    }
    scaled_aqe_conf = {
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "64k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "64k",
    }
    with settings(spark, scaled_aqe_conf):
        fact_df = build_fact(
            histories,
            {dim: dim.build(histories[dim.entity]) for dim in VERSIONED_DIMENSIONS},
        )
        counts_df = fact_df.selectExpr(
            "count(order_item_id)", "count(customer_key)", "count(product_key)"
        )
        assert tuple(counts_df.collect()[0]) == (60_000,) * 3
    plan = plan_of(counts_df)
    assert plan.count("skew=true") == 3
    assert len(re.findall(r"WindowGroupLimit.*Partial", plan)) == 2


@pytest.mark.parametrize("job", [mart_revenue, orphan_references])
def test_results_do_not_depend_on_broadcasting(spark, awkward, nothing_is_small, job):
    assert_rows_equal(job(spark, awkward), run_sql_definition(job.__name__, awkward))


def test_chunking_large_files_does_not_change_results(spark, awkward, monkeypatch):
    unchunked_results = {
        job: collect_rows(job(spark, awkward))
        for job in (row_format_errors, format_drift_checks, curated_delta_load)
    }
    monkeypatch.setattr(file_set, "LARGE_FILE_BYTES", 300)
    monkeypatch.setattr(file_set, "LINES_PER_PIECE", 2)
    for job, rows in unchunked_results.items():
        assert_rows_equal(job(spark, awkward), rows)
    assert_rows_equal(
        curate_orders(spark, awkward), expected_pending_rows(awkward, ORDERS)
    )
    assert (
        SourceFolder(spark, awkward)
        .inbox()
        .split()
        .agg(F.max("lines_before"))
        .first()[0]
        >= 12
    )


def test_validation_reads_and_splits_each_file_once_without_shuffle(
    spark, awkward, plan_of
):
    source = SourceFolder(spark, awkward)
    plan = plan_of(validate_files(source.read("inbox_files"), source.contract(1)))
    assert "Exchange" not in plan and "Python" not in plan
    assert plan.count("FileScan") == plan.count("makeValid") == 1


def test_scans_prune_unused_columns(spark, awkward, plan_of):
    assert "content" not in plan_of(filename_metadata(spark, awkward))
    assert not re.search(
        "shipping_cost|return_reason", plan_of(revenue_trend(spark, awkward))
    )


def test_partition_and_time_filters_are_pushed_down(spark, awkward, plan_of):
    plan = plan_of(external_table_scan(spark, awkward, "delta", date(2026, 4, 2)))
    assert (
        plan.count("FileScan")
        == plan.count("StringContains(source_file,/date=2026-04-02/)")
        > 0
    )

    warehouse = Warehouse.open(spark, awkward)
    inbox = warehouse.source.inbox()
    validate_and_log(warehouse, inbox, warehouse.source.contract(1), "manual")
    assert "GreaterThanOrEqual(arrived_at" in plan_of(
        read_own_validation_records(warehouse).where(since_first_arrival(inbox))
    )


def test_reports_read_stored_tables_and_fact_partitions_are_pruned_by_month(
    spark, awkward, lasting, plan_of
):
    warehouse_dir = lasting(awkward)
    fact_orders(spark, warehouse_dir)
    mart_revenue(spark, warehouse_dir)
    report_df = region_weekly_change(spark, warehouse_dir)
    assert all("/mart_revenue/" in path for path in report_df.inputFiles())
    assert_rows_equal(report_df, run_sql_definition("region_weekly_change", awkward))

    march_df = (
        Warehouse.open(spark, warehouse_dir)
        .table("fact_orders")
        .read("order_month = DATE '2026-03-01'")
    )
    assert re.search(r"PartitionFilters: \[[^\]]*order_month", plan_of(march_df))
