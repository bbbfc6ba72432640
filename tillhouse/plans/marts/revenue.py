"""The revenue mart: revenue and orders by day, region and product category."""

from datetime import date, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum, percent
from tillhouse.operators.joins import diff_snapshots
from tillhouse.plans.star.fact import get_current_fact, is_fact_current, refresh_star
from tillhouse.session import create_literal_df
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.table import Watermarks, Table
from tillhouse.sources.warehouse import Warehouse

MART_KEY = ("order_date", "region", "product_category")
MART_SCHEMA = """
    order_date date, region string, product_category string, total_revenue double, order_count bigint,
    avg_order_value double, revenue_wow_pct double
"""


def aggregate_daily_totals(fact: DataFrame) -> DataFrame:
    """Aggregate revenue and order count by ``MART_KEY``. Null regions and categories form their own groups."""
    return (
        fact.where("order_date IS NOT NULL")
        .groupBy(
            F.to_date("order_date").alias("order_date"), "region", "product_category"
        )
        .agg(
            money_sum("line_revenue").alias("total_revenue"),
            F.count_distinct("order_id").alias("order_count"),
        )
    )


def with_trends(totals: DataFrame) -> DataFrame:
    """Add average order value and week-over-week revenue change, measured against exactly seven days earlier."""
    prior_week_revenue = F.expr(
        "max(total_revenue) OVER (PARTITION BY region, product_category"
        " ORDER BY unix_date(order_date) RANGE BETWEEN 7 PRECEDING AND 7 PRECEDING)"
    )
    return totals.withColumn("prior", prior_week_revenue).select(
        *MART_KEY,
        "total_revenue",
        "order_count",
        F.expr("total_revenue / order_count AS avg_order_value"),
        percent("total_revenue - prior", "prior").alias("revenue_wow_pct"),
    )


def build_revenue_mart(fact: DataFrame) -> DataFrame:
    return with_trends(aggregate_daily_totals(fact))


def merge_revenue_mart(
    mart: Table,
    fact: Table,
    fact_changes: DataFrame,
    watermarks: Watermarks | None = None,
) -> None:
    """Incrementally update the mart, recomputing totals only for the old and new dates of changed fact rows.

    The dates are collected to the driver for partition pruning; the result has at most one row per calendar day.
    """

    def broadcast_dates(dates: set[date]) -> DataFrame:
        return F.broadcast(
            create_literal_df(mart.spark, [(day,) for day in dates], "order_date date")
        )

    old_and_new_dates = fact_changes.selectExpr(
        "explode(array(date(order_date), date(previous.order_date))) AS day"
    )
    changed_dates = {row.day for row in old_and_new_dates.dropna().distinct().collect()}
    changed_dates_df = broadcast_dates(changed_dates)
    lines = fact.read(
        F.col("order_month").isin(sorted({day.replace(day=1) for day in changed_dates}))
    )
    lines = lines.withColumn("order_date", F.to_date("order_date")).join(
        changed_dates_df, "order_date", "left_semi"
    )
    recomputed = aggregate_daily_totals(lines)
    totals = (
        mart.read()
        .join(changed_dates_df, "order_date", "left_anti")
        .select(recomputed.columns)
        .union(recomputed)
    )

    week = timedelta(days=7)
    merge_scope = broadcast_dates(
        changed_dates | {day + week for day in changed_dates if day <= date.max - week}
    )
    mart.merge(
        with_trends(totals).join(merge_scope, "order_date", "left_semi"),
        merge_scope,
        watermarks,
    )


def refresh_revenue_mart(warehouse: Warehouse) -> DataFrame:
    """Refresh the revenue mart from the stored fact table and return it."""
    mart = warehouse.table("mart_revenue")
    fact = warehouse.table("fact_orders")
    backlog = Backlog(mart, [fact])
    if backlog.needs_rebuild:
        mart.overwrite(build_revenue_mart(fact.read()), backlog.marks)
    elif (changes := backlog.changes(fact)) is not None:
        merge_revenue_mart(mart, fact, changes, backlog.marks)
    return mart.read()


def read_revenue_mart(warehouse: Warehouse) -> DataFrame:
    """Read the stored mart, or an empty DataFrame if never built (e.g. an entity is blocked from its first load)."""
    mart = warehouse.table("mart_revenue")
    return (
        mart.read()
        if mart.exists
        else create_literal_df(warehouse.spark, [], MART_SCHEMA)
    )


def diff_revenue_marts(before: DataFrame, after: DataFrame) -> DataFrame:
    """Compare two mart snapshots on revenue and order count, returning old and new values for rows that differ."""
    diff_columns = [*MART_KEY, "total_revenue", "order_count"]
    return diff_snapshots(
        before.select(diff_columns), after.select(diff_columns), MART_KEY
    ).selectExpr(
        *MART_KEY,
        "CASE change WHEN 'insert' THEN 'added' WHEN 'delete' THEN 'removed' ELSE 'changed' END AS change",
        "previous.total_revenue AS old_revenue",
        "if(change = 'delete', NULL, total_revenue) AS new_revenue",
        "previous.order_count AS old_order_count",
        "if(change = 'delete', NULL, order_count) AS new_order_count",
    )


def get_current_daily_totals(warehouse: Warehouse) -> DataFrame:
    """Return the stored mart if it is up to date; otherwise recompute the daily totals."""
    mart = warehouse.table("mart_revenue")
    if (
        is_fact_current(warehouse)
        and Backlog(mart, [warehouse.table("fact_orders")]).is_clear
    ):
        return mart.read()
    return aggregate_daily_totals(get_current_fact(warehouse))


def mart_revenue(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Build the revenue mart: revenue, orders and week-over-week change by day, region and category.

    If the fact table exists, it is refreshed first. Otherwise the mart is built without materializing it.
    """
    warehouse = Warehouse.open(spark, folder)
    if warehouse.table("fact_orders").exists:
        refresh_star(warehouse, as_of)
        return refresh_revenue_mart(warehouse)
    return (
        warehouse.table("mart_revenue")
        .overwrite(build_revenue_mart(get_current_fact(warehouse)))
        .read()
    )
