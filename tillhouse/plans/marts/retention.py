"""Customer retention: cohorts, activity and lifetime value."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, REPORTING_DATE
from tillhouse.functions.measures import distinct_sketch, money_sum, percent
from tillhouse.functions.times import (
    start_of_day,
    start_of_month,
    calendar_months_between,
)
from tillhouse.operators.history import get_current_rows
from tillhouse.operators.joins import union_all
from tillhouse.plans.star.holds import HistoryBacklog, released_rows
from tillhouse.sources.table import Watermarks, Table
from tillhouse.sources.warehouse import Warehouse

ACTIVITY_START_DATE = date(2025, 1, 1)
RETENTION_COLUMNS = (
    "customer_id",
    "cohort_month",
    "months_since_first_order",
    "last_order_at",
    "is_active_30d",
    "is_active_90d",
    "lifetime_value",
)


def counted_orders(order_history: DataFrame, as_of: date) -> DataFrame:
    """Return current orders of any status that have a customer ID and were placed before ``as_of``."""
    orders = get_current_rows(order_history, "order_id", is_stored=True).select(
        "customer_id", "order_date", "total_amount"
    )
    return orders.where(
        F.col("customer_id").isNotNull() & (F.col("order_date") < start_of_day(as_of))
    )


def aggregate_customer_activity(order_history: DataFrame, as_of: date) -> DataFrame:
    """Compute each customer's first and last order timestamps, order count and lifetime value."""
    return (
        counted_orders(order_history, as_of)
        .groupBy("customer_id")
        .agg(
            F.min("order_date").alias("first_order_at"),
            F.max("order_date").alias("last_order_at"),
            F.expr("count(*) AS order_count"),
            money_sum("total_amount").alias("lifetime_value"),
        )
    )


def build_retention_mart(activity: DataFrame, as_of: date) -> DataFrame:
    """Build the retention mart, including ``order_count`` and ``as_of`` for the downstream segments mart."""

    def is_active(days: int) -> Column:
        return (F.col("last_order_at") >= start_of_day(as_of - timedelta(days))).alias(
            f"is_active_{days}d"
        )

    return activity.select(
        "customer_id",
        start_of_month("first_order_at").alias("cohort_month"),
        calendar_months_between("first_order_at", F.lit(as_of)).alias(
            "months_since_first_order"
        ),
        "last_order_at",
        is_active(30),
        is_active(90),
        "lifetime_value",
        "order_count",
        F.lit(as_of).alias("as_of"),
    )


def overwrite_preserving_columns(
    mart: Table, df: DataFrame, watermarks: Watermarks
) -> None:
    """Overwrite a mart, keeping columns added by a model as nulls until that model repopulates them."""
    mart.overwrite(
        union_all([df, mart.read().limit(0)]) if mart.exists else df, watermarks
    )


def refresh_retention_mart(warehouse: Warehouse, as_of: date | None) -> DataFrame:
    """Return the stored retention mart, rebuilding it first if orders or ``as_of`` have changed."""
    mart = warehouse.table("mart_customer_retention")
    as_of = warehouse.reporting_day(as_of)
    backlog = HistoryBacklog(warehouse, mart, [ORDERS], as_of=as_of.toordinal())
    if not backlog.is_clear:
        activity = aggregate_customer_activity(released_rows(warehouse, ORDERS), as_of)
        overwrite_preserving_columns(
            mart, build_retention_mart(activity, as_of), backlog.marks
        )
    return mart.read()


def build_cohort_matrix(orders: DataFrame, as_of: date) -> DataFrame:
    """Compute the retention rate by cohort and month offset from the output of :func:`counted_orders`."""
    # collect_set is safe here: its size is bounded by the number of months, regardless of order volume.
    customer_months = orders.groupBy("customer_id").agg(
        F.collect_set(start_of_month("order_date")).alias("months")
    )
    cohort_activity = (
        customer_months.selectExpr(
            "array_min(months) AS cohort_month", "explode(months) AS month"
        )
        .groupBy(
            "cohort_month",
            calendar_months_between("cohort_month", "month").alias("month_offset"),
        )
        .count()
        .groupBy("cohort_month")
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(month_offset, count))) AS by_offset"
            )
        )
    )
    offsets = F.sequence(
        F.lit(0), calendar_months_between("cohort_month", F.lit(as_of - timedelta(1)))
    )
    return (
        cohort_activity.withColumn("month_offset", F.explode(offsets))
        .selectExpr(
            "cohort_month",
            "month_offset",
            "by_offset[0] AS cohort_size",
            "ifnull(by_offset[month_offset], 0) AS active_customers",
        )
        .withColumn("retention_percent", percent("active_customers", "cohort_size"))
    )


def estimate_rolling_activity(
    orders: DataFrame, first_day: date, last_day: date
) -> DataFrame:
    """For each day, count orders in the prior 30 days and estimate active customers in the prior 30 and 90 days.

    Orders are pre-aggregated to one HLL sketch per day, so only sketches are replicated across windows.
    Daily sketches are merged into 30-day windows, and three 30-day windows into each 90-day window.
    """
    daily_sketches = (
        orders.where(F.col("order_date") >= start_of_day(first_day - timedelta(90)))
        .groupBy(F.to_date("order_date").alias("day"))
        .agg(
            F.expr("count(*) AS orders"), distinct_sketch("customer_id").alias("sketch")
        )
    )
    last_30_days = (
        daily_sketches.selectExpr(
            "orders", "sketch", "explode(sequence(day + 1, day + 30)) AS until"
        )
        .groupBy("until")
        .agg(F.sum("orders").alias("orders"), F.hll_union_agg("sketch").alias("sketch"))
    )
    rolling_activity = (
        last_30_days.selectExpr(
            "*", "explode(array(until, until + 30, until + 60)) AS as_of"
        )
        .where(F.col("as_of").between(first_day, last_day))
        .groupBy("as_of")
        .agg(
            F.expr("max(if(until = as_of, orders, 0)) AS orders_30d"),
            F.expr(
                "max(if(until = as_of, hll_sketch_estimate(sketch), 0)) AS active_30d"
            ),
            F.expr("hll_sketch_estimate(hll_union_agg(sketch)) AS active_90d"),
        )
    )
    date_spine = orders.sparkSession.range((last_day - first_day).days + 1).select(
        F.date_add(F.lit(first_day), F.col("id").cast("int")).alias("as_of")
    )
    return date_spine.join(rolling_activity, "as_of", "left").fillna(0)


def mart_customer_retention(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the cohort, activity flags and lifetime value of each customer with orders."""
    return refresh_retention_mart(Warehouse.open(spark, folder), as_of).select(
        *RETENTION_COLUMNS
    )


def cohort_retention_heatmap(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Return monthly retention rates, with customers grouped into cohorts by first-order month."""
    history = released_rows(Warehouse.open(spark, folder), ORDERS)
    return build_cohort_matrix(counted_orders(history, as_of), as_of)


def approx_active_customers(
    spark: SparkSession,
    folder: str,
    first_day: date = ACTIVITY_START_DATE,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """For each day, estimate the number of distinct customers who ordered in the prior 30 and 90 days."""
    history = released_rows(Warehouse.open(spark, folder), ORDERS)
    return estimate_rolling_activity(counted_orders(history, as_of), first_day, as_of)
