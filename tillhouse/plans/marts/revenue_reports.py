"""Reports for the revenue dashboard.

Reports that need no product attributes pre-aggregate line items by order. This reduces the input to
downstream joins and replaces a distinct order count with a row count.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDER_ITEMS, ORDERS, PRODUCTS
from tillhouse.functions.measures import money_subtotal, money_sum, percent
from tillhouse.functions.text import parse_tags
from tillhouse.functions.times import start_of_month, start_of_week
from tillhouse.operators.history import get_current_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.versions import VersionIndex
from tillhouse.plans.marts.revenue import get_current_daily_totals
from tillhouse.plans.star.dimensions import CUSTOMER_DIMENSION, get_up_to_date_dimension
from tillhouse.plans.star.fact import get_current_items, current_orders
from tillhouse.plans.star.holds import Histories, get_released_history
from tillhouse.sources.warehouse import Warehouse


def compute_order_revenue(history: Histories) -> DataFrame:
    """Compute ``revenue`` per current order, excluding orders with no date or no line items."""
    items = get_current_items(history[ORDER_ITEMS])
    orders = current_orders(history[ORDERS]).where("order_date IS NOT NULL")
    order_totals = items.groupBy("order_id").agg(
        money_subtotal("line_revenue").alias("revenue")
    )
    return orders.join(order_totals, "order_id").select(
        "customer_id", "order_date", "revenue"
    )


def _order_measures() -> list[Column]:
    return [
        money_sum("revenue").alias("total_revenue"),
        F.expr("count(*) AS order_count"),
        F.expr("count(DISTINCT customer_id) AS customer_count"),
    ]


def aggregate_revenue_by_period(orders: DataFrame) -> DataFrame:
    """Aggregate :func:`compute_order_revenue` output by day, with weekly and monthly rollups of the daily totals."""
    daily_totals = orders.groupBy(F.to_date("order_date").alias("day")).agg(
        money_subtotal("revenue").alias("revenue"), F.expr("count(*) AS orders")
    )
    return (
        daily_totals.withColumns(
            {"week": start_of_week("day"), "month": start_of_month("day")}
        )
        .unpivot(
            ["revenue", "orders"], ["day", "week", "month"], "grain", "period_start"
        )
        .groupBy("grain", "period_start")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum("orders").alias("order_count"),
        )
        .selectExpr("*", "total_revenue / order_count AS avg_order_value")
    )


def compute_region_shares(orders: DataFrame, customers: VersionIndex) -> DataFrame:
    """Aggregate :func:`compute_order_revenue` output by region at order time, with revenue share and rank."""
    region_totals = (
        customers.join_as_of(orders, "order_date")
        .groupBy("region")
        .agg(*_order_measures())
    )
    # Unpartitioned windows are safe here because there is only one row per region.
    return region_totals.withColumn(
        "overall", money_sum("total_revenue", over="OVER ()")
    ).select(
        *region_totals.columns,
        percent("total_revenue", "overall").alias("revenue_share_percent"),
        F.expr("rank() OVER (ORDER BY total_revenue DESC) AS revenue_rank"),
    )


def compare_revenue_by_tier(orders: DataFrame, customers: VersionIndex) -> DataFrame:
    """Aggregate :func:`compute_order_revenue` output by the customer's tier at order time and current tier."""
    customer_totals = (
        customers.join_as_of(orders, "order_date")
        .groupBy("customer_id", F.col("customer_tier").alias("tier_at_order"))
        .agg(money_subtotal("revenue").alias("revenue"), F.expr("count(*) AS orders"))
    )
    current_tiers = customers.versions.where("valid_to IS NULL").selectExpr(
        "customer_id", "customer_tier AS tier_now"
    )
    return (
        customer_totals.join(current_tiers, "customer_id", "left")
        .groupBy("tier_at_order", "tier_now")
        .agg(
            money_sum("revenue").alias("total_revenue"),
            F.sum("orders").alias("order_count"),
            F.count("customer_id").alias("customer_count"),
        )
    )


def compute_weekly_region_changes(mart: DataFrame) -> DataFrame:
    """Compute week-over-week revenue change by region. A week without sales appears only if the prior week had some."""
    weekly_totals = mart.groupBy(
        start_of_week("order_date").alias("week"), "region"
    ).agg(money_sum("total_revenue").alias("total"))
    stack_expr = "stack(2, week, total, 0D, week + 7, 0D, total) AS (week_start, revenue, prior_revenue)"
    return (
        weekly_totals.selectExpr("region", stack_expr)
        .groupBy("week_start", "region")
        .agg(
            F.sum("revenue").alias("revenue"),
            F.sum("prior_revenue").alias("prior_revenue"),
        )
        .withColumn("revenue_change", F.expr("round(revenue - prior_revenue, 2)"))
        .withColumn("change_pct", percent("revenue_change", "prior_revenue"))
        .selectExpr(
            "*",
            "row_number() OVER (PARTITION BY week_start ORDER BY abs(revenue_change) DESC, region NULLS LAST)"
            " AS change_rank",
        )
    )


def aggregate_sales_by_tag(history: Histories) -> DataFrame:
    """Aggregate products, line items, units and revenue by tag. Pre-aggregate by product to limit explode fan-out."""
    orders = current_orders(history[ORDERS]).select("order_id")
    product_sales = (
        lookup_join(
            get_current_items(history[ORDER_ITEMS]), orders, ["order_id"], "left_semi"
        )
        .groupBy("product_id")
        .agg(
            F.expr("count(*) AS lines"),
            F.sum("quantity").alias("units"),
            money_subtotal("line_revenue").alias("revenue"),
        )
    )
    return (
        get_current_rows(history[PRODUCTS], "product_id")
        .join(product_sales, "product_id", "left")
        .select(
            F.explode(parse_tags(F.col("tags"))).alias("tag"),
            "lines",
            "units",
            "revenue",
        )
        .groupBy("tag")
        .agg(
            F.expr("count(*) AS product_count"),
            F.expr("ifnull(sum(lines), 0) AS line_count"),
            F.expr("ifnull(sum(units), 0) AS units"),
            money_sum("revenue").alias("revenue"),
        )
    )


def _load_orders_and_customers(warehouse: Warehouse) -> tuple[DataFrame, VersionIndex]:
    customers = CUSTOMER_DIMENSION.index(
        get_up_to_date_dimension(warehouse, CUSTOMER_DIMENSION)
    )
    return compute_order_revenue(get_released_history(warehouse)), customers


def revenue_trend(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue, order count and average order value by day, week and month."""
    return aggregate_revenue_by_period(
        compute_order_revenue(get_released_history(Warehouse.open(spark, folder)))
    )


def revenue_by_region(spark: SparkSession, folder: str) -> DataFrame:
    """Return total revenue by the customer's region at order time."""
    return compute_region_shares(
        *_load_orders_and_customers(Warehouse.open(spark, folder))
    )


def revenue_by_tier_at_order(spark: SparkSession, folder: str) -> DataFrame:
    """Return revenue by the customer's loyalty tier at order time and current tier."""
    return compare_revenue_by_tier(
        *_load_orders_and_customers(Warehouse.open(spark, folder))
    )


def region_weekly_change(spark: SparkSession, folder: str) -> DataFrame:
    """Rank regions within each week by absolute week-over-week revenue change."""
    return compute_weekly_region_changes(
        get_current_daily_totals(Warehouse.open(spark, folder))
    )


def product_tag_revenue(spark: SparkSession, folder: str) -> DataFrame:
    """Return product count, units and revenue for each product tag."""
    return aggregate_sales_by_tag(get_released_history(Warehouse.open(spark, folder)))
