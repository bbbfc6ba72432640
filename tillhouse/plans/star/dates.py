"""The date spine."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS
from tillhouse.functions.times import date_id
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.warehouse import Warehouse


def build_date_spine(dates: DataFrame) -> DataFrame:
    """Build one row per day from the earliest to the latest ``calendar_date``. Sunday is day 1, and weeks are ISO."""
    date_range = dates.selectExpr(
        "min(calendar_date) AS first", "max(calendar_date) AS last"
    )
    return date_range.selectExpr(
        "explode(sequence(first, last)) AS calendar_date"
    ).select(
        date_id("calendar_date").alias("date_id"),
        "calendar_date",
        F.dayofweek("calendar_date").alias("day_of_week"),
        F.weekofyear("calendar_date").alias("week_number"),
        F.month("calendar_date").alias("month"),
        F.quarter("calendar_date").alias("quarter"),
        F.year("calendar_date").alias("year"),
        F.expr("dayofweek(calendar_date) IN (1, 7) AS is_weekend"),
    )


def select_order_dates(orders: DataFrame) -> DataFrame:
    return orders.selectExpr("date(order_date) AS calendar_date")


def refresh_dates(warehouse: Warehouse) -> DataFrame:
    """Extend the stored date spine to cover all curated order dates, and return it."""
    date_table = warehouse.table("dim_date")
    orders_table = warehouse.table(ORDERS.curated_table)
    backlog = Backlog(date_table, [orders_table])
    if backlog.needs_rebuild:
        date_table.overwrite(
            build_date_spine(select_order_dates(warehouse.history(ORDERS))),
            backlog.marks,
        )
    elif (new_orders := backlog.changes(orders_table)) is not None:
        dates = (
            date_table.read()
            .select("calendar_date")
            .union(select_order_dates(new_orders))
        )
        date_table.overwrite(build_date_spine(dates), backlog.marks)
    return date_table.read()


def dim_date(spark: SparkSession, folder: str) -> DataFrame:
    """Build the date spine that covers all order dates without gaps."""
    return refresh_dates(Warehouse.open(spark, folder))
