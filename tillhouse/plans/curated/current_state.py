"""The current state of customers and orders, resolved from their history."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDERS, Entity
from tillhouse.functions.times import start_of_month
from tillhouse.operators.history import ARRIVAL_ORDER, LOAD_COLUMNS, get_current_rows
from tillhouse.operators.ranking import with_group_row_number, with_row_number
from tillhouse.plans.curated.monthly import MERGE_START_DATE, merge_by_month
from tillhouse.sources.table import Watermarks, Table
from tillhouse.sources.warehouse import Warehouse


def get_current_records(history: DataFrame, entity: Entity) -> DataFrame:
    """Return the base columns and load time of each id's current row."""
    return get_current_rows(history, entity.id_column).select(
        *history.drop(*LOAD_COLUMNS).columns, "_loaded_at"
    )


def upsert_current_records(
    table: Table, batch: DataFrame, entity: Entity, watermarks: Watermarks | None = None
) -> None:
    """Merge newer history into a current-state table. Each id's latest row upserts or deletes its record."""
    affected_ids = batch.select(entity.id_column).dropna().distinct()
    table.merge(get_current_records(batch, entity), affected_ids, watermarks)


def add_order_sequence_numbers(orders: DataFrame) -> DataFrame:
    """Number current orders by date and id, globally and per customer. Null dates sort last."""
    order_keys = orders.select("order_id", "customer_id", "order_date")
    numbered_orders = with_row_number(
        order_keys, "sequence_id", [F.asc_nulls_last("order_date"), "order_id"]
    )
    return with_group_row_number(
        numbered_orders,
        "customer_order_no",
        "customer_id",
        "sequence_id",
        minima={"first_order_at": "order_date"},
    ).select(
        "order_id",
        "sequence_id",
        "customer_id",
        "customer_order_no",
        start_of_month("first_order_at").alias("first_order_month"),
    )


def current_customers(spark: SparkSession, folder: str) -> DataFrame:
    """Return the latest record and version count for each customer, excluding deleted customers."""
    history = Warehouse.open(spark, folder).history(CUSTOMERS)
    version_counts = history.groupBy("customer_id").agg(
        F.count_distinct(*ARRIVAL_ORDER).alias("versions_seen")
    )
    return get_current_records(history, CUSTOMERS).join(version_counts, "customer_id")


def current_orders_upsert(
    spark: SparkSession, folder: str, since: date = MERGE_START_DATE
) -> DataFrame:
    """Incrementally update the current orders table with each month's inserts, updates and deletes."""
    warehouse = Warehouse.open(spark, folder)
    table = warehouse.table("current_orders")
    merge_by_month(
        warehouse,
        table,
        ORDERS,
        Warehouse.history,
        since,
        build=lambda history: get_current_records(history, ORDERS),
        merge=lambda batch, _, watermarks: upsert_current_records(
            table, batch, ORDERS, watermarks
        ),
    )
    return table.read()


def order_sequence_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Assign each current order a gapless global sequence id and a per-customer order number."""
    return add_order_sequence_numbers(
        get_current_rows(Warehouse.open(spark, folder).history(ORDERS), "order_id")
    )
