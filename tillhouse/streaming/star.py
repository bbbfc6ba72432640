"""Incrementally refresh the star schema and revenue mart from typed CDC records, which may arrive out of order."""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    CUSTOMERS,
    FILES_PER_BATCH,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
)
from tillhouse.operators.joins import union_all
from tillhouse.plans.marts.revenue import refresh_revenue_mart
from tillhouse.plans.star.dimensions import PRODUCT_DIMENSION, refresh_dimension
from tillhouse.plans.star.fact import refresh_star
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import run_stream


def stream_changes(
    warehouse: Warehouse,
    name: str,
    entities: Sequence[Entity],
    refresh: Callable[[], DataFrame],
    files_per_batch: int,
    every: str | None,
) -> DataFrame:
    """Stream the source's change tables into the curated tables, and call ``refresh`` after each micro-batch.

    A refresh recomputes each affected ID from its full history, so arrival order does not matter.
    Returns the result of the last refresh.
    """
    if imported := [
        e.name for e in entities if warehouse.table(e.curated_table).seed is not None
    ]:
        raise ValueError(
            f"this warehouse imported {', '.join(imported)}; streaming them would add them twice"
        )
    streams = {
        entity: warehouse.source.stream(entity.history_source, files_per_batch)
        for entity in entities
    }

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        def append_changes(entity: Entity) -> None:
            table = warehouse.table(entity.curated_table)
            if table.marks.get(name, -1) < batch_id:
                changes_df = batch_df.where(F.col("entity_type") == entity.name).select(
                    streams[entity].columns
                )
                table.append(changes_df, {name: batch_id})

        run_concurrently(warehouse.spark, append_changes, entities)
        refresh()

    change_stream = union_all(
        df.withColumn("entity_type", F.lit(entity.name))
        for entity, df in streams.items()
    )
    run_stream(warehouse, name, change_stream, process_batch, every)
    return refresh()


def stream_dim_product(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Incrementally refresh the product dimension from a stream of product changes."""
    warehouse = Warehouse.open(spark, folder, imported=())

    def refresh() -> DataFrame:
        return refresh_dimension(warehouse, PRODUCT_DIMENSION).select(
            PRODUCT_DIMENSION.span_columns
        )

    return stream_changes(
        warehouse, "product_changes", [PRODUCTS], refresh, files_per_batch, every
    )


def stream_revenue_mart(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Refresh the fact table and revenue mart from streamed order and item changes, retracting superseded values."""
    warehouse = Warehouse.open(spark, folder, imported=(CUSTOMERS.name, PRODUCTS.name))

    def refresh() -> DataFrame:
        refresh_star(warehouse, as_of, may_rebuild=True)
        return refresh_revenue_mart(warehouse).drop("revenue_wow_pct")

    return stream_changes(
        warehouse,
        "order_changes",
        [ORDERS, ORDER_ITEMS],
        refresh,
        files_per_batch,
        every,
    )
