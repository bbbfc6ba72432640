"""History lookups by id that avoid a full table scan.

The curated tables are laid out by load time and ids are random, so an id filter gets no data skipping. Small deltas
instead read an index table: a narrow copy sorted by id, where Parquet page statistics prune the scan. Each index is
built on first use and then updated incrementally with newly appended rows.
"""

from pyspark.sql import DataFrame

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from tillhouse.operators.history import ARRIVAL_ORDER
from tillhouse.operators.joins import build_pushdown_filter, semi_join
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.table import TableLayout
from tillhouse.sources.warehouse import Warehouse

# The columns of each entity that the star schema and the marts read.
MODEL_COLUMNS = {
    CUSTOMERS: (
        "customer_id",
        "customer_tier",
        "country",
        "date_of_birth",
        "registration_date",
    ),
    PRODUCTS: (
        "product_id",
        "category",
        "unit_price",
        "product_name",
        "stock_quantity",
    ),
    ORDERS: ("order_id", "customer_id", "order_date", "order_status", "total_amount"),
    ORDER_ITEMS: (
        "order_item_id",
        "order_id",
        "product_id",
        "quantity",
        "unit_price_at_purchase",
    ),
}


def lookup_history(warehouse: Warehouse, entity: Entity, ids: DataFrame) -> DataFrame:
    """Return the history rows matching ``ids`` (one column of a stored table), with the columns the models need."""
    (key_column,) = ids.columns
    columns = [*MODEL_COLUMNS[entity], "_delta_type", *ARRIVAL_ORDER]
    pushdown_filter = build_pushdown_filter(ids)
    if pushdown_filter is None:
        return semi_join(warehouse.history(entity).select(columns), ids, [key_column])

    curated_table = warehouse.table(entity.curated_table)
    index_table = warehouse.table(
        f"{entity.name}_by_{key_column}", TableLayout(order=key_column)
    )
    backlog = Backlog(index_table, [curated_table])
    if backlog.needs_rebuild:
        if ids.dropna().isEmpty():
            return warehouse.history(entity).select(columns).limit(0)
        index_table.overwrite(
            warehouse.history(entity).select(columns).repartitionByRange(key_column),
            backlog.marks,
        )
    elif (new_rows := backlog.changes(curated_table)) is not None:
        index_table.append(new_rows.select(columns).hint("rebalance"), backlog.marks)
    return index_table.read(pushdown_filter)
