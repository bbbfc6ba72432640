"""The order-line fact table: current order items joined to the customer and product versions valid at order time."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, ORDER_ITEMS, ORDERS, Entity
from tillhouse.functions.measures import bucketize
from tillhouse.functions.times import date_id, start_of_day, start_of_month
from tillhouse.operators.history import get_current_rows
from tillhouse.operators.joins import (
    lookup_join,
    semi_join,
    filter_by_values,
    union_all,
)
from tillhouse.operators.sieve import SMALL_ROW_COUNT, prefilter_by_keys
from tillhouse.plans.curated.lookups import lookup_history
from tillhouse.plans.star.dates import refresh_dates
from tillhouse.plans.star.dimensions import (
    CUSTOMER_DIMENSION,
    PRODUCT_DIMENSION,
    VERSIONED_DIMENSIONS,
    Dimension,
    get_up_to_date_dimension,
    refresh_dimension,
)
from tillhouse.plans.star.holds import (
    Histories,
    HistoryBacklog,
    get_released_history,
    exclude_held_rows,
)
from tillhouse.session import broadcast_if_small, materialize, run_concurrently
from tillhouse.sources.table import Watermarks, Table
from tillhouse.sources.warehouse import Warehouse

ORDER_VALUE_BANDS = (
    (50, "50-199"),
    (200, "200-499"),
    (500, "500-999"),
    (1000, "1000+"),
)
FACT_MERGE_START_DATE = date(2026, 3, 1)

# Business attributes of a sale; the other fact columns are derived keys and labels.
SALE_COLUMNS = (
    "order_id",
    "customer_id",
    "product_id",
    "order_date",
    "order_status",
    "customer_tier",
    "region",
    "product_category",
    "quantity",
    "line_revenue",
)

# Columns that record the source files of an order line's current item row and current order row.
LINEAGE_COLUMNS = {ORDER_ITEMS: "item_file", ORDERS: "order_file"}

# Approximate fraction of new rows at which a merge moves more data than a full rebuild of the fact table.
REBUILD_THRESHOLD_RATIO = 0.25

# The versions of each dimension that fact rows are joined to.
DimensionVersions = Mapping[Dimension, DataFrame]


def current_orders(order_history: DataFrame) -> DataFrame:
    orders = _get_current_with_lineage(order_history, ORDERS)
    return orders.select(
        "order_id",
        "customer_id",
        "order_date",
        "order_status",
        "total_amount",
        "order_file",
    )


def get_current_items(item_history: DataFrame) -> DataFrame:
    items = _get_current_with_lineage(item_history, ORDER_ITEMS)
    revenue_expr = "quantity * unit_price_at_purchase AS line_revenue"
    return items.selectExpr(
        "order_item_id", "order_id", "product_id", "quantity", revenue_expr, "item_file"
    )


def _get_current_with_lineage(history: DataFrame, entity: Entity) -> DataFrame:
    current_rows = get_current_rows(history, entity.id_column, is_stored=True)
    return current_rows.withColumnRenamed("_source_file", LINEAGE_COLUMNS[entity])


def build_fact(
    history: Histories,
    versions: DimensionVersions,
    dates: DataFrame | None = None,
    are_stored: bool = False,
    with_origins: bool = False,
) -> DataFrame:
    """Build one row per current item of a current order. Dimension columns are null where no version matches.

    Date ids are looked up in the date spine ``dates``, or computed if it is omitted. ``versions`` are materialized
    once unless ``are_stored`` is set. ``with_origins`` adds the ``LINEAGE_COLUMNS``.
    """
    return _join_dimensions(
        history,
        versions,
        dates,
        are_stored,
        *(LINEAGE_COLUMNS.values() if with_origins else ()),
    )


def _join_dimensions(
    history: Histories,
    versions: DimensionVersions,
    dates: DataFrame | None,
    are_stored: bool,
    *extra_columns: str,
) -> DataFrame:
    """Join customers and dates at order grain, then fan out to order lines and join products.

    Rows are wide by the product join, so lines with hot keys (best-selling products) are joined without a shuffle.
    """
    orders = current_orders(history[ORDERS])
    items = get_current_items(history[ORDER_ITEMS])
    customer_index, product_index = run_concurrently(
        orders.sparkSession,
        lambda dimension: dimension.index(versions[dimension], are_stored),
        VERSIONED_DIMENSIONS,
    )
    order_lines = lookup_join(
        items,
        _with_date_id(customer_index.join_as_of(orders, "order_date"), dates),
        ["order_id"],
        "inner",
    )
    return product_index.join_as_of(
        order_lines, "order_date", uses=history[ORDER_ITEMS]
    ).select(
        "order_item_id",
        "order_id",
        "customer_id",
        "product_id",
        "order_date",
        "order_status",
        "date_id",
        "customer_key",
        "product_key",
        "customer_tier",
        "region",
        F.col("category").alias("product_category"),
        "quantity",
        "line_revenue",
        bucketize(F.col("total_amount"), "under 50", ORDER_VALUE_BANDS).alias(
            "order_value_band"
        ),
        *extra_columns,
    )


def _with_date_id(orders: DataFrame, dates: DataFrame | None) -> DataFrame:
    if dates is None:
        return orders.withColumn("date_id", date_id("order_date"))
    # Safe to broadcast: even a spine covering the years 1 to 9999 has only 3.7 million rows.
    date_spine = F.broadcast(dates.select("calendar_date", "date_id"))
    return orders.join(
        date_spine, F.expr("calendar_date = date(order_date)"), "left"
    ).drop("calendar_date")


def is_fact_current(warehouse: Warehouse) -> bool:
    return HistoryBacklog(warehouse, warehouse.table("fact_orders"), ENTITIES).is_clear


def get_current_fact(warehouse: Warehouse, with_origins: bool = False) -> DataFrame:
    """Return the stored fact table if it is up to date; otherwise compute it from the history."""
    if is_fact_current(warehouse):
        stored_fact = warehouse.read("fact_orders")
        return (
            _join_lineage_columns(stored_fact, get_released_history(warehouse))
            if with_origins
            else stored_fact
        )
    versions = {
        dimension: get_up_to_date_dimension(warehouse, dimension)
        for dimension in VERSIONED_DIMENSIONS
    }
    return build_fact(
        get_released_history(warehouse), versions, with_origins=with_origins
    )


def _join_lineage_columns(order_lines: DataFrame, history: Histories) -> DataFrame:
    for entity, column in LINEAGE_COLUMNS.items():
        lineage = _get_current_with_lineage(history[entity], entity).select(
            entity.id_column, column
        )
        order_lines = lookup_join(order_lines, lineage, [entity.id_column], "inner")
    return order_lines


def merge_fact(
    warehouse: Warehouse,
    new_rows: Histories,
    versions: DimensionVersions,
    dates: DataFrame | None = None,
    watermarks: Watermarks | None = None,
) -> None:
    """Merge ``new_rows`` into the fact table. The history, ``versions`` and ``dates`` must already include them.

    Only potentially affected items are rebuilt, from the history of those items and their orders. The search for
    existing rows is pruned to every month those orders have ever been dated in, a set bounded by the calendar.
    """
    affected_ids = broadcast_if_small(
        _find_affected_items(warehouse, new_rows, versions)
    )
    item_history = materialize(lookup_history(warehouse, ORDER_ITEMS, affected_ids))
    order_history = materialize(
        lookup_history(warehouse, ORDERS, item_history.select("order_id"))
    )
    referenced_versions = {
        CUSTOMER_DIMENSION: filter_by_values(
            versions[CUSTOMER_DIMENSION], order_history.select("customer_id")
        ),
        PRODUCT_DIMENSION: filter_by_values(
            versions[PRODUCT_DIMENSION], item_history.select("product_id")
        ),
    }
    released_history = {
        ORDERS: exclude_held_rows(warehouse, order_history),
        ORDER_ITEMS: exclude_held_rows(warehouse, item_history),
    }
    order_lines = _join_dimensions(
        released_history, referenced_versions, dates, are_stored=True
    )
    order_months = order_history.select(
        F.collect_set(start_of_month("order_date"))
    ).first()[0]
    partition_filter = F.col("order_month").isin(order_months) | F.isnull("order_month")
    warehouse.table("fact_orders").merge(
        order_lines, affected_ids, watermarks, partition_filter
    )


def filter_sales_changes(changes: DataFrame) -> DataFrame:
    """Filter the changes from a fact merge, dropping updates that affect only derived keys and labels."""
    is_sale_unchanged = " AND ".join(
        f"{column} <=> previous.{column}" for column in SALE_COLUMNS
    )
    return changes.where(f"NOT (change = 'update' AND {is_sale_unchanged})")


def _find_affected_items(
    warehouse: Warehouse, new_rows: Histories, versions: DimensionVersions
) -> DataFrame:
    fact_table = warehouse.table("fact_orders")
    affected_dfs = [
        _find_rows_affected_by_dimension(
            fact_table,
            new_rows[dimension.entity],
            versions[dimension],
            dimension.entity.id_column,
        )
        for dimension in VERSIONED_DIMENSIONS
        if dimension.entity in new_rows
    ]
    if ORDER_ITEMS in new_rows:
        affected_dfs.append(new_rows[ORDER_ITEMS])
    if ORDERS in new_rows:
        # Look up items in the history, since those of a late-arriving order are not yet in the fact table.
        affected_dfs.append(
            lookup_history(warehouse, ORDER_ITEMS, new_rows[ORDERS].select("order_id"))
        )
    return (
        union_all(df.select("order_item_id") for df in affected_dfs).dropna().distinct()
    )


def _find_rows_affected_by_dimension(
    fact_table: Table, new_rows: DataFrame, versions: DataFrame, id_column: str
) -> DataFrame:
    """Find the fact rows whose dimension version may have changed because of ``new_rows``.

    A new row does not affect earlier orders, so repricing a best seller does not reprocess its past sales.
    The exception is a row that may have determined the first version, which also applies to all earlier orders.
    """
    first_versions = versions.where("is_first").select(id_column, "valid_from")
    changed_ids = broadcast_if_small(
        new_rows.dropna(subset=id_column)
        .groupBy(id_column)
        .agg(F.min("_loaded_at").alias("since"))
        .join(
            filter_by_values(first_versions, new_rows.select(id_column)),
            id_column,
            "left",
        )
        .selectExpr(id_column, "if(valid_from < since, since, NULL) AS since")
    )
    first_month, unbounded_id_count = changed_ids.selectExpr(
        "trunc(min(since), 'month')", "count_if(since IS NULL)"
    ).first()
    time_bounded_ids = changed_ids.where("since IS NOT NULL")
    candidate_rows, _ = prefilter_by_keys(
        fact_table.read(F.col("order_month") >= first_month),
        time_bounded_ids,
        [id_column],
    )
    affected_dfs = [
        candidate_rows.join(time_bounded_ids, id_column).where("order_date >= since")
    ]
    if unbounded_id_count:
        affected_dfs.append(
            semi_join(
                fact_table.read(), changed_ids.where("since IS NULL"), [id_column]
            )
        )
    return union_all(affected_dfs)


def refresh_dimensions(
    warehouse: Warehouse, as_of: date | None = None
) -> DimensionVersions:
    """Refresh the stored customer and product dimensions concurrently."""
    dimension_dfs = run_concurrently(
        warehouse.spark,
        lambda dimension: refresh_dimension(warehouse, dimension, as_of),
        VERSIONED_DIMENSIONS,
    )
    return dict(zip(VERSIONED_DIMENSIONS, dimension_dfs))


def _exceeds_rebuild_threshold(warehouse: Warehouse, new_rows: Histories) -> bool:
    new_row_count = sum(df.count() for df in new_rows.values())
    return (
        new_row_count > SMALL_ROW_COUNT
        and new_row_count
        >= REBUILD_THRESHOLD_RATIO * sum(warehouse.history(e).count() for e in ENTITIES)
    )


def refresh_star(
    warehouse: Warehouse, as_of: date | None = None, may_rebuild: bool = False
) -> None:
    """Refresh the dimensions and the fact table, skipping tables whose source entities have no new rows.

    With ``may_rebuild``, the fact is rebuilt when that is cheaper than a merge. A rebuild records no row-level changes.
    """
    fact_table = warehouse.table("fact_orders")
    backlog = HistoryBacklog(warehouse, fact_table, ENTITIES)
    versions = refresh_dimensions(warehouse, as_of)
    dates = refresh_dates(warehouse)
    if backlog.needs_rebuild or (
        may_rebuild and _exceeds_rebuild_threshold(warehouse, backlog.arrivals())
    ):
        fact_table.overwrite(
            build_fact(
                get_released_history(warehouse), versions, dates, are_stored=True
            ),
            backlog.marks,
        )
    elif not backlog.is_clear:
        merge_fact(warehouse, backlog.arrivals(), versions, dates, backlog.marks)


def fact_orders(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Build the dimensions and the order-line fact table, and return the fact table."""
    warehouse = Warehouse.open(spark, folder)
    refresh_star(warehouse, as_of)
    return warehouse.read("fact_orders")


def fact_orders_merge(
    spark: SparkSession,
    folder: str,
    since: date = FACT_MERGE_START_DATE,
    as_of: date | None = None,
) -> DataFrame:
    """Upsert all later loads into the fact snapshot as of ``since``, and return the sales that changed."""
    warehouse = Warehouse.open(spark, folder)
    fact_table = warehouse.table("fact_orders")
    history = get_released_history(warehouse)
    is_new = F.col("_loaded_at") >= start_of_day(since)
    baseline_watermark_key = f"version_as_of_{since}"
    if baseline_watermark_key not in fact_table.marks:
        prior_history = {entity: df.where(~is_new) for entity, df in history.items()}
        versions = {
            dimension: dimension.build(prior_history[dimension.entity])
            for dimension in VERSIONED_DIMENSIONS
        }
        fact_table.overwrite(
            build_fact(prior_history, versions),
            {baseline_watermark_key: fact_table.version + 1},
        )

    new_rows = {entity: df.where(is_new) for entity, df in history.items()}
    merge_fact(warehouse, new_rows, refresh_dimensions(warehouse, as_of))
    return filter_sales_changes(fact_table.last_write()).select(
        "order_item_id", "change", *SALE_COLUMNS
    )
