"""Daily data quality scans: column profiles for curated tables and marts, and star schema completeness scores."""

from collections.abc import Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    ACTIVE_CONTRACT_VERSION,
    ENTITIES,
    ORDER_ITEMS,
    ORDERS,
    REPORTING_DATE,
    Entity,
)
from tillhouse.functions.measures import distinct_sketch, percent
from tillhouse.operators.history import get_current_rows
from tillhouse.operators.joins import union_all
from tillhouse.plans.models import MODEL_KEYS, refresh_models
from tillhouse.plans.star.fact import get_current_fact
from tillhouse.plans.star.holds import get_released_history
from tillhouse.session import run_concurrently
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.contracts import Contract
from tillhouse.sources.table import Watermarks
from tillhouse.sources.warehouse import Warehouse

# Maps each fact table check to the column that must be non-null.
FACT_CHECKS = {
    "fact_has_date": "date_id",
    "fact_has_customer": "customer_key",
    "fact_has_product": "product_key",
    "fact_has_revenue": "line_revenue",
}


def profile_columns(
    df: DataFrame, columns: Sequence[str], key_columns: Sequence[str]
) -> DataFrame:
    """Return null counts per column, with key uniqueness metrics on the row for the first of ``key_columns``.

    All-null keys are excluded from the uniqueness metrics. Nulls are counted without a shuffle; only keys are shuffled.
    """
    non_null_exprs = {
        name: f"count(`{name}`)" if name in df.columns else "0L" for name in columns
    }
    counts = _aggregate_and_unpivot(
        df,
        "column_name",
        {
            name: dict(row_count="count(*)", filled=non_null_exprs[name])
            for name in columns
        },
    )
    uniqueness_exprs = dict(
        distinct_keys="count(*)", repeated_key_rows="ifnull(sum(count - 1), 0)"
    )
    key_stats = _aggregate_and_unpivot(
        df.dropna("all", subset=list(key_columns)).groupBy(*key_columns).count(),
        "column_name",
        {key_columns[0]: uniqueness_exprs},
    )
    return counts.join(key_stats, "column_name", "left").select(
        "column_name",
        "row_count",
        F.expr("row_count - filled AS null_count"),
        percent("row_count - filled", "row_count").alias("null_percent"),
        *uniqueness_exprs,
    )


def _aggregate_and_unpivot(
    df: DataFrame, label_column: str, aggregates: Mapping[str, Mapping[str, str]]
) -> DataFrame:
    """Aggregate ``df`` in one pass into one row per label. ``aggregates`` maps labels to ``{column: SQL expression}``."""
    struct_exprs = ", ".join(
        f"struct('{name}' AS {label_column}, {', '.join(f'{sql} AS {column}' for column, sql in columns.items())})"
        for name, columns in aggregates.items()
    )
    return df.selectExpr(f"array({struct_exprs}) AS entries").selectExpr(
        "inline(entries)"
    )


def profile_against_contract(
    history: DataFrame, entity: Entity, contract: Contract
) -> DataFrame:
    """Profile an entity's base columns and flag nulls in those the contract declares non-nullable."""
    columns = contract.columns(entity.name, "full")
    is_required = F.col("column_name").isin(
        [column.name for column in columns if not column.nullable]
    )
    return profile_columns(
        history, [column.name for column in columns], [columns[0].name]
    ).select(
        F.lit(entity.name).alias("entity_type"),
        "column_name",
        "row_count",
        "null_count",
        "null_percent",
        (is_required & (F.col("null_count") > 0)).alias("violates_contract"),
        "distinct_keys",
        "repeated_key_rows",
    )


def measure_star_completeness(
    fact: DataFrame, order_history: DataFrame, item_history: DataFrame
) -> DataFrame:
    """Score referential integrity between items and orders, and completeness of fact dimension keys and revenue."""
    items = get_current_rows(item_history, "order_item_id").selectExpr(
        "order_id", "true AS is_item"
    )
    orders = get_current_rows(order_history, "order_id").selectExpr(
        "order_id", "false AS is_item"
    )
    order_stats = (
        items.unionByName(orders)
        .groupBy("order_id")
        .agg(
            F.expr("count_if(is_item) AS items"),
            F.expr("bool_or(NOT is_item) AS is_order"),
        )
    )
    integrity_checks = {
        "item_has_order": dict(
            total_rows="sum(items)", failed_rows="sum(if(is_order, 0, items))"
        ),
        "order_has_items": dict(
            total_rows="count_if(is_order)", failed_rows="count_if(items = 0)"
        ),
    }
    not_null_checks = {
        name: dict(total_rows="count(*)", failed_rows=f"count_if({column} IS NULL)")
        for name, column in FACT_CHECKS.items()
    }
    results = _aggregate_and_unpivot(order_stats, "check_name", integrity_checks).union(
        _aggregate_and_unpivot(fact, "check_name", not_null_checks)
    )
    return results.fillna(0).withColumn(
        "score_percent", percent("total_rows - failed_rows", "total_rows")
    )


def estimate_monthly_distinct_keys(keys: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct ``id`` counts per ``entity_type``, by month of ``_loaded_at``.

    Each month is aggregated map-side into a mergeable HyperLogLog sketch, so ids are never shuffled.
    """
    monthly_sketches = keys.groupBy(
        "entity_type", F.expr("trunc(_loaded_at, 'month') AS load_month")
    ).agg(F.expr("count(*) AS row_count"), distinct_sketch("id").alias("sketch"))
    cumulative_sketch = (
        "hll_union_agg(sketch) OVER (PARTITION BY entity_type ORDER BY load_month)"
    )
    return monthly_sketches.selectExpr(
        "entity_type",
        "load_month",
        "row_count",
        "hll_sketch_estimate(sketch) AS approx_keys",
        f"hll_sketch_estimate({cumulative_sketch}) AS approx_keys_to_date",
    )


def _append_scan(
    warehouse: Warehouse,
    table_name: str,
    results: DataFrame,
    scan_date: date,
    watermarks: Watermarks | None = None,
) -> DataFrame:
    audit_columns = {"scan_date": F.lit(scan_date), "scanned_at": F.current_timestamp()}
    return (
        warehouse.table(table_name)
        .append(results.withColumns(audit_columns), watermarks)
        .last_write()
        .drop(*audit_columns)
    )


def _profile_curated_tables(warehouse: Warehouse, contract: Contract) -> DataFrame:
    contract_entities = [entity for entity in ENTITIES if contract.columns(entity.name)]
    return union_all(
        profile_against_contract(warehouse.history(entity), entity, contract)
        for entity in contract_entities
    )


def _profile_models(warehouse: Warehouse) -> DataFrame:
    models = {
        name: warehouse.read(name)
        for name in MODEL_KEYS
        if warehouse.table(name).exists
    }
    return union_all(
        profile_columns(df, df.columns, MODEL_KEYS[name]).selectExpr(
            f"'{name}' AS table_name", "*"
        )
        for name, df in models.items()
    )


def scan_changed_tables(
    warehouse: Warehouse, contract: Contract, scan_date: date
) -> None:
    """Profile the curated tables and the models, skipping either group if it is unchanged since its last scan."""
    scans = {
        "column_scans": (
            [e.curated_table for e in ENTITIES],
            partial(_profile_curated_tables, contract=contract),
        ),
        "mart_scans": (list(MODEL_KEYS), _profile_models),
    }

    def run_scan(results_table: str) -> None:
        table_names, profile_fn = scans[results_table]
        tables = [table for table in map(warehouse.table, table_names) if table.exists]
        backlog = Backlog(warehouse.table(results_table), tables)
        if not backlog.is_clear:
            _append_scan(
                warehouse,
                results_table,
                profile_fn(warehouse),
                scan_date,
                backlog.marks,
            )

    run_concurrently(warehouse.spark, run_scan, scans)


def daily_quality_scan(
    spark: SparkSession,
    folder: str,
    scan_date: date = REPORTING_DATE,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Profile every contract column of the curated tables for nulls and key uniqueness."""
    warehouse = Warehouse.open(spark, folder)
    profile = _profile_curated_tables(
        warehouse, warehouse.source.contract(contract_version)
    )
    return _append_scan(warehouse, "column_scans", profile, scan_date)


def star_quality_scan(
    spark: SparkSession, folder: str, scan_date: date = REPORTING_DATE
) -> DataFrame:
    """Score fact table completeness, and count the unmatched items and orders that are excluded from it."""
    warehouse = Warehouse.open(spark, folder)
    history = get_released_history(warehouse)
    scores = measure_star_completeness(
        get_current_fact(warehouse), history[ORDERS], history[ORDER_ITEMS]
    )
    return _append_scan(warehouse, "star_scans", scores, scan_date)


def mart_quality_scan(
    spark: SparkSession, folder: str, scan_date: date | None = None
) -> DataFrame:
    """Refresh the star schema and the commercial marts, then profile them for nulls and duplicate keys."""
    warehouse = Warehouse.open(spark, folder)
    refresh_models(warehouse, scan_date, all_marts=True)
    return _append_scan(
        warehouse,
        "mart_scans",
        _profile_models(warehouse),
        warehouse.reporting_day(scan_date),
    )


def approx_key_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate monthly and cumulative distinct key counts for each curated table."""
    warehouse = Warehouse.open(spark, folder)
    return estimate_monthly_distinct_keys(
        union_all(
            warehouse.history(e).selectExpr(
                f"'{e.name}' AS entity_type", f"{e.id_column} AS id", "_loaded_at"
            )
            for e in ENTITIES
        )
    )
