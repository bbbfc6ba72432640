"""Audits of the curated history that trace data quality issues to specific ids, rows and source files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, ORDER_ITEMS, Entity
from tillhouse.operators.history import ARRIVAL_ORDER, IS_DELETE, SOURCE_TIME
from tillhouse.operators.joins import union_all
from tillhouse.plans.operations.logs import HAS_LOADED, distinct_runs
from tillhouse.plans.quality.rules import (
    REFERENCE_RULES,
    VALUE_RULES,
    ReferenceRule,
    Rule,
    get_point_in_time_parent_keys,
    with_evidence,
)
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse


def find_orphans(
    rule: ReferenceRule, child_df: DataFrame, parent_df: DataFrame
) -> DataFrame:
    """Count orphaned child rows per parent id, where the parent is missing or arrived late."""
    evidence = rule.evidence(
        child_df, {rule.parent: get_point_in_time_parent_keys(parent_df, rule.parent)}
    )
    return (
        with_evidence(child_df, evidence)
        .where(rule.broken)
        .groupBy(rule.column, f"{rule.relation}.known_from")
        .agg(
            F.expr("count(*) AS orphan_rows"),
            F.expr("min(_loaded_at) AS first_orphan_at"),
        )
        .selectExpr(
            f"'{rule.relation}' AS relation",
            f"{rule.column} AS parent_id",
            "if(known_from IS NULL, 'missing', 'late') AS status",
            "orphan_rows",
            "first_orphan_at",
            "known_from AS parent_first_loaded_at",
        )
    )


def find_violations(rule: Rule, history: DataFrame) -> DataFrame:
    """Return the rows that violate a value rule, including the invalid value for numeric rules."""
    id_column = rule.entity.id_column
    return history.where(rule.broken).selectExpr(
        f"'{rule.name}' AS assertion_name",
        *ARRIVAL_ORDER,
        f"{id_column} AS record_id",
        f"double({'NULL' if rule.column == id_column else rule.column}) AS bad_value",
    )


def find_duplicate_ids(history: DataFrame, entity: Entity) -> DataFrame:
    """Find ids with multiple rows and classify the cause: duplicate within a load, replayed file or new version."""
    counts_per_load = (
        history.dropna(subset=entity.id_column)
        .groupBy(entity.id_column, "_source_file", "_loaded_at")
        .count()
    )
    return (
        counts_per_load.groupBy(entity.id_column)
        .agg(
            F.expr("sum(count) AS row_count"),
            F.expr("count(*) AS load_count"),
            F.expr("count(DISTINCT _source_file) AS file_count"),
            F.expr("max(count) AS max_rows_in_one_load"),
        )
        .where("row_count > 1")
        .selectExpr(
            "*",
            """CASE
                WHEN max_rows_in_one_load > 1 THEN 'duplicate_in_load'
                WHEN load_count > file_count THEN 'replayed_file'
                ELSE 'new_version'
            END AS cause""",
        )
    )


def find_out_of_order_updates(history: DataFrame, entity: Entity) -> DataFrame:
    """Find ids whose last-loaded record has an older source timestamp than a previously loaded record."""
    arrival_order_sql = ", ".join(ARRIVAL_ORDER)
    return (
        history.dropna(subset=entity.id_column)
        .selectExpr("*", f"{SOURCE_TIME} AS source_time", f"{IS_DELETE} AS deletes")
        .groupBy(entity.id_column)
        .agg(
            F.expr(f"max(struct({arrival_order_sql}, source_time, deletes)) AS winner"),
            F.expr(f"max(struct(source_time, {arrival_order_sql}, deletes)) AS newest"),
        )
        .where("winner.source_time < newest.source_time")
        .selectExpr(
            f"'{entity.name}' AS entity_type",
            f"{entity.id_column} AS record_id",
            "winner._source_file AS winner_file",
            "winner.source_time AS winner_time",
            "newest._source_file AS newest_file",
            "newest.source_time AS newest_time",
            "newest.deletes AND NOT winner.deletes AS undoes_delete",
        )
    )


def reconcile_loads(runs: DataFrame, curated_rows: DataFrame) -> DataFrame:
    """Reconcile logged row counts with actual curated row counts for each source file."""
    logged_counts = (
        distinct_runs(
            runs.where(HAS_LOADED).dropna(subset="source_file"),
            "source_file",
            "rows_processed",
        )
        .groupBy("source_file")
        .agg(
            F.expr("count(*) AS run_count"),
            F.expr("sum(rows_processed) AS rows_logged"),
        )
    )
    actual_counts = curated_rows.groupBy(
        F.col("_source_file").alias("source_file")
    ).agg(
        F.expr("count(DISTINCT _loaded_at) AS load_count"),
        F.expr("count(*) AS rows_found"),
    )
    return (
        logged_counts.join(actual_counts, "source_file", "full")
        .fillna(0)
        .selectExpr(
            "*",
            """CASE
                WHEN run_count = 0 THEN 'not_logged'
                WHEN rows_found = rows_logged THEN 'balanced'
                WHEN rows_found > rows_logged THEN 'surplus'
                ELSE 'shortfall'
            END AS status""",
        )
    )


def orphan_references(spark: SparkSession, folder: str) -> DataFrame:
    """List referenced customers, orders and products that are missing or arrived late."""
    warehouse = Warehouse.open(spark, folder)
    entity_dfs = {entity: warehouse.history(entity) for entity in ENTITIES}
    return union_all(
        run_concurrently(
            spark,
            lambda rule: find_orphans(
                rule, entity_dfs[rule.entity], entity_dfs[rule.parent]
            ),
            REFERENCE_RULES,
        )
    )


def value_rule_violations(spark: SparkSession, folder: str) -> DataFrame:
    """List every curated row with a null id or an invalid amount, quantity or price."""
    warehouse = Warehouse.open(spark, folder)
    violations = union_all(
        find_violations(rule, warehouse.history(rule.entity)) for rule in VALUE_RULES
    )
    return violations.groupBy(*violations.columns).agg(F.expr("count(*) AS copies"))


def duplicate_order_items(spark: SparkSession, folder: str) -> DataFrame:
    """Find repeated order item ids and classify them as true duplicates, replays or new versions."""
    return find_duplicate_ids(
        Warehouse.open(spark, folder).history(ORDER_ITEMS), ORDER_ITEMS
    )


def stale_overwrite_audit(spark: SparkSession, folder: str) -> DataFrame:
    """Find records overwritten with stale data by a late-arriving or replayed file."""
    warehouse = Warehouse.open(spark, folder)
    return union_all(
        find_out_of_order_updates(warehouse.history(entity), entity)
        for entity in ENTITIES
    )


def load_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Reconcile row counts between the ingestion log and the curated tables for every loaded file."""
    warehouse = Warehouse.open(spark, folder)
    curated_rows = union_all(
        warehouse.history(entity).select("_source_file", "_loaded_at")
        for entity in ENTITIES
    )
    return reconcile_loads(warehouse.read("ingestion_log"), curated_rows)
