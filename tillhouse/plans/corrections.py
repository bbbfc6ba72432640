"""Model corrections after assertion failures: releasing held files and backing out loaded ones.

Neither operation modifies curated rows. Both only change which files are held and then refresh the models.
"""

from collections.abc import Sequence
from datetime import UTC, date, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION, ENTITIES, Entity
from tillhouse.functions.file_names import partition_value
from tillhouse.functions.measures import money_sum
from tillhouse.operators.history import get_current_rows
from tillhouse.operators.joins import (
    diff_snapshots,
    join_null_safe,
    semi_join,
    union_all,
)
from tillhouse.plans.curated.loading import file_run_id, log_runs
from tillhouse.plans.curated.lookups import lookup_history
from tillhouse.plans.curated.validated_area import validated_files
from tillhouse.plans.marts.revenue import MART_KEY, read_revenue_mart
from tillhouse.plans.models import refresh_models
from tillhouse.plans.quality.assertions import find_failing_rows, stopped_entities
from tillhouse.plans.quality.response import (
    SMALL_FAILURE_THRESHOLD,
    decide_failure_actions,
    escalate,
    record_failure_actions,
)
from tillhouse.plans.quality.rules import REFERENCE_RULES, get_parent_keys
from tillhouse.plans.refresh import load_and_check_files
from tillhouse.plans.star.dimensions import VERSIONED_DIMENSIONS
from tillhouse.plans.star.fact import build_fact, filter_sales_changes
from tillhouse.plans.star.holds import (
    hold_files,
    release_files,
    get_released_history,
    get_history_for_files,
)
from tillhouse.session import materialize, create_literal_df
from tillhouse.sources.warehouse import Warehouse


def retry_held_files(
    warehouse: Warehouse, failure_threshold: int = SMALL_FAILURE_THRESHOLD
) -> None:
    """Recheck held files that failed only on a few orphan rows, release those that pass, and escalate the rest.

    The retry checks against all curated parents, including late-arriving ones. The outcome is logged before it is
    applied, so no file is retried twice and the next run completes an interrupted one.
    """
    started_at = datetime.now(UTC)
    retry_runs = materialize(
        _build_follow_up_runs(warehouse, _get_releasable_files(warehouse), "retry")
    )
    load_runs = retry_runs.select(
        file_run_id("source_file").alias("run_id"), "source_file"
    )
    failures = semi_join(warehouse.read("quality_failures"), load_runs, ["run_id"])
    actions = materialize(
        decide_failure_actions(failures, load_runs, failure_threshold)
    )

    retryable_files = (
        actions.groupBy("source_file")
        .agg(F.expr("bool_and(action = 'retry') AS is_due"))
        .where("is_due")
    )
    pending_runs = materialize(
        retry_runs.join(retryable_files, "source_file", "left_semi").join(
            warehouse.read("ingestion_log"), "run_id", "left_anti"
        )
    )
    child_entities = dict.fromkeys(rule.entity for rule in REFERENCE_RULES)
    child_rows = {
        entity: materialize(get_history_for_files(warehouse, entity, pending_runs))
        for entity in child_entities
    }
    parent_keys = {}
    for rule in REFERENCE_RULES:
        parent_history = lookup_history(
            warehouse, rule.parent, child_rows[rule.entity].select(rule.column)
        )
        parent_keys[rule.parent] = get_parent_keys(parent_history, rule.parent)
    failing_rows = find_failing_rows(
        warehouse.spark, child_rows, parent_keys
    ).selectExpr("_source_file AS source_file", "assertion_name")
    log_runs(
        warehouse,
        "retry",
        pending_runs,
        started_at,
        failing_rows.join(pending_runs, "source_file"),
        held_back=True,
    )

    passed_files = materialize(
        retry_runs.join(
            warehouse.read("ingestion_log").where("status = 'SUCCESS'"),
            "run_id",
            "left_semi",
        )
    )
    unresolved = actions.join(passed_files, "source_file", "left_anti")
    escalate(warehouse, unresolved.replace("retry", "escalate", "action"))
    release_files(warehouse, passed_files)


def release_manually(
    warehouse: Warehouse, source_files: Sequence[str] | None = None
) -> None:
    """Release the given held files unchecked and log a run for each. Defaults to all that are not quarantined."""
    files = _get_releasable_files(warehouse)
    if source_files is not None:
        requested_files = create_literal_df(
            warehouse.spark, [(path,) for path in source_files], "source_file string"
        )
        files = warehouse.read("held_files").join(
            requested_files, "source_file", "left_semi"
        )
    log_runs(
        warehouse,
        "release",
        _build_follow_up_runs(warehouse, files, "release"),
        datetime.now(UTC),
    )
    release_files(warehouse, files)


def _get_releasable_files(warehouse: Warehouse) -> DataFrame:
    held = warehouse.read("held_files")
    quarantined = warehouse.table("files_to_quarantine")
    return (
        held.join(quarantined.read(), "source_file", "left_anti")
        if quarantined.exists
        else held
    )


def _build_follow_up_runs(
    warehouse: Warehouse, files: DataFrame, job: str
) -> DataFrame:
    """Build a ``job`` run record for each held file, with the file's validation id and zero appended rows."""
    validation_ids = (
        warehouse.read("ingestion_log")
        .groupBy("source_file")
        .agg(F.max("validation_id").alias("validation_id"))
    )
    return files.join(validation_ids, "source_file", "left").withColumns(
        {
            "run_id": file_run_id(F.concat(F.lit(f"{job}:"), "source_file")),
            "load_type": partition_value(F.col("source_file"), "load_type"),
            "rows_appended": F.expr("0L"),
            "content_bytes": F.expr("0L"),
        }
    )


def _refresh_and_compare(
    warehouse: Warehouse, as_of: date | None, stage: str
) -> DataFrame:
    """Refresh the models and report the fact lines removed and added per mart row, with old and new metrics."""
    fact = warehouse.table("fact_orders")
    old_version = fact.version
    old_fact = fact.read()
    old_mart = read_revenue_mart(warehouse)
    refresh_models(warehouse, as_of)
    changes = fact.changes_since(old_version)
    changes = filter_sales_changes(
        diff_snapshots(old_fact, fact.read(), fact.layout.key)
        if changes is None
        else changes
    )

    change_images = [
        changes.where("change <> 'insert'").selectExpr("previous.*", "false AS is_new"),
        changes.where("change <> 'delete'").selectExpr("*", "true AS is_new"),
    ]
    summary = (
        union_all(change_images)
        .groupBy(
            F.to_date("order_date").alias("order_date"), "region", "product_category"
        )
        .agg(
            F.expr("count_if(NOT is_new) AS lines_out"),
            F.expr("count_if(is_new) AS lines_in"),
        )
    )
    for prefix, mart in (("old", old_mart), ("new", read_revenue_mart(warehouse))):
        metrics = mart.selectExpr(
            *MART_KEY,
            f"total_revenue AS {prefix}_revenue",
            f"order_count AS {prefix}_order_count",
        )
        summary = join_null_safe(summary, metrics, MART_KEY, "left")
    metrics = (
        "lines_out",
        "lines_in",
        "old_revenue",
        "new_revenue",
        "old_order_count",
        "new_order_count",
    )
    return summary.select(F.lit(stage).alias("stage"), *MART_KEY, *metrics)


def _open_active_warehouse(spark: SparkSession, folder: str) -> Warehouse:
    warehouse = Warehouse.open(spark, folder)
    if stopped := stopped_entities(warehouse):
        raise ValueError(
            f"the models cannot be corrected while {', '.join(e.name for e in stopped)} are stopped"
        )
    return warehouse


def held_file_release(
    spark: SparkSession,
    folder: str,
    source_files: Sequence[str] | None = None,
    as_of: date | None = None,
    failure_threshold: int = SMALL_FAILURE_THRESHOLD,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Retry held files once, then release manually, and report each stage's impact on the fact and revenue mart.

    Pending files are loaded and checked first. The manual stage releases ``source_files``, which defaults to
    all files that are still held and not quarantined.
    """
    warehouse = _open_active_warehouse(spark, folder)
    load_and_check_files(
        warehouse,
        validated_files(warehouse),
        warehouse.source.contract(contract_version),
    )
    refresh_models(warehouse, as_of)
    retry_held_files(warehouse, failure_threshold)
    retry_impact = _refresh_and_compare(warehouse, as_of, "retry")
    release_manually(warehouse, source_files)
    return retry_impact.union(_refresh_and_compare(warehouse, as_of, "manual"))


def _summarise_record_impact(
    warehouse: Warehouse,
    entity: Entity,
    backed_out: DataFrame,
    remaining: DataFrame,
    old_fact: DataFrame,
) -> DataFrame:
    """Summarise the effect of the backout on each id that has a row in ``backed_out``."""
    join_keys = [entity.id_column]
    affected_ids = materialize(backed_out.select(join_keys).dropna().distinct())
    remaining = semi_join(remaining, affected_ids, join_keys)

    def get_current_file(history: DataFrame, alias: str) -> DataFrame:
        return get_current_rows(history, *join_keys).select(
            *join_keys, F.col("_source_file").alias(alias)
        )

    def sum_revenue(fact: DataFrame, alias: str) -> DataFrame:
        return (
            semi_join(fact, affected_ids, join_keys)
            .groupBy(join_keys)
            .agg(money_sum("line_revenue").alias(alias))
        )

    records = (
        affected_ids.join(
            get_current_file(remaining.unionByName(backed_out), "old_file"),
            join_keys,
            "left",
        )
        .join(get_current_file(remaining, "current_file"), join_keys, "left")
        .join(sum_revenue(old_fact, "old_revenue"), join_keys, "left")
        .join(
            sum_revenue(warehouse.read("fact_orders"), "new_revenue"), join_keys, "left"
        )
    )
    versions_left_expr = "bigint(NULL)"
    for dimension in VERSIONED_DIMENSIONS:
        if dimension.entity == entity:
            versions = semi_join(
                warehouse.read(dimension.table), affected_ids, join_keys
            )
            records = records.join(
                versions.groupBy(join_keys).count(), join_keys, "left"
            )
            versions_left_expr = "ifnull(count, 0)"
    return records.selectExpr(
        f"'{entity.name}' AS entity_type",
        f"{entity.id_column} AS record_id",
        """CASE
            WHEN old_file <=> current_file THEN 'unchanged'
            WHEN current_file IS NULL THEN 'removed'
            WHEN old_file IS NULL THEN 'restored'
            ELSE 'reverted'
        END AS effect""",
        "current_file",
        f"{versions_left_expr} AS versions_left",
        "ifnull(old_revenue, 0) AS old_revenue",
        "ifnull(new_revenue, 0) AS new_revenue",
    )


def quarantine_backout(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    failure_threshold: int = SMALL_FAILURE_THRESHOLD,
) -> DataFrame:
    """Back files whose failures require quarantine out of the models, and report the effect on each record.

    Each such file is escalated, gets a row in ``quarantine_alerts``, and stays held through later refreshes.
    """
    warehouse = _open_active_warehouse(spark, folder)
    refresh_models(warehouse, as_of, all_marts=True)
    old_fact, previously_held = warehouse.read("fact_orders"), warehouse.read(
        "held_files"
    )
    record_failure_actions(warehouse, failure_threshold)
    quarantined_files = warehouse.read("files_to_quarantine")
    alerts = quarantined_files.withColumn("raised_at", F.current_timestamp())
    warehouse.table("quarantine_alerts").append_new(alerts, ["source_file"])
    hold_files(warehouse, quarantined_files)
    refresh_models(warehouse, as_of)

    remaining = get_released_history(warehouse)
    backed_out = {
        entity: get_history_for_files(warehouse, entity, quarantined_files)
        for entity in ENTITIES
    }
    if not previously_held.join(quarantined_files, "source_file").isEmpty():
        # The stored fact already excluded files held by an earlier run, so rebuild the baseline with them.
        full_history = {
            entity: remaining[entity].unionByName(backed_out[entity])
            for entity in ENTITIES
        }
        old_fact = materialize(
            build_fact(
                full_history,
                {d: d.build(full_history[d.entity]) for d in VERSIONED_DIMENSIONS},
            )
        )
    return union_all(
        _summarise_record_impact(warehouse, e, backed_out[e], remaining[e], old_fact)
        for e in ENTITIES
    )
