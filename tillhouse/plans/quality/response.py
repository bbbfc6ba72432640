"""Assertion failure handling: retry once, quarantine the file, or escalate for manual review."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.operators.joins import lookup_join
from tillhouse.plans.operations.logs import distinct_failures, distinct_runs
from tillhouse.plans.star.holds import hold_files
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse

SMALL_FAILURE_THRESHOLD = 100


def decide_failure_actions(
    failures: DataFrame, runs: DataFrame, row_threshold: int = SMALL_FAILURE_THRESHOLD
) -> DataFrame:
    """Return each failure with its source file and the ``action`` to take.

    A few orphaned rows suggest a late-arriving parent file, so one retry is allowed per file.
    Many null ids suggest a corrupt export, which is quarantined. Any failure that is not retried is escalated.
    """
    columns = (
        "assertion_name",
        "entity_type",
        "failed_row_count",
        "execution_time",
        "run_id",
    )
    failures_with_files = lookup_join(
        distinct_failures(failures, *columns),
        distinct_runs(runs, "source_file"),
        ["run_id"],
    )
    group_keys = ["assertion_name", "source_file"]
    first_failures = failures_with_files.groupBy(*group_keys).agg(
        F.expr("min(struct(execution_time, assertion_id)).assertion_id AS first_id")
    )
    action_expr = f"""CASE
        WHEN startswith(assertion_name, 'assert_referential_integrity')
            AND failed_row_count <= {row_threshold} AND NOT is_repeat THEN 'retry'
        WHEN startswith(assertion_name, 'assert_no_null')
            AND failed_row_count > {row_threshold} THEN 'quarantine_and_escalate'
        ELSE 'escalate'
    END"""
    return (
        lookup_join(failures_with_files, first_failures, group_keys)
        .withColumn("is_repeat", F.expr("ifnull(assertion_id <> first_id, false)"))
        .withColumn("action", F.expr(action_expr))
        .drop("first_id")
    )


def escalate(warehouse: Warehouse, decisions: DataFrame) -> None:
    """Append failures from :func:`decide_failure_actions` to ``escalations``, skipping any already recorded."""
    escalations = decisions.withColumn("escalated_at", F.current_timestamp())
    warehouse.table("escalations").append_new(escalations, ["assertion_id"])


def record_failure_actions(
    warehouse: Warehouse, row_threshold: int = SMALL_FAILURE_THRESHOLD
) -> DataFrame:
    """Return the action for each recorded failure, after appending to ``escalations`` and ``files_to_quarantine``."""
    decisions = materialize(
        decide_failure_actions(
            warehouse.read("quality_failures"),
            warehouse.read("ingestion_log"),
            row_threshold,
        )
    )
    escalate(warehouse, decisions.where("action <> 'retry'"))
    files_to_quarantine = decisions.where("action = 'quarantine_and_escalate'").dropna(
        subset="source_file"
    )
    warehouse.table("files_to_quarantine").append_new(
        files_to_quarantine.select("source_file").distinct(), ["source_file"]
    )
    return decisions


def assertion_failure_response(
    spark: SparkSession,
    folder: str,
    row_threshold: int = SMALL_FAILURE_THRESHOLD,
    hold: bool = False,
) -> DataFrame:
    """Choose an action for every recorded assertion failure, and write the escalations and files to quarantine.

    If ``hold`` is true, the next refresh removes those files' rows from the star schema.
    """
    warehouse = Warehouse.open(spark, folder)
    decisions = record_failure_actions(warehouse, row_threshold)
    if hold:
        hold_files(warehouse, warehouse.read("files_to_quarantine"))
    return decisions.select(
        "assertion_id", "assertion_name", "source_file", "is_repeat", "action"
    )
