"""File-level audit trail across validation, ingestion and data quality assertions."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import sorted_set
from tillhouse.operators.joins import union_all
from tillhouse.operators.ranking import top_rows
from tillhouse.plans.operations.logs import (
    HAS_LOADED,
    distinct_checks,
    distinct_failures,
    distinct_runs,
    read_runs_by_file,
)
from tillhouse.sources.warehouse import Warehouse

RECENT_FAILURE_LIMIT = 100


def trace_files(
    validation_log: DataFrame, ingestion_log: DataFrame, quality_failures: DataFrame
) -> DataFrame:
    """Return the run count, failed assertions and overall outcome of each file in the validation log."""
    failures_by_run = quality_failures.groupBy("run_id").agg(
        sorted_set("assertion_name").alias("names"),
        F.max("execution_time").alias("failed_at"),
    )
    load_summary = (
        distinct_runs(
            ingestion_log, "validation_id", "status", "started_at", "completed_at"
        )
        .join(failures_by_run, "run_id", "left")
        .select("*", F.posexplode_outer("names").alias("nth", "assertion_name"))
        .groupBy("validation_id")
        .agg(
            F.expr("count_if(ifnull(nth, 0) = 0) AS runs"),
            F.expr(f"bool_or({HAS_LOADED}) AS loaded"),
            sorted_set("assertion_name").alias("names"),
            F.expr(
                "max(greatest(started_at, completed_at, failed_at)) AS last_run_event"
            ),
        )
    )
    return (
        distinct_checks(
            validation_log,
            "bucket_name",
            "filename",
            "validation_status",
            "validation_timestamp",
        )
        .join(load_summary, "validation_id", "left")
        .selectExpr(
            "validation_id",
            "bucket_name",
            "filename",
            "ifnull(runs, 0) AS run_count",
            "ifnull(names, array()) AS failed_assertions",
            """CASE
                WHEN validation_status <> 'PASS' THEN 'rejected'
                WHEN loaded IS NOT TRUE THEN 'not_loaded'
                WHEN size(names) > 0 THEN 'quality_failed'
                ELSE 'trusted'
            END AS outcome""",
            "greatest(validation_timestamp, last_run_event) AS last_event_at",
        )
    )


def get_latest_failures(
    validation_log: DataFrame, quality_failures: DataFrame, count: int
) -> DataFrame:
    """Return the latest ``count`` file rejections and the latest ``count`` assertion failures, ranked separately."""
    rejections = distinct_checks(
        validation_log.where("validation_status = 'FAIL'"),
        "validation_timestamp",
        "entity_type",
        "failed_check",
        "expected_value",
        "actual_value",
    ).withColumnsRenamed(
        {
            "validation_id": "id",
            "validation_timestamp": "failed_at",
            "failed_check": "check_name",
        }
    )
    assertion_failures = distinct_failures(
        quality_failures,
        "execution_time",
        "entity_type",
        "assertion_name",
        "failed_row_count",
    ).withColumnsRenamed(
        {
            "assertion_id": "id",
            "execution_time": "failed_at",
            "assertion_name": "check_name",
        }
    )
    return union_all(
        top_rows(df, "position", [F.desc("failed_at"), "id"], count).selectExpr(
            f"'{source}' AS source", "*"
        )
        for source, df in (
            ("validation", rejections),
            ("assertion", assertion_failures),
        )
    ).drop("id")


def governance_audit_trail(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each file from validation through its load runs to any assertion failures."""
    warehouse = Warehouse.open(spark, folder)
    return trace_files(
        warehouse.read("validation_log"),
        read_runs_by_file(warehouse),
        warehouse.read("quality_failures"),
    )


def recent_failures(
    spark: SparkSession, folder: str, count: int = RECENT_FAILURE_LIMIT
) -> DataFrame:
    """List the latest file rejections and assertion failures for the operations dashboard."""
    warehouse = Warehouse.open(spark, folder)
    return get_latest_failures(
        warehouse.read("validation_log"), warehouse.read("quality_failures"), count
    )
