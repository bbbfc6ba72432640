"""Streaming log monitors that alert on rejected files and track the load latency of accepted delta files."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import FILES_PER_BATCH
from tillhouse.functions.times import seconds_between
from tillhouse.operators.joins import build_pushdown_filter, semi_join, union_all
from tillhouse.plans.intake.alerts import failure_alerts, raise_alerts
from tillhouse.plans.operations.logs import HAS_LOADED, LATENCY_TARGET_SECONDS
from tillhouse.session import materialize
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import run_stream


def build_latency_events(
    validation_log_df: DataFrame, ingestion_log_df: DataFrame
) -> DataFrame:
    """Return the ``accepted_at`` and ``loaded_at`` events used to measure delta load latency, as separate rows."""
    accepted_df = validation_log_df.where(
        "validation_status = 'PASS' AND load_type = 'delta'"
    )
    loaded_df = ingestion_log_df.where(
        f"{HAS_LOADED} AND validation_id IS NOT NULL AND completed_at IS NOT NULL"
    )
    return union_all(
        [
            accepted_df.selectExpr(
                "validation_id", "entity_type", "validation_timestamp AS accepted_at"
            ),
            loaded_df.selectExpr("validation_id", "completed_at AS loaded_at"),
        ]
    )


def latencies(events_df: DataFrame) -> DataFrame:
    """Compute load latency per file. Using the earliest timestamps handles duplicate and out-of-order events."""
    state_sql = f"""CASE
        WHEN loaded_at IS NULL THEN 'waiting'
        WHEN latency_seconds < {LATENCY_TARGET_SECONDS} THEN 'on_time'
        WHEN accepted_at IS NOT NULL THEN 'late'
    END"""
    return (
        events_df.groupBy("validation_id")
        .agg(
            *(
                F.min(column).alias(column)
                for column in ("entity_type", "accepted_at", "loaded_at")
            )
        )
        .withColumn("latency_seconds", seconds_between("accepted_at", "loaded_at"))
        .withColumn("state", F.expr(state_sql))
    )


def merge_latencies(table: Table, events_df: DataFrame) -> None:
    """Upsert events into the latency table. An early load event is stored until its validation event arrives."""
    if not table.exists:
        table.overwrite(latencies(events_df))
        return
    keys_df = materialize(events_df.select("validation_id").distinct())
    key_filter = build_pushdown_filter(keys_df)
    existing_df = semi_join(table.read(key_filter), keys_df, keys_df.columns)
    table.merge(
        latencies(existing_df.select(events_df.columns).union(events_df)),
        keys_df,
        where=key_filter,
    )


def stream_failure_alerts(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Raise one alert for every rejected file as soon as its validation record appears."""
    warehouse = Warehouse.open(spark, folder)
    table = warehouse.table("failure_alerts")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        raise_alerts(warehouse, warehouse.log_batch("validation_log", batch_df))

    run_stream(
        warehouse,
        "failure_alerts",
        warehouse.log_stream("validation_log", files_per_batch),
        process_batch,
        every,
    )
    return (
        table.read()
        if table.exists
        else failure_alerts(warehouse.read("validation_log").limit(0))
    )


def stream_delta_latency(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
) -> DataFrame:
    """Track the load latency of accepted delta files, and flag those that are late or not yet loaded."""
    warehouse = Warehouse.open(spark, folder)
    table = warehouse.table("delta_latency")
    log_names = ("validation_log", "ingestion_log")

    def process_batch(batch_df: DataFrame, _: int) -> None:
        merge_latencies(
            table,
            build_latency_events(
                *(warehouse.log_batch(name, batch_df) for name in log_names)
            ),
        )

    log_stream = union_all(
        warehouse.log_stream(name, files_per_batch) for name in log_names
    )
    run_stream(warehouse, "delta_latency", log_stream, process_batch, every)
    latency_df = (
        table.read()
        if table.exists
        else latencies(build_latency_events(*map(warehouse.read, log_names)).limit(0))
    )
    return latency_df.dropna(subset="accepted_at").drop("accepted_at")
