"""Event-driven ingestion: process the task batches produced by draining the notification queue."""

import time

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION, FILES_PER_BATCH
from tillhouse.operators.history import latest
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.intake.audit import (
    read_own_validation_records,
    log_validation_results,
)
from tillhouse.plans.intake.gate import validate_file_set, validate_files
from tillhouse.plans.intake.notices import drain_queue, read_tasks
from tillhouse.plans.intake.routing import ALL_PASSED, SOME_FAILED, route_files
from tillhouse.plans.operations.gate_reports import build_batch_records
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.sources.contracts import Contract
from tillhouse.sources.warehouse import Warehouse

_FILE_KEY = ["bucket_name", "filename"]


def process_tasks(
    warehouse: Warehouse, tasks_df: DataFrame, contract: Contract
) -> None:
    """Validate, log and route the files of all pending tasks together, and mark each task done with a batch record.

    Every message gets its own validation record, but a file referenced by multiple messages is read only once.
    """
    task_log = warehouse.table("task_log")
    inbox = warehouse.source.inbox()
    tasks_df = tasks_df.withColumnRenamed("batch_id", "task_id")
    if task_log.exists:
        tasks_df = tasks_df.join(task_log.read(), "task_id", "left_anti")
    messages_df = tasks_df.selectExpr("task_id", "batch_no", "inline(files)").drop(
        "size_bytes", "arrived_at"
    )
    latest_files_df = latest(inbox.listing, _FILE_KEY, ["arrived_at", "file_id"])
    notified_df = materialize(lookup_join(messages_df, latest_files_df, _FILE_KEY))

    start_time = time.monotonic()
    files = inbox.among(broadcast_if_small(notified_df.select("file_id").distinct()))
    matched_results_df = lookup_join(
        notified_df.select("task_id", "message_id", "file_id"),
        materialize(validate_file_set(files, contract)),
        ["file_id"],
        "inner",
    )
    missing_files_df = notified_df.where("file_id IS NULL").withColumn(
        "content", F.expr("binary(NULL)")
    )
    results_df = matched_results_df.unionByName(
        validate_files(missing_files_df, contract).select(matched_results_df.columns)
    )
    log_validation_results(warehouse, results_df, ["message_id"], start_time)
    route_files(warehouse, files)

    records_df = read_own_validation_records(warehouse).join(
        notified_df.select("message_id", "batch_no"), "message_id"
    )
    summary_df = build_batch_records(
        records_df,
        batch_no=F.max("batch_no"),
        missing_files=F.expr("count_if(file_id IS NULL)"),
    )
    task_log.append(
        summary_df.withColumn(
            "exit_code", F.expr(f"if(failed_files = 0, {ALL_PASSED}, {SOME_FAILED})")
        )
    )


def tasks_exit_code(batches: DataFrame) -> int:
    """Return the most severe exit code in a result of :func:`task_batch_validate`."""
    return batches.agg(F.max("exit_code")).first()[0] or ALL_PASSED


def task_batch_validate(
    spark: SparkSession,
    folder: str,
    batch_size: int = FILES_PER_BATCH,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Drain the queue, validate and route every file it references, and return a summary of each task batch."""
    warehouse = Warehouse.open(spark, folder)
    drain_queue(warehouse, batch_size)
    process_tasks(
        warehouse, read_tasks(warehouse), warehouse.source.contract(contract_version)
    )
    return warehouse.read("task_log").select(
        "batch_no",
        "total_files",
        "successful_files",
        "failed_files",
        "missing_files",
        "success_rate_percent",
        "entity_types_processed",
        "exit_code",
    )
