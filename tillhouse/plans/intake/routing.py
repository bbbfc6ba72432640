"""File routing: copy files byte for byte to validated/ or quarantine/ after validation.

The validation result is logged first, then the file is written, then the routing attempt is logged. A file with
a result but no successful attempt is still pending, so the next run completes an interrupted one.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION, FILES_PER_BATCH
from tillhouse.operators.joins import lookup_join, semi_join, anti_join
from tillhouse.plans.intake.audit import (
    validate_and_log,
    get_file_validation_records,
    read_own_validation_records,
    since_first_arrival,
)
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.loose_files import write_files
from tillhouse.sources.warehouse import Warehouse

SCAN_MODES = ("backfill", "manual", "scheduled")
ALL_PASSED, SOME_FAILED, JOB_FAILED = 0, 1, 2

_DESTINATION_KEY = ["bucket_name", "destination_path"]


def validate_and_route_files(
    warehouse: Warehouse,
    files: FileSet,
    contract: Contract,
    mode: str,
    files_per_task: int = FILES_PER_BATCH,
    check_dates: bool = False,
) -> None:
    """Validate, log and route files. Idempotent: a rerun on the same files opens none of them and adds no records."""
    validate_and_log(warehouse, files, contract, mode, files_per_task, check_dates)
    route_files(warehouse, files)


def route_files(warehouse: Warehouse, files: FileSet) -> None:
    """Copy unrouted ``files`` that have a validation result, and publish load notifications for those that passed."""
    pending_df = materialize(
        _get_unrouted_records(warehouse, files).selectExpr(
            "validation_id",
            "task_id",
            "file_id",
            *_DESTINATION_KEY,
            "'inbox/' || filename AS source_path",
            "if(validation_status = 'PASS', 'passed', 'failed') AS routing_type",
            "superseded",
            "entity_type",
            "arrived_at",
            "file_size_bytes AS size_bytes",
        )
    )

    latest_df = pending_df.where("NOT superseded")
    targets_df = broadcast_if_small(
        latest_df.select(
            "file_id", F.concat_ws("/", *_DESTINATION_KEY).alias("target")
        ).distinct()
    )
    contents_df = files.transform(
        lambda listing_df: listing_df.join(targets_df, "file_id")
    ).read_for_copying()
    to_write_df = contents_df.withColumn(
        "location", warehouse.file_location(F.col("target"))
    ).drop("target")
    written_df = write_files(to_write_df, warehouse.drafts_folder)
    write_results_df = materialize(
        written_df.select(
            "file_id", "location", "duration_ms", "error_message", "stored_at"
        )
    )

    attempts_df = lookup_join(
        pending_df.select("*", _destination_location(warehouse)),
        write_results_df,
        ["file_id", "location"],
    )
    audit_columns = {
        "routed_at": F.current_timestamp(),
        "success": F.expr("error_message IS NULL"),
        "duration_ms": F.expr("ifnull(duration_ms, 0)"),
    }
    warehouse.table("routing_log").append(
        attempts_df.withColumns(audit_columns).drop("location")
    )
    _publish_load_notifications(warehouse)


def filter_undelivered_files(warehouse: Warehouse, files: FileSet) -> FileSet:
    """Return the ``files`` with no successful routing attempt, whether or not they have been validated."""
    if not warehouse.table("routing_log").version:
        return files
    delivered_df = warehouse.read("routing_log").where("success")
    return files.among(
        broadcast_if_small(
            anti_join(files.listing.select("file_id"), delivered_df, ["file_id"])
        )
    )


def _get_unrouted_records(warehouse: Warehouse, files: FileSet) -> DataFrame:
    """Return the validation records of ``files`` that have no successful routing attempt, with a ``superseded`` flag."""
    records_df = read_own_validation_records(warehouse)
    if not warehouse.table("routing_log").version:
        return with_superseded(
            semi_join(records_df, files.listing, ["file_id"]), records_df
        )
    is_recent = since_first_arrival(files)
    records_df = records_df.where(is_recent)
    file_records_df = semi_join(
        records_df, materialize(files.listing.select("file_id")), ["file_id"]
    )
    unrouted_df = anti_join(
        file_records_df,
        warehouse.read("routing_log").where(is_recent).where("success"),
        ["validation_id"],
    )
    return with_superseded(
        unrouted_df, semi_join(records_df, unrouted_df, _DESTINATION_KEY)
    )


def with_superseded(records_df: DataFrame, all_records_df: DataFrame) -> DataFrame:
    """Add a ``superseded`` flag: true if a later file has the same destination and is stored there instead."""
    latest_df = all_records_df.groupBy(*_DESTINATION_KEY).agg(
        F.expr("max(struct(arrived_at, file_id)).file_id AS _holder")
    )
    return (
        lookup_join(records_df, latest_df, _DESTINATION_KEY)
        .withColumn("superseded", F.expr("file_id <> _holder"))
        .drop("_holder")
    )


def _destination_location(warehouse: Warehouse) -> Column:
    return warehouse.file_location(F.concat_ws("/", *_DESTINATION_KEY)).alias(
        "location"
    )


def _get_delivered_ids(warehouse: Warehouse) -> DataFrame:
    return (
        warehouse.read("routing_log")
        .where("success AND file_id IS NOT NULL")
        .select("validation_id")
    )


def _publish_load_notifications(warehouse: Warehouse) -> None:
    """Append the notifications that downstream loads consume. Failed files never produce one."""
    notifications_table = warehouse.table("validated_notices")
    routing_log = warehouse.table("routing_log")
    backlog = Backlog(notifications_table, [routing_log])
    delivered_df = backlog.changes(routing_log).where(
        "success AND routing_type = 'passed'"
    )
    notifications_table.append(
        delivered_df.selectExpr(
            "validation_id",
            "entity_type",
            "bucket_name || '/' || destination_path AS source_file",
            "file_id",
            "size_bytes",
            "arrived_at",
            "routed_at",
        ),
        backlog.marks,
    )


def read_quarantined_files(warehouse: Warehouse, rejections_df: DataFrame) -> FileSet:
    """Read the files referenced by FAIL records back from quarantine, under their original names.

    Quarantine keeps only the latest file with each name, so earlier ones are read from the inbox.
    """
    quarantined_df = (
        with_superseded(rejections_df, read_own_validation_records(warehouse))
        .where("NOT superseded")
        .join(_get_delivered_ids(warehouse), "validation_id", "left_semi")
        .withColumnRenamed("file_size_bytes", "size_bytes")
        .select(
            "file_id",
            "bucket_name",
            "filename",
            "arrived_at",
            "size_bytes",
            _destination_location(warehouse),
        )
    )
    rejected_files = warehouse.source.inbox().among(
        broadcast_if_small(rejections_df.select("file_id"))
    )
    return rejected_files.overlaid(materialize(quarantined_df))


def recheck_quarantine(
    warehouse: Warehouse, contract_version: int, rejected_under: int
) -> DataFrame:
    """Revalidate and route files rejected under one contract using another, and return their original FAIL records.

    Inbox files that have never been validated are first validated against the old contract.
    """
    source = warehouse.source
    inbox = unvalidated_files = source.inbox()
    if warehouse.table("validation_log").version:
        unvalidated_files = inbox.without(read_own_validation_records(warehouse))
    validate_and_log(
        warehouse, unvalidated_files, source.contract(rejected_under), "backfill"
    )
    route_files(warehouse, inbox)

    rejections_df = get_file_validation_records(warehouse, rejected_under).where(
        "validation_status = 'FAIL'"
    )
    validate_and_route_files(
        warehouse,
        read_quarantined_files(warehouse, rejections_df),
        source.contract(contract_version),
        "reprocess",
    )
    return rejections_df


def scan_exit_code(routed: DataFrame) -> int:
    """Return the exit code for a result of :func:`inbox_backfill_route`."""
    return (
        ALL_PASSED
        if routed.where("routing_type <> 'passed'").isEmpty()
        else SOME_FAILED
    )


def inbox_backfill_route(
    spark: SparkSession,
    folder: str,
    mode: str = "backfill",
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Scan the whole inbox and route each file to validated/ or quarantine/, with an audit trail.

    ``routing_type`` is ``error`` for a valid file that could not be written; the next scan retries it.
    """
    if mode not in SCAN_MODES:
        raise ValueError(f"mode must be one of {', '.join(SCAN_MODES)}")
    warehouse = Warehouse.open(spark, folder)
    inbox = warehouse.source.inbox()
    validate_and_route_files(
        warehouse, inbox, warehouse.source.contract(contract_version), mode
    )

    scanned_df = get_file_validation_records(warehouse, contract_version).join(
        inbox.listing, "file_id", "left_semi"
    )
    delivered_df = _get_delivered_ids(warehouse).withColumn("delivered", F.lit(True))
    return (
        with_superseded(scanned_df, read_own_validation_records(warehouse))
        .join(delivered_df, "validation_id", "left")
        .selectExpr(
            "file_id",
            "bucket_name",
            "CASE WHEN validation_status = 'FAIL' THEN 'failed' WHEN delivered THEN 'passed'"
            " ELSE 'error' END AS routing_type",
            "destination_path",
            "superseded",
        )
    )


def quarantine_reprocess(
    spark: SparkSession,
    folder: str,
    contract_version: int = ACTIVE_CONTRACT_VERSION + 1,
    rejected_under: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Revalidate quarantined files after a contract change and release those that now pass."""
    warehouse = Warehouse.open(spark, folder)
    rejections_df = recheck_quarantine(warehouse, contract_version, rejected_under)
    return (
        rejections_df.selectExpr("file_id", "failed_check AS first_failed_check")
        .join(get_file_validation_records(warehouse, contract_version), "file_id")
        .selectExpr(
            "file_id",
            "first_failed_check",
            "failed_checks",
            "validation_status = 'PASS' AS released",
            "destination_path",
        )
    )
