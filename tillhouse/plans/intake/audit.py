"""The append-only validation log, with one record per file validation."""

import logging
import time
import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from datetime import UTC, datetime

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse import __version__
from tillhouse.entities import ACTIVE_CONTRACT_VERSION, FILES_PER_BATCH
from tillhouse.operators.history import latest
from tillhouse.operators.joins import anti_join
from tillhouse.operators.ranking import with_row_number
from tillhouse.plans.intake.gate import validate_file_set
from tillhouse.session import broadcast_if_small
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

PROCESSOR_NAME = "tillhouse-gate"


@dataclass(frozen=True)
class ValidationCounts:
    """Counts of the PASS and FAIL records written by a run."""

    passed: int
    failed: int


def since_first_arrival(files: FileSet) -> Column:
    """Build a predicate for log records with ``arrived_at`` at or after the earliest arrival in ``files``.

    Logs are written roughly in arrival order, so a batch of new files can skip nearly all existing records.
    """
    min_arrival_micros = files.listing.selectExpr(
        "ifnull(unix_micros(min(arrived_at)), 0)"
    ).first()[0]
    return F.col("arrived_at") >= F.timestamp_micros(F.lit(min_arrival_micros))


def filter_unvalidated_files(
    warehouse: Warehouse, files: FileSet, contract: Contract
) -> FileSet:
    """Return the files with no validation record for this contract version, without reading their contents."""
    if not warehouse.table("validation_log").version:
        return files
    records_df = (
        read_own_validation_records(warehouse)
        .where(since_first_arrival(files))
        .where(f"contract_version = {contract.version}")
    )
    return files.among(
        broadcast_if_small(
            anti_join(files.listing.select("file_id"), records_df, ["file_id"])
        )
    )


def validate_and_log(
    warehouse: Warehouse,
    files: FileSet,
    contract: Contract,
    mode: str,
    files_per_task: int = FILES_PER_BATCH,
    check_dates: bool = False,
) -> ValidationCounts:
    """Validate all unvalidated files in one pass, and log them as tasks of at most ``files_per_task`` files."""
    start_time = time.monotonic()
    run_id = f"{mode}-{datetime.now(UTC):%Y%m%d-%H%M%S}-{uuid.uuid4().hex[:8]}"
    results_df = validate_file_set(
        filter_unvalidated_files(warehouse, files, contract),
        contract,
        check_dates=check_dates,
    )
    task_results_df = with_row_number(results_df, "_place").selectExpr(
        "*",
        f"'{run_id}-' || ((_place - 1) DIV {files_per_task} + 1) AS task_id",
        "bigint(NULL) AS message_id",
    )
    return _append_validation_records(warehouse, task_results_df, start_time)


def log_validation_results(
    warehouse: Warehouse,
    results_df: DataFrame,
    dedup_keys: Sequence[str],
    start_time: float,
) -> ValidationCounts:
    """Log the results that match no existing record on ``dedup_keys``. Each must already have a ``task_id``."""
    if warehouse.table("validation_log").version:
        results_df = anti_join(
            results_df, read_own_validation_records(warehouse), dedup_keys
        )
    return _append_validation_records(
        warehouse, with_row_number(results_df, "_place"), start_time
    )


def _append_validation_records(
    warehouse: Warehouse, results_df: DataFrame, start_time: float
) -> ValidationCounts:
    """Append results to the log. Files are validated as a batch, so elapsed time is prorated by file size."""
    elapsed_ms = (time.monotonic() - start_time) * 1000
    passed, failed, total_bytes = results_df.selectExpr(
        "count_if(passed)", "count_if(NOT passed)", "sum(size_bytes)"
    ).first()
    validation_log = warehouse.table("validation_log")
    last_number = validation_log.marks.get("last_number", 0)
    numbered_df, last_number = _assign_sequence_numbers(
        results_df, passed + failed, last_number, validation_log.seed
    )
    validation_log.append(
        _to_validation_records(numbered_df, elapsed_ms / (total_bytes or 1)),
        {"last_number": last_number},
    )
    log.info("validation log: %d PASS and %d FAIL records written", passed, failed)
    return ValidationCounts(passed, failed)


def _assign_sequence_numbers(
    results_df: DataFrame,
    row_count: int,
    last_number: int,
    imported_df: DataFrame | None,
) -> tuple[DataFrame, int]:
    """Assign sequential ``_number`` values after ``last_number``, skipping those used in the imported log.

    IDs have only 32 bits, so random or hashed IDs would collide within tens of thousands of files. One pass over
    the log counts used numbers in buckets of doubling size, which bounds the range to search for unused ones.
    Returns the numbered results and the new high-water mark.
    """
    contiguous_result = (
        results_df.withColumn("_number", F.col("_place") + last_number),
        last_number + row_count,
    )
    if imported_df is None or not row_count:
        return contiguous_result
    hex_id_expr = (
        "nullif(regexp_extract(validation_id, '^validation_([0-9a-f]{8})$', 1), '')"
    )
    used_df = imported_df.selectExpr(
        f"bigint(conv({hex_id_expr}, 16, 10)) AS _number"
    ).where(F.col("_number") > last_number)
    bucket_col = F.expr(
        f"length(trim(LEADING '0' FROM bin((_number - {last_number} - 1) DIV {row_count})))"
    )
    used_per_bucket = dict(used_df.groupBy(bucket_col).count().collect())
    if 0 not in used_per_bucket:
        return contiguous_result
    bucket = 0
    range_size = row_count + used_per_bucket[0]
    while row_count << bucket < range_size:
        bucket += 1
        range_size += used_per_bucket.get(bucket, 0)
    candidates_df = results_df.sparkSession.range(
        last_number + 1, last_number + range_size + 1
    ).toDF("_number")
    unused_df = with_row_number(
        candidates_df.join(used_df, "_number", "left_anti"), "_place"
    )
    return results_df.join(unused_df, "_place"), last_number + range_size


def _to_validation_records(results_df: DataFrame, ms_per_byte: float) -> DataFrame:
    return results_df.selectExpr(
        "format_string('validation_%08x', _number) AS validation_id",
        "task_id",
        "message_id",
        "file_id",
        "bucket_name",
        "filename",
        "bucket_name || '/inbox/' || filename AS file_path",
        "arrived_at",
        "size_bytes AS file_size_bytes",
        "entity_type",
        "load_type",
        "batch_id",
        "replace(string(file_date), '-') AS file_date",
        "contract_version",
        "current_timestamp() AS validation_timestamp",
        f"ceil(size_bytes * {ms_per_byte}D) AS processing_time_ms",
        "if(passed, 'PASS', 'FAIL') AS validation_status",
        "failed_check",
        "expected_value",
        "actual_value",
        "error_message",
        "failed_checks",
        "error_details",
        "destination_path",
        f"'{PROCESSOR_NAME}' AS processor",
        f"'{__version__}' AS processor_version",
    )


def read_own_validation_records(warehouse: Warehouse) -> DataFrame:
    """Read the validation records written by this warehouse, excluding imported ones."""
    return warehouse.read("validation_log").where("contract_version IS NOT NULL")


def get_file_validation_records(
    warehouse: Warehouse, contract_version: int
) -> DataFrame:
    """Return the latest record per file for a contract version, deduplicating repeated notifications."""
    records_df = read_own_validation_records(warehouse).where(
        f"contract_version = {contract_version} AND file_id IS NOT NULL"
    )
    return latest(records_df, ["file_id"], ["validation_id"])


def validation_log_append(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Validate the inbox files and log each result with its expected and actual values."""
    warehouse = Warehouse.open(spark, folder)
    validate_and_log(
        warehouse,
        warehouse.source.inbox(),
        warehouse.source.contract(contract_version),
        "audit",
    )
    return get_file_validation_records(warehouse, contract_version).select(
        "file_id",
        "validation_id",
        "file_path",
        "entity_type",
        "load_type",
        "batch_id",
        "file_date",
        "validation_status",
        "failed_check",
        "expected_value",
        "actual_value",
        "error_message",
        "file_size_bytes",
    )
