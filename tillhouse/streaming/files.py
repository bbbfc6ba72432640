"""Streaming file ingestion: validate incoming files, load the curated tables and refresh the marts."""

from collections.abc import Callable
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    ACTIVE_CONTRACT_VERSION,
    ENTITIES,
    FILES_PER_BATCH,
    Entity,
)
from tillhouse.functions.file_names import with_partition_values
from tillhouse.operators.history import IS_DELETE, LOAD_COLUMNS
from tillhouse.operators.joins import union_all
from tillhouse.plans.curated.loading import load_files
from tillhouse.plans.curated.validated_area import list_routed_files
from tillhouse.plans.intake.audit import get_file_validation_records
from tillhouse.plans.intake.routing import (
    validate_and_route_files,
    filter_undelivered_files,
)
from tillhouse.plans.marts.revenue import read_revenue_mart
from tillhouse.plans.models import refresh_models
from tillhouse.plans.refresh import carry_through
from tillhouse.session import create_literal_df
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.source_folder import inbox_file_set, validated_file_set
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import run_stream


def stream_validated_files(
    warehouse: Warehouse,
    name: str,
    process_files: Callable[[FileSet], object],
    files_per_batch: int,
    every: str | None,
) -> None:
    """Call ``process_files`` on each micro-batch of validated files from the source and ``validated_notices``."""
    source_stream = warehouse.source.validated_stream(files_per_batch)
    notification_stream = warehouse.log_stream("validated_notices", files_per_batch)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        files = validated_file_set(
            batch_df.dropna(subset="source_file").select(source_stream.columns)
        )
        if (
            notifications_df := warehouse.log_batch("validated_notices", batch_df)
        ) is not None:
            files = files.overlaid(list_routed_files(warehouse, notifications_df))
        process_files(files.transform(with_partition_values))

    run_stream(
        warehouse,
        name,
        union_all([source_stream, notification_stream]),
        process_batch,
        every,
    )


def compute_file_stats(history_df: DataFrame, entity: Entity) -> DataFrame:
    """Count a curated table's rows, distinct IDs, deletes and base-column nulls per source file."""
    null_count_sql = " + ".join(
        f"int(`{column}` IS NULL)" for column in history_df.drop(*LOAD_COLUMNS).columns
    )
    return history_df.groupBy(
        F.col("_source_file").alias("source_file"),
        F.lit(entity.name).alias("entity_type"),
        "load_type",
    ).agg(
        F.expr("count(*) AS row_count"),
        F.expr(f"count(DISTINCT {entity.id_column}) AS distinct_ids"),
        F.expr(f"count_if({IS_DELETE}) AS delete_rows"),
        F.expr(f"sum({null_count_sql}) AS null_values"),
    )


def inbox_stream_gate(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Validate and route inbox files as they arrive, and return the validation log.

    Files are logged in tasks of at most ``files_per_batch``, even if a packed inbox delivers more at once.
    Standalone files that Spark's file source skips are found by listing the inbox.
    """
    warehouse = Warehouse.open(spark, folder)
    contract = warehouse.source.contract(contract_version)

    def process_batch(batch_df: DataFrame, _: int) -> None:
        validate_and_route_files(
            warehouse, inbox_file_set(batch_df), contract, "stream", files_per_batch
        )

    def process_missed_files() -> None:
        if not warehouse.source.has("inbox_files"):
            missed_files = filter_undelivered_files(warehouse, warehouse.source.inbox())
            if missed_files.listing.count():
                validate_and_route_files(
                    warehouse, missed_files, contract, "stream", files_per_batch
                )

    inbox_stream = warehouse.source.inbox_stream(files_per_batch)
    run_stream(
        warehouse,
        "inbox_gate",
        inbox_stream,
        process_batch,
        every,
        process_missed_files,
    )
    if not warehouse.table("validation_log").version:
        process_batch(create_literal_df(spark, [], inbox_stream.schema), 0)
    return get_file_validation_records(warehouse, contract_version).select(
        "file_id",
        "validation_status",
        "failed_check",
        "destination_path",
        "file_size_bytes",
    )


def curated_stream_append(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Append validated files to the curated tables as they arrive, and return per-file statistics."""
    warehouse = Warehouse.open(spark, folder, imported=())
    load = partial(
        load_files,
        warehouse,
        contract=warehouse.source.contract(contract_version),
        job="stream_append",
    )
    stream_validated_files(warehouse, "curated_append", load, files_per_batch, every)
    return union_all(
        compute_file_stats(warehouse.history(entity), entity) for entity in ENTITIES
    )


def stream_delta_refresh(
    spark: SparkSession,
    folder: str,
    files_per_batch: int = FILES_PER_BATCH,
    every: str | None = None,
    as_of: date | None = None,
    stop_on_failure: bool | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Load validated files as they arrive, run data quality checks, and refresh the star schema and revenue mart."""
    warehouse = Warehouse.open(spark, folder)
    contract = warehouse.source.contract(contract_version)
    refresh = partial(
        carry_through,
        warehouse,
        contract=contract,
        as_of=as_of,
        stop_on_failure=stop_on_failure,
    )
    stream_validated_files(warehouse, "delta_refresh", refresh, files_per_batch, every)
    refresh_models(warehouse, as_of)
    return read_revenue_mart(warehouse)
