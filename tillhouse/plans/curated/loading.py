"""Exactly-once loading of validated files into the curated tables.

The ``loaded_files`` ledger tracks completed files, so pending ones can be found without scanning
the history. It is written last, by :func:`finish_load`. Until then a load can be safely rerun: rows
it already appended are detected and reused, and its other records are not duplicated.
"""

import operator
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import UTC, date, datetime
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    ACTIVE_CONTRACT_VERSION,
    CUSTOMERS,
    ENTITIES,
    ENTITY_NAMES,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    Entity,
    get_entities_by_name,
)
from tillhouse.functions import csv_text
from tillhouse.operators.history import IS_DELETE
from tillhouse.operators.joins import anti_join, union_all
from tillhouse.plans.curated.text_tables import (
    HAS_EXPECTED_FIELD_COUNT,
    REJECTED_LINE_COLUMNS,
    count_fields_per_line,
    read_typed_rows,
)
from tillhouse.plans.curated.validated_area import validated_files
from tillhouse.session import broadcast_if_small, materialize, run_concurrently
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

DEFAULT_DELTA_DATE = date(2026, 4, 2)


@dataclass(frozen=True)
class Load:
    """The result of one load into the curated tables.

    ``files`` has one row per file with its size and its appended, rejected and dropped line counts.
    """

    files: DataFrame
    rows: Mapping[Entity, DataFrame]
    started_at: datetime
    replaces_all: bool = False


def file_run_id(source_file: str | Column) -> Column:
    """Return a deterministic run id for a file, so rerunning an interrupted load yields the same id."""
    return F.shiftrightunsigned(F.xxhash64(source_file), 1)


def append_pending_files(
    warehouse: Warehouse,
    files: FileSet,
    contract: Contract,
    entities: Sequence[Entity] = ENTITIES,
) -> Load:
    """Append the ``files`` that have not been loaded yet. Tables with no new files are unchanged.

    Files for entities missing from the contract remain pending.
    """
    started_at = datetime.now(UTC)
    ledger = warehouse.table("loaded_files")
    in_scope = F.col("entity_type").isin(
        [entity.name for entity in entities if contract.columns(entity.name)]
    )
    pending_files = broadcast_if_small(
        _filter_unloaded_files(files.listing, ledger, in_scope)
    )
    files = files.where(in_scope).among(pending_files).stored().measured()

    def append_entity(entity: Entity) -> DataFrame:
        table = warehouse.table(entity.curated_table)
        recovered_rows = table.changes_since(ledger.marks.get(table.name, 0))
        if recovered_rows is None:
            return table.append(read_typed_rows(files, contract, entity)).last_write()
        appended_files = recovered_rows.select(
            F.col("_source_file").alias("source_file")
        ).distinct()
        new_rows = table.append(
            read_typed_rows(
                files.without(broadcast_if_small(appended_files)), contract, entity
            )
        ).last_write()
        return new_rows.unionByName(
            recovered_rows.join(
                pending_files, F.expr("_source_file = source_file"), "left_semi"
            )
        )

    def audit_lines() -> DataFrame:
        line_counts, rejected_lines = _count_lines(files, contract)
        warehouse.table("rejected_lines").append_new(
            rejected_lines, ["source_file", "source_row"]
        )
        return line_counts

    pending_entities = get_entities_by_name(
        row.entity_type
        for row in pending_files.select("entity_type").distinct().collect()
    )
    tasks = [
        audit_lines,
        *(partial(append_entity, entity) for entity in pending_entities),
    ]
    line_counts, *loaded_rows = run_concurrently(warehouse.spark, operator.call, tasks)
    return Load(line_counts, dict(zip(pending_entities, loaded_rows)), started_at)


def _filter_unloaded_files(
    listing: DataFrame, ledger: Table, in_scope: Column
) -> DataFrame:
    candidate_files = listing.where(in_scope).select("entity_type", "source_file")
    if not ledger.exists:
        return candidate_files
    return anti_join(
        candidate_files,
        ledger.read(in_scope),
        candidate_files.columns,
        ledger.layout.order,
    )


def overwrite_from_files(
    warehouse: Warehouse, files: FileSet, contract: Contract
) -> Load:
    """Overwrite the curated tables with the rows of ``files``, writing parent tables first."""
    started_at = datetime.now(UTC)
    contract_entities = [name for name in ENTITY_NAMES if contract.columns(name)]
    files = files.where(F.col("entity_type").isin(contract_entities)).measured()
    line_counts, rejected_lines = _count_lines(files, contract)
    warehouse.table("rejected_lines").overwrite(rejected_lines)
    loaded_rows = {}
    for entity in ENTITIES:
        typed_rows = (
            read_typed_rows(files, contract, entity)
            if entity.name in contract_entities
            else warehouse.history(entity).limit(0)
        )
        loaded_rows[entity] = (
            warehouse.table(entity.curated_table).overwrite(typed_rows).read()
        )
    return Load(line_counts, loaded_rows, started_at, replaces_all=True)


def _count_lines(files: FileSet, contract: Contract) -> tuple[DataFrame, DataFrame]:
    """Return per-file line counts and the lines with the wrong field count, in one pass over the files."""
    file_columns = [
        "entity_type",
        "load_type",
        "validation_id",
        "content_bytes",
        "data_lines",
    ]
    lines = count_fields_per_line(
        files, contract, *file_columns, outer=True
    ).withColumns(
        {
            "is_rejected": ~F.expr(HAS_EXPECTED_FIELD_COUNT),
            "is_dropped": csv_text.all_fields_empty(F.col("line"))
            & F.expr(HAS_EXPECTED_FIELD_COUNT),
        }
    )
    # Keep only rejected and dropped lines, plus each file's first line so that every file appears in the counts.
    audited_lines = materialize(
        lines.where("ifnull(line_number, 1) = 1 OR is_rejected OR is_dropped")
    )
    line_counts = (
        audited_lines.groupBy("source_file", *file_columns)
        .agg(
            F.count_if("is_rejected").alias("rows_rejected"),
            F.count_if("is_dropped").alias("rows_dropped"),
        )
        .withColumn(
            "rows_appended", F.expr("data_lines - rows_rejected - rows_dropped")
        )
    )
    return line_counts, audited_lines.where("is_rejected").selectExpr(
        *REJECTED_LINE_COLUMNS
    )


def build_file_runs(load: Load) -> DataFrame:
    """Build one run record per file in the load."""
    return load.files.withColumn("run_id", file_run_id("source_file"))


def finish_load(
    warehouse: Warehouse,
    load: Load,
    job: str,
    runs: DataFrame,
    failures: DataFrame | None = None,
    held_back: bool = False,
) -> None:
    """Log the ``runs`` and mark the files as loaded."""
    log_runs(warehouse, job, runs, load.started_at, failures, held_back)
    _mark_files_loaded(warehouse, load)


def log_runs(
    warehouse: Warehouse,
    job: str,
    runs: DataFrame,
    started_at: datetime,
    failures: DataFrame | None = None,
    held_back: bool = False,
) -> None:
    """Append ``runs`` to the ingestion log, skipping any that are already logged.

    A run with records in ``failures`` is FAILED if its rows are ``held_back``, and otherwise PARTIAL.
    """
    failure_status = "FAILED" if held_back else "PARTIAL"
    if failures is None:
        runs = runs.withColumn("error_message", F.expr("string(NULL)"))
    else:
        message = F.expr(
            "'Failed ' || array_join(sort_array(collect_set(assertion_name)), ', ')"
        )
        runs = runs.join(
            failures.groupBy("run_id").agg(message.alias("error_message")),
            "run_id",
            "left",
        )
    records = runs.withColumn("started_at", F.lit(started_at)).selectExpr(
        "run_id",
        f"'{job}_' || entity_type AS job_name",
        "entity_type",
        "load_type",
        "validation_id",
        "source_file",
        "rows_appended AS rows_processed",
        "content_bytes AS bytes_processed",
        "(unix_micros(current_timestamp()) - unix_micros(started_at)) / 1e6 AS duration_seconds",
        f"if(error_message IS NULL, 'SUCCESS', '{failure_status}') AS status",
        "started_at",
        "current_timestamp() AS completed_at",
        "error_message",
    )
    warehouse.table("ingestion_log").append_new(records, ["run_id"])


def _mark_files_loaded(warehouse: Warehouse, load: Load) -> None:
    ledger = warehouse.table("loaded_files")
    loaded_files = load.files.select("entity_type", "source_file")
    watermarks = {
        entity.curated_table: warehouse.table(entity.curated_table).version
        for entity in load.rows
    }
    if load.replaces_all:
        ledger.overwrite(loaded_files, watermarks)
        return
    # Include files appended by an interrupted load with a different scope, since the watermarks advance past them.
    appended_files = [
        warehouse.table(entity.curated_table)
        .changes_since(ledger.marks.get(entity.curated_table, 0))
        .selectExpr(f"'{entity.name}' AS entity_type", "_source_file AS source_file")
        for entity in load.rows
        if watermarks[entity.curated_table]
        > ledger.marks.get(entity.curated_table, 0) + 1
    ]
    ledger.append(union_all([loaded_files, *appended_files]).distinct(), watermarks)
    if ledger.reads_seed and (warehouse.is_lasting or ledger.version > 1):
        # More loads will follow, so compact now to avoid rescanning the imported history each time.
        ledger.compact()


def load_files(
    warehouse: Warehouse,
    files: FileSet,
    contract: Contract,
    job: str,
    entities: Sequence[Entity] = ENTITIES,
) -> Load:
    """Append pending files and log a run for each, without running assertions."""
    load = append_pending_files(warehouse, files, contract, entities)
    finish_load(warehouse, load, job, build_file_runs(load))
    return load


def _load_curated_entity(
    spark: SparkSession, folder: str, entity: Entity, contract_version: int
) -> DataFrame:
    warehouse = Warehouse.open(spark, folder)
    contract = warehouse.source.contract(contract_version)
    load = load_files(
        warehouse, validated_files(warehouse), contract, "curate", [entity]
    )
    return (
        load.rows[entity] if entity in load.rows else warehouse.history(entity).limit(0)
    )


def curate_customers(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Append pending customer files to the curated history and return the new rows."""
    return _load_curated_entity(spark, folder, CUSTOMERS, contract_version)


def curate_products(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Append pending product files to the curated history and return the new rows."""
    return _load_curated_entity(spark, folder, PRODUCTS, contract_version)


def curate_orders(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Append pending order files to the curated history and return the new rows."""
    return _load_curated_entity(spark, folder, ORDERS, contract_version)


def curate_order_items(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Append pending order item files to the curated history and return the new rows."""
    return _load_curated_entity(spark, folder, ORDER_ITEMS, contract_version)


def curated_delta_load(
    spark: SparkSession,
    folder: str,
    day: date = DEFAULT_DELTA_DATE,
    entities: Sequence[str] = ENTITY_NAMES,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Load one day's delta partition and return a row count reconciliation for each file in it."""
    warehouse = Warehouse.open(spark, folder)
    files = validated_files(warehouse, "delta", day).where(
        F.col("entity_type").isin(*entities)
    )
    contract = warehouse.source.contract(contract_version)
    load = load_files(
        warehouse, files, contract, "delta_load", get_entities_by_name(entities)
    )

    line_counts = load.files.selectExpr(
        "source_file",
        "rows_appended",
        "rows_rejected",
        "rows_dropped",
        "0L AS rows_deleting",
    )
    deletes = [
        df.where(IS_DELETE).selectExpr(
            "_source_file AS source_file", "1L AS rows_deleting"
        )
        for df in load.rows.values()
    ]
    count_columns = line_counts.columns[1:]
    totals = (
        union_all([line_counts, *deletes])
        .groupBy("source_file")
        .agg(*(F.sum(c).alias(c) for c in count_columns))
    )
    return (
        files.listing.join(totals, "source_file", "left")
        .selectExpr(
            "source_file",
            "entity_type",
            "rows_appended IS NULL AS already_loaded",
            *count_columns,
        )
        .fillna(0)
    )
