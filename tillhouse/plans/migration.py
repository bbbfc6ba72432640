"""Schema migration to a new contract version, preserving history."""

import operator
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION, ENTITIES, Entity
from tillhouse.functions.casts import SPARK_TYPES
from tillhouse.functions.file_names import with_partition_values
from tillhouse.operators.history import latest
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.curated.loading import (
    append_pending_files,
    build_file_runs,
    finish_load,
)
from tillhouse.plans.curated.lookups import MODEL_COLUMNS
from tillhouse.plans.intake.audit import get_file_validation_records
from tillhouse.plans.intake.routing import recheck_quarantine
from tillhouse.plans.models import refresh_models
from tillhouse.plans.refresh import run_load_assertions
from tillhouse.session import broadcast_if_small, run_concurrently
from tillhouse.sources.contracts import Contract, ContractColumn
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.warehouse import Warehouse


@dataclass(frozen=True)
class ColumnChange:
    """A column in the new contract and its source column in the old contract, if any."""

    new: ContractColumn
    old: ContractColumn | None

    @property
    def kind(self) -> str:
        if self.old is None:
            return "added"
        return "kept" if self.old.name == self.new.name else "renamed"


def diff_contract_columns(
    old_contract: Contract, new_contract: Contract, entity: Entity
) -> list[ColumnChange]:
    """Map new columns to old ones. A new name at a dropped column's position is a rename; otherwise an addition."""
    old_columns = old_contract.columns(entity.name)
    new_columns = new_contract.columns(entity.name)
    new_names = {column.name for column in new_columns}
    old_by_name = {column.name: column for column in old_columns}
    dropped = {
        i: column
        for i, column in enumerate(old_columns)
        if column.name not in new_names
    }
    if missing := [
        column.name
        for column in dropped.values()
        if column.name in MODEL_COLUMNS[entity]
    ]:
        raise ValueError(
            f"contract version {new_contract.version} lacks {', '.join(missing)}, which the models need"
        )
    return [
        ColumnChange(column, old_by_name.get(column.name, dropped.get(i)))
        for i, column in enumerate(new_columns)
    ]


def migrate_table(
    warehouse: Warehouse, entity: Entity, changes: list[ColumnChange]
) -> None:
    """Apply schema changes to a curated table. Only renames and type changes require rewriting the data."""
    table = warehouse.table(entity.curated_table)
    history = warehouse.history(entity)
    renames = {
        c.old.name: c.new.name
        for c in changes
        if c.old and c.new.name not in history.columns
    }
    migrated = history.withColumnsRenamed(renames)
    old_types = dict(migrated.dtypes)
    new_types = {c.new.name: SPARK_TYPES[c.new.data_type] for c in changes}
    additions = {
        name: F.lit(None).cast(dtype)
        for name, dtype in new_types.items()
        if name not in old_types
    }
    casts = {
        name: F.col(name).try_cast(dtype)
        for name, dtype in new_types.items()
        if old_types.get(name, dtype) != dtype
    }
    migrated = migrated.withColumns(additions | casts)
    if renames or casts:
        table.overwrite(migrated, table.marks)
    elif additions:
        table.append(migrated.limit(0))


def _revalidate_rejected_files(
    warehouse: Warehouse, rejections: DataFrame, contract: Contract
) -> FileSet:
    """Return the rejected files that pass validation under ``contract``, keeping the latest per destination.

    They are read from the inbox because an old-contract file may occupy the same path in the validated area.
    """
    passed = get_file_validation_records(warehouse, contract.version).where(
        "validation_status = 'PASS'"
    )
    revalidated = passed.join(rejections, "file_id", "left_semi").withColumn(
        "source_file", F.concat_ws("/", "bucket_name", "destination_path")
    )
    latest_files = broadcast_if_small(
        latest(revalidated, ["source_file"], ["arrived_at", "file_id"]).selectExpr(
            "file_id", "source_file", "arrived_at AS validated_at", "validation_id"
        )
    )
    files = warehouse.source.inbox().transform(
        lambda inbox: with_partition_values(inbox.join(latest_files, "file_id"))
    )
    return FileSet(
        "source_file", files.packed, files.loose, needs_spreading=files.needs_spreading
    )


def _build_column_report(
    history: DataFrame,
    entity: Entity,
    changes: list[ColumnChange],
    loaded_files: DataFrame,
) -> DataFrame:
    """Count rows and non-null values per column, separately for existing data and data from ``loaded_files``.

    Columns are projected to not-null flags at scan time to avoid copying or shuffling values just to count them.
    """
    is_new = F.isnotnull("_is_new")

    def sum_if(count_column: str, condition: Column) -> Column:
        return F.ifnull(F.sum(F.when(condition, F.col(count_column))), F.lit(0))

    def build_entry(change: ColumnChange) -> Column:
        return F.struct(
            F.lit(entity.name).alias("entity_type"),
            F.lit(change.new.name).alias("column_name"),
            F.lit(change.kind).alias("change"),
            F.lit(change.old and change.old.name).cast("string").alias("old_name"),
            sum_if("_rows", ~is_new).alias("old_rows"),
            sum_if("_rows", is_new).alias("new_rows"),
            sum_if(change.new.name, ~is_new).alias("old_values"),
            sum_if(change.new.name, is_new).alias("new_values"),
        )

    columns = list(dict.fromkeys(change.new.name for change in changes))
    not_null_flags = history.select(
        "_source_file", *(F.isnotnull(name).cast("int").alias(name) for name in columns)
    )
    joined = lookup_join(
        not_null_flags,
        loaded_files.selectExpr("source_file AS _source_file", "true AS _is_new"),
        ["_source_file"],
    )
    counts = joined.groupBy("_is_new").agg(
        F.count("*").alias("_rows"), *(F.sum(name).alias(name) for name in columns)
    )
    return counts.select(F.array(*map(build_entry, changes)).alias("entries")).select(
        F.inline("entries")
    )


def contract_migration(
    spark: SparkSession,
    folder: str,
    from_version: int = ACTIVE_CONTRACT_VERSION,
    to_version: int = ACTIVE_CONTRACT_VERSION + 1,
    as_of: date | None = None,
) -> DataFrame:
    """Migrate curated tables to a new contract, load quarantined files that now pass, and return a per-column report.

    Assertion failures are logged but non-blocking, and the models are refreshed. Columns dropped from the new
    contract remain in the tables. Subsequent loads should specify the new version.
    """
    warehouse = Warehouse.open(spark, folder)
    old_contract, new_contract = map(
        warehouse.source.contract, (from_version, to_version)
    )
    changes = {
        e: diff_contract_columns(old_contract, new_contract, e)
        for e in ENTITIES
        if new_contract.columns(e.name)
    }
    migration_tasks = (
        partial(migrate_table, warehouse, entity, columns)
        for entity, columns in changes.items()
    )
    revalidation_task = partial(recheck_quarantine, warehouse, to_version, from_version)
    rejections, *_ = run_concurrently(
        spark, operator.call, [revalidation_task, *migration_tasks]
    )

    job_name = f"migration_to_{to_version}"
    load = append_pending_files(
        warehouse,
        _revalidate_rejected_files(warehouse, rejections, new_contract),
        new_contract,
    )
    finish_load(
        warehouse,
        load,
        job_name,
        build_file_runs(load),
        run_load_assertions(warehouse, load)[1],
    )
    refresh_models(warehouse, as_of, all_marts=True)

    runs = warehouse.read("ingestion_log").where(
        F.col("job_name").startswith(f"{job_name}_")
    )
    loaded_files = broadcast_if_small(runs.select("source_file").distinct())
    return union_all(
        _build_column_report(warehouse.history(e), e, columns, loaded_files)
        for e, columns in changes.items()
    )
