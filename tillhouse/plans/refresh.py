"""End-to-end pipelines that load files into the curated tables, run assertions and refresh the marts.

Every step is idempotent: it skips completed work or overwrites it with the same result, so an interrupted
pipeline is safe to rerun. A rebuild or refresh discards its intermediate results as soon as its tables are written.

``stop_on_failure`` blocks model refreshes for any entity that fails an assertion. It is enabled by default in a
persistent warehouse, where disabling it also lets blocked entities catch up. In a working copy it is off by default.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION, ENTITIES, ENTITY_NAMES
from tillhouse.functions.measures import sorted_set
from tillhouse.operators.joins import lookup_join, union_all
from tillhouse.plans.curated.loading import (
    Load,
    append_pending_files,
    file_run_id,
    build_file_runs,
    finish_load,
    overwrite_from_files,
)
from tillhouse.plans.curated.lookups import lookup_history
from tillhouse.plans.curated.validated_area import get_validated_files, validated_files
from tillhouse.plans.intake.alerts import raise_alerts
from tillhouse.plans.intake.audit import read_own_validation_records
from tillhouse.plans.intake.routing import validate_and_route_files
from tillhouse.plans.marts.revenue import diff_revenue_marts, read_revenue_mart
from tillhouse.plans.marts.segments import RFM_SCORES
from tillhouse.plans.models import MODEL_KEYS, refresh_models
from tillhouse.plans.quality import assertions
from tillhouse.plans.quality.rules import (
    REFERENCE_RULES,
    ReferenceRule,
    get_parent_keys,
    get_point_in_time_parent_keys,
)
from tillhouse.plans.quality.scans import scan_changed_tables
from tillhouse.plans.star.fact import refresh_star
from tillhouse.plans.star.holds import clear_holds, hold_files
from tillhouse.session import scratch_scope, create_literal_df
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.warehouse import Warehouse

INITIAL_LOAD_DATE = date(2026, 4, 6)
MARTS_REFRESH_DATE = date(2026, 4, 4)
WAREHOUSE_TABLES = (*(entity.curated_table for entity in ENTITIES), *MODEL_KEYS)


@scratch_scope()
def rebuild_warehouse(
    warehouse: Warehouse,
    files: FileSet,
    contract: Contract,
    job: str,
    as_of: date | None,
    stop_on_failure: bool | None,
) -> None:
    """Overwrite the curated tables from ``files``, run assertions, and rebuild the models.

    All previous state is reset, including entity blocks and file holds.
    """
    should_stop = _should_stop_on_failure(warehouse, stop_on_failure)
    load = overwrite_from_files(warehouse, files, contract)
    clear_holds(warehouse)
    failures, _ = assertions.run_table_assertions(warehouse)
    assertions.set_blocked_entities(
        warehouse, assertions.get_failed_entities(failures) if should_stop else []
    )
    run_files = load.files.select(
        assertions.table_run_id(warehouse).alias("run_id"),
        "validation_id",
        "source_file",
    )
    warehouse.table("run_files").append(run_files)
    finish_load(
        warehouse,
        load,
        job,
        _build_entity_runs(warehouse, load),
        failures,
        held_back=should_stop,
    )
    refresh_models(warehouse, as_of, all_marts=True)


def _should_stop_on_failure(warehouse: Warehouse, stop_on_failure: bool | None) -> bool:
    return warehouse.is_lasting if stop_on_failure is None else stop_on_failure


def _build_entity_runs(warehouse: Warehouse, load: Load) -> DataFrame:
    """Summarize the load as one run record per entity, including entities with no files."""
    all_entities = create_literal_df(
        warehouse.spark, [(name,) for name in ENTITY_NAMES], "entity_type string"
    )
    return (
        union_all([load.files, all_entities])
        .groupBy("entity_type")
        .agg(
            *(
                F.expr(f"ifnull(sum({metric}), 0) AS {metric}")
                for metric in ("rows_appended", "content_bytes")
            )
        )
        .selectExpr(
            "*",
            "'full' AS load_type",
            "string(NULL) AS validation_id",
            "string(NULL) AS source_file",
        )
        .withColumn("run_id", assertions.table_run_id(warehouse))
    )


def run_load_assertions(
    warehouse: Warehouse, load: Load
) -> tuple[DataFrame, DataFrame]:
    """Run assertions on a load, treating each file as a separate run. Return the failing rows and failure records.

    A foreign key is valid if its parent was loaded previously, or arrived in this load no later than the child row.
    """
    loaded_files = load.files.selectExpr("source_file AS _source_file")

    def build_parent_keys(rule: ReferenceRule) -> DataFrame:
        candidates = lookup_history(
            warehouse, rule.parent, load.rows[rule.entity].select(rule.column)
        )
        key_dfs = [
            get_parent_keys(
                lookup_join(candidates, loaded_files, ["_source_file"], "left_anti"),
                rule.parent,
            )
        ]
        if rule.parent in load.rows:
            key_dfs.append(
                get_point_in_time_parent_keys(load.rows[rule.parent], rule.parent)
            )
        return union_all(key_dfs)

    parent_keys = {
        rule.parent: build_parent_keys(rule)
        for rule in REFERENCE_RULES
        if rule.entity in load.rows
    }
    failing_rows = assertions.find_failing_rows(warehouse.spark, load.rows, parent_keys)
    failing_rows = failing_rows.withColumn("run_id", file_run_id("_source_file"))
    run_row_counts = build_file_runs(load).selectExpr(
        "run_id", "rows_appended AS total_row_count"
    )
    return failing_rows, assertions.record_failures(
        warehouse, failing_rows, run_row_counts
    )


@scratch_scope()
def carry_through(
    warehouse: Warehouse,
    files: FileSet,
    contract: Contract,
    as_of: date | None,
    stop_on_failure: bool | None,
) -> None:
    """Load any pending ``files``, run assertions, and merge the new rows into the affected models."""
    should_stop = _should_stop_on_failure(warehouse, stop_on_failure)
    load = append_pending_files(warehouse, files, contract)
    _, failures = run_load_assertions(warehouse, load)
    blocked_entities = (
        [
            *assertions.stopped_entities(warehouse),
            *assertions.get_failed_entities(failures),
        ]
        if should_stop
        else []
    )
    assertions.set_blocked_entities(warehouse, blocked_entities)
    finish_load(
        warehouse,
        load,
        "delta_refresh",
        build_file_runs(load),
        failures,
        held_back=should_stop,
    )
    refresh_models(warehouse, as_of)


def load_and_check_files(
    warehouse: Warehouse, files: FileSet, contract: Contract
) -> tuple[Load, DataFrame]:
    """Load pending files, run assertions, and put failing files on hold. Return the load and its failing rows."""
    load = append_pending_files(warehouse, files, contract)
    failing_rows, failures = run_load_assertions(warehouse, load)
    failing_rows = failing_rows.withColumnRenamed("_source_file", "source_file")
    if load.rows:
        hold_files(warehouse, failing_rows)
    finish_load(
        warehouse, load, "delta_run", build_file_runs(load), failures, held_back=True
    )
    return load, failing_rows


def _get_baseline_mart(warehouse: Warehouse, as_of: date | None) -> DataFrame:
    """Return the pre-refresh revenue mart, first building the models from history if the mart or fact is missing."""
    if (
        not warehouse.table("mart_revenue").exists
        or not warehouse.table("fact_orders").exists
    ):
        refresh_models(warehouse, as_of)
    return read_revenue_mart(warehouse)


def initial_load(
    spark: SparkSession,
    folder: str,
    as_of: date = INITIAL_LOAD_DATE,
    stop_on_failure: bool | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Build the warehouse from inbox files only, and return the row count of each table."""
    warehouse = Warehouse.open(spark, folder, imported=())
    contract = warehouse.source.contract(contract_version)
    validate_and_route_files(warehouse, warehouse.source.inbox(), contract, "backfill")
    rebuild_warehouse(
        warehouse,
        get_validated_files(warehouse),
        contract,
        "initial_load",
        as_of,
        stop_on_failure,
    )
    return union_all(
        warehouse.read(name).selectExpr(
            f"'{name}' AS table_name", "count(*) AS row_count"
        )
        for name in WAREHOUSE_TABLES
        if warehouse.table(name).exists
    )


def full_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    stop_on_failure: bool | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Rebuild all tables from all validated and archived files, and return the revenue mart.

    If an entity is blocked (logged and listed in ``stopped_entities``), the result is the previous mart, if any.
    """
    warehouse = Warehouse.open(spark, folder, imported=())
    files = validated_files(warehouse, with_archive=True)
    contract = warehouse.source.contract(contract_version)
    rebuild_warehouse(
        warehouse, files, contract, "full_refresh", as_of, stop_on_failure
    )
    return read_revenue_mart(warehouse)


def delta_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    stop_on_failure: bool | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Incrementally refresh the revenue mart from pending files, and return the mart rows that changed."""
    warehouse = Warehouse.open(spark, folder)
    baseline_mart = _get_baseline_mart(warehouse, as_of)
    contract = warehouse.source.contract(contract_version)
    carry_through(
        warehouse, validated_files(warehouse), contract, as_of, stop_on_failure
    )
    return diff_revenue_marts(baseline_mart, read_revenue_mart(warehouse))


def inbox_to_mart_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    check_dates: bool = True,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Validate and load new inbox files, refresh all marts, and return the revenue rows that changed.

    Invalid files are quarantined and raise an alert; with ``check_dates``, this includes files with date format drift.
    Files that fail an assertion are loaded but excluded from the models. Churn scores and quality scans are refreshed.
    """
    warehouse = Warehouse.open(spark, folder)
    contract = warehouse.source.contract(contract_version)
    baseline_mart = _get_baseline_mart(warehouse, as_of)
    validate_and_route_files(
        warehouse,
        warehouse.source.inbox(),
        contract,
        "scheduled",
        check_dates=check_dates,
    )
    raise_alerts(warehouse, read_own_validation_records(warehouse))
    load_and_check_files(warehouse, get_validated_files(warehouse), contract)
    refresh_models(warehouse, as_of, all_marts=True)
    scan_changed_tables(warehouse, contract, warehouse.reporting_day(as_of))
    return diff_revenue_marts(baseline_mart, read_revenue_mart(warehouse))


def all_marts_refresh(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    stop_on_failure: bool | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Load pending files, refresh all five marts, churn scores and quality scans, and return customer segments and risk.

    New customers have a null ``old_segment``; removed customers have only their id and ``old_segment``. ``as_of``
    defaults to the later of ``MARTS_REFRESH_DATE`` and the current reporting date.
    """
    warehouse = Warehouse.open(spark, folder)
    contract = warehouse.source.contract(contract_version)
    segments_table = warehouse.table("mart_customer_segments")
    refresh_models(warehouse, None, all_marts=True)
    old_segments = segments_table.read().selectExpr(
        "customer_id", "rfm_segment AS old_segment"
    )

    as_of = as_of or max(MARTS_REFRESH_DATE, warehouse.reporting_day(None))
    carry_through(
        warehouse, validated_files(warehouse), contract, as_of, stop_on_failure
    )
    scan_changed_tables(warehouse, contract, as_of)
    churn_risk = warehouse.read("mart_customer_retention").select(
        "customer_id", "is_active_90d", "churn_risk_score"
    )
    new_segments = segments_table.read().select(
        "customer_id", "rfm_segment", *RFM_SCORES, *RFM_SCORES.values()
    )
    return old_segments.join(
        new_segments.join(churn_risk, "customer_id"), "customer_id", "full"
    )


def delta_run_outcomes(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Load and check each pending file as a separate run; only files that pass are merged into the star schema."""
    warehouse = Warehouse.open(spark, folder)
    load, failing_rows = load_and_check_files(
        warehouse,
        validated_files(warehouse),
        warehouse.source.contract(contract_version),
    )
    if not assertions.stopped_entities(warehouse):
        refresh_star(warehouse, as_of)

    failures_by_file = failing_rows.groupBy("source_file").agg(
        sorted_set("assertion_name").alias("names"),
        F.count_distinct("_source_row").alias("faulty"),
    )
    return load.files.join(failures_by_file, "source_file", "left").selectExpr(
        "source_file",
        "entity_type",
        "rows_appended AS rows_loaded",
        "ifnull(names, array()) AS failed_assertions",
        "ifnull(faulty, 0) AS failed_rows",
        "if(faulty IS NULL, 'SUCCESS', 'FAILED') AS status",
    )
