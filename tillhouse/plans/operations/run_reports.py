"""Load run reports: volume, cost, latency, freshness and pending files."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillhouse.entities import ENTITY_NAMES, REPORTING_DATE
from tillhouse.functions.times import start_of_day, start_of_month, seconds_between
from tillhouse.operators.joins import lookup_join
from tillhouse.operators.ranking import with_running_total
from tillhouse.plans.operations.logs import (
    HAS_LOADED,
    LATENCY_TARGET_SECONDS,
    distinct_checks,
    distinct_failures,
    distinct_runs,
    read_runs_by_file,
)
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.warehouse import Warehouse

USD_PER_TEBIBYTE = 5.0
BUDGET_USD = 200.0


def build_adoption_mart(
    ingestion_log: DataFrame, quality_failures: DataFrame
) -> DataFrame:
    runs = distinct_runs(
        ingestion_log,
        "started_at",
        "job_name",
        "entity_type",
        "rows_processed",
        "duration_seconds",
        "bytes_processed",
        "status",
    )
    failure_counts = (
        distinct_failures(quality_failures, "run_id", "failed_row_count")
        .groupBy("run_id")
        .agg(
            F.expr("count(*) AS assertion_failures"),
            F.expr("sum(failed_row_count) AS failed_rows"),
        )
    )
    return (
        runs.withColumn("started_at", F.to_date("started_at"))
        .withColumnsRenamed(
            {"started_at": "run_date", "bytes_processed": "bytes_billed"}
        )
        .join(failure_counts, "run_id", "left")
        .fillna(0, ["assertion_failures", "failed_rows"])
    )


def runs_with_latency(
    ingestion_log: DataFrame, validation_log: DataFrame, *columns: str
) -> DataFrame:
    """Return each run with the seconds from file validation to load completion (null unless it loaded a delta)."""
    runs = distinct_runs(
        ingestion_log, "validation_id", "load_type", "status", "completed_at", *columns
    )
    enriched_runs = lookup_join(
        runs, distinct_checks(validation_log, "validation_timestamp"), ["validation_id"]
    )
    latency = F.when(
        F.expr(f"load_type = 'delta' AND {HAS_LOADED}"),
        seconds_between("validation_timestamp", "completed_at"),
    )
    return enriched_runs.select(
        "run_id", *columns, latency.alias("delta_latency_seconds")
    )


def build_performance_mart(
    ingestion_log: DataFrame,
    validation_log: DataFrame,
    usd_per_tebibyte: float,
    budget_usd: float,
) -> DataFrame:
    runs = runs_with_latency(
        ingestion_log, validation_log, "started_at", "bytes_processed"
    )
    # Accumulate exact byte counts, since a running sum of costs would build up floating-point error.
    runs_with_totals = with_running_total(
        runs,
        "bytes_so_far",
        "CAST(bytes_processed AS decimal(38))",
        ["started_at", "run_id"],
    )
    usd_per_byte = usd_per_tebibyte / 2**40
    cumulative_cost = F.col("bytes_so_far").cast("double") * usd_per_byte
    return runs_with_totals.select(
        "run_id",
        "started_at",
        (F.col("bytes_processed") * usd_per_byte).alias("cost_usd"),
        cumulative_cost.alias("cumulative_cost_usd"),
        (100 * cumulative_cost / budget_usd).alias("budget_used_percent"),
        "delta_latency_seconds",
        (F.col("delta_latency_seconds") < LATENCY_TARGET_SECONDS).alias(
            "within_target"
        ),
    )


def estimate_latency_percentiles(
    ingestion_log: DataFrame, validation_log: DataFrame
) -> DataFrame:
    """Estimate p50, p95 and p99 delta latency per month and entity, with a rank error of at most 0.01%."""
    return (
        runs_with_latency(ingestion_log, validation_log, "started_at", "entity_type")
        .dropna(subset="delta_latency_seconds")
        .groupBy(start_of_month("started_at").alias("month"), "entity_type")
        .agg(
            F.expr("count(*) AS run_count"),
            F.expr(
                f"count_if(delta_latency_seconds >= {LATENCY_TARGET_SECONDS}) AS runs_over_target"
            ),
            F.expr(
                "percentile_approx(delta_latency_seconds, array(0.5, 0.95, 0.99), 10000) AS p"
            ),
        )
        .selectExpr(
            "* EXCEPT (p)",
            "p[0] AS p50_seconds",
            "p[1] AS p95_seconds",
            "p[2] AS p99_seconds",
        )
    )


def compute_freshness(ingestion_log: DataFrame, as_of: date) -> DataFrame:
    return (
        ingestion_log.groupBy("entity_type")
        .agg(
            F.expr("date(max(started_at)) AS latest_run_date"),
            F.expr("max_by(status, struct(started_at, run_id)) AS latest_status"),
            F.expr(
                "max(completed_at) FILTER (WHERE status = 'SUCCESS') AS last_success_at"
            ),
        )
        .withColumn(
            "hours_stale",
            seconds_between("last_success_at", start_of_day(as_of)) / 3600,
        )
    )


def summarise_daily_runs(ingestion_log: DataFrame) -> DataFrame:
    """Count runs by status and rows processed per day and entity, with a rolling seven-day row total."""
    daily_stats = (
        distinct_runs(
            ingestion_log, "started_at", "entity_type", "status", "rows_processed"
        )
        .groupBy(F.to_date("started_at").alias("run_date"), "entity_type")
        .agg(
            F.expr("count(*) AS total_runs"),
            F.expr("count_if(status = 'SUCCESS') AS success_runs"),
            F.expr("count_if(status = 'FAILED') AS failed_runs"),
            F.expr("count_if(status = 'PARTIAL') AS partial_runs"),
            F.expr("sum(rows_processed) AS rows_processed"),
        )
    )
    rolling_window = (
        Window.partitionBy("entity_type")
        .orderBy(F.unix_date("run_date"))
        .rangeBetween(-6, 0)
    )
    return daily_stats.withColumn(
        "rows_processed_7d", F.sum("rows_processed").over(rolling_window)
    )


def plan_runs(validation_log: DataFrame, ingestion_log: DataFrame) -> DataFrame:
    """Summarise valid files not yet loaded per storefront and entity, scheduling parent entities first."""
    valid_files = validation_log.where(
        "validation_status = 'PASS' AND entity_type IS NOT NULL"
    )
    load_attempts = (
        distinct_runs(ingestion_log, "validation_id", "status")
        .groupBy("validation_id")
        .agg(
            F.expr(f"bool_or({HAS_LOADED}) AS loaded"),
            F.expr("count_if(status = 'FAILED') AS failed"),
        )
    )
    pending_loads = (
        distinct_checks(
            valid_files,
            "bucket_name",
            "entity_type",
            "load_type",
            "validation_timestamp",
        )
        .join(load_attempts, "validation_id", "left")
        .where("loaded IS NOT TRUE")
        .groupBy("bucket_name", "entity_type")
        .agg(
            F.expr("count(*) AS pending_files"),
            F.expr("ifnull(sum(failed), 0) AS failed_runs"),
            F.expr("min(validation_timestamp) AS oldest_pending_at"),
            F.expr("if(bool_or(load_type = 'full'), 'full', 'delta') AS scope"),
        )
    )
    load_order = F.nullif(
        F.array_position(F.lit(list(ENTITY_NAMES)), F.col("entity_type")), F.lit(0)
    )
    run_order_window = Window.partitionBy("bucket_name").orderBy(
        load_order.asc_nulls_last(), "entity_type"
    )
    return pending_loads.withColumn("run_order", F.row_number().over(run_order_window))


def refresh_adoption_mart(warehouse: Warehouse) -> DataFrame:
    """Return the adoption mart, rebuilding it first if its source logs have new records."""
    mart = warehouse.table("mart_system_adoption")
    log_names = ("ingestion_log", "quality_failures")
    backlog = Backlog(mart, list(map(warehouse.table, log_names)))
    if not backlog.is_clear:
        mart.overwrite(
            build_adoption_mart(*map(warehouse.read, log_names)), backlog.marks
        )
    return mart.read()


def refresh_performance_mart(
    warehouse: Warehouse,
    usd_per_tebibyte: float | None = None,
    budget_usd: float | None = None,
) -> DataFrame:
    """Return the mart, rebuilding it if its logs or cost settings changed. Omitted settings keep their last values."""
    mart = warehouse.table("mart_run_performance")
    log_names = ("ingestion_log", "validation_log")
    values_and_defaults = {
        "usd_per_tebibyte": (usd_per_tebibyte, USD_PER_TEBIBYTE),
        "budget_usd": (budget_usd, BUDGET_USD),
    }
    cost_settings = {
        name: mart.marks.get(name, default) if value is None else value
        for name, (value, default) in values_and_defaults.items()
    }
    backlog = Backlog(mart, list(map(warehouse.table, log_names)), **cost_settings)
    if not backlog.is_clear:
        mart.overwrite(
            build_performance_mart(*map(warehouse.read, log_names), **cost_settings),
            backlog.marks,
        )
    return mart.read()


def mart_system_adoption(spark: SparkSession, folder: str) -> DataFrame:
    """List every load run with its volume, duration, billed bytes, status and failed assertions."""
    return refresh_adoption_mart(Warehouse.open(spark, folder))


def mart_run_performance(
    spark: SparkSession,
    folder: str,
    usd_per_tebibyte: float = USD_PER_TEBIBYTE,
    budget_usd: float = BUDGET_USD,
) -> DataFrame:
    """Track each run's cost, cumulative spend against the budget, and delta latency against its target."""
    return refresh_performance_mart(
        Warehouse.open(spark, folder), usd_per_tebibyte, budget_usd
    )


def approx_latency_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate p50, p95 and p99 delta latency per month and entity."""
    warehouse = Warehouse.open(spark, folder)
    return estimate_latency_percentiles(
        warehouse.read("ingestion_log"), warehouse.read("validation_log")
    )


def data_freshness(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Report each entity's latest run and the hours since its last successful load."""
    return compute_freshness(Warehouse.open(spark, folder).read("ingestion_log"), as_of)


def run_history_by_day(spark: SparkSession, folder: str) -> DataFrame:
    """Report run counts by status and row volume per day and entity."""
    return summarise_daily_runs(Warehouse.open(spark, folder).read("ingestion_log"))


def coordinator_run_plan(spark: SparkSession, folder: str) -> DataFrame:
    """Plan the scope and order of the next runs from the valid files that have not been loaded yet."""
    warehouse = Warehouse.open(spark, folder)
    return plan_runs(warehouse.read("validation_log"), read_runs_by_file(warehouse))
