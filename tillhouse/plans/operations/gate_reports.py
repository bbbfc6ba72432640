"""Validation and routing reports: batch metrics, throughput, success rates and file size outliers."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import REPORTING_DATE
from tillhouse.functions.measures import percent, sorted_set
from tillhouse.functions.times import start_of_day, start_of_month
from tillhouse.operators.history import latest
from tillhouse.operators.ranking import median_by_group
from tillhouse.plans.operations.logs import distinct_checks, distinct_tries
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.sources.warehouse import Warehouse

LARGE_DELTA_FACTOR = 2.0

_IS_PASSED = "validation_status = 'PASS'"


def build_batch_records(validations: DataFrame, **extra_aggs: Column) -> DataFrame:
    """Aggregate deduplicated validation records into one record per task, including any ``extra_aggs``.

    Batch duration runs from the start of the first validation to the end of the last.
    """
    start_micros_expr = (
        "unix_micros(validation_timestamp) - 1000 * ifnull(processing_time_ms, 0)"
    )
    return (
        validations.groupBy("task_id")
        .agg(
            F.expr("max(validation_timestamp) AS batch_timestamp"),
            F.expr("count(*) AS total_files"),
            F.expr(f"count_if({_IS_PASSED}) AS successful_files"),
            F.expr(
                f"floor((unix_micros(max(validation_timestamp)) - min({start_micros_expr})) / 1000) AS millis"
            ),
            sorted_set("entity_type").alias("entity_types_processed"),
            *(aggregate.alias(name) for name, aggregate in extra_aggs.items()),
        )
        .select(
            "task_id",
            "batch_timestamp",
            "total_files",
            "successful_files",
            F.expr("total_files - successful_files AS failed_files"),
            percent("successful_files", "total_files").alias("success_rate_percent"),
            F.expr("millis AS processing_time_ms"),
            F.expr(
                "if(millis > 0, total_files * 1000 / millis, 0) AS throughput_files_per_second"
            ),
            "entity_types_processed",
            *extra_aggs,
        )
    )


def summarise_logged_batches(validation_log: DataFrame) -> DataFrame:
    columns = (
        "task_id",
        "entity_type",
        "validation_timestamp",
        "validation_status",
        "processing_time_ms",
    )
    return build_batch_records(distinct_checks(validation_log, *columns))


def compute_daily_batch_trend(batches: DataFrame, since: date) -> DataFrame:
    """Aggregate batch metrics per day. Averages are not weighted by batch size."""
    return (
        batches.where(F.col("batch_timestamp") >= start_of_day(since))
        .groupBy(F.to_date("batch_timestamp").alias("processing_date"))
        .agg(
            F.expr("count(*) AS batch_count"),
            F.expr("avg(throughput_files_per_second) AS avg_throughput"),
            F.expr("avg(success_rate_percent) AS avg_success_rate"),
            F.expr("sum(total_files) AS total_files_processed"),
        )
    )


def summarise_routing(routing_log: DataFrame) -> DataFrame:
    """Count each task's routing attempts by outcome, and the files that were never routed successfully."""
    outcome_conditions = {
        "total_files": "true",
        "successful_routes": "success",
        "failed_routes": "NOT success",
        "passed_files": "success AND routing_type = 'passed'",
        "failed_files": "success AND routing_type = 'failed'",
        "error_files": "routing_type = 'error'",
    }
    file_stats = (
        distinct_tries(routing_log, "task_id", "routing_type", "success", "duration_ms")
        .groupBy("task_id", "validation_id")
        .agg(
            F.sum("duration_ms").alias("millis"),
            *(
                F.expr(f"count_if({condition}) AS {name}")
                for name, condition in outcome_conditions.items()
            ),
        )
    )
    return file_stats.groupBy("task_id").agg(
        *(F.sum(name).alias(name) for name in outcome_conditions),
        F.expr("sum(millis) / sum(total_files) AS avg_duration_ms"),
        F.expr("count_if(successful_routes = 0) AS unrouted_files"),
    )


def compute_file_throughput(
    validation_log: DataFrame, routing_log: DataFrame
) -> DataFrame:
    """Return each validated file's throughput in MiB/s and its latest successful routing destination."""
    validations = distinct_checks(
        validation_log,
        "filename",
        "validation_status",
        "file_size_bytes",
        "processing_time_ms",
    )
    latest_routes = latest(
        routing_log.where("success"), ["validation_id"], ["routed_at"]
    )
    throughput_expr = """CASE
        WHEN processing_time_ms > 0 THEN (file_size_bytes / 1048576) / (processing_time_ms / 1000)
        WHEN processing_time_ms IS NOT NULL AND file_size_bytes IS NOT NULL THEN 0
    END"""
    return validations.withColumn(
        "throughput_mb_per_second", F.expr(throughput_expr)
    ).join(
        latest_routes.select("validation_id", "destination_path"),
        "validation_id",
        "left",
    )


def summarise_monthly_validations(validation_log: DataFrame) -> DataFrame:
    """Count passed and failed files per month and entity, with the most frequently failed check."""
    outcome_counts = (
        distinct_checks(
            validation_log,
            "validation_timestamp",
            "entity_type",
            "validation_status",
            "failed_check",
        )
        .groupBy(
            start_of_month("validation_timestamp").alias("month"),
            "entity_type",
            F.expr(f"{_IS_PASSED} AS passed"),
            "failed_check",
        )
        .count()
    )
    return (
        outcome_counts.groupBy("month", "entity_type")
        .agg(
            F.expr("sum(count) AS file_count"),
            F.expr("sum(if(passed, count, 0)) AS pass_count"),
            F.expr("sum(if(passed, 0, count)) AS fail_count"),
            F.expr(
                "min(struct(-count AS rarity, failed_check)) FILTER (WHERE NOT passed AND failed_check IS NOT NULL)"
            ).alias("top"),
        )
        .selectExpr(
            "*",
            "top.failed_check AS top_failed_check",
            "ifnull(-top.rarity, 0) AS top_failed_count",
        )
        .drop("top")
    )


def compute_success_rates(validation_log: DataFrame, since: date) -> DataFrame:
    """Rank entities by validation success rate."""
    recent_validations = validation_log.where(
        F.col("validation_timestamp") >= start_of_day(since)
    )
    rates = (
        distinct_checks(recent_validations, "entity_type", "validation_status")
        .groupBy("entity_type")
        .agg(
            F.expr("count(*) AS total_validations"),
            F.expr(f"count_if({_IS_PASSED}) AS successful_validations"),
        )
        .withColumn(
            "success_rate_percent",
            percent("successful_validations", "total_validations"),
        )
    )
    # An unpartitioned window is safe here: there is only one row per entity.
    position = F.expr(
        "row_number() OVER (ORDER BY success_rate_percent DESC, entity_type NULLS LAST)"
    )
    return rates.withColumn("position", position)


def find_large_deltas(
    validation_log: DataFrame, factor: float = LARGE_DELTA_FACTOR
) -> DataFrame:
    """Return valid delta files larger than ``factor`` times the median size for their storefront and entity."""
    group_keys = ["bucket_name", "entity_type"]
    valid_deltas = validation_log.where(
        f"{_IS_PASSED} AND load_type = 'delta' AND entity_type IS NOT NULL"
    )
    medians = median_by_group(
        distinct_checks(valid_deltas, *group_keys, "file_size_bytes"),
        "median_bytes",
        group_keys,
        "file_size_bytes",
    )
    large_deltas = valid_deltas.join(
        broadcast_if_small(medians.where("median_bytes > 0")), group_keys
    ).where(F.col("file_size_bytes") > factor * F.col("median_bytes"))
    return distinct_checks(
        large_deltas, *group_keys, "filename", "file_size_bytes", "median_bytes"
    ).selectExpr("*", "file_size_bytes / median_bytes AS size_ratio")


def batch_processing_log(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise each validation batch and append new batches to the batch log."""
    warehouse = Warehouse.open(spark, folder)
    batches = materialize(summarise_logged_batches(warehouse.read("validation_log")))
    # Range-partition by time to spread the many daily partitions across all cores, with about one file per day.
    partitioned_batches = batches.repartitionByRange(
        spark.sparkContext.defaultParallelism, "batch_timestamp", "task_id"
    )
    warehouse.table("batch_log").append_new(partitioned_batches, ["task_id"])
    return batches


def batch_trend_30d(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE, days: int = 30
) -> DataFrame:
    """Report daily mean throughput, mean success rate and file count for recent validation batches."""
    validations = Warehouse.open(spark, folder).read("validation_log")
    since = as_of - timedelta(days)
    recent_task_ids = (
        validations.where(F.col("validation_timestamp") >= start_of_day(since))
        .select("task_id")
        .distinct()
    )
    return compute_daily_batch_trend(
        summarise_logged_batches(
            validations.join(
                broadcast_if_small(recent_task_ids), "task_id", "left_semi"
            )
        ),
        since,
    )


def routing_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarise file routing outcomes and average duration per batch."""
    return summarise_routing(Warehouse.open(spark, folder).read("routing_log"))


def file_throughput(spark: SparkSession, folder: str) -> DataFrame:
    """Report each validated file's throughput and destination path."""
    warehouse = Warehouse.open(spark, folder)
    return compute_file_throughput(
        warehouse.read("validation_log"), warehouse.read("routing_log")
    )


def governance_entity_counts(spark: SparkSession, folder: str) -> DataFrame:
    """Count validated, passed and failed files per month and entity, with the most frequently failed check."""
    return summarise_monthly_validations(
        Warehouse.open(spark, folder).read("validation_log")
    )


def validation_success_rate_7d(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE, days: int = 7
) -> DataFrame:
    """Rank entities by the validation success rate of their recent files."""
    return compute_success_rates(
        Warehouse.open(spark, folder).read("validation_log"), as_of - timedelta(days)
    )


def large_delta_warning(
    spark: SparkSession, folder: str, factor: float = LARGE_DELTA_FACTOR
) -> DataFrame:
    """Flag valid delta files that are much larger than the median for their storefront and entity."""
    return find_large_deltas(
        Warehouse.open(spark, folder).read("validation_log"), factor
    )
