"""Data lineage from the revenue mart back to its source files and load runs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions.measures import money_sum
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.marts.revenue import MART_KEY
from tillhouse.plans.operations.logs import HAS_LOADED, distinct_runs, read_runs_by_file
from tillhouse.plans.star.fact import get_current_fact
from tillhouse.sources.warehouse import Warehouse


def aggregate_revenue_by_file(fact: DataFrame) -> DataFrame:
    """Compute the ``line_count`` and ``revenue`` that each ``source_file`` contributes to each revenue mart row.

    A fact line derives from its current order and order item records, so it is counted once per ``entity_type``,
    and each type sums to the mart totals. ``fact`` must include the ``order_file`` and ``item_file`` columns.
    """
    return (
        fact.where("order_date IS NOT NULL")
        .withColumn("order_date", F.to_date("order_date"))
        .selectExpr(
            "*",
            "stack(2, 'orders', order_file, 'order_items', item_file) AS (entity_type, source_file)",
        )
        .groupBy(*MART_KEY, "entity_type", "source_file")
        .agg(
            F.count("*").alias("line_count"), money_sum("line_revenue").alias("revenue")
        )
    )


def get_file_load_status(
    ingestion_log: DataFrame, quality_failures: DataFrame
) -> DataFrame:
    """Return the ``run_id`` that last loaded each ``source_file``, with that run's ``failed_assertions`` flag."""
    latest_loads = (
        distinct_runs(
            ingestion_log.where(HAS_LOADED).dropna(subset="source_file"),
            "source_file",
            "started_at",
        )
        .groupBy("source_file")
        .agg(F.max_by("run_id", F.struct("started_at", "run_id")).alias("run_id"))
    )
    runs_with_failures = quality_failures.selectExpr(
        "run_id", "true AS failed_assertions"
    ).distinct()
    return lookup_join(latest_loads, runs_with_failures, ["run_id"]).fillna(
        False, "failed_assertions"
    )


def load_lineage(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each revenue mart row to its order and item source files, with each file's quality status.

    ``standing`` is ``quality_failed`` if the run that last loaded the file failed an assertion, ``not_logged`` if
    no load is logged for it, and otherwise ``trusted``. Files on hold do not contribute to the mart and are omitted.
    """
    warehouse = Warehouse.open(spark, folder)
    # Sort so that identical long paths are adjacent and compress well in the join's shuffle.
    revenue_by_file = aggregate_revenue_by_file(
        get_current_fact(warehouse, with_origins=True)
    ).sortWithinPartitions("source_file")
    load_statuses = get_file_load_status(
        read_runs_by_file(warehouse), warehouse.read("quality_failures")
    )
    return lookup_join(revenue_by_file, load_statuses, ["source_file"]).selectExpr(
        *revenue_by_file.columns,
        "run_id",
        "CASE WHEN run_id IS NULL THEN 'not_logged' WHEN failed_assertions THEN 'quality_failed'"
        " ELSE 'trusted' END AS standing",
    )
