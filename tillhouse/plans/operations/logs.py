"""Helpers for reading and deduplicating the logs, which may contain duplicate writes.

Records with the same id are exact duplicates. Deduplication selects only the id and the requested columns,
so duplicates are dropped map-side and no other columns are shuffled.
"""

from pyspark.sql import DataFrame

from tillhouse.sources.warehouse import Warehouse

# A run with one of these statuses has written rows to the curated tables.
HAS_LOADED = "status IN ('SUCCESS', 'PARTIAL')"

LATENCY_TARGET_SECONDS = 300


def distinct_checks(validation_log: DataFrame, *columns: str) -> DataFrame:
    return validation_log.select("validation_id", *columns).distinct()


def distinct_tries(routing_log: DataFrame, *columns: str) -> DataFrame:
    return routing_log.select("validation_id", "routed_at", *columns).distinct()


def distinct_runs(ingestion_log: DataFrame, *columns: str) -> DataFrame:
    return ingestion_log.select("run_id", *columns).distinct()


def distinct_failures(quality_failures: DataFrame, *columns: str) -> DataFrame:
    return quality_failures.select("assertion_id", *columns).distinct()


def read_runs_by_file(warehouse: Warehouse) -> DataFrame:
    """Read the ingestion log with an extra row per file for multi-file runs. Summing the result double-counts."""
    runs = warehouse.read("ingestion_log")
    run_files = warehouse.table("run_files")
    if not run_files.exists:
        return runs
    return runs.unionByName(
        runs.drop("validation_id", "source_file").join(run_files.read(), "run_id")
    )
