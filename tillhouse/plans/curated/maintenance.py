"""Curated history maintenance: retention and deduplication of replayed rows."""

from datetime import date, timedelta

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import (
    ENTITIES,
    ORDER_ITEMS,
    REPORTING_DATE,
    Entity,
    get_entities_by_name,
)
from tillhouse.functions.times import start_of_day
from tillhouse.operators.history import top_n_per_key
from tillhouse.operators.joins import union_all
from tillhouse.session import broadcast_if_small, run_concurrently
from tillhouse.sources.warehouse import Warehouse

DELTA_RETENTION_DAYS = 90

_SOURCE_RECORD_KEY = ["_source_file", "_source_row"]


def is_expired(as_of: date, retention_days: int) -> Column:
    """Return a predicate matching delta rows older than the retention period. Full-load rows never expire."""
    return (F.col("load_type") == "delta") & (
        F.col("_loaded_at") < start_of_day(as_of - timedelta(retention_days))
    )


def summarise_purge(history: DataFrame, entity: Entity, expired: Column) -> DataFrame:
    """Return a one-row summary of purging the ``expired`` rows, including how many ids lose all their rows."""
    stats_per_id = (
        history.withColumn("expired", expired)
        .groupBy(F.col(entity.id_column).alias("id"))
        .agg(
            F.expr("count_if(expired) AS culled"),
            F.expr("count_if(NOT expired) AS kept"),
            F.expr(
                "min(if(NOT expired AND load_type = 'delta', _loaded_at, NULL)) AS oldest_delta"
            ),
        )
    )
    return stats_per_id.selectExpr(
        f"'{entity.name}' AS entity_type",
        "ifnull(sum(culled + kept), 0) AS rows_before",
        "ifnull(sum(culled), 0) AS rows_culled",
        "ifnull(sum(kept), 0) AS rows_kept",
        "count_if(id IS NOT NULL AND kept = 0) AS ids_lost",
        "min(oldest_delta) AS oldest_delta_kept",
    )


def deduplicate_replays(history: DataFrame) -> DataFrame:
    """Keep the earliest loaded row per source file and line, with its ``copies`` and ``loads`` counts."""
    duplicate_counts = (
        history.groupBy(*_SOURCE_RECORD_KEY)
        .agg(
            F.expr("count(*) AS copies"), F.expr("count(DISTINCT _loaded_at) AS loads")
        )
        .where("copies > 1")
    )
    # Paths share long prefixes and sort slowly. Sorting by a 64-bit hash first resolves most comparisons cheaply.
    hashed = history.withColumn("_hash", F.xxhash64(*_SOURCE_RECORD_KEY))
    deduplicated = top_n_per_key(hashed, ["_hash", *_SOURCE_RECORD_KEY], ["_loaded_at"])
    with_counts = deduplicated.join(
        broadcast_if_small(duplicate_counts), _SOURCE_RECORD_KEY, "left"
    ).fillna(1, ["copies", "loads"])
    return with_counts.select(*history.columns, "copies", "loads")


def curated_cull(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    retention_days: int = DELTA_RETENTION_DAYS,
) -> DataFrame:
    """Purge expired delta rows from the four curated tables and return a summary per table.

    Each delete is atomic, so an interruption cannot lose unexpired rows, and only the cutoff month is
    rewritten. The models derive from the history, so their next refresh drops the records counted in ``ids_lost``.
    """
    if retention_days < 0:
        raise ValueError("the retention cannot be negative")
    warehouse = Warehouse.open(spark, folder)
    expired = is_expired(as_of, retention_days)

    def purge_expired_rows(entity: Entity) -> DataFrame:
        history = warehouse.history(entity)
        if not history.where(expired).isEmpty():
            warehouse.table(entity.curated_table).delete(expired)
        return summarise_purge(history, entity, expired)

    return union_all(run_concurrently(spark, purge_expired_rows, ENTITIES))


def history_replay_dedupe(
    spark: SparkSession, folder: str, entity: str = ORDER_ITEMS.name
) -> DataFrame:
    """Return an entity's history without the duplicates from replayed files and retried appends."""
    return deduplicate_replays(
        Warehouse.open(spark, folder).history(*get_entities_by_name([entity]))
    )
