"""Incremental table updates from history, batched by calendar month of load time."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import Entity
from tillhouse.functions.times import start_of_day, start_of_month
from tillhouse.operators.joins import semi_join
from tillhouse.plans.star.holds import HistoryBacklog
from tillhouse.session import materialize
from tillhouse.sources.table import Watermarks, Table
from tillhouse.sources.warehouse import Warehouse

MERGE_START_DATE = date(2026, 1, 1)

_WATERMARK_KEY = "loaded_through_micros"


def merge_by_month(
    warehouse: Warehouse,
    table: Table,
    entity: Entity,
    read_history: Callable[[Warehouse, Entity], DataFrame],
    since: date,
    build: Callable[[DataFrame], DataFrame],
    merge: Callable[[DataFrame, date, Watermarks], None],
) -> None:
    """``build`` the table from the rows loaded before ``since``, then ``merge`` each later month.

    ``merge`` receives a month's rows, its start date and the watermarks to commit. The watermarks record the
    latest load time merged, so a restart resumes at the first month with newer rows. A backfill appends rows
    behind the watermark; the affected ids are rebuilt from their full history up to the watermark.
    """
    loaded_at = F.col("_loaded_at")
    backlog = HistoryBacklog(warehouse, table, [entity], prefix="monthly_")
    history = read_history(warehouse, entity)
    if backlog.needs_rebuild:
        initial_watermark = (since - date(1970, 1, 1)).days * 86_400_000_000 - 1
        table.overwrite(
            build(history.where(loaded_at < start_of_day(since))),
            {**backlog.marks, _WATERMARK_KEY: initial_watermark},
        )
    elif new_rows := backlog.arrivals():
        behind_watermark = loaded_at <= F.timestamp_micros(
            F.lit(table.marks[_WATERMARK_KEY])
        )
        backfilled_ids = materialize(
            new_rows[entity].where(behind_watermark).select(entity.id_column).distinct()
        )
        table.merge(
            build(
                semi_join(
                    history.where(behind_watermark),
                    backfilled_ids,
                    backfilled_ids.columns,
                )
            ),
            backfilled_ids,
            backlog.marks,
        )
    pending_months = (
        history.where(
            loaded_at > F.timestamp_micros(F.lit(table.marks[_WATERMARK_KEY]))
        )
        .groupBy(start_of_month(loaded_at))
        .agg(F.unix_micros(F.max(loaded_at)))
    )
    for month, last_load_micros in sorted(pending_months.collect()):
        in_month = loaded_at.between(
            start_of_day(month), F.timestamp_micros(F.lit(last_load_micros))
        )
        merge(history.where(in_month), month, {_WATERMARK_KEY: last_load_micros})
