"""File holds, which control the curated history visible to the star schema.

A file's rows always remain in the curated tables. While the file is held, the star schema
and the marts exclude them; once it is released, their next refresh includes them.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity
from tillhouse.functions.file_names import partition_value
from tillhouse.operators.joins import union_all
from tillhouse.operators.sieve import prefilter_by_keys
from tillhouse.session import fits_broadcast
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.table import Table
from tillhouse.sources.warehouse import Warehouse

Histories = Mapping[Entity, DataFrame]

_SOURCE_FILE_JOIN_CONDITION = "_source_file = source_file"


def hold_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    """Put files, identified by ``source_file``, on hold to exclude them from the star schema."""
    paths_df = files_df.select("source_file").distinct()
    entity_type = partition_value(F.col("source_file"), "entity_type")
    warehouse.table("held_files").merge(
        paths_df.withColumn("entity_type", entity_type), paths_df
    )


def release_files(warehouse: Warehouse, files_df: DataFrame) -> None:
    held_table = warehouse.table("held_files")
    held_table.merge(
        held_table.read().limit(0), files_df.select("source_file").distinct()
    )


def clear_holds(warehouse: Warehouse) -> None:
    held_table = warehouse.table("held_files")
    if held_table.version:
        held_table.overwrite(held_table.seed)


def exclude_held_rows(warehouse: Warehouse, df: DataFrame) -> DataFrame:
    held_table = warehouse.table("held_files")
    return _split_by_file(df, held_table.read())[1] if held_table.version else df


def get_history_for_files(
    warehouse: Warehouse, entity: Entity, files_df: DataFrame
) -> DataFrame:
    """Return an entity's history rows for the given ``source_file`` values, including held files."""
    return _split_by_file(warehouse.history(entity), files_df)[0]


def _split_by_file(df: DataFrame, files_df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Split ``df`` into rows that match the materialized ``files_df`` and the rest, without shuffling the rest."""
    paths_df, skipped_df = files_df.select("source_file"), None
    if fits_broadcast(paths_df):
        paths_df = F.broadcast(paths_df)
    else:
        df, skipped_df = prefilter_by_keys(
            df, paths_df.toDF("_source_file"), ["_source_file"]
        )
    matched_df, unmatched_df = (
        df.join(paths_df, F.expr(_SOURCE_FILE_JOIN_CONDITION), how)
        for how in ("left_semi", "left_anti")
    )
    return matched_df, (
        unmatched_df if skipped_df is None else unmatched_df.unionByName(skipped_df)
    )


def released_rows(warehouse: Warehouse, entity: Entity) -> DataFrame:
    """Return an entity's history, excluding rows from held files."""
    return exclude_held_rows(warehouse, warehouse.history(entity))


def get_released_history(warehouse: Warehouse) -> Histories:
    return {entity: released_rows(warehouse, entity) for entity in ENTITIES}


class HistoryBacklog(Backlog):
    """Tracks changes to the given entities' released history that a model has not yet processed."""

    def __init__(
        self,
        warehouse: Warehouse,
        model: Table,
        entities: Sequence[Entity],
        prefix: str = "",
        **settings: int,
    ):
        self._warehouse = warehouse
        self._entities = entities
        table_names = [*(entity.curated_table for entity in entities), "held_files"]
        super().__init__(
            model, [warehouse.table(name) for name in table_names], prefix, **settings
        )

    def arrivals(self) -> Histories:
        """Return the rows appended, held or released since the last refresh, for each entity with changes."""
        hold_changes_df = self.changes(self._warehouse.table("held_files"))
        changes_by_entity = {}
        for entity in self._entities:
            change_dfs = [self.changes(self._warehouse.table(entity.curated_table))]
            if hold_changes_df is not None:
                change_dfs.append(
                    get_history_for_files(self._warehouse, entity, hold_changes_df)
                )
            if change_dfs := [df for df in change_dfs if df is not None]:
                changes_by_entity[entity] = union_all(change_dfs)
        return changes_by_entity
