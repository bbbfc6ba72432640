"""Parquet tables with atomic commits.

A plain Parquet append is not atomic, and an overwrite deletes the old rows before the new ones exist. Each write
therefore goes to a new folder and is committed by a small log entry that lists the table's folders. A job that fails
mid-write leaves the table unchanged, and files are never modified or deleted. Concurrent writers are not supported.
"""

import json
import uuid
from collections.abc import Callable, Mapping, Sequence
from dataclasses import asdict, dataclass, field, replace
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.folders import FileSystemClient
from tillhouse.operators.joins import (
    diff_snapshots,
    join_null_safe,
    anti_join,
    union_all,
)
from tillhouse.operators.sieve import prefilter_by_keys
from tillhouse.session import fits_broadcast

Watermarks = Mapping[str, float]

_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"
# Small Parquet pages let predicate pushdown on the sort column skip most rows.
_SORTED_WRITE_OPTIONS = {"parquet.page.row.count.limit": "1000"}


@dataclass(frozen=True)
class TableLayout:
    """A table's merge key, partitioning and sort order.

    ``key`` uniquely identifies a row for merges. ``partitions`` maps partition column names to SQL expressions.
    ``rebalance`` shuffles rows by partition before an append, merge or compaction, which avoids small files when
    every task would otherwise write a few rows to every partition. Overwrites skip the shuffle because their tasks
    already hold enough rows. If ``order`` is set, each file is sorted by that column.
    """

    key: tuple[str, ...] = ()
    partitions: Mapping[str, str] = field(default_factory=dict)
    rebalance: bool = False
    order: str | None = None


@dataclass(frozen=True)
class TableSnapshot:
    """Table metadata as of one commit.

    ``seed_without`` lists the seed partitions that have been replaced, and is ``None`` once the whole seed has been.
    ``news`` is the folder with this commit's change data: the appended rows or the merged diff.
    ``changed_at`` is the last version that changed rows, and ``reset_at`` the last that did so without change data.
    """

    folders: Sequence[str] = ()
    columns: Sequence[dict] = ()
    seed_without: Sequence[str] | None = ()
    marks: Watermarks = field(default_factory=dict)
    news: str | None = None
    news_columns: Sequence[dict] = ()
    changed_at: int = 0
    reset_at: int = 0


class Table:
    """A versioned Parquet table. Until it is overwritten, its initial rows are read from ``seed`` without copying.

    A write may include ``marks``: named watermarks that record how much of an input has been processed.
    They are committed atomically with the rows, so a restarted job knows exactly where to resume.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        layout: TableLayout = TableLayout(),
        seed: DataFrame | None = None,
    ):
        self.spark = spark
        self.path = path
        self.name = path.rpartition("/")[2]
        self.log_folder = f"{path}/log"
        self.layout = layout
        self.seed = seed
        self._folders = FileSystemClient(spark, path)
        self._version = self._folders.count(self.log_folder)
        self._latest = (0, TableSnapshot())

    @property
    def version(self) -> int:
        """The current version, equal to the number of commits."""
        version = self._version
        while self._folders.exists(self._entry_path(version + 1)):
            version += 1
        self._version = version
        return version

    @property
    def entry(self) -> TableSnapshot:
        if self._latest[0] != (version := self.version):
            self._latest = (version, self._read_entry(version))
        return self._latest[1]

    @property
    def exists(self) -> bool:
        return self.seed is not None or self.version > 0

    @property
    def marks(self) -> dict[str, float]:
        return dict(self.entry.marks)

    @property
    def reads_seed(self) -> bool:
        return self.seed is not None and self.entry.seed_without is not None

    def read(self, where: Column | str | None = None) -> DataFrame:
        """Read the current snapshot, isolated from later writes. ``where`` may reference partition columns."""
        if not self.exists:
            raise FileNotFoundError(f"the table {self.name} has not been built yet")
        snapshot, dfs = self.entry, []
        if self.reads_seed:
            dfs.append(
                self._with_partitions(self.seed).where(
                    ~self._partition_path().isin(*snapshot.seed_without)
                )
            )
        if snapshot.folders:
            dfs.append(self._scan(snapshot.folders, snapshot.columns))
        df = union_all(dfs)
        return (df if where is None else df.where(where)).drop(*self.layout.partitions)

    def overwrite(self, df: DataFrame, marks: Watermarks | None = None) -> Self:
        """Replace all rows and watermarks."""
        folder, fields = self._write(df, self.layout)
        version = self.version + 1
        return self._publish(
            TableSnapshot(
                [folder],
                fields,
                None,
                marks or {},
                changed_at=version,
                reset_at=version,
            )
        )

    def append(self, df: DataFrame, marks: Watermarks | None = None) -> Self:
        write_result = self._write(self._gathered(df), self.layout)
        return self._publish_news(
            _with_folder(self.entry, *write_result), *write_result, marks
        )

    def append_new(
        self, df: DataFrame, key_columns: Sequence[str], where: Column | None = None
    ) -> Self:
        """Append rows with no existing match on ``key_columns``. ``where`` limits the scan of existing rows."""
        return self.append(
            anti_join(df, self.read(where), key_columns, self.layout.order)
            if self.version
            else df
        )

    def merge(
        self,
        df: DataFrame,
        keys_df: DataFrame,
        marks: Watermarks | None = None,
        where: Column | None = None,
    ) -> Self:
        """Replace the existing rows that match ``keys_df``, which holds some or all key columns, with ``df``.

        ``where`` limits the scan for matching rows. Only partitions with an update or delete are rewritten,
        and their unchanged rows are copied without a shuffle.
        """
        if not self.exists:
            return self.overwrite(df, marks)
        key_columns = self.layout.key
        candidates_df, _ = prefilter_by_keys(self.read(where), keys_df, keys_df.columns)
        matched_df = join_null_safe(
            candidates_df, keys_df, keys_df.columns, "left_semi"
        )
        folder, fields = self._write(
            diff_snapshots(matched_df, df, key_columns), TableLayout()
        )
        changes_df = self._scan([folder], fields)

        def apply_changes(existing_df: DataFrame) -> DataFrame:
            possible_matches_df, unaffected_df = prefilter_by_keys(
                existing_df, changes_df, key_columns
            )
            changed_keys_df = changes_df.select(*key_columns)
            if unaffected_df is None and fits_broadcast(changed_keys_df):
                changed_keys_df = F.broadcast(changed_keys_df)
            unmatched_df = join_null_safe(
                possible_matches_df, changed_keys_df, key_columns, "left_anti"
            )
            upserts_df = changes_df.where("change <> 'delete'").drop(
                "change", "previous"
            )
            if unaffected_df is None:
                return unmatched_df.unionByName(self._gathered(upserts_df))
            return unaffected_df.unionByName(
                self._gathered(unmatched_df.unionByName(upserts_df))
            )

        snapshot = self._rewrite(
            changes_df.where("change <> 'insert'").select(*key_columns, "previous.*"),
            apply_changes,
        )
        return self._publish_news(snapshot, folder, fields, marks)

    def delete(self, condition: Column) -> Self:
        """Delete the rows that match ``condition``, rewriting only the affected partitions."""
        snapshot = self._rewrite(
            self.read(condition), lambda df: df.where(~condition.eqNullSafe(True))
        )
        version = self.version + 1
        return self._publish(
            replace(snapshot, news=None, changed_at=version, reset_at=version)
        )

    def compact(self) -> Self:
        """Compact the table into a single folder to speed up reads."""
        folder, fields = self._write(self._gathered(self.read()), self.layout)
        return self._publish(
            replace(
                self.entry,
                folders=[folder],
                columns=fields,
                seed_without=None,
                news=None,
            )
        )

    def changes_since(self, version: int) -> DataFrame | None:
        """Return the change data of all commits after ``version``, or ``None`` if there is none."""
        return self.changes_in(range(version + 1, self.version + 1))

    def changes_in(self, versions: Sequence[int]) -> DataFrame | None:
        snapshots = [
            snapshot for snapshot in map(self._read_entry, versions) if snapshot.news
        ]
        if not snapshots:
            return None
        fields = _merge_columns(*(snapshot.news_columns for snapshot in snapshots))
        return self._scan([snapshot.news for snapshot in snapshots], fields).drop(
            *self.layout.partitions
        )

    def last_write(self) -> DataFrame:
        """Return the change data of the append or merge that was just committed."""
        return self.changes_since(self.version - 1)

    def unused_folders(self) -> list[str]:
        """List folders from superseded or uncommitted writes that are not needed to read the current rows."""
        active_folders = {
            "log",
            *(folder.partition("/")[0] for folder in self.entry.folders),
        }
        return [
            f"{self.path}/{name}"
            for name in self._folders.names(self.path)
            if name not in active_folders
        ]

    def _rewrite(
        self, stale_df: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> TableSnapshot:
        """Rewrite the partitions containing ``stale_df`` rows with ``transform``; return the uncommitted snapshot."""
        partition_path = self._partition_path()
        affected_partitions = {
            row[0]
            for row in self._with_partitions(stale_df)
            .select(partition_path)
            .distinct()
            .collect()
        }
        write_result = self._write(
            transform(self.read(partition_path.isin(*affected_partitions))), self.layout
        )

        snapshot = self.entry
        folders = snapshot.folders
        for depth in range(len(self.layout.partitions)):
            folders = [
                subfolder
                for folder in folders
                for subfolder in self._one_level_down(folder, depth)
            ]
        retained_folders = [
            folder
            for folder in folders
            if folder.partition("/")[2] not in affected_partitions
        ]
        seed_exclusions = (
            sorted({*snapshot.seed_without, *affected_partitions})
            if self.reads_seed
            else None
        )
        return _with_folder(
            replace(snapshot, folders=retained_folders, seed_without=seed_exclusions),
            *write_result,
        )

    def _one_level_down(self, folder: str, depth: int) -> list[str]:
        if folder.count("/") > depth:
            return [folder]
        return [
            f"{folder}/{name}"
            for name in self._folders.names(f"{self.path}/{folder}")
            if "=" in name
        ]

    def _gathered(self, df: DataFrame) -> DataFrame:
        columns = list(self.layout.partitions)
        return (
            self._with_partitions(df).hint("rebalance", *columns).drop(*columns)
            if self.layout.rebalance
            else df
        )

    def _write(self, df: DataFrame, layout: TableLayout) -> tuple[str, list[dict]]:
        folder = f"write={self.version + 1:010d}-{uuid.uuid4().hex[:8]}"
        df = self._with_partitions(df) if layout.partitions else df
        df = (
            df.sortWithinPartitions(*layout.partitions, layout.order)
            if layout.order
            else df
        )
        writer = df.write.options(**_SORTED_WRITE_OPTIONS) if layout.order else df.write
        writer.parquet(f"{self.path}/{folder}", partitionBy=list(layout.partitions))
        return folder, df.schema.jsonValue()["fields"]

    def _publish_news(
        self,
        snapshot: TableSnapshot,
        folder: str,
        fields: Sequence[dict],
        marks: Watermarks | None,
    ) -> Self:
        marks = {**snapshot.marks, **(marks or {})}
        version = self.version + 1
        return self._publish(
            replace(
                snapshot,
                marks=marks,
                news=folder,
                news_columns=fields,
                changed_at=version,
            )
        )

    def _publish(self, snapshot: TableSnapshot) -> Self:
        staging_path = f"{self.path}/{snapshot.folders[-1]}/_entry"
        self._folders.publish_text(
            self._entry_path(self.version + 1),
            json.dumps(asdict(snapshot)),
            staging_path,
        )
        return self

    def _scan(self, folders: Sequence[str], fields: Sequence[dict]) -> DataFrame:
        schema = StructType.fromJson({"fields": fields}).add("write", "string")
        reader = self.spark.read.schema(schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{folder}" for folder in folders)).drop(
            "write"
        )

    def _with_partitions(self, df: DataFrame) -> DataFrame:
        return df.selectExpr(
            "*", *(f"{sql} AS {name}" for name, sql in self.layout.partitions.items())
        )

    def _partition_path(self) -> Column:
        """Return an expression for each row's Hive-style partition path, as Spark writes it."""
        segments = [
            f"'{name}=' || ifnull(string({name}), '{_NULL_PARTITION}')"
            for name in self.layout.partitions
        ]
        return F.concat_ws("/", *map(F.expr, segments))

    def _read_entry(self, version: int) -> TableSnapshot:
        return TableSnapshot(
            **json.loads(self._folders.read_text(self._entry_path(version)))
        )

    def _entry_path(self, version: int) -> str:
        return f"{self.log_folder}/{version:010d}.json"


def _with_folder(
    snapshot: TableSnapshot, folder: str, fields: Sequence[dict]
) -> TableSnapshot:
    return replace(
        snapshot,
        folders=[*snapshot.folders, folder],
        columns=_merge_columns(snapshot.columns, fields),
    )


def _merge_columns(*schemas: Sequence[dict]) -> list[dict]:
    return list(
        {column["name"]: column for schema in schemas for column in schema}.values()
    )
