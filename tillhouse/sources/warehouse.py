"""Warehouse storage for the tables and routed files that jobs write, on top of a read-only source folder.

::

    warehouse.json          settings, including the source folder path
    tables/NAME/            curated tables, star schema, marts and logs
    buckets/BUCKET/         validated/, quarantine/ and archive/ files
    drafts/                 staging area for files being written to the buckets
    tasks/                  JSON payloads of the task batches
    streams/NAME/           streaming checkpoints
"""

import json
import logging
import uuid
from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, ENTITY_NAMES, REPORTING_DATE, Entity
from tillhouse.folders import FileSystemClient
from tillhouse.operators.joins import union_all
from tillhouse.session import configure, get_shared_folder, create_literal_df
from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.source_folder import SourceFolder, create_file_stream_reader
from tillhouse.sources.table import TableLayout, Table

log = logging.getLogger(__name__)

_CURATED_LAYOUT = TableLayout(
    partitions={"load_kind": "load_type", "load_month": "trunc(_loaded_at, 'month')"}
)
_ORDER_MONTH_PARTITIONS = {"order_month": "trunc(order_date, 'month')"}

# Tables that are not listed here are unpartitioned and have no merge key.
TABLE_LAYOUTS = {
    **{entity.curated_table: _CURATED_LAYOUT for entity in ENTITIES},
    "validation_log": TableLayout(
        partitions={"log_date": "date(validation_timestamp)"}
    ),
    "routing_log": TableLayout(partitions={"log_date": "date(routed_at)"}),
    "batch_log": TableLayout(partitions={"log_date": "date(batch_timestamp)"}),
    # Sorted for point lookups, since each load queries only its own files and runs.
    "loaded_files": TableLayout(order="source_file"),
    "rejected_lines": TableLayout(order="source_file"),
    "ingestion_log": TableLayout(order="run_id"),
    "quality_failures": TableLayout(order="assertion_id"),
    # Merge targets.
    "held_files": TableLayout(key=("source_file",)),
    "current_orders": TableLayout(
        ("order_id",), _ORDER_MONTH_PARTITIONS, rebalance=True
    ),
    "fact_orders": TableLayout(
        ("order_item_id",), _ORDER_MONTH_PARTITIONS, rebalance=True
    ),
    "mart_revenue": TableLayout(("order_date", "region", "product_category")),
    # Open rows are still expected to change, so they get their own partition and merges need not rewrite the rest.
    "dim_customer": TableLayout(
        ("customer_id", "valid_from"),
        {"is_open": "int(is_current)"},
        order="customer_id",
    ),
    "dim_product": TableLayout(
        ("product_id", "valid_from"), {"is_open": "int(is_current)"}, order="product_id"
    ),
    "delta_latency": TableLayout(
        ("validation_id",),
        {"is_open": "int(latency_seconds IS NULL)"},
        order="validation_id",
    ),
}

_HISTORY_SOURCE_BY_TABLE = {
    entity.curated_table: entity.history_source for entity in ENTITIES
}


class Warehouse:
    """A warehouse whose curated tables and logs are seeded from the source's read-only history and logs."""

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        source: str,
        imported: Sequence[str] = ENTITY_NAMES,
        lasting: bool = True,
    ):
        configure(spark)
        self.spark = spark
        self.is_lasting = lasting
        self.source = SourceFolder(spark, source)
        self._folders = FileSystemClient(spark, root)
        self.root = self._folders.qualified(root)
        self._starts_empty = {
            e.curated_table for e in ENTITIES if e.name not in imported
        }
        self._tables: dict[str, Table] = {}

    @classmethod
    def create(
        cls,
        spark: SparkSession,
        root: str,
        source: str,
        imported: Sequence[str] = ENTITY_NAMES,
    ) -> "Warehouse":
        """Create a persistent warehouse. Entities that are not ``imported`` start without history."""
        warehouse = cls(spark, root, source, imported)
        settings = json.dumps(
            {"source": warehouse.source.path, "imported": list(imported)}
        )
        staging_path = f"{warehouse.root}/_draft-{uuid.uuid4().hex}"
        warehouse._folders.publish_text(
            f"{warehouse.root}/warehouse.json", settings, staging_path
        )
        return warehouse

    @classmethod
    def open(
        cls, spark: SparkSession, folder: str, imported: Sequence[str] = ENTITY_NAMES
    ) -> "Warehouse":
        """Open the persistent warehouse in ``folder``, or create a working copy if it is a source folder.

        A working copy is a zero-copy clone in the cluster's shared folder, so any job can run against
        any source without modifying it. ``imported`` applies to working copies only.
        """
        fs = FileSystemClient(spark, folder)
        settings_path = f"{folder}/warehouse.json"
        if fs.exists(settings_path):
            return cls(spark, folder, **json.loads(fs.read_text(settings_path)))
        root = f"{get_shared_folder(spark)}/working-copy-{date.today():%Y%m%d}-{uuid.uuid4().hex[:12]}"
        log.info(
            "%s is not a warehouse; any output goes to the working copy %s",
            folder,
            root,
        )
        return cls(spark, root, folder, imported, lasting=False)

    def reporting_day(self, as_of: date | None) -> date:
        """Return ``as_of``, defaulting to the stored models' latest reporting date so that none is rolled back."""
        date_ordinals = [
            self.table(name).marks.get("as_of")
            for name in ("dim_customer", "mart_customer_retention")
        ]
        return as_of or max(
            (date.fromordinal(day) for day in date_ordinals if day),
            default=REPORTING_DATE,
        )

    def table(self, name: str, layout: TableLayout = TableLayout()) -> Table:
        if name not in self._tables:
            layout = TABLE_LAYOUTS.get(name, layout)
            self._tables[name] = Table(
                self.spark, f"{self.root}/tables/{name}", layout, self._seed(name)
            )
        return self._tables[name]

    def table_names(self) -> list[str]:
        """List the tables that have been written or imported."""
        importable_names = {*_HISTORY_SOURCE_BY_TABLE, *SOURCE_SCHEMAS} - set(
            _HISTORY_SOURCE_BY_TABLE.values()
        )
        names = importable_names.union(self._folders.names(f"{self.root}/tables"))
        return sorted(name for name in names if self.table(name).exists)

    def read(self, name: str) -> DataFrame:
        """Read a table. Curated tables and logs that do not exist yet are returned as empty DataFrames."""
        table = self.table(name)
        source_name = _HISTORY_SOURCE_BY_TABLE.get(name, name)
        if not table.exists and source_name in SOURCE_SCHEMAS:
            return self.source.read(source_name).limit(0)
        return table.read()

    def history(self, entity: Entity) -> DataFrame:
        return self.read(entity.curated_table)

    def log_stream(self, name: str, files_per_batch: int) -> DataFrame:
        """Stream a log table with at-least-once delivery. Use :meth:`log_batch` to read each micro-batch's records.

        The stream contains the source folder's records and the version numbers of commits to this warehouse.
        Streaming the data files directly would also expose uncommitted writes.
        """
        # Commits are published in timestamp order, so expiring old entries with maxFileAge cannot skip any.
        reader = create_file_stream_reader(
            self.spark, "value string", files_per_batch
        ).option("maxFileAge", "7d")
        commits_df = reader.text(f"{self.table(name).log_folder}/*")
        streams = [
            commits_df.selectExpr(
                f"int(substring_index(_metadata.file_name, '.', 1)) AS {name}_version"
            )
        ]
        if self.source.has(name):
            streams.append(
                self.source.stream(name, files_per_batch).select(
                    F.struct("*").alias(name)
                )
            )
        return union_all(streams)

    def log_batch(self, name: str, batch_df: DataFrame) -> DataFrame | None:
        """Return a log table's records for a micro-batch, or ``None`` if there is nothing to read."""
        table, dfs = self.table(name), []
        if table.version:
            dfs.append(
                table.changes_in(
                    [
                        row[0]
                        for row in batch_df.select(f"{name}_version").dropna().collect()
                    ]
                )
            )
        if name in batch_df.columns:
            dfs.append(batch_df.dropna(subset=name).select(f"{name}.*"))
        elif name in SOURCE_SCHEMAS:
            dfs.append(self.source.read(name).limit(0))
        dfs = [df for df in dfs if df is not None]
        return union_all(dfs) if dfs else None

    @property
    def drafts_folder(self) -> str:
        return f"{self.root}/drafts"

    def file_location(self, path: Column) -> Column:
        """Return a file's full warehouse path, given a ``path`` that starts with the bucket name."""
        return F.concat(F.lit(f"{self.root}/buckets/"), path)

    def _seed(self, name: str) -> DataFrame | None:
        if name == "loaded_files":
            return self._imported_files()
        if name == "held_files":
            return create_literal_df(
                self.spark, [], "source_file string, entity_type string"
            )
        if name in self._starts_empty:
            return None
        source_name = _HISTORY_SOURCE_BY_TABLE.get(name, name)
        return self.source.read(source_name) if self.source.has(source_name) else None

    def _imported_files(self) -> DataFrame | None:
        """Return the source files of the imported history, which are treated as already loaded."""
        file_dfs = [
            seed_df.selectExpr(
                f"'{entity.name}' AS entity_type", "_source_file AS source_file"
            )
            for entity in ENTITIES
            if (seed_df := self.table(entity.curated_table).seed) is not None
        ]
        return union_all(file_dfs).distinct() if file_dfs else None
