"""Read-only access to a warehouse's source folder.

The folder may contain any of the following::

    NAME.parquet                      a ``SOURCE_SCHEMAS`` table, as one file or a folder of files
    contracts/vN.json                 version N of the column contract
    BUCKET/inbox/FILE                 loose files, used unless there is an ``inbox_files`` table
    BUCKET/validated/load_type=L/entity_type=E/date=D/FILE      likewise, for ``validated_files``
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamReader

from tillhouse.folders import FileSystemClient
from tillhouse.session import create_literal_df
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.loose_files import list_files
from tillhouse.sources.schemas import SOURCE_SCHEMAS

# Approximate minimum input size of a Spark scan task.
_SCAN_TASK_BYTES = 4 * 2**20
_LISTING_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)
# The source's validated files were validated upstream, so their validation IDs are unknown.
_NULL_VALIDATION_ID = "string(NULL) AS validation_id"


class SourceFolder:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self._folders = FileSystemClient(spark, path)
        self.path = self._folders.qualified(path)
        if not self._folders.exists(self.path):
            raise FileNotFoundError(f"there is no folder {self.path}")

    def has(self, table_name: str) -> bool:
        return table_name in SOURCE_SCHEMAS and self._folders.exists(
            self._table_path(table_name)
        )

    def read(self, table_name: str) -> DataFrame:
        """Read a ``SOURCE_SCHEMAS`` table, or return an empty DataFrame if it is missing from the folder."""
        if not self.has(table_name):
            return create_literal_df(self.spark, [], SOURCE_SCHEMAS[table_name])
        return self.spark.read.schema(SOURCE_SCHEMAS[table_name]).parquet(
            self._table_path(table_name)
        )

    def stream(self, table_name: str, files_per_batch: int) -> DataFrame:
        """Read a table's existing and newly added Parquet files as a stream."""
        reader = create_file_stream_reader(
            self.spark, SOURCE_SCHEMAS[table_name], files_per_batch
        )
        # A literal path must be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(self._table_path(f"{{{table_name}}}"))

    def contract(self, version: int) -> Contract:
        contract_path = f"{self.path}/contracts/v{version}.json"
        if self._folders.exists(contract_path):
            return Contract.from_json(self._folders.read_text(contract_path), version)
        return Contract.from_table(self.read("column_contracts"), version)

    def inbox(self) -> FileSet:
        """Return the files uploaded by storefronts, with their ID, bucket, name, arrival time and size."""
        if self.has("inbox_files"):
            return FileSet(
                "file_id",
                self.read("inbox_files"),
                needs_spreading=self._is_small("inbox_files"),
            )
        return inbox_file_set(
            _to_inbox_listing(list_files(self.spark, self.path, "*/inbox/*"))
        )

    def inbox_stream(self, files_per_batch: int) -> DataFrame:
        """Read the inbox as a stream whose micro-batches can be passed to :func:`inbox_file_set`.

        Spark skips loose files that are empty, hidden, or more than a week older than the newest file.
        Only :meth:`inbox` returns those.
        """
        if self.has("inbox_files"):
            return self.stream("inbox_files", files_per_batch)
        return _to_inbox_listing(
            self._listing_stream("*/inbox/*", files_per_batch, maxFileAge="7d")
        )

    def validated(
        self, load_type: str | None = None, partition_date: date | None = None
    ) -> FileSet:
        """Return the files that passed validation. Only the given partition is scanned or listed."""
        if self.has("validated_files"):
            packed_df = _with_raw_content(self.read("validated_files"))
            for key, value in (("load_type", load_type), ("date", partition_date)):
                packed_df = (
                    packed_df.where(F.col("source_file").contains(f"/{key}={value}/"))
                    if value
                    else packed_df
                )
            return FileSet(
                "source_file",
                packed_df,
                needs_spreading=self._is_small("validated_files"),
            )
        listing_df = list_files(
            self.spark, self.path, _validated_pattern(load_type, partition_date)
        )
        return validated_file_set(_to_validated_listing(listing_df))

    def validated_stream(self, files_per_batch: int) -> DataFrame:
        """Read the validated files as a stream whose micro-batches can be passed to :func:`validated_file_set`."""
        if self.has("validated_files"):
            return _with_raw_content(self.stream("validated_files", files_per_batch))
        return _to_validated_listing(
            self._listing_stream(_validated_pattern(), files_per_batch)
        )

    def _table_path(self, table_name: str) -> str:
        return f"{self.path}/{table_name}.parquet"

    def _is_small(self, table_name: str) -> bool:
        """Return whether scanning the table would produce fewer tasks than there are cores."""
        scan_tasks = (
            self._folders.size_bytes(self._table_path(table_name)) / _SCAN_TASK_BYTES
        )
        return scan_tasks < self.spark.sparkContext.defaultParallelism

    def _listing_stream(
        self, pattern: str, files_per_batch: int, **options: str
    ) -> DataFrame:
        """Stream metadata for new loose files, with the same columns as ``list_files``. No content is read."""
        reader = (
            create_file_stream_reader(self.spark, _LISTING_SCHEMA, files_per_batch)
            .format("binaryFile")
            .options(**options)
        )
        return reader.load(f"{self.path}/{pattern}").selectExpr(
            f"substring_index(path, '/', -{pattern.count('/') + 1}) AS path",
            "path AS location",
            "length AS size_bytes",
            "modificationTime AS modified_at",
        )


def create_file_stream_reader(
    spark: SparkSession, schema: str, files_per_batch: int
) -> DataStreamReader:
    # By default Spark ignores files over a week older than the newest. Raise the limit to keep late-arriving files.
    return spark.readStream.schema(schema).options(
        maxFilesPerTrigger=files_per_batch, maxFileAge="36500d"
    )


def inbox_file_set(files_df: DataFrame) -> FileSet:
    if "content" in files_df.columns:
        return FileSet("file_id", packed=files_df)
    return FileSet("file_id", loose=files_df, unreadable_ok=True)


def validated_file_set(files_df: DataFrame) -> FileSet:
    if "content" in files_df.columns:
        return FileSet("source_file", packed=files_df)
    return FileSet("source_file", loose=files_df)


def _validated_pattern(
    load_type: str | None = None, partition_date: date | None = None
) -> str:
    return f"*/validated/load_type={load_type or '*'}/entity_type=*/date={partition_date or '*'}/*"


def _to_inbox_listing(listing_df: DataFrame) -> DataFrame:
    """Convert a file listing to the inbox schema. A file re-uploaded under the same name gets a new ID."""
    return listing_df.select(
        F.xxhash64("path", "modified_at", "size_bytes").alias("file_id"),
        F.substring_index("path", "/", 1).alias("bucket_name"),
        F.substring_index("path", "/", -1).alias("filename"),
        F.col("modified_at").alias("arrived_at"),
        "size_bytes",
        "location",
    )


def _to_validated_listing(listing_df: DataFrame) -> DataFrame:
    renamed_df = listing_df.withColumnsRenamed(
        {"path": "source_file", "modified_at": "validated_at"}
    )
    return renamed_df.selectExpr(
        "source_file", "validated_at", _NULL_VALIDATION_ID, "size_bytes", "location"
    )


def _with_raw_content(files_df: DataFrame) -> DataFrame:
    size_expr = "bigint(octet_length(content)) AS size_bytes"
    return files_df.selectExpr(
        "source_file",
        "validated_at",
        _NULL_VALIDATION_ID,
        size_expr,
        "binary(content) AS content",
    )
