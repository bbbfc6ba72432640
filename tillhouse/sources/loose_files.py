"""Listing, reading and writing individual files on the executors.

Spark's writers generate their own file names, and its readers skip empty files. Routing must preserve
names and bytes exactly and process every file, so tasks use Arrow's file systems for this I/O.
"""

import hashlib
import io
import posixpath
import re
import shutil
import sys
import time
import uuid
from collections.abc import Iterator
from itertools import batched, count

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from tillhouse.folders import FileSystemClient
from tillhouse.session import materialize, create_literal_df

# Serialize this module's functions with the tasks, so executors do not need the package installed.
cloudpickle.register_pickle_by_value(sys.modules[__name__])

BYTES_PER_TASK = 128 * 2**20
BYTES_PER_BATCH = 32 * 2**20
MAX_NAME_BYTES = 255
ENTRIES_PER_BATCH = 10_000

_ARROW_SCHEMES = {"s3a": "s3"}
_LOCATION = re.compile(
    r"(?P<scheme>[a-z][a-z0-9+.-]*):(?://(?P<host>[^/]*))?/(?P<path>.*)", re.DOTALL
)
_ENTRY_SCHEMA = "location string, name string, is_file boolean, size_bytes bigint, modified_ms bigint"
_file_systems: dict[str, tuple[arrow_fs.FileSystem, str]] = {}


def list_files(spark: SparkSession, root: str, pattern: str) -> DataFrame:
    """Return a materialized listing of the files under ``root`` that match a pattern such as ``*/inbox/*``.

    Each level is listed in parallel, and only matching folders are traversed. The columns
    are ``path`` (relative to ``root``), ``location``, ``size_bytes`` and ``modified_at``.
    """
    root = FileSystemClient(spark, root).qualified(root)
    segments = pattern.split("/")
    matches_df = create_literal_df(spark, [(root,)], "location string")
    for depth, segment in enumerate(segments, start=1):
        if not segment.endswith("*"):
            matches_df = matches_df.select(
                F.concat("location", F.lit(f"/{segment}")).alias("location")
            )
            continue
        entries_df = repartition_for_io(matches_df.select("location")).mapInArrow(
            _list_folders, _ENTRY_SCHEMA
        )
        is_expected_type = F.col("is_file") == (depth == len(segments))
        matches_df = entries_df.where(
            F.col("name").startswith(segment[:-1]) & is_expected_type
        )
    return materialize(
        matches_df.selectExpr(
            f"substring(location, {len(root) + 2}) AS path",
            "location",
            "size_bytes",
            "timestamp_millis(modified_ms) AS modified_at",
        )
    )


def fetch_files(files_df: DataFrame, unreadable_ok: bool = False) -> DataFrame:
    """Add a ``content`` column with the bytes at each row's ``location``, or null if there is no location.

    The task count is based on the total ``size_bytes``. An unreadable file fails the job unless
    ``unreadable_ok`` is set, in which case its content is also null.
    """

    def read_content(location: str | None) -> bytes | None:
        try:
            return _read_bytes(*_resolve_location(location)) if location else None
        except OSError:
            if unreadable_ok:
                return None
            raise

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            contents, buffered_bytes = [], 0
            for end, location in enumerate(batch["location"].to_pylist(), start=1):
                contents.append(read_content(location))
                buffered_bytes += len(contents[-1] or b"")
                if buffered_bytes >= BYTES_PER_BATCH or end == len(batch):
                    batch_slice = batch[end - len(contents) : end]
                    yield batch_slice.append_column(
                        "content", pa.array(contents, pa.binary())
                    )
                    contents, buffered_bytes = [], 0

    total_bytes = (
        files_df.dropna(subset="location").agg(F.sum("size_bytes")).first()[0] or 0
    )
    return repartition_for_io(files_df, total_bytes // BYTES_PER_TASK).mapInArrow(
        fetch_partition, _extend_schema(files_df, "content binary")
    )


def fetch_ranges(
    files_df: DataFrame, range_bytes: int, unreadable_ok: bool = False
) -> DataFrame:
    """Like :func:`fetch_files`, but read each file in parallel, with one row per range of about ``range_bytes``.

    A row's ``content`` is the file's header line followed by the lines that start in the range identified
    by ``range_start``. Only individual lines, not whole files, have to fit in memory.

    Ranges and task count are based on ``stored_bytes``, measured here because the reported size may be inaccurate.
    """

    def fetch_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for index, (location, start) in enumerate(
                zip(batch["location"], batch["range_start"])
            ):
                try:
                    contents = list(
                        _read_range(
                            *_resolve_location(location.as_py()),
                            start.as_py(),
                            range_bytes,
                        )
                    )
                except OSError:
                    if not unreadable_ok:
                        raise
                    contents = [None]
                yield batch[index : index + len(contents)].append_column(
                    "content", pa.array(contents, pa.binary())
                )

    file_sizes_df = materialize(
        repartition_for_io(files_df).mapInArrow(
            _add_file_sizes, _extend_schema(files_df, "stored_bytes bigint")
        )
    )
    total_bytes = file_sizes_df.agg(F.sum("stored_bytes")).first()[0] or 0
    offsets_expr = f"sequence(0L, greatest(stored_bytes - 1, 0), {range_bytes})"
    ranges_df = file_sizes_df.selectExpr("*", f"explode({offsets_expr}) AS range_start")
    return repartition_for_io(ranges_df, total_bytes // BYTES_PER_TASK).mapInArrow(
        fetch_partition, _extend_schema(ranges_df, "content binary")
    )


def write_files(files_df: DataFrame, staging_folder: str) -> DataFrame:
    """Write each row's ``content`` to its ``location`` when the returned DataFrame is evaluated.

    A row without content is streamed from its ``origin`` instead, so files of any size can be copied.

    The result replaces ``content`` with ``duration_ms`` and ``error_message``, so one failed write does not stop
    the others. It also adds ``stored_at``, which differs from ``location`` if an unsafe name was sanitized. Writes
    are atomic via ``staging_folder``, which makes task retries and speculative execution safe.
    """

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        # Changes to a folder are serialized, so spread tasks across staging subfolders to avoid contention.
        task_id = uuid.uuid4().hex
        _, staging_prefix = _resolve_location(
            f"{staging_folder}/{task_id[:2]}/{task_id}"
        )
        staging_paths = (f"{staging_prefix}-{index}" for index in count())
        for batch in batches:
            durations = []
            errors = []
            existing_folders = set()
            for row in zip(batch["location"], batch["content"], batch["origin"]):
                start_time = time.monotonic()
                errors.append(
                    _try_write(
                        *(value.as_py() for value in row),
                        next(staging_paths),
                        existing_folders,
                    )
                )
                durations.append(round((time.monotonic() - start_time) * 1000))
            yield (
                batch.drop_columns("content")
                .append_column("duration_ms", pa.array(durations, pa.int64()))
                .append_column("error_message", pa.array(errors, pa.string()))
                .append_column(
                    "stored_at",
                    pa.array(
                        map(_sanitise_location, batch["location"].to_pylist()),
                        pa.string(),
                    ),
                )
            )

    if "origin" not in files_df.columns:
        files_df = files_df.withColumn("origin", F.expr("string(NULL)"))
    result_schema = _extend_schema(
        files_df.drop("content"),
        "duration_ms bigint, error_message string, stored_at string",
    )
    return files_df.mapInArrow(write_partition, result_schema).drop("origin")


def repartition_for_io(files_df: DataFrame, min_partitions: int = 0) -> DataFrame:
    """Repartition I/O-heavy rows into ``min_partitions`` partitions or one per core, whichever is more."""
    return files_df.repartition(
        max(min_partitions, files_df.sparkSession.sparkContext.defaultParallelism)
    )


def _extend_schema(df: DataFrame, columns_ddl: str) -> StructType:
    return StructType([*df.schema, *StructType.fromDDL(columns_ddl)])


def _resolve_location(location: str) -> tuple[arrow_fs.FileSystem, str]:
    uri_parts = _LOCATION.fullmatch(location)
    root_uri = f"{_ARROW_SCHEMES.get(uri_parts['scheme'], uri_parts['scheme'])}://{uri_parts['host'] or ''}/"
    if root_uri not in _file_systems:
        _file_systems[root_uri] = arrow_fs.FileSystem.from_uri(root_uri)
    file_system, base_path = _file_systems[root_uri]
    return file_system, f"{base_path.rstrip('/')}/{_sanitise_path(uri_parts['path'])}"


def _sanitise_location(location: str) -> str:
    uri_parts = _LOCATION.fullmatch(location)
    return location[: uri_parts.start("path")] + _sanitise_path(uri_parts["path"])


def _sanitise_path(path: str) -> str:
    """Hash the path from its first invalid or path-traversal segment onward, as storefront names are untrusted."""
    segments = path.split("/")
    for depth, segment in enumerate(segments):
        if (
            segment in ("", ".", "..")
            or "\0" in segment
            or len(segment.encode()) > MAX_NAME_BYTES
        ):
            return "/".join(
                [
                    *segments[:depth],
                    hashlib.sha256("/".join(segments[depth:]).encode()).hexdigest(),
                ]
            )
    return path


def _list_folders(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for folder in batch["location"].to_pylist():
            file_system, path = _resolve_location(folder)
            file_infos = file_system.get_file_info(
                arrow_fs.FileSelector(path, allow_not_found=True)
            )
            for entries in batched(file_infos, ENTRIES_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [_to_listing_entry(folder, entry) for entry in entries]
                )


def _to_listing_entry(folder: str, entry: arrow_fs.FileInfo) -> dict:
    return {
        "location": f"{folder}/{entry.base_name}",
        "name": entry.base_name,
        "is_file": entry.is_file,
        "size_bytes": entry.size or 0,
        "modified_ms": (entry.mtime_ns or 0) // 1_000_000,
    }


def _add_file_sizes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        sizes = [
            _get_file_size(*_resolve_location(location))
            for location in batch["location"].to_pylist()
        ]
        yield batch.append_column("stored_bytes", pa.array(sizes, pa.int64()))


def _get_file_size(file_system: arrow_fs.FileSystem, path: str) -> int:
    """Return the file size, or 0 if the file is inaccessible; the error surfaces later, on read."""
    try:
        return file_system.get_file_info(path).size or 0
    except OSError:
        return 0


def _read_range(
    file_system: arrow_fs.FileSystem, path: str, start: int, size: int
) -> Iterator[bytes]:
    """Yield the header line plus the lines that follow a line feed within the byte range.

    A range with no line feed yields nothing, unless it is the first range.
    """
    with io.BufferedReader(file_system.open_input_file(path)) as file:
        file.seek(start)
        _, line_feed, lines = file.read(size).partition(b"\n")
        if line_feed:
            lines += file.readline()
        if line_feed or start == 0:
            file.seek(0)
            yield file.readline() + lines


def _read_bytes(file_system: arrow_fs.FileSystem, path: str) -> bytes:
    with file_system.open_input_stream(path, compression=None) as stream:
        return stream.readall()


def _try_write(
    location: str,
    content: bytes | None,
    origin: str | None,
    staging_path: str,
    existing_folders: set[str],
) -> str | None:
    """Write one file and return the error message, if any. ``existing_folders`` caches folders known to exist."""
    file_system, path = _resolve_location(location)
    try:
        if content is not None and _content_matches(file_system, path, content):
            return None
        with _open_input(content, origin) as source:
            for folder in {
                posixpath.dirname(path),
                posixpath.dirname(staging_path),
            } - existing_folders:
                file_system.create_dir(folder)
                existing_folders.add(folder)
            with file_system.open_output_stream(
                staging_path, compression=None
            ) as target:
                shutil.copyfileobj(source, target)
        file_system.move(staging_path, path)
    except OSError as error:
        return str(error)
    return None


def _content_matches(
    file_system: arrow_fs.FileSystem, path: str, content: bytes
) -> bool:
    return (
        file_system.get_file_info(path).size == len(content)
        and _read_bytes(file_system, path) == content
    )


def _open_input(content: bytes | None, origin: str | None) -> pa.NativeFile:
    if content is not None:
        return pa.BufferReader(content)
    if origin is None:
        raise FileNotFoundError("the file's content is not available")
    file_system, path = _resolve_location(origin)
    return file_system.open_input_stream(path, compression=None)
