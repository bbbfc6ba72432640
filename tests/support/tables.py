"""Helpers for writing small source tables, running the SQL definitions, and comparing rows."""

import math
import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import AbstractContextManager, contextmanager
from datetime import UTC, datetime
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from tillhouse.sources.schemas import SOURCE_SCHEMAS
from tillhouse.sources.table import Table
from tillhouse.sql_definitions import definition

Rows = list[dict]

ARROW_TYPES = {
    "string": pa.string(),
    "binary": pa.binary(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "double": pa.float64(),
    "boolean": pa.bool_(),
    "date": pa.date32(),
    "timestamp": pa.timestamp("us", "UTC"),
}


def at(text: str) -> datetime:
    return datetime.fromisoformat(text).replace(tzinfo=UTC)


def get_column_types(table: str) -> dict[str, str]:
    return dict(column.split() for column in SOURCE_SCHEMAS[table].split(","))


def to_arrow_table(table: str, rows: Rows) -> pa.Table:
    schema = pa.schema(
        {
            name: ARROW_TYPES[spark_type]
            for name, spark_type in get_column_types(table).items()
        }
    )
    return pa.Table.from_pylist(rows, schema)


def append_rows(folder: Path, table: str, rows: Rows) -> None:
    """Append rows to a source table as a new Parquet file. Missing columns are written as null."""
    table_dir = folder / f"{table}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(
        to_arrow_table(table, rows),
        table_dir / f"part-{len(list(table_dir.iterdir()))}.parquet",
    )


def write_source(folder: Path, tables: Mapping[str, Rows]) -> str:
    for table, rows in tables.items():
        append_rows(folder, table, rows)
    return str(folder)


def read_source_rows(folder: str, table: str) -> Rows:
    return pq.read_table(f"{folder}/{table}.parquet").to_pylist()


def run_sql_definition(name: str, folder: str, **overrides: Rows) -> Rows:
    """Run a SQL definition in DuckDB against a source folder, replacing any tables given in ``overrides``."""
    with duckdb.connect() as connection:
        connection.sql("SET TimeZone = 'UTC'")
        for table in SOURCE_SCHEMAS:
            path = Path(folder, f"{table}.parquet")
            if table in overrides:
                connection.register(table, to_arrow_table(table, overrides[table]))
            elif path.exists():
                connection.read_parquet(
                    str(path / "*" if path.is_dir() else path)
                ).create_view(table)
        return connection.sql(definition(name)).to_arrow_table().to_pylist()


def collect_rows(result: DataFrame | Iterable[dict]) -> Rows:
    return (
        result.toArrow().to_pylist() if isinstance(result, DataFrame) else list(result)
    )


def only(rows: Iterable[dict], *columns: str) -> Rows:
    return [{column: row[column] for column in columns} for row in rows]


def without(rows: Iterable[dict], *columns: str) -> Rows:
    return [
        {column: value for column, value in row.items() if column not in columns}
        for row in rows
    ]


def assert_rows_equal(
    actual: DataFrame | Iterable[dict], expected: DataFrame | Iterable[dict]
) -> None:
    """Assert that the rows are equal, ignoring order and comparing doubles with a small tolerance."""

    def sort_key(row: dict) -> tuple[list, list]:
        values = [row[column] for column in sorted(row)]
        exact_values = [str(value) for value in values if not isinstance(value, float)]
        return exact_values, [value for value in values if isinstance(value, float)]

    actual = sorted(collect_rows(actual), key=sort_key)
    expected = sorted(collect_rows(expected), key=sort_key)
    for actual_row, expected_row in zip(actual, expected):
        within_tolerance = {
            column: value
            for column, value in expected_row.items()
            if isinstance(value, float)
            and isinstance(actual_row.get(column), float)
            and math.isclose(actual_row[column], value, rel_tol=1e-11, abs_tol=1e-12)
        }
        assert actual_row | within_tolerance == expected_row
    assert len(actual) == len(expected)


def read_bucket_files(warehouse: str | Path) -> dict[str, bytes]:
    """Return the contents of every file in a warehouse's buckets, keyed by ``<bucket>/<path>``."""
    buckets = Path(warehouse, "buckets")
    return {
        str(path.relative_to(buckets)): path.read_bytes()
        for path in buckets.rglob("*")
        if path.is_file()
    }


@contextmanager
def settings(spark: SparkSession, values: Mapping[str, str]) -> Iterator[None]:
    original_conf = {name: spark.conf.get(name, None) for name in values}
    for name, value in values.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_conf.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


@contextmanager
def stopped_before_writing(table: str) -> Iterator[None]:
    """Inject a failure just before ``table`` is written, and assert that the block raises it."""
    original_write = Table._write

    def fail_or_write(self: Table, *args):
        if self.name == table:
            raise RuntimeError("stopped by the test")
        return original_write(self, *args)

    with pytest.MonkeyPatch.context() as patch, pytest.raises(
        Exception, match="stopped by the test"
    ):
        patch.setattr(Table, "_write", fail_or_write)
        yield


def track_rows_read(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    """Yield a function that, after the block exits, returns the number of rows its jobs read from files."""
    return _track_stage_metric(spark, lambda stage: stage.inputRecords())


def track_rows_shuffled(
    spark: SparkSession,
) -> AbstractContextManager[Callable[[], int]]:
    """Like :func:`track_rows_read`, but count shuffle records written."""
    return _track_stage_metric(spark, lambda stage: stage.shuffleWriteRecords())


@contextmanager
def counting_bytes_shuffled(spark: SparkSession) -> Iterator[Callable[[], int]]:
    """Track shuffle write bytes application-wide, since a streaming query runs its batches in its own job group."""
    sc = spark.sparkContext._jsc.sc()

    def get_shuffle_write_bytes() -> int:
        sc.listenerBus().waitUntilEmpty()
        return sc.statusStore().executorSummary("driver").totalShuffleWrite()

    before = get_shuffle_write_bytes()
    yield lambda: after - before
    after = get_shuffle_write_bytes()


def track_task_count(spark: SparkSession) -> AbstractContextManager[Callable[[], int]]:
    return _track_stage_metric(spark, lambda stage: stage.numCompleteTasks())


@contextmanager
def _track_stage_metric(
    spark: SparkSession, measure: Callable[..., int]
) -> Iterator[Callable[[], int]]:
    sc = spark.sparkContext
    group_id = uuid.uuid4().hex

    def get_total() -> int:
        sc._jsc.sc().listenerBus().waitUntilEmpty()
        tracker = sc.statusTracker()
        store = sc._jsc.sc().statusStore()
        stages = {
            stage
            for job in tracker.getJobIdsForGroup(group_id)
            for stage in tracker.getJobInfo(job).stageIds
        }
        return sum(
            measure(store.lastStageAttempt(stage))
            for stage in stages
            if tracker.getStageInfo(stage)
        )

    sc.setJobGroup(group_id, "counted")
    try:
        yield get_total
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
