"""Spark session configuration, the cluster's shared working folder, and materialization of intermediate results."""

import contextvars
import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import TypeVar

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tillhouse.folders import FileSystemClient, ScratchFolder

Item = TypeVar("Item")
Result = TypeVar("Result")

# Days, weeks and months are in UTC, and joins rely on adaptive query execution to handle skewed keys.
REQUIRED_SETTINGS = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
}

# Maximum number of IDs to look up with an IN filter instead of a join.
IN_FILTER_THRESHOLD = 256

# Applied only to settings that the session has not already set.
CLUSTER_DEFAULTS = {
    # For longer IN lists, Parquet predicate pushdown uses only the min and max values to skip rows.
    "spark.sql.parquet.pushdown.inFilterThreshold": str(IN_FILTER_THRESHOLD),
    # Split a skewed partition before its task takes five times as long as the others.
    "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "128m",
    # Use a shuffled hash join to avoid both sorts when all partitions on one side are small.
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "64m",
    # The JVM does not JIT-compile longer methods, so casting a wide CSV row in one would run at half speed.
    "spark.sql.codegen.hugeMethodLimit": "8000",
    # The tables consist mostly of IDs and paths, which Snappy compresses poorly.
    "spark.sql.parquet.compression.codec": "zstd",
}
# In local mode even skewed partitions are small, and listing folders does not need a Spark job.
LOCAL_DEFAULTS = {
    **CLUSTER_DEFAULTS,
    "spark.sql.shuffle.partitions": "16",
    "spark.sql.files.maxPartitionBytes": "32m",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "8m",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
    "spark.sql.adaptive.maxShuffledHashJoinLocalMapThreshold": "16m",
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    "spark.sql.sources.parallelPartitionDiscovery.threshold": "1000",
}

BROADCAST_LIMIT_BYTES = 64 * 2**20

_scratch_scope: contextvars.ContextVar[list[ScratchFolder]] = contextvars.ContextVar(
    "scratch_scope"
)


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Build a Spark session for warehouse jobs. If ``master`` is omitted, ``spark-submit`` sets it."""
    builder = SparkSession.builder.appName("tillhouse").config(
        map={
            "spark.ui.enabled": "false",
            # Reduce the fixed overhead of building and compiling plans, which streams incur per micro-batch.
            "spark.python.sql.dataFrameDebugging.enabled": "false",
            "spark.sql.artifact.isolation.enabled": "false",
            "spark.sql.codegen.cache.maxEntries": "2000",
            "spark.sql.ui.explainMode": "simple",
            **(settings or {}),
        }
    )
    spark = (builder.master(master) if master else builder).getOrCreate()
    configure(spark)
    return spark


def configure(spark: SparkSession) -> None:
    """Apply the settings required for correct results, plus defaults for any that are unset."""
    defaults = LOCAL_DEFAULTS if _is_local(spark) else CLUSTER_DEFAULTS
    missing_defaults = {
        name: value
        for name, value in defaults.items()
        if spark.conf.get(name, None) is None
    }
    for name, value in {**missing_defaults, **REQUIRED_SETTINGS}.items():
        spark.conf.set(name, value)


def _is_local(spark: SparkSession) -> bool:
    return spark.sparkContext.master.startswith("local")


def get_shared_folder(spark: SparkSession) -> str:
    """The library's place in the folder that all executors share, ``spark.checkpoint.dir``."""
    context = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or context.getCheckpointDir()
    )
    if not checkpoint_dir:
        if not _is_local(spark):
            raise ValueError(
                "set spark.checkpoint.dir to a folder that all executors can reach"
            )
        context.setCheckpointDir(tempfile.mkdtemp(prefix="tillhouse-"))
        checkpoint_dir = context.getCheckpointDir()
    return f"{checkpoint_dir.rstrip('/')}/tillhouse"


def materialize(rows: DataFrame, **parquet_options: str) -> DataFrame:
    """Compute ``rows`` once and store it as Parquet in the shared folder, so it survives executor loss."""
    return _write_scratch(rows, **parquet_options)[0]


def broadcast_if_small(rows: DataFrame) -> DataFrame:
    """Materialize one side of a join and broadcast it if small enough; otherwise leave it to a shuffle join.

    The rows are written without compression or dictionary encoding, so on-disk size approximates in-memory size.
    """
    uncompressed_options = {"compression": "none", "parquet.enable.dictionary": "false"}
    materialized_df, path = _write_scratch(rows, **uncompressed_options)
    is_small = (
        FileSystemClient(rows.sparkSession, path).size_bytes(path)
        <= BROADCAST_LIMIT_BYTES
    )
    return F.broadcast(materialized_df) if is_small else materialized_df


def fits_broadcast(materialized_df: DataFrame) -> bool:
    """Check a flat, materialized DataFrame against the :func:`broadcast_if_small` limit without copying it."""
    return is_within_broadcast_limit(
        materialized_df.select(F.sum(row_bytes(materialized_df))).first()[0] or 0
    )


def is_within_broadcast_limit(size_bytes: int) -> bool:
    return size_bytes <= BROADCAST_LIMIT_BYTES


def row_bytes(rows: DataFrame) -> Column:
    """Return an expression for each row's unencoded size in bytes. The schema must be flat."""
    size_exprs = [
        f"4L + ifnull(octet_length(`{name}`), 0)" if dtype == "string" else "8L"
        for name, dtype in rows.dtypes
    ]
    return F.expr(" + ".join(size_exprs))


def _write_scratch(rows: DataFrame, **options: str) -> tuple[DataFrame, str]:
    spark = rows.sparkSession
    shared_folder = get_shared_folder(spark)
    scratch_folder = FileSystemClient(spark, shared_folder).scratch(shared_folder)
    _scratch_scope.get([]).append(scratch_folder)
    rows.write.mode("append").options(**options).parquet(scratch_folder.path)
    return (
        spark.read.schema(rows.schema).parquet(scratch_folder.path),
        scratch_folder.path,
    )


@contextmanager
def scratch_scope() -> Iterator[None]:
    """Clean up the block's intermediate results on exit instead of at application shutdown."""
    scratch_folders: list[ScratchFolder] = []
    token = _scratch_scope.set(scratch_folders)
    try:
        yield
    finally:
        _scratch_scope.reset(token)
        for folder in scratch_folders:
            folder.discard()


def run_concurrently(
    spark: SparkSession, step: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Run ``step`` concurrently on a small number of independent items to keep the cluster utilized."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run,
                inheritable_thread_target(spark)(step),
                item,
            )
            for item in items
        ]
        return [future.result() for future in futures]


def create_literal_df(
    spark: SparkSession, rows: Sequence[tuple], schema: str | StructType
) -> DataFrame:
    """Create a small DataFrame of literal rows that is embedded in the query plan and needs no Python workers."""
    struct_type = StructType.fromDDL(schema) if isinstance(schema, str) else schema
    records = [dict(zip(struct_type.names, row)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )
