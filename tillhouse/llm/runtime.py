"""Runtime support for the corpus operators: session config, executor code distribution and intermediate results."""

import contextvars
import io
import zipfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from functools import cache, partial
from pathlib import Path

from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

import tillhouse
from tillhouse.folders import FileSystemClient
from tillhouse.session import configure, materialize, scratch_scope, get_shared_folder

# Applied unless already set on the session. Documents are long, so batch sizes tuned for typical rows are too large.
TEXT_SPARK_DEFAULTS = {
    "spark.sql.execution.arrow.maxBytesPerBatch": "4m",
    "spark.sql.parquet.columnarReaderBatchSize": "512",
}
INTERMEDIATE_WRITE_OPTIONS = {
    "compression": "zstd",
    "parquet.compression.codec.zstd.level": "1",
    "parquet.block.size": str(16 * 2**20),
}
ROW_GROUP_BYTES = 128 * 2**20
_SHUFFLE_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"


def configure_for_texts(spark: SparkSession) -> None:
    """Apply the library's Spark config, plus any ``TEXT_SPARK_DEFAULTS`` not already set on the session."""
    configure(spark)
    for key, value in TEXT_SPARK_DEFAULTS.items():
        if spark.conf.get(key, None) is None:
            spark.conf.set(key, value)


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Configure the session for long texts and read the table ``name`` from a corpus folder."""
    configure_for_texts(spark)
    return spark.read.parquet(f"{folder}/{name}.parquet")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Read the documents table. A single small file may be one row group, so it is repartitioned across all cores."""
    documents = read_table(spark, folder, "documents")
    is_single_file = len(documents.inputFiles()) == 1
    if (
        is_single_file
        and FileSystemClient(spark, folder).size_bytes(f"{folder}/documents.parquet")
        <= ROW_GROUP_BYTES
    ):
        return documents.repartition(spark.sparkContext.defaultParallelism)
    return documents


def utf8(text: str | Column) -> Column:
    """Return the UTF-8 bytes of a text column, treating null as empty."""
    return F.coalesce(text, F.lit("")).cast("binary")


def to_valid_utf8(text: str) -> Column:
    """Like :func:`utf8`, but replace malformed byte sequences."""
    return utf8(F.make_valid_utf8(text))


def words(text: Column) -> Column:
    """Split text into an array of words. Null produces an empty array."""
    return F.regexp_extract_all(F.coalesce(text, F.lit("")), F.lit(WORD_PATTERN), 0)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Return ``body(value)``, evaluating ``value`` once per row even if ``body`` uses it in a higher-order function."""
    return F.transform(F.array(value), lambda bound: body(bound))[0]


def store(rows: DataFrame) -> DataFrame:
    """Materialize a DataFrame to the shared folder and clean up its shuffle files, which retries no longer need."""
    conf = rows.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP)
    conf.set(_SHUFFLE_CLEANUP, "true")
    try:
        return materialize(rows, **INTERMEDIATE_WRITE_OPTIONS)
    finally:
        conf.set(_SHUFFLE_CLEANUP, previous_value)


@contextmanager
def steps() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Delete the block's intermediate results on exit. Yields a function to store a result that outlives the block."""
    outer_context = contextvars.copy_context()
    with scratch_scope():
        yield partial(outer_context.run, store)


def ship_library(spark: SparkSession) -> None:
    """Make this library importable by the executors' Python workers, whether or not it is installed there."""
    _add_library_py_file(spark.sparkContext)


@cache
def _add_library_py_file(context: SparkContext) -> None:
    package_dir = Path(tillhouse.__file__).parent
    if not package_dir.is_dir():
        return  # The package was submitted as an archive, so the executors already have it.
    archive = io.BytesIO()
    with zipfile.ZipFile(archive, "w") as zip_file:
        for module in package_dir.rglob("*.py"):
            zip_file.writestr(
                module.relative_to(package_dir.parent).as_posix(), module.read_bytes()
            )

    spark = SparkSession.active()
    shared_folder = get_shared_folder(spark)
    fs = FileSystemClient(spark, shared_folder)
    path = fs.qualified(f"{fs.scratch(shared_folder).path}/{package_dir.name}.zip")
    fs.create(path, archive.getvalue())
    context.addPyFile(path)
