"""List the files in the validated area and archive those that have been loaded."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.functions import csv_text
from tillhouse.functions.file_names import (
    PARTITION_COLUMNS,
    archive_path,
    with_partition_values,
)
from tillhouse.operators.history import latest
from tillhouse.plans.operations.logs import read_runs_by_file
from tillhouse.session import broadcast_if_small, materialize
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.loose_files import fetch_files, write_files
from tillhouse.sources.warehouse import Warehouse


def list_routed_files(warehouse: Warehouse, notifications_df: DataFrame) -> DataFrame:
    """List the standalone files in this warehouse's validation notifications, timestamped by their latest arrival."""
    return materialize(
        latest(
            notifications_df,
            ["source_file"],
            ["arrived_at", "file_id", "validation_id"],
        ).select(
            "source_file",
            F.col("arrived_at").alias("validated_at"),
            "validation_id",
            "size_bytes",
            warehouse.file_location(F.col("source_file")).alias("location"),
        )
    )


def get_validated_files(warehouse: Warehouse) -> FileSet:
    """Return all files that passed validation in this warehouse, with their partition values."""
    routed_df = list_routed_files(warehouse, warehouse.read("validated_notices"))
    return FileSet("source_file", loose=with_partition_values(routed_df))


def validated_files(
    warehouse: Warehouse,
    load_type: str | None = None,
    day: date | None = None,
    with_archive: bool = False,
) -> FileSet:
    """Return the source's validated files and those routed by this warehouse, with their partition values."""
    files = warehouse.source.validated(load_type, day)
    if warehouse.table("validated_notices").exists:
        files = files.overlaid(
            list_routed_files(warehouse, warehouse.read("validated_notices"))
        )
    if warehouse.table("archived_files").exists:
        location = warehouse.file_location(F.col("final_path")).alias("location")
        archived_df = warehouse.read("archived_files").select(
            "source_file", "validated_at", "size_bytes", location
        )
        files = (
            files.overlaid(archived_df) if with_archive else files.without(archived_df)
        )
    files = files.transform(with_partition_values)
    if load_type:
        files = files.where(F.col("load_type") == load_type)
    if day:
        files = files.where(F.col("partition_date") == day)
    return files


def archive_files(warehouse: Warehouse) -> None:
    """Copy the successfully loaded files to archive/, then soft-delete them from the validated area.

    A file is soft-deleted by recording it in ``archived_files``, only after its copy has been read back and
    verified by checksum. The original remains in place because the library never deletes stored files.
    """
    loaded_df = broadcast_if_small(
        read_runs_by_file(warehouse)
        .where("status = 'SUCCESS' AND source_file IS NOT NULL")
        .groupBy("source_file")
        .agg(F.min("started_at").alias("first_success_at"))
    )
    to_archive_df = (
        validated_files(warehouse)
        .transform(lambda df: df.join(loaded_df, "source_file"))
        .read()
    )
    final_path = archive_path(F.col("source_file"))
    copies_df = to_archive_df.select(
        "source_file",
        "validated_at",
        "size_bytes",
        "first_success_at",
        final_path.alias("final_path"),
        F.sha2("content", 256).alias("sha256"),
        warehouse.file_location(final_path).alias("location"),
        "content",
    )
    read_back_df = fetch_files(
        materialize(write_files(copies_df, warehouse.drafts_folder)), unreadable_ok=True
    )
    verified_df = read_back_df.where("sha2(content, 256) = sha256")
    warehouse.table("archived_files").append(
        verified_df.select(copies_df.drop("location", "content").columns)
    )


def archive_loaded_files(spark: SparkSession, folder: str) -> DataFrame:
    """Archive the successfully loaded validated files, and return every file's archive status and path."""
    warehouse = Warehouse.open(spark, folder)
    archive_files(warehouse)
    archived_df = warehouse.read("archived_files").selectExpr(
        "source_file", "true AS archived", "first_success_at", "final_path"
    )
    pending_df = validated_files(warehouse).listing.selectExpr(
        "source_file", "false AS archived", "source_file AS final_path"
    )
    return archived_df.unionByName(pending_df, allowMissingColumns=True)


def partition_inventory(spark: SparkSession, folder: str) -> DataFrame:
    """Count the files, buckets, bytes and data lines in each partition of the validated area."""
    files_df = validated_files(Warehouse.open(spark, folder)).read()
    text = F.col("content").cast("string")
    # Every newline except a trailing one starts a data line.
    data_line_count = csv_text.count_occurrences(text, "\n") - text.endswith("\n").cast(
        "int"
    )
    return files_df.groupBy(*PARTITION_COLUMNS).agg(
        F.expr("count(*) AS file_count"),
        F.expr("count(DISTINCT substring_index(source_file, '/', 1)) AS bucket_count"),
        F.expr("sum(octet_length(content)) AS total_bytes"),
        F.expr("bigint(max(octet_length(content))) AS largest_file_bytes"),
        F.sum(data_line_count).alias("data_lines"),
    )
