"""Parse metadata from filenames and build destination paths within a bucket.

Storefronts name a full load ``orders_20260404.csv`` and a delta ``batch_07_orders_delta.csv``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import ENTITY_NAMES
from tillhouse.functions.casts import safe_cast

_ENTITY_PATTERN = "|".join(ENTITY_NAMES)
# The (?i) flag is case-insensitive for ASCII letters only.
_FULL_LOAD_NAME_PATTERN = rf"(?i)\A({_ENTITY_PATTERN})_(\d{{4}})(\d\d)(\d\d)\z"
_DELTA_LOAD_NAME_PATTERN = rf"(?i)\Abatch_(\d+)_({_ENTITY_PATTERN})_delta\z"

FILENAME_COLUMNS = (
    "entity_type",
    "load_type",
    "batch_id",
    "file_date",
    "validated_filename",
)
PARTITION_COLUMNS = ("load_type", "entity_type", "partition_date")


def with_name_metadata(files: DataFrame) -> DataFrame:
    """Add ``FILENAME_COLUMNS`` parsed from ``filename``; all are null if the name is unrecognised.

    Delta filenames contain no date, so their ``file_date`` is derived from ``arrived_at``.
    """
    stem = F.replace("filename", F.lit(".csv"))
    filename_date = safe_cast(
        F.regexp_replace(stem, _FULL_LOAD_NAME_PATTERN, "$2-$3-$4"), "DATE"
    )
    parsed_df = files.withColumns(
        {
            "_day": F.when(stem.rlike(_FULL_LOAD_NAME_PATTERN), filename_date),
            "_batch": F.regexp_extract(stem, _DELTA_LOAD_NAME_PATTERN, 1),
        }
    )
    is_full = F.expr("_day IS NOT NULL")
    is_delta = F.expr("_batch <> ''")
    entity = F.when(is_full, F.regexp_extract(stem, _FULL_LOAD_NAME_PATTERN, 1)).when(
        is_delta, F.regexp_extract(stem, _DELTA_LOAD_NAME_PATTERN, 2)
    )
    padded_batch_id = F.expr(
        "concat('batch_', lpad(_batch, greatest(length(_batch), 3), '0'))"
    )
    metadata_df = parsed_df.withColumns(
        {
            "entity_type": F.lower(entity),
            "load_type": F.when(is_full, "full").when(is_delta, "delta"),
            "batch_id": F.when(is_delta, padded_batch_id),
            "file_date": F.when(is_delta, F.to_date("arrived_at")).otherwise(
                F.col("_day")
            ),
        }
    )
    canonical_name = F.expr(
        "entity_type || '_' || load_type || ifnull('_' || batch_id, '') || '_' || file_date || '.csv'"
    )
    return metadata_df.withColumn("validated_filename", canonical_name).drop(
        "_day", "_batch"
    )


def validated_path() -> Column:
    """Build the partitioned path of a validated file from its ``FILENAME_COLUMNS``."""
    return F.expr(
        "concat('validated/load_type=', load_type, '/entity_type=', entity_type,"
        " '/date=', file_date, '/', validated_filename)"
    )


def quarantine_path() -> Column:
    """Build the quarantine path of a rejected file, keeping its original filename."""
    return F.expr(
        "concat('quarantine/', if(entity_type IS NULL, 'inbox_unrecognised/', ''), filename)"
    )


def archive_path(source_file: Column) -> Column:
    return F.regexp_replace(source_file, r"(?s)\A(.*?)/validated/", "$1/archive/")


def partition_value(path: Column, key: str) -> Column:
    """Extract the value of the ``key=value`` partition folder in ``path``, or null if it is missing or empty."""
    return F.nullif(F.regexp_extract(path, f"/{key}=([^/]*)/", 1), F.lit(""))


def with_partition_values(files: DataFrame) -> DataFrame:
    """Add ``PARTITION_COLUMNS`` parsed from the ``source_file`` path."""
    path = F.col("source_file")
    return files.withColumns(
        {
            "load_type": partition_value(path, "load_type"),
            "entity_type": partition_value(path, "entity_type"),
            "partition_date": partition_value(path, "date").try_cast("date"),
        }
    )
