"""Alerts for files that fail validation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.functions.file_names import quarantine_path
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse


def failure_alerts(validation_log_df: DataFrame) -> DataFrame:
    """Build one alert per FAIL record, with enough detail to act on it without opening the file."""
    return validation_log_df.where("validation_status = 'FAIL'").select(
        "validation_id",
        F.col("validation_timestamp").alias("failed_at"),
        "filename",
        "entity_type",
        "failed_check",
        "expected_value",
        "actual_value",
        F.concat_ws("/", "bucket_name", quarantine_path()).alias("quarantine_path"),
    )


def raise_alerts(warehouse: Warehouse, records_df: DataFrame) -> None:
    """Append alerts for failed validations to ``failure_alerts``, skipping duplicates however late they arrive.

    Duplicates share a timestamp, so deduplication only scans existing alerts in this batch's time range.
    """
    alerts_df = materialize(failure_alerts(records_df).distinct())
    time_range = alerts_df.selectExpr(
        "unix_micros(min(failed_at))", "unix_micros(max(failed_at))"
    ).first()
    in_time_range = F.col("failed_at").between(
        *(F.timestamp_micros(F.lit(bound or 0)) for bound in time_range)
    )
    warehouse.table("failure_alerts").append_new(
        alerts_df, ["validation_id"], in_time_range
    )
