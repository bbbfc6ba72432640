"""Parse the queue of file arrival notifications, split it into task batches, and reconcile it with the inbox."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import FILES_PER_BATCH
from tillhouse.functions.casts import safe_cast
from tillhouse.operators.ranking import with_row_number
from tillhouse.session import materialize
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.warehouse import Warehouse

NOTIFICATION_SCHEMA = "struct<bucket string, name string, size string, timeCreated string, eventType string>"
TASK_SCHEMA = """
    batch_id string, batch_no bigint, processing_mode string, submitted_at timestamp, file_count bigint,
    files array<struct<
        position int, message_id bigint, bucket_name string, filename string,
        size_bytes bigint, arrived_at timestamp
    >>
"""

_INBOX_PREFIX = "inbox/"
_FILE_KEY = ["bucket_name", "filename"]


def parse_notifications(events_df: DataFrame) -> DataFrame:
    """Return one row per message with its file metadata, or the ``problem`` that makes it invalid."""
    # The parser stops at the first closing brace and may return partial results for a truncated
    # object. Wrapped in an envelope, the payload only parses fully if it is exactly one complete value.
    envelope = F.from_json(
        F.concat(F.lit('{"notices": ['), "payload", F.lit('], "closed": true}')),
        f"notices array<{NOTIFICATION_SCHEMA}>, closed boolean, malformed string",
        {"allowSingleQuotes": "false", "columnNameOfCorruptRecord": "malformed"},
    )
    rejection_reason = F.expr(f"""CASE
            WHEN (_e.closed AND _e.malformed IS NULL AND size(_e.notices) = 1) IS NOT TRUE THEN 'malformed'
            WHEN _notice.eventType IS DISTINCT FROM 'OBJECT_FINALIZE' THEN 'other_event'
            WHEN _notice.bucket IS NULL THEN 'no_bucket'
            WHEN startswith(_notice.name, '{_INBOX_PREFIX}') IS NOT TRUE THEN 'outside_inbox'
        END""")
    return (
        events_df.distinct()
        # Going through explode ensures the payload is parsed only once, regardless of downstream filters.
        .withColumn("_e", F.explode(F.array(envelope)))
        .withColumn("_notice", F.expr("get(_e.notices, 0)"))
        .select(
            *events_df.columns,
            rejection_reason.alias("problem"),
            F.expr("_notice.bucket AS bucket_name"),
            F.expr(f"substring(_notice.name, {len(_INBOX_PREFIX) + 1}) AS filename"),
            safe_cast(F.col("_notice.size"), "INTEGER").alias("size_bytes"),
            safe_cast(F.col("_notice.timeCreated"), "TIMESTAMP").alias("arrived_at"),
        )
    )


def assign_batches(
    valid_df: DataFrame, batch_size: int, last_batch_no: int = 0
) -> DataFrame:
    """Assign messages, oldest first, to consecutive batches numbered after ``last_batch_no``."""
    messages_df = valid_df.drop("payload", "problem")
    return with_row_number(
        messages_df, "_place", ["publish_time", "message_id"]
    ).selectExpr(
        "message_id",
        f"{last_batch_no} + 1 + (_place - 1) DIV {batch_size} AS batch_no",
        f"int((_place - 1) % {batch_size} + 1) AS position",
        *_FILE_KEY,
        "size_bytes",
        "arrived_at",
    )


def build_task_payloads(batched_df: DataFrame) -> DataFrame:
    """Build one ``TASK_SCHEMA`` row per batch."""
    file_entry = F.struct(
        "position", "message_id", *_FILE_KEY, "size_bytes", "arrived_at"
    )
    return (
        batched_df.groupBy("batch_no")
        .agg(F.sort_array(F.collect_list(file_entry)).alias("files"))
        .selectExpr(
            "format_string('task-%010d', batch_no) AS batch_id",
            "batch_no",
            "'event_driven' AS processing_mode",
            "current_timestamp() AS submitted_at",
            "size(files) AS file_count",
            "files",
        )
    )


def drain_queue(warehouse: Warehouse, batch_size: int = FILES_PER_BATCH) -> None:
    """Turn unconsumed messages into task payloads.

    Batch assignments are committed first, then payloads are written, and only then are messages marked as
    consumed. Delivery is at-least-once: an interruption can duplicate a task, but always with the same files.
    """
    if batch_size < 1:
        raise ValueError("a batch must hold at least one file")
    batches_table = warehouse.table("task_batches")
    consumed_table = warehouse.table("consumed_messages")
    dead_letter_table = warehouse.table("unusable_messages")
    events_df = warehouse.read("upload_events")
    for processed_table in (batches_table, dead_letter_table):
        if processed_table.exists:
            events_df = events_df.join(
                processed_table.read(), "message_id", "left_anti"
            )
    notifications_df = materialize(parse_notifications(events_df))
    dead_letter_table.append(
        notifications_df.where("problem IS NOT NULL").select(
            *events_df.columns, "problem"
        )
    )

    last_batch_no = (
        batches_table.read().agg(F.max("batch_no")).first()[0]
        if batches_table.exists
        else None
    )
    batches_table.append(
        assign_batches(
            notifications_df.where("problem IS NULL"), batch_size, last_batch_no or 0
        )
    )

    backlog = Backlog(consumed_table, [batches_table])
    unsent_df = backlog.changes(batches_table)
    build_task_payloads(unsent_df).write.mode("append").json(_task_folder(warehouse))
    consumed_table.append(
        unsent_df.selectExpr("message_id", "current_timestamp() AS consumed_at"),
        backlog.marks,
    )


def read_tasks(warehouse: Warehouse) -> DataFrame:
    """Read the delivered task payloads, deduplicated by ``batch_id``."""
    payloads_df = warehouse.spark.read.schema(TASK_SCHEMA).json(
        _task_folder(warehouse), mode="FAILFAST"
    )
    return payloads_df.dropDuplicates(["batch_id"])


def _task_folder(warehouse: Warehouse) -> str:
    return f"{warehouse.root}/tasks"


def reconcile_notifications(events_df: DataFrame, listing_df: DataFrame) -> DataFrame:
    """Reconcile notifications with stored files by bucket and filename."""
    notified_df = (
        parse_notifications(events_df)
        .where("problem IS NULL")
        .groupBy(*_FILE_KEY)
        .agg(
            F.expr("count(*) AS notice_count"),
            F.expr(
                "max_by(size_bytes, struct(publish_time, message_id)) AS announced_bytes"
            ),
        )
    )
    stored_df = listing_df.groupBy(*_FILE_KEY).agg(
        F.expr("count(*) AS file_count"),
        F.expr("max_by(size_bytes, struct(arrived_at, file_id)) AS stored_bytes"),
    )
    return notified_df.join(stored_df, _FILE_KEY, "full").selectExpr(
        *_FILE_KEY,
        "ifnull(notice_count, 0) AS notice_count",
        "ifnull(file_count, 0) AS file_count",
        "announced_bytes",
        "stored_bytes",
        """CASE
            WHEN file_count IS NULL THEN 'missing_file'
            WHEN notice_count IS NULL THEN 'unannounced'
            WHEN announced_bytes <> stored_bytes THEN 'size_mismatch'
            ELSE 'matched'
        END AS status""",
    )


def queue_drain_batches(
    spark: SparkSession, folder: str, batch_size: int = FILES_PER_BATCH
) -> DataFrame:
    """Drain the notification queue into task batches and return each valid message with its batch."""
    warehouse = Warehouse.open(spark, folder)
    drain_queue(warehouse, batch_size)
    return warehouse.read("task_batches")


def inbox_event_reconciliation(spark: SparkSession, folder: str) -> DataFrame:
    """Find notifications without a file, files without a notification, and size mismatches."""
    warehouse = Warehouse.open(spark, folder)
    return reconcile_notifications(
        warehouse.read("upload_events"), warehouse.source.inbox().listing
    )
