"""Run Structured Streaming queries against a warehouse."""

import threading
from collections.abc import Callable

from pyspark.sql import DataFrame

from tillhouse.session import configure, scratch_scope
from tillhouse.sources.warehouse import Warehouse

SWEEP_INTERVAL_SECONDS = 60


def run_stream(
    warehouse: Warehouse,
    name: str,
    stream: DataFrame,
    process_batch: Callable[[DataFrame, int], None],
    trigger_interval: str | None = None,
    sweep: Callable[[], None] = lambda: None,
) -> None:
    """Call ``process_batch`` with each micro-batch and its ID, resuming from the checkpoint for ``name``.

    The query stops after processing all available data, unless ``trigger_interval`` is set, e.g. to ``30 seconds``.
    An interrupted batch is replayed with the same rows and ID. ``sweep`` polls for input that the stream misses.
    It runs between batches every ``SWEEP_INTERVAL_SECONDS``, even when the stream is idle, and once at the end.
    """
    write_lock = threading.Lock()

    def run_batch(batch_df: DataFrame, batch_id: int) -> None:
        configure(batch_df.sparkSession)
        with write_lock, scratch_scope():
            process_batch(batch_df, batch_id)

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    writer = stream.writeStream.foreachBatch(run_batch).trigger(**trigger)
    query = writer.option(
        "checkpointLocation", f"{warehouse.root}/streams/{name}"
    ).start()
    try:
        has_terminated = False
        while not has_terminated:
            has_terminated = query.awaitTermination(SWEEP_INTERVAL_SECONDS)
            with write_lock, scratch_scope():
                sweep()
    finally:
        query.stop()
