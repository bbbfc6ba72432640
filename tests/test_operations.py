from pathlib import Path

from tests.support.tables import append_rows, at
from tillhouse.plans.operations.gate_reports import batch_processing_log
from tillhouse.sources.warehouse import Warehouse


def make_validation_record(validation_id: str, task_id: str, validated_at: str) -> dict:
    record = dict(
        validation_id=validation_id,
        task_id=task_id,
        validation_timestamp=at(validated_at),
    )
    return record | dict(validation_status="PASS", processing_time_ms=500)


def test_batch_log_records_each_batch_once_in_its_date_partition(
    spark, tmp_path, lasting
):
    source = tmp_path / "source"
    append_rows(
        source,
        "validation_log",
        [
            make_validation_record("a", "night", "2026-03-01 23:59:59"),
            make_validation_record("b", "night", "2026-03-02"),
        ],
    )
    warehouse_dir = lasting(source)
    batch_processing_log(spark, warehouse_dir)
    append_rows(
        source,
        "validation_log",
        [make_validation_record("c", "noon", "2026-03-03 12:00")],
    )
    batch_processing_log(spark, warehouse_dir)

    logged_batches = (
        Warehouse.open(spark, warehouse_dir)
        .read("batch_log")
        .select("task_id", "processing_time_ms")
        .collect()
    )
    assert sorted(logged_batches) == [("night", 1500), ("noon", 500)]
    partitions = sorted(
        path.name
        for path in Path(warehouse_dir, "tables", "batch_log").glob("*/log_date=*")
    )
    assert partitions == ["log_date=2026-03-02", "log_date=2026-03-03"]
