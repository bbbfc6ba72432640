import json
import random
from collections import defaultdict
from pathlib import Path

from tests.support import by_hand
from tests.support.awkward import contracts, make_csv
from tests.support.by_hand import files_by_destination, expected_inbox_results
from tests.support.tables import (
    append_rows,
    assert_rows_equal,
    at,
    counting_bytes_shuffled,
    track_task_count,
    run_sql_definition,
    only,
    collect_rows,
    read_source_rows,
    stopped_before_writing,
    read_bucket_files,
    write_source,
)
from tillhouse import session
from tillhouse.plans.intake.audit import validate_and_log, read_own_validation_records
from tillhouse.plans.intake.notices import queue_drain_batches, read_tasks
from tillhouse.plans.intake.routing import (
    inbox_backfill_route,
    quarantine_reprocess,
    route_files,
    scan_exit_code,
)
from tillhouse.plans.intake.tasks import task_batch_validate
from tillhouse.sources.warehouse import Warehouse

VALID_ORDERS_CSV = make_csv("orders", "full", {"order_id": "o1"}).encode()


def make_inbox_file(file_id: int, filename: str, bucket: str = "shop") -> dict:
    metadata = dict(
        file_id=file_id,
        bucket_name=bucket,
        filename=filename,
        arrived_at=at("2026-04-04"),
    )
    return metadata | dict(size_bytes=len(VALID_ORDERS_CSV), content=VALID_ORDERS_CSV)


def test_interrupted_backfill_resumes_without_rewriting_stored_files(
    spark, awkward, lasting
):
    warehouse_dir = lasting(awkward)
    results = expected_inbox_results(awkward)
    with stopped_before_writing("routing_log"):
        inbox_backfill_route(spark, warehouse_dir)
    mtimes = {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse_dir, "buckets").rglob("*")
    }

    routed_df = inbox_backfill_route(spark, warehouse_dir)
    stored_ids = {file["file_id"] for file in files_by_destination(results).values()}
    expected = [
        result
        | {"routing_type": "passed" if result["passed"] else "failed"}
        | {"superseded": result["file_id"] not in stored_ids}
        for result in results
    ]
    assert_rows_equal(routed_df, only(expected, *routed_df.columns))
    assert scan_exit_code(routed_df) == 1
    assert read_bucket_files(warehouse_dir) == {
        path: file["content"] for path, file in files_by_destination(results).items()
    }
    assert mtimes == {
        path: path.stat().st_mtime_ns
        for path in Path(warehouse_dir, "buckets").rglob("*")
    }

    warehouse = Warehouse.open(spark, warehouse_dir)
    assert_rows_equal(
        read_own_validation_records(warehouse).select("file_id"),
        only(results, "file_id"),
    )
    assert_rows_equal(
        warehouse.read("routing_log").select("file_id").dropna(),
        only(results, "file_id"),
    )
    passed = [result for result in results if result["passed"]]
    assert_rows_equal(
        warehouse.read("validated_notices").select("file_id"), only(passed, "file_id")
    )


def test_unsafe_filenames_are_quarantined_and_write_errors_are_isolated(
    spark, tmp_path, lasting
):
    # Synthetic filenames that attempt path traversal or exceed the filesystem's length limit.
    names = ["../../validated/escaped.csv", "..", "x" * 300, "orders_20260404.csv"]
    files = [
        *(make_inbox_file(n, name) for n, name in enumerate(names)),
        make_inbox_file(9, names[-1], bucket="blocked"),
    ]
    warehouse_dir = lasting(
        write_source(
            tmp_path / "source", {"inbox_files": files, "column_contracts": contracts()}
        )
    )
    blocking_file = Path(warehouse_dir, "buckets", "blocked")
    blocking_file.parent.mkdir()
    blocking_file.write_text("a file where the bucket's folder should be")

    routing_types = {
        row.file_id: row.routing_type
        for row in inbox_backfill_route(spark, warehouse_dir).collect()
    }
    assert routing_types == {
        0: "failed",
        1: "failed",
        2: "failed",
        3: "passed",
        9: "error",
    }
    assert (
        sum(
            path.startswith("shop/quarantine/inbox_unrecognised/")
            for path in read_bucket_files(warehouse_dir)
        )
        == 3
    )

    blocking_file.unlink()
    assert (
        inbox_backfill_route(spark, warehouse_dir)
        .where("file_id = 9")
        .first()
        .routing_type
        == "passed"
    )
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert warehouse.read("routing_log").count() == len(files) + 1
    logged_paths = {
        row.stored_at.partition("/buckets/")[2]
        for row in warehouse.read("routing_log").collect()
    }
    assert logged_paths == set(read_bucket_files(warehouse_dir))
    assert_rows_equal(
        warehouse.read("validated_notices").select("file_id"),
        [{"file_id": 3}, {"file_id": 9}],
    )


def test_new_contract_releases_files_from_quarantine(spark, awkward, lasting):
    warehouse_dir = lasting(awkward)
    result_pairs = zip(
        expected_inbox_results(awkward, 1), expected_inbox_results(awkward, 2)
    )
    quarantined_pairs = [(old, new) for old, new in result_pairs if not old["passed"]]
    expected = [
        only([new], "file_id", "failed_checks", "destination_path")[0]
        | {"first_failed_check": old["failed_checks"][0], "released": new["passed"]}
        for old, new in quarantined_pairs
    ]
    assert any(row["released"] for row in expected)
    assert_rows_equal(quarantine_reprocess(spark, warehouse_dir), expected)

    expected_files = files_by_destination(
        [*expected_inbox_results(awkward), *(new for _, new in quarantined_pairs)]
    )
    assert read_bucket_files(warehouse_dir) == {
        path: file["content"] for path, file in expected_files.items()
    }
    v1_failures_df = read_own_validation_records(
        Warehouse.open(spark, warehouse_dir)
    ).where("contract_version = 1 AND validation_status = 'FAIL'")
    assert v1_failures_df.count() == len(quarantined_pairs)


def test_quarantine_reads_are_partitioned_by_actual_file_size(spark, tmp_path):
    # Synthetic data: tiny files with a declared size of 40 GB each.
    files = [
        make_inbox_file(1, "orders_20260401.csv"),
        make_inbox_file(2, "orders_20260402.csv") | {"content": b""},
    ]
    tables = {
        "inbox_files": [file | {"size_bytes": 40 * 2**30} for file in files],
        "column_contracts": contracts(),
    }
    source = write_source(tmp_path, tables)
    with track_task_count(spark) as task_count:
        results = collect_rows(
            quarantine_reprocess(spark, source).select("file_id", "failed_checks")
        )
    assert task_count() < 400
    assert_rows_equal(
        results, only(expected_inbox_results(source, 2), "file_id", "failed_checks")
    )


def test_routing_joins_file_contents_to_destinations_once(
    spark, tmp_path, lasting, many_partitions, monkeypatch
):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", -1)
    # Use random bytes so that compression does not reduce the shuffle size.
    files = [
        make_inbox_file(n, f"{n}.csv") | {"content": random.Random(n).randbytes(50_000)}
        for n in range(40)
    ]
    warehouse_dir = lasting(
        write_source(
            tmp_path / "source", {"inbox_files": files, "column_contracts": contracts()}
        )
    )
    warehouse = Warehouse.open(spark, warehouse_dir)
    validate_and_log(
        warehouse, warehouse.source.inbox(), warehouse.source.contract(1), "manual"
    )
    with counting_bytes_shuffled(spark) as shuffle_bytes:
        route_files(warehouse, warehouse.source.inbox())
    assert sorted(read_bucket_files(warehouse_dir).values()) == sorted(
        file["content"] for file in files
    )
    # Allow two shuffles: one for the join and one to repartition this small inbox across all cores.
    assert shuffle_bytes() < 2.5 * sum(len(file["content"]) for file in files)


def test_messages_are_marked_consumed_only_after_payload_is_written(
    spark, tmp_path, lasting
):
    def make_message(message_id: int, minute: int) -> dict:
        notification = {
            "bucket": "shop",
            "name": f"inbox/{message_id}.csv",
            "eventType": "OBJECT_FINALIZE",
        }
        return dict(
            message_id=message_id,
            publish_time=at(f"2026-04-04 10:{minute:02}"),
            payload=json.dumps(notification),
        )

    source = tmp_path / "source"
    truncated_message = make_message(4, 0) | {"payload": "{"}
    append_rows(
        source,
        "upload_events",
        [
            make_message(1, 30),
            make_message(2, 20),
            make_message(3, 40),
            truncated_message,
        ],
    )
    warehouse_dir = lasting(source)
    with stopped_before_writing("consumed_messages"):
        queue_drain_batches(spark, warehouse_dir, batch_size=2)
    warehouse = Warehouse.open(spark, warehouse_dir)
    assert read_tasks(warehouse).count() == 2

    append_rows(source, "upload_events", [make_message(5, 10), make_message(1, 30)])
    queue_drain_batches(spark, warehouse_dir, batch_size=2)
    message_ids_by_batch = {
        task.batch_no: [file.message_id for file in task.files]
        for task in read_tasks(warehouse).collect()
    }
    assert message_ids_by_batch == {1: [2, 1], 2: [3], 3: [5]}
    assert sorted(
        row.message_id for row in warehouse.read("consumed_messages").collect()
    ) == [1, 2, 3, 5]
    assert only(
        collect_rows(warehouse.read("unusable_messages")), "payload", "problem"
    ) == [{"payload": "{", "problem": "malformed"}]


def test_task_batches_report_each_queued_file_once(spark, awkward, lasting):
    latest_files = {
        (file["bucket_name"], file["filename"]): file
        for file in sorted(
            expected_inbox_results(awkward),
            key=lambda file: (file["arrived_at"], file["file_id"]),
        )
    }
    batches = defaultdict(list)
    for message in run_sql_definition("queue_drain_batches", awkward):
        missing_file = by_hand.parse_filename_metadata(
            message | {"arrived_at": at("2026-04-04")}
        ) | {"passed": False, "file_id": None}
        batches[message["batch_no"]].append(
            latest_files.get(
                (message["bucket_name"], message["filename"]), missing_file
            )
        )
    expected = [
        {
            "batch_no": batch_no,
            "total_files": len(files),
            "successful_files": (passed_count := sum(file["passed"] for file in files)),
            "failed_files": len(files) - passed_count,
            "missing_files": sum(file["file_id"] is None for file in files),
            "success_rate_percent": 100 * passed_count / len(files),
            "entity_types_processed": sorted(
                {file["entity_type"] for file in files} - {None}
            ),
            "exit_code": int(passed_count < len(files)),
        }
        for batch_no, files in batches.items()
    ]

    warehouse_dir = lasting(awkward)
    with stopped_before_writing("task_log"):
        task_batch_validate(spark, warehouse_dir)
    assert_rows_equal(task_batch_validate(spark, warehouse_dir), expected)
    for payload_file in list(Path(warehouse_dir, "tasks").glob("*.json")):
        payload_file.with_name(f"again-{payload_file.name}").write_bytes(
            payload_file.read_bytes()
        )
    assert_rows_equal(task_batch_validate(spark, warehouse_dir), expected)

    warehouse = Warehouse.open(spark, warehouse_dir)
    queued_files = [file for files in batches.values() for file in files]
    existing_files = [file for file in queued_files if file["file_id"] is not None]
    assert read_bucket_files(warehouse_dir) == {
        path: file["content"]
        for path, file in files_by_destination(existing_files).items()
    }
    failed_checks = [
        record.failed_check
        for record in read_own_validation_records(warehouse).collect()
    ]
    assert len(failed_checks) == len(queued_files)
    assert (
        failed_checks.count("file_existence")
        == sum(f["file_id"] is None and bool(f["entity_type"]) for f in queued_files)
        > 0
    )
    message_ids = {
        event["message_id"] for event in read_source_rows(awkward, "upload_events")
    }
    assert warehouse.read("unusable_messages").count() == len(message_ids) - len(
        queued_files
    )
