"""Test jobs against directories of CSV files, rather than file contents stored in tables."""

import os
from dataclasses import replace
from datetime import date, datetime
from pathlib import Path

import pytest

from tests.support.awkward import contracts, make_csv, make_validated_path
from tests.support.by_hand import (
    expected_curated_rows,
    files_by_destination,
    expected_inbox_results,
)
from tests.support.tables import (
    append_rows,
    assert_rows_equal,
    at,
    only,
    collect_rows,
    read_source_rows,
    read_bucket_files,
    write_source,
)
from tillhouse.entities import ORDERS
from tillhouse.plans.curated.loading import curate_orders
from tillhouse.plans.curated.validated_area import validated_files
from tillhouse.plans.intake import drift, gate
from tillhouse.plans.intake.audit import read_own_validation_records
from tillhouse.plans.intake.routing import (
    validate_and_route_files,
    inbox_backfill_route,
)
from tillhouse.sources import file_set
from tillhouse.sources.source_folder import SourceFolder
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.files import curated_stream_append, inbox_stream_gate

VALID_ORDERS_CSV = make_csv("orders", "full", {"order_id": "o1"}).encode()


@pytest.fixture
def buckets(tmp_path) -> Path:
    append_rows(tmp_path / "source", "column_contracts", contracts())
    return tmp_path / "source"


def drop(path: Path, content: bytes, modified_at: datetime = at("2026-04-04")) -> Path:
    path.parent.mkdir(parents=True, exist_ok=True)
    path.write_bytes(content)
    os.utime(path, (modified_at.timestamp(), modified_at.timestamp()))
    return path


def test_directory_inbox_is_validated_like_table_inbox(
    spark, awkward, buckets, lasting
):
    files = [
        file | {"bucket_name": f"shop {i}"}
        for i, file in enumerate(expected_inbox_results(awkward))
    ]
    files = [file for file in files if file["size_bytes"] == len(file["content"])]
    assert any(file["content"] == b"" for file in files)
    for file in files:
        drop(
            buckets / file["bucket_name"] / "inbox" / file["filename"],
            file["content"],
            file["arrived_at"],
        )

    warehouse_dir = lasting(buckets)
    inbox_backfill_route(spark, warehouse_dir)
    columns = (
        "bucket_name",
        "filename",
        "arrived_at",
        "failed_checks",
        "destination_path",
    )
    assert_rows_equal(
        read_own_validation_records(Warehouse.open(spark, warehouse_dir)).select(
            *columns
        ),
        only(files, *columns),
    )
    assert read_bucket_files(warehouse_dir) == {
        path: file["content"] for path, file in files_by_destination(files).items()
    }


def test_chunked_validation_matches_whole_file_validation(
    spark, awkward, buckets, tmp_path, monkeypatch
):
    files = [
        file
        for file in read_source_rows(awkward, "inbox_files")
        if file["size_bytes"] == len(file["content"])
    ]
    # Deliberately corrupt only the end of each file, far from the first chunk.
    corrupt_contents = [
        VALID_ORDERS_CSV * 5 + suffix
        for suffix in (b"\xff", b"a,b\n", b"\n", b"x" * 900)
    ]
    files += [
        {"filename": "orders_20260404.csv", "content": content}
        for content in corrupt_contents
    ]
    for i, file in enumerate(files):
        drop(buckets / str(i) / "inbox" / file["filename"], file["content"])
    tables = {
        "inbox_files": collect_rows(SourceFolder(spark, str(buckets)).inbox().read()),
        "column_contracts": contracts(),
    }
    jobs = (
        gate.file_gate,
        drift.format_drift_checks,
        drift.row_format_errors,
        drift.schema_drift_diff,
    )
    table_source = write_source(tmp_path / "packed", tables)
    expected = {job: collect_rows(job(spark, table_source)) for job in jobs}

    monkeypatch.setattr(file_set, "LARGE_FILE_BYTES", 250)
    for job, rows in expected.items():
        assert_rows_equal(job(spark, str(buckets)), rows)


def test_oversized_and_missing_files_fail_without_affecting_others(
    spark, buckets, lasting, monkeypatch
):
    monkeypatch.setattr(gate, "MAX_FILE_BYTES", 10_000)
    monkeypatch.setattr(file_set, "LARGE_FILE_BYTES", 5_000)
    oversized_content = b"\xef\xbb\xbf" + VALID_ORDERS_CSV * 1000 + b"too,short\n"
    drop(buckets / "shop/inbox/orders_20260401.csv", VALID_ORDERS_CSV)
    drop(buckets / "shop/inbox/orders_20260402.csv", oversized_content)
    missing_path = drop(buckets / "shop/inbox/orders_20260403.csv", VALID_ORDERS_CSV)
    warehouse_dir = lasting(buckets)
    warehouse = Warehouse.open(spark, warehouse_dir)
    inbox = warehouse.source.inbox()
    missing_path.unlink()

    validate_and_route_files(warehouse, inbox, warehouse.source.contract(1), "manual")
    records = read_own_validation_records(warehouse).orderBy("filename").collect()
    oversized_failed_checks = [
        "file_size_max",
        "utf8_encoding",
        "column_schema",
        "data_format",
    ]
    assert [record.failed_checks for record in records] == [
        [],
        oversized_failed_checks,
        ["file_access"],
    ]
    assert (
        "1 data line(s), starting with 2000" in records[1].error_details["data_format"]
    )
    assert (
        read_bucket_files(warehouse_dir)["shop/quarantine/orders_20260402.csv"]
        == oversized_content
    )
    routing_attempts = warehouse.read("routing_log").orderBy("source_path").collect()
    assert [attempt.success for attempt in routing_attempts] == [True, True, False]


def test_stream_discovers_empty_and_hidden_files_without_backfill(
    spark, buckets, lasting
):
    warehouse_dir = lasting(buckets)
    contents = {
        "orders_20260401.csv": b"",
        "_orders.csv": VALID_ORDERS_CSV,
        ".draft-1.csv": VALID_ORDERS_CSV,
    }
    for name, content in contents.items():
        drop(buckets / "shop/inbox" / name, content)
    assert [
        record.validation_status
        for record in inbox_stream_gate(spark, warehouse_dir).collect()
    ] == ["FAIL"] * 3
    assert {
        Path(path).name: content
        for path, content in read_bucket_files(warehouse_dir).items()
    } == contents

    drop(buckets / "shop/inbox/orders_20260402.csv", VALID_ORDERS_CSV)
    inbox_stream_gate(spark, warehouse_dir)
    assert (
        Warehouse.open(spark, warehouse_dir).read("validation_log").count()
        == len(read_bucket_files(warehouse_dir))
        == 4
    )


def test_rescan_does_not_reopen_processed_files(spark, buckets, lasting):
    file_path = drop(buckets / "shop/inbox/orders_20260401.csv", VALID_ORDERS_CSV)
    warehouse = Warehouse.open(spark, lasting(buckets))
    inbox = warehouse.source.inbox()
    contract = warehouse.source.contract(1)
    validate_and_route_files(warehouse, inbox, contract, "manual")
    file_path.unlink()
    validate_and_route_files(
        warehouse, replace(inbox, unreadable_ok=False), contract, "manual"
    )
    assert (
        warehouse.read("validation_log").count()
        == warehouse.read("routing_log").count()
        == 1
    )


def test_streaming_and_batch_jobs_share_progress(spark, buckets, lasting):
    for name in ("orders_20260401.csv", "orders_20260402.csv", "übersicht 100%.csv"):
        drop(
            buckets / "wést end" / "inbox" / name,
            VALID_ORDERS_CSV,
            at("2026-04-04 10:00:00.123456"),
        )
    warehouse_dir = lasting(buckets)
    stream_records = inbox_stream_gate(
        spark, warehouse_dir, files_per_batch=2
    ).collect()
    assert sorted(record.validation_status for record in stream_records) == [
        "FAIL",
        "PASS",
        "PASS",
    ]
    assert list(read_bucket_files(warehouse_dir).values()) == [VALID_ORDERS_CSV] * 3
    assert len(list(Path(warehouse_dir).glob("streams/*/commits/[0-9]"))) == 2

    drop(buckets / "wést end/inbox/orders_20260403.csv", b"")
    inbox_backfill_route(spark, warehouse_dir, mode="scheduled")
    assert Warehouse.open(spark, warehouse_dir).read("validation_log").count() == 4

    loaded_files = (
        curated_stream_append(spark, warehouse_dir)
        .select("source_file", "row_count")
        .collect()
    )
    assert dict(loaded_files) == {
        path: 1 for path in read_bucket_files(warehouse_dir) if "/validated/" in path
    }


@pytest.mark.parametrize("job", [curate_orders, curated_stream_append])
def test_loads_validated_files_from_directories(
    spark, awkward, buckets, lasting, job, monkeypatch
):
    monkeypatch.setattr(file_set, "LARGE_FILE_BYTES", 1_000)
    files = [
        file | {"validated_at": at("2026-04-04")}
        for file in read_source_rows(awkward, "validated_files")
    ]
    for file in files:
        if "=orders/" in file["source_file"]:
            drop(
                buckets / file["source_file"],
                file["content"].encode(),
                file["validated_at"],
            )
    warehouse_dir = lasting(buckets)
    job(spark, warehouse_dir)
    assert_rows_equal(
        Warehouse.open(spark, warehouse_dir).history(ORDERS),
        expected_curated_rows(files, contracts(), "orders"),
    )


def test_partition_filter_prunes_other_directories(spark, buckets):
    matching_path = make_validated_path("shop", "orders", "delta", "2026-04-02", 1)
    pruned_paths = [
        matching_path.replace("=delta", "=full"),
        matching_path.replace("04-02", "04-01"),
    ]
    for path in (matching_path, *pruned_paths):
        drop(buckets / path, VALID_ORDERS_CSV)
    warehouse = Warehouse.open(spark, str(buckets))
    listing_df = warehouse.source.validated("delta", date(2026, 4, 2)).listing
    assert [file.source_file for file in listing_df.collect()] == [matching_path]

    all_files = validated_files(warehouse)
    for path in pruned_paths:
        (buckets / path).unlink()
    assert (
        all_files.where("load_type = 'delta' AND partition_date = '2026-04-02'")
        .read()
        .count()
        == 1
    )
    with pytest.raises(Exception, match="FileNotFoundError"):
        all_files.read().collect()
