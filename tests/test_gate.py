import re
from collections import Counter

from tests.support import by_hand
from tests.support.awkward import contracts, make_csv
from tests.support.by_hand import expected_inbox_results
from tests.support.tables import (
    assert_rows_equal,
    at,
    only,
    collect_rows,
    read_source_rows,
    without,
    write_source,
)
from tillhouse.plans.intake.audit import (
    ValidationCounts,
    validate_and_log,
    read_own_validation_records,
    validation_log_append,
)
from tillhouse.plans.intake.drift import (
    DELIMITERS,
    format_drift_checks,
    row_format_errors,
    schema_drift_diff,
)
from tillhouse.plans.intake.gate import FILE_CHECKS, file_gate
from tillhouse.sources.warehouse import Warehouse


def test_file_gate_lists_every_failed_check(spark, source):
    expected = only(
        expected_inbox_results(source),
        "file_id",
        "entity_type",
        "load_type",
        "passed",
        "failed_checks",
    )
    assert_rows_equal(file_gate(spark, source), expected)


def test_edge_case_inbox_triggers_every_content_check(awkward):
    failed_checks = {
        name
        for result in expected_inbox_results(awkward)
        for name in result["failed_checks"]
    }
    assert {check.name for check in FILE_CHECKS} - failed_checks == {
        "file_existence",
        "file_access",
        "unknown_entity_type",
    }


def test_min_file_size_is_configurable(spark, tmp_path):
    content = make_csv("orders", "full", {"order_id": "o1"}).encode()
    file = dict(
        file_id=1,
        filename="orders_20260404.csv",
        arrived_at=at("2026-04-04"),
        size_bytes=99,
        content=content,
    )
    source = write_source(
        tmp_path, {"inbox_files": [file], "column_contracts": contracts()}
    )
    assert file_gate(spark, source, min_bytes=99).first().passed
    assert file_gate(spark, source, min_bytes=100).first().failed_checks == [
        "file_size_min"
    ]


def test_log_records_include_expected_and_actual_values(spark, source):
    def build_expected_record(result: dict) -> dict:
        check = next(iter(result["failed_checks"]), None)
        format_value = {
            "column_count": lambda names: str(len(names)),
            "column_schema": ", ".join,
        }.get(check, lambda _: None)
        return only([result], "file_id", "entity_type", "load_type", "batch_id")[0] | {
            "file_path": f"{result['bucket_name']}/inbox/{result['filename']}",
            "file_date": result["file_date"] and f"{result['file_date']:%Y%m%d}",
            "validation_status": "FAIL" if check else "PASS",
            "failed_check": check,
            "expected_value": format_value(result["expected"]),
            "actual_value": format_value(result["cells"]),
            "file_size_bytes": result["size_bytes"],
        }

    records = collect_rows(validation_log_append(spark, source))
    assert_rows_equal(
        without(records, "validation_id", "error_message"),
        map(build_expected_record, expected_inbox_results(source)),
    )
    for record in records:
        assert re.fullmatch("validation_[0-9a-f]{8}", record["validation_id"])
        assert bool(record["error_message"]) == (record["validation_status"] == "FAIL")


def test_logs_one_record_per_file_and_contract_with_unique_ids(spark, awkward, lasting):
    warehouse = Warehouse.open(spark, lasting(awkward))
    inbox = warehouse.source.inbox()
    passed_flags = [result["passed"] for result in expected_inbox_results(awkward)]
    counts = validate_and_log(warehouse, inbox, warehouse.source.contract(1), "manual")
    assert counts == ValidationCounts(
        passed_flags.count(True), passed_flags.count(False)
    )
    v1_records = collect_rows(read_own_validation_records(warehouse))
    assert all(
        [name for name, _ in record["error_details"]] == record["failed_checks"]
        for record in v1_records
    )

    assert validate_and_log(
        warehouse, inbox, warehouse.source.contract(1), "manual"
    ) == ValidationCounts(0, 0)
    validate_and_log(warehouse, inbox, warehouse.source.contract(2), "manual")
    assert_rows_equal(
        read_own_validation_records(warehouse).where("contract_version = 1"), v1_records
    )

    # This source's imported log already uses every third ID, so new IDs must avoid collisions.
    imported_ids = {
        record["validation_id"]
        for record in read_source_rows(awkward, "validation_log")
    }
    generated_ids = {
        record.validation_id
        for record in read_own_validation_records(warehouse).collect()
    }
    assert len(generated_ids - imported_ids) == 2 * len(passed_flags)


def test_files_are_batched_into_tasks_with_time_prorated_by_size(spark, awkward):
    warehouse = Warehouse.open(spark, awkward)
    validate_and_log(
        warehouse,
        warehouse.source.inbox(),
        warehouse.source.contract(1),
        "manual",
        files_per_task=7,
    )
    records = collect_rows(
        read_own_validation_records(warehouse).orderBy("file_size_bytes")
    )
    task_sizes = sorted(
        Counter(record["task_id"] for record in records).values(), reverse=True
    )
    assert set(task_sizes[:-1]) == {7} and task_sizes[-1] <= 7
    durations = [record["processing_time_ms"] for record in records]
    assert durations == sorted(durations) and durations[0] < durations[-1]


def test_format_drift(spark, source):
    def build_expected_drift(file: dict) -> dict:
        header = next(iter(by_hand.lines(file["text"])), "")
        delimiter = max(DELIMITERS, key=lambda name: header.count(DELIMITERS[name]))
        delimiter = delimiter if DELIMITERS[delimiter] in header else None
        should_check_dates = (
            file["encoding"] == "utf8" and file["cells"] == file["expected"]
        )
        bad_date_rows = [
            row_number
            for row_number, values in enumerate(file["table"][1:], 1)
            if should_check_dates and len(values) == len(file["cells"])
            for value, column in zip(values, file["columns"])
            if column["data_type"] in ("DATE", "TIMESTAMP")
            if not by_hand.is_blank(value)
            and by_hand.cast(value, column["data_type"]) is None
        ]
        bad_dates_first_ten = sum(row_number <= 10 for row_number in bad_date_rows)
        failures = {
            "encoding": file["encoding"] != "utf8",
            "delimiter": delimiter != "comma",
            "date_format": bad_dates_first_ten,
        }
        return {
            "file_id": file["file_id"],
            "encoding": file["encoding"],
            "delimiter": delimiter,
            "bad_dates": len(bad_date_rows) if should_check_dates else None,
            "bad_dates_first_ten": bad_dates_first_ten if should_check_dates else None,
            "failed_check": next(
                (name for name, failed in failures.items() if failed), None
            ),
        }

    recognised_files = [
        file for file in expected_inbox_results(source) if file["entity_type"]
    ]
    assert_rows_equal(
        format_drift_checks(spark, source), map(build_expected_drift, recognised_files)
    )


def test_schema_drift(spark, source):
    drift_classes = [
        "column_order",
        "missing_column",
        "unexpected_column",
        "column_name_mismatch",
    ]
    expected = []
    for file in expected_inbox_results(source):
        header = next(iter(by_hand.lines(file["text"])), "")
        is_readable = (
            file["entity_type"]
            and file["encoding"] == "utf8"
            and not by_hand.is_blank(header)
        )
        if is_readable and file["cells"] != file["expected"]:
            unexpected = list(
                dict.fromkeys(
                    name for name in file["cells"] if name not in file["expected"]
                )
            )
            missing = [name for name in file["expected"] if name not in file["cells"]]
            expected.append(
                {
                    "file_id": file["file_id"],
                    "entity_type": file["entity_type"],
                    "drift_class": drift_classes[2 * bool(unexpected) + bool(missing)],
                    "unexpected_columns": unexpected,
                    "missing_columns": missing,
                    "expected_value": ", ".join(file["expected"]),
                    "actual_value": ", ".join(file["cells"]),
                }
            )
    assert_rows_equal(schema_drift_diff(spark, source), expected)


def test_row_format_errors(spark, source):
    expected = [
        {
            "file_id": file["file_id"],
            "row_number": row_number,
            "expected_values": len(file["cells"]),
            "found_values": len(values),
            "all_empty": all(map(by_hand.is_blank, values)),
        }
        for file in expected_inbox_results(source)
        if file["entity_type"] and by_hand.is_utf8(file["content"])
        for row_number, values in file["faulty"]
    ]
    assert_rows_equal(row_format_errors(spark, source), expected)
