"""Row-by-row Python reference implementation of the file processing rules, used to verify the Spark jobs."""

import csv
import math
import re
from collections.abc import Iterator
from datetime import UTC, date, datetime

from tests.support.tables import Rows, read_source_rows
from tillhouse.entities import ENTITIES, ENTITY_NAMES, Entity


def lines(text: str) -> list[str]:
    parts = re.split(r"\r?\n", text)
    return parts[:-1] if parts[-1] == "" else parts


def fields(line: str) -> list[str]:
    """Parse a CSV line. ``csv.reader`` has the same quoting rules but ends the line at a lone CR, so CRs are masked."""
    placeholder = ""
    return [
        field.replace(placeholder, "\r")
        for field in next(csv.reader([line.replace("\r", placeholder)]))
    ]


def is_blank(text: str) -> bool:
    return not text.strip(" \t")


def is_utf8(content: bytes) -> bool:
    return content.decode(errors="ignore").encode() == content


def cast(text: str, data_type: str):
    if data_type == "STRING":
        return text or None
    text = text.strip(" ")
    format_mask = re.sub("[0-9]", "9", text)
    try:
        if (
            data_type == "INTEGER"
            and set(format_mask) <= set("+-9")
            and -(2**63) <= int(text) < 2**63
        ):
            return int(text)
        if (
            data_type == "FLOAT"
            and set(format_mask) <= set("+-9.eE")
            and math.isfinite(float(text))
        ):
            return float(text)
        if data_type == "BOOLEAN":
            return {"true": True, "false": False}.get(text.lower())
        if data_type == "DATE" and format_mask == "9999-99-99":
            return date.fromisoformat(text)
        if data_type == "TIMESTAMP" and re.fullmatch(
            r"9999-99-99([ T]99:99:99(\.9{1,6})?(Z|[+-]99:99)?)?", format_mask
        ):
            timestamp = datetime.fromisoformat(text)
            return timestamp.replace(tzinfo=timestamp.tzinfo or UTC).astimezone(UTC)
    except ValueError:
        pass
    return None


def get_contract_columns(
    contracts: Rows, entity: str, load_type: str = "delta", version: int = 1
) -> Rows:
    columns = [
        c
        for c in contracts
        if (c["contract_version"], c["entity_type"]) == (version, entity)
    ]
    return sorted(
        (c for c in columns if load_type == "delta" or not c["is_delta"]),
        key=lambda c: c["ordinal"],
    )


def parse_filename_metadata(file: dict) -> dict:
    stem = file["filename"].replace(".csv", "").encode().lower().decode()
    for entity in ENTITY_NAMES:
        if match := re.fullmatch(entity + "_([0-9]{4})([0-9]{2})([0-9]{2})", stem):
            load_type, batch, day = "full", None, cast("-".join(match.groups()), "DATE")
        elif match := re.fullmatch(f"batch_([0-9]+)_{entity}_delta", stem):
            load_type, batch, day = (
                "delta",
                f"batch_{match[1]:0>3}",
                file["arrived_at"].date(),
            )
        if match and day:
            name = (
                "_".join(part for part in (entity, load_type, batch, str(day)) if part)
                + ".csv"
            )
            return dict(
                entity_type=entity,
                load_type=load_type,
                batch_id=batch,
                file_date=day,
                validated_filename=name,
            )
    return dict.fromkeys(
        ["entity_type", "load_type", "batch_id", "file_date", "validated_filename"]
    )


def validate_inbox_file(file: dict, contracts: Rows, version: int = 1) -> dict:
    """Return the inbox file with its metadata, parsed lines, validation result and destination path."""
    metadata = parse_filename_metadata(file)
    text = file["content"].decode(errors="replace")
    rows = [fields(line) for line in lines(text)]
    header = [cell.strip(" ") for cell in rows[0]] if rows else []
    columns = get_contract_columns(
        contracts, metadata["entity_type"], metadata["load_type"], version
    )
    expected_header = [column["column_name"] for column in columns]
    invalid_rows = [
        (n, row)
        for n, row in enumerate(rows[1:], 1)
        if len(row) != len(header) or all(map(is_blank, row))
    ]
    encoding = (
        "bom"
        if text.startswith("﻿")
        else "utf8" if is_utf8(file["content"]) else "invalid"
    )
    stripped = text.strip(" \t\r\n")
    checks = {
        "file_size_min": file["size_bytes"] < 1,
        "file_size_max": file["size_bytes"] > 524_288_000,
        "utf8_encoding": encoding != "utf8",
        "empty_file": not stripped,
        "insufficient_data": len(lines(stripped)) == 1,
        "csv_parse_empty": not rows,
        "column_count": rows and len(header) != len(expected_header),
        "column_schema": rows and header != expected_header,
        "data_format": invalid_rows,
    }
    failed_checks = [name for name, failed in checks.items() if failed]
    if not metadata["entity_type"]:
        failed_checks = ["metadata_extraction"]
        destination = f"quarantine/inbox_unrecognised/{file['filename']}"
    elif failed_checks:
        destination = f"quarantine/{file['filename']}"
    else:
        partition_path = "validated/load_type={load_type}/entity_type={entity_type}/date={file_date}".format(
            **metadata
        )
        destination = f"{partition_path}/{metadata['validated_filename']}"
    parsed = dict(
        text=text,
        table=rows,
        cells=header,
        columns=columns,
        expected=expected_header,
        faulty=invalid_rows,
    )
    result = dict(
        encoding=encoding,
        passed=not failed_checks,
        failed_checks=failed_checks,
        destination_path=destination,
    )
    return file | metadata | parsed | result


def expected_inbox_results(source: str, version: int = 1) -> Rows:
    contracts = read_source_rows(source, "column_contracts")
    return [
        validate_inbox_file(file, contracts, version)
        for file in read_source_rows(source, "inbox_files")
    ]


def files_by_destination(results: Rows) -> dict[str, dict]:
    """Return the latest file for each destination, keyed by ``<bucket>/<path>``."""
    sorted_results = sorted(
        results, key=lambda result: (result["arrived_at"], result["file_id"])
    )
    return {
        f"{result['bucket_name']}/{result['destination_path']}": result
        for result in sorted_results
    }


def partition(file: dict) -> dict[str, str]:
    return dict(
        segment.split("=")
        for segment in file["source_file"].split("/")
        if "=" in segment
    )


def data_lines(file: dict, contracts: Rows) -> Iterator[tuple[int, list[str], bool]]:
    """Yield a validated file's data lines as (row number, fields, whether the field count matches the contract)."""
    partition_values = partition(file)
    column_count = len(
        get_contract_columns(
            contracts, partition_values["entity_type"], partition_values["load_type"]
        )
    )
    for row_number, line in enumerate(lines(file["content"])[1:], 1):
        yield row_number, fields(line), len(fields(line)) == column_count


def expected_curated_rows(files: Rows, contracts: Rows, entity: str) -> Rows:
    columns = get_contract_columns(contracts, entity)
    return [
        {
            c["column_name"]: cast(value, c["data_type"])
            for c, value in zip(columns, [*values, "", "", ""])
        }
        | {
            "load_type": partition(file)["load_type"],
            "_loaded_at": file["validated_at"],
        }
        | {"_source_file": file["source_file"], "_source_row": row_number}
        for file in files
        if partition(file)["entity_type"] == entity
        for row_number, values, field_count_matches in data_lines(file, contracts)
        if field_count_matches and any(values)
    ]


def expected_pending_files(source: str, entity: Entity) -> Rows:
    loaded_paths = {
        row["_source_file"] for row in read_source_rows(source, entity.history_source)
    }
    files = read_source_rows(source, "validated_files")
    return [
        f
        for f in files
        if partition(f)["entity_type"] == entity.name
        and f["source_file"] not in loaded_paths
    ]


def expected_pending_rows(source: str, entity: Entity) -> Rows:
    return expected_curated_rows(
        expected_pending_files(source, entity),
        read_source_rows(source, "column_contracts"),
        entity.name,
    )


def expected_history_after_load(source: str) -> dict[str, Rows]:
    """Return the expected contents of the four history tables after all pending files are loaded."""
    return {
        e.history_source: read_source_rows(source, e.history_source)
        + expected_pending_rows(source, e)
        for e in ENTITIES
    }
