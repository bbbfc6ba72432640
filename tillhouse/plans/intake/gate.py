"""File validation gate: structural checks of whole files against the column contract.

Every check is an expression over a single file's metrics, so files are validated independently. A regular file's
metrics are computed within its row, without a shuffle. Large loose files are processed in chunks, whatever their size.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION
from tillhouse.functions import csv_text
from tillhouse.functions.file_names import (
    FILENAME_COLUMNS,
    quarantine_path,
    validated_path,
    with_name_metadata,
)
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.warehouse import Warehouse

MIN_FILE_BYTES = 1
MAX_FILE_BYTES = 500 * 2**20

# A malformed date in the first few lines suggests a changed export format rather than an isolated bad value.
DATE_SAMPLE_LINES = 10


@dataclass(frozen=True)
class FileCheck:
    """A named check with SQL expressions for its failure condition, error message, and expected and actual values."""

    name: str
    fails: str
    message: str
    expected: str = "NULL"
    actual: str = "NULL"

    def finding(self) -> str:
        values = f"string({self.expected}) AS expected, string({self.actual}) AS actual"
        return f"if({self.fails}, struct('{self.name}' AS name, {self.message} AS message, {values}), NULL)"


# A file with an unrecognised name has no contract, so no other check applies to it.
FILENAME_CHECK = FileCheck(
    "metadata_extraction",
    "entity_type IS NULL",
    "'The name is neither ENTITY_YYYYMMDD.csv nor batch_N_ENTITY_delta.csv'",
)

# Listed in reporting order. The columns they reference come from _measure and _evaluate_checks.
FILE_CHECKS = (
    FileCheck(
        "file_existence",
        "size_bytes IS NULL",
        "'The announced file is not in the inbox'",
    ),
    FileCheck(
        "file_size_min",
        "size_bytes < _min_bytes",
        "size_bytes || ' bytes, less than ' || _min_bytes",
    ),
    FileCheck(
        "file_size_max",
        "size_bytes > _max_bytes",
        "size_bytes || ' bytes, more than ' || _max_bytes",
    ),
    FileCheck(
        "file_access",
        "content_bytes IS NULL AND size_bytes IS NOT NULL",
        "'The file cannot be read'",
    ),
    FileCheck(
        "utf8_encoding",
        "encoding <> 'utf8'",
        "if(encoding = 'bom', 'The file starts with a byte order mark', 'The file is not valid UTF-8')",
    ),
    FileCheck(
        "empty_file", "_filled_lines = 0", "'The file holds nothing but white space'"
    ),
    FileCheck(
        "insufficient_data",
        "_filled_lines = 1",
        "'The file needs a header and at least one data line'",
    ),
    FileCheck(
        "unknown_entity_type",
        "_expected IS NULL",
        "'The contract has no columns for ' || entity_type",
    ),
    FileCheck("csv_parse_empty", "content_bytes = 0", "'The file has no lines'"),
    FileCheck(
        "column_count",
        "content_bytes > 0 AND size(_cells) <> size(_expected)",
        "'The header has ' || size(_cells) || ' columns instead of ' || size(_expected)",
        expected="size(_expected)",
        actual="size(_cells)",
    ),
    FileCheck(
        "column_schema",
        "content_bytes > 0 AND _cells <> _expected",
        "'The header differs from the contract in its names or their order'",
        expected="array_join(_expected, ', ')",
        actual="array_join(_cells, ', ')",
    ),
    FileCheck(
        "data_format",
        "_faulty_lines > 0",
        "'Empty or of the wrong width: ' || _faulty_lines || ' data line(s), starting with ' || _first_faulty_line"
        " || '; row_format_errors lists them all'",
    ),
)

# Opt-in, and only applied to files that pass all other checks.
DATE_CHECK = FileCheck(
    "date_format",
    "_early_bad_dates > 0",
    f"_early_bad_dates || ' malformed date(s) in the first {DATE_SAMPLE_LINES} lines'",
)

# Aggregate functions that combine per-chunk metrics into per-file metrics.
_CHUNK_AGGREGATES = {
    "_filled_body": F.sum,
    "_faulty_lines": F.sum,
    "_first_faulty_line": F.min,
    "_early_bad_dates": F.sum,
}


def is_malformed_line(line: Column, header_width: Column) -> Column:
    return (csv_text.width(line) != header_width) | csv_text.all_fields_blank(line)


def validate_file_set(
    files: FileSet,
    contract: Contract,
    min_bytes: int = MIN_FILE_BYTES,
    check_dates: bool = False,
) -> DataFrame:
    """Read and validate files of any size, with the same output as :func:`validate_files`."""
    regular_files, large_files_df = files.large_loose_apart()
    results_df = validate_files(regular_files.read(), contract, min_bytes, check_dates)
    if large_files_df is None:
        return results_df
    with_metadata_df = with_name_metadata(large_files_df)
    metadata_columns = with_metadata_df.drop("location").columns
    metrics_df = (
        _measure(files.split_ranges(with_metadata_df), contract, check_dates)
        .groupBy(
            *metadata_columns, "encoding", "content_bytes", "_cells", "_filled_header"
        )
        .agg(
            *(
                agg_func(name).alias(name)
                for name, agg_func in _CHUNK_AGGREGATES.items()
            )
        )
    )
    return results_df.unionByName(
        _evaluate_checks(metrics_df, metadata_columns, contract, min_bytes)
    )


def validate_files(
    files_df: DataFrame,
    contract: Contract,
    min_bytes: int = MIN_FILE_BYTES,
    check_dates: bool = False,
) -> DataFrame:
    """Validate files given as rows with ``filename``, ``arrived_at``, ``size_bytes`` and ``content``.

    Replaces ``content`` with the filename metadata and the validation result: ``passed``, all ``failed_checks``
    with their ``error_details``, the details of the first failure, and the ``destination_path``.
    """
    with_metadata_df = with_name_metadata(files_df)
    metrics_df = _measure(
        csv_text.split_header_and_body(with_metadata_df), contract, check_dates
    )
    return _evaluate_checks(
        metrics_df, with_metadata_df.drop("content").columns, contract, min_bytes
    )


def _measure(split_df: DataFrame, contract: Contract, check_dates: bool) -> DataFrame:
    """Add the line metrics that the checks need, for each file or file chunk."""

    def is_non_blank(line: Column) -> Column:
        return line.rlike(r"[^ \t\r]")

    header = F.col("header")
    # The checks only distinguish zero, one or more non-blank lines, so a typical file short-circuits after two lines.
    non_blank_body_count = F.when(
        is_non_blank(header) & F.exists("body", is_non_blank), 1
    ).otherwise(F.array_size(F.filter("body", is_non_blank)))
    malformed_line_numbers = F.transform(
        "body", lambda line, i: F.when(is_malformed_line(line, F.size("_cells")), i + 1)
    )
    return (
        split_df.withColumn("_cells", csv_text.parse_header(header))
        .withColumn("_faulty", F.array_compact(malformed_line_numbers))
        .withColumns(
            {
                "_filled_header": is_non_blank(header).cast("int"),
                "_filled_body": non_blank_body_count,
                "_faulty_lines": F.array_size("_faulty"),
                "_first_faulty_line": F.expr("lines_before + get(_faulty, 0)"),
                "_early_bad_dates": (
                    _early_bad_dates(contract) if check_dates else F.lit(0)
                ),
            }
        )
    )


def _early_bad_dates(contract: Contract) -> Column:
    sample_rows = F.transform(
        F.expr(f"slice(body, 1, int(greatest({DATE_SAMPLE_LINES} - lines_before, 0)))"),
        csv_text.fields,
    )
    valid_width_rows = F.filter(
        sample_rows, lambda values: F.size(values) == contract.expected_width()
    )
    date_columns = contract.columns_of_type(["DATE", "TIMESTAMP"])
    return F.aggregate(
        valid_width_rows,
        F.lit(0),
        lambda acc, values: acc + csv_text.count_malformed_dates(values, date_columns),
    )


def _evaluate_checks(
    metrics_df: DataFrame,
    metadata_columns: list[str],
    contract: Contract,
    min_bytes: int,
) -> DataFrame:
    """Evaluate the checks on each file's metrics and return ``metadata_columns`` with the validation result."""
    check_inputs = {
        "_min_bytes": F.lit(min_bytes),
        "_max_bytes": F.lit(MAX_FILE_BYTES),
        "_expected": contract.expected_names(),
        "_filled_lines": F.expr("_filled_header + _filled_body"),
    }
    findings_sql = f"""CASE
        WHEN {FILENAME_CHECK.fails} THEN array({FILENAME_CHECK.finding()})
        WHEN size(_structural) > 0 THEN _structural
        ELSE array_compact(array({DATE_CHECK.finding()}))
    END"""
    results_df = (
        metrics_df.withColumns(check_inputs)
        .withColumn(
            "_structural",
            F.expr(
                f"array_compact(array({', '.join(check.finding() for check in FILE_CHECKS)}))"
            ),
        )
        .withColumn("_findings", F.expr(findings_sql))
        .selectExpr(
            *metadata_columns,
            f"{contract.version} AS contract_version",
            "size(_findings) = 0 AS passed",
            "_findings.name AS failed_checks",
            "map_from_arrays(_findings.name, _findings.message) AS error_details",
            "get(_findings, 0).name AS failed_check",
            "get(_findings, 0).expected AS expected_value",
            "get(_findings, 0).actual AS actual_value",
            "get(_findings, 0).message AS error_message",
        )
    )
    destination = F.when(F.col("passed"), validated_path()).otherwise(quarantine_path())
    return results_df.withColumn("destination_path", destination)


def filename_metadata(spark: SparkSession, folder: str) -> DataFrame:
    """Derive the entity, load type, batch, date and standard name of every inbox file from its filename."""
    listing_df = Warehouse.open(spark, folder).source.inbox().listing
    return with_name_metadata(listing_df).select("file_id", *FILENAME_COLUMNS)


def file_gate(
    spark: SparkSession,
    folder: str,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
    min_bytes: int = MIN_FILE_BYTES,
) -> DataFrame:
    """Validate every inbox file against the contract and list its failed checks, without moving any files."""
    source = Warehouse.open(spark, folder).source
    results_df = validate_file_set(
        source.inbox(), source.contract(contract_version), min_bytes
    )
    return results_df.select(
        "file_id", "entity_type", "load_type", "passed", "failed_checks"
    )
