"""Diagnostics for troubleshooting storefront exports: format drift, schema drift and malformed lines."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION
from tillhouse.functions import csv_text
from tillhouse.functions.file_names import with_name_metadata
from tillhouse.plans.intake.gate import DATE_SAMPLE_LINES, is_malformed_line
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.warehouse import Warehouse

# Known export delimiters, in tie-breaking order.
DELIMITERS = {"comma": ",", "pipe": "|", "tab": "\t", "semicolon": ";"}


def _filter_recognised_files(files: FileSet) -> FileSet:
    return files.transform(with_name_metadata).where("load_type IS NOT NULL")


def _with_header_columns(df: DataFrame, contract: Contract) -> DataFrame:
    return df.withColumns(
        {
            "cells": csv_text.parse_header(F.col("header")),
            "expected": contract.expected_names(),
        }
    )


def detect_delimiter(header: Column) -> Column:
    """Return the name of the most frequent delimiter in ``header``, or null if it contains none."""
    candidates = [
        F.struct(
            csv_text.count_occurrences(header, delimiter).alias("count"),
            F.lit(-rank).alias("preference"),
            F.lit(name).alias("name"),
        )
        for rank, (name, delimiter) in enumerate(DELIMITERS.items())
    ]
    most_frequent = F.greatest(*candidates)
    return F.when(most_frequent["count"] > 0, most_frequent["name"])


def detect_format_drift(files: FileSet, contract: Contract) -> DataFrame:
    """Report the encoding, delimiter and malformed date counts of each file with a recognised name.

    Date fields are located by position, so they are only checked when the header matches the contract.
    """
    lines_df = csv_text.data_lines(
        _with_header_columns(_filter_recognised_files(files).split(), contract),
        "file_id",
        "encoding",
        detect_delimiter(F.col("header")).alias("delimiter"),
        F.expr(
            "if(encoding = 'utf8' AND cells = expected, size(cells), NULL) AS width"
        ),
        contract.columns_of_type(["DATE", "TIMESTAMP"]).alias("dated"),
        outer=True,
    )
    malformed_date_count = (
        F.when(F.col("width").isNull(), None)
        .when(
            F.expr("size(fields) = width"),
            csv_text.count_malformed_dates(F.col("fields"), F.col("dated")),
        )
        .otherwise(0)
    )
    return (
        lines_df.withColumn("fields", csv_text.fields(F.col("line")))
        .withColumn("bad", malformed_date_count)
        .groupBy("file_id", "encoding", "delimiter")
        .agg(
            F.expr("sum(bad) AS bad_dates"),
            F.expr(
                f"sum(bad * if(line_number <= {DATE_SAMPLE_LINES}, 1, 0)) AS bad_dates_first_ten"
            ),
        )
        .selectExpr(
            "*",
            """CASE
                WHEN encoding IS DISTINCT FROM 'utf8' THEN 'encoding'
                WHEN delimiter IS DISTINCT FROM 'comma' THEN 'delimiter'
                WHEN bad_dates_first_ten > 0 THEN 'date_format'
            END AS failed_check""",
        )
    )


def _read_utf8_headers(files: FileSet) -> DataFrame:
    """Read each plain UTF-8 file's ``header``. Regular-sized files are truncated to that line before splitting."""
    columns = ["file_id", "entity_type", "load_type", "header"]
    regular_files, large_files = files.large_loose_apart()
    first_line_expr = r"left(string(content), coalesce(nullif(instr(string(content), '\n'), 0), length(content)))"
    valid_df = (
        regular_files.read()
        .where("is_valid_utf8(string(content))")
        .withColumn("content", F.expr(f"binary({first_line_expr})"))
    )
    headers_df = (
        csv_text.split_header_and_body(valid_df)
        .where("encoding = 'utf8'")
        .select(columns)
    )
    if large_files is None:
        return headers_df
    return headers_df.union(
        files.split_ranges(large_files)
        .where("encoding = 'utf8'")
        .select(columns)
        .distinct()
    )


def detect_schema_drift(files: FileSet, contract: Contract) -> DataFrame:
    """Report the drift class and column differences for each readable header that does not match the contract."""
    headers_df = _with_header_columns(
        _read_utf8_headers(_filter_recognised_files(files)), contract
    )
    has_drift = ~csv_text.is_blank(F.col("header")) & F.expr("cells <> expected")
    return (
        # Use a generator instead of a filter: predicate pushdown would cause each file to be split again.
        headers_df.select(
            "file_id",
            "entity_type",
            F.inline(F.when(has_drift, F.array(F.struct("cells", "expected")))),
        )
        .selectExpr(
            "*",
            "array_except(cells, expected) AS unexpected_columns",
            "array_except(expected, cells) AS missing_columns",
        )
        .selectExpr(
            "file_id",
            "entity_type",
            """CASE
                WHEN size(unexpected_columns) > 0 AND size(missing_columns) > 0 THEN 'column_name_mismatch'
                WHEN size(unexpected_columns) > 0 THEN 'unexpected_column'
                WHEN size(missing_columns) > 0 THEN 'missing_column'
                ELSE 'column_order'
            END AS drift_class""",
            "unexpected_columns",
            "missing_columns",
            "array_join(expected, ', ') AS expected_value",
            "array_join(cells, ', ') AS actual_value",
        )
    )


def find_malformed_lines(files: FileSet) -> DataFrame:
    """Return the data lines that are blank or whose field count differs from their file's header."""
    utf8_df = _filter_recognised_files(files).split().where("is_utf8")
    lines_df = csv_text.data_lines(
        utf8_df, "file_id", csv_text.width(F.col("header")).alias("expected_values")
    )
    line = F.col("line")
    return lines_df.where(is_malformed_line(line, F.col("expected_values"))).select(
        "file_id",
        F.col("line_number").alias("row_number"),
        "expected_values",
        csv_text.width(line).alias("found_values"),
        csv_text.all_fields_blank(line).alias("all_empty"),
    )


def format_drift_checks(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Detect a changed encoding, delimiter or date format in the inbox files."""
    source = Warehouse.open(spark, folder).source
    return detect_format_drift(source.inbox(), source.contract(contract_version))


def schema_drift_diff(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Report added, missing, renamed or reordered columns for each inbox file with schema drift."""
    source = Warehouse.open(spark, folder).source
    return detect_schema_drift(source.inbox(), source.contract(contract_version))


def row_format_errors(spark: SparkSession, folder: str) -> DataFrame:
    """List every inbox line that is blank or has the wrong field count."""
    return find_malformed_lines(Warehouse.open(spark, folder).source.inbox())
