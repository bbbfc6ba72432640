"""Parse validated files into rows: string columns mapped by contract position, then cast to the contract types."""

from collections.abc import Callable
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ACTIVE_CONTRACT_VERSION, ENTITIES, Entity
from tillhouse.functions import csv_text
from tillhouse.functions.casts import SPARK_TYPES, safe_cast
from tillhouse.functions.file_names import PARTITION_COLUMNS
from tillhouse.plans.curated.validated_area import validated_files
from tillhouse.session import create_literal_df
from tillhouse.sources.contracts import Contract
from tillhouse.sources.file_set import FileSet
from tillhouse.sources.warehouse import Warehouse

HAS_EXPECTED_FIELD_COUNT = "found_values = expected_values"
REJECTED_LINE_COLUMNS = (
    "source_file",
    "line_number AS source_row",
    "expected_values",
    "found_values",
    "line",
)


def count_fields_per_line(
    files: FileSet, contract: Contract, *extra_cols: str | Column, outer: bool = False
) -> DataFrame:
    """Return each data line with its ``source_file`` and its actual and expected field counts."""
    expected_count = contract.expected_width().alias("expected_values")
    lines_df = csv_text.data_lines(
        files.split(), "source_file", expected_count, *extra_cols, outer=outer
    )
    return lines_df.withColumn("found_values", csv_text.width(F.col("line")))


def find_field_count_mismatches(files: FileSet, contract: Contract) -> DataFrame:
    """Return the lines whose field count differs from the contract, with source file and line number."""
    mismatched_df = count_fields_per_line(files, contract).where(
        f"NOT {HAS_EXPECTED_FIELD_COUNT}"
    )
    return mismatched_df.selectExpr(*REJECTED_LINE_COLUMNS)


def _split_lines(
    files: FileSet, contract: Contract, *extra_cols: str | Column
) -> DataFrame:
    lines_df = count_fields_per_line(files, contract, *extra_cols).where(
        HAS_EXPECTED_FIELD_COUNT
    )
    return lines_df.withColumn("fields", csv_text.fields(F.col("line")))


def _build_contract_columns(
    contract: Contract, entity: Entity, convert: Callable[[Column, str], Column]
) -> list[Column]:
    """Build one expression per contract column. Empty fields, and the delta columns of a full load, are null."""
    return [
        convert(
            F.expr(f"if(get(fields, {index}) <> '', get(fields, {index}), NULL)"),
            column.data_type,
        ).alias(column.name)
        for index, column in enumerate(contract.columns(entity.name))
    ]


def _filter_by_entity(files: FileSet, entity: Entity) -> FileSet:
    return files.where(F.col("entity_type") == entity.name)


def read_text_table(files: FileSet, contract: Contract, entity: Entity) -> DataFrame:
    """Read an entity's lines as string columns named by the contract, with partition and lineage columns."""
    return _split_lines(
        _filter_by_entity(files, entity), contract, "load_type", "partition_date"
    ).select(
        *_build_contract_columns(contract, entity, lambda text, _: text),
        "load_type",
        "partition_date",
        F.col("source_file").alias("_source_file"),
        F.col("line_number").alias("_source_row"),
    )


def read_typed_rows(files: FileSet, contract: Contract, entity: Entity) -> DataFrame:
    """Read an entity's lines as typed curated rows. Malformed values become null and their rows are kept."""
    lines_df = _split_lines(
        _filter_by_entity(files, entity), contract, "load_type", "validated_at"
    )
    return lines_df.where(~csv_text.all_fields_empty(F.col("line"))).select(
        *_build_contract_columns(contract, entity, safe_cast),
        "load_type",
        F.col("validated_at").alias("_loaded_at"),
        F.col("source_file").alias("_source_file"),
        F.col("line_number").alias("_source_row"),
    )


def register_text_views(files: FileSet, contract: Contract) -> None:
    """Register the temp views ``ext_customers``, ``ext_products``, ``ext_orders`` and ``ext_order_items``."""
    for entity in ENTITIES:
        read_text_table(files, contract, entity).createOrReplaceTempView(
            f"ext_{entity.name}"
        )


def count_cast_failures(files: FileSet, contract: Contract) -> DataFrame:
    """Count the non-blank values in each non-string column, and how many a safe cast would turn into null."""
    value = F.col("value")
    cast_types = sorted(SPARK_TYPES.keys() - {"STRING"})
    cast_failed = F.coalesce(
        *(
            F.when(F.col("data_type") == dtype, safe_cast(value, dtype).isNull())
            for dtype in cast_types
        )
    )
    values_df = (
        _split_lines(
            files,
            contract,
            "entity_type",
            contract.columns_of_type(cast_types).alias("typed"),
        )
        .select("*", F.inline_outer("typed"))
        .withColumn("value", F.expr("fields[position]"))
        .where("value <> ''")
        .withColumn("is_lost", cast_failed)
    )
    # The first aggregation reduces valid values to one count per column; only failures are grouped by file and value.
    cast_stats_df = (
        values_df.groupBy(
            "entity_type",
            "position",
            F.expr("if(is_lost, source_file, NULL) AS lost_in"),
            F.expr("if(is_lost, value, NULL) AS lost_value"),
        )
        .count()
        .where(F.col("lost_value").isNull() | ~csv_text.is_blank(F.col("lost_value")))
        .groupBy("entity_type", "position")
        .agg(
            F.expr("sum(count) AS values_seen"),
            F.expr("sum(if(lost_value IS NULL, 0, count)) AS values_lost"),
            F.expr("count(DISTINCT lost_in) AS files_affected"),
            F.expr("min(lost_value) AS example_value"),
        )
    )
    typed_columns_df = create_literal_df(
        cast_stats_df.sparkSession,
        [
            (entity, position, column.name, column.data_type)
            for entity, columns in contract.entities.items()
            for position, column in enumerate(columns)
            if column.data_type != "STRING"
        ],
        "entity_type string, position int, column_name string, data_type string",
    )
    return (
        typed_columns_df.join(cast_stats_df, ["entity_type", "position"], "left")
        .drop("position")
        .fillna(0)
    )


def external_table_scan(
    spark: SparkSession,
    folder: str,
    load_type: str | None = None,
    day: date | None = None,
    contract_version: int = ACTIVE_CONTRACT_VERSION,
) -> DataFrame:
    """Read the validated files, or one partition, as untyped fields, and register them as ``ext_`` views.

    Lines with the wrong field count are excluded and listed in the ``ext_width_errors`` view.
    """
    warehouse = Warehouse.open(spark, folder)
    files = validated_files(warehouse, load_type, day)
    contract = warehouse.source.contract(contract_version)
    register_text_views(files, contract)
    find_field_count_mismatches(files, contract).createOrReplaceTempView(
        "ext_width_errors"
    )
    return _split_lines(files, contract, *PARTITION_COLUMNS).selectExpr(
        "source_file",
        "line_number AS source_row",
        "entity_type",
        "load_type",
        "partition_date",
        "transform(fields, field -> if(field <> '', field, NULL)) AS fields",
    )


def validated_width_errors(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """List the lines of the validated files that a load would reject for having the wrong field count."""
    warehouse = Warehouse.open(spark, folder)
    return find_field_count_mismatches(
        validated_files(warehouse), warehouse.source.contract(contract_version)
    )


def cast_failure_report(
    spark: SparkSession, folder: str, contract_version: int = ACTIVE_CONTRACT_VERSION
) -> DataFrame:
    """Report, per column, how many values in the validated files a load would silently cast to null."""
    warehouse = Warehouse.open(spark, folder)
    return count_cast_failures(
        validated_files(warehouse), warehouse.source.contract(contract_version)
    )
