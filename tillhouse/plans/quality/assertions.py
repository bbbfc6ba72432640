"""Run data quality assertions and record their failures with sample rows."""

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ENTITIES, Entity, get_entities_by_name
from tillhouse.operators.history import ARRIVAL_ORDER, top_n_per_key
from tillhouse.operators.joins import union_all
from tillhouse.plans.quality.rules import (
    RULES,
    ParentKeys,
    get_parent_keys,
    with_evidence,
)
from tillhouse.session import materialize, run_concurrently, create_literal_df
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

SAMPLE_ROWS = 10

_FAILING_ROW_SCHEMA = """
    assertion_name string, entity_type string, record_id string, value string,
    _loaded_at timestamp, _source_file string, _source_row bigint
"""


def find_failing_rows(
    spark: SparkSession, entity_dfs: Mapping[Entity, DataFrame], parent_keys: ParentKeys
) -> DataFrame:
    """Return one row per input row and failed assertion, with its source file and row number.

    After the rules' evidence lookups are built, all assertions for a table are evaluated in a single scan.
    """

    def evaluate_rules(entity: Entity) -> DataFrame:
        rules = [rule for rule in RULES if rule.entity == entity]
        evidence_dfs = run_concurrently(
            spark, lambda rule: rule.evidence(entity_dfs[entity], parent_keys), rules
        )
        stack_args = ", ".join(
            f"'{rule.name}', string({rule.column}), {rule.broken}" for rule in rules
        )
        return (
            reduce(with_evidence, evidence_dfs, entity_dfs[entity])
            .where(" OR ".join(f"({rule.broken})" for rule in rules))
            .selectExpr(
                f"stack({len(rules)}, {stack_args}) AS (assertion_name, value, is_broken)",
                f"'{entity.name}' AS entity_type",
                f"{entity.id_column} AS record_id",
                *ARRIVAL_ORDER,
            )
            .where("is_broken")
            .drop("is_broken")
        )

    return materialize(
        union_all(
            [
                create_literal_df(spark, [], _FAILING_ROW_SCHEMA),
                *run_concurrently(spark, evaluate_rules, entity_dfs),
            ]
        )
    )


def build_failure_records(
    failing_rows: DataFrame, run_row_counts: DataFrame
) -> DataFrame:
    """Build one record per run and failed assertion, matching the ``quality_failures`` schema.

    ``failing_rows`` is the output of :func:`find_failing_rows` plus a ``run_id`` column, and ``run_row_counts``
    has the ``total_row_count`` of each run.
    """
    group_keys = ["run_id", "assertion_name", "entity_type"]
    failure_counts = failing_rows.groupBy(*group_keys).agg(
        F.expr("count(*) AS failed_row_count")
    )
    sample_array = F.sort_array(
        F.collect_list(F.struct(*ARRIVAL_ORDER, "record_id", "value"))
    )
    samples = (
        top_n_per_key(failing_rows, group_keys, ARRIVAL_ORDER, SAMPLE_ROWS)
        .groupBy(*group_keys)
        .agg(
            F.to_json(sample_array, {"ignoreNullFields": "false"}).alias(
                "sample_failing_values"
            )
        )
    )
    return (
        failure_counts.join(samples, group_keys)
        .join(run_row_counts, "run_id")
        .selectExpr(
            "shiftrightunsigned(xxhash64(run_id, assertion_name), 1) AS assertion_id",
            "assertion_name",
            "entity_type",
            "failed_row_count",
            "total_row_count",
            "sample_failing_values",
            "current_timestamp() AS execution_time",
            "run_id",
        )
    )


def record_failures(
    warehouse: Warehouse, failing_rows: DataFrame, run_row_counts: DataFrame
) -> DataFrame:
    """Append the new records from :func:`build_failure_records` and return all of them, new or not."""
    records = materialize(build_failure_records(failing_rows, run_row_counts))
    warehouse.table("quality_failures").append_new(records, ["assertion_id"])
    return records


def table_run_id(warehouse: Warehouse) -> Column:
    """Derive a deterministic run id from ``entity_type`` and the current version of its curated table."""
    versions = ", ".join(
        f"'{e.name}', {warehouse.table(e.curated_table).version}" for e in ENTITIES
    )
    return F.expr(
        f"shiftrightunsigned(xxhash64(entity_type, map({versions})[entity_type]), 1)"
    )


def run_table_assertions(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    """Check the full curated tables and record failures. Return the failure records and table row counts."""
    entity_dfs = {entity: warehouse.history(entity) for entity in ENTITIES}
    run_id = table_run_id(warehouse).alias("run_id")
    row_counts = materialize(
        union_all(
            df.selectExpr(
                f"'{entity.name}' AS entity_type", "count(*) AS total_row_count"
            )
            for entity, df in entity_dfs.items()
        )
    )
    failing_rows = find_failing_rows(
        warehouse.spark,
        entity_dfs,
        {e: get_parent_keys(df, e) for e, df in entity_dfs.items()},
    )
    return (
        record_failures(
            warehouse,
            failing_rows.select("*", run_id),
            row_counts.select(run_id, "total_row_count"),
        ),
        row_counts,
    )


def get_failed_entities(failures: DataFrame) -> list[Entity]:
    return get_entities_by_name(
        row.entity_type for row in failures.select("entity_type").distinct().collect()
    )


def stopped_entities(warehouse: Warehouse) -> list[Entity]:
    """Return the entities whose model refreshes are blocked until their failures are resolved."""
    table = warehouse.table("stopped_entities")
    return get_failed_entities(table.read()) if table.exists else []


def set_blocked_entities(warehouse: Warehouse, entities: list[Entity]) -> None:
    if entities:
        log.warning(
            "failed assertions stop %s", ", ".join(entity.name for entity in entities)
        )
    if set(entities) != set(stopped_entities(warehouse)):
        blocked_df = create_literal_df(
            warehouse.spark, [(e.name,) for e in set(entities)], "entity_type string"
        )
        warehouse.table("stopped_entities").overwrite(blocked_df)


def assertion_suite(spark: SparkSession, folder: str) -> DataFrame:
    """Run the ten assertions on the curated tables, record failures and block the affected entities."""
    warehouse = Warehouse.open(spark, folder)
    failures, row_counts = run_table_assertions(warehouse)
    set_blocked_entities(warehouse, get_failed_entities(failures))
    rules = create_literal_df(
        spark,
        [(r.name, r.entity.name) for r in RULES],
        "assertion_name string, entity_type string",
    )
    failure_details = failures.select(
        "assertion_name", "failed_row_count", "sample_failing_values"
    )
    return (
        rules.join(row_counts, "entity_type")
        .join(failure_details, "assertion_name", "left")
        .selectExpr(
            "assertion_name",
            "entity_type",
            "total_row_count",
            "ifnull(failed_row_count, 0) AS failed_row_count",
            "failed_row_count IS NULL AS passed",
            "ifnull(sample_failing_values, '[]') AS sample_failing_values",
        )
    )
