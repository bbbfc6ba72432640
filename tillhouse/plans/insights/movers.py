"""Nightly insights: the largest day-over-day metric changes and their top contributors."""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import REPORTING_DATE
from tillhouse.functions.measures import money_subtotal, money_sum, percent
from tillhouse.operators.history import top_n_per_key
from tillhouse.operators.joins import union_all
from tillhouse.plans.marts.revenue import get_current_daily_totals
from tillhouse.plans.operations.logs import distinct_failures, distinct_runs
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse

MOVERS_PER_DAY = 5
MOVERS_PER_NARRATIVE = 3

# Metric name -> (target persona, narrative label, breakdown dimension).
METRICS = {
    "revenue_by_region": ("CCO", "Revenue in the region", "category"),
    "revenue_by_category": ("CCO", "Revenue in the category", "region"),
    "run_seconds_by_entity": ("CTO", "Load time in seconds for", "job"),
    "assertion_failures_by_entity": (
        "CTO",
        "The number of failed assertions for",
        "assertion",
    ),
}

_SERIES_KEY = ["metric", "dimension"]


def build_metric_breakdown(
    mart_df: DataFrame, ingestion_log_df: DataFrame, quality_failures_df: DataFrame
) -> DataFrame:
    """Aggregate each metric's ``value`` by ``dimension``, ``day`` and the breakdown column ``part``."""
    runs_df = distinct_runs(
        ingestion_log_df, "started_at", "entity_type", "job_name", "duration_seconds"
    )
    failures_df = distinct_failures(
        quality_failures_df, "execution_time", "entity_type", "assertion_name"
    )
    metric_dfs = [
        mart_df.selectExpr(
            "stack(2, 'revenue_by_region', region, product_category, 'revenue_by_category', product_category, region)",
            "order_date",
            "total_revenue",
        ),
        runs_df.selectExpr(
            "'run_seconds_by_entity'",
            "entity_type",
            "job_name",
            "date(started_at)",
            "duration_seconds",
        ),
        failures_df.selectExpr(
            "'assertion_failures_by_entity'",
            "entity_type",
            "assertion_name",
            "date(execution_time)",
            "1D",
        ),
    ]
    return (
        union_all(df.toDF(*_SERIES_KEY, "part", "day", "value") for df in metric_dfs)
        .where("dimension IS NOT NULL")
        .groupBy(*_SERIES_KEY, "part", "day")
        .agg(money_subtotal("value").alias("value"))
    )


def _with_prior_day_value(df: DataFrame, series_keys: list[str]) -> DataFrame:
    """Compute ``current_value`` and ``prior_value`` per series and day. A day without rows counts as 0."""
    stack_expr = (
        "stack(2, day, value, 0D, day + 1, 0D, value) AS (insight_date, current, prior)"
    )
    return (
        df.selectExpr(*series_keys, stack_expr)
        .groupBy("insight_date", *series_keys)
        .agg(
            money_sum("prior").alias("prior_value"),
            money_sum("current").alias("current_value"),
        )
    )


def compute_daily_changes(breakdown_df: DataFrame, as_of: date) -> DataFrame:
    """Compute each series' day-over-day percent change for days before ``as_of`` with a positive prior value."""
    return (
        _with_prior_day_value(breakdown_df, _SERIES_KEY)
        .where((F.col("prior_value") > 0) & (F.col("insight_date") < as_of))
        .withColumn("change_pct", percent("current_value - prior_value", "prior_value"))
    )


def get_top_movers(
    changes_df: DataFrame, group_keys: list[str], count: int
) -> DataFrame:
    order_by = [F.expr("round(abs(change_pct), 4)").desc(), *_SERIES_KEY]
    return top_n_per_key(changes_df, group_keys, order_by, count).withColumnRenamed(
        "_rank", "mover_rank"
    )


def with_top_contributor(movers_df: DataFrame, breakdown_df: DataFrame) -> DataFrame:
    """Add each mover's top contributor and its share of all contributions in the same direction."""
    join_keys = ["insight_date", *_SERIES_KEY]
    contributions_df = _with_prior_day_value(
        breakdown_df, [*_SERIES_KEY, "part"]
    ).selectExpr(*join_keys, "part", "round(current_value - prior_value, 2) AS shift")
    return (
        movers_df.join(contributions_df, join_keys)
        .withColumn("push", F.expr("greatest(shift * signum(change_pct), 0)"))
        .groupBy(*movers_df.columns)
        .agg(
            F.expr("max(struct(push, part, shift)) AS main"),
            F.round(F.try_divide(F.max("push"), money_sum("push")), 4).alias(
                "cause_share"
            ),
        )
        .selectExpr(
            "* EXCEPT (main)", "main.part AS cause", "main.shift AS cause_change"
        )
    )


def _metric_attribute_sql(index: int) -> str:
    """Build a SQL CASE expression that maps a row's metric to its ``METRICS`` attribute at ``index``."""
    return f"CASE metric {' '.join(f'WHEN {name!r} THEN {attrs[index]!r}' for name, attrs in METRICS.items())} END"


def build_narratives(
    breakdown_df: DataFrame, as_of: date, count: int = MOVERS_PER_NARRATIVE
) -> DataFrame:
    """Build a plain-English narrative per day and persona, covering the top movers and their top contributors.

    ``confidence_score`` is the mean share of each change attributed to its top contributor.
    """
    changes_df = (
        compute_daily_changes(breakdown_df, as_of)
        .where("change_pct <> 0")
        .withColumn("target_persona", F.expr(_metric_attribute_sql(0)))
    )
    group_keys = ["insight_date", "target_persona"]
    movers_df = with_top_contributor(
        get_top_movers(changes_df, group_keys, count), breakdown_df
    )
    sentence_expr = f"""format_string(
        '%s %s %s by %.1f%%, from %.2f to %.2f, led by the %s %s (%+.2f).',
        {_metric_attribute_sql(1)}, dimension, if(change_pct > 0, 'rose', 'fell'), abs(change_pct), prior_value, current_value,
        {_metric_attribute_sql(2)}, ifnull(cause, '(unknown)'), cause_change
    )"""
    return movers_df.groupBy(*group_keys).agg(
        F.expr(
            f"array_join(sort_array(collect_list(struct(mover_rank, {sentence_expr} AS text))).text, ' ') AS narrative"
        ),
        _supporting_metrics(movers_df.drop(*group_keys)),
        F.expr(
            "double(round(ifnull(avg(cause_share::decimal(5, 4)), 0), 4)) AS confidence_score"
        ),
    )


def _supporting_metrics(movers_df: DataFrame) -> Column:
    mover_struct = F.struct("mover_rank", *movers_df.drop("mover_rank").columns)
    return F.to_json(F.sort_array(F.collect_list(mover_struct))).alias(
        "supporting_metrics"
    )


def _append_insights(
    warehouse: Warehouse, insights_df: DataFrame, insight_type: str
) -> None:
    """Append the insights that are not yet in the insights table. Published insights are never updated."""
    records_df = insights_df.selectExpr(
        f"concat_ws('-', '{insight_type}', insight_date, lower(target_persona)) AS insight_id",
        f"'{insight_type}' AS insight_type",
        "insight_date",
        "target_persona",
        "narrative",
        "supporting_metrics",
        "confidence_score",
        "current_timestamp() AS generated_at",
    )
    warehouse.table("ai_insights").append_new(records_df, ["insight_id"])


def _load_metric_breakdown(warehouse: Warehouse) -> DataFrame:
    mart_df = get_current_daily_totals(warehouse)
    return build_metric_breakdown(
        mart_df, warehouse.read("ingestion_log"), warehouse.read("quality_failures")
    )


def nightly_metric_movers(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    count: int = MOVERS_PER_DAY,
) -> DataFrame:
    """Find the metrics that changed most each day, and record them in the insights table."""
    warehouse = Warehouse.open(spark, folder)
    ranked_df = get_top_movers(
        compute_daily_changes(_load_metric_breakdown(warehouse), as_of),
        ["insight_date"],
        count,
    )
    movers_df = materialize(
        ranked_df.selectExpr(
            "insight_date", "mover_rank", "* EXCEPT (insight_date, mover_rank)"
        )
    )
    daily_df = movers_df.groupBy("insight_date").agg(
        _supporting_metrics(movers_df.drop("insight_date"))
    )
    null_cols = [
        "string(NULL) AS target_persona",
        "string(NULL) AS narrative",
        "double(NULL) AS confidence_score",
    ]
    _append_insights(warehouse, daily_df.selectExpr("*", *null_cols), "metric_movers")
    return movers_df


def nightly_insight_narrative(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    count: int = MOVERS_PER_NARRATIVE,
) -> DataFrame:
    """Generate and store CCO and CTO narratives that drill down into each day's top ``count`` movers."""
    warehouse = Warehouse.open(spark, folder)
    narratives_df = materialize(
        build_narratives(materialize(_load_metric_breakdown(warehouse)), as_of, count)
    )
    _append_insights(warehouse, narratives_df, "narrative")
    return narratives_df
