"""Customer segmentation by recency, frequency and monetary value (RFM), each scored from 1 to 5."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, REPORTING_DATE
from tillhouse.functions.measures import money_subtotal, money_sum, percent
from tillhouse.functions.times import start_of_month, month_starts
from tillhouse.operators.ranking import with_ntiles
from tillhouse.plans.marts.retention import (
    counted_orders,
    aggregate_customer_activity,
    overwrite_preserving_columns,
    refresh_retention_mart,
)
from tillhouse.plans.star.holds import HistoryBacklog, released_rows
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse

# Maps each score column to the measure used to rank customers.
RFM_SCORES = {
    "rfm_recency_score": "last_order_at",
    "rfm_frequency_score": "order_count",
    "rfm_monetary_score": "lifetime_value",
}
SCORE_LEVELS = 5
TREND_MONTHS = 12

_IS_RECENT = "rfm_recency_score >= 3"
_IS_VALUABLE = "rfm_frequency_score + rfm_monetary_score >= 6"
_SEGMENT = f"""CASE
    WHEN {_IS_RECENT} AND {_IS_VALUABLE} THEN 'champion'
    WHEN {_IS_RECENT} THEN 'promising'
    WHEN {_IS_VALUABLE} THEN 'at_risk'
    ELSE 'dormant'
END"""


def with_segments(measures: DataFrame) -> DataFrame:
    """Assign exact quintile scores and RFM segments within each ``as_of``. ``measures`` must be materialized."""
    customers = measures.select("as_of", "customer_id", *RFM_SCORES.values())
    scored = with_ntiles(
        customers, RFM_SCORES, SCORE_LEVELS, group="as_of", tie_break="customer_id"
    )
    return scored.withColumn("rfm_segment", F.expr(_SEGMENT))


def refresh_segments_mart(warehouse: Warehouse, as_of: date | None) -> DataFrame:
    """Return the mart, fully rebuilt if orders or ``as_of`` changed, as any order can shift every quintile boundary."""
    mart = warehouse.table("mart_customer_segments")
    as_of = warehouse.reporting_day(as_of)
    backlog = HistoryBacklog(warehouse, mart, [ORDERS], as_of=as_of.toordinal())
    if not backlog.is_clear:
        segments = with_segments(refresh_retention_mart(warehouse, as_of)).drop("as_of")
        overwrite_preserving_columns(mart, segments, backlog.marks)
    return mart.read()


def compute_monthly_measures(
    order_history: DataFrame, months: Sequence[date]
) -> DataFrame:
    """Compute each customer's RFM measures as of each month start in a single pass. ``months`` must be consecutive."""
    first_month = F.lit(months[0])
    last_month = F.lit(months[-1])
    effective_month = F.greatest(
        F.add_months(start_of_month("order_date"), 1), first_month
    ).alias("counts_from")
    monthly_totals = (
        counted_orders(order_history, months[-1])
        .groupBy("customer_id", effective_month)
        .agg(
            F.max("order_date").alias("latest"),
            F.expr("count(*) AS orders"),
            money_subtotal("total_amount").alias("amount"),
        )
    )
    customer_window = "OVER (PARTITION BY customer_id ORDER BY counts_from)"
    running_totals = monthly_totals.select(
        "customer_id",
        "counts_from",
        F.coalesce(
            F.expr(f"add_months(lead(counts_from) {customer_window}, -1)"), last_month
        ).alias("counts_to"),
        F.expr(f"max(latest) {customer_window} AS last_order_at"),
        F.expr(f"sum(orders) {customer_window} AS order_count"),
        money_sum("amount", over=customer_window).alias("lifetime_value"),
    )
    return running_totals.selectExpr(
        "explode(sequence(counts_from, counts_to, INTERVAL 1 MONTH)) AS as_of",
        "customer_id",
        *RFM_SCORES.values(),
    )


def compute_segment_shares(segments: DataFrame) -> DataFrame:
    return (
        segments.groupBy("as_of", "rfm_segment")
        .agg(
            F.expr("count(*) AS customers"),
            money_sum("lifetime_value").alias("total_value"),
        )
        .select(
            "as_of",
            "rfm_segment",
            "customers",
            percent("customers", "sum(customers) OVER (PARTITION BY as_of)").alias(
                "share_percent"
            ),
            "total_value",
        )
    )


def with_approximate_scores(measures: DataFrame) -> DataFrame:
    """Add RFM scores from approximate quintile boundaries, avoiding a sort. Tied values get the same score."""
    measure_exprs = {**RFM_SCORES, "rfm_recency_score": "unix_micros(last_order_at)"}
    quantiles = [level / SCORE_LEVELS for level in range(1, SCORE_LEVELS)]
    boundaries = measures.select(
        *(
            F.percentile_approx(F.expr(expr), quantiles)
            for expr in measure_exprs.values()
        )
    ).first()
    return measures.withColumns(
        {
            score: sum(
                (
                    (F.expr(expr) > boundary).cast("int")
                    for boundary in score_boundaries or []
                ),
                F.lit(1),
            )
            for (score, expr), score_boundaries in zip(
                measure_exprs.items(), boundaries
            )
        }
    )


def mart_customer_segments(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Return the RFM scores and segment of each customer with orders."""
    mart = refresh_segments_mart(Warehouse.open(spark, folder), as_of)
    return mart.select("customer_id", *RFM_SCORES.values(), *RFM_SCORES, "rfm_segment")


def rfm_segment_trend(
    spark: SparkSession,
    folder: str,
    as_of: date = REPORTING_DATE,
    months: int = TREND_MONTHS,
) -> DataFrame:
    """Return each segment's size and value at the last ``months`` month starts up to ``as_of``."""
    history = released_rows(Warehouse.open(spark, folder), ORDERS)
    return compute_segment_shares(
        with_segments(
            materialize(compute_monthly_measures(history, month_starts(as_of, months)))
        )
    )


def approx_rfm_scores(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Score customers using approximate quintile boundaries, so tied values always get the same score."""
    activity = aggregate_customer_activity(
        released_rows(Warehouse.open(spark, folder), ORDERS), as_of
    )
    return with_approximate_scores(
        materialize(activity.select("customer_id", *RFM_SCORES.values()))
    )
