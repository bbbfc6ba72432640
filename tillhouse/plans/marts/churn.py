"""Churn risk: a logistic regression on the three RFM scores.

Three five-level scores and a binary label give at most 250 distinct combinations. A single aggregation
counts them, and the counts are used as sample weights. This is equivalent to fitting on all customers,
but the cost per iteration is negligible and independent of the number of customers.
"""

import logging
from dataclasses import dataclass
from datetime import date, timedelta

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import ORDERS, REPORTING_DATE
from tillhouse.functions.times import start_of_day
from tillhouse.operators.ranking import top_rows, with_row_number
from tillhouse.plans.marts.retention import (
    counted_orders,
    aggregate_customer_activity,
    refresh_retention_mart,
)
from tillhouse.plans.marts.segments import (
    RFM_SCORES,
    refresh_segments_mart,
    with_segments,
)
from tillhouse.plans.star.holds import HistoryBacklog, released_rows
from tillhouse.session import materialize, create_literal_df
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

FEATURE_COLUMNS = tuple(RFM_SCORES)
CHURN_AFTER_DAYS = 90
HIGH_RISK_THRESHOLD = 0.7
TOP_CUSTOMER_COUNT = 100
HOLDOUT_MODULUS = 5

# Fraction of each count assigned to the opposite label. It keeps the coefficients finite when recency
# perfectly separates the classes or only one class is present, and adds roughly this amount to the log loss.
LABEL_SMOOTHING = 1e-4

_TERMS_SCHEMA = "term string, weight double, training_rows bigint, churned_rows bigint"


@dataclass(frozen=True)
class ChurnModel:
    """Model coefficients for the unscaled scores, keyed by term, with the training row counts."""

    weights: dict[str, float]
    training_rows: int = 0
    churned_rows: int = 0

    @classmethod
    def fit(cls, customers_df: DataFrame) -> "ChurnModel":
        """Fit the model on customers with ``FEATURE_COLUMNS`` and the ``churned`` label."""
        group_counts = (
            customers_df.groupBy(*FEATURE_COLUMNS)
            .agg(F.count("*"), F.count_if("churned"))
            .collect()
        )
        if not group_counts:
            return cls({})
        examples = []
        for *scores, total, churned_count in sorted(group_counts):
            churned_weight = churned_count + LABEL_SMOOTHING * (
                total - 2 * churned_count
            )
            examples += [
                (*scores, 1.0, churned_weight),
                (*scores, 0.0, total - churned_weight),
            ]
        schema = ", ".join(
            [
                *(f"{feature} int" for feature in FEATURE_COLUMNS),
                "label double",
                "weight double",
            ]
        )
        weighted_df = create_literal_df(
            customers_df.sparkSession, examples, schema
        ).coalesce(1)
        training_df = VectorAssembler(
            inputCols=list(FEATURE_COLUMNS), outputCol="features"
        ).transform(weighted_df)
        lr_model = LogisticRegression(weightCol="weight", family="binomial").fit(
            training_df
        )
        weights = {
            "intercept": lr_model.intercept,
            **dict(zip(FEATURE_COLUMNS, map(float, lr_model.coefficients))),
        }
        return cls(
            weights,
            sum(row[-2] for row in group_counts),
            sum(row[-1] for row in group_counts),
        )

    @classmethod
    def from_terms(cls, terms_df: DataFrame) -> "ChurnModel":
        rows = terms_df.collect()
        if not rows:
            return cls({})
        return cls(
            {row.term: row.weight for row in rows},
            rows[0].training_rows,
            rows[0].churned_rows,
        )

    def terms(self, spark: SparkSession) -> DataFrame:
        rows = [
            (term, weight, self.training_rows, self.churned_rows)
            for term, weight in self.weights.items()
        ]
        return create_literal_df(spark, rows, _TERMS_SCHEMA)

    def risk(self) -> Column:
        """Return the churn probability as a native column expression over the scores."""
        terms = (
            F.col(feature) * self.weights.get(feature, 0.0)
            for feature in FEATURE_COLUMNS
        )
        return 1 / (1 + F.exp(-sum(terms, F.lit(self.weights.get("intercept", 0.0)))))


def build_labelled_customers(warehouse: Warehouse, as_of: date | None) -> DataFrame:
    """Join the retention mart with each customer's RFM scores and segment; ``churned`` means inactive for 90 days."""
    retention_df = refresh_retention_mart(warehouse, as_of).drop("churn_risk_score")
    segments_df = refresh_segments_mart(warehouse, as_of).select(
        "customer_id", *FEATURE_COLUMNS, "rfm_segment"
    )
    return retention_df.join(segments_df, "customer_id").withColumn(
        "churned", F.expr("NOT is_active_90d")
    )


def get_or_train_model(
    warehouse: Warehouse, customers_df: DataFrame, as_of: date | None
) -> ChurnModel:
    """Return the stored model if it was trained on the current orders; otherwise train and store a new one."""
    model_table = warehouse.table("churn_model")
    backlog = HistoryBacklog(
        warehouse,
        model_table,
        [ORDERS],
        as_of=warehouse.reporting_day(as_of).toordinal(),
    )
    if backlog.is_clear:
        return ChurnModel.from_terms(model_table.read())
    model = ChurnModel.fit(customers_df)
    model_table.overwrite(model.terms(warehouse.spark), backlog.marks)
    return model


def score_customers(warehouse: Warehouse, as_of: date | None) -> DataFrame:
    """Return the labelled customers with ``churn_risk_score``, updating the retention mart if its scores are stale."""
    customers_df = build_labelled_customers(warehouse, as_of)
    scored_df = customers_df.withColumn(
        "churn_risk_score", get_or_train_model(warehouse, customers_df, as_of).risk()
    )
    mart = warehouse.table("mart_customer_retention")
    backlog = Backlog(mart, [warehouse.table("churn_model")])
    if not backlog.is_clear:
        mart.overwrite(
            scored_df.drop(*FEATURE_COLUMNS, "rfm_segment", "churned"),
            mart.marks | backlog.marks,
        )
    return scored_df


def backtest(order_history_df: DataFrame, as_of: date) -> DataFrame:
    """Score customers on their features 90 days before ``as_of``, and label whether they subsequently churned.

    Every fifth customer, ordered by id, is held out from training.
    """
    cutoff_date = as_of - timedelta(CHURN_AFTER_DAYS)
    later_orders_df = counted_orders(order_history_df, as_of).where(
        F.col("order_date") >= start_of_day(cutoff_date)
    )
    retained_df = later_orders_df.selectExpr(
        "customer_id", "true AS returned"
    ).distinct()
    activity_df = materialize(
        aggregate_customer_activity(order_history_df, cutoff_date).withColumn(
            "as_of", F.lit(cutoff_date)
        )
    )
    customers_df = with_segments(activity_df).select("customer_id", *FEATURE_COLUMNS)
    labelled_df = with_row_number(
        customers_df.join(retained_df, "customer_id", "left"), "number", ["customer_id"]
    ).selectExpr(
        "customer_id",
        *FEATURE_COLUMNS,
        f"number % {HOLDOUT_MODULUS} = 0 AS is_holdout",
        "returned IS NULL AS churned",
    )
    return labelled_df.withColumn(
        "churn_risk_score", ChurnModel.fit(labelled_df.where("NOT is_holdout")).risk()
    )


def evaluate_model(scored_df: DataFrame) -> DataFrame:
    """Return one row with the log loss and ROC AUC of ``churn_risk_score``. Ties count as half in the AUC."""
    counts_by_risk_df = scored_df.groupBy(F.col("churn_risk_score").alias("risk")).agg(
        F.expr("double(count_if(churned)) AS gone"),
        F.expr("double(count_if(NOT churned)) AS stayed"),
    )
    # The unpartitioned window is cheap: its input has only one row per combination of scores.
    return counts_by_risk_df.selectExpr(
        "*", "sum(stayed) OVER (ORDER BY risk) - stayed / 2 AS outranked"
    ).selectExpr(
        "bigint(ifnull(sum(gone + stayed), 0)) AS customers",
        "-sum(gone * ln(risk) + stayed * ln(greatest(1 - risk, 1e-15))) / sum(gone + stayed) AS log_loss",
        "try_divide(sum(gone * outranked), sum(gone) * sum(stayed)) AS roc_auc",
    )


def churn_model_train(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Train the churn model on the customer marts, store it, and return its coefficients."""
    warehouse = Warehouse.open(spark, folder)
    get_or_train_model(warehouse, build_labelled_customers(warehouse, as_of), as_of)
    return warehouse.read("churn_model")


def churn_risk_scoring(
    spark: SparkSession, folder: str, as_of: date | None = None
) -> DataFrame:
    """Compute each customer's churn probability and write it to the retention mart."""
    scored_df = score_customers(Warehouse.open(spark, folder), as_of)
    return scored_df.select(
        "customer_id", *FEATURE_COLUMNS, "churned", "churn_risk_score"
    )


def churn_risk_scorecard(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    threshold: float = HIGH_RISK_THRESHOLD,
) -> DataFrame:
    """Count the customers in each segment whose churn risk is above the threshold."""
    return (
        score_customers(Warehouse.open(spark, folder), as_of)
        .groupBy("rfm_segment")
        .agg(
            F.expr("count(*) AS customers"),
            F.count_if("churned").alias("inactive_customers"),
            F.count_if(F.col("churn_risk_score") > threshold).alias(
                "high_risk_customers"
            ),
            F.avg("churn_risk_score").alias("avg_risk"),
        )
    )


def top_churn_risk_customers(
    spark: SparkSession,
    folder: str,
    as_of: date | None = None,
    count: int = TOP_CUSTOMER_COUNT,
) -> DataFrame:
    """Return the customers with the highest churn risk, breaking ties by highest lifetime value."""
    scored_df = score_customers(Warehouse.open(spark, folder), as_of)
    candidates_df = scored_df.select(
        "customer_id", "churn_risk_score", *FEATURE_COLUMNS, "lifetime_value"
    )
    return top_rows(
        candidates_df,
        "risk_rank",
        [F.desc("churn_risk_score"), F.desc("lifetime_value"), "customer_id"],
        count,
    )


def churn_backtest(
    spark: SparkSession, folder: str, as_of: date = REPORTING_DATE
) -> DataFrame:
    """Backtest how well historical RFM scores predict churn, and record the holdout metrics."""
    warehouse = Warehouse.open(spark, folder)
    scored_df = backtest(released_rows(warehouse, ORDERS), as_of)
    metrics_df = evaluate_model(scored_df.where("is_holdout")).withColumn(
        "as_of", F.lit(as_of)
    )
    written_df = warehouse.table("churn_backtests").append(metrics_df).last_write()
    log.info("churn backtest on the holdout: %s", written_df.first())
    return scored_df
