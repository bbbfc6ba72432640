import math
from datetime import date

import numpy as np
import pytest

from tests.support.tables import (
    Rows,
    assert_rows_equal,
    at,
    run_sql_definition,
    only,
    collect_rows,
    without,
    write_source,
)
from tillhouse.plans.marts import churn
from tillhouse.plans.marts.churn import FEATURE_COLUMNS, ChurnModel
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Warehouse

LABELLED_SCHEMA = ", ".join(
    [*(f"{feature} int" for feature in FEATURE_COLUMNS), "churned boolean"]
)


def log_loss(scored: Rows) -> float:
    return -np.mean(
        [
            math.log(
                r["churn_risk_score"] if r["churned"] else 1 - r["churn_risk_score"]
            )
            for r in scored
        ]
    )


def reference_min_log_loss(customers: Rows) -> float:
    """Return the log loss of a logistic regression fitted to individual customer rows with Newton's method."""
    x = np.array(
        [
            [1, *(customer[feature] for feature in FEATURE_COLUMNS)]
            for customer in customers
        ],
        float,
    )
    y = np.array([customer["churned"] for customer in customers], float)
    weights = np.zeros(4)
    for _ in range(60):
        risk = np.exp(-np.logaddexp(0, -x @ weights))
        weights -= np.linalg.solve(
            (x.T * risk * (1 - risk)) @ x + 1e-6 * np.eye(4), x.T @ (risk - y)
        )
    return np.mean(np.logaddexp(0, x @ weights) - y * (x @ weights))


def test_training_scoring_and_reports_are_consistent(spark, source, lasting):
    warehouse_dir = lasting(source)
    terms = collect_rows(churn.churn_model_train(spark, warehouse_dir))
    scored = collect_rows(churn.churn_risk_scoring(spark, warehouse_dir))

    retention = {
        row["customer_id"]: row
        for row in run_sql_definition("mart_customer_retention", source)
    }
    weights = {term["term"]: term["weight"] for term in terms}
    customers = run_sql_definition("mart_customer_segments", source)
    for customer in customers:
        customer["churned"] = not retention[customer["customer_id"]]["is_active_90d"]
        z = weights["intercept"] + sum(
            weights[feature] * customer[feature] for feature in FEATURE_COLUMNS
        )
        customer["churn_risk_score"] = retention[customer["customer_id"]][
            "churn_risk_score"
        ] = 1 / (1 + math.exp(-z))
    churned_count = sum(customer["churned"] for customer in customers)
    assert (
        without(terms, "term", "weight")
        == [{"training_rows": len(customers), "churned_rows": churned_count}] * 4
    )
    assert_rows_equal(
        scored,
        only(customers, "customer_id", *FEATURE_COLUMNS, "churned", "churn_risk_score"),
    )
    assert log_loss(scored) <= reference_min_log_loss(scored) + 0.005
    assert np.mean([row["churn_risk_score"] for row in scored]) == pytest.approx(
        churned_count / len(customers), abs=0.005
    )

    for segment in churn.churn_risk_scorecard(spark, warehouse_dir).collect():
        members = [
            customer
            for customer in customers
            if customer["rfm_segment"] == segment.rfm_segment
        ]
        risks = [member["churn_risk_score"] for member in members]
        inactive_count = sum(member["churned"] for member in members)
        high_risk_count = sum(risk > 0.7 for risk in risks)
        assert segment[1:] == (
            len(members),
            inactive_count,
            high_risk_count,
            pytest.approx(np.mean(risks)),
        )

    top_df = churn.top_churn_risk_customers(spark, warehouse_dir, count=20)
    ranked = sorted(
        customers,
        key=lambda c: (-c["churn_risk_score"], -c["lifetime_value"], c["customer_id"]),
    )
    assert_rows_equal(
        top_df,
        only(
            (row | {"risk_rank": rank} for rank, row in enumerate(ranked[:20], 1)),
            *top_df.columns,
        ),
    )

    warehouse = Warehouse.open(spark, warehouse_dir)
    assert_rows_equal(
        warehouse.read("mart_customer_retention").drop("order_count", "as_of"),
        retention.values(),
    )
    assert warehouse.table("churn_model").version == 1


@pytest.mark.parametrize(
    "customers",
    [
        pytest.param([(1, 1, 1, True)], id="one customer"),
        pytest.param(
            [(n % 5 + 1, n % 3 + 1, 2, False) for n in range(30)], id="one class"
        ),
        pytest.param(
            [(n % 5 + 1, n % 4 + 1, n % 3 + 1, n % 5 < 2) for n in range(600)],
            id="separable",
        ),
        pytest.param([(3, 3, 3, n < 3) for n in range(10)], id="equal scores"),
    ],
)
def test_degenerate_training_sets_yield_finite_near_optimal_weights(spark, customers):
    training_df = create_literal_df(spark, customers, LABELLED_SCHEMA)
    model = ChurnModel.fit(training_df)
    scored = collect_rows(training_df.withColumn("churn_risk_score", model.risk()))
    assert all(map(math.isfinite, model.weights.values()))
    assert log_loss(scored) <= reference_min_log_loss(scored) + 0.005


def test_training_without_customers_returns_no_model(spark, tmp_path):
    assert churn.churn_model_train(
        spark, write_source(tmp_path, {"order_history": []})
    ).isEmpty()


def test_backtest_excludes_holdout_from_training_and_reports_holdout_metrics(
    spark, sample, lasting
):
    warehouse_dir = lasting(sample)
    scored = collect_rows(churn.churn_backtest(spark, warehouse_dir))

    retained_ids = {
        o["customer_id"]
        for o in run_sql_definition("counted_orders", sample)
        if o["order_date"] >= at("2026-01-01")
    }
    snapshot = [
        row
        for row in run_sql_definition("monthly_segments", sample)
        if row["as_of"] == date(2026, 1, 1)
    ]
    expected = [
        row
        | {
            "is_holdout": row_number % 5 == 0,
            "churned": row["customer_id"] not in retained_ids,
        }
        for row_number, row in enumerate(
            sorted(
                only(snapshot, "customer_id", *FEATURE_COLUMNS),
                key=lambda r: r["customer_id"],
            ),
            1,
        )
    ]
    assert_rows_equal(without(scored, "churn_risk_score"), expected)

    training, holdout = (
        [row for row in scored if row["is_holdout"] == is_holdout]
        for is_holdout in (False, True)
    )
    assert log_loss(training) <= reference_min_log_loss(training) + 1e-5
    churned_scores, retained_scores = (
        [r["churn_risk_score"] for r in holdout if r["churned"] == label]
        for label in (True, False)
    )
    auc = np.mean(
        [
            (np.sign(pos - neg) + 1) / 2
            for pos in churned_scores
            for neg in retained_scores
        ]
    )
    report = Warehouse.open(spark, warehouse_dir).read("churn_backtests").first()
    assert (report.customers, report.log_loss, report.roc_auc) == pytest.approx(
        (len(holdout), log_loss(holdout), auc)
    )
