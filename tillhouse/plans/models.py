"""Refresh orchestration for the models built from the curated tables."""

import operator
from datetime import date

from tillhouse.entities import ORDERS
from tillhouse.plans.insights.summaries import restore_summaries
from tillhouse.plans.marts.churn import score_customers
from tillhouse.plans.marts.revenue import MART_KEY, refresh_revenue_mart
from tillhouse.plans.operations.run_reports import (
    refresh_adoption_mart,
    refresh_performance_mart,
)
from tillhouse.plans.quality.assertions import stopped_entities
from tillhouse.plans.star.dates import refresh_dates
from tillhouse.plans.star.dimensions import VERSIONED_DIMENSIONS, refresh_dimension
from tillhouse.plans.star.fact import refresh_star
from tillhouse.session import run_concurrently
from tillhouse.sources.warehouse import Warehouse

# Maps each model to its unique key columns.
MODEL_KEYS = {
    "dim_customer": ("customer_key",),
    "dim_product": ("product_key",),
    "dim_date": ("date_id",),
    "fact_orders": ("order_item_id",),
    "mart_revenue": MART_KEY,
    "mart_customer_retention": ("customer_id",),
    "mart_customer_segments": ("customer_id",),
}


def refresh_models(
    warehouse: Warehouse, as_of: date | None, all_marts: bool = False
) -> None:
    """Refresh every model that does not depend on a blocked entity.

    The customer marts (including churn scores) and operations marts are refreshed only if they already exist;
    set ``all_marts`` to also create missing ones.
    """
    blocked_entities, as_of = stopped_entities(warehouse), warehouse.reporting_day(
        as_of
    )

    def should_refresh(mart_name: str) -> bool:
        return all_marts or warehouse.table(mart_name).exists

    def refresh_star_and_revenue() -> None:
        refresh_star(warehouse, as_of)
        refresh_revenue_mart(warehouse)

    def refresh_unblocked_dimensions() -> None:
        for dimension in VERSIONED_DIMENSIONS:
            if dimension.entity not in blocked_entities:
                refresh_dimension(warehouse, dimension, as_of)
        if ORDERS not in blocked_entities:
            refresh_dates(warehouse)

    def refresh_customer_marts() -> None:
        if ORDERS not in blocked_entities and should_refresh("mart_customer_retention"):
            score_customers(warehouse, as_of)
            restore_summaries(warehouse, as_of)

    def refresh_operations_marts() -> None:
        if should_refresh("mart_system_adoption"):
            refresh_adoption_mart(warehouse)
        if should_refresh("mart_run_performance"):
            refresh_performance_mart(warehouse)

    tasks = [
        refresh_unblocked_dimensions if blocked_entities else refresh_star_and_revenue,
        refresh_customer_marts,
        refresh_operations_marts,
    ]
    run_concurrently(warehouse.spark, operator.call, tasks)
