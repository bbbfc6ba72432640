"""Loyalty tier transitions and customer referral networks."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS
from tillhouse.functions.times import start_of_month
from tillhouse.operators.chains import find_roots
from tillhouse.operators.history import get_current_rows
from tillhouse.operators.joins import lookup_join
from tillhouse.plans.star.dimensions import CUSTOMER_DIMENSION, get_up_to_date_dimension
from tillhouse.plans.star.holds import released_rows
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse


def count_tier_transitions(versions_df: DataFrame) -> DataFrame:
    """Count monthly tier changes between customer versions with contiguous validity intervals."""
    from_tier_df = versions_df.selectExpr(
        "customer_id", "valid_to AS moved_at", "customer_tier AS from_tier"
    )
    to_tier_df = versions_df.selectExpr(
        "customer_id", "valid_from AS moved_at", "customer_tier AS to_tier"
    )
    return (
        from_tier_df.join(to_tier_df, ["customer_id", "moved_at"])
        .where("NOT from_tier <=> to_tier")
        .groupBy(start_of_month("moved_at").alias("month"), "from_tier", "to_tier")
        .agg(
            F.expr("count(*) AS moves"),
            F.expr("count(DISTINCT customer_id) AS customers"),
        )
    )


def build_referral_networks(customers_df: DataFrame) -> DataFrame:
    """Return each current customer with the root customer of their referral chain, if there is one.

    A chain is ``rooted`` if its root has no referrer, ``broken`` if the root's referrer is unknown, and a
    ``loop`` if it contains a cycle.
    """
    referrals_df = materialize(customers_df.select("customer_id", "referral_source_id"))
    referrers_df = referrals_df.selectExpr(
        "customer_id AS referral_source_id", "customer_id AS parent"
    )
    edges_df = referrals_df.join(referrers_df, "referral_source_id", "left").selectExpr(
        "customer_id AS node", "parent"
    )
    node_roots_df = find_roots(edges_df)
    networks_df = (
        node_roots_df.groupBy("root")
        .agg(F.expr("count(*) AS network_size"))
        .join(referrals_df.withColumnRenamed("customer_id", "root"), "root")
    )
    return lookup_join(node_roots_df, networks_df, ["root"]).selectExpr(
        "node AS customer_id",
        "CASE WHEN root IS NULL THEN 'loop' WHEN referral_source_id IS NULL THEN 'rooted' ELSE 'broken' END AS status",
        "root AS root_customer_id",
        "int(depth) AS depth",
        "network_size",
    )


def loyalty_tier_migration(spark: SparkSession, folder: str) -> DataFrame:
    """Count customer transitions between loyalty tiers per month."""
    versions_df = get_up_to_date_dimension(
        Warehouse.open(spark, folder), CUSTOMER_DIMENSION
    )
    return count_tier_transitions(
        materialize(versions_df.select(CUSTOMER_DIMENSION.span_columns))
    )


def referral_chains(spark: SparkSession, folder: str) -> DataFrame:
    """Trace every customer to the root of their referral chain and flag cycles."""
    history_df = released_rows(Warehouse.open(spark, folder), CUSTOMERS)
    return build_referral_networks(get_current_rows(history_df, "customer_id"))
