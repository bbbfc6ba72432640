"""The ten data quality assertions on curated rows. Each passes if no row matches its failure condition."""

from collections.abc import Mapping
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillhouse.entities import CUSTOMERS, ORDER_ITEMS, ORDERS, PRODUCTS, Entity
from tillhouse.operators.joins import join_null_safe, union_all
from tillhouse.session import broadcast_if_small

# Maps each entity to rows of ``parent_id`` and ``known_from``. An id is valid from its earliest ``known_from``.
ParentKeys = Mapping[Entity, DataFrame]


def get_parent_keys(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return parent keys that are valid for all child rows, regardless of load time."""
    return rows.selectExpr(
        f"{entity.id_column} AS parent_id", "TIMESTAMP '0001-01-01' AS known_from"
    )


def get_point_in_time_parent_keys(rows: DataFrame, entity: Entity) -> DataFrame:
    """Return parent keys that are valid only for child rows loaded at the same time or later."""
    return rows.selectExpr(
        f"{entity.id_column} AS parent_id", "_loaded_at AS known_from"
    )


@dataclass(frozen=True)
class Rule:
    """A data quality rule on ``column`` of ``entity``. A row fails if the SQL predicate ``broken`` is true."""

    name: str
    entity: Entity
    column: str
    broken: str

    def evidence(self, rows: DataFrame, parent_keys: ParentKeys) -> DataFrame | None:
        """Return a lookup of the extra columns ``broken`` needs, keyed by columns of ``rows``, or ``None``.

        The lookup is built from pre-aggregated keys and contains only potential violations. It is usually small
        enough to broadcast, which avoids shuffling ``rows`` even when keys are skewed.
        """
        return None


@dataclass(frozen=True)
class ReferenceRule(Rule):
    """Referential integrity rule: a row fails if its foreign key is null or had no matching parent at load time."""

    parent: Entity
    relation: str

    @classmethod
    def between(
        cls, name: str, entity: Entity, parent: Entity, relation: str
    ) -> "ReferenceRule":
        failure_condition = f"{relation} IS NOT NULL AND ({relation}.known_from <= _loaded_at) IS NOT TRUE"
        return cls(name, entity, parent.id_column, failure_condition, parent, relation)

    def evidence(self, rows: DataFrame, parent_keys: ParentKeys) -> DataFrame:
        foreign_keys = rows.selectExpr(
            f"{self.column} AS parent_id", "_loaded_at AS used_from"
        )
        return broadcast_if_small(
            union_all(
                [foreign_keys, parent_keys[self.parent].where("parent_id IS NOT NULL")]
            )
            .groupBy("parent_id")
            .agg(
                F.min("used_from").alias("used_from"),
                F.min("known_from").alias("known_from"),
            )
            .where("used_from IS NOT NULL AND (known_from <= used_from) IS NOT TRUE")
            .selectExpr(
                f"parent_id AS {self.column}", f"struct(known_from) AS {self.relation}"
            )
        )


@dataclass(frozen=True)
class UniqueRule(Rule):
    """Uniqueness rule: a row fails if its id is duplicated within a load. Ids may repeat across loads."""

    broken: str = "rows_in_load > 1"

    def evidence(self, rows: DataFrame, parent_keys: ParentKeys) -> DataFrame:
        by_id_and_load = rows.dropna(subset=self.column).groupBy(
            self.column, "_source_file", "_loaded_at"
        )
        return broadcast_if_small(
            by_id_and_load.agg(F.expr("count(*) AS rows_in_load")).where(self.broken)
        )


def with_evidence(rows: DataFrame, evidence: DataFrame | None) -> DataFrame:
    if evidence is None:
        return rows
    return join_null_safe(
        rows,
        evidence,
        [column for column in evidence.columns if column in rows.columns],
        "left",
    )


def _not_null_id_rule(name: str, entity: Entity) -> Rule:
    return Rule(name, entity, entity.id_column, f"{entity.id_column} IS NULL")


VALUE_RULES = (
    _not_null_id_rule("assert_no_null_customer_ids", CUSTOMERS),
    _not_null_id_rule("assert_no_null_order_ids", ORDERS),
    _not_null_id_rule("assert_no_null_order_item_ids", ORDER_ITEMS),
    Rule(
        "assert_order_amounts_positive",
        ORDERS,
        "total_amount",
        "order_status = 'completed' AND (total_amount IS NULL OR total_amount <= 0)",
    ),
    Rule(
        "assert_order_item_quantities_positive",
        ORDER_ITEMS,
        "quantity",
        "quantity IS NULL OR quantity <= 0",
    ),
    Rule(
        "assert_product_price_non_negative",
        PRODUCTS,
        "unit_price",
        "unit_price IS NULL OR unit_price < 0",
    ),
)
REFERENCE_RULES = (
    ReferenceRule.between(
        "assert_referential_integrity_orders", ORDERS, CUSTOMERS, "orders_to_customers"
    ),
    ReferenceRule.between(
        "assert_referential_integrity_order_items",
        ORDER_ITEMS,
        ORDERS,
        "items_to_orders",
    ),
    ReferenceRule.between(
        "assert_referential_integrity_products",
        ORDER_ITEMS,
        PRODUCTS,
        "items_to_products",
    ),
)
RULES = (
    *VALUE_RULES,
    *REFERENCE_RULES,
    UniqueRule("assert_no_duplicate_order_items", ORDER_ITEMS, "order_item_id"),
)
