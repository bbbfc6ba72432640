"""The four entity types that storefronts send, and defaults shared across jobs."""

from collections.abc import Iterable
from dataclasses import dataclass
from datetime import date


@dataclass(frozen=True)
class Entity:
    """An entity type: the name used in filenames, its ID column and its history source table."""

    name: str
    id_column: str
    history_source: str

    @property
    def curated_table(self) -> str:
        return f"curated_{self.name}"


CUSTOMERS = Entity("customers", "customer_id", "customer_history")
PRODUCTS = Entity("products", "product_id", "product_history")
ORDERS = Entity("orders", "order_id", "order_history")
ORDER_ITEMS = Entity("order_items", "order_item_id", "order_item_history")

# In load order: parent entities come before the entities that reference them.
ENTITIES = (CUSTOMERS, PRODUCTS, ORDERS, ORDER_ITEMS)
ENTITY_NAMES = tuple(entity.name for entity in ENTITIES)

# Default as-of date for reports. No result depends on the wall clock, so every run is
# reproducible.
REPORTING_DATE = date(2026, 4, 1)

ACTIVE_CONTRACT_VERSION = 1
FILES_PER_BATCH = 50


def get_entities_by_name(names: Iterable[str]) -> list[Entity]:
    """Return the entities with the given names, in load order."""
    requested = set(names)
    if unknown := sorted(requested.difference(ENTITY_NAMES)):
        raise ValueError(f"unknown entities: {', '.join(unknown)}")
    return [entity for entity in ENTITIES if entity.name in requested]
