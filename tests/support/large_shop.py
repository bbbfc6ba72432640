"""A synthetic shop dataset large enough to measure a job's shuffle volume."""

import hashlib

from tests.support.shop import make_order_item, loaded, make_shop_tables
from tests.support.tables import Rows

LINE_COUNT = 120_000
CHANGED_LINE_COUNT = 6_000
# Approximate bytes written by shuffling just the item ID column once.
TOTAL_ID_BYTES = LINE_COUNT * 36


def items(count: int, price: float, start: int = 0) -> Rows:
    """Generate items for order o1, with hashed IDs that compress poorly."""
    return [
        make_order_item(hashlib.md5(b"%d" % index).hexdigest(), "o1", price)
        for index in range(start, start + count)
    ]


def make_item_history(day: str, source_file: str, records: Rows) -> Rows:
    return [
        loaded(day, source_file, row_number, **record)
        for row_number, record in enumerate(records)
    ]


def make_large_shop_tables() -> dict[str, Rows]:
    """Build shop tables in which order o1 has ``LINE_COUNT`` items priced at 1 each."""
    return make_shop_tables() | {
        "order_item_history": make_item_history(
            "2026-03-05", "first", items(LINE_COUNT, 1.0)
        )
    }
