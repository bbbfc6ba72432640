"""A small synthetic shop dataset for tests with hand-computed expected results."""

from tests.support.awkward import contracts, make_csv, make_validated_path
from tests.support.tables import Rows, at


def loaded(day: str, source_file: str = "first", row: int = 1, **record) -> dict:
    return record | {
        "_loaded_at": at(day),
        "_source_file": source_file,
        "_source_row": row,
        "load_type": "delta",
    }


def make_order_item(
    item_id: str, order_id: str, price: float, quantity: int = 1
) -> dict:
    attributes = dict(product_id="p1", quantity=quantity, unit_price_at_purchase=price)
    return dict(order_item_id=item_id, order_id=order_id) | attributes


def make_shop_tables() -> dict[str, Rows]:
    """Build tables with one order: o1 by customer c1 (North) on 5 March, with item i1 (Toys) priced at 10."""
    order = dict(
        order_id="o1", customer_id="c1", order_date=at("2026-03-05"), total_amount=10.0
    )
    return {
        "column_contracts": contracts(),
        "customer_history": [loaded("2026-01-01", customer_id="c1", country="North")],
        "product_history": [
            loaded(
                "2026-01-01",
                product_id="p1",
                category="Toys",
                brand="Tin",
                unit_price=10.0,
            )
        ],
        "order_history": [loaded("2026-03-05", **order)],
        "order_item_history": [
            loaded("2026-03-05", **make_order_item("i1", "o1", 10.0))
        ],
    }


def validated_file(entity: str, day: str, *records: dict) -> dict:
    path = make_validated_path("shop", entity, "full", day, "full")
    return {
        "source_file": path,
        "validated_at": at(day),
        "content": make_csv(entity, "full", *records),
    }


def inbox(contents: dict[str, str]) -> Rows:
    """Build inbox rows from a filename-to-content mapping. Files arrive in mapping order on 4 April."""
    return [
        dict(
            file_id=index,
            bucket_name="shop",
            filename=name,
            arrived_at=at(f"2026-04-04 10:{index:02}"),
        )
        | dict(size_bytes=len(content.encode()), content=content.encode())
        for index, (name, content) in enumerate(contents.items())
    ]
