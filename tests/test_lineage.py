from datetime import date

import pytest

from tests.support.shop import make_order_item, loaded, make_shop_tables
from tests.support.tables import assert_rows_equal, at, write_source
from tillhouse.plans.operations.lineage import load_lineage
from tillhouse.plans.star.holds import hold_files
from tillhouse.session import create_literal_df
from tillhouse.sources.warehouse import Warehouse

NORTH_TOYS_KEY = {
    "order_date": date(2026, 3, 5),
    "region": "North",
    "product_category": "Toys",
}


def make_lineage_row(*values) -> dict:
    columns = (
        "entity_type",
        "source_file",
        "line_count",
        "revenue",
        "run_id",
        "standing",
    )
    return NORTH_TOYS_KEY | dict(zip(columns, values, strict=True))


@pytest.fixture(scope="module")
def shop(tmp_path_factory) -> str:
    """Write a shop source with two additional order item files.

    File "second" updates the price of i1 and inserts i2 and i3. File "third", which has no
    ingestion log entry, deletes i3 and inserts i4.
    """
    tables = make_shop_tables()
    tables["order_item_history"] += [
        loaded("2026-03-06", "second", 1, **make_order_item("i1", "o1", 12.0)),
        loaded(
            "2026-03-06", "second", 2, **make_order_item("i2", "o1", 2.5, quantity=2)
        ),
        loaded("2026-03-06", "second", 3, **make_order_item("i3", "o1", 99.0)),
        loaded(
            "2026-03-07",
            "third",
            1,
            **make_order_item("i3", "o1", 99.0),
            _delta_type="DELETE"
        ),
        loaded("2026-03-07", "third", 2, **make_order_item("i4", "o1", 1.0)),
    ]
    runs = [
        (7, "first", "PARTIAL", "2026-03-04"),
        (1, "first", "SUCCESS", "2026-03-05"),
        (2, "second", "PARTIAL", "2026-03-06"),
        (2, "second", "PARTIAL", "2026-03-06"),
        (3, "second", "FAILED", "2026-03-08"),
    ]
    tables["ingestion_log"] = [
        dict(run_id=run_id, source_file=file, status=status, started_at=at(day))
        for run_id, file, status, day in runs
    ]
    tables["quality_failures"] = [
        dict(assertion_id=i, run_id=run_id) for i, run_id in enumerate([7, 2, 2, None])
    ]
    return write_source(tmp_path_factory.mktemp("shop"), tables)


def test_lineage_accounts_for_total_revenue_per_entity(spark, shop):
    assert_rows_equal(
        load_lineage(spark, shop),
        [
            make_lineage_row("orders", "first", 3, 18.0, 1, "trusted"),
            make_lineage_row("order_items", "second", 2, 17.0, 2, "quality_failed"),
            make_lineage_row("order_items", "third", 1, 1.0, None, "not_logged"),
        ],
    )


def test_lineage_falls_back_to_previous_file_when_file_is_held(spark, shop, lasting):
    folder = lasting(shop)
    hold_files(
        Warehouse.open(spark, folder),
        create_literal_df(spark, [("second",)], "source_file string"),
    )
    assert_rows_equal(
        load_lineage(spark, folder),
        [
            make_lineage_row("orders", "first", 2, 11.0, 1, "trusted"),
            make_lineage_row("order_items", "first", 1, 10.0, 1, "trusted"),
            make_lineage_row("order_items", "third", 1, 1.0, None, "not_logged"),
        ],
    )
