"""Test that joins to version tables too large to broadcast return the same rows and avoid shuffling hot-key rows."""

from datetime import date

import pytest

from tests.support.large_shop import (
    TOTAL_ID_BYTES,
    LINE_COUNT,
    make_item_history,
    make_large_shop_tables,
)
from tests.support.shop import make_order_item, loaded
from tests.support.tables import (
    assert_rows_equal,
    counting_bytes_shuffled,
    write_source,
)
from tillhouse import session
from tillhouse.operators.sieve import split_join_by_hot_keys
from tillhouse.operators.versions import (
    VERSION_SKEW_THRESHOLD,
    VersionIndex,
    build_versions,
)
from tillhouse.plans.star.fact import fact_orders_merge
from tillhouse.session import materialize
from tillhouse.sources.warehouse import Warehouse

ID_COUNT = 2_000


@pytest.fixture(autouse=True)
def small_broadcasts(monkeypatch, many_partitions):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", 30_000)


def test_large_product_dimension_does_not_reshuffle_hot_key_rows(
    spark, tmp_path, lasting
):
    tables = make_large_shop_tables()
    tables["product_history"] += [
        loaded("2026-01-01", row=n, product_id=f"r{n}", category="Rare")
        for n in range(ID_COUNT)
    ]
    rare_items = [
        make_order_item(f"r{n}", "o1", 1.0) | {"product_id": f"r{n}"}
        for n in range(ID_COUNT)
    ]
    tables["order_item_history"] += make_item_history("2026-03-05", "rare", rare_items)
    tables["order_item_history"] += make_item_history(
        "2026-03-20", "later", [row | {"quantity": 2} for row in rare_items[:300]]
    )
    warehouse_dir = lasting(write_source(tmp_path / "source", tables))
    with counting_bytes_shuffled(spark) as bytes_shuffled:
        rows = fact_orders_merge(
            spark, warehouse_dir, since=date(2026, 3, 10)
        ).collect()
    assert [(row.change, row.product_category, row.line_revenue) for row in rows] == [
        ("update", "Rare", 2.0)
    ] * 300
    fact_df = Warehouse.open(spark, warehouse_dir).read("fact_orders")
    assert dict(fact_df.groupBy("product_category").count().collect()) == {
        "Toys": LINE_COUNT,
        "Rare": ID_COUNT,
    }
    assert bytes_shuffled() / TOTAL_ID_BYTES < 2


@pytest.mark.parametrize("most_versions", [3, 2 * VERSION_SKEW_THRESHOLD])
def test_hot_key_split_matches_unsplit_as_of_join(spark, most_versions):
    states_df = spark.range(ID_COUNT).selectExpr(
        "id", f"explode(sequence(1, if(id % 1500 = 1, {most_versions}, 2))) AS note"
    )
    states_df = states_df.selectExpr(
        "*", "timestamp_seconds(note * 10) AS valid_from", "false AS deleted"
    )
    index = VersionIndex(build_versions(states_df, "id", ["note"]), "id", ["note"])
    id_expr = f"nullif(if(id % 3 = 0, id DIV 3 % {ID_COUNT + 100}, id % 5), 0) AS id"
    df = materialize(
        spark.range(9_000).selectExpr(
            id_expr, "timestamp_seconds(nullif(id % 47, 0)) AS moment"
        )
    )
    assert len(split_join_by_hot_keys(df, index.versions, ["id"], df)) == 2
    assert_rows_equal(
        index.join_as_of(df, "moment", uses=df), index.join_as_of(df, "moment")
    )


@pytest.mark.parametrize("uses", [0, 5 * ID_COUNT])
def test_join_without_hot_keys_is_not_split(spark, uses):
    df = spark.range(5 * ID_COUNT)
    assert len(split_join_by_hot_keys(df, df, ["id"], spark.range(uses))) == 1
