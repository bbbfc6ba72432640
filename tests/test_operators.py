"""Compare operators with brute-force results on skewed input, where one key has at least a third of the rows."""

import itertools
import random
import statistics
from datetime import timedelta

import pytest
from pyspark.sql import functions as F

from tests.support.tables import assert_rows_equal, at, collect_rows
from tillhouse.operators import ranking
from tillhouse.operators.chains import find_roots
from tillhouse.operators.joins import diff_snapshots, lookup_join
from tillhouse.operators.versions import (
    VERSION_SKEW_THRESHOLD,
    VersionIndex,
    build_versions,
)
from tillhouse.session import materialize, create_literal_df

pytestmark = pytest.mark.usefixtures("many_partitions")

START = at("2026-01-01")


@pytest.fixture
def measurements(spark):
    """Return groups of 1, 2, 3 ... rows plus one much larger group, with many tied values."""
    randrange = random.Random(3).randrange
    groups = [size for size in range(1, 13) for _ in range(size)] + [0] * 300
    rows = [
        (f"id-{n}", group, randrange(9), randrange(-50, 50) / 4)
        for n, group in enumerate(groups)
    ]
    return materialize(
        create_literal_df(spark, rows, "id string, bucket int, few bigint, many double")
    )


@pytest.fixture
def states():
    """Return several states per hour, so that versions fall both within and across hour boundaries."""
    rng = random.Random(5)
    key_minutes = {
        (rng.choice(["hot", f"id-{rng.randrange(90)}"]), rng.randrange(400))
        for _ in range(1500)
    }
    return [
        (
            key,
            START + timedelta(minutes=minute),
            rng.random() < 0.25,
            rng.choice(["a", "a", "b", None]),
            minute,
        )
        for key, minute in sorted(key_minutes)
    ]


def make_versions(spark, states):
    states_df = create_literal_df(
        spark,
        states,
        "id string, valid_from timestamp, deleted boolean, tier string, note int",
    )
    return materialize(build_versions(states_df, "id", ["tier"], ["note"]))


def test_build_versions_matches_sequential_history_replay(spark, states):
    expected = []
    for key, history in itertools.groupby(states, key=lambda state: state[0]):
        open_version, is_first = None, True
        for _, timestamp, deleted, tier, note in history:
            if open_version and (deleted or tier != open_version["tier"]):
                open_version.update(valid_to=timestamp, is_current=False)
                open_version = None
            if not open_version and not deleted:
                open_version = dict(id=key, tier=tier, is_first=is_first)
                open_version.update(
                    valid_from=timestamp, valid_to=None, is_current=True
                )
                expected.append(open_version)
                is_first = False
            if open_version:
                open_version["note"] = note
    assert_rows_equal(make_versions(spark, states), expected)


@pytest.mark.parametrize("with_busy_id", [True, False])
def test_as_of_join_returns_version_valid_at_timestamp(spark, states, with_busy_id):
    versions_df = make_versions(
        spark, [state for state in states if with_busy_id or state[0] != "hot"]
    )
    version_rows = collect_rows(versions_df)
    assert (
        sum(version["id"] == "hot" for version in version_rows) > VERSION_SKEW_THRESHOLD
    ) == with_busy_id
    timestamps = [
        None,
        at("1990-01-01"),
        at("2090-01-01"),
        *(START + timedelta(seconds=30 * n) for n in range(-2, 803)),
    ]
    probe_rows = list(
        itertools.product(["hot", "id-1", "id-2", "unknown", None], timestamps)
    )

    def get_note_as_of(key, timestamp):
        for version in version_rows:
            if (
                version["id"] == key
                and timestamp
                and (version["is_first"] or version["valid_from"] <= timestamp)
            ):
                if version["is_current"] or timestamp < version["valid_to"]:
                    return version["note"]

    index = VersionIndex(versions_df, "id", ["note"])
    joined_df = index.join_as_of(
        create_literal_df(spark, probe_rows, "id string, moment timestamp"), "moment"
    )
    assert_rows_equal(
        joined_df,
        [
            dict(id=key, moment=timestamp, note=get_note_as_of(key, timestamp))
            for key, timestamp in probe_rows
        ],
    )


def test_row_numbers_and_running_totals_match_window_functions(
    measurements, monkeypatch
):
    monkeypatch.setattr(ranking, "ROWS_PER_SLICE", 25)
    order_by = ["few", "id"]
    numbered_df = ranking.with_row_number(measurements, "overall", order_by)
    group_numbered_df = ranking.with_group_row_number(
        numbered_df, "in_group", "bucket", "overall", {"least": "many"}
    )
    expected_df = measurements.selectExpr(
        "*",
        "row_number() OVER (ORDER BY few, id) AS overall",
        "row_number() OVER (PARTITION BY bucket ORDER BY few, id) AS in_group",
        "min(many) OVER (PARTITION BY bucket) AS least",
        "sum(many) OVER (ORDER BY few, id) AS total",
    )
    assert_rows_equal(
        ranking.with_running_total(group_numbered_df, "total", "many", order_by),
        expected_df,
    )


def test_ntiles_match_window_function(measurements):
    scored_df = ranking.with_ntiles(
        measurements, {"by_few": "few", "by_many": "many"}, 5, "bucket", "id"
    )
    expected_df = measurements.selectExpr(
        "*",
        "ntile(5) OVER (PARTITION BY bucket ORDER BY few, id) AS by_few",
        "ntile(5) OVER (PARTITION BY bucket ORDER BY many, id) AS by_many",
    )
    assert_rows_equal(scored_df, expected_df)


def test_medians_are_exact(measurements):
    groups = measurements.groupBy("bucket").agg(F.collect_list("many")).collect()
    expected = [
        {"bucket": bucket, "median": statistics.median(values)}
        for bucket, values in groups
    ]
    assert_rows_equal(
        ranking.median_by_group(measurements, "median", ["bucket"], "many"), expected
    )


def test_ranking_empty_input_returns_no_rows(measurements):
    empty_df = measurements.limit(0)
    assert ranking.with_row_number(empty_df, "position", ["id"]).isEmpty()
    assert ranking.with_ntiles(empty_df, {"score": "few"}, 5, "bucket", "id").isEmpty()


def test_find_roots_handles_long_chain_star_and_cycles(spark):
    chain = [(0, None), *((node, node - 1) for node in range(1, 257))]
    star = [(node, 100) for node in range(1000, 1200)]
    cycles = [(-1, -1), (-2, -3), (-3, -4), (-4, -2), (-5, -4), (-6, -5)]
    expected = [
        *({"node": node, "root": 0, "depth": node} for node, _ in chain),
        *({"node": node, "root": 0, "depth": 101} for node, _ in star),
        *({"node": node, "root": None, "depth": None} for node, _ in cycles),
    ]
    assert_rows_equal(
        find_roots(
            create_literal_df(spark, chain + star + cycles, "node int, parent int")
        ),
        expected,
    )


def test_null_keys_match_in_snapshot_diff_but_not_in_lookup_join(spark):
    before_df = create_literal_df(
        spark,
        [(None, 1), ("", None), ("gone", 3), ("same", None)],
        "key string, value int",
    )
    after_df = create_literal_df(
        spark,
        [(None, 1), ("", 2), ("new", None), ("same", None)],
        "key string, value int",
    )
    changes = (
        diff_snapshots(before_df, after_df, ["key"])
        .select("key", "change", "value", "previous.value")
        .collect()
    )
    assert sorted(changes) == [
        ("", "update", 2, None),
        ("gone", "delete", 3, 3),
        ("new", "insert", None, None),
    ]
    joined_df = lookup_join(before_df.select("key"), after_df, ["key"])
    assert dict(joined_df.collect()) == {None: None, "": 2, "gone": None, "same": None}
