"""Tests for table storage, scratch space and schema contracts."""

import json
import os
from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from tests.support.awkward import contracts
from tests.support.by_hand import get_contract_columns
from tests.support.tables import assert_rows_equal, track_rows_read, settings
from tillhouse import session
from tillhouse.entities import ENTITY_NAMES
from tillhouse.session import (
    broadcast_if_small,
    materialize,
    run_concurrently,
    scratch_scope,
    get_shared_folder,
    create_literal_df,
)
from tillhouse.sources.backlog import Backlog
from tillhouse.sources.source_folder import SourceFolder
from tillhouse.sources.table import TableLayout, Table
from tillhouse.sources.warehouse import Warehouse
from tillhouse.streaming.runner import run_stream


@pytest.fixture
def pairs(spark):
    return lambda *rows: create_literal_df(spark, rows, "key string, value int")


def test_small_append_reads_few_pages_of_large_log(spark, tmp_path):
    log = (
        Warehouse.open(spark, str(tmp_path))
        .table("ingestion_log")
        .append(spark.range(200_000).toDF("run_id"))
    )
    with track_rows_read(spark) as rows_read:
        log.append_new(
            create_literal_df(
                spark, [(-1,), (7,), (150_000,), (200_000,)], "run_id long"
            ),
            ["run_id"],
        )
    assert 0 < rows_read() < 5_000
    assert sorted(row.run_id for row in log.last_write().collect()) == [-1, 200_000]


def test_log_stream_delivers_commits_years_apart_exactly_once(spark, tmp_path):
    warehouse = Warehouse.open(spark, str(tmp_path))
    delivered_ids = []
    log = warehouse.table("notes")

    def process_batch(batch_df, _):
        delivered_ids.extend(
            row.id for row in warehouse.log_batch("notes", batch_df).collect()
        )

    for years in ((1, 2, 3), (4,)):
        for year in years:
            log.append(spark.range(year, year + 1))
            os.utime(
                max(Path(urlparse(log.log_folder).path).glob("*.json")),
                (year * 365 * 86_400,) * 2,
            )
        run_stream(
            warehouse,
            "reader",
            warehouse.log_stream("notes", files_per_batch=1),
            process_batch,
        )
    assert delivered_ids == [1, 2, 3, 4]


def test_failed_write_leaves_rows_and_progress_markers_unchanged(
    spark, tmp_path, pairs
):
    table = Table(spark, str(tmp_path / "t")).overwrite(pairs(("a", 1)), {"batch": 1})
    failing_df = spark.range(9).selectExpr(
        "string(id) AS key", "if(id = 7, raise_error('lost'), 0) AS value"
    )
    for write in (table.overwrite, table.append):
        with pytest.raises(PySparkException, match="lost"):
            write(failing_df, {"batch": 2})
    reopened = Table(spark, table.path)
    assert (dict(reopened.read().collect()), reopened.marks) == ({"a": 1}, {"batch": 1})


def test_merge_replaces_rows_for_keys_in_scope(spark, tmp_path, pairs):
    layout = TableLayout(key=("key",), partitions={"is_big": "string(value > 5)"})
    table = Table(
        spark, str(tmp_path / "t"), layout, seed=pairs(("a", 1), ("b", 2), (None, 3))
    )
    snapshot_df = table.read()
    table.merge(
        pairs(("a", 9), ("c", 4)), pairs(("a", 0), ("b", 0), ("c", 0)).select("key")
    )
    table.merge(pairs(("b", 7)), pairs(("b", 0), (None, 0)).select("key"))
    assert dict(table.read().collect()) == {"a": 9, "b": 7, "c": 4}
    assert dict(table.read("is_big = 'false'").collect()) == {"c": 4}

    table.merge(pairs(("c", 4), ("a", None)), pairs(("a", 0), ("c", 0)).select("key"))
    assert [
        (row.key, row.change, row.previous.value)
        for row in table.last_write().collect()
    ] == [("a", "update", 9)]
    assert dict(table.read().collect()) == {"a": None, "b": 7, "c": 4}
    assert dict(snapshot_df.collect()) == {"a": 1, "b": 2, None: 3}
    assert len(table.compact().unused_folders()) == 6
    assert dict(table.read().collect()) == {"a": None, "b": 7, "c": 4}


def test_merge_rewrites_only_partitions_with_removed_rows(spark, tmp_path, pairs):
    table = Table(
        spark, str(tmp_path / "t"), TableLayout(("key",), {"tens": "value DIV 10"})
    )
    initial_files = set(
        table.overwrite(pairs(("a", 1), ("b", 12), ("c", None))).read().inputFiles()
    )
    table.merge(pairs(("c", 2), ("d", 13)), pairs(("c", 0), ("d", 0)).select("key"))
    assert dict(table.read().collect()) == {"a": 1, "b": 12, "c": 2, "d": 13}
    (replaced_file,) = initial_files - set(table.read().inputFiles())
    assert "DEFAULT_PARTITION" in replaced_file


def test_delete_preserves_unmatched_rows_and_later_appends(spark, tmp_path, pairs):
    seed_df = pairs(("a", 1), ("z", 21))
    table = Table(
        spark,
        str(tmp_path / "t"),
        TableLayout(partitions={"tens": "value DIV 10"}),
        seed_df,
    )
    table.append(pairs(("b", 2), ("c", 13), ("d", None), ("e", 5)))
    table.delete(F.col("value") < 3).append(pairs(("f", 0)))
    assert dict(table.read().collect()) == {"c": 13, "d": None, "e": 5, "f": 0, "z": 21}
    table.delete(F.col("value") < 10)
    assert dict(Table(spark, table.path, table.layout, seed_df).read().collect()) == {
        "c": 13,
        "d": None,
        "z": 21,
    }


def test_append_supports_schema_evolution(spark, tmp_path, pairs):
    table = Table(spark, str(tmp_path / "t"), seed=pairs(("a", 1))).append(
        pairs(("b", 2))
    )
    table.append_new(
        pairs(("b", 0), ("c", 3)).selectExpr("*", "true AS is_gift"), ["key"]
    )
    assert sorted(map(tuple, table.read().collect())) == [
        ("a", 1, None),
        ("b", 2, None),
        ("c", 3, True),
    ]


def test_backlog_contains_changes_since_target_progress_markers(spark, tmp_path, pairs):
    source = Table(spark, str(tmp_path / "source"))
    target = Table(spark, str(tmp_path / "target"))
    source.append(pairs(("a", 1)))
    assert Backlog(target, [source]).needs_rebuild
    target.overwrite(source.read(), Backlog(target, [source], day=1).marks)
    assert Backlog(target, [source], day=1).is_clear
    assert Backlog(target, [source], day=2).needs_rebuild

    source.append(pairs(("b", 2))).compact()
    backlog = Backlog(target, [source], day=1)
    assert not backlog.is_clear and not backlog.needs_rebuild
    assert_rows_equal(backlog.changes(source), pairs(("b", 2)))
    source.overwrite(pairs())
    assert Backlog(target, [source], day=1).needs_rebuild


def test_scratch_tables_use_shared_folder_and_are_deleted_on_scope_exit(spark, pairs):
    outer_df = materialize(pairs(("a", 1)))
    with scratch_scope():
        (scoped_df,) = run_concurrently(spark, materialize, [outer_df])
        path = Path(urlparse(scoped_df.inputFiles()[0]).path)
        assert (
            path.is_relative_to(spark.conf.get("spark.checkpoint.dir"))
            and path.exists()
        )
    assert not path.exists()
    assert outer_df.count() == 1


def test_warehouse_open_enforces_utc_and_preserves_session_tuning(spark, awkward):
    with settings(
        spark,
        {
            "spark.sql.session.timeZone": "Asia/Tokyo",
            "spark.sql.shuffle.partitions": "3",
        },
    ):
        Warehouse.open(spark, awkward)
        assert spark.conf.get("spark.sql.session.timeZone") == "UTC"
        assert spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_rejects_cluster_without_shared_folder():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_broadcasts_only_dataframes_within_size_limit(
    spark, many_partitions, monkeypatch, capsys
):
    monkeypatch.setattr(session, "BROADCAST_LIMIT_BYTES", 100_000)
    for row_count, is_broadcast in ((100, True), (100_000, False)):
        spark.range(10).join(
            broadcast_if_small(spark.range(row_count).selectExpr("0L AS id")), "id"
        ).explain()
        assert ("Broadcast" in capsys.readouterr().out) == is_broadcast


def test_json_contract_matches_table_contract(spark, awkward, tmp_path):
    def get_column_specs(entity: str, is_delta: bool) -> list[dict]:
        columns = [
            column
            for column in get_contract_columns(contracts(), entity)
            if column["is_delta"] == is_delta
        ]
        return [
            {
                "name": c["column_name"],
                "type": c["data_type"],
                "nullable": c["is_nullable"],
            }
            for c in columns
        ]

    tables = {
        name: {
            "columns": get_column_specs(name, False),
            "delta_columns": get_column_specs(name, True),
        }
        for name in ENTITY_NAMES
    }
    (tmp_path / "contracts").mkdir()
    (tmp_path / "contracts" / "v1.json").write_text(json.dumps({"tables": tables}))
    (tmp_path / "contracts" / "v2.json").write_text(
        json.dumps({"tables": tables}).replace("FLOAT", "MONEY")
    )
    source = SourceFolder(spark, str(tmp_path))
    assert source.contract(1) == SourceFolder(spark, awkward).contract(1)
    with pytest.raises(ValueError, match="MONEY"):
        source.contract(2)
    with pytest.raises(ValueError, match="version 3 has no columns"):
        source.contract(3)


def test_warehouse_requires_source_and_cannot_be_created_twice(
    spark, awkward, tmp_path, lasting
):
    with pytest.raises(FileNotFoundError):
        Warehouse.open(spark, str(tmp_path / "nowhere"))
    lasting(awkward)
    with pytest.raises(FileExistsError):
        lasting(awkward)
