import pytest

from tests.support.awkward import contracts, make_csv
from tests.support.tables import append_rows, assert_rows_equal, run_sql_definition
from tillhouse.cli import build_parser, discover_jobs, main

pytestmark = pytest.mark.usefixtures("spark")


def test_every_job_is_listed_in_help_and_has_docstring():
    help_text = build_parser().format_help()
    assert all(
        name in help_text and job.__doc__ for name, job in discover_jobs().items()
    )


def test_inbox_to_sql_end_to_end_with_exit_codes(tmp_path, capsys):
    source = tmp_path / "source"
    warehouse = str(tmp_path / "warehouse")
    append_rows(source, "column_contracts", contracts())
    inbox = source / "shop" / "inbox"
    inbox.mkdir(parents=True)
    (inbox / "orders_20260404.csv").write_text(
        make_csv("orders", "full", {"order_id": "first-order"})
    )

    assert main(["init", warehouse, "--source", str(source)]) == 0
    assert main(["inbox_backfill_route", warehouse, "--mode", "manual"]) == 0
    (inbox / "notes.txt").write_text("not a load")
    assert main(["inbox_backfill_route", warehouse, "--mode", "scheduled"]) == 1
    assert main(["inbox_backfill_route", warehouse, "--contract-version", "9"]) == 2

    assert main(["curate_orders", warehouse]) == 0
    assert main(["compact", warehouse, "curated_orders"]) == 0
    capsys.readouterr()
    lineage_query = """
        SELECT order_id, filename FROM curated_orders
        JOIN ingestion_log ON source_file = _source_file JOIN validation_log USING (validation_id)
    """
    assert main(["sql", warehouse, lineage_query]) == 0
    assert "|first-order|orders_20260404.csv|" in capsys.readouterr().out


def test_output_option_writes_report_as_parquet(spark, sample, tmp_path):
    output = str(tmp_path / "report")
    assert (
        main(["data_freshness", sample, "--as-of", "2026-04-01", "--output", output])
        == 0
    )
    assert_rows_equal(
        spark.read.parquet(output), run_sql_definition("data_freshness", sample)
    )
