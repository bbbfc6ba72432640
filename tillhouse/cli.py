"""Command-line interface: ``python -m tillhouse --help``."""

import argparse
import importlib
import inspect
import logging
import pkgutil
import typing
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from tillhouse import plans, streaming
from tillhouse.entities import ENTITY_NAMES
from tillhouse.plans.corrections import release_manually
from tillhouse.plans.intake.routing import ALL_PASSED, JOB_FAILED, scan_exit_code
from tillhouse.plans.intake.tasks import tasks_exit_code
from tillhouse.session import build_session, materialize
from tillhouse.sources.warehouse import Warehouse

log = logging.getLogger(__name__)

# Jobs whose exit code depends on their result. All other jobs exit with 0 unless they fail.
EXIT_CODE_HANDLERS = {
    "inbox_backfill_route": scan_exit_code,
    "task_batch_validate": tasks_exit_code,
}

# argparse settings for each job parameter type. Parameters of other types are not exposed on the CLI.
_ARGPARSE_KWARGS_BY_TYPE = {
    bool: {"action": argparse.BooleanOptionalAction},
    int: {"type": int},
    float: {"type": float},
    str: {},
    str | None: {},
    date: {"type": date.fromisoformat},
    date | None: {"type": date.fromisoformat},
    Sequence[str]: {"nargs": "+"},
    Sequence[str] | None: {"nargs": "*"},
}


def discover_jobs() -> dict[str, Callable[..., DataFrame]]:
    """Return the jobs by name. A job is a public function whose first parameters are ``(spark, folder)``."""
    modules = [
        importlib.import_module(module.name)
        for package in (plans, streaming)
        for module in pkgutil.walk_packages(package.__path__, f"{package.__name__}.")
    ]
    return {
        name: function
        for module in modules
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if not name.startswith("_")
        and list(inspect.signature(function).parameters)[:2] == ["spark", "folder"]
    }


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="tillhouse", description="A retail data warehouse on PySpark."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add_command(
        name: str, summary: str, action: Callable, has_result: bool = False
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=summary.splitlines()[0].replace("%", "%%"), description=summary
        )
        subparser.set_defaults(action=action)
        subparser.add_argument(
            "folder", help="a warehouse, or a source folder to try the command on"
        )
        if has_result:
            subparser.add_argument(
                "--show",
                type=int,
                default=20,
                metavar="ROWS",
                help="rows of the result to print",
            )
            subparser.add_argument(
                "--output",
                metavar="FOLDER",
                help="write the whole result there, as Parquet",
            )
        return subparser

    init_parser = add_command("init", "Start a lasting warehouse in FOLDER.", _init)
    init_parser.add_argument(
        "--source", required=True, help="the folder that it draws from"
    )
    init_parser.add_argument(
        "--imported",
        nargs="*",
        default=ENTITY_NAMES,
        help="entities that start with its history",
    )
    add_command(
        "sql", "Query the warehouse's tables.", _sql, has_result=True
    ).add_argument("statement")
    add_command(
        "release", "Let held files into the star schema.", _release
    ).add_argument("source_files", nargs="+")
    add_command(
        "compact", "Rewrite tables, and list their unused folders.", _compact
    ).add_argument("tables", nargs="+")

    for name, job in sorted(discover_jobs().items()):
        _add_job_options(
            add_command(name, inspect.getdoc(job), _run_job, has_result=True), job
        )
    return parser


def _add_job_options(
    parser: argparse.ArgumentParser, job: Callable[..., DataFrame]
) -> None:
    hints = typing.get_type_hints(job)
    params = [
        p
        for p in list(inspect.signature(job).parameters.values())[2:]
        if hints[p.name] in _ARGPARSE_KWARGS_BY_TYPE
    ]
    for param in params:
        flag = f"--{param.name.replace('_', '-')}"
        kwargs = _ARGPARSE_KWARGS_BY_TYPE[hints[param.name]]
        parser.add_argument(
            flag, default=param.default, help="default: %(default)s", **kwargs
        )
    parser.set_defaults(job=job, options=[param.name for param in params])


def _init(spark: SparkSession, arguments: argparse.Namespace) -> None:
    Warehouse.create(spark, arguments.folder, arguments.source, arguments.imported)


def _sql(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.open(spark, arguments.folder)
    for name in warehouse.table_names():
        warehouse.read(name).createOrReplaceTempView(name)
    _write_or_show(spark.sql(arguments.statement), arguments)


def _release(spark: SparkSession, arguments: argparse.Namespace) -> None:
    release_manually(Warehouse.open(spark, arguments.folder), arguments.source_files)


def _compact(spark: SparkSession, arguments: argparse.Namespace) -> None:
    warehouse = Warehouse.open(spark, arguments.folder)
    for name in arguments.tables:
        print(*warehouse.table(name).compact().unused_folders(), sep="\n")


def _run_job(spark: SparkSession, arguments: argparse.Namespace) -> int | None:
    options = {name: getattr(arguments, name) for name in arguments.options}
    result_df = arguments.job(spark, arguments.folder, **options)
    exit_code_handler = EXIT_CODE_HANDLERS.get(arguments.job.__name__)
    if exit_code_handler:
        result_df = materialize(result_df)
    _write_or_show(result_df, arguments)
    return exit_code_handler(result_df) if exit_code_handler else None


def _write_or_show(result_df: DataFrame, arguments: argparse.Namespace) -> None:
    if arguments.output:
        result_df.write.parquet(arguments.output)
    else:
        result_df.show(arguments.show, truncate=False)


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command. Return 0 on success, 1 if any files failed validation, or 2 if the job failed."""
    arguments = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    try:
        return (
            arguments.action(build_session(arguments.master), arguments) or ALL_PASSED
        )
    except Exception:
        log.exception("the job failed")
        return JOB_FAILED
