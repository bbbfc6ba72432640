"""Command-line interface for the corpus jobs: ``python -m tillhouse.llm --help``."""

import argparse
import inspect
from collections.abc import Sequence

from tillhouse.llm import queries
from tillhouse.session import build_session

JOBS = (
    queries.url_verdicts,
    queries.quality_rule_verdicts,
    queries.quality_scores,
    queries.toxicity_scores,
    queries.document_token_counts,
    queries.near_duplicate_documents,
    queries.near_duplicate_embeddings,
    queries.repeated_passages,
    queries.source_mix,
    queries.best_fit_packing,
)


def main(argv: Sequence[str] | None = None) -> None:
    """Run one job on a corpus folder and write the result as Parquet. The output folder must not already exist."""
    parser = argparse.ArgumentParser(
        prog="tillhouse.llm", description="Prepare training data for language models."
    )
    parser.add_argument(
        "--master", help="the Spark master, if spark-submit does not set it"
    )
    subparsers = parser.add_subparsers(required=True, metavar="JOB")
    for job in JOBS:
        summary = inspect.getdoc(job)
        subparser = subparsers.add_parser(
            job.__name__, help=summary.replace("%", "%%"), description=summary
        )
        subparser.set_defaults(job=job)
        subparser.add_argument("folder", help="the corpus folder")
        subparser.add_argument("output", help="a new folder for the result, as Parquet")

    arguments = parser.parse_args(argv)
    arguments.job(build_session(arguments.master), arguments.folder).write.parquet(
        arguments.output
    )


if __name__ == "__main__":
    main()
