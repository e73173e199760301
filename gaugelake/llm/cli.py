"""Apply a text operator to a corpus folder and write its result as Parquet."""

from argparse import ArgumentParser, Namespace
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from gaugelake.llm.queries import QUERIES
from gaugelake.session import LOCAL_MEMORY, session_builder

Job = Callable[[SparkSession, str], DataFrame]


def main() -> None:
    """Run the query specified on the command line."""
    parser = _build_parser(__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="query")
    for query in QUERIES:
        _configure_job_parser(
            subparsers.add_parser(
                query.__name__, help=query.__doc__.replace("%", "%%")
            ),
            query,
        )
    _execute(parser.parse_args())


def run_job(job: Job) -> None:
    """Run ``job`` with the corpus and output paths from the command line."""
    _execute(_configure_job_parser(_build_parser(job.__doc__), job).parse_args())


def _build_parser(description: str) -> ArgumentParser:
    parser = ArgumentParser(description=description)
    parser.add_argument(
        "--local-cores", type=int, help="run on so many cores of this machine"
    )
    parser.add_argument(
        "--local-memory", default=LOCAL_MEMORY, help="and with so much memory"
    )
    return parser


def _configure_job_parser(parser: ArgumentParser, job: Job) -> ArgumentParser:
    parser.add_argument(
        "corpus", help="the folder with documents, labels, pages and benchmark"
    )
    parser.add_argument("output", help="a new folder for the result")
    parser.set_defaults(job=job)
    return parser


def _execute(args: Namespace) -> None:
    with session_builder(args.local_cores, args.local_memory).getOrCreate() as spark:
        args.job(spark, args.corpus).write.parquet(args.output)
