"""Load, check and maintain a lake of rain gauge observations."""

import logging
import os
import sys
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake import schemas
from gaugelake.domain import (
    DEFAULT_WINDOW,
    TARGET_FILE_BYTES,
    RETAINED_VERSIONS,
    DayWindow,
    current_time_ms,
)
from gaugelake.plans import repair
from gaugelake.plans.audit import audit
from gaugelake.plans.end_to_end import Download, load_window
from gaugelake.plans.ingest import IncompleteDownload, IngestOptions, ingest_responses
from gaugelake.plans.initialise import initialise
from gaugelake.plans.ledger import refresh_metrics
from gaugelake.plans.maintain import maintain
from gaugelake.plans.transform import update_metrics_incrementally
from gaugelake.queries import catalog
from gaugelake.session import LOCAL_MEMORY, session_builder
from gaugelake.sources.landing import read_responses, stream_responses
from gaugelake.sources.service import Service
from gaugelake.storage.lake import Lake, TableNames
from gaugelake.streaming.pages import ingest_landing
from gaugelake.streaming.sink import run_available_now

# The token is no argument, so that it shows neither in process lists nor in Spark's settings.
TOKEN_VARIABLE = "GAUGELAKE_TOKEN"

_ROWS_SHOWN = 50


class CommandFailed(Exception):
    """Bad news that needs no traceback. A scheduler learns of it from the exit status."""


# Commands


def _init(spark: SparkSession, args: Namespace) -> None:
    """Create the lake's tables where they are absent."""
    initialise(_build_lake(spark, args), current_time_ms())


def _fetch(spark: SparkSession, args: Namespace) -> None:
    """Download a window's pages into a landing folder, or resume such a download."""
    if (
        incomplete := _build_download(args)
        .fetch(spark, _parse_window(args))
        .where(~F.col("complete"))
        .count()
    ):
        raise CommandFailed(
            f"{incomplete} requests still lack pages; fetch again to resume"
        )


def _ingest(spark: SparkSession, args: Namespace) -> None:
    """Validate a complete download, replace the window's days and store the rejects."""
    lake = _require_existing_lake(spark, args)
    responses = read_responses(spark, args.landing)
    print(
        ingest_responses(
            lake,
            responses,
            _parse_window(args),
            current_time_ms(),
            _build_ingest_options(args),
        )
    )


def _transform(spark: SparkSession, args: Namespace) -> None:
    """Bring the station metrics up to date from the days that have changed."""
    lake = _require_existing_lake(spark, args)
    if args.accumulate:
        mark = update_metrics_incrementally(lake, lake.good.read(), current_time_ms())
    else:
        mark = refresh_metrics(lake, current_time_ms())
    print(f"metrics cover the loads up to {mark}")


def _run(spark: SparkSession, args: Namespace) -> None:
    """Initialise, ingest and transform. With --url, download the window completely first."""
    source = _build_download(args) if args.url else read_responses(spark, args.landing)
    lake = _build_lake(spark, args)
    window = _parse_window(args)
    print(
        load_window(
            lake,
            source,
            window,
            options=_build_ingest_options(args),
            with_maintenance=args.maintain,
        )
    )


def _stream(spark: SparkSession, args: Namespace) -> None:
    """Ingest the pages that have landed since the last call."""
    stream = ingest_landing(
        stream_responses(spark, args.landing), _require_existing_lake(spark, args)
    )
    if args.follow:
        stream.start().awaitTermination()
    else:
        run_available_now(stream)


def _check(spark: SparkSession, args: Namespace) -> None:
    """Run the sanity checks, and fail if one of them does."""
    reports = None
    if args.source_counts:
        reports = spark.read.schema(schemas.DAY_REPORT).parquet(args.source_counts)
    failures = audit(_require_existing_lake(spark, args), _parse_window(args), reports)
    for name, count in failures.items():
        print(f"{name}: {count} failures" if count else f"{name}: passed")
    if failed := [name for name, count in failures.items() if count]:
        raise CommandFailed(f"checks failed: {', '.join(failed)}")


def _repair(spark: SparkSession, args: Namespace) -> None:
    """Recover rejects with a tolerable date form, and mend faulty rows of the good table."""
    lake = _require_existing_lake(spark, args)
    print(
        f"{repair.recover_rejects(lake, current_time_ms()).count()} readings recovered"
    )
    print(f"{repair.repair_stored_rows(lake).count()} days mended")


def _maintain(spark: SparkSession, args: Namespace) -> None:
    """Compact all tables and expire their old versions."""
    tables = _require_existing_lake(spark, args).stored_tables().values()
    for name, done in maintain(
        tables, args.target_bytes, args.tolerance, args.keep
    ).items():
        released = (
            f"{len(done.left_to_remove)} paths of {done.bytes_to_remove} bytes released"
        )
        print(f"{name}: {done.partitions_rewritten} partitions rewritten, {released}")


def _history(spark: SparkSession, args: Namespace) -> None:
    """List the retained versions of a table."""
    table = _require_existing_lake(spark, args).table(args.table)
    for version in map(table.version, table.retained()):
        print(
            f"{version.number}: {version.operation}, {len(version.folder_names())} folders"
        )


def _rollback(spark: SparkSession, args: Namespace) -> None:
    """Make a retained version of a table current again."""
    table = _require_existing_lake(spark, args).table(args.table)
    if args.version not in (retained := table.retained()):
        raise CommandFailed(f"{table.name} retains only the versions {retained}")
    table.restore(args.version)


def _sql(spark: SparkSession, args: Namespace) -> None:
    """Run a Spark SQL query over the lake's tables."""
    _require_existing_lake(spark, args).register_views()
    _write_or_show(spark.sql(args.statement), args)


def _query(spark: SparkSession, args: Namespace) -> None:
    """Run a ready-made query over a data folder."""
    _write_or_show(catalog.QUERIES[args.name](spark, args.data), args)


def _build_lake(spark: SparkSession, args: Namespace) -> Lake:
    names = TableNames(
        args.good_table, args.bad_table, args.metrics_table, args.state_table
    )
    return Lake(spark, args.lake, names)


def _require_existing_lake(spark: SparkSession, args: Namespace) -> Lake:
    lake = _build_lake(spark, args)
    if not lake.good.exists():
        raise CommandFailed(f"no lake at {args.lake}; the command 'init' creates one")
    return lake


def _build_download(args: Namespace) -> Download:
    token = os.environ.get(TOKEN_VARIABLE)
    if not (token and args.url and args.dataset):
        raise CommandFailed(
            f"fetching needs --url, --dataset and the variable {TOKEN_VARIABLE}"
        )
    service = Service(
        args.url, args.dataset, token, args.timeout, args.page_size, args.connections
    )
    return Download(service, args.landing, args.area, args.chunk_days)


def _build_ingest_options(args: Namespace) -> IngestOptions:
    return IngestOptions(args.strict, args.extra_key, args.accept_incomplete)


def _parse_window(args: Namespace) -> DayWindow:
    try:
        return DayWindow(args.start, args.end)
    except ValueError as error:
        raise CommandFailed(error) from error


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(_ROWS_SHOWN, truncate=False)


# Arguments


def _lake_options(add: Callable) -> None:
    add("--lake", required=True, help="the lake's folder")
    for role, name in vars(TableNames()).items():
        add(f"--{role}-table", default=name, help=f"what the {role} table is called")


def _landing_options(add: Callable) -> None:
    add("--landing", required=True, help="the folder with one download's responses")


def _window_options(add: Callable) -> None:
    add(
        "--start",
        type=date.fromisoformat,
        default=DEFAULT_WINDOW.start,
        help="first day",
    )
    add(
        "--end",
        type=date.fromisoformat,
        default=DEFAULT_WINDOW.end,
        help="last day, included",
    )


def _service_options(add: Callable) -> None:
    add("--url", help=f"the service's address; its token is read from {TOKEN_VARIABLE}")
    add("--dataset", help="the dataset's id at the service")
    add(
        "--area",
        type=int,
        action="append",
        default=[],
        help="an area to ask for; else all",
    )
    add("--chunk-days", type=int, default=7, help="days per request")
    add(
        "--connections",
        type=int,
        default=Service.connections,
        help="pages fetched at a time",
    )
    add("--page-size", type=int, default=Service.page_size, help="records per page")
    add(
        "--timeout",
        type=float,
        default=Service.timeout_s,
        help="seconds to wait for an answer",
    )


def _ingest_options(add: Callable) -> None:
    add(
        "--strict",
        action="store_true",
        help="also hold records to the published formats",
    )
    add(
        "--extra-key", action="append", default=[], help="a further record key to store"
    )
    add(
        "--accept-incomplete",
        action="store_true",
        help="replace days even if pages are lacking",
    )


def _output_options(add: Callable) -> None:
    add(
        "--output",
        help="a new folder for the whole result, instead of showing its first rows",
    )


def build_parser() -> ArgumentParser:
    """The parser of all commands. Each one's docstring is its help text."""
    root = ArgumentParser(prog="gaugelake", description=__doc__)
    root.add_argument(
        "--local-cores", type=int, help="run on so many cores of this machine"
    )
    root.add_argument(
        "--local-memory", default=LOCAL_MEMORY, help="and with so much memory"
    )
    commands = root.add_subparsers(required=True, metavar="command")

    def command(action: Callable, *option_groups: Callable) -> Callable:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        subparser = commands.add_parser(name, help=summary, description=summary)
        subparser.set_defaults(action=action)
        for group in option_groups:
            group(subparser.add_argument)
        return subparser.add_argument

    loading = _lake_options, _landing_options, _window_options, _ingest_options
    add = command(_run, *loading, _service_options)
    add("--maintain", action="store_true", help="finish with compaction and expiry")

    command(_init, _lake_options)
    command(_fetch, _landing_options, _window_options, _service_options)
    command(_ingest, *loading)

    add = command(_transform, _lake_options)
    add(
        "--accumulate",
        action="store_true",
        help="only add rows above the mark to the totals",
    )

    add = command(_stream, _lake_options, _landing_options)
    add("--follow", action="store_true", help="keep running and wait for more pages")

    add = command(_check, _lake_options, _window_options)
    add(
        "--source-counts",
        help="Parquet with the rows that the source claims per area and day",
    )

    command(_repair, _lake_options)

    add = command(_maintain, _lake_options)
    add(
        "--target-bytes",
        type=int,
        default=TARGET_FILE_BYTES,
        help="file size to aim for",
    )
    add(
        "--tolerance",
        type=float,
        default=0.25,
        help="share of surplus files that a day may keep",
    )
    add("--keep", type=int, default=RETAINED_VERSIONS, help="versions to retain")

    add = command(_history, _lake_options)
    add("table")

    add = command(_rollback, _lake_options)
    add("table")
    add("version", type=int)

    add = command(_sql, _lake_options, _output_options)
    add("statement")

    add = command(_query, _output_options)
    add(
        "name",
        choices=catalog.QUERIES,
        metavar="name",
        help="see the command 'queries'",
    )
    add("--data", required=True, help="the folder with the datasets")

    commands.add_parser("queries", help="List the ready-made queries.").set_defaults(
        action=None
    )
    return root


def execute(spark: SparkSession, args: Namespace) -> int:
    """Run a parsed command in ``spark`` and return its exit status."""
    try:
        args.action(spark, args)
    except (
        CommandFailed,
        IncompleteDownload,
        FileNotFoundError,
        AnalysisException,
    ) as failure:
        print(failure, file=sys.stderr)
        return 1
    return 0


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command in a session of its own."""
    args = build_parser().parse_args(argv)
    if args.action is None:
        for name in catalog.QUERIES:
            print(f"{name}: {catalog.describe_query(name)}")
        return 0
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("gaugelake").setLevel(logging.INFO)
    with session_builder(args.local_cores, args.local_memory).getOrCreate() as spark:
        return execute(spark, args)
