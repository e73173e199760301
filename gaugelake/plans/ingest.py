"""Ingest a date window from landed API pages."""

from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import DayWindow
from gaugelake.frames import cached
from gaugelake.functions.time import event_day
from gaugelake.operators.page_audit import request_completeness, unusable_responses
from gaugelake.operators.pages import assess, counted_pages, flatten_pages
from gaugelake.operators.validation import (
    bad_rows,
    classify,
    good_rows,
    select_routing_columns,
    with_ingestion_ts,
)
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import LONG, PAGE_KEY, TEXT, columns
from gaugelake.storage.lake import Lake
from gaugelake.storage.scratch import materialize
from gaugelake.storage.table import Table

GOOD_STORED = "good rows stored"
REJECTS_STORED = "rejects stored"


class IncompleteDownload(Exception):
    """A request is missing records, so overwriting its day partitions would lose stored rows."""


@dataclass(frozen=True)
class IngestOptions:
    """Options for parsing and validating records.

    ``strict`` also enforces the source's published formats. ``extra_keys`` are record keys to
    store as additional string columns. ``accept_incomplete`` skips the completeness check.
    """

    strict: bool = False
    extra_keys: Sequence[str] = ()
    accept_incomplete: bool = False


@dataclass(frozen=True)
class IngestReport:
    """Page and row counts for one load. Each record is in exactly one of the three row counts."""

    pages_read: int
    accepted_rows: int
    rejected_rows: int
    outside_window_rows: int


def ingest_responses(
    lake: Lake,
    responses: DataFrame,
    window: DayWindow,
    ingestion_ts: int,
    options: IngestOptions = IngestOptions(),
    progress: ProgressCallback = log_progress,
) -> IngestReport:
    """Parse ``responses`` with `validated_records` and write the result with `store_window`."""
    with validated_records(responses, ingestion_ts, options) as records:
        return store_window(lake, records, window, options, progress)


@contextmanager
def validated_records(
    responses: DataFrame, ingestion_ts: int, options: IngestOptions
) -> Iterator[DataFrame]:
    """Yield the classified records from `counted_pages`, cached so they are parsed only once.

    An empty page produces one row with a null ``record_no``. Raises `IncompleteDownload` if a
    request has a failed, missing or short page, unless ``options.accept_incomplete`` is set.
    """
    pages = counted_pages(responses)
    extra_keys = options.extra_keys
    records = flatten_pages(
        pages, extra_keys, keep_empty_pages=True, carried=["declared_count"]
    )
    classified = classify(with_ingestion_ts(records, ingestion_ts), options.strict)
    with cached(
        select_routing_columns(
            classified, *PAGE_KEY, "declared_count", "record_no", *extra_keys
        )
    ) as cached_df:
        if not options.accept_incomplete:
            _require_complete(
                request_completeness(
                    responses.select("request_id").distinct(), cached_df
                )
            )
        yield cached_df


def store_window(
    lake: Lake,
    records: DataFrame,
    window: DayWindow,
    options: IngestOptions,
    progress: ProgressCallback = log_progress,
) -> IngestReport:
    """Overwrite the partitions in ``window`` that have valid ``records``, and write the rejects.

    Valid rows outside the window are skipped so a few late rows cannot overwrite a complete day.
    """
    is_valid = F.col("bad_reason").isNull()
    in_window = event_day().between(window.start, window.end)
    counts = records.agg(
        F.count_if(_is_first_record_of_page()),
        F.count_if(is_valid & in_window),
        F.count_if(F.col("record_no").isNotNull() & ~is_valid),
        F.count_if(is_valid & ~in_window),
    )
    report = IngestReport(*counts.first())
    lake.good.add_columns(columns(**dict.fromkeys(options.extra_keys, TEXT)))
    lake.good.overwrite_days(good_rows(records.where(in_window), *options.extra_keys))
    progress(GOOD_STORED, report)
    store_rejects(lake.bad, records, options.extra_keys)
    progress(REJECTS_STORED, report)
    return report


def store_rejects(
    bad_table: Table, records: DataFrame, extra_keys: Sequence[str] = ()
) -> None:
    """Replace stored rejects by page key, so reloading a page does not create duplicates."""
    extra_fields = columns(
        **dict.fromkeys(PAGE_KEY, LONG), **dict.fromkeys(extra_keys, TEXT)
    )
    bad_table.add_columns(extra_fields)
    rejects = bad_rows(
        records.where(F.col("record_no").isNotNull()), *extra_fields.names
    )
    bad_table.replace_rows(
        records.where(_is_first_record_of_page()).select(PAGE_KEY), rejects
    )


def quarantine_responses(quarantine_table: Table, responses: DataFrame) -> None:
    """Overwrite the quarantine table with the unusable responses, including their full bodies."""
    body_if_unusable = F.when(F.col("problem").isNotNull(), F.col("body"))
    assessed_df = materialize(assess(responses).withColumn("body", body_if_unusable))
    unusable_df = unusable_responses(assessed_df).drop("declared_count")
    quarantine_table.create(unusable_df.schema.toNullable()).overwrite(unusable_df)


def _is_first_record_of_page() -> Column:
    return F.coalesce("record_no", F.lit(1)) == 1


def _require_complete(requests: DataFrame) -> None:
    incomplete_count, example_id = (
        requests.where("NOT complete").agg(F.count("*"), F.min("request_id")).first()
    )
    if incomplete_count:
        raise IncompleteDownload(
            f"{incomplete_count} requests lack pages or records, among them {example_id}"
        )
