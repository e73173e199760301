"""Streaming page ingestion, in which a refetched page replaces its previous version.

Stored rows include their page's request ID and offset. A registry tracks the accepted fetch
attempt for each page and the day partitions containing its rows. The registry is committed last,
so a replayed batch makes the same decisions and completes any unfinished writes.

The registry is append-only. Compaction sorts its entries by request ID, so a batch can skip data
that contains none of its requests.
"""

from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType

from gaugelake.domain import current_time_ms
from gaugelake.frames import broadcast_if_small, cached
from gaugelake.functions.measures import is_missing
from gaugelake.functions.time import event_day, recover_eventtime
from gaugelake.operators.pages import ATTEMPT_ORDER, counted_pages, flatten_pages
from gaugelake.operators.validation import (
    bad_rows,
    classify,
    good_rows,
    select_routing_columns,
    with_ingestion_ts,
)
from gaugelake.plans.ingest import GOOD_STORED, REJECTS_STORED
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import DAY, LONG, PAGE_KEY, TIME, columns
from gaugelake.storage.lake import Lake
from gaugelake.storage.table import Table
from gaugelake.storage.versions import WHOLE_TABLE
from gaugelake.streaming.sink import (
    BATCH_STORED,
    MicroBatch,
    LakeStream,
    create_lake_stream,
    maintain_sink_table,
)

PAGE_REGISTRY = columns(
    request_id=LONG,
    page_offset=LONG,
    fetched_at=TIME,
    page_id=LONG,
    good_days=ArrayType(DAY),
    rejected_at_ms=LONG,
)

_REJECTED_AT = "time of the last streamed rejects"

# Maximum number of request IDs per batch to push down as a filter on the registry scan.
_MAX_PUSHDOWN_REQUESTS = 1000


def page_registry_table(lake: Lake) -> Table:
    """Get or create the registry of accepted pages, both current and superseded."""
    return lake.table("counted_pages").create(PAGE_REGISTRY)


def ingest_landing(
    responses: DataFrame, lake: Lake, progress: ProgressCallback = log_progress
) -> LakeStream:
    """Keep the good and bad tables in sync with the records of each page's accepted attempt."""
    registry = page_registry_table(lake)
    for table in (lake.good, lake.bad):
        table.add_columns(columns(**dict.fromkeys(PAGE_KEY, LONG)))

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(registry):
            return
        now_ms = current_time_ms()
        with (
            cached(batch.rows.select(PAGE_KEY).distinct()) as keys_df,
            cached(_lookup_registered_pages(keys_df, registry.read())) as registered_df,
            cached(_filter_newer_pages(batch.rows, registered_df)) as pages_df,
            cached(
                select_routing_columns(
                    classify(with_ingestion_ts(flatten_pages(pages_df), now_ms)),
                    *PAGE_KEY,
                )
            ) as records_df,
        ):
            outdated_df = pages_df.where(F.col("earlier").isNotNull()).select(
                "earlier.*"
            )
            delete_keys_df, (days, since_ms) = outdated_df.select(
                PAGE_KEY
            ), _locate_outdated_rows(outdated_df)
            if batch.is_new_to(lake.good):
                valid_df = good_rows(records_df, *PAGE_KEY)
                lake.good.replace_rows(delete_keys_df, valid_df, days, batch.receipt)
            progress(GOOD_STORED, batch.number)
            if batch.is_new_to(lake.bad):
                lake.bad.replace_rows(
                    delete_keys_df,
                    bad_rows(records_df, *PAGE_KEY),
                    days=[] if since_ms is None else [WHOLE_TABLE],
                    notes={**batch.receipt, _REJECTED_AT: now_ms},
                    among=F.col("ingestion_ts") >= since_ms,
                )
            progress(REJECTS_STORED, batch.number)
            entries_df = _build_registry_entries(
                pages_df, records_df, lake.bad.head.notes[_REJECTED_AT]
            )
            registry.append(entries_df, batch.receipt)
        maintain_sink_table(lake.good)
        maintain_sink_table(lake.bad)
        maintain_sink_table(
            registry, lambda df: _get_latest_entries(df).sortWithinPartitions(PAGE_KEY)
        )
        progress(BATCH_STORED, batch.number)

    return create_lake_stream(responses, lake, "landing", write_batch)


def page_totals(lake: Lake) -> DataFrame:
    """Return each accepted page with its actual row counts in the good and bad tables."""
    good_counts_df = (
        lake.good.read()
        .groupBy(PAGE_KEY)
        .agg(
            F.count("*").alias("good_rows"),
            F.count_if(is_missing()).alias("missing_rows"),
        )
    )
    bad_counts_df = (
        lake.bad.read().groupBy(PAGE_KEY).agg(F.count("*").alias("bad_rows"))
    )
    count_cols = ["good_rows", "missing_rows", "bad_rows"]
    pages_df = _get_latest_entries(page_registry_table(lake).read())
    pages_df = pages_df.join(good_counts_df, PAGE_KEY, "left").join(
        bad_counts_df, PAGE_KEY, "left"
    )
    return pages_df.fillna(0, count_cols).select(*PAGE_KEY, "page_id", *count_cols)


def _get_latest_entries(entries_df: DataFrame) -> DataFrame:
    """Return the latest registry entry for each page."""
    latest = F.max_by(F.struct(*PAGE_REGISTRY.names), F.struct(*ATTEMPT_ORDER)).alias(
        "latest"
    )
    return entries_df.groupBy(PAGE_KEY).agg(latest).select("latest.*")


def _lookup_registered_pages(keys_df: DataFrame, registry_df: DataFrame) -> DataFrame:
    """Return the latest registry entries for the pages in ``keys_df``."""
    request_rows = (
        keys_df.select("request_id").distinct().take(_MAX_PUSHDOWN_REQUESTS + 1)
    )
    if len(request_rows) <= _MAX_PUSHDOWN_REQUESTS:
        registry_df = registry_df.where(
            F.col("request_id").isin([request_id for (request_id,) in request_rows])
        )
    return _get_latest_entries(
        registry_df.join(broadcast_if_small(keys_df), PAGE_KEY, "left_semi")
    )


def _filter_newer_pages(responses: DataFrame, registered_df: DataFrame) -> DataFrame:
    """Return pages that are new or supersede their registry entry, attached as ``earlier``."""
    previous_df = broadcast_if_small(
        registered_df.select(*PAGE_KEY, F.struct("*").alias("earlier"))
    )
    is_newer = F.struct(*[f"earlier.{name}" for name in ATTEMPT_ORDER]) < F.struct(
        *ATTEMPT_ORDER
    )
    pages_df = counted_pages(responses).join(previous_df, PAGE_KEY, "left")
    return pages_df.where(F.col("earlier").isNull() | is_newer)


def _build_registry_entries(
    pages_df: DataFrame, records_df: DataFrame, rejected_at_ms: int
) -> DataFrame:
    """Build one registry entry per page.

    ``good_days`` also includes the days that the page's rejected rows may move to if repaired.
    """
    is_valid = F.col("bad_reason").isNull()
    event_time = F.coalesce("eventtime", recover_eventtime(F.col("date")))
    page_stats = records_df.withColumn("eventtime", event_time).groupBy(PAGE_KEY)
    page_stats = page_stats.agg(
        F.collect_set(event_day()).alias("good_days"),
        F.when(F.bool_or(~is_valid), rejected_at_ms).alias("rejected_at_ms"),
    )
    return pages_df.select(*PAGE_KEY, *ATTEMPT_ORDER).join(page_stats, PAGE_KEY, "left")


def _locate_outdated_rows(outdated_df: DataFrame) -> Row:
    """Return these pages' good-table partitions and their earliest rejection time, if any."""
    days_df = outdated_df.select(
        "rejected_at_ms", F.explode_outer("good_days").alias("day")
    )
    return days_df.agg(F.collect_set("day"), F.min("rejected_at_ms")).first()
