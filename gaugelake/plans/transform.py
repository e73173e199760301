"""Maintain station metrics by adding each batch of new rows to running totals.

This is the cheapest approach, but it is only correct if each day is loaded once. Every ingested
row is counted, so a reloaded day is double-counted. If days can be reloaded, use
`gaugelake.plans.ledger` instead.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import METRICS_JOB
from gaugelake.frames import cached
from gaugelake.operators.deliveries import get_accepted_rows
from gaugelake.operators.merge import accumulate
from gaugelake.operators.metrics import (
    get_watermark,
    get_max_ingestion_ts,
    filter_after_watermark,
    aggregate_station_batch,
)
from gaugelake.plans.marks import upsert_watermark
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.plans.runs import run_ids
from gaugelake.storage.lake import Lake
from gaugelake.storage.scratch import materialize
from gaugelake.storage.table import Table

NEW_ROWS_SCANNED = "new rows sought"
METRICS_STORED = "metrics stored"
WATERMARK_STORED = "mark stored"

_COUNTED_THROUGH = "counted through"
_MERGED_RUNS = "merged runs"


def update_metrics_incrementally(
    lake: Lake,
    good_df: DataFrame,
    now_ms: int,
    job: str = METRICS_JOB,
    progress: ProgressCallback = log_progress,
) -> int:
    """Add rows ingested after the job's watermark to the metrics, and return the new watermark.

    The watermark is also stored in the metrics commit. If the job stops before updating the
    state table, the restart resumes from that value and avoids double-counting.
    """
    stored_watermark = get_watermark(lake.state.read(), job)
    watermark = max(
        stored_watermark,
        lake.metrics.head.notes.get(_COUNTED_THROUGH, stored_watermark),
    )
    with cached(
        aggregate_station_batch(filter_after_watermark(good_df, watermark))
    ) as batch_df:
        latest_ts = get_max_ingestion_ts(batch_df, "batch_max_ingestion_ts_ms")
        progress(NEW_ROWS_SCANNED, job)
        if latest_ts is not None:
            watermark = latest_ts
            merged_df = accumulate(lake.metrics.read(), batch_df, now_ms)
            lake.metrics.overwrite(merged_df, notes={_COUNTED_THROUGH: watermark})
            progress(METRICS_STORED, job)
    if watermark > stored_watermark:
        upsert_watermark(lake.state, job, watermark, now_ms)
        progress(WATERMARK_STORED, job)
    return watermark


def merge_run_metrics(
    metrics_table: Table, raw_df: DataFrame, runs_df: DataFrame, now_ms: int
) -> DataFrame:
    """Idempotently add each run's accepted rows to the totals. Return counts per run and station."""
    batches_df = materialize(
        aggregate_station_batch(get_accepted_rows(raw_df, runs_df), "run_id")
    )
    for run_id in run_ids(
        runs_df.join(batches_df.select("run_id").distinct(), "run_id")
    ):
        merged_runs = metrics_table.head.notes.get(_MERGED_RUNS, [])
        if run_id not in merged_runs:
            merged_df = accumulate(
                metrics_table.read(),
                batches_df.where(F.col("run_id") == run_id),
                now_ms,
            )
            metrics_table.overwrite(
                merged_df, notes={_MERGED_RUNS: [*merged_runs, run_id]}
            )
    return batches_df
