"""Backfill a date range in chunks, so an interruption loses at most one chunk of work."""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import DayWindow
from gaugelake.frames import literal_frame
from gaugelake.functions.measures import is_missing
from gaugelake.operators.deliveries import (
    filter_raw_by_window,
    get_latest_run_per_day,
    get_accepted_rows,
    filter_to_latest_runs,
)
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import DAY, LATEST_RUN_PER_DAY, LONG, columns
from gaugelake.storage.table import Table

CHUNK_FINISHED = "chunk finished"

_CHUNK_DAY_SCHEMA = columns(
    event_day=DAY, chunk_start=DAY, chunk_end=DAY, days_replaced=LONG
)


def backfill(
    good: Table,
    raw: DataFrame,
    runs: DataFrame,
    chunks: list[DayWindow],
    name: str,
    progress: ProgressCallback = log_progress,
) -> dict[DayWindow, int]:
    """Overwrite each day in ``chunks`` from its latest run and count the days replaced per chunk.

    Each chunk is checkpointed under ``name`` in the same commit that overwrites its days. Reusing
    the name resumes the backfill, while a new name starts from scratch. The latest run per day is
    resolved in one pass for all chunks, so each chunk reads only the dates and runs it needs.
    """
    checkpoint_keys = {chunk: f"backfill {name} {chunk}" for chunk in chunks}
    pending = [
        chunk for chunk in chunks if checkpoint_keys[chunk] not in good.head.notes
    ]
    latest_run_by_day = _get_latest_run_per_day(raw, runs, pending)
    for chunk in pending:
        run_ids = {
            day: latest_run_by_day[day]
            for day in chunk.days()
            if day in latest_run_by_day
        }
        chunk_rows = filter_raw_by_window(raw, chunk).where(
            F.col("run_id").isin(set(run_ids.values()))
        )
        latest_runs = literal_frame(good.spark, run_ids.items(), LATEST_RUN_PER_DAY)
        staged = good.stage(
            filter_to_latest_runs(get_accepted_rows(chunk_rows, runs), latest_runs)
        )
        good.commit(
            "overwrite",
            staged,
            replacing=staged,
            notes={checkpoint_keys[chunk]: len(staged)},
        )
        progress(CHUNK_FINISHED, chunk)
    return {chunk: good.head.notes[key] for chunk, key in checkpoint_keys.items()}


def _get_latest_run_per_day(
    raw: DataFrame, runs: DataFrame, chunks: list[DayWindow]
) -> dict[date, int]:
    """Return the latest run ID for each day in the date range spanned by ``chunks``."""
    if not chunks:
        return {}
    window = DayWindow(
        min(chunk.start for chunk in chunks), max(chunk.end for chunk in chunks)
    )
    latest_runs = get_latest_run_per_day(
        get_accepted_rows(filter_raw_by_window(raw, window), runs)
    )
    return dict(latest_runs.select(LATEST_RUN_PER_DAY.names).collect())


def backfill_report(
    good: Table, days_replaced: dict[DayWindow, int], base_version: int
) -> DataFrame:
    """Compare each chunk's current row count with its row count at ``base_version``."""
    chunk_days = [
        (day, c.start, c.end, count)
        for c, count in days_replaced.items()
        for day in c.days()
    ]
    days = [day for day, *_ in chunk_days]
    counts_before = (
        good.read(days, base_version)
        .groupBy("event_day")
        .agg(F.count("*").alias("rows_before"))
    )
    counts_after = (
        good.read(days)
        .groupBy("event_day")
        .agg(
            F.count("*").alias("rows_after"),
            F.count_if(is_missing()).alias("missing_after"),
        )
    )
    count_cols = ["rows_before", "rows_after", "missing_after"]
    return (
        literal_frame(good.spark, chunk_days, _CHUNK_DAY_SCHEMA)
        .join(counts_before, "event_day", "left")
        .join(counts_after, "event_day", "left")
        .fillna(0, count_cols)
        .groupBy("chunk_start", "chunk_end", "days_replaced")
        .agg(*[F.sum(name).alias(name) for name in count_cols])
    )
