"""Streaming ingestion of raw observations into the good and bad tables."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import current_time_ms
from gaugelake.frames import cached, literal_frame
from gaugelake.operators.deliveries import (
    get_latest_run_per_day,
    get_accepted_rows,
    filter_to_latest_runs,
)
from gaugelake.operators.validation import (
    bad_rows,
    classify,
    good_rows,
    select_routing_columns,
    with_ingestion_ts,
)
from gaugelake.plans.ingest import GOOD_STORED
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import LATEST_RUN_PER_DAY, INT, LONG, TEXT, TIME, columns
from gaugelake.storage.lake import Lake
from gaugelake.storage.table import Table
from gaugelake.streaming.sink import (
    BATCH_STORED,
    STATE_ON_DISK,
    MicroBatch,
    LakeStream,
    create_lake_stream,
    maintain_sink_table,
)

DISTINCT_OBSERVATION = columns(
    eventtime=TIME, datatype=TEXT, station=TEXT, attributes=TEXT, value=INT
)

_LATEST_RUNS_KEY = "day owners"


def route(
    raw: DataFrame, lake: Lake, progress: ProgressCallback = log_progress
) -> LakeStream:
    """Append each row to the good or bad table, with its batch's ingestion timestamp."""

    def write_batch(batch: MicroBatch) -> None:
        with cached(
            select_routing_columns(
                classify(with_ingestion_ts(batch.rows, current_time_ms()))
            )
        ) as classified_df:
            if batch.is_new_to(lake.good):
                lake.good.append(good_rows(classified_df), batch.receipt)
            progress(GOOD_STORED, batch.number)
            if batch.is_new_to(lake.bad):
                lake.bad.append(bad_rows(classified_df), batch.receipt)
        maintain_sink_table(lake.good)
        maintain_sink_table(lake.bad)
        progress(BATCH_STORED, batch.number)

    return create_lake_stream(raw, lake, "route", write_batch)


def keep_latest_runs(
    raw: DataFrame,
    runs: DataFrame,
    lake: Lake,
    progress: ProgressCallback = log_progress,
) -> LakeStream:
    """Keep only each day's latest run in the good table, regardless of arrival order.

    Rows from a day's current run are appended, rows from a newer run overwrite the partition, and
    rows from an older run are dropped. The latest run per day is recorded in the same commit as
    the data.
    """
    lake.good.add_columns(columns(run_id=LONG))

    def write_batch(batch: MicroBatch) -> None:
        if not batch.is_new_to(lake.good):
            return
        latest_runs = dict(lake.good.head.notes.get(_LATEST_RUNS_KEY, {}))
        accepted_runs, days_to_overwrite = [], []
        accepted_df = get_accepted_rows(batch.rows, runs)
        for run in get_latest_run_per_day(accepted_df).collect():
            day = str(run.event_day)
            sort_key = [run.ingestion_ts, run.run_id]
            if day not in latest_runs or sort_key > latest_runs[day]:
                latest_runs[day] = sort_key
                days_to_overwrite.append(day)
            if sort_key == latest_runs[day]:
                accepted_runs.append((run.event_day, run.run_id))
        staged = lake.good.stage(
            filter_to_latest_runs(
                accepted_df,
                literal_frame(lake.spark, accepted_runs, LATEST_RUN_PER_DAY),
            )
        )
        lake.good.commit(
            "overwrite",
            staged,
            days_to_overwrite,
            {**batch.receipt, _LATEST_RUNS_KEY: latest_runs},
        )
        maintain_sink_table(lake.good)
        progress(BATCH_STORED, batch.number)

    return create_lake_stream(raw, lake, "newest_runs", write_batch)


def distinct_table(lake: Lake) -> Table:
    """Get or create the sink table for `pass_on_once`."""
    return lake.table("distinct_observations").create(DISTINCT_OBSERVATION, by_day=True)


def pass_on_once(
    raw: DataFrame, lake: Lake, progress: ProgressCallback = log_progress
) -> LakeStream:
    """Deduplicate valid observations, appending each first occurrence to `distinct_table`.

    Duplicates can arrive arbitrarily late, so there is no watermark. Spark keeps every observation
    in its on-disk state store, where a batch looks up only its own keys. Deduplication never scans
    the table.
    """
    table = distinct_table(lake)
    valid_df = classify(raw).where(F.col("bad_reason").isNull())
    deduplicated_df = valid_df.select(DISTINCT_OBSERVATION.names).dropDuplicates()

    def write_batch(batch: MicroBatch) -> None:
        if batch.is_new_to(table):
            table.append(batch.rows, batch.receipt)
        else:
            # The batch is already committed, but must be consumed for Spark to rebuild its state.
            batch.rows.write.format("noop").mode("append").save()
        maintain_sink_table(table)
        progress(BATCH_STORED, batch.number)

    return create_lake_stream(
        deduplicated_df, lake, table.name, write_batch, settings=STATE_ON_DISK
    )
