"""Queries that compute and update the percentage of missing readings per station."""

from contextlib import suppress
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.frames import union_all
from gaugelake.functions.time import event_day, start_of_day
from gaugelake.operators import deliveries, merge, metrics
from gaugelake.plans import ledger, marks, repair, runs, transform
from gaugelake.plans.initialise import create_tables, initialise
from gaugelake.plans.progress import Stopped, stop_after
from gaugelake.queries.shared_sql import (
    COUNTS,
    COUNTS_AND_PCT,
    KEPT_CTE,
    WATERMARK,
    OVERWRITTEN_CTE,
    STORED_CTE,
)
from gaugelake.queries.workspace import (
    RUN_TIME_MS,
    SECOND_JOB,
    create_lake_from_datasets,
    metrics_with_watermark,
    create_temp_lake,
)
from gaugelake.schemas import LEDGER
from gaugelake.sources.datasets import read_dataset, read_deliveries

# Exclusive ingestion date cutoffs for the first two of three load batches.
WAVE_ENDS = (date(2010, 4, 15), date(2010, 5, 15))


def _read_exported_watermark(spark: SparkSession, data_dir: str) -> int:
    return metrics.get_watermark(read_dataset(spark, data_dir, "lake_state"))


def missing_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recompute the percentage of missing readings per station from the full good table."""
    return metrics.compute_station_metrics(read_dataset(spark, data_dir, "lake_good"))


MISSING_PCT_SQL = f"SELECT station, {COUNTS_AND_PCT} FROM lake_good GROUP BY station"


def station_missing_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate the rows ingested after the job's watermark by station."""
    good_df = read_dataset(spark, data_dir, "lake_good")
    return metrics.aggregate_station_batch(
        metrics.filter_after_watermark(
            good_df, _read_exported_watermark(spark, data_dir)
        )
    )


STATION_MISSING_BATCH_SQL = f"""
SELECT station, count(*) AS batch_total, count(*) FILTER (value = 99999) AS batch_missing,
    max(ingestion_ts) AS batch_max_ingestion_ts_ms
FROM lake_good WHERE ingestion_ts > {WATERMARK} GROUP BY station
"""


def incremental_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count unprocessed rows after the watermark by ingestion timestamp and event day."""
    good_df = read_dataset(spark, data_dir, "lake_good")
    pending_df = metrics.filter_after_watermark(
        good_df, _read_exported_watermark(spark, data_dir)
    )
    return pending_df.groupBy("ingestion_ts", event_day()).agg(
        F.count("*").alias("new_rows")
    )


INCREMENTAL_ROWS_SQL = f"""
WITH {STORED_CTE}
SELECT ingestion_ts, event_day, count(*) AS new_rows
FROM stored WHERE ingestion_ts > {WATERMARK} GROUP BY ALL
"""


def transform_missing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the incremental metrics update twice; the second run finds no new rows."""
    lake = create_lake_from_datasets(spark, data_dir, "lake_metrics", "lake_state")
    for _ in range(2):
        transform.update_metrics_incrementally(
            lake, read_dataset(spark, data_dir, "lake_good"), RUN_TIME_MS
        )
    return metrics_with_watermark(lake)


_ACCUMULATED = """
    coalesce(m.total_observations, 0) + coalesce(batch_total, 0) AS total_observations,
    coalesce(m.missing_observations, 0) + coalesce(batch_missing, 0) AS missing_observations,
    CASE WHEN batch_total IS NULL THEN m.missing_pct
         ELSE coalesce(100.0 * (coalesce(m.missing_observations, 0) + batch_missing)
             / nullif(coalesce(m.total_observations, 0) + batch_total, 0), 0) END AS missing_pct"""

TRANSFORM_MISSING_METRICS_SQL = f"""
SELECT station, {_ACCUMULATED},
    CASE WHEN batch_total IS NULL THEN updated_at_ms ELSE {RUN_TIME_MS} END AS updated_at_ms,
    greatest({WATERMARK}, (SELECT max(ingestion_ts) FROM lake_good)) AS last_ingestion_ts_ms
FROM lake_metrics m FULL JOIN ({STATION_MISSING_BATCH_SQL}) USING (station)
"""


def restart_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return metrics after each of three load batches, interrupting and restarting each update."""
    good_df = read_dataset(spark, data_dir, "lake_good")
    partial_dfs = [
        good_df.where(F.col("ingestion_ts") < F.unix_millis(start_of_day(d)))
        for d in WAVE_ENDS
    ]
    stop_steps = (
        transform.NEW_ROWS_SCANNED,
        transform.METRICS_STORED,
        transform.WATERMARK_STORED,
    )
    lake = create_tables(create_temp_lake(spark))
    result_dfs = []
    for batch_id, (input_df, step) in enumerate(
        zip([*partial_dfs, good_df], stop_steps, strict=True), start=1
    ):
        with suppress(Stopped):
            transform.update_metrics_incrementally(
                lake, input_df, RUN_TIME_MS, progress=stop_after(step)
            )
        lake = lake.reopened()
        transform.update_metrics_incrementally(lake, input_df, RUN_TIME_MS)
        result_dfs.append(
            metrics_with_watermark(lake).select(F.lit(batch_id).alias("wave"), "*")
        )
    return union_all(result_dfs).drop("updated_at_ms")


RESTART_TRANSFORM_SQL = f"""
WITH arrivals AS (
    SELECT *, unnest(generate_series(
        CASE WHEN ingestion_ts < epoch_ms(TIMESTAMP '2010-04-15') THEN 1
             WHEN ingestion_ts < epoch_ms(TIMESTAMP '2010-05-15') THEN 2 ELSE 3 END, 3)) AS wave
    FROM lake_good WHERE ingestion_ts > 0)
SELECT wave::INT AS wave, station, {COUNTS_AND_PCT},
    max(max(ingestion_ts)) OVER (PARTITION BY wave) AS last_ingestion_ts_ms
FROM arrivals GROUP BY wave, station
"""


def watermark_advance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Advance the watermarks of all existing jobs and one new job, and return their state."""
    state_table = create_lake_from_datasets(spark, data_dir, "lake_state").state
    good_df = read_dataset(spark, data_dir, "lake_good")
    updates_df = marks.advance_watermarks(
        state_table, good_df, RUN_TIME_MS, [SECOND_JOB]
    )
    return updates_df.join(state_table.read(), "job_name")


WATERMARK_ADVANCE_SQL = f"""
WITH jobs AS (
    SELECT job_name, coalesce(last_ingestion_ts_ms, 0) AS old_mark, updated_at_ms AS old_time,
        (SELECT count(*) FROM lake_good
         WHERE ingestion_ts > coalesce(last_ingestion_ts_ms, 0)) AS new_rows
    FROM lake_state FULL JOIN (SELECT '{SECOND_JOB}' AS job_name) USING (job_name))
SELECT job_name, old_mark, new_rows,
    greatest(old_mark, (SELECT max(ingestion_ts) FROM lake_good)) AS last_ingestion_ts_ms,
    CASE WHEN new_rows > 0 THEN {RUN_TIME_MS} ELSE old_time END AS updated_at_ms
FROM jobs WHERE new_rows > 0 OR old_time IS NOT NULL
"""


def _merge_into_metrics(
    spark: SparkSession, data_dir: str, how: merge.MergeStrategy, source: DataFrame
) -> DataFrame:
    table = create_lake_from_datasets(spark, data_dir, "lake_metrics").metrics
    return repair.merge_into(
        table, metrics.with_updated_at(source, RUN_TIME_MS), ["station"], how
    )


def merge_insert_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Insert new stations into the metrics table, leaving existing rows unchanged."""
    return _merge_into_metrics(
        spark, data_dir, merge.insert_absent, missing_pct(spark, data_dir)
    )


MERGE_INSERT_ONLY_SQL = f"""
SELECT *, 'kept' AS action FROM lake_metrics
UNION ALL
SELECT *, {RUN_TIME_MS}, 'inserted' FROM ({MISSING_PCT_SQL}) ANTI JOIN lake_metrics USING (station)
"""


def merge_replace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fully recompute and upsert the metrics of stations with new rows."""
    good_df = read_dataset(spark, data_dir, "lake_good")
    recomputed_df = metrics.recompute_changed_stations(
        good_df, _read_exported_watermark(spark, data_dir)
    )
    return _merge_into_metrics(spark, data_dir, merge.replace_or_insert, recomputed_df)


MERGE_REPLACE_SQL = f"""
WITH recount AS (
    FROM ({MISSING_PCT_SQL})
    WHERE station IN (SELECT station FROM lake_good WHERE ingestion_ts > {WATERMARK}))
SELECT *, 'kept' AS action FROM lake_metrics ANTI JOIN recount USING (station)
UNION ALL SELECT *, {RUN_TIME_MS}, 'replaced' FROM recount SEMI JOIN lake_metrics USING (station)
UNION ALL SELECT *, {RUN_TIME_MS}, 'inserted' FROM recount ANTI JOIN lake_metrics USING (station)
"""


def merge_accumulate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Add each run's counts to the stored totals, and count the runs that updated each station."""
    table = create_lake_from_datasets(spark, data_dir, "lake_metrics").metrics
    run_metrics_df = transform.merge_run_metrics(
        table, *read_deliveries(spark, data_dir), RUN_TIME_MS
    )
    batch_counts_df = run_metrics_df.groupBy("station").agg(
        F.count("*").alias("batches")
    )
    totals_df = table.read().drop("updated_at_ms")
    return totals_df.join(batch_counts_df, "station", "left").fillna({"batches": 0})


MERGE_ACCUMULATE_SQL = f"""
WITH {KEPT_CTE},
added AS (
    SELECT station, count(*) AS batch_total, count(*) FILTER (value = 99999) AS batch_missing,
        count(DISTINCT run_id) AS runs
    FROM kept GROUP BY station)
SELECT station, {_ACCUMULATED}, coalesce(runs, 0) AS batches
FROM lake_metrics m FULL JOIN added USING (station)
"""


def station_day_ledger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the ledger from stored rows, then overwrite only the partitions the runs replace."""
    table = ledger.ledger_table(create_temp_lake(spark))
    table.overwrite_days(
        metrics.build_ledger_entries(read_dataset(spark, data_dir, "lake_good"))
    )
    replacements_df = deliveries.apply_day_overwrites(
        deliveries.get_accepted_rows(*read_deliveries(spark, data_dir))
    )
    table.overwrite_days(metrics.build_ledger_entries(replacements_df))
    return table.read().select("event_day", *LEDGER.names)


STATION_DAY_LEDGER_SQL = f"""
WITH {OVERWRITTEN_CTE}
SELECT event_day, station, {COUNTS}, max(ingestion_ts) AS max_ingestion_ts
FROM overwritten GROUP BY ALL
"""


def scheduled_runs_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh the metrics at the start and after each run, including replays, and return them."""
    lake = create_lake_from_datasets(spark, data_dir, "lake_good")
    initialise(lake, RUN_TIME_MS)

    def refresh(*_: object) -> None:
        ledger.refresh_metrics(lake, RUN_TIME_MS)

    refresh()
    runs.overwrite_runs(lake.good, *read_deliveries(spark, data_dir), progress=refresh)
    return lake.metrics.read().drop("updated_at_ms")


SCHEDULED_RUNS_METRICS_SQL = f"""
WITH {OVERWRITTEN_CTE} SELECT station, {COUNTS_AND_PCT} FROM overwritten GROUP BY station
"""
