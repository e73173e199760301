"""Queries that ingest data into a temporary lake and return the resulting table state."""

from contextlib import suppress
from dataclasses import replace
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.domain import DEFAULT_WINDOW, METRICS_JOB, DayWindow
from gaugelake.frames import union_all
from gaugelake.functions.measures import is_missing
from gaugelake.operators import deliveries, validation
from gaugelake.plans import areas, backfill, ingest, runs
from gaugelake.plans.end_to_end import load_window
from gaugelake.plans.initialise import create_tables, initialise
from gaugelake.plans.progress import Stopped, stop_after
from gaugelake.plans.repair import upsert_readings
from gaugelake.queries.shared_sql import (
    BAD_COLUMNS,
    COUNTS_AND_PCT,
    GOOD_COLUMNS,
    IN_MAY,
    KEPT_CTE,
    MAY_DAYS_CTE,
    OVERWRITTEN_CTE,
    RECORDS_CTE,
    STORED_CTE,
)
from gaugelake.queries.workspace import (
    RUN_TIME_MS,
    SECOND_JOB,
    create_lake_from_datasets,
    metrics_with_watermark,
    create_temp_lake,
)
from gaugelake.schemas import GOOD, READING_KEY
from gaugelake.sources.datasets import read_dataset, read_deliveries
from gaugelake.sources.landing import land_responses, read_responses
from gaugelake.storage.scratch import create_scratch_folder

BACKFILL_CHUNK_DAYS = 7
SENSOR_WINDOW = DayWindow(date(2010, 5, 25), date(2010, 5, 31))
RERUN_TIME_MS = RUN_TIME_MS + 3_600_000

# An export contains many downloads, and some are always incomplete.
AS_LANDED = ingest.IngestOptions(accept_incomplete=True)
WITH_SENSOR = replace(AS_LANDED, extra_keys=["sensor"])


def init_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise a partial lake for two jobs, one of them twice, and summarize its tables."""
    lake = create_lake_from_datasets(spark, data_dir, "lake_good", "lake_state")
    for job in (METRICS_JOB, SECOND_JOB, SECOND_JOB):
        initialise(lake, RUN_TIME_MS, job)
    zero_watermark_count = F.count_if(F.col("last_ingestion_ts_ms") == 0)
    return union_all(
        table.read().agg(
            F.lit(name).alias("table_name"),
            F.lit(",".join(table.head.schema.names)).alias("column_names"),
            F.count("*").alias("row_count"),
            (zero_watermark_count if table is lake.state else F.lit(None))
            .cast("bigint")
            .alias("zero_marks"),
        )
        for name, table in lake.stored_tables().items()
    )


INIT_LAKE_SQL = """
WITH state AS (
    SELECT last_ingestion_ts_ms AS mark FROM lake_state
    UNION ALL
    SELECT 0 FROM (VALUES ('station_missing'), ('station_missing_v2')) jobs(job_name)
    ANTI JOIN lake_state USING (job_name))
SELECT 'good' AS table_name,
    'eventtime,datatype,station,attributes_arr,value,date_epoch_ms,ingestion_ts' AS column_names,
    count(*) AS row_count, NULL::BIGINT AS zero_marks
FROM lake_good
UNION ALL SELECT 'bad', 'date,datatype,station,attributes,value,bad_reason,ingestion_ts', 0, NULL
UNION ALL SELECT 'missing_metrics',
    'station,total_observations,missing_observations,missing_pct,updated_at_ms', 0, NULL
UNION ALL SELECT 'job_state', 'job_name,last_ingestion_ts_ms,updated_at_ms',
    count(*), count(*) FILTER (mark = 0) FROM state
"""


def ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Land responses as JSON files, ingest one month, and return the good and bad table rows."""
    landing_path = create_scratch_folder(spark, "landing").path
    land_responses(read_dataset(spark, data_dir, "landed_pages"), landing_path)
    lake = create_tables(create_temp_lake(spark))
    responses_df = read_responses(spark, landing_path)
    ingest.ingest_responses(lake, responses_df, DEFAULT_WINDOW, RUN_TIME_MS, AS_LANDED)
    combined_df = lake.good.read().unionByName(
        lake.bad.read(), allowMissingColumns=True
    )
    return combined_df.select("bad_reason", "date", "attributes", *GOOD.names)


INGEST_PAGES_SQL = f"""
WITH {RECORDS_CTE}
SELECT bad_reason, NULL AS date, NULL AS attributes, eventtime, datatype, station,
    string_split(judged.attributes, ',') AS attributes_arr, value,
    epoch_ms(eventtime) AS date_epoch_ms, {RUN_TIME_MS} AS ingestion_ts
FROM judged WHERE bad_reason IS NULL AND event_day {IN_MAY}
UNION ALL
SELECT bad_reason, date, attributes, NULL, datatype, station, NULL, value, NULL, {RUN_TIME_MS}
FROM judged WHERE bad_reason IS NOT NULL
"""


def run_end_to_end(spark: SparkSession, data_dir: str) -> DataFrame:
    """Initialise an empty lake, ingest one month of pages, and compute station metrics."""
    lake = create_temp_lake(spark)
    responses_df = read_dataset(spark, data_dir, "landed_pages")
    load_window(lake, responses_df, now_ms=RUN_TIME_MS, options=AS_LANDED)
    return metrics_with_watermark(lake).drop("updated_at_ms")


RUN_END_TO_END_SQL = f"""
WITH {RECORDS_CTE}
SELECT station, {COUNTS_AND_PCT}, {RUN_TIME_MS} AS last_ingestion_ts_ms
FROM judged WHERE bad_reason IS NULL AND event_day {IN_MAY} GROUP BY station
"""


def ingest_added_column(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a week with the new source field ``sensor``, and count all rows by day and sensor."""
    lake = create_tables(create_lake_from_datasets(spark, data_dir, "lake_good"))
    responses_df = read_dataset(spark, data_dir, "landed_pages")
    ingest.ingest_responses(lake, responses_df, SENSOR_WINDOW, RUN_TIME_MS, WITH_SENSOR)
    return (
        lake.good.read()
        .groupBy("event_day", "sensor")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_missing()).alias("missing_rows"),
        )
    )


INGEST_ADDED_COLUMN_SQL = f"""
WITH {STORED_CTE}, {RECORDS_CTE},
reloaded AS (
    SELECT event_day, record ->> '$.sensor' AS sensor, value FROM judged
    WHERE bad_reason IS NULL AND event_day BETWEEN DATE '2010-05-25' AND DATE '2010-05-31')
SELECT event_day, sensor, count(*) AS row_count, count(*) FILTER (value = 99999) AS missing_rows
FROM (FROM reloaded
      UNION ALL SELECT event_day, NULL, value FROM stored ANTI JOIN reloaded USING (event_day))
GROUP BY ALL
"""


def ingest_complete_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload the areas whose downloads are complete, and count their rows before and after."""
    lake = create_tables(create_lake_from_datasets(spark, data_dir, "lake_good"))
    before_df = lake.good.read()
    requests_df, responses_df, station_areas_df = (
        read_dataset(spark, data_dir, name)
        for name in ("page_requests", "landed_pages", "station_areas")
    )
    areas.reload_areas(lake, requests_df, responses_df, station_areas_df, RUN_TIME_MS)
    return areas.area_day_changes(before_df, lake.good.read(), station_areas_df)


INGEST_COMPLETE_REQUESTS_SQL = f"""
WITH {STORED_CTE}, {RECORDS_CTE},
complete AS (
    SELECT request_id FROM counted GROUP BY request_id
    HAVING bool_or(page_offset = 1) AND coalesce(max(declared), 0) <= sum(len(results))),
reloaded AS (
    SELECT area_id, event_day, value
    FROM judged JOIN complete USING (request_id) JOIN page_requests USING (request_id)
    JOIN station_areas USING (station, area_id)
    WHERE bad_reason IS NULL AND event_day BETWEEN start_day AND end_day
    QUALIFY rank() OVER (
        PARTITION BY area_id, event_day ORDER BY requested_at DESC, request_id DESC) = 1),
earlier AS (SELECT area_id, event_day, value FROM stored LEFT JOIN station_areas USING (station)),
later AS (FROM reloaded UNION ALL FROM earlier ANTI JOIN reloaded USING (area_id, event_day))
SELECT area_id, event_day, count(*) FILTER (NOT is_later) AS rows_before,
    count(*) FILTER (is_later) AS rows_after, (sum(value) FILTER (is_later))::BIGINT AS value_sum
FROM (SELECT *, false AS is_later FROM earlier UNION ALL SELECT *, true FROM later)
GROUP BY area_id, event_day HAVING rows_after > 0
"""


def run_strict_reload(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reload a month twice with strict validation and ``sensor``, and count rows per station."""
    lake = create_lake_from_datasets(spark, data_dir, "lake_good")
    responses_df = read_dataset(spark, data_dir, "landed_pages")
    for now_ms in (RUN_TIME_MS, RERUN_TIME_MS):
        load_window(
            lake,
            responses_df,
            DEFAULT_WINDOW,
            now_ms,
            replace(WITH_SENSOR, strict=True),
        )
    count_columns = (
        "total_observations",
        "missing_observations",
        "sensor_rows",
        "rejected_rows",
    )
    sensor_counts_df = (
        lake.good.read().groupBy("station").agg(F.count("sensor").alias("sensor_rows"))
    )
    reject_counts_df = (
        lake.bad.read().groupBy("station").agg(F.count("*").alias("rejected_rows"))
    )
    return (
        lake.metrics.read()
        .unionByName(sensor_counts_df, allowMissingColumns=True)
        .unionByName(reject_counts_df, allowMissingColumns=True)
        .groupBy("station")
        .agg(*(F.zeroifnull(F.sum(name)).alias(name) for name in count_columns))
    )


RUN_STRICT_RELOAD_SQL = f"""
WITH {STORED_CTE}, {RECORDS_CTE},
tested AS (
    SELECT *, bad_reason IS NULL AND datatype IN ('RAIN', 'LEVEL')
        AND regexp_full_match(station, 'GAUGE:[0-9]{{8}}')
        AND coalesce(len(string_split(attributes, ',')), 3) = 3 AS passes
    FROM judged),
reloaded AS (
    SELECT station, event_day, value, record ->> '$.sensor' AS sensor FROM tested
    WHERE passes AND event_day {IN_MAY})
SELECT station, count(value) AS total_observations,
    count(*) FILTER (value = 99999) AS missing_observations, count(sensor) AS sensor_rows,
    count(*) - count(value) AS rejected_rows
FROM (SELECT station, value, sensor FROM reloaded
      UNION ALL SELECT station, value, NULL FROM stored ANTI JOIN reloaded USING (event_day)
      UNION ALL SELECT station, NULL, NULL FROM tested WHERE NOT passes)
GROUP BY station
"""


def ingest_runs_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the good table after each run overwrites its day partitions.

    Includes replays and late backfills.
    """
    good_table = create_lake_from_datasets(spark, data_dir, "lake_good").good
    runs.overwrite_runs(good_table, *read_deliveries(spark, data_dir))
    return good_table.read().drop("event_day")


INGEST_RUNS_OVERWRITE_SQL = (
    f"WITH {OVERWRITTEN_CTE} SELECT {GOOD_COLUMNS} FROM overwritten"
)


def ingest_runs_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the bad table after each run appends its rejected rows."""
    bad_table = create_lake_from_datasets(spark, data_dir, "lake_bad").bad
    runs.quarantine_runs(bad_table, *read_deliveries(spark, data_dir))
    return bad_table.read()


INGEST_RUNS_QUARANTINE_SQL = f"""
WITH {KEPT_CTE}
SELECT {BAD_COLUMNS} FROM lake_bad
UNION ALL SELECT {BAD_COLUMNS} FROM delivered WHERE bad_reason IS NOT NULL
"""


def restart_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return good and bad table totals after ingestion is interrupted twice and restarted.

    The first run is interrupted between its two writes, and the last before it is marked complete.
    """
    raw_df, runs_df = read_deliveries(spark, data_dir)
    lake = create_tables(create_temp_lake(spark))
    if run_ids := runs.run_ids(runs_df):
        for step, run_id in (
            (ingest.GOOD_STORED, run_ids[0]),
            (ingest.REJECTS_STORED, run_ids[-1]),
        ):
            with suppress(Stopped):
                runs.ingest_runs(
                    lake.reopened(), raw_df, runs_df, stop_after(step, run_id)
                )
    lake = lake.reopened()
    runs.ingest_runs(lake, raw_df, runs_df)
    return validation.outcome_totals(
        lake.good.read(), lake.bad.read(), by="ingestion_ts"
    )


RESTART_INGEST_SQL = f"""
WITH {KEPT_CTE}
SELECT ingestion_ts, coalesce(bad_reason, 'good') AS outcome, count(*) AS row_count,
    sum(value)::BIGINT AS value_sum
FROM (FROM newest UNION ALL FROM delivered WHERE bad_reason IS NOT NULL) GROUP BY ALL
"""


def backfill_in_chunks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backfill a month in weekly chunks, restarting after the second, and report each chunk."""
    raw_df, runs_df = read_deliveries(spark, data_dir)
    lake = create_lake_from_datasets(spark, data_dir, "lake_good")
    initial_version = lake.good.head.number
    chunks = DEFAULT_WINDOW.chunks(BACKFILL_CHUNK_DAYS)
    with suppress(Stopped):
        stop_callback = stop_after(backfill.CHUNK_FINISHED, chunks[1])
        backfill.backfill(lake.good, raw_df, runs_df, chunks, "reload", stop_callback)
    good_table = lake.reopened().good
    replaced_days = backfill.backfill(good_table, raw_df, runs_df, chunks, "reload")
    return backfill.backfill_report(good_table, replaced_days, initial_version)


BACKFILL_IN_CHUNKS_SQL = f"""
WITH {OVERWRITTEN_CTE}, {MAY_DAYS_CTE},
chunks AS (
    SELECT min(event_day) AS chunk_start, max(event_day) AS chunk_end
    FROM may GROUP BY (day(event_day) - 1) // 7)
SELECT chunk_start, chunk_end,
    (SELECT count(DISTINCT event_day) FROM newest
     WHERE event_day BETWEEN chunk_start AND chunk_end) AS days_replaced,
    (SELECT count(*) FROM stored WHERE event_day BETWEEN chunk_start AND chunk_end) AS rows_before,
    (SELECT count(*) FROM overwritten
     WHERE event_day BETWEEN chunk_start AND chunk_end) AS rows_after,
    (SELECT count(*) FROM overwritten
     WHERE event_day BETWEEN chunk_start AND chunk_end AND value = 99999) AS missing_after
FROM chunks
"""


def stale_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the days whose counts are stale because a newer run delivered data for them."""
    accepted_df = deliveries.get_accepted_rows(*read_deliveries(spark, data_dir))
    return deliveries.find_stale_days(
        accepted_df, read_dataset(spark, data_dir, "lake_good")
    )


STALE_DAYS_SQL = f"""
WITH {STORED_CTE}, {KEPT_CTE}
SELECT * FROM (
    SELECT event_day, run_id, ingestion_ts AS run_ingestion_ts,
        (SELECT max(ingestion_ts) FROM stored s
         WHERE s.event_day = n.event_day) AS stored_ingestion_ts,
        (SELECT count(DISTINCT run_id) FROM kept k WHERE k.event_day = n.event_day) AS runs,
        count(*) AS new_rows
    FROM newest n GROUP BY event_day, run_id, ingestion_ts)
WHERE stored_ingestion_ts IS NULL OR run_ingestion_ts > stored_ingestion_ts
"""


def replay_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    """Preview a partition overwrite: count added, lost, changed and unchanged readings per day."""
    accepted_df = deliveries.get_accepted_rows(*read_deliveries(spark, data_dir))
    return deliveries.preview_overwrite(
        accepted_df, read_dataset(spark, data_dir, "lake_good")
    )


REPLAY_DIFF_SQL = f"""
WITH {STORED_CTE}, {KEPT_CTE},
owners AS (SELECT DISTINCT event_day, run_id FROM newest SEMI JOIN stored USING (event_day)),
was AS (SELECT event_day, station, datatype, eventtime, list_sort(list(DISTINCT value)) AS had
        FROM stored GROUP BY ALL),
now AS (SELECT event_day, station, datatype, eventtime, list_sort(list(DISTINCT value)) AS has
        FROM newest GROUP BY ALL)
SELECT event_day, run_id, count(*) FILTER (had IS NULL) AS added,
    count(*) FILTER (has IS NULL) AS lost, count(*) FILTER (had <> has) AS changed,
    count(*) FILTER (had = has) AS unchanged
FROM was FULL JOIN now USING (event_day, station, datatype, eventtime) JOIN owners USING (event_day)
GROUP BY ALL
"""


def upsert_latest_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert stored rows, then all valid delivered rows, keeping one row per reading key."""
    good_table = create_temp_lake(spark).good.create(GOOD, by_day=True)
    upsert_readings(good_table, read_dataset(spark, data_dir, "lake_good"))
    classified_df = deliveries.classify_runs(*read_deliveries(spark, data_dir))
    upsert_readings(good_table, validation.good_rows(classified_df))
    return good_table.read().select(*READING_KEY, "value", "ingestion_ts", "candidates")


UPSERT_LATEST_READINGS_SQL = f"""
WITH {STORED_CTE}, {KEPT_CTE}
SELECT station, datatype, eventtime, value, ingestion_ts,
    count(*) OVER (PARTITION BY station, datatype, eventtime) AS candidates
FROM (SELECT {GOOD_COLUMNS} FROM stored
      UNION ALL SELECT {GOOD_COLUMNS} FROM delivered WHERE bad_reason IS NULL)
QUALIFY row_number() OVER (PARTITION BY station, datatype, eventtime
                           ORDER BY ingestion_ts DESC, value = 99999, value DESC) = 1
"""
