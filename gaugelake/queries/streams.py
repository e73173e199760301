"""Queries that stream a dataset to completion into a temporary lake and return the results."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.functions.measures import is_missing
from gaugelake.operators.validation import outcome_totals, with_eventtime
from gaugelake.plans.initialise import create_tables
from gaugelake.queries.shared_sql import (
    CHECKED_CTE,
    COUNTS_AND_PCT,
    KEPT_CTE,
    RECORDS_CTE,
    STORED_CTE,
)
from gaugelake.queries.workspace import create_temp_lake
from gaugelake.sources.datasets import read_dataset, stream_dataset
from gaugelake.streaming import monitors, observations, pages
from gaugelake.streaming.sink import run_available_now


def stream_ingest_pages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest a stream of landed pages and return the stored row counts per accepted page."""
    lake = create_tables(create_temp_lake(spark))
    run_available_now(
        pages.ingest_landing(stream_dataset(spark, data_dir, "landed_pages"), lake)
    )
    return pages.page_totals(lake)


STREAM_INGEST_PAGES_SQL = f"""
WITH {RECORDS_CTE}
SELECT request_id, page_offset, page_id, count(record_no) - count(bad_reason) AS good_rows,
    count(*) FILTER (bad_reason IS NULL AND value = 99999) AS missing_rows,
    count(bad_reason) AS bad_rows
FROM counted LEFT JOIN judged USING (request_id, page_offset, page_id) GROUP BY ALL
"""


def stream_validate_route(spark: SparkSession, data_dir: str) -> DataFrame:
    """Route streamed raw rows to the good and bad tables and return daily totals per outcome."""
    lake = create_tables(create_temp_lake(spark))
    run_available_now(
        observations.route(stream_dataset(spark, data_dir, "raw_observations"), lake)
    )
    totals = outcome_totals(
        lake.good.read(), with_eventtime(lake.bad.read()), by="event_day"
    )
    return totals.select("outcome", "event_day", "row_count", "value_sum")


STREAM_VALIDATE_ROUTE_SQL = f"""
WITH {CHECKED_CTE}
SELECT coalesce(bad_reason, 'good') AS outcome, event_day, count(*) AS row_count,
    sum(value)::BIGINT AS value_sum
FROM checked GROUP BY ALL
"""


def stream_day_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Keep the latest of the interleaved runs for each day and summarise each day partition."""
    lake = create_tables(create_temp_lake(spark))
    raw = stream_dataset(spark, data_dir, "raw_observations")
    run_available_now(
        observations.keep_latest_runs(
            raw, read_dataset(spark, data_dir, "ingest_runs"), lake
        )
    )
    return (
        lake.good.read()
        .groupBy("event_day", "run_id")
        .agg(
            F.count("*").alias("row_count"),
            F.count_if(is_missing()).alias("missing_rows"),
            F.count_distinct("station").alias("stations"),
        )
    )


STREAM_DAY_OVERWRITE_SQL = f"""
WITH {KEPT_CTE}
SELECT event_day, run_id, count(*) AS row_count, count(*) FILTER (value = 99999) AS missing_rows,
    count(DISTINCT station) AS stations
FROM newest GROUP BY ALL
"""


def stream_dedupe_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return valid observations, deduplicated across retries and replays."""
    lake = create_temp_lake(spark)
    run_available_now(
        observations.pass_on_once(
            stream_dataset(spark, data_dir, "raw_observations"), lake
        )
    )
    return observations.distinct_table(lake).read().drop("event_day")


STREAM_DEDUPE_READINGS_SQL = f"""
WITH {CHECKED_CTE}
SELECT DISTINCT eventtime, datatype, station, attributes, value
FROM checked WHERE bad_reason IS NULL
"""


def stream_missing_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Incrementally compute each station's missing-reading rate from a stream of accepted rows."""
    lake = create_temp_lake(spark)
    run_available_now(
        monitors.track_stations(stream_dataset(spark, data_dir, "lake_good"), lake)
    )
    return monitors.read_live_metrics(lake)


STREAM_MISSING_METRICS_SQL = f"""
SELECT station, {COUNTS_AND_PCT}, max(ingestion_ts) AS max_ingestion_ts
FROM lake_good GROUP BY station
"""


def stream_hourly_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the network-wide missing-reading rate per event-time hour, with an alert flag."""
    lake = create_temp_lake(spark)
    run_available_now(
        monitors.track_hours(stream_dataset(spark, data_dir, "raw_observations"), lake)
    )
    return monitors.read_hourly_missing(lake)


STREAM_HOURLY_MISSING_SQL = f"""
WITH {CHECKED_CTE}
SELECT date_trunc('hour', eventtime) AS hour_start, datatype, {COUNTS_AND_PCT},
    total_observations >= 10 AND 10 * missing_observations >= total_observations AS alert
FROM checked WHERE bad_reason IS NULL GROUP BY hour_start, datatype
"""


def stream_station_status(spark: SparkSession, data_dir: str) -> DataFrame:
    """Track each station's status: ok, outage (sending only missing readings) or silent."""
    lake = create_temp_lake(spark)
    run_available_now(
        monitors.track_status(stream_dataset(spark, data_dir, "lake_good"), lake)
    )
    return monitors.read_station_status(lake)


STREAM_STATION_STATUS_SQL = f"""
WITH {STORED_CTE}
SELECT *, CASE WHEN last_seen + INTERVAL 72 HOUR < max(last_seen) OVER () THEN 'silent'
               WHEN last_measured IS DISTINCT FROM last_seen THEN 'outage' ELSE 'ok' END AS status
FROM (SELECT station, max(eventtime) AS last_seen,
          max(eventtime) FILTER (value <> 99999) AS last_measured,
          last(value ORDER BY eventtime, value) FILTER (value <> 99999) AS last_value
      FROM stored WHERE epoch_us(eventtime) <= ingestion_ts::HUGEINT * 1000 GROUP BY station)
"""
