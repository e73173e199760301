"""Queries that report on missing data and on rainfall."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.operators import rain, reports, sketches
from gaugelake.queries.shared_sql import COUNTS, COUNTS_AND_PCT, STORED_CTE
from gaugelake.sources.datasets import read_dataset


def missing_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate missing readings by day and datatype, with subtotals and a grand total."""
    return reports.missing_cube(read_dataset(spark, data_dir, "lake_good"))


MISSING_ROLLUP_SQL = f"""
WITH {STORED_CTE}
SELECT event_day, datatype, {COUNTS_AND_PCT}, count(DISTINCT station) AS stations,
    count(DISTINCT station) FILTER (value = 99999) AS affected_stations
FROM stored GROUP BY CUBE (event_day, datatype) HAVING count(*) > 0
"""


def rolling_missing_pct(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each station's rolling seven-day missing percentage with the previous week's."""
    return reports.weekly_trend(read_dataset(spark, data_dir, "lake_good"))


ROLLING_MISSING_PCT_SQL = f"""
WITH {STORED_CTE},
days AS (SELECT station, event_day, {COUNTS} FROM stored GROUP BY ALL),
lookback AS (
    SELECT d.station, d.event_day, d.event_day - e.event_day < 7 AS recent,
        e.total_observations AS total, e.missing_observations AS missing
    FROM days d JOIN days e ON e.station = d.station AND d.event_day - e.event_day BETWEEN 0 AND 13)
SELECT station, event_day, (sum(total) FILTER (recent))::BIGINT AS week_total,
    (sum(missing) FILTER (recent))::BIGINT AS week_missing,
    100.0 * week_missing / week_total AS week_pct,
    100.0 * sum(missing) FILTER (NOT recent) / sum(total) FILTER (NOT recent) AS previous_week_pct
FROM lookback GROUP BY station, event_day
"""


def worst_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten stations with the highest percentage of missing readings in each month."""
    return reports.monthly_ranking(read_dataset(spark, data_dir, "lake_good"))


WORST_STATIONS_SQL = f"""
WITH {STORED_CTE}
SELECT month_start, row_number() OVER (PARTITION BY month_start
        ORDER BY missing_pct DESC, missing_observations DESC, station)::INT AS place,
    * EXCLUDE (month_start)
FROM (SELECT date_trunc('month', event_day)::DATE AS month_start, station, {COUNTS_AND_PCT}
      FROM stored GROUP BY ALL)
WHERE total_observations >= 20 AND missing_observations > 0 QUALIFY place <= 10
"""


def missing_streaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find outages (consecutive missing readings) and recovery times per station and datatype."""
    return reports.outages(read_dataset(spark, data_dir, "lake_good"))


MISSING_STREAKS_SQL = f"""
WITH {STORED_CTE},
instants AS (
    SELECT station, datatype, eventtime, bool_and(value = 99999) AS missing
    FROM stored GROUP BY ALL)
SELECT station, datatype, min(eventtime) AS first_time, max(eventtime) AS last_time,
    count(*) AS instants, recovered_at
FROM (SELECT *, min(eventtime) FILTER (NOT missing) OVER (
          PARTITION BY station, datatype ORDER BY eventtime DESC) AS recovered_at
      FROM instants)
WHERE missing GROUP BY station, datatype, recovered_at
"""


def station_scorecard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build a data quality scorecard of accepted, missing and rejected rows per station."""
    return reports.scorecard(
        read_dataset(spark, data_dir, "lake_good"),
        read_dataset(spark, data_dir, "lake_bad"),
    )


STATION_SCORECARD_SQL = f"""
WITH {STORED_CTE},
rejects AS (
    SELECT station, sum(n)::BIGINT AS rejected, first(bad_reason ORDER BY n DESC, bad_reason) AS top
    FROM (SELECT station, bad_reason, count(*) AS n FROM lake_bad GROUP BY ALL)
    WHERE station IS NOT NULL GROUP BY station)
SELECT station, count(value) AS good_rows, count(*) FILTER (value = 99999) AS missing_rows,
    coalesce(rejected, 0) AS rejected_rows,
    100.0 * (good_rows - missing_rows) / (good_rows + rejected_rows) AS usable_pct,
    top AS top_reason, max(eventtime) FILTER (value <> 99999) AS last_measured_at
FROM stored FULL JOIN rejects USING (station) GROUP BY station, rejected, top
"""


def station_daily_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sum daily rainfall per station, excluding missing-value sentinels, spikes and duplicates."""
    return rain.daily_rain(read_dataset(spark, data_dir, "lake_good"))


STATION_DAILY_RAIN_SQL = f"""
WITH {STORED_CTE}
SELECT station, event_day, count(*) AS instants, count(*) - count(amount) AS unmeasured,
    sum(amount)::BIGINT AS total_amount, max(amount) AS max_amount
FROM (SELECT station, event_day, eventtime, max(value) FILTER (value BETWEEN 0 AND 400) AS amount
      FROM stored WHERE datatype = 'RAIN' GROUP BY ALL)
GROUP BY ALL
"""


def rain_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each station's rain events with their total and peak hourly rainfall."""
    return rain.rain_spells(read_dataset(spark, data_dir, "lake_good"))


RAIN_EVENTS_SQL = f"""
WITH {STORED_CTE},
wet AS (
    SELECT station, eventtime, max(value) AS amount FROM stored
    WHERE datatype = 'RAIN' AND value BETWEEN 1 AND 400 GROUP BY ALL),
marked AS (
    SELECT *, coalesce(eventtime - lag(eventtime) OVER along > INTERVAL 6 HOUR, true) AS starts,
        sum(amount) OVER (along RANGE 3599999999 PRECEDING) AS hour_amount
    FROM wet WINDOW along AS (PARTITION BY station ORDER BY epoch_us(eventtime)))
SELECT station, min(eventtime) AS first_time, max(eventtime) AS last_time, count(*) AS instants,
    sum(amount)::BIGINT AS total_amount, max(hour_amount)::BIGINT AS peak_hour_amount
FROM (SELECT *, sum(starts::INT) OVER (PARTITION BY station ORDER BY eventtime) AS event
      FROM marked)
GROUP BY station, event
"""


def approx_active_stations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate distinct stations per day and trailing week to detect coverage loss cheaply."""
    return sketches.active_stations(read_dataset(spark, data_dir, "lake_good"))


def approx_value_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate value quantiles per datatype and month to help choose plausible bounds."""
    return sketches.value_quantiles(read_dataset(spark, data_dir, "lake_good"))
