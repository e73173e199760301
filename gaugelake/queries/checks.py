"""Data quality and reconciliation queries for a lake."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake.domain import DEFAULT_WINDOW
from gaugelake.operators import checks
from gaugelake.operators.metrics import get_watermark
from gaugelake.queries.shared_sql import IN_MAY, WATERMARK, MAY_DAYS_CTE, STORED_CTE
from gaugelake.sources.datasets import read_dataset


def check_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days in the ingest window that have no rows."""
    return checks.missing_days(
        read_dataset(spark, data_dir, "lake_good"), DEFAULT_WINDOW
    )


CHECK_MISSING_DAYS_SQL = f"""
WITH {STORED_CTE}, {MAY_DAYS_CTE}
SELECT event_day AS missing_day,
    (SELECT max(event_day) FROM stored s WHERE s.event_day < may.event_day) AS previous_day,
    (SELECT min(event_day) FROM stored s WHERE s.event_day > may.event_day) AS next_day
FROM may ANTI JOIN stored USING (event_day)
"""


def check_station_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each station's missing days in the ingest window and find its longest gap."""
    return checks.find_station_gaps(
        read_dataset(spark, data_dir, "lake_good"), DEFAULT_WINDOW
    )


CHECK_STATION_MISSING_DAYS_SQL = f"""
WITH {STORED_CTE}, {MAY_DAYS_CTE},
expected AS (
    SELECT station, unnest((SELECT list(event_day) FROM may)) AS event_day
    FROM (SELECT DISTINCT station FROM stored)),
gaps AS (
    SELECT station, count(*) AS days, min(event_day) AS first_day
    FROM (SELECT *, day(event_day) - row_number() OVER (PARTITION BY station ORDER BY event_day) gap
          FROM expected ANTI JOIN stored USING (station, event_day))
    GROUP BY station, gap)
SELECT station, sum(days)::BIGINT AS days_missing, max(days) AS longest_gap_days,
    first(first_day ORDER BY days DESC, first_day) AS longest_gap_start
FROM gaps GROUP BY station
"""


def check_rows_per_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find days whose stored row count differs from the count reported by the source."""
    return checks.find_day_count_mismatches(
        read_dataset(spark, data_dir, "lake_good"),
        read_dataset(spark, data_dir, "source_day_counts"),
    )


CHECK_ROWS_PER_DAY_SQL = f"""
WITH {STORED_CTE},
claims AS (
    SELECT event_day, sum(reported_rows)::BIGINT AS source_rows
    FROM (FROM source_day_counts WHERE reported_rows IS NOT NULL
          QUALIFY row_number() OVER (
              PARTITION BY area_id, event_day ORDER BY reported_at DESC, reported_rows DESC) = 1)
    GROUP BY event_day)
SELECT event_day, source_rows, count(station) AS stored_rows,
    stored_rows - coalesce(source_rows, 0) AS difference
FROM claims FULL JOIN stored USING (event_day)
GROUP BY event_day, source_rows HAVING difference <> 0
"""


def reload_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Plan weekly reload ranges for days with fewer rows than the source reports."""
    return checks.find_weeks_to_reload(
        read_dataset(spark, data_dir, "lake_good"),
        read_dataset(spark, data_dir, "source_day_counts"),
    )


RELOAD_PLAN_SQL = f"""
SELECT date_trunc('week', event_day)::DATE AS week_start, min(event_day) AS start_day,
    max(event_day) AS end_day, count(*) AS short_days,
    count(*) FILTER (stored_rows = 0) AS empty_days,
    sum(source_rows - stored_rows)::BIGINT AS lacking_rows
FROM ({CHECK_ROWS_PER_DAY_SQL}) WHERE stored_rows < source_rows GROUP BY week_start
"""


def check_value_range(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check stored measurements against the plausible range, grouped by datatype."""
    return checks.compute_value_ranges(read_dataset(spark, data_dir, "lake_good"))


CHECK_VALUE_RANGE_SQL = """
SELECT datatype, count(*) - count(measured) AS missing_rows, count(measured) AS measured_rows,
    min(measured) AS min_value, max(measured) AS max_value,
    count(*) FILTER (measured < 0) AS below_range, count(*) FILTER (measured > 400) AS above_range,
    count(DISTINCT station) FILTER (measured NOT BETWEEN 0 AND 400) AS stations_outside
FROM (SELECT *, nullif(value, 99999) AS measured FROM lake_good) GROUP BY datatype
"""


def check_state_fresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check whether each job's watermark is up to date with the good table."""
    return checks.compute_watermark_lag(
        read_dataset(spark, data_dir, "lake_state"),
        read_dataset(spark, data_dir, "lake_good"),
    )


CHECK_STATE_FRESH_SQL = f"""
WITH {STORED_CTE},
jobs AS (
    SELECT job_name, last_ingestion_ts_ms,
        (SELECT coalesce(max(ingestion_ts), 0) FROM stored) AS newest_ingestion_ts
    FROM lake_state)
SELECT *, newest_ingestion_ts - last_ingestion_ts_ms AS lag_ms,
    CASE sign(lag_ms) WHEN 0 THEN 'fresh' WHEN 1 THEN 'behind' ELSE 'ahead' END AS status,
    (SELECT count(*) FROM stored WHERE ingestion_ts > last_ingestion_ts_ms) AS pending_rows,
    (SELECT count(DISTINCT event_day) FROM stored
     WHERE ingestion_ts > last_ingestion_ts_ms) AS pending_days
FROM jobs
"""


def check_bad_empty(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize the bad table by reject reason; an empty result means the check passes."""
    return checks.summarize_rejects(read_dataset(spark, data_dir, "lake_bad"))


CHECK_BAD_EMPTY_SQL = """
SELECT bad_reason, count(*) AS rejected_rows, count(DISTINCT station) AS stations,
    count(DISTINCT ingestion_ts) AS loads, min(ingestion_ts) AS first_ingestion_ts,
    max(ingestion_ts) AS last_ingestion_ts
FROM lake_bad GROUP BY bad_reason
"""


def check_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each load's stored good rows are complete and consistently normalised."""
    return checks.audit_loads(
        read_dataset(spark, data_dir, "lake_good"),
        read_dataset(spark, data_dir, "lake_bad"),
    )


CHECK_INGEST_SQL = """
WITH good AS (SELECT *, floor(epoch_us(eventtime) / 1000)::BIGINT AS millis FROM lake_good),
bad AS (SELECT ingestion_ts, count(*) AS rejects FROM lake_bad GROUP BY ingestion_ts)
SELECT ingestion_ts, count(station) AS good_rows, coalesce(max(rejects), 0) AS bad_rows,
    count(*) FILTER (value < 0) AS invalid_rows,
    count(*) FILTER (date_epoch_ms <> millis) AS epoch_mismatches,
    count(*) FILTER (millis > ingestion_ts) AS future_rows,
    count(*) FILTER (replace(station, ' ', '') = '' OR replace(datatype, ' ', '') = '')
        AS blank_rows
FROM good FULL JOIN bad USING (ingestion_ts) GROUP BY ingestion_ts
"""


def check_duplicate_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate readings and classify them as identical or conflicting."""
    return checks.find_duplicate_readings(read_dataset(spark, data_dir, "lake_good"))


CHECK_DUPLICATE_READINGS_SQL = f"""
WITH {STORED_CTE}
SELECT station, datatype, eventtime, count(*) AS copies, min(value) AS min_value,
    max(value) AS max_value,
    CASE WHEN count(DISTINCT value) > 1 THEN 'values differ'
         WHEN count(DISTINCT [attributes_arr]) > 1 THEN 'flags differ' ELSE 'identical' END AS kind
FROM stored GROUP BY station, datatype, eventtime HAVING copies > 1
"""


def check_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find stations whose stored metrics differ from a recompute or are internally inconsistent."""
    return checks.find_inconsistent_metrics(
        read_dataset(spark, data_dir, "lake_metrics"),
        read_dataset(spark, data_dir, "lake_good"),
        get_watermark(read_dataset(spark, data_dir, "lake_state")),
    )


_STORED_AND_EXPECTED = f"""(
    SELECT station, total_observations AS stored_total, missing_observations AS stored_missing,
        missing_pct AS stored_pct, expected_total, expected_missing
    FROM lake_metrics FULL JOIN (
        SELECT station, count(*) AS expected_total,
            count(*) FILTER (value = 99999) AS expected_missing
        FROM lake_good WHERE ingestion_ts <= {WATERMARK} GROUP BY station) USING (station))"""

CHECK_METRICS_SQL = f"""
SELECT station,
    CASE WHEN stored_total IS NULL THEN 'not in metrics'
         WHEN stored_missing < 0 OR stored_missing > stored_total THEN 'impossible counts'
         WHEN abs(stored_pct - coalesce(100.0 * stored_missing / nullif(stored_total, 0), 0)) > 1e-6
             THEN 'wrong percentage'
         WHEN expected_total IS NULL THEN 'not in good'
         WHEN stored_total <> expected_total OR stored_missing <> expected_missing
             THEN 'counts differ' END AS problem,
    * EXCLUDE (station)
FROM {_STORED_AND_EXPECTED} WHERE problem IS NOT NULL
"""


def check_suite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all post-load sanity checks and return a single pass/fail report."""
    return checks.build_check_report(
        good=read_dataset(spark, data_dir, "lake_good"),
        bad=read_dataset(spark, data_dir, "lake_bad"),
        metrics=read_dataset(spark, data_dir, "lake_metrics"),
        reports=read_dataset(spark, data_dir, "source_day_counts"),
        mark=get_watermark(read_dataset(spark, data_dir, "lake_state")),
        window=DEFAULT_WINDOW,
    )


CHECK_SUITE_SQL = f"""
SELECT *, failures = 0 AS passed FROM (
    SELECT 'missing_days' AS check_name, count(*) AS failures FROM ({CHECK_MISSING_DAYS_SQL})
    UNION ALL SELECT 'rows_per_day', count(*) FROM ({CHECK_ROWS_PER_DAY_SQL})
        WHERE event_day {IN_MAY}
    UNION ALL SELECT 'value_range', count(*) FROM lake_good
        WHERE value NOT BETWEEN 0 AND 400 AND value <> 99999
    UNION ALL SELECT 'state_fresh', count(*) FROM lake_good WHERE ingestion_ts > {WATERMARK}
    UNION ALL SELECT 'bad_empty', count(*) FROM lake_bad
    UNION ALL SELECT 'metrics_match', count(*) FROM {_STORED_AND_EXPECTED}
        WHERE coalesce(stored_total, 0) <> coalesce(expected_total, 0)
            OR coalesce(stored_missing, 0) <> coalesce(expected_missing, 0))
"""
