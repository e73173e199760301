"""Queries that validate raw observations and profile validation failures."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.domain import DEFAULT_WINDOW
from gaugelake.operators import deliveries, profiling, validation
from gaugelake.queries.shared_sql import (
    BAD_COLUMNS,
    CHECKED_CTE,
    GOOD_COLUMNS,
    IN_MAY,
    KEPT_CTE,
    STORED_CTE,
)
from gaugelake.queries.workspace import create_temp_lake
from gaugelake.schemas import RUN_OBSERVATION, TEXT, extend_schema
from gaugelake.sources.datasets import read_dataset, read_deliveries


def normalize_good(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the valid rows of all listed runs, conformed to the good table's schema."""
    classified = deliveries.classify_runs(*read_deliveries(spark, data_dir))
    return validation.good_rows(classified).drop("event_day")


NORMALIZE_GOOD_SQL = (
    f"WITH {KEPT_CTE} SELECT {GOOD_COLUMNS} FROM delivered WHERE bad_reason IS NULL"
)


def normalize_bad(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the invalid rows of all listed runs with their raw values and rejection reason."""
    return validation.bad_rows(
        deliveries.classify_runs(*read_deliveries(spark, data_dir))
    )


NORMALIZE_BAD_SQL = (
    f"WITH {KEPT_CTE} SELECT {BAD_COLUMNS} FROM delivered WHERE bad_reason IS NOT NULL"
)


def ingest_window(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count valid raw rows and distinct runs per day of the ingest window, before loading."""
    raw = read_dataset(spark, data_dir, "raw_observations")
    return deliveries.compute_window_coverage(raw, DEFAULT_WINDOW)


INGEST_WINDOW_SQL = f"""
WITH {CHECKED_CTE}
SELECT event_day, count(*) AS good_rows, count(DISTINCT run_id) AS runs
FROM checked WHERE bad_reason IS NULL AND event_day {IN_MAY} GROUP BY event_day
"""


def bad_reason_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each run's rejected rows by the first validation rule they fail."""
    return profiling.compute_reject_rates(
        read_dataset(spark, data_dir, "raw_observations")
    )


BAD_REASON_COUNTS_SQL = f"""
WITH {CHECKED_CTE}
SELECT run_id, bad_reason, count(*) AS rejected_rows,
    100.0 * count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share_pct
FROM checked GROUP BY run_id, bad_reason QUALIFY bad_reason IS NOT NULL
"""


def ingest_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each run's raw row count with its accepted, out-of-window and rejected rows."""
    return deliveries.reconcile_run_counts(*read_deliveries(spark, data_dir))


INGEST_COUNTS_SQL = f"""
WITH {KEPT_CTE}
SELECT r.run_id, count(d.run_id) AS raw_rows, count(bad_reason) AS bad_rows,
    count(*) FILTER (bad_reason IS NULL AND in_window) AS kept_rows,
    count(*) FILTER (bad_reason IS NULL AND NOT in_window) AS outside_rows,
    count(DISTINCT event_day) FILTER (bad_reason IS NULL AND in_window) AS days_touched
FROM ingest_runs r LEFT JOIN delivered d ON d.run_id = r.run_id GROUP BY r.run_id
"""


def out_of_window_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count late or misdated rows outside their run's window and stored rows they could overwrite."""
    raw, runs = read_deliveries(spark, data_dir)
    return deliveries.find_out_of_window_days(
        raw, runs, read_dataset(spark, data_dir, "lake_good")
    )


OUT_OF_WINDOW_ROWS_SQL = f"""
WITH {STORED_CTE}, {KEPT_CTE}
SELECT run_id, event_day,
    (event_day - CASE WHEN event_day < start_day THEN start_day ELSE end_day END)::INT AS days_off,
    count(*) AS stray_rows, count(DISTINCT station) AS stations,
    (SELECT count(*) FROM stored s WHERE s.event_day = d.event_day) AS rows_at_risk
FROM delivered d WHERE bad_reason IS NULL AND NOT in_window
GROUP BY run_id, event_day, start_day, end_day
"""


def rule_violation_combinations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows per combination of failed rules, since ``bad_reason`` only records the first."""
    return profiling.count_violation_combinations(
        read_dataset(spark, data_dir, "raw_observations")
    )


RULE_VIOLATION_COMBINATIONS_SQL = f"""
WITH {CHECKED_CTE}
SELECT eventtime IS NULL AS bad_date, datatype IS NULL AS null_datatype,
    station IS NULL AS null_station, value IS NULL AS null_value,
    coalesce(value < 0, false) AS negative_value,
    count(*) AS row_count, count(DISTINCT station) AS stations
FROM checked GROUP BY ALL
"""


def public_schema_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate against the source's published formats, quarantine failures and count outcomes."""
    raw = read_dataset(spark, data_dir, "raw_observations")
    quarantine = create_temp_lake(spark).table("strict_rejects")
    quarantine.create(extend_schema(RUN_OBSERVATION, bad_reason=TEXT))
    quarantine.append(
        validation.classify(raw, strict=True).where(F.isnotnull("bad_reason"))
    )
    return profiling.count_run_outcomes(raw, quarantine.read())


PUBLIC_SCHEMA_VALIDATION_SQL = f"""
WITH {CHECKED_CTE}
SELECT run_id,
    CASE WHEN bad_reason IS NOT NULL THEN bad_reason
         WHEN datatype NOT IN ('RAIN', 'LEVEL') THEN 'unknown datatype'
         WHEN NOT regexp_full_match(station, 'GAUGE:[0-9]{{8}}') THEN 'malformed station'
         WHEN len(string_split(attributes, ',')) <> 3 THEN 'malformed attributes'
         ELSE 'good' END AS outcome,
    count(*) AS row_count
FROM checked GROUP BY ALL
"""


def attribute_flag_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count total and missing readings per attribute flag and position."""
    return profiling.count_attribute_flags(
        read_dataset(spark, data_dir, "raw_observations")
    )


ATTRIBUTE_FLAG_COUNTS_SQL = """
SELECT flag_position, flag, count(*) AS row_count,
    count(*) FILTER (value = 99999) AS missing_rows, count(DISTINCT station) AS stations
FROM (SELECT station, value, unnest(string_split(attributes, ',')) AS flag,
          generate_subscripts(string_split(attributes, ','), 1)::INT AS flag_position
      FROM raw_observations)
GROUP BY ALL
"""


def unparseable_date_shapes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group unparseable dates by pattern to identify additional formats worth supporting."""
    return profiling.profile_invalid_dates(
        read_dataset(spark, data_dir, "raw_observations")
    )


UNPARSEABLE_DATE_SHAPES_SQL = f"""
WITH {CHECKED_CTE}
SELECT regexp_replace(date, '[0-9]', '9', 'g') AS shape, count(*) AS row_count,
    count(DISTINCT station) AS stations, min(date) AS example
FROM checked WHERE date IS NOT NULL AND eventtime IS NULL GROUP BY shape
"""
