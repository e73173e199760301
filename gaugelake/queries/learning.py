"""Statistical and machine learning queries over the stored observations."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from gaugelake.models.clipping import compute_clipped_bounds
from gaugelake.models.clusters import cluster_stations
from gaugelake.models.faults import detect_suspect_readings
from gaugelake.models.imputation import estimate_rain
from gaugelake.models.inspections import evaluate_fault_detection
from gaugelake.models.missing_days import forecast_missing_days
from gaugelake.sources.datasets import read_dataset

# Models train on days before this cutoff and predict days on or after it.
TRAINING_CUT = date(2010, 5, 1)


def value_bounds_by_clipping(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute plausible value bounds per station and datatype by iterative sigma clipping."""
    return compute_clipped_bounds(read_dataset(spark, data_dir, "lake_good"))


VALUE_BOUNDS_BY_CLIPPING_SQL = """
WITH RECURSIVE survivors AS (
    SELECT station, datatype, value, 0 AS passes FROM lake_good WHERE value <> 99999
    UNION ALL
    SELECT station, datatype, value, passes + 1 FROM survivors WHERE passes < 10
    WINDOW series AS (PARTITION BY station, datatype)
    QUALIFY abs(value - avg(value) OVER series) - 3.5 * stddev_pop(value) OVER series <= 1e-6),
stages AS (
    SELECT station, datatype, passes, count(*) AS n, min(value) AS low, max(value) AS high,
        avg(value) AS mean
    FROM survivors GROUP BY ALL)
SELECT station, datatype, (count(DISTINCT n) - 1)::INT AS rounds, min(n) AS kept_rows,
    max(n) - min(n) AS dropped_rows, max(low) AS low_value, min(high) AS high_value,
    arg_max(mean, passes) AS mean_value
FROM stages GROUP BY station, datatype
"""


def station_quality_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster stations into four groups by their missing-value and reject rates."""
    return cluster_stations(
        read_dataset(spark, data_dir, "lake_good"),
        read_dataset(spark, data_dir, "lake_bad"),
    )


def predict_missing_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the probability of missing readings per station-day from the cutoff on, with actuals."""
    return forecast_missing_days(
        read_dataset(spark, data_dir, "lake_good"), TRAINING_CUT
    )


def impute_missing_rain(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each rainfall reading from the cutoff on, alongside any measured value."""
    return estimate_rain(read_dataset(spark, data_dir, "lake_good"), TRAINING_CUT)


def detect_faulty_readings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect valid readings that suggest a spiking, stuck or drifting gauge."""
    return detect_suspect_readings(read_dataset(spark, data_dir, "lake_good"))


def score_fault_detection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the fault detector's precision and recall on field-inspected gauges."""
    readings = read_dataset(spark, data_dir, "field_readings")
    inspections = read_dataset(spark, data_dir, "gauge_inspections")
    return evaluate_fault_detection(
        readings, detect_suspect_readings(readings), inspections
    )
