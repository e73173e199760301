"""Temporary lakes used by the built-in queries to run their jobs."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators.metrics import get_watermark
from gaugelake.sources.datasets import read_dataset
from gaugelake.storage.lake import Lake
from gaugelake.storage.scratch import create_scratch_folder

# 2010-06-08T00:00:00Z. Jobs on a temporary lake use this fixed run time for reproducible results.
RUN_TIME_MS = 1_275_955_200_000

# A job added alongside the existing ones to demonstrate how a new job's state is initialised.
SECOND_JOB = "station_missing_v2"


def create_temp_lake(spark: SparkSession) -> Lake:
    """Create an empty lake that is deleted when the application exits."""
    return Lake(spark, (create_scratch_folder(spark, "work") / "lake").path)


def create_lake_from_datasets(
    spark: SparkSession, data_dir: str, *datasets: str
) -> Lake:
    """Create a temporary lake seeded from the given exported datasets, such as ``lake_good``."""
    lake = create_temp_lake(spark)
    tables = {
        "lake_good": lake.good,
        "lake_bad": lake.bad,
        "lake_metrics": lake.metrics,
        "lake_state": lake.state,
    }
    for name in datasets:
        table = tables[name]
        table.create_from(
            read_dataset(spark, data_dir, name), by_day=table is lake.good
        )
    return lake


def metrics_with_watermark(lake: Lake) -> DataFrame:
    """Return the current metrics table with the metrics job's stored watermark as a column."""
    watermark = F.lit(get_watermark(lake.state.read())).cast("bigint")
    return lake.metrics.read().withColumn("last_ingestion_ts_ms", watermark)
