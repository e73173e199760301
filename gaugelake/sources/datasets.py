"""Readers for source data, lake tables and inventories exported as ``<data_dir>/<name>.parquet``."""

from pyspark.sql import DataFrame, SparkSession

from gaugelake import schemas

DATASETS = {
    "raw_observations": schemas.RUN_OBSERVATION,
    "ingest_runs": schemas.INGEST_RUN,
    "page_requests": schemas.PAGE_REQUEST,
    "landed_pages": schemas.RESPONSE,
    "source_day_counts": schemas.DAY_REPORT,
    "station_areas": schemas.STATION_AREA,
    "field_readings": schemas.FIELD_READING,
    "gauge_inspections": schemas.INSPECTION,
    "lake_good": schemas.GOOD,
    "lake_bad": schemas.BAD,
    "lake_metrics": schemas.METRICS,
    "lake_state": schemas.STATE,
    "table_snapshots": schemas.SNAPSHOT,
    "table_files": schemas.DATA_FILE,
}

FILES_PER_BATCH = 1000


def read_dataset(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the dataset ``name`` from a single Parquet file or a directory of Parquet files."""
    return spark.read.schema(DATASETS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_deliveries(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read the raw observations and their ingest runs."""
    raw = read_dataset(spark, data_dir, "raw_observations")
    return raw, read_dataset(spark, data_dir, "ingest_runs")


def stream_dataset(
    spark: SparkSession,
    data_dir: str,
    name: str,
    files_per_batch: int = FILES_PER_BATCH,
) -> DataFrame:
    """Read the dataset ``name`` as a file stream.

    Spark treats a plain streaming path as a directory, so a glob is used to also match a single file.
    """
    reader = spark.readStream.schema(DATASETS[name]).option(
        "maxFilesPerTrigger", files_per_batch
    )
    return reader.parquet(f"{data_dir}/{{{name}.parquet}}")
