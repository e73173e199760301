"""Scratch storage that is shared by all executors and survives executor loss."""

import tempfile

from pyspark.sql import DataFrame, SparkSession

from gaugelake.session import default_settings
from gaugelake.storage.location import Location

# Split skewed join partitions even if that adds a shuffle downstream.
_SKEW_JOIN_SETTINGS = {"spark.sql.adaptive.forceOptimizeSkewedJoin": "true"}


def create_scratch_folder(spark: SparkSession, purpose: str) -> Location:
    """A new folder below ``spark.checkpoint.dir`` that lasts until the application ends."""
    return Location(spark, _shared_folder(spark)).new_temporary_folder(
        f"gaugelake-{purpose}"
    )


def materialize(df: DataFrame) -> DataFrame:
    """Truncate the lineage of ``df`` by writing it to scratch storage and reading it back.

    Unlike a cache, the copy survives executor loss. Spark can also use its actual size,
    rather than an estimate, to decide whether to broadcast it.
    """
    spark = df.sparkSession
    target = create_scratch_folder(spark, "rows") / "parquet"
    with default_settings(spark, _SKEW_JOIN_SETTINGS):
        df.write.parquet(target.path)
    return spark.read.schema(df.schema).parquet(target.path)


def _shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            "set spark.checkpoint.dir to a folder that all executors can reach"
        )
    return f"file://{tempfile.gettempdir()}"
