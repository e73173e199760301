"""Spark session setup and configuration. Library functions use the caller's session."""

from collections.abc import Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import SparkSession

LOCAL_MEMORY = "4g"

_SETTINGS = {"spark.sql.session.timeZone": "UTC", "spark.ui.enabled": False}

_LOCAL_MODE_SETTINGS = {
    # Opening and listing local files is cheap, so split small inputs across all cores and
    # list directories without launching a Spark job.
    "spark.sql.files.openCostInBytes": 128 * 1024,
    "spark.sql.sources.parallelPartitionDiscovery.threshold": 4096,
    # Jobs are short, so query planning and code generation account for much of the runtime.
    "spark.python.sql.dataFrameDebugging.enabled": False,
    "spark.sql.artifact.isolation.enabled": False,
    "spark.sql.codegen.cache.maxEntries": 1000,
    "spark.ui.showConsoleProgress": False,
}


def session_builder(
    local_cores: int | None = None, local_memory: str = LOCAL_MEMORY
) -> SparkSession.Builder:
    """Return a builder for ``spark-submit``, or for local mode if ``local_cores`` is set."""
    builder = SparkSession.builder.appName("gaugelake").config(map=_SETTINGS)
    if local_cores is None:
        return builder
    sizing = {
        "spark.sql.shuffle.partitions": local_cores,
        "spark.driver.memory": local_memory,
    }
    return builder.master(f"local[{local_cores}]").config(
        map=_LOCAL_MODE_SETTINGS | sizing
    )


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str | int]
) -> Iterator[None]:
    """Temporarily apply tuning settings the session has not set. They must not affect results."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
