"""Row-based task sizing that keeps task size stable as the input grows.

Spark sizes tasks by compressed bytes. Readings compress so well that one task can receive many
millions of rows, so sorts and aggregations need gigabytes of memory or spill to disk. Those
stages derive their task count from the row count instead.
"""

from contextlib import AbstractContextManager
from math import ceil

from pyspark.sql import SparkSession

from gaugelake.session import default_settings

ROWS_PER_TASK = 500_000

# Below this row count, a separate task or output file is not worth the overhead.
_MIN_ROWS_PER_TASK = 10_000


def estimate_task_count(spark: SparkSession, rows: int) -> int:
    """Estimate a task count that uses the available cores, with at most `ROWS_PER_TASK` rows each."""
    parallelism = min(spark.sparkContext.defaultParallelism, rows // _MIN_ROWS_PER_TASK)
    return max(ceil(rows / ROWS_PER_TASK), parallelism, 1)


def override_task_sizing(
    spark: SparkSession, tasks: int
) -> AbstractContextManager[None]:
    """Temporarily tune Spark's automatic scan and shuffle partitioning to match ``tasks``."""
    num_partitions = max(tasks, int(spark.conf.get("spark.sql.shuffle.partitions")))
    settings = {
        "spark.sql.files.minPartitionNum": tasks,
        "spark.sql.adaptive.coalescePartitions.initialPartitionNum": num_partitions,
        # Approximate shuffle size of `ROWS_PER_TASK` readings.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "8m",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16m",
    }
    return default_settings(spark, settings)
