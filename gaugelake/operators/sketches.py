"""Approximate aggregates from mergeable sketches, which shuffle only kilobytes per group."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.measures import is_missing
from gaugelake.functions.time import event_day, event_month

# 2**14 HyperLogLog registers give a standard error of 0.8%.
_LOG2_REGISTERS = 14

# The relative rank error is at most 1 / _RANK_ACCURACY.
_RANK_ACCURACY = 10_000

_QUANTILES = {"p50": 0.5, "p95": 0.95, "p99": 0.99}


def active_stations(good: DataFrame) -> DataFrame:
    """Estimate distinct stations per day and, by merging daily sketches, per trailing week."""
    # Hash the station name first because the sketch ignores empty strings.
    sketch = F.hll_sketch_agg(F.xxhash64("station"), _LOG2_REGISTERS)
    daily_sketches = good.groupBy(event_day().alias("day")).agg(
        F.count("*").alias("rows"), sketch.alias("sketch")
    )
    is_same_day = F.col("days_later") == 0
    return (
        daily_sketches.withColumn(
            "days_later", F.explode(F.sequence(F.lit(0), F.lit(6)))
        )
        .groupBy(F.date_add("day", "days_later").alias("event_day"))
        .agg(
            F.max(F.when(is_same_day, F.col("rows"))).alias("row_count"),
            F.max(F.when(is_same_day, F.hll_sketch_estimate("sketch"))).alias(
                "stations_day"
            ),
            F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("stations_week"),
        )
        .where(F.col("row_count").isNotNull())
    )


def value_quantiles(good: DataFrame) -> DataFrame:
    """Return exact min/max and approximate quantiles of measured values per datatype and month."""
    quantiles = F.percentile_approx("value", list(_QUANTILES.values()), _RANK_ACCURACY)
    return (
        good.where(~is_missing())
        .groupBy("datatype", event_month())
        .agg(
            F.count("*").alias("measured_rows"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            *[quantiles[index].alias(name) for index, name in enumerate(_QUANTILES)],
        )
    )
