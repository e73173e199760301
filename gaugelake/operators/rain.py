"""Rainfall aggregations. Sums exclude missing-value markers, outliers and duplicates."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import PLAUSIBLE_RANGE
from gaugelake.functions.time import HOUR_MICROS, event_day
from gaugelake.operators.series import (
    is_in_own_slice,
    with_time_slices,
    repartition_by_slice,
    sum_between,
    find_consecutive_runs,
)
from gaugelake.sizing import estimate_task_count

RAIN = "RAIN"


def aggregate_rain_by_timestamp(good: DataFrame) -> DataFrame:
    """Return the maximum plausible ``amount`` per station and timestamp, or null if none exists."""
    value = F.col("value")
    return (
        good.where(F.col("datatype") == RAIN)
        .groupBy("station", "eventtime")
        .agg(F.max(F.when(value.between(*PLAUSIBLE_RANGE), value)).alias("amount"))
    )


def daily_rain(good: DataFrame) -> DataFrame:
    """Aggregate rainfall per station and day. Amounts are null if nothing was measured."""
    return (
        aggregate_rain_by_timestamp(good)
        .groupBy("station", event_day())
        .agg(
            F.count("*").alias("instants"),
            F.count_if(F.isnull("amount")).alias("unmeasured"),
            F.sum("amount").alias("total_amount"),
            F.max("amount").alias("max_amount"),
        )
    )


def rain_spells(good: DataFrame, dry_hours: int = 6) -> DataFrame:
    """Sessionise each station's rainfall into events with total and peak hourly amounts.

    A gap of more than ``dry_hours`` starts a new event.
    """
    if dry_hours < 1:
        raise ValueError(
            "events must be at least an hour apart for their hours not to overlap"
        )
    series_keys = ["station"]
    rainfall = aggregate_rain_by_timestamp(
        good.where(F.col("value").between(1, PLAUSIBLE_RANGE[1]))
    )
    amount = F.col("amount")
    tasks = estimate_task_count(good.sparkSession, good.count())
    hourly_sums = (
        repartition_by_slice(
            with_time_slices(rainfall, look_back=HOUR_MICROS), series_keys, tasks
        )
        .withColumn(
            "peak_hour_amount", sum_between(amount, series_keys, -HOUR_MICROS, 0)
        )
        .where(is_in_own_slice())
        .withColumnRenamed("amount", "total_amount")
    )
    measures = {"total_amount": F.sum, "peak_hour_amount": F.max}
    events = find_consecutive_runs(
        hourly_sums,
        series_keys,
        max_gap=dry_hours * HOUR_MICROS,
        measures=measures,
        tasks=tasks,
    )
    return events.drop("next_time")
