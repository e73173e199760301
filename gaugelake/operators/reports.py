"""Missing-data reports for gauge maintainers."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.measures import (
    is_missing,
    missing_pct,
    observation_counts,
    percent,
    sum_observation_counts,
)
from gaugelake.functions.time import event_day, event_month
from gaugelake.operators.series import (
    slice_window,
    with_time_slices,
    repartition_by_slice,
    find_consecutive_runs,
)
from gaugelake.schemas import READING_KEY
from gaugelake.sizing import estimate_task_count


def missing_cube(good: DataFrame) -> DataFrame:
    """Aggregate missing data by day, by datatype, by both and overall. Null marks a subtotal.

    Observations are pre-aggregated per station, so only those counts are expanded into the four
    grouping sets.
    """
    dimensions = ["event_day", "datatype"]
    station_counts = good.groupBy(event_day(), "datatype", "station").agg(
        *observation_counts()
    )
    groupings = [
        [*keys, "station"] for keys in (dimensions, dimensions[:1], dimensions[1:], [])
    ]
    return (
        station_counts.groupingSets(groupings, *dimensions, "station")
        .agg(*sum_observation_counts())
        .groupBy(dimensions)
        .agg(
            *sum_observation_counts(),
            F.count("*").alias("stations"),
            F.count_if(F.col("missing_observations") > 0).alias("affected_stations"),
        )
        .select(
            *dimensions,
            "total_observations",
            "missing_observations",
            missing_pct(),
            "stations",
            "affected_stations",
        )
    )


def weekly_trend(good: DataFrame) -> DataFrame:
    """Return missing rates per station and day for the trailing seven days and the seven before.

    The window runs over daily aggregates, so high-volume stations do not cause skew.
    """
    station_window = Window.partitionBy("station").orderBy(F.unix_date("event_day"))

    def sum_over_week(prefix: str, weeks_back: int = 0) -> Column:
        end = -7 * weeks_back
        return F.sum(f"{prefix}_observations").over(
            station_window.rangeBetween(end - 6, end)
        )

    daily_counts = good.groupBy("station", event_day()).agg(*observation_counts())
    return daily_counts.select(
        "station",
        "event_day",
        sum_over_week("total").alias("week_total"),
        sum_over_week("missing").alias("week_missing"),
        sum_over_week("total", 1).alias("previous_total"),
        sum_over_week("missing", 1).alias("previous_missing"),
    ).select(
        "station",
        "event_day",
        "week_total",
        "week_missing",
        percent(F.col("week_missing"), F.col("week_total")).alias("week_pct"),
        percent(F.col("previous_missing"), F.col("previous_total")).alias(
            "previous_week_pct"
        ),
    )


def monthly_ranking(good: DataFrame, top_n: int = 10, min_rows: int = 20) -> DataFrame:
    """Return each month's ``top_n`` stations by missing rate, requiring at least ``min_rows``."""
    rank_window = Window.partitionBy("month_start").orderBy(
        F.desc("missing_pct"), F.desc("missing_observations"), "station"
    )
    eligible = (
        good.groupBy(event_month(), "station")
        .agg(*observation_counts())
        .where(
            (F.col("total_observations") >= min_rows)
            & (F.col("missing_observations") > 0)
        )
        .select("*", missing_pct())
    )
    return eligible.select(
        "month_start",
        F.row_number().over(rank_window).alias("place"),
        *eligible.columns[1:],
    ).where(F.col("place") <= top_n)


def outages(good: DataFrame) -> DataFrame:
    """Find runs of consecutive timestamps with only missing values, per station and datatype.

    Only the first in a run of non-missing readings can end an outage, so the rest are filtered
    out early.
    """
    series_keys = ["station", "datatype"]
    readings = good.groupBy(READING_KEY).agg(F.bool_and(is_missing()).alias("missing"))
    is_relevant = F.col("missing") | F.lag("missing", default=True).over(
        slice_window(series_keys)
    )
    tasks = estimate_task_count(good.sparkSession, good.count())
    partitioned = repartition_by_slice(with_time_slices(readings), series_keys, tasks)
    filtered = partitioned.withColumn("telling", is_relevant).where("telling")
    return (
        find_consecutive_runs(filtered, series_keys, state="missing", tasks=tasks)
        .where("missing")
        .drop("missing")
        .withColumnRenamed("next_time", "recovered_at")
    )


def scorecard(good: DataFrame, bad: DataFrame) -> DataFrame:
    """Return accepted, missing and rejected row counts and the usable percentage per station."""
    accepted = good.groupBy("station").agg(
        F.count("*").alias("good_rows"),
        F.count_if(is_missing()).alias("missing_rows"),
        F.max(F.when(~is_missing(), F.col("eventtime"))).alias("last_measured_at"),
    )
    rejected = (
        bad.where(F.col("station").isNotNull())
        .groupBy("station", "bad_reason")
        .agg(F.count("*").alias("rows"))
        .groupBy("station")
        .agg(
            F.sum("rows").alias("rejected_rows"),
            F.min(F.struct(-F.col("rows"), "bad_reason")).bad_reason.alias(
                "top_reason"
            ),
        )
    )
    count_cols = ["good_rows", "missing_rows", "rejected_rows"]
    good_rows, missing_rows, rejected_rows = map(F.col, count_cols)
    usable_pct = percent(good_rows - missing_rows, good_rows + rejected_rows).alias(
        "usable_pct"
    )
    return (
        accepted.join(rejected, "station", "full")
        .fillna(0, count_cols)
        .select("station", *count_cols, usable_pct, "top_reason", "last_measured_at")
    )
