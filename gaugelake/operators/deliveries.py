"""Determine which rows ingest runs deliver and accept, and how they would affect stored days.

A run accepts the good rows inside its own window. Runs are ordered by ingestion time and then by
id, and each day is overwritten by the latest run that has accepted rows for it.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import DayWindow
from gaugelake.functions.time import event_day
from gaugelake.operators.validation import classify, good_rows, select_routing_columns
from gaugelake.schemas import READING_KEY

RUN_ORDER = ["ingestion_ts", "run_id"]


def _in_run_window() -> Column:
    return F.col("event_day").between(F.col("start_day"), F.col("end_day"))


def filter_raw_by_window(raw: DataFrame, window: DayWindow) -> DataFrame:
    """Return raw rows whose unparsed date string falls in ``window``.

    Valid date strings sort chronologically, so Parquet can skip row groups on this filter.
    """
    return raw.where(
        F.col("date").between(f"{window.start}T00:00:00", f"{window.end}T23:59:59")
    )


def compute_window_coverage(raw: DataFrame, window: DayWindow) -> DataFrame:
    """Count the good rows, and the distinct runs that delivered them, per day in ``window``."""
    return (
        classify(filter_raw_by_window(raw, window))
        .where(F.col("bad_reason").isNull())
        .groupBy("event_day")
        .agg(F.count("*").alias("good_rows"), F.count_distinct("run_id").alias("runs"))
    )


def classify_runs(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Classify the raw rows of ``runs``, adding each run's ingestion time and window."""
    return classify(raw.join(runs, "run_id"))


def get_accepted_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return each run's normalised, in-window good rows, with ``event_day`` and ``run_id``."""
    return good_rows(classify_runs(raw, runs).where(_in_run_window()), "run_id")


def get_accepted_and_rejected_rows(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the classified rows that each run writes to the good or bad table, with ``run_id``."""
    should_store = F.col("bad_reason").isNotNull() | _in_run_window()
    return select_routing_columns(
        classify_runs(raw, runs).where(should_store), "run_id"
    )


def get_latest_run_per_day(accepted: DataFrame) -> DataFrame:
    """Return each day's latest run in ``accepted``, its row count, and the day's number of runs."""
    per_run = accepted.groupBy("event_day", *RUN_ORDER).agg(
        F.count("*").alias("new_rows")
    )
    return (
        per_run.groupBy("event_day")
        .agg(
            F.max(F.struct(*RUN_ORDER, "new_rows")).alias("newest"),
            F.count("*").alias("runs"),
        )
        .select("event_day", "newest.*", "runs")
    )


def filter_to_latest_runs(accepted: DataFrame, latest_runs: DataFrame) -> DataFrame:
    """Keep only the accepted rows from each day's latest run.

    ``latest_runs`` has one row per day and years have four digits, which bounds the broadcast size.
    Broadcasting avoids a shuffle by day, which a single large day would skew.
    """
    join_key = ["event_day", "run_id"]
    return accepted.join(
        F.broadcast(latest_runs.select(join_key)), join_key, "left_semi"
    )


def apply_day_overwrites(accepted: DataFrame) -> DataFrame:
    """Return the accepted rows that remain after every run overwrites its days in order."""
    return filter_to_latest_runs(accepted, get_latest_run_per_day(accepted))


def reconcile_run_counts(raw: DataFrame, runs: DataFrame) -> DataFrame:
    """Count the raw, rejected, accepted and out-of-window rows for every run in ``runs``."""
    is_valid = F.col("bad_reason").isNull()
    per_day = (
        classify(raw)
        .groupBy("run_id", F.when(is_valid, F.col("event_day")).alias("event_day"))
        .agg(F.count("*").alias("rows"))
    )

    def count_rows_where(condition: Column) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("rows"))), F.lit(0))

    return (
        runs.join(per_day, "run_id", "left")
        .groupBy("run_id")
        .agg(
            count_rows_where(F.lit(True)).alias("raw_rows"),
            count_rows_where(F.col("event_day").isNull()).alias("bad_rows"),
            count_rows_where(_in_run_window()).alias("kept_rows"),
            count_rows_where(~_in_run_window()).alias("outside_rows"),
            F.count_if(_in_run_window()).alias("days_touched"),
        )
    )


def find_out_of_window_days(
    raw: DataFrame, runs: DataFrame, good: DataFrame
) -> DataFrame:
    """Return days where a run has good rows outside its window, with each day's stored row count.

    If written unfiltered, a few out-of-window rows would overwrite a complete day partition.
    """
    day = F.col("event_day")
    nearest_in_window = F.when(day < F.col("start_day"), F.col("start_day")).otherwise(
        F.col("end_day")
    )
    out_of_window = (
        classify_runs(raw, runs)
        .where(F.col("bad_reason").isNull() & ~_in_run_window())
        .groupBy(
            "run_id", "event_day", F.datediff(day, nearest_in_window).alias("days_off")
        )
        .agg(
            F.count("*").alias("stray_rows"),
            F.count_distinct("station").alias("stations"),
        )
    )
    stored_counts = good.groupBy(event_day()).agg(F.count("*").alias("rows_at_risk"))
    return (
        out_of_window.join(stored_counts, "event_day", "left")
        .fillna({"rows_at_risk": 0})
        .select(*out_of_window.columns, "rows_at_risk")
    )


def find_stale_days(accepted: DataFrame, good: DataFrame) -> DataFrame:
    """Return days that are not stored yet or whose latest run is newer than all stored rows."""
    stored = good.groupBy(event_day()).agg(
        F.max("ingestion_ts").alias("stored_ingestion_ts")
    )
    stored_ts = F.col("stored_ingestion_ts")
    return (
        get_latest_run_per_day(accepted)
        .join(stored, "event_day", "left")
        .where(stored_ts.isNull() | (F.col("ingestion_ts") > stored_ts))
        .select(
            "event_day",
            "run_id",
            F.col("ingestion_ts").alias("run_ingestion_ts"),
            "stored_ingestion_ts",
            "runs",
            "new_rows",
        )
    )


def preview_overwrite(accepted: DataFrame, good: DataFrame) -> DataFrame:
    """Count added, lost, changed and unchanged readings per stored day that a run would overwrite.

    A reading is unchanged if each of its values occurs in both the new and the stored data. Two
    aggregations check this, which avoids collecting a reading's values into an array.
    """
    stored = good.select("*", event_day())
    # One row per day, so it is safe to broadcast, as in `filter_to_latest_runs`.
    latest_runs = F.broadcast(
        get_latest_run_per_day(accepted)
        .join(stored.select("event_day").distinct(), "event_day", "left_semi")
        .select("event_day", F.col("run_id").alias("owner"))
    )
    compare_columns = [*READING_KEY, "value", "owner"]
    new = accepted.join(latest_runs, "event_day").where(
        F.col("run_id") == F.col("owner")
    )
    old = stored.join(latest_runs, "event_day")
    combined = new.select(*compare_columns, F.lit(True).alias("is_new")).unionByName(
        old.select(*compare_columns, F.lit(False).alias("is_new"))
    )
    in_new, in_old = F.col("in_new"), F.col("in_old")
    per_value = combined.groupBy(compare_columns).agg(
        F.bool_or("is_new").alias("in_new"), F.bool_or(~F.col("is_new")).alias("in_old")
    )
    per_reading = per_value.groupBy(*READING_KEY, "owner").agg(
        F.bool_or(in_new).alias("in_new"),
        F.bool_or(in_old).alias("in_old"),
        F.bool_and(in_new & in_old).alias("same"),
    )
    return per_reading.groupBy(event_day(), F.col("owner").alias("run_id")).agg(
        F.count_if(~in_old).alias("added"),
        F.count_if(~in_new).alias("lost"),
        F.count_if(in_new & in_old & ~F.col("same")).alias("changed"),
        F.count_if("same").alias("unchanged"),
    )
