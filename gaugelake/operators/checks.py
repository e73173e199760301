"""Read-only data quality checks for the lake. Most pass by returning no rows."""

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import PLAUSIBLE_RANGE, DayWindow
from gaugelake.functions.measures import (
    is_out_of_range,
    is_missing,
    measured_value,
    percent,
)
from gaugelake.functions.time import window_days_array, event_day
from gaugelake.operators.metrics import with_backlog
from gaugelake.schemas import READING_KEY

PCT_TOLERANCE = 1e-6


def _in_window(window: DayWindow) -> Column:
    return F.col("event_day").between(window.start, window.end)


def _zero_if_null(name: str) -> Column:
    return F.coalesce(name, F.lit(0))


def missing_days(good: DataFrame, window: DayWindow) -> DataFrame:
    """Return days in ``window`` that have no rows, with the previous and next days that do."""
    day = F.col("event_day")
    missing_day = F.col("missing_day")
    days_in_window = F.collect_set(F.when(_in_window(window), day))
    nearest_outside_days = F.array(
        F.max(F.when(day < window.start, day)), F.min(F.when(day > window.end, day))
    )
    present_days = (
        good.select(event_day())
        .distinct()
        .agg(F.concat(days_in_window, nearest_outside_days).alias("present"))
    )
    return present_days.select(
        "present",
        F.explode(F.array_except(window_days_array(window), "present")).alias(
            "missing_day"
        ),
    ).select(
        "missing_day",
        F.array_max(F.filter("present", lambda d: d < missing_day)).alias(
            "previous_day"
        ),
        F.array_min(F.filter("present", lambda d: d > missing_day)).alias("next_day"),
    )


def find_station_gaps(good: DataFrame, window: DayWindow) -> DataFrame:
    """Return the missing day count and longest gap for each station with gaps in ``window``.

    Each station's array holds at most one entry per day of the window, regardless of row count.
    """
    day = F.when(event_day().between(window.start, window.end), event_day())
    present_days = (
        good.select("station", day.alias("day"))
        .distinct()
        .groupBy("station")
        .agg(F.sort_array(F.collect_list("day")).alias("days"))
    )
    gaps = F.zip_with(
        F.array_prepend("days", window.start - timedelta(1)),
        F.array_append("days", window.end + timedelta(1)),
        lambda previous_day, next_day: F.struct(
            (1 - F.datediff(next_day, previous_day)).alias("minus_length"),
            F.date_add(previous_day, 1).alias("start"),
        ),
    )
    days_missing = (len(window.days()) - F.size("days")).cast("bigint")
    return (
        present_days.where(days_missing > 0)
        .withColumn("longest", F.array_min(gaps))
        .select(
            "station",
            days_missing.alias("days_missing"),
            (-F.col("longest.minus_length")).cast("bigint").alias("longest_gap_days"),
            F.col("longest.start").alias("longest_gap_start"),
        )
    )


def get_reported_row_counts(reports: DataFrame) -> DataFrame:
    """Return the source row count per day, summed over each area's latest successful report."""
    return (
        reports.where(F.col("reported_rows").isNotNull())
        .groupBy("area_id", "event_day")
        .agg(F.max(F.struct("reported_at", "reported_rows")).alias("latest"))
        .groupBy("event_day")
        .agg(F.sum("latest.reported_rows").alias("source_rows"))
    )


def find_day_count_mismatches(good: DataFrame, reports: DataFrame) -> DataFrame:
    """Return days whose stored row count differs from the count reported by the source."""
    stored_counts = good.groupBy(event_day()).agg(F.count("*").alias("stored_rows"))
    return (
        get_reported_row_counts(reports)
        .join(stored_counts, "event_day", "full")
        .fillna({"stored_rows": 0})
        .withColumn("difference", F.col("stored_rows") - _zero_if_null("source_rows"))
        .where(F.col("difference") != 0)
    )


def find_weeks_to_reload(good: DataFrame, reports: DataFrame) -> DataFrame:
    """Return, per calendar week, the date range of days with fewer rows than the source reports.

    Ranges do not overlap and are at most a week long, so each can be one chunk of a backfill.
    """
    return (
        find_day_count_mismatches(good, reports)
        .where(F.col("difference") < 0)
        .groupBy(F.trunc("event_day", "week").alias("week_start"))
        .agg(
            F.min("event_day").alias("start_day"),
            F.max("event_day").alias("end_day"),
            F.count("*").alias("short_days"),
            F.count_if(F.col("stored_rows") == 0).alias("empty_days"),
            F.sum(-F.col("difference")).alias("lacking_rows"),
        )
    )


def compute_value_ranges(
    good: DataFrame, bounds: tuple[int, int] = PLAUSIBLE_RANGE
) -> DataFrame:
    """Compute each datatype's min and max measurement and count those outside ``bounds``."""
    low, high = bounds
    measured = measured_value()
    out_of_range_station = F.when(is_out_of_range(bounds), F.col("station"))
    return good.groupBy("datatype").agg(
        F.count_if(is_missing()).alias("missing_rows"),
        F.count(measured).alias("measured_rows"),
        F.min(measured).alias("min_value"),
        F.max(measured).alias("max_value"),
        F.count_if(measured < low).alias("below_range"),
        F.count_if(measured > high).alias("above_range"),
        F.count_distinct(out_of_range_station).alias("stations_outside"),
    )


def compute_watermark_lag(state: DataFrame, good: DataFrame) -> DataFrame:
    """Compute each job's watermark lag relative to the latest load, along with its backlog."""
    lag = F.col("newest_ingestion_ts") - F.col("last_ingestion_ts_ms")
    return with_backlog(state, good).select(
        "job_name",
        "last_ingestion_ts_ms",
        "newest_ingestion_ts",
        lag.alias("lag_ms"),
        F.when(lag > 0, "behind")
        .when(lag < 0, "ahead")
        .otherwise("fresh")
        .alias("status"),
        "pending_rows",
        "pending_days",
    )


def summarize_rejects(bad: DataFrame) -> DataFrame:
    """Return row, station and load counts and the ingestion time range per rejection reason."""
    per_load = bad.groupBy("bad_reason", "station", "ingestion_ts").agg(
        F.count("*").alias("rows")
    )
    return per_load.groupBy("bad_reason").agg(
        F.sum("rows").alias("rejected_rows"),
        F.count_distinct("station").alias("stations"),
        F.count_distinct("ingestion_ts").alias("loads"),
        F.min("ingestion_ts").alias("first_ingestion_ts"),
        F.max("ingestion_ts").alias("last_ingestion_ts"),
    )


def audit_loads(good: DataFrame, bad: DataFrame) -> DataFrame:
    """Count each load's good and bad rows, and the good rows that fail each integrity check."""
    event_time_ms = F.unix_millis("eventtime")
    is_incomplete = (
        F.isnull("eventtime")
        | F.isnull("datatype")
        | F.isnull("station")
        | F.isnull("value")
    )
    violations = {
        "invalid_rows": is_incomplete | (F.col("value") < 0),
        "epoch_mismatches": ~F.col("date_epoch_ms").eqNullSafe(event_time_ms),
        "future_rows": event_time_ms > F.col("ingestion_ts"),
        "blank_rows": (F.trim("station") == "") | (F.trim("datatype") == ""),
    }
    flagged = good.withColumns({"good_rows": F.lit(True), **violations})
    combined = flagged.select("ingestion_ts", "good_rows", *violations).unionByName(
        bad.select("ingestion_ts", F.lit(True).alias("bad_rows")),
        allowMissingColumns=True,
    )
    return combined.groupBy("ingestion_ts").agg(
        *[
            F.count_if(name).alias(name)
            for name in ("good_rows", "bad_rows", *violations)
        ]
    )


def find_duplicate_readings(good: DataFrame) -> DataFrame:
    """Return duplicated reading keys and whether the duplicates differ in value or flags."""
    variants = good.groupBy(*READING_KEY, "attributes_arr").agg(
        F.count("*").alias("copies"),
        F.min("value").alias("low"),
        F.max("value").alias("high"),
    )
    duplicate_kind = (
        F.when(F.min("low") < F.max("high"), "values differ")
        .when(F.count("*") > 1, "flags differ")
        .otherwise("identical")
    )
    return (
        variants.groupBy(READING_KEY)
        .agg(
            F.sum("copies").alias("copies"),
            F.min("low").alias("min_value"),
            F.max("high").alias("max_value"),
            duplicate_kind.alias("kind"),
        )
        .where(F.col("copies") > 1)
    )


def _join_stored_and_expected(
    metrics: DataFrame, good: DataFrame, mark: int
) -> DataFrame:
    stored = metrics.select(
        "station",
        F.col("total_observations").alias("stored_total"),
        F.col("missing_observations").alias("stored_missing"),
        F.col("missing_pct").alias("stored_pct"),
    )
    expected = (
        good.where(F.col("ingestion_ts") <= mark)
        .groupBy("station")
        .agg(
            F.count("*").alias("expected_total"),
            F.count_if(is_missing()).alias("expected_missing"),
        )
    )
    return stored.join(expected, "station", "full")


def _counts_differ() -> Column:
    return (_zero_if_null("stored_total") != _zero_if_null("expected_total")) | (
        _zero_if_null("stored_missing") != _zero_if_null("expected_missing")
    )


def find_inconsistent_metrics(
    metrics: DataFrame, good: DataFrame, mark: int
) -> DataFrame:
    """Return stations whose metrics are internally inconsistent or differ from a recount.

    The recount covers rows ingested at or before the watermark ``mark``.
    """
    total = F.col("stored_total")
    missing = F.col("stored_missing")
    pct_error = F.abs(F.col("stored_pct") - percent(missing, total))
    problem = (
        F.when(total.isNull(), "not in metrics")
        .when(~missing.between(0, total), "impossible counts")
        .when(pct_error > PCT_TOLERANCE, "wrong percentage")
        .when(F.col("expected_total").isNull(), "not in good")
        .when(_counts_differ(), "counts differ")
    )
    comparison = _join_stored_and_expected(metrics, good, mark)
    return comparison.select(
        "station", problem.alias("problem"), *comparison.columns[1:]
    ).where(F.col("problem").isNotNull())


def build_check_report(
    good: DataFrame,
    bad: DataFrame,
    metrics: DataFrame,
    reports: DataFrame,
    mark: int,
    window: DayWindow,
) -> DataFrame:
    """Return one row per check with its failure count. Every check runs even if others fail.

    Four of the six checks share a single daily aggregation of the good table.
    """
    daily_profile = good.groupBy(event_day()).agg(
        F.count("*").alias("stored_rows"),
        F.count_if(is_out_of_range()).alias("implausible"),
        F.count_if(F.col("ingestion_ts") > mark).alias("pending"),
    )
    daily_counts = daily_profile.join(
        get_reported_row_counts(reports.where(_in_window(window))), "event_day", "full"
    )
    has_rows = _in_window(window) & F.col("stored_rows").isNotNull()
    has_count_mismatch = _in_window(window) & (
        _zero_if_null("stored_rows") != _zero_if_null("source_rows")
    )

    def count_failures(df: DataFrame, **counts: Column) -> DataFrame:
        totals = [
            F.coalesce(count, F.lit(0)).alias(name) for name, count in counts.items()
        ]
        return df.agg(*totals).unpivot([], list(counts), "check_name", "failures")

    daily_checks = count_failures(
        daily_counts,
        missing_days=len(window.days()) - F.count_if(has_rows),
        rows_per_day=F.count_if(has_count_mismatch),
        value_range=F.sum("implausible"),
        state_fresh=F.sum("pending"),
    )
    comparison = _join_stored_and_expected(metrics, good, mark)
    return (
        daily_checks.unionByName(count_failures(bad, bad_empty=F.count("*")))
        .unionByName(
            count_failures(comparison, metrics_match=F.count_if(_counts_differ()))
        )
        .withColumn("passed", F.col("failures") == 0)
    )
