"""Flag readings that pass validation but are anomalous for their gauge.

Each gauge's baseline is estimated from its history using medians and other quantiles, which are
robust to the faults themselves. Values are compared on a log scale because rainfall is skewed.
Every fault has a score: 1 is the threshold, and higher is more severe.

The same rules apply to all series. Shorter histories are shrunk more strongly towards their
datatype's baseline, so even short or sparse series can be evaluated.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.domain import PLAUSIBLE_RANGE
from gaugelake.functions.measures import is_missing
from gaugelake.functions.time import event_day
from gaugelake.operators.series import (
    with_time_slices,
    repartition_by_slice,
    find_consecutive_runs,
)
from gaugelake.schemas import READING_KEY
from gaugelake.sizing import override_task_sizing, estimate_task_count
from gaugelake.storage.scratch import materialize

SERIES_KEY = ["station", "datatype"]

# Log values are quantized in steps of 1/256. This gives 5,500 levels across all 32-bit values, so
# exact quantiles need only a small buffer regardless of series size.
_LEVEL_STEPS = 256

# Weight of the datatype prior in a series' estimates, as pseudo-counts of readings or days.
# Gauges differ far more in level than in spread, so the prior on the level is weak.
_PRIOR_READINGS = 20
_PRIOR_READINGS_PER_LEVEL = 1
_PRIOR_DAYS = 10

# Interquartile range of a normal distribution, in standard deviations.
_IQR_IN_SIGMAS = 1.349


@dataclass(frozen=True)
class FaultThresholds:
    """Detection thresholds for each fault type. ``drift_days`` counts only days with readings."""

    spike_spreads: float = 3.5
    stuck_chance: float = 1e-6
    stuck_min_readings: int = 8
    drift_sigmas: float = 5.0
    drift_days: int = 7


def _flag_faults(readings: DataFrame, fault: str, score: Column) -> DataFrame:
    scored = readings.select(
        *READING_KEY, "value", F.lit(fault).alias("fault"), score.alias("score")
    )
    return scored.where(F.col("score") >= 1)


def _quantize_level(level: Column) -> Column:
    return F.floor(level * _LEVEL_STEPS) / _LEVEL_STEPS


def _smoothed_spread(prior_rows: int) -> Column:
    """Shrink a series' ``spread`` towards its datatype's, with a floor of one gauge unit."""
    n_rows = F.col("rows")
    smoothed = (F.col("spread") * n_rows + F.col("usual_spread") * prior_rows) / (
        n_rows + prior_rows
    )
    return F.greatest(
        smoothed, F.log1p(F.exp(-F.col("middle"))), F.lit(1 / _LEVEL_STEPS)
    )


def _with_datatype_baseline(series_stats: DataFrame) -> DataFrame:
    """Add the datatype's ``usual_spread`` and ``middles`` (p50 and p90 of its series' medians)."""
    series_stats = materialize(series_stats)
    baseline = series_stats.groupBy("datatype").agg(
        F.percentile(_quantize_level(F.col("spread")), 0.5, F.col("rows")).alias(
            "usual_spread"
        ),
        F.percentile(_quantize_level(F.col("middle")), [0.5, 0.9]).alias("middles"),
    )
    return series_stats.join(baseline, "datatype")


def _detect_spikes(readings: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Flag readings far above the series median, in units of the spread from p50 to p90.

    A reading above the plausible range is a spike regardless of how widely the series varies
    within that range.
    """
    histogram = readings.groupBy(*SERIES_KEY, "level").agg(
        F.count("*").alias("rows"), F.max("value").alias("value")
    )
    quantiles = F.percentile("level", [0.5, 0.9], F.col("rows"))
    n_rows = F.col("rows")
    series_stats = histogram.groupBy(SERIES_KEY).agg(
        quantiles[0].alias("middle"),
        (quantiles[1] - quantiles[0]).alias("spread"),
        F.sum(n_rows).alias("rows"),
        F.max("value").alias("value"),
    )
    prior_weight = _PRIOR_READINGS_PER_LEVEL / (n_rows + _PRIOR_READINGS_PER_LEVEL)
    baseline_p50 = F.col("middles")[0]
    baseline_p90 = F.col("middles")[1]
    median = (1 - prior_weight) * F.col("middle") + prior_weight * baseline_p50
    # Between-gauge variation adds to the spread to the extent that the level comes from the prior.
    spread = F.hypot(
        _smoothed_spread(_PRIOR_READINGS), prior_weight * (baseline_p90 - baseline_p50)
    )
    implausible_level = F.log1p(F.lit(PLAUSIBLE_RANGE[1] + 1))
    margin = F.least(
        thresholds.spike_spreads * spread,
        F.when(median + spread < implausible_level, implausible_level - median),
    )
    score = (F.log1p("value") - F.col("median")) / F.col("margin")
    spiking_series = materialize(
        _with_datatype_baseline(series_stats)
        .withColumns({"median": median, "margin": margin})
        .where(score >= 1)
        .select(*SERIES_KEY, "median", "margin")
    )
    return _flag_faults(readings.join(spiking_series, SERIES_KEY), "spike", score)


def _detect_stuck_values(
    readings: DataFrame, thresholds: FaultThresholds, n_tasks: int
) -> DataFrame:
    """Flag readings in improbably long runs of the same value.

    Light rainfall values repeat often and heavy ones rarely, so the repeat probability is
    estimated per order of magnitude, leaving out the run being scored. Runs of zero are ignored
    because they indicate dry weather.
    """
    slices = repartition_by_slice(with_time_slices(readings), SERIES_KEY, n_tasks)
    runs = (
        find_consecutive_runs(slices, SERIES_KEY, state="value", tasks=n_tasks)
        .where(F.col("value") > 0)
        .withColumn("octave", F.floor(F.log2("value")))
    )
    runs = materialize(runs.drop("next_time"))
    run_length = F.col("instants")

    def aggregate_repeats(group_key: list[str], output_col: str) -> DataFrame:
        totals = F.struct(
            F.sum(run_length - 1).alias("repeats"), F.sum(run_length).alias("readings")
        )
        return runs.groupBy(group_key).agg(totals.alias(output_col))

    def estimate_repeat_prob(totals: Column, prior: Column) -> Column:
        n_repeats = totals.repeats - (run_length - 1)
        n_readings = totals.readings - run_length
        return (n_repeats + prior * _PRIOR_READINGS) / (n_readings + _PRIOR_READINGS)

    gauge_key = [*SERIES_KEY, "octave"]
    network_key = ["datatype", "octave"]
    repeat_prob = estimate_repeat_prob(
        F.col("own"), estimate_repeat_prob(F.col("network"), F.lit(0.5))
    )
    stuck_runs = materialize(
        runs.where(run_length >= thresholds.stuck_min_readings)
        .join(aggregate_repeats(gauge_key, "own"), gauge_key)
        .join(aggregate_repeats(network_key, "network"), network_key)
        .withColumn(
            "score",
            (run_length - 1) * F.ln(repeat_prob) / F.ln(F.lit(thresholds.stuck_chance)),
        )
        .where(F.col("score") >= 1)
        .select(*SERIES_KEY, "first_time", "last_time", "score")
    )
    return _flag_faults(
        _match_instants_to_runs(readings, stuck_runs), "stuck", F.col("run.score")
    )


def _match_instants_to_runs(readings: DataFrame, runs: DataFrame) -> DataFrame:
    """Return the readings that fall within one of their series' ``runs``, with that ``run``.

    Runs and readings are unioned and ordered by time per series and day to avoid a range join.
    """
    series_day_key = [*SERIES_KEY, "event_day"]
    run_starts = runs.select(
        *SERIES_KEY,
        F.explode(F.sequence(event_day("first_time"), event_day("last_time"))).alias(
            "event_day"
        ),
        F.col("first_time").alias("eventtime"),
        F.struct("last_time", "score").alias("run"),
    )
    latest_run = F.max("run").over(
        Window.partitionBy(series_day_key).orderBy("eventtime")
    )
    return (
        readings.join(run_starts, series_day_key, "left_semi")
        .unionByName(run_starts, allowMissingColumns=True)
        .withColumn("run", latest_run)
        .where(F.isnotnull("value") & (F.col("eventtime") <= F.col("run.last_time")))
    )


def _detect_drift(readings: DataFrame, thresholds: FaultThresholds) -> DataFrame:
    """Flag readings on days whose level and rolling median both deviate from the series baseline.

    Using the rolling median prevents a single storm from counting as drift. The window includes
    only days on which the gauge reported, regardless of the gaps between them.
    """
    level = F.col("day_level")
    half_window = thresholds.drift_days // 2
    window = (
        Window.partitionBy(SERIES_KEY)
        .orderBy("event_day")
        .rowsBetween(-half_window, half_window)
    )
    by_day = readings.groupBy(*SERIES_KEY, "event_day")
    daily_levels = materialize(by_day.agg(F.median("level").alias("day_level")))
    quartiles = F.percentile(level, [0.25, 0.5, 0.75])
    series_stats = daily_levels.groupBy(SERIES_KEY).agg(
        F.count("*").alias("rows"),
        quartiles[1].alias("middle"),
        ((quartiles[2] - quartiles[0]) / _IQR_IN_SIGMAS).alias("spread"),
    )
    sigma = _smoothed_spread(_PRIOR_DAYS)
    median = F.col("middle")
    window_size = F.size("nearby")
    lower, upper = (
        F.get("nearby", ((window_size - offset) / 2).cast("int")) - median
        for offset in (1, 0)
    )
    # In even-sized windows, use the middle value closer to the baseline so drift needs a majority.
    shift = F.greatest(lower, F.lit(0)) + F.least(upper, F.lit(0))
    drifting_days = materialize(
        daily_levels.withColumn(
            "nearby", F.sort_array(F.collect_list(level).over(window))
        )
        .join(_with_datatype_baseline(series_stats), SERIES_KEY)
        .where((level - median) * F.signum(shift) > 2 * sigma)
        .withColumn(
            "score",
            F.abs(shift) * F.sqrt(window_size) / sigma / thresholds.drift_sigmas,
        )
        .where(F.col("score") >= 1)
        .select(*SERIES_KEY, "event_day", "score")
    )
    return _flag_faults(
        readings.join(drifting_days, [*SERIES_KEY, "event_day"]),
        "drift",
        F.col("score"),
    )


def get_measured_instants(valid_df: DataFrame) -> DataFrame:
    """Return the maximum non-missing, non-negative value for each series and timestamp."""
    measured = valid_df.where(~is_missing() & (F.col("value") >= 0))
    return measured.groupBy(READING_KEY).agg(F.max("value").alias("value"))


def detect_suspect_readings(
    valid_df: DataFrame, thresholds: FaultThresholds | None = None
) -> DataFrame:
    """Return one row per reading and ``fault`` ('spike', 'stuck' or 'drift'), with its ``score``.

    Each detector first materializes the few affected series or days, so Spark can usually join
    them to their readings without shuffling the full dataset. The task count scales with the
    number of readings to keep task size bounded.
    """
    thresholds = thresholds or FaultThresholds()
    level = _quantize_level(F.log1p("value"))
    n_tasks = estimate_task_count(valid_df.sparkSession, valid_df.count())
    with override_task_sizing(valid_df.sparkSession, n_tasks):
        measured = materialize(get_measured_instants(valid_df))
        readings = measured.select("*", event_day(), level.alias("level"))
        return materialize(
            _detect_spikes(readings, thresholds)
            .unionByName(_detect_stuck_values(readings, thresholds, n_tasks))
            .unionByName(_detect_drift(readings, thresholds))
        )
