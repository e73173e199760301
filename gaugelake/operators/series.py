"""Order-dependent time series operations that avoid sorting a whole series in one task.

Readings can be heavily skewed towards one station, so no window here covers all of a station's
rows. Each series is split into slices of one UTC day, which are processed independently and then
merged. Inputs must have at most one row per series and ``eventtime``.
"""

from collections.abc import Callable, Mapping

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from gaugelake.functions.time import to_epoch_day


def with_time_slices(
    df: DataFrame, look_back: int = 0, look_ahead: int = 0
) -> DataFrame:
    """Add the time in epoch ``micros`` and the ``slice`` in which the row is processed.

    With ``look_back`` or ``look_ahead`` (in microseconds), rows near midnight are replicated to
    the adjacent slice as window context. Filter on `is_in_own_slice` afterwards to drop the copies.
    """
    micros = F.col("micros")
    slice_id = to_epoch_day(micros)
    if look_back or look_ahead:
        slice_id = F.explode(
            F.sequence(
                to_epoch_day(micros - look_ahead), to_epoch_day(micros + look_back)
            )
        )
    return df.withColumn("micros", F.unix_micros("eventtime")).withColumn(
        "slice", slice_id
    )


def is_in_own_slice() -> Column:
    """Return a predicate that excludes the copies `with_time_slices` adds to adjacent slices."""
    return F.col("slice") == to_epoch_day(F.col("micros"))


def repartition_by_slice(
    df: DataFrame, series_keys: list[str], tasks: int
) -> DataFrame:
    """Repartition the output of `with_time_slices` so `slice_window` needs no further shuffle."""
    return df.repartition(tasks, *series_keys, "slice")


def slice_window(series_keys: list[str]) -> WindowSpec:
    """Return a window partitioned by series and slice, ordered by time."""
    return Window.partitionBy(*series_keys, "slice").orderBy("micros")


def sum_between(value: Column, series_keys: list[str], start: int, end: int) -> Column:
    """Sum ``value`` over ``(start, end]``, given as microsecond offsets from each row's time.

    Spark recomputes a sliding frame for every row. Subtracting two cumulative sums gives the
    same result for integers in linear time, regardless of how often a station reports.
    """

    def cumulative_sum(offset: int) -> Column:
        window = slice_window(series_keys).rangeBetween(
            Window.unboundedPreceding, offset
        )
        return F.coalesce(F.sum(value).over(window), F.lit(0))

    return cumulative_sum(end) - cumulative_sum(start)


def find_consecutive_runs(
    df: DataFrame,
    series_keys: list[str],
    state: str | None = None,
    max_gap: int | None = None,
    measures: Mapping[str, Callable[[str], Column]] | None = None,
    tasks: int | None = None,
) -> DataFrame:
    """Split each series from `with_time_slices` into maximal consecutive runs (gaps and islands).

    A run ends when the ``state`` column changes, or before a gap of more than ``max_gap``
    microseconds. Each run has its series keys and state, ``first_time``, ``last_time``,
    ``instants`` (the row count) and ``next_time`` (the first timestamp after the run).
    ``measures`` maps additional columns to aggregate functions that can be reapplied to their
    own partial results, such as sum or max.

    Partial runs are first found within each slice. Only those at a slice boundary can continue
    in another slice, so at most two per day share the window partition that merges them. There
    may be as many partial runs as input rows, so use the same number of ``tasks`` for the merge
    as for `repartition_by_slice`.
    """
    state_cols = [state] if state else []
    agg_funcs = {
        "first_time": F.min,
        "last_time": F.max,
        "instants": F.sum,
        **(measures or {}),
    }
    agg_exprs = [agg_func(name).alias(name) for name, agg_func in agg_funcs.items()]

    def continues_run(window: WindowSpec) -> Column:
        gap = F.unix_micros("first_time") - F.unix_micros(
            F.lag("last_time").over(window)
        )
        is_contiguous = gap.isNotNull()
        if max_gap is not None:
            is_contiguous &= gap <= max_gap
        if state:
            is_contiguous &= F.col(state).eqNullSafe(F.lag(state).over(window))
        return is_contiguous

    def run_number(window: WindowSpec) -> Column:
        return F.count_if(~F.col("joins")).over(
            window.rowsBetween(Window.unboundedPreceding, 0)
        )

    day_window = slice_window(series_keys)
    time = F.col("eventtime")
    partial_runs = (
        df.withColumns({"first_time": time, "last_time": time, "instants": F.lit(1)})
        .withColumns(
            {
                "joins": continues_run(day_window),
                "opens_slice": F.row_number().over(day_window) == 1,
                "next_time": F.lead(time).over(day_window),
            }
        )
        .withColumn("piece", run_number(day_window))
        .groupBy(*series_keys, "slice", "piece", *state_cols)
        .agg(
            *agg_exprs,
            F.max("next_time").alias("next_time"),
            F.bool_or("opens_slice").alias("opens_slice"),
            F.bool_or(F.isnull("next_time")).alias("closes_slice"),
        )
    )

    is_first = F.col("opens_slice")
    is_last = F.col("closes_slice")
    merge_window = Window.partitionBy(*series_keys, "lane").orderBy("first_time")
    next_time = F.when(is_last, F.lead("first_time").over(merge_window)).otherwise(
        F.col("next_time")
    )
    keyed_runs = partial_runs.withColumn(
        "lane", F.when(~is_first & ~is_last, F.col("slice"))
    )
    if tasks:
        keyed_runs = keyed_runs.repartition(tasks, *series_keys, "lane")
    return (
        keyed_runs.withColumns(
            {"joins": is_first & continues_run(merge_window), "next_time": next_time}
        )
        .withColumn("run", run_number(merge_window))
        .groupBy(*series_keys, "lane", "run", *state_cols)
        .agg(*agg_exprs, F.max_by("next_time", "last_time").alias("next_time"))
        .drop("lane", "run")
    )
