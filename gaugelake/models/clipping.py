"""Estimate each series' plausible range by iteratively removing outliers (sigma clipping).

Clipping runs on value histograms rather than raw readings. Each pass trims only the tails, so
the retained values are described by an interval. Nearly all series have a few hundred distinct
values and are fully clipped within a single row. Higher-cardinality series use the same rule,
with one distributed aggregation per pass.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import let
from gaugelake.functions.measures import is_missing
from gaugelake.storage.scratch import materialize

SERIES_KEY = ["station", "datatype"]

_CLIP_RESULT_COLUMNS = ["rounds", "kept_rows", "low_value", "high_value", "mean_value"]


@dataclass(frozen=True)
class ClippingConfig:
    """Sigma-clipping parameters and the limit on distinct values collected into a single row."""

    sigmas: float = 3.5
    tolerance: float = 1e-6
    max_passes: int = 10
    values_per_row: int = 4096

    def keeps(self, value: Column, mean: Column, variance: Column) -> Column:
        """Return whether ``value`` is within the clipping bounds for this mean and variance."""
        return F.abs(value - mean) - self.sigmas * F.sqrt(variance) <= self.tolerance


def compute_clipped_bounds(
    valid_df: DataFrame, config: ClippingConfig | None = None
) -> DataFrame:
    """Return the range and mean of the sigma-clipped measurements per station and datatype."""
    config = config or ClippingConfig()
    histogram = materialize(
        valid_df.where(~is_missing())
        .groupBy(*SERIES_KEY, "value")
        .agg(F.count("*").alias("rows"))
    )
    high_cardinality = materialize(
        histogram.groupBy(SERIES_KEY)
        .count()
        .where(F.col("count") > config.values_per_row)
        .drop("count")
    )
    clipped = _clip_in_arrays(
        histogram.join(high_cardinality, SERIES_KEY, "left_anti"), config
    )
    if not high_cardinality.isEmpty():
        clipped = clipped.unionByName(
            _clip_iteratively(histogram.join(high_cardinality, SERIES_KEY), config)
        )
    dropped_rows = (F.col("all_rows") - F.col("kept_rows")).alias("dropped_rows")
    return clipped.select(
        *SERIES_KEY, *_CLIP_RESULT_COLUMNS[:2], dropped_rows, *_CLIP_RESULT_COLUMNS[2:]
    )


def _clip_in_arrays(histogram: DataFrame, config: ClippingConfig) -> DataFrame:
    def count_rows(bins: Column) -> Column:
        return F.aggregate(
            bins, F.lit(0).cast("bigint"), lambda acc, item: acc + item.rows
        )

    def weighted_mean(
        bins: Column, transform: Callable[[Column], Column] = lambda value: value
    ) -> Column:
        def add_bin(acc: Column, item: Column) -> Column:
            return acc + transform(item.value.cast("double")) * item.rows

        return F.aggregate(bins, F.lit(0.0), add_bin) / count_rows(bins)

    def remove_outliers(bins: Column) -> Column:
        def filter_bins(mean: Column) -> Column:
            variance = weighted_mean(
                bins, lambda value: (value - mean) * (value - mean)
            )
            return let(
                variance,
                lambda v: F.filter(bins, lambda b: config.keeps(b.value, mean, v)),
            )

        return let(weighted_mean(bins), filter_bins)

    def clip_once(state: Column, passes_done: Column) -> Column:
        def update_state(inliers: Column) -> Column:
            was_trimmed = (F.size(inliers) < F.size(state.bins)).cast("int")
            return F.struct(
                inliers.alias("bins"), (state.rounds + was_trimmed).alias("rounds")
            )

        has_converged = state.rounds < passes_done
        return F.when(has_converged, state).otherwise(
            let(remove_outliers(state.bins), update_state)
        )

    initial_state = F.struct(
        F.sort_array(F.collect_list(F.struct("value", "rows"))).alias("bins"),
        F.lit(0).alias("rounds"),
    )
    passes = F.sequence(F.lit(0), F.lit(config.max_passes - 1))
    bins = F.col("end.bins")
    return (
        histogram.groupBy(SERIES_KEY)
        .agg(
            F.sum("rows").alias("all_rows"),
            F.aggregate(passes, initial_state, clip_once).alias("end"),
        )
        .select(
            *SERIES_KEY,
            "all_rows",
            "end.rounds",
            count_rows(bins).alias("kept_rows"),
            F.array_min(bins.value).alias("low_value"),
            F.array_max(bins.value).alias("high_value"),
            weighted_mean(bins).alias("mean_value"),
        )
    )


def _moments() -> list[Column]:
    """Return aggregate expressions for the row count, range, mean and variance of histogram bins.

    Sums are exact and are centred before the cast to double. This avoids catastrophic
    cancellation when the values are large and their spread is small.
    """
    value = F.col("value").cast("decimal(10, 0)")
    rows = F.col("rows").cast("decimal(15, 0)")
    count = F.sum(rows)
    total = F.sum(value * rows)
    sum_squares = F.sum(value * value * rows)
    centre = F.call_function("div", total, count)
    remainder = total - centre * count
    offset = remainder.cast("double") / count
    variance = (sum_squares - centre * (total + remainder)).cast(
        "double"
    ) / count - offset * offset
    return [
        F.sum("rows").alias("kept_rows"),
        F.min("value").alias("low_value"),
        F.max("value").alias("high_value"),
        (centre + offset).alias("mean_value"),
        F.greatest(variance, F.lit(0.0)).alias("variance"),
    ]


def _clip_iteratively(histogram: DataFrame, config: ClippingConfig) -> DataFrame:
    histogram = materialize(histogram)
    state = materialize(
        histogram.groupBy(SERIES_KEY).agg(
            F.sum("rows").alias("all_rows"), F.lit(0).alias("rounds"), *_moments()
        )
    )
    value = F.col("value")
    is_inlier = value.between(F.col("low_value"), F.col("high_value")) & config.keeps(
        value, F.col("mean_value"), F.col("variance")
    )
    was_trimmed = (F.col("kept_rows") < F.col("rows_before")).cast("int")
    for passes_done in range(1, config.max_passes + 1):
        state = materialize(
            histogram.join(state, SERIES_KEY)
            .where(is_inlier)
            .groupBy(
                *SERIES_KEY,
                "all_rows",
                "rounds",
                F.col("kept_rows").alias("rows_before"),
            )
            .agg(*_moments())
            .withColumn("rounds", F.col("rounds") + was_trimmed)
            .drop("rows_before")
        )
        if state.where(F.col("rounds") == passes_done).isEmpty():
            break
    return state.select(*SERIES_KEY, "all_rows", *_CLIP_RESULT_COLUMNS)
