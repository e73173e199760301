"""Missing-value and range checks, and the aggregates built on them."""

from pyspark.sql import Column
from pyspark.sql import functions as F

from gaugelake.domain import MISSING_VALUE, PLAUSIBLE_RANGE


def is_missing() -> Column:
    """Check whether the value equals the missing-value sentinel. Larger values are measurements."""
    return F.col("value") == MISSING_VALUE


def measured_value() -> Column:
    """Return the value, or null if it is the missing-value sentinel."""
    return F.when(~is_missing(), F.col("value"))


def is_out_of_range(bounds: tuple[int, int] = PLAUSIBLE_RANGE) -> Column:
    """Check whether the value is outside ``bounds``, excluding the missing-value sentinel."""
    return ~is_missing() & ~F.col("value").between(*bounds)


def percent(part: Column, total: Column) -> Column:
    """Return ``part`` as an unrounded percentage of ``total``, or 0 if ``total`` is 0."""
    return F.when(total == 0, 0.0).otherwise(part * 100.0 / total)


def observation_counts() -> list[Column]:
    """Return aggregate expressions that count total and missing observations."""
    return [
        F.count("*").alias("total_observations"),
        F.count_if(is_missing()).alias("missing_observations"),
    ]


def sum_observation_counts() -> list[Column]:
    """Return aggregate expressions that roll up finer-grained `observation_counts`."""
    return [
        F.sum(name).alias(name)
        for name in ("total_observations", "missing_observations")
    ]


def missing_pct() -> Column:
    """Compute the percentage of missing observations from the `observation_counts` columns."""
    return percent(F.col("missing_observations"), F.col("total_observations")).alias(
        "missing_pct"
    )
