"""Impute rainfall at a timestamp from the same station's neighbouring measurements.

Rain comes in bursts of fairly steady intensity. The model is a linear regression of the log
amount on its rolling averages over several centred windows. Errors are roughly symmetric on the
log scale, so the estimate is close to the median, which minimises absolute error. Estimates are
returned alongside the measurements and never overwrite them.
"""

from datetime import date, timedelta

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import GeneralizedLinearRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import PLAUSIBLE_RANGE
from gaugelake.functions.time import MINUTE_MICROS, start_of_day
from gaugelake.operators.rain import RAIN, aggregate_rain_by_timestamp
from gaugelake.operators.series import is_in_own_slice, with_time_slices, sum_between

_SPAN_MINUTES = (20, 60, 180)

# Averages over few neighbours are less reliable, so they are shrunk towards the network's typical
# amount. This is the weight of that prior, as a number of neighbours.
_SHRINKAGE = 0.3

# Log amounts are summed as integers at this scale, so subtracting the current row is exact.
_LOG_SCALE = 10_000

_FEATURES = [
    f"{kind}_{minutes}" for minutes in _SPAN_MINUTES for kind in ("level", "trust")
]


def with_neighbour_features(rainfall: DataFrame) -> DataFrame:
    """Add ``level`` and ``trust`` features for each window size, excluding the current row.

    ``level`` is the shrunk mean log amount of the measured neighbours; ``trust`` is its confidence.
    """
    log_amount = F.coalesce((F.log1p("amount") * _LOG_SCALE).cast("bigint"), F.lit(0))
    max_span_micros = max(_SPAN_MINUTES) * MINUTE_MICROS
    sliced = with_time_slices(
        rainfall, look_back=max_span_micros, look_ahead=max_span_micros
    ).withColumns(
        {"log_amount": log_amount, "known": F.isnotnull("amount").cast("int")}
    )

    def sum_neighbours(name: str, minutes: int) -> Column:
        span_micros = minutes * MINUTE_MICROS
        return sum_between(
            F.col(name), ["station"], -span_micros - 1, span_micros
        ) - F.col(name)

    features = {}
    for minutes in _SPAN_MINUTES:
        weight = sum_neighbours("known", minutes) + _SHRINKAGE
        features[f"level_{minutes}"] = (
            sum_neighbours("log_amount", minutes) / _LOG_SCALE / weight
        )
        features[f"trust_{minutes}"] = 1 - _SHRINKAGE / weight
    with_features = sliced.withColumns(features).where(is_in_own_slice())
    return with_features.select(*rainfall.columns, *_FEATURES)


def _fit_log_amount(training: DataFrame) -> Column:
    """Fit the regression on ``training`` in a single pass and return it as a column expression.

    Falls back to the average over the widest window if there are no usable training rows.
    """
    measured = training.where(
        (F.col("datatype") == RAIN) & F.col("value").between(*PLAUSIBLE_RANGE)
    )
    if measured.isEmpty():
        return F.col(f"level_{max(_SPAN_MINUTES)}")
    examples = with_neighbour_features(
        aggregate_rain_by_timestamp(measured)
    ).withColumn("label", F.log1p("amount"))
    vectors = VectorAssembler(inputCols=_FEATURES, outputCol="features").transform(
        examples
    )
    model = GeneralizedLinearRegression(family="gaussian", regParam=1e-4).fit(vectors)
    weights = zip(_FEATURES, model.coefficients.toArray().tolist(), strict=True)
    return sum(
        (F.col(name) * weight for name, weight in weights), F.lit(model.intercept)
    )


def estimate_rain(good: DataFrame, cutoff: date) -> DataFrame:
    """Train on readings before ``cutoff`` and estimate rainfall for every timestamp from then on.

    Later readings are excluded from training, even as neighbours, so no measurement leaks into
    its own estimate and the measured rows of the result form a valid holdout set.
    """
    event_time = F.col("eventtime")
    log_amount = _fit_log_amount(good.where(event_time < start_of_day(cutoff)))
    low, high = (F.lit(float(bound)) for bound in PLAUSIBLE_RANGE)
    with_lookback = aggregate_rain_by_timestamp(
        good.where(event_time >= start_of_day(cutoff - timedelta(1)))
    )
    return (
        with_neighbour_features(with_lookback)
        .where(event_time >= start_of_day(cutoff))
        .select(
            "station",
            "eventtime",
            F.col("amount").alias("measured"),
            F.least(F.greatest(F.expm1(log_amount), low), high).alias("estimate"),
        )
    )
