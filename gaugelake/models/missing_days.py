"""Forecast from a station's history whether it will report missing readings on a given day.

Outages last for days, so the strongest predictor is whether the station's last reading was
missing. That signal decays over time, leaving the station's historical failure rate.
"""

from datetime import date

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.functions.measures import is_missing
from gaugelake.functions.time import event_day
from gaugelake.storage.scratch import materialize

# Each station's failure rate is smoothed with a prior of this many failure-free days.
_PRIOR_DAYS = 5

_EXAMPLE_COLUMNS = ["station", "event_day", "had_missing"]


def build_station_day_examples(good: DataFrame) -> DataFrame:
    """Build one example per station and day, labelled with ``had_missing``.

    The features in ``signs`` are computed from earlier days only.
    """
    last_missing_time = F.max(F.when(is_missing(), F.col("eventtime")))
    station_days = good.groupBy("station", event_day()).agg(
        F.bool_or(is_missing()).alias("had_missing"),
        last_missing_time.eqNullSafe(F.max("eventtime")).alias("ended_missing"),
    )
    station_window = Window.partitionBy("station").orderBy("event_day")
    history_window = station_window.rowsBetween(Window.unboundedPreceding, -1)

    def lag_feature(name: str, offset: int = 1) -> Column:
        return F.lag(name, offset, False).over(station_window).cast("double")

    days_since_previous = F.datediff(
        "event_day", F.lag("event_day").over(station_window)
    )
    recency = F.coalesce(1 / F.sqrt(days_since_previous), F.lit(0.0))
    smoothed_day_count = F.count("*").over(history_window) + _PRIOR_DAYS
    features = F.array(
        lag_feature("ended_missing"),
        lag_feature("ended_missing") * recency,
        lag_feature("had_missing"),
        lag_feature("had_missing") * recency,
        lag_feature("had_missing", 2),
        F.count_if("had_missing").over(history_window) / smoothed_day_count,
        _PRIOR_DAYS / smoothed_day_count,
    )
    return station_days.select(*_EXAMPLE_COLUMNS, features.alias("signs"))


def forecast_missing_days(good: DataFrame, cutoff: date) -> DataFrame:
    """Fit a logistic regression on examples before ``cutoff`` and score those on or after it.

    Every probability defaults to 0.5 if there are no training examples.
    """
    examples = materialize(build_station_day_examples(good)).withColumn(
        "features", array_to_vector("signs")
    )
    training = examples.where(F.col("event_day") < cutoff)
    holdout = examples.where(F.col("event_day") >= cutoff)
    if training.isEmpty():
        return holdout.select(*_EXAMPLE_COLUMNS, F.lit(0.5).alias("probability"))
    estimator = LogisticRegression(family="binomial", regParam=1e-3, tol=1e-4)
    model = estimator.fit(
        training.withColumn("label", F.col("had_missing").cast("double"))
    )
    return model.transform(holdout).select(
        *_EXAMPLE_COLUMNS, vector_to_array("probability")[1].alias("probability")
    )
