"""Evaluate flagged readings against the findings of on-site gauge inspections."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.time import event_day
from gaugelake.models.faults import SERIES_KEY, get_measured_instants
from gaugelake.schemas import READING_KEY

NO_FAULT = "sound"


def label_inspected_readings(readings: DataFrame, inspections: DataFrame) -> DataFrame:
    """Label each measured reading in an inspected interval with the latest ``finding``.

    Inspections without a finding are ignored. The range join is bucketed by day, so each reading
    is compared only with the few inspections for the same gauge and day.
    """
    days = F.explode(F.sequence(event_day("first_time"), event_day("last_time")))
    daily_findings = inspections.where(F.isnotnull("finding")).withColumn(
        "event_day", days
    )
    return (
        get_measured_instants(readings)
        .select("*", event_day())
        .join(daily_findings, [*SERIES_KEY, "event_day"])
        .where(F.col("eventtime").between(F.col("first_time"), F.col("last_time")))
        .groupBy(READING_KEY)
        .agg(F.max_by("finding", "inspection_id").alias("finding"))
    )


def evaluate_fault_detection(
    readings: DataFrame, flagged: DataFrame, inspections: DataFrame
) -> DataFrame:
    """Compute precision and recall per ``fault``, using inspection findings as ground truth.

    ``found``, ``flagged`` and ``agreed`` count actual, predicted and true positives. Uninspected
    readings are excluded. Precision and recall are null when their denominator is zero.
    """
    faults = flagged.groupBy(READING_KEY).agg(F.collect_set("fault").alias("faults"))
    predicted_faults = F.coalesce("faults", F.array())
    is_actual = F.col("fault") == F.col("finding")
    is_predicted = F.array_contains(predicted_faults, F.col("fault"))
    return (
        label_inspected_readings(readings, inspections)
        .join(faults, READING_KEY, "left")
        .withColumn(
            "fault", F.explode(F.array_union(predicted_faults, F.array("finding")))
        )
        .where(F.col("fault") != NO_FAULT)
        .groupBy("fault")
        .agg(
            F.count_if(is_actual).alias("found"),
            F.count_if(is_predicted).alias("flagged"),
            F.count_if(is_actual & is_predicted).alias("agreed"),
        )
        .withColumn("precision", F.try_divide("agreed", "flagged"))
        .withColumn("recall", F.try_divide("agreed", "found"))
    )
