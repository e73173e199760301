"""Profile raw observations to show the types and frequency of source data quality issues."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.frames import union_all
from gaugelake.functions import rules
from gaugelake.functions.measures import is_missing, percent
from gaugelake.operators.validation import GOOD_OUTCOME, classify, with_eventtime

_RULE_FLAGS = {
    "bad_date": rules.BAD_DATE,
    "null_datatype": rules.NULL_DATATYPE,
    "null_station": rules.NULL_STATION,
    "null_value": rules.NULL_VALUE,
    "negative_value": rules.NEGATIVE_VALUE,
}


def compute_reject_rates(raw: DataFrame) -> DataFrame:
    """Count each run's rejects by first failed rule, with their percentage of the run's rows."""
    outcomes = (
        classify(raw).groupBy("run_id", "bad_reason").agg(F.count("*").alias("rows"))
    )
    run_total = F.sum("rows").over(Window.partitionBy("run_id"))
    return outcomes.select(
        "run_id",
        "bad_reason",
        F.col("rows").alias("rejected_rows"),
        percent(F.col("rows"), run_total).alias("share_pct"),
    ).where(F.col("bad_reason").isNotNull())


def count_run_outcomes(raw: DataFrame, rejects: DataFrame) -> DataFrame:
    """Count each run's rows per outcome.

    The good count is the total minus the rejects, which avoids a second validation pass.
    """
    row_count = F.col("count")
    good_outcome = F.lit(GOOD_OUTCOME)
    totals = raw.groupBy("run_id", good_outcome.alias("outcome")).count()
    reject_counts = rejects.groupBy(
        "run_id", F.col("bad_reason").alias("outcome")
    ).count()
    return (
        union_all(
            [
                totals,
                reject_counts,
                reject_counts.withColumns(
                    {"outcome": good_outcome, "count": -row_count}
                ),
            ]
        )
        .groupBy("run_id", "outcome")
        .agg(F.sum(row_count).alias("row_count"))
        .where(F.col("row_count") > 0)
    )


def count_violation_combinations(raw: DataFrame) -> DataFrame:
    """Count rows and stations per combination of violations, evaluating each rule independently."""
    violations = rules.basic_rules()
    flags = [
        violations[reason].eqNullSafe(True).alias(flag)
        for flag, reason in _RULE_FLAGS.items()
    ]
    return (
        with_eventtime(raw)
        .groupBy(flags)
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("station").alias("stations"),
        )
    )


def count_attribute_flags(raw: DataFrame) -> DataFrame:
    """Count rows, missing rows and stations per attribute flag and position.

    Each station uses few flag combinations, so rows are pre-aggregated and only the distinct
    combinations are exploded.
    """
    combinations = (
        raw.where(F.col("attributes").isNotNull())
        .groupBy("attributes", "station")
        .agg(F.count("*").alias("rows"), F.count_if(is_missing()).alias("missing"))
    )
    flags = combinations.select(
        "*", F.posexplode(F.split("attributes", ",")).alias("pos", "flag")
    )
    return flags.groupBy((F.col("pos") + 1).alias("flag_position"), "flag").agg(
        F.sum("rows").alias("row_count"),
        F.sum("missing").alias("missing_rows"),
        F.count_distinct("station").alias("stations"),
    )


def profile_invalid_dates(raw: DataFrame) -> DataFrame:
    """Group unparseable dates by format pattern, masking every digit as 9."""
    invalid_dates = with_eventtime(raw.where(F.col("date").isNotNull())).where(
        F.isnull("eventtime")
    )
    return invalid_dates.groupBy(
        F.regexp_replace("date", "[0-9]", "9").alias("shape")
    ).agg(
        F.count("*").alias("row_count"),
        F.count_distinct("station").alias("stations"),
        F.min("date").alias("example"),
    )
