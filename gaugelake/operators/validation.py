"""Validate raw observations and split them into normalised good rows and unchanged rejects."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import with_column_evaluated_once
from gaugelake.functions.rules import (
    basic_rules,
    first_failed_rule,
    parse_integer,
    published_format_rules,
)
from gaugelake.functions.time import event_day, parse_eventtime, format_source_timestamp
from gaugelake.schemas import BAD, GOOD

GOOD_OUTCOME = "good"


def with_eventtime(raw: DataFrame) -> DataFrame:
    """Add ``eventtime`` and ``event_day``, both null where ``date`` cannot be parsed."""
    return with_column_evaluated_once(
        raw, "eventtime", parse_eventtime(F.col("date"))
    ).select("*", event_day())


def classify(raw: DataFrame, strict: bool = False) -> DataFrame:
    """Add the parsed event time and ``bad_reason``, the first failed validation rule, if any.

    Rows have either an integer ``value`` or, if read from API pages, a ``value_text`` that is
    parsed here. ``strict`` checks the source's published formats after the basic rules, so it can
    reject more rows but never overrides the reason from a basic rule.
    """
    rules = basic_rules()
    if "value_text" in raw.columns:
        raw = with_column_evaluated_once(
            raw, "value", parse_integer(F.col("value_text"))
        )
        rules = basic_rules(delivered_value="value_text")
    if strict:
        rules |= published_format_rules()
    return with_eventtime(raw).withColumn("bad_reason", first_failed_rule(rules))


def reclassify(good: DataFrame) -> DataFrame:
    """Rebuild the source columns of stored good rows and add the first failed rule, if any."""
    return good.withColumns(
        {
            "date": format_source_timestamp(),
            "attributes": F.array_join("attributes_arr", ",", ""),
            "bad_reason": first_failed_rule(basic_rules()),
        }
    )


def select_routing_columns(classified: DataFrame, *passthrough: str) -> DataFrame:
    """Select only the data that `good_rows` and `bad_rows` need, to keep their cache small."""
    raw_date = F.when(F.isnotnull("bad_reason"), F.col("date"))
    return classified.withColumn("date", raw_date).select(
        *BAD.names, "eventtime", *passthrough
    )


def normalise(df: DataFrame, *passthrough: str) -> DataFrame:
    """Conform valid rows to the good schema, plus ``event_day`` and ``passthrough`` columns."""
    derived_cols = {
        "attributes_arr": F.split("attributes", ","),
        "date_epoch_ms": F.unix_millis("eventtime"),
    }
    return df.withColumns(derived_cols).select(*GOOD.names, event_day(), *passthrough)


def good_rows(classified: DataFrame, *passthrough: str) -> DataFrame:
    """Return the rows that passed validation, normalised."""
    return normalise(classified.where(F.col("bad_reason").isNull()), *passthrough)


def bad_rows(classified: DataFrame, *passthrough: str) -> DataFrame:
    """Return the rejected rows with their original values and rejection reason."""
    return classified.where(F.col("bad_reason").isNotNull()).select(
        *BAD.names, *passthrough
    )


def with_ingestion_ts(df: DataFrame, ingestion_ts: int) -> DataFrame:
    """Add the same ingestion timestamp to every row of a load."""
    return df.withColumn("ingestion_ts", F.lit(ingestion_ts).cast("bigint"))


def outcome() -> Column:
    """Return a classified row's rejection reason, or 'good' if it passed validation."""
    return F.coalesce("bad_reason", F.lit(GOOD_OUTCOME)).alias("outcome")


def outcome_totals(good: DataFrame, bad: DataFrame, by: str) -> DataFrame:
    """Count rows and sum values across both tables, grouped by the ``by`` column and outcome."""
    combined = good.select(by, "value").unionByName(
        bad.select(by, "value", "bad_reason"), allowMissingColumns=True
    )
    return combined.groupBy(by, outcome()).agg(
        F.count("*").alias("row_count"), F.sum("value").alias("value_sum")
    )
