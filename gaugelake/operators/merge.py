"""The lake's three MERGE strategies, implemented as joins. Source keys must be unique."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.functions.measures import is_missing, percent
from gaugelake.functions.time import event_day
from gaugelake.schemas import GOOD

# Takes (target, source, key) and returns the merged rows, each tagged with the action taken.
MergeStrategy = Callable[[DataFrame, DataFrame, list[str]], DataFrame]


def insert_absent(target: DataFrame, source: DataFrame, key: list[str]) -> DataFrame:
    """Return all target rows ('kept') plus source rows with no matching key ('inserted')."""
    inserts = source.join(target, key, "left_anti")
    return target.withColumn("action", F.lit("kept")).unionByName(
        inserts.withColumn("action", F.lit("inserted"))
    )


def replace_or_insert(
    target: DataFrame, source: DataFrame, key: list[str]
) -> DataFrame:
    """Upsert source rows ('replaced' or 'inserted'), preserving unmatched target rows ('kept')."""
    payload = F.struct(*[name for name in target.columns if name not in key])
    old, new = F.col("old"), F.col("new")
    action = (
        F.when(new.isNull(), "kept")
        .when(old.isNull(), "inserted")
        .otherwise("replaced")
    )
    return (
        target.select(*key, payload.alias("old"))
        .join(source.select(*key, payload.alias("new")), key, "full")
        .select(*key, F.coalesce(new, old).alias("merged"), action.alias("action"))
        .select(*key, "merged.*", "action")
    )


def accumulate(metrics: DataFrame, batch: DataFrame, now_ms: int) -> DataFrame:
    """Add a batch's counts to each station's totals. Stations not in the batch are unchanged."""
    total = F.coalesce("total_observations", F.lit(0)) + F.col("batch_total")
    missing = F.coalesce("missing_observations", F.lit(0)) + F.col("batch_missing")
    updates = {
        "total_observations": total,
        "missing_observations": missing,
        "missing_pct": percent(missing, total),
        "updated_at_ms": F.lit(now_ms),
    }
    in_batch = F.col("batch_total").isNotNull()
    return metrics.join(batch, "station", "full").select(
        "station",
        *[
            F.when(in_batch, updated).otherwise(F.col(name)).alias(name)
            for name, updated in updates.items()
        ],
    )


def get_latest_readings(candidates: DataFrame) -> DataFrame:
    """Deduplicate to one good row per reading key, counting the merged rows in ``candidates``.

    Prefers the latest load, then a measurement over the missing-value sentinel, then the greatest
    value. This is a total order, so the result does not depend on how candidates are split across
    merges. A null ``candidates`` count is treated as 1. Any extra columns are taken from the
    selected row.
    """
    extra_columns = [
        c
        for c in candidates.columns
        if c not in (*GOOD.names, "candidates", "event_day")
    ]
    is_measured = (~is_missing()).alias("is_a_measurement")
    sort_key = F.struct(
        "ingestion_ts", is_measured, "value", "attributes_arr", *extra_columns
    )
    # This sort-based aggregate is fastest if the first key's 8-byte prefix distinguishes most rows.
    return (
        candidates.groupBy("eventtime", "station", "datatype")
        .agg(
            F.max(sort_key).alias("winner"),
            F.sum(F.coalesce("candidates", F.lit(1))).alias("candidates"),
        )
        .select("*", "winner.*", F.unix_millis("eventtime").alias("date_epoch_ms"))
        .select(*GOOD.names, *extra_columns, "candidates", event_day())
    )
