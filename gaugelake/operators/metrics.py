"""Counts of missing readings per station: in full, since a mark, or day by day."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import METRICS_JOB
from gaugelake.functions.measures import (
    is_missing,
    missing_pct,
    observation_counts,
    sum_observation_counts,
)
from gaugelake.functions.time import event_day

_COUNT_COLUMNS = ("total_observations", "missing_observations")


def get_watermark(state: DataFrame, job: str = METRICS_JOB) -> int:
    """The ingestion time up to which ``job`` has read the good table; 0 if it never has."""
    row = state.where(F.col("job_name") == job).select("last_ingestion_ts_ms").first()
    return row.last_ingestion_ts_ms if row else 0


def filter_after_watermark(good: DataFrame, mark: int) -> DataFrame:
    """Rows loaded after ``mark``. Parquet skips the files of older loads by their statistics."""
    return good.where(F.col("ingestion_ts") > mark)


def get_max_ingestion_ts(rows: DataFrame, column: str = "ingestion_ts") -> int | None:
    """The greatest ingestion time of ``rows``, or None if there are none."""
    return rows.agg(F.max(column)).first()[0]


def compute_station_metrics(good: DataFrame) -> DataFrame:
    """Each station's readings, missing readings and their percentage."""
    return good.groupBy("station").agg(*observation_counts()).select("*", missing_pct())


def with_updated_at(rows: DataFrame, now_ms: int) -> DataFrame:
    """Stamp ``rows`` with the time of the job that writes them."""
    return rows.withColumn("updated_at_ms", F.lit(now_ms).cast("bigint"))


def recompute_changed_stations(good: DataFrame, mark: int) -> DataFrame:
    """`station_metrics` over all rows of the stations that have any row after ``mark``."""
    return (
        good.groupBy("station")
        .agg(*observation_counts(), F.max("ingestion_ts").alias("newest"))
        .where(F.col("newest") > mark)
        .select("station", *_COUNT_COLUMNS, missing_pct())
    )


def aggregate_station_batch(rows: DataFrame, *batch_key: str) -> DataFrame:
    """What ``rows`` add to each station's totals, and the newest load among them."""
    return rows.groupBy(*batch_key, "station").agg(
        F.count("*").alias("batch_total"),
        F.count_if(is_missing()).alias("batch_missing"),
        F.max("ingestion_ts").alias("batch_max_ingestion_ts_ms"),
    )


def build_ledger_entries(good: DataFrame) -> DataFrame:
    """Counts per day and station, the unit in which loads replace data."""
    return good.groupBy(event_day(), "station").agg(
        *observation_counts(), F.max("ingestion_ts").alias("max_ingestion_ts")
    )


def roll_up_ledger(entries: DataFrame) -> DataFrame:
    """`station_metrics` from ledger entries, without reading any observation."""
    return (
        entries.groupBy("station")
        .agg(*sum_observation_counts())
        .select("*", missing_pct())
    )


def apply_ledger_changes(
    metrics: DataFrame, withdrawn: DataFrame, added: DataFrame, now_ms: int
) -> DataFrame:
    """Metrics after some ledger entries gave way to others. Stations left without rows vanish."""
    negated = [(-F.col(name)).alias(name) for name in _COUNT_COLUMNS]
    changes = withdrawn.select("station", *negated).unionByName(
        added.select("station", *_COUNT_COLUMNS)
    )
    return (
        metrics.select("station", *_COUNT_COLUMNS, "updated_at_ms")
        .unionByName(with_updated_at(changes, now_ms))
        .groupBy("station")
        .agg(*sum_observation_counts(), F.max("updated_at_ms").alias("updated_at_ms"))
        .where(F.col("total_observations") > 0)
        .select("*", missing_pct())
    )


def with_backlog(state: DataFrame, good: DataFrame) -> DataFrame:
    """Add to each state row the newest load, and the rows and days that lie above its mark.

    The good table is read once for all jobs. Loads are first grouped by the marks that they
    have passed, which leaves at most one row per mark and day however many loads there are.
    """
    mark = "last_ingestion_ts_ms"
    passed = F.size(F.filter("marks", lambda value: value < F.col("ingestion_ts")))
    bands = (
        good.groupBy("ingestion_ts", event_day())
        .agg(F.count("*").alias("rows"))
        .withColumn("marks", state.agg(F.collect_set(mark)).scalar())
        .groupBy("marks", passed.alias("passed"), "event_day")
        .agg(F.sum("rows").alias("rows"), F.max("ingestion_ts").alias("newest"))
    )
    pending = F.col("newest") > F.col(mark)
    findings = {
        "newest_ingestion_ts": F.max("newest"),
        "pending_rows": F.sum(F.when(pending, F.col("rows"))),
        "pending_days": F.size(F.collect_set(F.when(pending, F.col("event_day")))).cast(
            "bigint"
        ),
    }
    per_mark = (
        bands.select("*", F.explode_outer("marks").alias(mark))
        .groupBy(mark)
        .agg(*[finding.alias(name) for name, finding in findings.items()])
    )
    return state.join(per_mark, mark, "left").select(
        *state.columns, *[F.coalesce(name, F.lit(0)).alias(name) for name in findings]
    )
