"""Recover, deduplicate and sample rejected rows."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.frames import with_column_evaluated_once
from gaugelake.functions.rules import basic_rules, first_failed_rule
from gaugelake.functions.time import recover_eventtime
from gaugelake.schemas import BAD, LONG, OBSERVATION, READING_KEY, columns

REJECT_KEY = [*OBSERVATION.names, "bad_reason"]

# Summary columns added by deduplication. A deduplicated reject keeps the latest ingestion_ts.
DEDUP_FIELDS = columns(copies=LONG, loads=LONG, first_ingestion_ts=LONG)


def get_passthrough_columns(bad: DataFrame) -> list[str]:
    """Return the extra columns that loads added to the rejects, such as the source page."""
    return [
        name for name in bad.columns if name not in (*BAD.names, *DEDUP_FIELDS.names)
    ]


def revalidate(bad: DataFrame) -> DataFrame:
    """Parse ``eventtime`` with lenient date formats and flag now-valid rows as ``recovered``."""
    parsed = with_column_evaluated_once(
        bad, "eventtime", recover_eventtime(F.col("date"))
    )
    return parsed.withColumn("recovered", first_failed_rule(basic_rules()).isNull())


def get_recovered_readings(bad: DataFrame) -> DataFrame:
    """Return the distinct readings among recovered rejects, each with its number of ``copies``.

    A deduplicated reject contributes its full count. Passthrough columns are part of the
    grouping key.
    """
    copies = F.coalesce("copies", F.lit(1)) if "copies" in bad.columns else F.lit(1)
    return (
        revalidate(bad)
        .where("recovered")
        .groupBy(*READING_KEY, "attributes", "value", *get_passthrough_columns(bad))
        .agg(F.sum(copies).alias("copies"))
    )


def with_recovery_action(readings: DataFrame, good: DataFrame) -> DataFrame:
    """Add ``action``: 'already stored' if the reading's key exists in ``good``, else 'added'.

    A semi join first filters the good table to the relevant keys, which avoids shuffling it
    whenever ``readings`` is small enough for Spark to broadcast.
    """
    existing_keys = (
        good.join(readings, READING_KEY, "left_semi")
        .groupBy(READING_KEY)
        .agg(F.lit("already stored").alias("action"))
    )
    return readings.join(existing_keys, READING_KEY, "left").fillna({"action": "added"})


def deduplicate_rejects(bad: DataFrame) -> DataFrame:
    """Return one row per distinct reject. ``bad`` may mix deduplicated and newly appended rows.

    Passthrough columns are part of the key, so rejects can still be deleted by source page.
    """
    new_load_ts = F.when(F.col("loads").isNull(), F.col("ingestion_ts"))
    return bad.groupBy(*REJECT_KEY, *get_passthrough_columns(bad)).agg(
        F.max("ingestion_ts").alias("ingestion_ts"),
        F.sum(F.coalesce("copies", F.lit(1))).alias("copies"),
        (F.sum(F.coalesce("loads", F.lit(0))) + F.count_distinct(new_load_ts)).alias(
            "loads"
        ),
        F.min(F.coalesce("first_ingestion_ts", "ingestion_ts")).alias(
            "first_ingestion_ts"
        ),
    )


def sample_per_reason(bad: DataFrame, size: int = 20, seed: int = 0) -> DataFrame:
    """Return a uniform sample of up to ``size`` rejects per reason, without replacement.

    Each row gets an exponentially distributed arrival time and the earliest rows are selected.
    Times are derived from hashes, so the sample depends only on the rows and the seed, not on
    the file layout. Among identical rows only the earliest ``size`` can be selected, so their
    times are generated directly as order statistics: with n copies remaining, the gap to the
    next arrival is exponential with rate n.
    """
    distinct_rejects = bad.groupBy(BAD.names).agg(F.count("*").alias("copies"))
    fingerprint = F.xxhash64(F.lit(seed), F.to_json(F.struct(*BAD.names)))

    def append_arrival_time(acc: Column, rank: Column) -> Column:
        random_bits = F.shiftrightunsigned(F.xxhash64("fingerprint", rank), 11)
        gap = -F.ln((random_bits + 1) / 2.0**53) / (F.col("copies") - rank + 1)
        return F.array_append(acc, F.coalesce(F.array_max(acc), F.lit(0.0)) + gap)

    ranks = F.sequence(F.lit(1), F.least("copies", F.lit(size)))
    arrival_times = F.aggregate(
        ranks, F.array().cast("array<double>"), append_arrival_time
    )
    reason_window = Window.partitionBy("bad_reason").orderBy("time", "fingerprint")
    sampled = (
        distinct_rejects.withColumn("fingerprint", fingerprint)
        .withColumn("time", F.explode(arrival_times))
        .withColumn("sample_no", F.row_number().over(reason_window))
        .where(F.col("sample_no") <= size)
    )
    reason_counts = bad.groupBy("bad_reason").agg(F.count("*").alias("reason_rows"))
    return sampled.join(reason_counts, "bad_reason").select(
        "bad_reason", "sample_no", "reason_rows", *OBSERVATION.names, "ingestion_ts"
    )
