"""Queries that process quarantined rows and move rows between the bad and good tables."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.operators import quarantine
from gaugelake.plans import repair
from gaugelake.queries.shared_sql import STORED_CTE
from gaugelake.queries.workspace import RUN_TIME_MS, create_lake_from_datasets
from gaugelake.sources.datasets import read_dataset


def reprocess_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Move rejects that are valid under extra date formats to the good table, and return them."""
    return repair.recover_rejects(
        create_lake_from_datasets(spark, data_dir, "lake_good", "lake_bad"), RUN_TIME_MS
    )


REPROCESS_QUARANTINE_SQL = rf"""
WITH {STORED_CTE},
parsed AS (
    SELECT *, try_strptime(date[:10] || date[12:19], '%Y-%m-%d%H:%M:%S') AS eventtime FROM lake_bad
    WHERE regexp_replace(date, '\d', '9', 'g') IN ('9999-99-99T99:99:99', '9999-99-99 99:99:99',
            '9999-99-99T99:99:99.999', '9999-99-99T99:99:99Z')
        AND date[20:] IN ('', '.000', 'Z') AND date NOT LIKE '0000%')
SELECT station, datatype, eventtime, attributes, value, count(*) AS copies,
    CASE WHEN EXISTS (FROM stored s WHERE s.station = p.station AND s.datatype = p.datatype
                          AND s.eventtime = p.eventtime)
         THEN 'already stored' ELSE 'added' END AS action
FROM parsed p
WHERE eventtime IS NOT NULL AND datatype IS NOT NULL AND station IS NOT NULL AND value >= 0
GROUP BY station, datatype, eventtime, attributes, value
"""


def mend_good_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quarantine invalid stored rows, correct epoch timestamps, and report the repaired days."""
    lake = create_lake_from_datasets(spark, data_dir, "lake_good", "lake_bad")
    repaired_days_df = repair.repair_stored_rows(lake)
    row_counts_df = (
        lake.good.read().groupBy("event_day").agg(F.count("*").alias("rows_after"))
    )
    return repaired_days_df.join(row_counts_df, "event_day", "left").fillna(
        {"rows_after": 0}
    )


MEND_GOOD_TABLE_SQL = f"""
WITH {STORED_CTE}
SELECT event_day, count(*) FILTER (value < 0) AS rows_rejected,
    count(*) FILTER (value >= 0 AND date_epoch_ms <> floor(epoch_us(eventtime) / 1000))
        AS epochs_corrected,
    count(*) FILTER (value >= 0) AS rows_after
FROM stored GROUP BY event_day HAVING rows_rejected + epochs_corrected > 0
"""


def dedupe_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate the bad table across replays, and return one row per distinct reject."""
    bad_table = create_lake_from_datasets(spark, data_dir, "lake_bad").bad
    repair.deduplicate_bad_table(bad_table)
    last_ingestion_ts = F.col("ingestion_ts").alias("last_ingestion_ts")
    return bad_table.read().select(
        *quarantine.REJECT_KEY, *quarantine.DEDUP_FIELDS.names, last_ingestion_ts
    )


DEDUPE_QUARANTINE_SQL = """
SELECT date, datatype, station, attributes, value, bad_reason, count(*) AS copies,
    count(DISTINCT ingestion_ts) AS loads, min(ingestion_ts) AS first_ingestion_ts,
    max(ingestion_ts) AS last_ingestion_ts
FROM lake_bad GROUP BY ALL
"""


def reject_review_sample(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a reproducible random sample of 20 rejected rows per reason for manual review."""
    return quarantine.sample_per_reason(read_dataset(spark, data_dir, "lake_bad"))
