"""Queries that run table maintenance on a temporary lake or plan it from a file inventory."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.domain import DEFAULT_WINDOW, TARGET_FILE_BYTES, RETAINED_VERSIONS
from gaugelake.frames import union_all
from gaugelake.functions.time import hour_of_day
from gaugelake.operators import inventory
from gaugelake.plans import maintain, runs
from gaugelake.queries.shared_sql import OVERWRITTEN_CTE
from gaugelake.queries.workspace import create_lake_from_datasets, create_temp_lake
from gaugelake.schemas import GOOD
from gaugelake.sources.datasets import read_dataset, read_deliveries
from gaugelake.storage.table import Table

# Maps each maintained table to a column that is summed as a data integrity check.
MAINTAINED = {
    "good": "value",
    "missing_metrics": "total_observations",
    "job_state": "last_ingestion_ts_ms",
}

HOURS_PER_APPEND = 6


def _append_in_small_batches(table: Table, good: DataFrame) -> None:
    """Append rows in six-hour batches to simulate the small files left by frequent loads."""
    table.create(GOOD, by_day=True)
    batch_key = F.floor(hour_of_day() / HOURS_PER_APPEND)
    staged_batches = table.stage_batches(good, batch_key)
    for batch_id in range(24 // HOURS_PER_APPEND):
        table.commit("append", staged_batches.get(batch_id, {}))


def maintain_lake(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact three tables, expire old versions, and return totals for each retained version."""
    lake = create_lake_from_datasets(spark, data_dir, "lake_metrics", "lake_state")
    _append_in_small_batches(lake.good, read_dataset(spark, data_dir, "lake_good"))
    tables = [lake.table(name) for name in MAINTAINED]
    maintain.maintain(tables)
    return union_all(
        maintain.version_totals(table, MAINTAINED[table.name]) for table in tables
    )


def compact_chosen_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compact one month of the good table, and report totals and file counts for every day."""
    good_table = create_temp_lake(spark).good
    _append_in_small_batches(good_table, read_dataset(spark, data_dir, "lake_good"))
    files_before_df = (
        good_table.files().groupBy("event_day").agg(F.count("*").alias("files_before"))
    )
    maintain.compact(good_table, DEFAULT_WINDOW.days())
    files_after_df = (
        good_table.files().groupBy("event_day").agg(F.count("*").alias("files_after"))
    )
    in_window = F.col("event_day").between(DEFAULT_WINDOW.start, DEFAULT_WINDOW.end)
    return (
        good_table.read()
        .groupBy("event_day", in_window.alias("chosen"))
        .agg(
            F.count("*").alias("row_count"),
            F.count_distinct("station").alias("stations"),
            F.sum("value").alias("value_sum"),
            F.sum(F.coalesce(F.array_size("attributes_arr"), F.lit(0))).alias(
                "flag_items"
            ),
        )
        .join(files_before_df, "event_day")
        .join(files_after_df, "event_day")
    )


def rollback_good_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Apply all runs, restore the oldest version still retained, and compare day by day."""
    good_table = create_lake_from_datasets(spark, data_dir, "lake_good").good
    runs.overwrite_runs(good_table, *read_deliveries(spark, data_dir))
    good_table.expire(RETAINED_VERSIONS)

    def summarize_by_day(suffix: str) -> DataFrame:
        row_count = F.count("*")
        latest_ts = F.max("ingestion_ts")
        per_day = good_table.read().groupBy("event_day")
        return per_day.agg(
            row_count.alias(f"rows_{suffix}"), latest_ts.alias(f"ingestion_ts_{suffix}")
        )

    before_df = summarize_by_day("before")
    good_table.restore(good_table.retained()[0])
    count_columns = ["rows_before", "rows_after"]
    return (
        before_df.join(summarize_by_day("after"), "event_day", "full")
        .fillna(0, count_columns)
        .select(
            "event_day", *count_columns, "ingestion_ts_before", "ingestion_ts_after"
        )
    )


ROLLBACK_GOOD_TABLE_SQL = f"""
WITH {OVERWRITTEN_CTE},
surviving AS (
    FROM (FROM kept QUALIFY dense_rank() OVER (ORDER BY ingestion_ts DESC, run_id DESC) > 2)
    QUALIFY rank() OVER (PARTITION BY event_day ORDER BY ingestion_ts DESC, run_id DESC) = 1),
both_versions AS (
    SELECT event_day, ingestion_ts, false AS restored FROM overwritten
    UNION ALL SELECT event_day, ingestion_ts, true FROM surviving
    UNION ALL SELECT event_day, ingestion_ts, true
    FROM stored ANTI JOIN surviving USING (event_day))
SELECT event_day, count(*) FILTER (NOT restored) AS rows_before,
    count(*) FILTER (restored) AS rows_after,
    max(ingestion_ts) FILTER (NOT restored) AS ingestion_ts_before,
    max(ingestion_ts) FILTER (restored) AS ingestion_ts_after
FROM both_versions GROUP BY event_day
"""


def _read_inventory(spark: SparkSession, data_dir: str) -> tuple[DataFrame, DataFrame]:
    files_df = read_dataset(spark, data_dir, "table_files")
    return files_df, read_dataset(spark, data_dir, "table_snapshots")


_HISTORY = """history AS (
    SELECT f.*, added.snapshot_id IS NOT NULL AS was_added,
        removed.snapshot_id IS NOT NULL AS was_removed
    FROM table_files f
    LEFT JOIN table_snapshots added
        ON added.table_name = f.table_name AND added.snapshot_id = f.added_snapshot_id
    LEFT JOIN table_snapshots removed
        ON removed.table_name = f.table_name AND removed.snapshot_id = f.removed_snapshot_id)"""


def file_layout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each partition's live file count and sizes, and whether it needs compaction."""
    return inventory.summarize_file_layout(
        inventory.get_live_files(*_read_inventory(spark, data_dir)),
        inventory.PARTITION_KEY,
    )


FILE_LAYOUT_SQL = f"""
WITH {_HISTORY}
SELECT table_name, event_day, count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes,
    count(*) FILTER (size_bytes < {TARGET_FILE_BYTES}) AS small_files,
    min(size_bytes) AS min_bytes, max(size_bytes) AS max_bytes,
    greatest(ceil(total_bytes / {TARGET_FILE_BYTES}), 1)::BIGINT AS target_files,
    files > target_files AS needs_compaction
FROM history WHERE was_added AND NOT was_removed GROUP BY table_name, event_day
"""


def compaction_plan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group the small live files of the maintained tables into compaction tasks."""
    live_files_df = inventory.get_live_files(*_read_inventory(spark, data_dir))
    return inventory.plan_compaction_groups(
        live_files_df.where(F.col("table_name").isin(*MAINTAINED))
    )


def snapshot_expiry(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files referenced only by expired snapshots, retaining each table's latest three."""
    return maintain.publish_expiry(
        create_temp_lake(spark), *_read_inventory(spark, data_dir)
    ).read()


SNAPSHOT_EXPIRY_SQL = f"""
WITH {_HISTORY},
releasing AS (
    SELECT table_name, snapshot_id AS removed_snapshot_id, committed_at FROM table_snapshots
    QUALIFY row_number() OVER (PARTITION BY table_name ORDER BY committed_at DESC, snapshot_id DESC)
        >= least(3, count(*) OVER (PARTITION BY table_name)))
SELECT file_path, table_name, size_bytes, timezone('UTC', committed_at) AS removed_at
FROM history JOIN releasing USING (table_name, removed_snapshot_id) WHERE was_added
"""


def orphan_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return files left by failed writes that no snapshot has ever referenced."""
    return inventory.find_orphan_files(*_read_inventory(spark, data_dir))


ORPHAN_FILES_SQL = f"""
WITH {_HISTORY}
SELECT file_path, table_name, size_bytes, timezone('UTC', modified_at) AS modified_at,
    CASE WHEN added_snapshot_id IS NULL THEN 'no snapshot' ELSE 'unknown snapshot' END AS cause
FROM history h
WHERE NOT was_added AND h.modified_at < (
    SELECT max(committed_at) FROM table_snapshots s WHERE s.table_name = h.table_name)
"""


def storage_footprint(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each table's storage usage by file status, such as live, retained or orphan."""
    return inventory.summarize_storage_usage(*_read_inventory(spark, data_dir))


STORAGE_FOOTPRINT_SQL = f"""
WITH {_HISTORY}
SELECT table_name,
    CASE WHEN file_path IN (SELECT file_path FROM ({ORPHAN_FILES_SQL})) THEN 'orphan'
         WHEN file_path IN (SELECT file_path FROM ({SNAPSHOT_EXPIRY_SQL})) THEN 'released'
         WHEN NOT was_added THEN 'in flight'
         WHEN was_removed THEN 'retained' ELSE 'live' END AS status,
    count(*) AS files, sum(size_bytes)::BIGINT AS total_bytes
FROM history GROUP BY table_name, status
"""
