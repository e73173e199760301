"""Row-level merge, deduplication and repair jobs."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.operators.merge import MergeStrategy, get_latest_readings
from gaugelake.operators.quarantine import (
    DEDUP_FIELDS,
    get_passthrough_columns,
    deduplicate_rejects,
    get_recovered_readings,
    revalidate,
    with_recovery_action,
)
from gaugelake.operators.validation import (
    bad_rows,
    normalise,
    reclassify,
    with_ingestion_ts,
)
from gaugelake.plans.ingest import GOOD_STORED, REJECTS_STORED
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.schemas import LONG, columns
from gaugelake.sizing import override_task_sizing, estimate_task_count
from gaugelake.storage.lake import Lake
from gaugelake.storage.scratch import materialize
from gaugelake.storage.table import Table


def merge_into(
    table: Table, source_df: DataFrame, key: list[str], strategy: MergeStrategy
) -> DataFrame:
    """Merge ``source_df`` into the table and return the resulting rows with the ``action`` taken."""
    merged_df = materialize(strategy(table.read(), source_df, key))
    table.overwrite(merged_df)
    return merged_df


def upsert_readings(good_table: Table, updates_df: DataFrame) -> None:
    """Upsert valid rows, deduplicating readings in the affected day partitions.

    Only partitions present in ``updates_df`` are read and rewritten, and no reading is lost.
    Columns added by schema evolution keep the values of the row that is retained.

    Rows are shuffled once, range-partitioned by event time. This co-locates a reading's duplicates
    and gives each task only a few days, so the same task can deduplicate and write them.
    """
    good_table.add_columns(columns(candidates=LONG))
    candidates_df = good_table.read_days_of(updates_df).unionByName(
        updates_df, allowMissingColumns=True
    )
    num_tasks = estimate_task_count(good_table.spark, candidates_df.count())
    partitioned_df = candidates_df.repartitionByRange(
        num_tasks, "eventtime", "station", "datatype"
    )
    with override_task_sizing(good_table.spark, num_tasks):
        good_table.overwrite_days(get_latest_readings(partitioned_df), arranged=True)


def recover_rejects(
    lake: Lake, ingestion_ts: int, progress: ProgressCallback = log_progress
) -> DataFrame:
    """Move rejects that pass validation with lenient date parsing to the good table.

    Returns the recovered readings with the action taken. The good table is written first, so a
    restart between the two writes finds the readings already stored and only clears the rejects.
    """
    bad_df = lake.bad.read()
    recovered_df = materialize(get_recovered_readings(bad_df))
    result_df = materialize(
        with_recovery_action(recovered_df, lake.good.read_times_of(recovered_df))
    )
    if not result_df.isEmpty():
        inserts_df = result_df.where(F.col("action") == "added")
        lake.good.append(
            normalise(
                with_ingestion_ts(inserts_df, ingestion_ts),
                *get_passthrough_columns(bad_df),
            )
        )
        progress(GOOD_STORED, "recovered readings")
        lake.bad.overwrite(
            revalidate(bad_df).where(~F.col("recovered")), lake.bad.head.notes
        )
    return result_df


def deduplicate_bad_table(bad_table: Table) -> None:
    """Rewrite the bad table with one row per distinct reject and its occurrence count."""
    bad_table.add_columns(DEDUP_FIELDS)
    bad_table.overwrite(deduplicate_rejects(bad_table.read()), bad_table.head.notes)


def repair_stored_rows(
    lake: Lake, progress: ProgressCallback = log_progress
) -> DataFrame:
    """Move invalid rows from the good to the bad table, and fix incorrect ``date_epoch_ms``.

    Rewrites only the affected day partitions and returns their repair counts. Rejects are written
    first and the commit is tagged with their source version, so a restart does not duplicate them.
    """
    epoch_ms = F.unix_millis("eventtime")
    is_valid = F.isnull("bad_reason")
    has_epoch_mismatch = ~F.col("date_epoch_ms").eqNullSafe(epoch_ms)
    repair_counts = materialize(
        reclassify(lake.good.read())
        .where(~is_valid | has_epoch_mismatch)
        .groupBy("event_day")
        .agg(
            F.count_if(~is_valid).alias("rows_rejected"),
            F.count_if(is_valid).alias("epochs_corrected"),
        )
    )
    if affected_days := [day for (day,) in repair_counts.select("event_day").collect()]:
        classified_df = reclassify(lake.good.read(affected_days))
        source_version = max(
            lake.good.head.changed_in[str(day)] for day in affected_days
        )
        note_key = f"mended version {source_version}"
        if note_key not in lake.bad.head.notes:
            lake.bad.append(
                bad_rows(classified_df, *lake.good.head.added_columns),
                notes={note_key: True},
            )
        progress(REJECTS_STORED, note_key)
        staged = lake.good.stage(
            classified_df.where(is_valid).withColumn("date_epoch_ms", epoch_ms)
        )
        lake.good.commit("overwrite", staged, replacing=affected_days)
    return repair_counts
