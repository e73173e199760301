"""Manage the state table's watermarks, which track how far each job has read the good table."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import literal_frame
from gaugelake.operators.merge import insert_absent, replace_or_insert
from gaugelake.operators.metrics import with_backlog, with_updated_at
from gaugelake.schemas import STATE
from gaugelake.storage.scratch import materialize
from gaugelake.storage.table import Table

_KEY = ["job_name"]
_WATERMARK_COLUMN = "last_ingestion_ts_ms"


def initialise_watermark(state_table: Table, job: str, now_ms: int) -> None:
    """Set the watermark of ``job`` to 0 if it has no state row yet."""
    if state_table.read().where(F.col("job_name") == job).isEmpty():
        upsert_watermark(state_table, job, 0, now_ms)


def upsert_watermark(state_table: Table, job: str, watermark: int, now_ms: int) -> None:
    """Upsert the state row of ``job``, leaving other jobs unchanged."""
    other_jobs = state_table.read().where(F.col("job_name") != job)
    state_table.overwrite(
        other_jobs.unionByName(
            literal_frame(state_table.spark, [(job, watermark, now_ms)], STATE)
        )
    )


def advance_watermarks(
    state_table: Table, good_df: DataFrame, now_ms: int, new_jobs: list[str]
) -> DataFrame:
    """Advance each existing or new job with pending rows to their latest ingestion timestamp.

    Watermarks come from the data, never the wall clock, so a load that is still being written
    cannot be skipped. Returns each job's ``old_mark`` and ``new_rows`` count.
    """
    initial_state = literal_frame(
        state_table.spark, [(job, 0, now_ms) for job in set(new_jobs)], STATE
    )
    jobs = materialize(
        with_backlog(insert_absent(state_table.read(), initial_state, _KEY), good_df)
    )
    lagging_jobs = jobs.where(F.col("pending_rows") > 0)
    if not lagging_jobs.isEmpty():
        watermarks = lagging_jobs.select(
            "job_name", F.col("newest_ingestion_ts").alias(_WATERMARK_COLUMN)
        )
        state_table.overwrite(
            replace_or_insert(
                state_table.read(), with_updated_at(watermarks, now_ms), _KEY
            )
        )
    return jobs.select(
        "job_name",
        F.col(_WATERMARK_COLUMN).alias("old_mark"),
        F.col("pending_rows").alias("new_rows"),
    )
