"""Apply a queue of ingest runs to the lake, ordered by ingestion time and then run ID.

Raw rows are read and validated once regardless of queue length. All runs are staged together,
then each run gets its own table version through a metadata-only commit.
"""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import cached
from gaugelake.operators.deliveries import (
    RUN_ORDER,
    classify_runs,
    get_accepted_and_rejected_rows,
    get_accepted_rows,
)
from gaugelake.operators.validation import bad_rows, good_rows
from gaugelake.plans.ingest import GOOD_STORED, REJECTS_STORED
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.storage.lake import Lake
from gaugelake.storage.table import Table
from gaugelake.storage.versions import FoldersByDay

RUN_FINISHED = "run finished"

_JOURNAL = "_finished_runs"
_STAGING_LOG = "staged_runs"

_CommitCallback = Callable[[int], None]


def run_ids(runs_df: DataFrame) -> list[int]:
    """Return the queued run IDs in processing order."""
    return [run.run_id for run in sorted(runs_df.select(RUN_ORDER).collect())]


def overwrite_runs(
    good_table: Table,
    raw_df: DataFrame,
    runs_df: DataFrame,
    progress: ProgressCallback = log_progress,
) -> None:
    """Overwrite the day partitions each run has accepted rows for. A run with none is a no-op."""
    queued_ids = run_ids(runs_df)
    commit = _stage_runs(
        good_table, get_accepted_rows(raw_df, runs_df), queued_ids, "overwrite"
    )
    for run_id in queued_ids:
        commit(run_id)
        progress(GOOD_STORED, run_id)


def quarantine_runs(bad_table: Table, raw_df: DataFrame, runs_df: DataFrame) -> None:
    """Append each run's rejects, skipping runs already applied to the table."""
    queued_ids = run_ids(runs_df)
    commit = _stage_runs(
        bad_table,
        bad_rows(classify_runs(raw_df, runs_df), "run_id"),
        queued_ids,
        "append",
    )
    for run_id in queued_ids:
        commit(run_id)


def ingest_runs(
    lake: Lake,
    raw_df: DataFrame,
    runs_df: DataFrame,
    progress: ProgressCallback = log_progress,
) -> list[int]:
    """Apply pending runs to the good and bad tables, record them as finished, and return their IDs.

    Each table records a run in the metadata of the commit that applies it, so an interrupted run
    resumes with only the remaining steps. A rollback also reverts that metadata, which makes the
    run pending again.
    """
    journal = lake.location / _JOURNAL
    tables = {"good": lake.good, "bad": lake.bad}
    recorded_ids = {int(name) for name in journal.names()}

    def is_finished(run_id: int) -> bool:
        if run_id not in recorded_ids:
            return False
        changed = (journal / str(run_id)).read_json()
        return all(
            _is_run_applied(table, run_id)
            for role, table in tables.items()
            if changed[role]
        )

    pending_ids = [run_id for run_id in run_ids(runs_df) if not is_finished(run_id)]
    with cached(
        get_accepted_and_rejected_rows(
            raw_df.where(F.col("run_id").isin(pending_ids)), runs_df
        )
    ) as classified_df:
        commit_good = _stage_runs(
            lake.good, good_rows(classified_df, "run_id"), pending_ids, "overwrite"
        )
        commit_rejects = _stage_runs(
            lake.bad, bad_rows(classified_df, "run_id"), pending_ids, "append"
        )
    for run_id in pending_ids:
        commit_good(run_id)
        progress(GOOD_STORED, run_id)
        commit_rejects(run_id)
        progress(REJECTS_STORED, run_id)
        if run_id not in recorded_ids:
            changed = {
                role: _is_run_applied(table, run_id) for role, table in tables.items()
            }
            (journal / str(run_id)).create_json(changed)
        progress(RUN_FINISHED, run_id)
    return pending_ids


def _stage_runs(
    table: Table, df: DataFrame, queued_ids: list[int], operation: str
) -> _CommitCallback:
    """Stage queued runs not yet applied to ``table`` and return a callback that commits one run."""
    pending_ids = [
        run_id for run_id in queued_ids if not _is_run_applied(table, run_id)
    ]
    staged = _recover_staged_runs(table, pending_ids)
    if pending_ids and not staged:
        staged = table.stage_batches(
            df.where(F.col("run_id").isin(pending_ids)), F.col("run_id")
        )
        log = table.location / _STAGING_LOG
        entry = {
            "version": table.head.number,
            "runs": pending_ids,
            "staged": list(staged.items()),
        }
        (log / f"{len(log.names()):010d}.json").create_json(entry)

    def commit(run_id: int) -> None:
        if run_id in staged:
            replaced_days = staged[run_id] if operation == "overwrite" else ()
            table.commit(
                operation,
                staged[run_id],
                replaced_days,
                notes={_run_note_key(run_id): True},
            )

    return commit


def _recover_staged_runs(
    table: Table, pending_ids: list[int]
) -> dict[int, FoldersByDay]:
    """Return the folders an interrupted job staged for ``pending_ids``, to avoid rewriting them.

    They are reused only if that job covered every pending run and made all commits to the table
    since staging. Any other commit may have released the folders for deletion.
    """
    log = table.location / _STAGING_LOG
    entries = log.names()
    if not entries:
        return {}
    entry = (log / entries[-1]).read_json()
    applied_count = sum(_is_run_applied(table, run_id) for run_id in entry["runs"])
    if (
        not set(pending_ids) <= set(entry["runs"])
        or table.head.number != entry["version"] + applied_count
    ):
        return {}
    return {
        run_id: folders for run_id, folders in entry["staged"] if run_id in pending_ids
    }


def _run_note_key(run_id: int) -> str:
    return f"run {run_id}"


def _is_run_applied(table: Table, run_id: int) -> bool:
    return _run_note_key(run_id) in table.head.notes
