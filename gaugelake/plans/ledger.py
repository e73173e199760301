"""Incrementally maintain station metrics so they match a full recompute of the good table.

Loads overwrite whole day partitions, so a ledger stores counts per day and station, and a changed
day replaces its contribution to the totals. Each table records the source version it reflects::

    good --(changed days)--> ledger --(subtract old entries, add new)--> metrics --> watermark

Changes are detected by table version rather than ingestion time. This handles replays, shrinking
partitions, late backfills and rollbacks. If the job stops between steps, the next run catches up.
"""

from gaugelake.domain import METRICS_JOB
from gaugelake.operators.metrics import (
    build_ledger_entries,
    get_watermark,
    get_max_ingestion_ts,
    roll_up_ledger,
    apply_ledger_changes,
    with_updated_at,
)
from gaugelake.plans.marks import upsert_watermark
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.plans.transform import WATERMARK_STORED, METRICS_STORED
from gaugelake.schemas import LEDGER
from gaugelake.storage.lake import Lake
from gaugelake.storage.table import Table

LEDGER_STORED = "ledger stored"

_SOURCE_VERSION = "source version"
_LATEST_LOAD = "newest load"


def ledger_table(lake: Lake) -> Table:
    """Return the table of counts per day and station, creating it if needed."""
    return lake.table("station_day").create(LEDGER, by_day=True)


def refresh_metrics(
    lake: Lake,
    now_ms: int,
    job: str = METRICS_JOB,
    progress: ProgressCallback = log_progress,
) -> int:
    """Sync the ledger, metrics and watermark with the good table, and return the watermark."""
    ledger = ledger_table(lake)
    if changed_days := lake.good.head.days_changed_since(
        ledger.head.notes.get(_SOURCE_VERSION, 0)
    ):
        staged = ledger.stage(build_ledger_entries(lake.good.read(changed_days)))
        ledger.commit(
            "overwrite",
            staged,
            changed_days,
            notes={_SOURCE_VERSION: lake.good.head.number},
        )
        progress(LEDGER_STORED, f"{len(changed_days)} days")
    if lake.metrics.head.notes.get(_SOURCE_VERSION) != ledger.head.number:
        _apply_ledger_to_metrics(lake.metrics, ledger, now_ms)
        progress(METRICS_STORED, job)
    watermark = get_watermark(lake.state.read(), job)
    latest_ts = lake.metrics.head.notes[_LATEST_LOAD]
    if latest_ts > watermark:
        upsert_watermark(lake.state, job, latest_ts, now_ms)
        progress(WATERMARK_STORED, job)
    return max(watermark, latest_ts)


def _apply_ledger_to_metrics(metrics_table: Table, ledger: Table, now_ms: int) -> None:
    """Apply the changed days, or fully recompute if the last applied version is unavailable."""
    notes = metrics_table.head.notes
    applied_version = notes.get(_SOURCE_VERSION)
    if applied_version in ledger.retained():
        changed_days = ledger.head.days_changed_since(applied_version)
        entries = ledger.read(changed_days)
        totals = apply_ledger_changes(
            metrics_table.read(),
            ledger.read(changed_days, applied_version),
            entries,
            now_ms,
        )
    else:
        entries = ledger.read()
        totals = with_updated_at(roll_up_ledger(entries), now_ms)
    latest_ts = max(
        get_max_ingestion_ts(entries, "max_ingestion_ts") or 0,
        notes.get(_LATEST_LOAD, 0),
    )
    metrics_table.overwrite(
        totals, notes={_SOURCE_VERSION: ledger.head.number, _LATEST_LOAD: latest_ts}
    )
