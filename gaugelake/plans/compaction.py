"""Compact small files into larger ones without changing the data."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterator
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import TARGET_FILE_BYTES
from gaugelake.frames import union_all
from gaugelake.plans.progress import ProgressCallback, log_progress
from gaugelake.session import default_settings
from gaugelake.storage.table import Table, folder_of_file
from gaugelake.storage.versions import WHOLE_TABLE, Days, FoldersByDay

REWRITE_STAGED = "rewrite staged"
TABLE_COMPACTED = "table compacted"

# Maximum day partitions rewritten per Spark job. Large days need several files, small days one.
LARGE_DAYS_PER_JOB = 32
SMALL_DAYS_PER_JOB = 512

# Maximum small writes a day partition can accumulate before a streaming job compacts some of them.
MAX_SMALL_WRITES = 8

_STAGING_LOG = "staged_rewrites"

# Files between these multiples of the target size are considered well sized.
_LEAST_FILL, _MOST_FILL = 0.75, 1.25
_SPLITS_PER_FILE = 8
_MIN_SPLIT_BYTES = 1 << 16

# Drops rows that are superseded by other rows in the same DataFrame.
Reducer = Callable[[DataFrame], DataFrame]


@dataclass(frozen=True)
class _Folder:
    name: str
    files: int
    size: int


@dataclass(frozen=True)
class _Rewrite:
    """A compaction plan for one day: the input ``folders`` and the number of output ``files``."""

    day: str
    folders: list[str]
    files: int


def compact(
    table: Table,
    days: Days | None = None,
    target_bytes: int = TARGET_FILE_BYTES,
    tolerance: float = 0.0,
    progress: ProgressCallback = log_progress,
) -> int:
    """Compact partitions with more files than their size requires and return the partition count.

    Commits one new version with the same rows, unless the last operation was a compaction and
    there is nothing to rewrite. Days are rewritten in bounded batches and each batch is
    checkpointed, so an interruption loses no data and at most one batch of work. ``tolerance`` is
    the fraction of excess files allowed in a partition.
    """
    plans = (
        _plan_day_rewrite(day, folders, target_bytes, tolerance)
        for day, folders in _collect_folder_stats(table, days).items()
    )
    rewrites = [rewrite for rewrite in plans if rewrite]
    log_dir = (
        table.location
        / _STAGING_LOG
        / f"version-{table.head.number}-target-{target_bytes}"
    )
    staged: FoldersByDay = {}
    for name in log_dir.names():
        staged |= (log_dir / name).read_json()
    for batch in _batch_rewrites(
        [rewrite for rewrite in rewrites if rewrite.day not in staged]
    ):
        written = _stage_rewrites(table, batch, target_bytes)
        (log_dir / f"{len(log_dir.names()):010d}.json").create_json(written)
        staged |= written
        progress(REWRITE_STAGED, table.name)
    if rewrites or table.head.operation != "compact":
        _commit_rewrites(table, rewrites, staged)
    progress(TABLE_COMPACTED, table.name)
    return len(rewrites)


def merge_recent_writes(
    table: Table, reducer: Reducer | None = None, target_bytes: int = TARGET_FILE_BYTES
) -> None:
    """Merge the smallest writes of each day that has more than ``MAX_SMALL_WRITES`` small writes.

    Starting from the two smallest, a write is included only if it is no larger than all smaller
    ones combined. Writes that have reached the target size are skipped. This bounds write
    amplification: however long a stream runs, each row is rewritten only a few times, and the
    cost of a micro-batch does not grow with the table.
    """
    fragmented_days = [
        day
        for day, names in table.head.folders.items()
        if len(names) > MAX_SMALL_WRITES
    ]
    # Days unchanged by the last commit have already been checked.
    fragmented_days = set(fragmented_days) & set(
        table.head.days_changed_since(table.head.number - 1)
    )
    rewrites = []
    for day, folders in (
        _collect_folder_stats(table, fragmented_days).items() if fragmented_days else ()
    ):
        candidates = sorted(
            (f for f in folders if f.size < target_bytes), key=lambda f: f.size
        )
        if len(candidates) > MAX_SMALL_WRITES:
            count = 2
            while count < len(candidates) and candidates[count].size <= _total_size(
                candidates[:count]
            ):
                count += 1
            num_files = math.ceil(_total_size(candidates[:count]) / target_bytes)
            rewrites.append(
                _Rewrite(day, [folder.name for folder in candidates[:count]], num_files)
            )
    for batch in _batch_rewrites(rewrites):
        _commit_rewrites(
            table, batch, _stage_rewrites(table, batch, target_bytes, reducer)
        )


def _collect_folder_stats(table: Table, days: Days | None) -> dict[str, list[_Folder]]:
    """Return the physical file count and total size of each folder, grouped by day."""
    day_col = F.coalesce(F.col("event_day").cast("string"), F.lit(WHOLE_TABLE))
    stats = (
        table.files(days)
        .groupBy(day_col, folder_of_file())
        .agg(F.count("*"), F.sum("size_bytes"))
    )
    stats_by_day = defaultdict(list)
    for day, *folder_stats in sorted(stats.collect()):
        stats_by_day[day].append(_Folder(*folder_stats))
    return stats_by_day


def _total_size(folders: list[_Folder]) -> int:
    return sum(folder.size for folder in folders)


def _plan_day_rewrite(
    day: str, folders: list[_Folder], target_bytes: int, tolerance: float
) -> _Rewrite | None:
    """Plan one day's compaction, or return None if its file count is within tolerance.

    Folders of well-sized files are skipped if the rest fit into the remaining file budget.
    """
    max_files = max(math.ceil(_total_size(folders) / target_bytes), 1)
    if sum(folder.files for folder in folders) <= max_files * (1 + tolerance):
        return None
    undersized = [
        folder
        for folder in folders
        if folder.size < _LEAST_FILL * target_bytes * folder.files
    ]
    remaining_files = max_files - sum(
        folder.files for folder in set(folders) - set(undersized)
    )
    if (
        undersized
        and _total_size(undersized) <= _MOST_FILL * target_bytes * remaining_files
    ):
        folders, max_files = undersized, remaining_files
    return _Rewrite(day, [folder.name for folder in folders], max_files)


def _batch_rewrites(rewrites: list[_Rewrite]) -> Iterator[list[_Rewrite]]:
    single_file = [rewrite for rewrite in rewrites if rewrite.files == 1]
    multi_file = [rewrite for rewrite in rewrites if rewrite.files > 1]
    for group, batch_size in (
        (single_file, SMALL_DAYS_PER_JOB),
        (multi_file, LARGE_DAYS_PER_JOB),
    ):
        yield from (
            group[start : start + batch_size]
            for start in range(0, len(group), batch_size)
        )


def _stage_rewrites(
    table: Table,
    batch: list[_Rewrite],
    target_bytes: int,
    reducer: Reducer | None = None,
) -> FoldersByDay:
    """Stage the rewrites in ``batch``, using one task per output file.

    Tasks for a large day read their input splits directly, so most of the table is never
    shuffled. Splits are sized by bytes alone, which balances the tasks. Only days that fit into a
    single file share a scan and are then repartitioned by day.
    """

    def read_rows(folders: list[str]) -> DataFrame:
        return (
            reducer(table.read_folders(folders))
            if reducer
            else table.read_folders(folders)
        )

    if len(batch) > 1 and batch[0].files == 1:
        df = read_rows([name for plan in batch for name in plan.folders]).repartition(
            "event_day"
        )
    else:
        df = union_all(read_rows(plan.folders).coalesce(plan.files) for plan in batch)
    settings = {
        "spark.sql.files.maxPartitionBytes": max(
            target_bytes // _SPLITS_PER_FILE, _MIN_SPLIT_BYTES
        ),
        "spark.sql.files.openCostInBytes": _MIN_SPLIT_BYTES,
    }
    with default_settings(table.spark, settings):
        return table.stage(df, arranged=True)


def _commit_rewrites(
    table: Table, rewrites: list[_Rewrite], written: FoldersByDay
) -> None:
    staged = {rewrite.day: written.get(rewrite.day, []) for rewrite in rewrites}
    table.commit_rewrite(
        staged, [name for rewrite in rewrites for name in rewrite.folders]
    )
