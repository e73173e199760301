"""Versioned Parquet tables with atomic commits and rollback.

Spark's built-in partition overwrite deletes a partition before moving the new data in, so a
failure in between loses the partition with no way to roll back. Here every Spark write goes to a
new folder, and a version manifest then lists the folders that make up the table::

    <table>/data/write=<version>_<id>/batch=<name>/event_day=<day>/part-*.parquet
    <table>/versions/<number>.json
    <table>/released/<number>.json
"""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import replace
from itertools import chain

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from gaugelake import schemas
from gaugelake.frames import empty_frame, literal_frame
from gaugelake.functions.time import event_day
from gaugelake.session import default_settings
from gaugelake.storage.location import Location, OwnedFiles
from gaugelake.storage.versions import (
    WHOLE_TABLE,
    ConcurrentWriteError,
    Days,
    FoldersByDay,
    VersionHistory,
    Notes,
    Version,
    get_write_names,
)

_FILES_SCHEMA = schemas.columns(
    event_day=schemas.DAY, file_path=schemas.TEXT, size_bytes=schemas.LONG
)
_TIME_RANGE_SCHEMA = schemas.columns(
    day=schemas.TEXT, earliest=schemas.LONG, latest=schemas.LONG
)

# By default Spark lists each folder in a separate task; one task per core is much faster.
_LISTING_PARALLELISM_KEY = "spark.sql.sources.parallelPartitionDiscovery.parallelism"


def _write_settings(num_cores: int) -> dict[str, str | int]:
    """Return the Spark settings for a rebalanced write on a cluster with ``num_cores`` cores."""
    return {
        # Shuffle partition size, which determines file size. With few cores, one large task would
        # be a straggler. With many, getting files close to their target size matters more.
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{min(max(2 * num_cores, 16), 256)}m",
        # Each file has a fixed creation overhead, so spread even small writes across all cores.
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1k",
        # Unlike the legacy default, this type has statistics that let readers skip row groups.
        "spark.sql.parquet.outputTimestampType": "TIMESTAMP_MICROS",
    }


def folder_of_file() -> Column:
    """Extract the folder name from ``file_path``, as it appears in a version manifest."""
    return F.regexp_extract("file_path", r".*/(write=.*)/", 1).alias("folder")


def _collect_daily_time_ranges(df: DataFrame) -> list[Row]:
    """Collect each day's min and max event time. One row per day keeps the result small."""
    event_micros = F.unix_micros("eventtime")
    ranges_df = df.groupBy(event_day()).agg(F.min(event_micros), F.max(event_micros))
    return ranges_df.withColumn(
        "event_day", F.col("event_day").cast("string")
    ).collect()


class Table:
    """A table handle, pinned to the version that was current on first use.

    The handle advances on its own commits and on `refresh`. If another job commits concurrently,
    the next commit fails instead of overwriting that job's changes.
    """

    def __init__(self, location: Location):
        self.spark = location.spark
        self.location = location
        self.name = location.name
        self._data = location / "data"
        self._history = VersionHistory(location)
        self._own = OwnedFiles()
        self._head: Version | None = None

    @property
    def _cores(self) -> int:
        return self.spark.sparkContext.defaultParallelism

    # Versions

    def exists(self) -> bool:
        return self._head is not None or self._history.newest() is not None

    def create(self, schema: StructType, by_day: bool = False) -> Table:
        """Create an empty table if it does not exist."""
        if not self.exists():
            self._publish(Version(0, "create", schema, by_day))
        return self

    def create_from(self, df: DataFrame, by_day: bool = False) -> Table:
        """Create the table with ``df`` as its first version."""
        if self.exists():
            raise FileExistsError(self.location.path)
        self._head = Version(
            0, "create", df.drop("event_day").schema.toNullable(), by_day
        )
        try:
            self.commit("create", self.stage(df))
        except BaseException:
            self.refresh()
            raise
        return self

    def refresh(self) -> None:
        """Invalidate the cached version to pick up commits from other jobs."""
        self._head = None

    @property
    def head(self) -> Version:
        """The version that this handle reads and bases its commits on."""
        if self._head is None:
            latest_number = self._history.newest()
            if latest_number is None:
                raise FileNotFoundError(f"no table at {self.location.path}")
            self._head = self._history.load(latest_number)
        return self._head

    def retained(self) -> list[int]:
        """Return the version numbers that are still readable, oldest first."""
        return [
            number for number in self._history.retained() if number <= self.head.number
        ]

    def version(self, number: int | None = None) -> Version:
        """Return a retained version, defaulting to `head`."""
        if number is None or number == self.head.number:
            return self.head
        if number not in self.retained():
            raise LookupError(
                f"version {number} of {self.location.path} is not retained"
            )
        return self._history.load(number)

    def restore(self, number: int) -> None:
        """Roll back to a retained version by committing a new one, without copying data."""
        target = self.version(number)
        next_version = self.head.successor(
            "restore", target.folders, self.head.folder_names()
        )
        self._publish(replace(next_version, schema=target.schema, notes=target.notes))

    def expire(self, keep: int) -> list[str]:
        """Expire all but the latest ``keep`` versions and release unreferenced files.

        This includes orphaned writes from interrupted jobs. Files written by this handle are
        deleted immediately. Paths from earlier runs are returned, and remain listed in
        ``released/`` for the storage system to clean up.
        """
        if keep < 1:
            raise ValueError("at least the current version must be kept")
        version_numbers = self.retained()
        expired = version_numbers[:-keep]
        retained = version_numbers[-keep:]
        if not expired:
            return []
        self._history.require_none_after(self.head.number)
        referenced = self._folders_of(retained)
        orphaned_writes = self.head.overtaken(self._data.names()) - get_write_names(
            referenced
        )
        unreferenced = (self._folders_of(expired) - referenced) | orphaned_writes
        released = [self._data / name for name in sorted(unreferenced)]
        released += map(self._history.file, expired)
        self._history.expire_before(retained[0], released)
        return [
            location.path for location in released if not self._own.remove(location)
        ]

    def _folders_of(self, numbers: list[int]) -> set[str]:
        return {
            name
            for number in numbers
            for name in self._history.load(number).folder_names()
        }

    def _publish(self, version: Version) -> None:
        self._history.add(version)
        self._own.add(self._history.file(version.number))
        self._head = version

    # Reading

    def read(self, days: Days | None = None, version: int | None = None) -> DataFrame:
        """Read the table, including ``event_day`` if it is partitioned by day.

        Partitions outside ``days`` are pruned before file listing.
        """
        snapshot = self.version(version)
        return self._rows_in(snapshot.folder_names(days), snapshot)

    def read_folders(self, folders: list[str]) -> DataFrame:
        """Read the given folders of the current version."""
        return self._rows_in(folders, self.head)

    def read_days_of(self, df: DataFrame) -> DataFrame:
        """Read the day partitions that the ``eventtime`` values in ``df`` fall into."""
        time_ranges = _collect_daily_time_ranges(df) if self.head.folders else []
        return self.read(day for day, *_ in time_ranges)

    def read_times_of(self, df: DataFrame) -> DataFrame:
        """Read the stored rows between each day's min and max event time in ``df``.

        Only these rows can share a timestamp with ``df``. For a batch covering the last few
        minutes plus some late-arriving rows, they are a small fraction of those partitions.
        """
        time_ranges = _collect_daily_time_ranges(df) if self.head.folders else []
        bounds_df = literal_frame(self.spark, time_ranges, _TIME_RANGE_SCHEMA)
        in_range = F.unix_micros("eventtime").between(
            bounds_df.earliest, bounds_df.latest
        )
        same_day = F.col("event_day") == bounds_df.day.cast("date")
        return self.read(day for day, *_ in time_ranges).join(
            bounds_df, same_day & in_range, "left_semi"
        )

    def files(self, days: Days | None = None, version: int | None = None) -> DataFrame:
        """List the physical data files with their day and size. Spark does not open them."""
        snapshot = self.version(version)
        folders = snapshot.folder_names(days)
        if not folders:
            return empty_frame(self.spark, _FILES_SCHEMA)
        day = F.col("event_day") if snapshot.by_day else F.lit(None)
        files_df = self._scan(folders, "binaryFile")
        return files_df.select(day.cast("date"), "path", "length").toDF(
            *_FILES_SCHEMA.names
        )

    def _rows_in(self, folders: list[str], snapshot: Version) -> DataFrame:
        schema = snapshot.schema
        if snapshot.by_day:
            schema = schemas.extend_schema(schema, event_day=schemas.DAY)
        if not folders:
            return empty_frame(self.spark, schema)
        return self._scan(folders, "parquet", schema).select(schema.names)

    def _scan(
        self, folders: list[str], file_format: str, schema: StructType | None = None
    ) -> DataFrame:
        paths = [(self._data / name).path for name in folders]
        with default_settings(self.spark, {_LISTING_PARALLELISM_KEY: self._cores}):
            return self.spark.read.load(
                paths, file_format, schema, basePath=self._data.path
            )

    def _folders_holding(
        self, keys_df: DataFrame, days: Days | None, among: Column | str
    ) -> list[str]:
        """Return the folders in ``days`` with a row matching ``keys_df`` on all its columns."""
        candidate_folders = self.head.folder_names(days)
        if not candidate_folders:
            return []
        df = (
            self.read_folders(candidate_folders)
            .where(among)
            .select(*keys_df.columns, "_metadata.file_path")
        )
        folders_df = (
            df.join(keys_df, keys_df.columns, "left_semi")
            .select(folder_of_file())
            .distinct()
        )
        return sorted(name for (name,) in folders_df.collect())

    # Writing

    def stage(self, df: DataFrame, arranged: bool = False) -> FoldersByDay:
        """Write ``df`` to new folders, which are not visible to readers until committed.

        Set ``arranged`` if ``df`` is already repartitioned. Otherwise it is rebalanced by day,
        which splits a large day across many tasks and writes a small one to a single file.
        """
        batch_folder = f"{self._new_write()}/batch=all"
        self._write(df, batch_folder, [], rebalance=self.head.by_day and not arranged)
        return self._written(batch_folder)

    def stage_batches(
        self, df: DataFrame, batch_col: Column, rebalance: bool = True
    ) -> dict[int, FoldersByDay]:
        """Stage multiple batches in a single pass over ``df``, to be committed sequentially.

        ``batch_col`` gives each row's batch number. Empty batches are omitted from the result.
        """
        write_name = self._new_write()
        self._write(df.withColumn("batch", batch_col), write_name, ["batch"], rebalance)
        return {
            int(folder.removeprefix("batch=")): self._written(f"{write_name}/{folder}")
            for folder in (self._data / write_name).names()
        }

    def commit(
        self,
        operation: str,
        staged: FoldersByDay,
        replacing: Days = (),
        notes: Notes | None = None,
    ) -> None:
        """Atomically drop the days in ``replacing``, add the staged folders and merge ``notes``."""
        dropped = self.head.folder_names(replacing)
        self._publish(self._with_staged(operation, staged, dropped, notes))

    def commit_rewrite(self, staged: FoldersByDay, replaced: Iterable[str]) -> None:
        """Replace folders with rewrites of the same rows, without marking their days as changed."""
        next_version = self._with_staged("compact", staged, replaced)
        self._publish(replace(next_version, changed_in=self.head.changed_in))

    def append(self, df: DataFrame, notes: Notes | None = None) -> None:
        """Append ``df``. No version is committed if it is empty."""
        if staged := self._stage_if_any(df):
            self.commit("append", staged, notes=notes)

    def overwrite_days(self, df: DataFrame, arranged: bool = False) -> None:
        """Overwrite the day partitions in ``df``. No version is committed if it is empty."""
        if staged := self.stage(df, arranged):
            self.commit("overwrite", staged, replacing=staged)

    def overwrite(self, df: DataFrame, notes: Notes | None = None) -> None:
        """Overwrite all rows and all commit notes. ``df`` may be derived from this table."""
        next_version = self.head.successor(
            "overwrite", self.stage(df), self.head.folder_names()
        )
        self._publish(replace(next_version, notes=dict(notes or {})))

    def replace_rows(
        self,
        delete_keys_df: DataFrame,
        inserts_df: DataFrame,
        days: Days | None = None,
        notes: Notes | None = None,
        among: Column | str = "true",
    ) -> None:
        """Atomically delete rows in ``days`` matching ``delete_keys_df`` and insert ``inserts_df``.

        Only the key columns are scanned, and only folders with a match are rewritten, so the cost
        scales with the writes that contained those keys rather than with table size. ``among`` is
        a predicate used for file skipping, which every row to be deleted must satisfy.
        """
        matched_folders = self._folders_holding(delete_keys_df, days, among)
        unmatched_df = self.read_folders(matched_folders).join(
            delete_keys_df, delete_keys_df.columns, "left_anti"
        )
        staged = self._stage_if_any(
            unmatched_df.unionByName(inserts_df, allowMissingColumns=True)
        )
        if staged or matched_folders or notes:
            self._publish(self.head.successor("merge", staged, matched_folders, notes))

    def add_columns(self, fields: StructType) -> None:
        """Add missing columns to the schema. Existing files are unchanged and read them as null."""
        head = self.head
        if new_fields := [
            field for field in fields if field.name not in head.schema.names
        ]:
            self._publish(
                replace(
                    head.successor("add columns", {}),
                    schema=StructType(head.schema.fields + new_fields),
                    added_columns=head.added_columns
                    + [field.name for field in new_fields],
                )
            )

    def _with_staged(
        self,
        operation: str,
        staged: FoldersByDay,
        dropped: Iterable[str],
        notes: Notes | None = None,
    ) -> Version:
        head = self.head
        if head.overtaken(chain.from_iterable(staged.values())):
            raise ConcurrentWriteError(
                f"{self.location.path} changed after the rows were staged"
            )
        return head.successor(operation, staged, dropped, notes)

    def _new_write(self) -> str:
        write_name = self.head.new_write()
        self._own.add(self._data / write_name)
        return write_name

    def _stage_if_any(self, df: DataFrame) -> FoldersByDay:
        return self.stage_batches(df, F.lit(0), rebalance=self.head.by_day).get(0, {})

    def _write(
        self, df: DataFrame, folder: str, partition_cols: list[str], rebalance: bool
    ) -> None:
        """Write the columns in the table schema. Columns added by schema evolution are optional.

        ``event_day`` is derived from ``eventtime``. If a partitioned table has no ``eventtime``
        column, ``df`` must supply ``event_day`` itself.
        """
        head = self.head
        if head.by_day:
            partition_cols = [*partition_cols, "event_day"]
            if "eventtime" in head.schema.names:
                df = df.withColumn("event_day", event_day())
        missing_cols = set(head.added_columns) - set(df.columns)
        data_cols = [
            F.col(c.name).cast(c.dataType)
            for c in head.schema
            if c.name not in missing_cols
        ]
        df = df.select(*data_cols, *partition_cols)
        if rebalance:
            df = df.hint("rebalance", *partition_cols)
        settings = _write_settings(self._cores) if partition_cols else {}
        with default_settings(df.sparkSession, settings):
            df.write.partitionBy(partition_cols).parquet((self._data / folder).path)

    def _written(self, batch_folder: str) -> FoldersByDay:
        folder_by_day = {WHOLE_TABLE: batch_folder}
        if self.head.by_day:
            partitions = (self._data / batch_folder).names()
            folder_by_day = {
                name.removeprefix("event_day="): f"{batch_folder}/{name}"
                for name in partitions
            }
        for folder in folder_by_day.values():
            self._own.add(self._data / folder)
        return {day: [folder] for day, folder in folder_by_day.items()}
