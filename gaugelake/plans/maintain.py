"""Table maintenance: compact small files and expire old versions to cut read and storage costs."""

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.domain import TARGET_FILE_BYTES, RETAINED_VERSIONS
from gaugelake.frames import union_all
from gaugelake.operators.inventory import get_retained_snapshots, find_expired_files
from gaugelake.plans.compaction import compact
from gaugelake.storage.lake import Lake
from gaugelake.storage.location import Location
from gaugelake.storage.table import Table


@dataclass(frozen=True)
class MaintenanceResult:
    """Maintenance summary for one table. ``left_to_remove`` lists paths no version references."""

    partitions_rewritten: int
    left_to_remove: list[str]
    bytes_to_remove: int


def maintain(
    tables: Iterable[Table],
    target_bytes: int = TARGET_FILE_BYTES,
    tolerance: float = 0.0,
    retain_last: int = RETAINED_VERSIONS,
) -> dict[str, MaintenanceResult]:
    """Compact each table, then expire all but its latest ``retain_last`` versions."""
    results = {}
    for table in tables:
        partitions_rewritten = compact(
            table, target_bytes=target_bytes, tolerance=tolerance
        )
        expired_paths = table.expire(retain_last)
        expired_locations = (Location(table.spark, path) for path in expired_paths)
        expired_bytes = sum(
            location.total_bytes()
            for location in expired_locations
            if location.exists()
        )
        results[table.name] = MaintenanceResult(
            partitions_rewritten, expired_paths, expired_bytes
        )
    return results


def version_totals(table: Table, sum_column: str) -> DataFrame:
    """Return the age, row count, sum of ``sum_column`` and file count of each retained version."""

    def summarize_version(age: int, version_number: int) -> DataFrame:
        rows = table.read(version=version_number).select(
            F.lit(True).alias("is_row"), sum_column
        )
        files = table.files(version=version_number).select("file_path")
        return rows.unionByName(files, allowMissingColumns=True).agg(
            F.lit(table.name).alias("table_name"),
            F.lit(age).alias("age"),
            F.count("is_row").alias("row_count"),
            F.coalesce(F.sum(sum_column), F.lit(0)).alias("value_sum"),
            F.count("file_path").alias("data_files"),
        )

    return union_all(
        summarize_version(*version) for version in enumerate(reversed(table.retained()))
    )


def publish_expiry(
    lake: Lake,
    files: DataFrame,
    snapshots: DataFrame,
    retain_last: int = RETAINED_VERSIONS,
) -> Table:
    """Write the retained snapshots and expired files computed from a storage inventory.

    Returns the table of expired files. Deleting the files is left to the storage owner.
    """
    retained_table = lake.table("kept_snapshots").create(snapshots.schema)
    retained_table.overwrite(get_retained_snapshots(snapshots, retain_last))
    expired_df = find_expired_files(files, snapshots, retained_table.read())
    expired_table = lake.table("released_files").create(expired_df.schema)
    expired_table.overwrite(expired_df)
    return expired_table
