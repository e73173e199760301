"""Plan table maintenance from an inventory of a store's files and snapshots.

These functions only list candidates for compaction or deletion; they never modify files.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from gaugelake.domain import TARGET_FILE_BYTES, RETAINED_VERSIONS

PARTITION_KEY = ["table_name", "event_day"]

_SNAPSHOT_ORDER = ["committed_at", "snapshot_id"]
_SIZE_CLASSES = 64
_SHARDS_PER_CLASS = 64


def _ceil_div(dividend: Column, divisor: Column | int) -> Column:
    return F.call_function("div", dividend + divisor - 1, F.lit(divisor))


def _join_snapshot(
    files: DataFrame, snapshots: DataFrame, id_column: str, how: str
) -> DataFrame:
    """Join files to snapshots on table name and the snapshot id in ``id_column``."""
    commits = snapshots.select(
        "table_name", F.col("snapshot_id").alias(id_column), "committed_at"
    )
    return files.join(commits, ["table_name", id_column], how)


def get_live_files(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return files that a known snapshot added and no known snapshot removed."""
    added = _join_snapshot(files, snapshots, "added_snapshot_id", "left_semi")
    return _join_snapshot(added, snapshots, "removed_snapshot_id", "left_anti")


def summarize_file_layout(
    files: DataFrame,
    partition_columns: list[str],
    target_bytes: int = TARGET_FILE_BYTES,
) -> DataFrame:
    """Return the file count, size statistics and target file count for each partition."""
    size = F.col("size_bytes")
    return (
        files.groupBy(partition_columns)
        .agg(
            F.count("*").alias("files"),
            F.sum(size).alias("total_bytes"),
            F.count_if(size < target_bytes).alias("small_files"),
            F.min(size).alias("min_bytes"),
            F.max(size).alias("max_bytes"),
            F.greatest(_ceil_div(F.sum(size), target_bytes), F.lit(1)).alias(
                "target_files"
            ),
        )
        .withColumn("needs_compaction", F.col("files") > F.col("target_files"))
    )


def plan_compaction_groups(
    files: DataFrame, target_bytes: int = TARGET_FILE_BYTES
) -> DataFrame:
    """Bin-pack each partition's small files into numbered groups of at most ``target_bytes``.

    Files are ordered by descending size class, and a file's group is its cumulative start offset
    divided by the target. The last file in a group may cross the group boundary, so sizes are
    padded to reserve room for one more file of the same class. Tiny files get little padding and
    fill their groups almost completely; padding at most doubles a file's size.

    Packing therefore needs only a running sum, computed within each shard of a size class and then
    across shards. Even a skewed partition with most of the store's files is spread over many tasks.
    """
    size = F.col("size_bytes")
    class_width = max(target_bytes // _SIZE_CLASSES, 1)
    half_target = target_bytes // 2
    class_upper_bound = F.when(size > half_target, target_bytes).otherwise(
        F.least(_ceil_div(size, class_width) * class_width, F.lit(half_target))
    )
    usable_bytes = target_bytes - F.least("ceiling", F.lit(half_target))
    padded_size = _ceil_div(size.cast("decimal(38, 0)") * target_bytes, usable_bytes)
    small_files = (
        files.where((size >= 0) & (size < target_bytes))
        .select(
            "file_path",
            *PARTITION_KEY,
            "size_bytes",
            class_upper_bound.alias("ceiling"),
        )
        .withColumn("length", F.least(padded_size, F.lit(target_bytes)))
        .withColumn("salt", F.pmod(F.xxhash64("file_path"), F.lit(_SHARDS_PER_CLASS)))
        .withColumn(
            "shard", F.struct(*PARTITION_KEY, (-F.col("ceiling")).alias("rank"), "salt")
        )
    )

    partition_window = Window.partitionBy([f"shard.{name}" for name in PARTITION_KEY])
    shards = (
        small_files.groupBy("shard")
        .agg(
            F.count("*").alias("files"),
            F.sum(size).alias("bytes"),
            F.sum("length").alias("span"),
        )
        .select(
            "shard",
            F.sum("files").over(partition_window).alias("small_files"),
            F.sum("bytes").over(partition_window).alias("small_bytes"),
            (
                F.sum("span").over(partition_window.orderBy("shard")) - F.col("span")
            ).alias("shard_start"),
        )
        .where(F.col("small_files") > 1)
    )
    end_in_shard = F.sum("length").over(
        Window.partitionBy("shard").orderBy("file_path")
    )
    start_offset = F.col("shard_start") + end_in_shard - F.col("length")
    group_no = (F.call_function("div", start_offset, F.lit(target_bytes)) + 1).cast(
        "int"
    )
    return small_files.join(shards, "shard").select(
        "file_path",
        *PARTITION_KEY,
        "size_bytes",
        "small_bytes",
        group_no.alias("group_no"),
    )


def get_retained_snapshots(
    snapshots: DataFrame, retain_last: int = RETAINED_VERSIONS
) -> DataFrame:
    """Return the latest ``retain_last`` snapshots of each table."""
    newest_first = Window.partitionBy("table_name").orderBy(
        *map(F.desc, _SNAPSHOT_ORDER)
    )
    ranked = snapshots.withColumn("recency", F.row_number().over(newest_first))
    return ranked.where(F.col("recency") <= retain_last).drop("recency")


def find_expired_files(
    files: DataFrame, snapshots: DataFrame, retained: DataFrame
) -> DataFrame:
    """Return files removed at or before their table's oldest ``retained`` snapshot."""
    commit_order = F.struct(*_SNAPSHOT_ORDER)
    cutoffs = retained.groupBy("table_name").agg(
        F.min(commit_order).alias("oldest_kept")
    )
    snapshots_up_to_cutoff = snapshots.join(cutoffs, "table_name").where(
        commit_order <= F.col("oldest_kept")
    )
    added = _join_snapshot(files, snapshots, "added_snapshot_id", "left_semi")
    return _join_snapshot(
        added, snapshots_up_to_cutoff, "removed_snapshot_id", "inner"
    ).select(
        "file_path",
        "table_name",
        "size_bytes",
        F.col("committed_at").alias("removed_at"),
    )


def find_orphan_files(files: DataFrame, snapshots: DataFrame) -> DataFrame:
    """Return files that no known snapshot added.

    Files modified at or after the last commit are excluded, as a write may still be in progress.
    """
    last_commits = snapshots.groupBy("table_name").agg(
        F.max("committed_at").alias("last_commit")
    )
    cause = F.when(F.isnull("added_snapshot_id"), "no snapshot").otherwise(
        "unknown snapshot"
    )
    return (
        _join_snapshot(files, snapshots, "added_snapshot_id", "left_anti")
        .join(last_commits, "table_name")
        .where(F.col("modified_at") < F.col("last_commit"))
        .select(
            "file_path", "table_name", "size_bytes", "modified_at", cause.alias("cause")
        )
    )


def summarize_storage_usage(
    files: DataFrame, snapshots: DataFrame, retain_last: int = RETAINED_VERSIONS
) -> DataFrame:
    """Count each table's files and bytes by ``status`` to show what maintenance would reclaim.

    Files are 'live', 'retained' (needed by a retained snapshot), 'released' (freed by snapshot
    expiry), 'orphan', or 'in flight' (a write in progress may still commit them).
    """
    commit_order = F.struct(*_SNAPSHOT_ORDER)

    def select_commits(action: str) -> DataFrame:
        snapshot_id = F.col("snapshot_id").alias(f"{action}_snapshot_id")
        return snapshots.select("table_name", snapshot_id, commit_order.alias(action))

    cutoffs = (
        get_retained_snapshots(snapshots, retain_last)
        .groupBy("table_name")
        .agg(
            F.min(commit_order).alias("oldest_kept"),
            F.max("committed_at").alias("last_commit"),
        )
    )
    status = (
        F.when(
            F.isnull("added") & (F.col("modified_at") < F.col("last_commit")), "orphan"
        )
        .when(F.isnull("added"), "in flight")
        .when(F.isnull("removed"), "live")
        .when(F.col("removed") <= F.col("oldest_kept"), "released")
        .otherwise("retained")
    )
    return (
        files.join(select_commits("added"), ["table_name", "added_snapshot_id"], "left")
        .join(select_commits("removed"), ["table_name", "removed_snapshot_id"], "left")
        .join(cutoffs, "table_name", "left")
        .groupBy("table_name", status.alias("status"))
        .agg(F.count("*").alias("files"), F.sum("size_bytes").alias("total_bytes"))
    )
