"""Test write semantics, isolation and retention of versioned tables."""

from pathlib import Path

import pytest
from pyspark import TaskContext
from pyspark.sql import functions as F

from gaugelake import Lake
from gaugelake.plans.initialise import create_tables, initialise
from gaugelake.plans.marks import upsert_watermark
from gaugelake.schemas import TEXT, columns
from gaugelake.storage.lake import TableNames
from gaugelake.storage.scratch import materialize
from gaugelake.storage.versions import ConcurrentWriteError
from tests.samples import (
    may_timestamp,
    collect_column,
    make_df,
    may_date,
    make_reading,
    readings,
    make_reject,
    make_rejects_df,
    collect_rows,
)


def list_data_files(table) -> set[Path]:
    """Return the table's Parquet files on disk, including those no version references."""
    return set(Path(table.location.path).rglob("*.parquet"))


def test_initialise_is_idempotent(lake):
    initialise(lake, now_ms=1)
    lake.good.append(readings(make_reading()))
    upsert_watermark(lake.state, "station_missing", 1000, now_ms=2)
    files = set(Path(lake.location.path).rglob("*"))
    initialise(lake.reopened(), now_ms=3)
    assert set(Path(lake.location.path).rglob("*")) == files
    assert collect_rows(lake.reopened().state.read()) == [("station_missing", 1000, 2)]


def test_table_names_are_configurable(spark, tmp_path):
    lake = create_tables(Lake(spark, str(tmp_path), TableNames(state="progress")))
    assert list(lake.stored_tables()) == ["bad", "good", "missing_metrics", "progress"]


def test_overwrite_days_replaces_only_partitions_in_input(lake):
    lake.good.append(
        readings(
            make_reading(may_timestamp(1), 1),
            make_reading(may_timestamp(2), 2),
            make_reading(may_timestamp(2), 3),
        )
    )
    unchanged_files = lake.good.read([may_date(1)]).inputFiles()
    lake.good.overwrite_days(
        readings(make_reading(may_timestamp(2), 4), make_reading(may_timestamp(3), 5))
    )
    assert collect_column(lake.good.read()) == [1, 4, 5]
    assert lake.good.read([may_date(1)]).inputFiles() == unchanged_files


def test_read_times_of_filters_to_batch_time_range_per_day(lake):
    hours = [(day, hour) for day in (1, 2, 3) for hour in range(10, 15)]
    lake.good.append(
        readings(
            *[
                make_reading(may_timestamp(d, f"{h}:00:00"), 100 * d + h)
                for d, h in hours
            ]
        )
    )
    batch_df = readings(
        make_reading(may_timestamp(1, "11:00:00")),
        make_reading(may_timestamp(1, "13:00:00")),
        make_reading(may_timestamp(3)),
    )
    assert collect_column(lake.good.read_times_of(batch_df)) == [111, 112, 113, 312]
    assert lake.good.read_days_of(batch_df).count() == 10


def test_empty_write_creates_no_version(lake):
    lake.good.overwrite_days(readings())
    lake.good.append(readings())
    lake.bad.append(make_rejects_df())
    assert lake.good.retained() == lake.bad.retained() == [0]


def test_failed_write_leaves_table_unchanged(lake):
    lake.good.append(
        readings(make_reading(may_timestamp(1), 1), make_reading(may_timestamp(2), 2))
    )
    failing_expr = F.when(F.col("value") == 2, F.raise_error("task lost")).otherwise(9)
    with pytest.raises(Exception, match="task lost"):
        lake.good.overwrite_days(lake.good.read().withColumn("value", failing_expr))
    assert collect_column(lake.reopened().good.read()) == [1, 2]


def test_task_retry_after_write_does_not_duplicate_rows(lake):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("task lost")

    rejects_df = make_rejects_df(*[make_reject(value=value) for value in range(8)])
    lake.bad.overwrite(rejects_df.mapInArrow(fail_first_attempt, rejects_df.schema))
    assert collect_column(lake.bad.read()) == list(range(8))


def test_reader_snapshot_is_isolated_from_later_commits(lake):
    lake.good.append(readings(make_reading(value=1)))
    snapshot_df = lake.good.read()
    lake.good.overwrite(snapshot_df.withColumn("value", F.col("value") + 1))
    assert (collect_column(snapshot_df), collect_column(lake.good.read())) == ([1], [2])


def test_stale_writer_fails_instead_of_overwriting_concurrent_commit(lake):
    lake.reopened().good.append(readings(make_reading(value=1)))
    with pytest.raises(ConcurrentWriteError):
        lake.good.append(readings(make_reading(value=2)))
    lake.refresh()
    lake.good.append(readings(make_reading(value=2)))
    assert collect_column(lake.good.read()) == [1, 2]


def test_commit_fails_if_table_changed_after_staging(lake):
    staged = lake.good.stage(readings(make_reading(value=1)))
    lake.good.append(readings(make_reading(value=2)))
    with pytest.raises(ConcurrentWriteError):
        lake.good.commit("overwrite", staged, replacing=staged)
    assert collect_column(lake.good.read()) == [2]


def test_added_column_reads_as_null_without_rewriting_existing_files(lake):
    lake.good.append(readings(make_reading(may_timestamp(1), 1)))
    existing_files = list_data_files(lake.good)
    lake.good.add_columns(columns(sensor=TEXT))
    lake.good.append(
        readings(make_reading(may_timestamp(2), 2)).withColumn("sensor", F.lit("s"))
    )
    lake.good.append(readings(make_reading(may_timestamp(3), 3)))
    assert collect_rows(lake.good.read(), "value", "sensor") == [
        (1, None),
        (2, "s"),
        (3, None),
    ]
    assert existing_files < list_data_files(lake.good)


def test_replace_rows_rewrites_only_affected_folders(spark, tmp_path):
    table = create_tables(Lake(spark, str(tmp_path / "odd name, write=1"))).good
    table.append(readings(make_reading(value=1, station="other")))
    unchanged_files = set(table.read().inputFiles())
    table.append(
        readings(
            make_reading(value=2),
            make_reading(value=3, station="other"),
            make_reading(may_timestamp(2), 4),
        )
    )
    table.replace_rows(
        make_df(columns(station=TEXT), [["A"]]),
        readings(make_reading(may_timestamp(3), 5)),
    )
    assert collect_column(table.read()) == [1, 3, 5]
    assert unchanged_files < set(table.read().inputFiles())
    assert table.head.days_changed_since(2) == [str(may_date(day)) for day in (1, 2, 3)]


def test_restore_reverts_to_version_without_copying_files(lake):
    lake.good.append(
        readings(make_reading(may_timestamp(1), 1), make_reading(may_timestamp(2), 2))
    )
    lake.good.overwrite_days(
        readings(make_reading(may_timestamp(2), 3), make_reading(may_timestamp(3), 4))
    )
    files = list_data_files(lake.good)
    lake.good.restore(1)
    assert collect_column(lake.reopened().good.read()) == [1, 2]
    assert list_data_files(lake.good) == files
    assert lake.good.head.days_changed_since(2) == [str(may_date(2)), str(may_date(3))]


def test_expire_deletes_only_files_unreferenced_by_retained_versions(lake):
    lake.good.append(readings(make_reading(may_timestamp(1), 0)))
    for value in (1, 2, 3):
        lake.good.overwrite_days(readings(make_reading(may_timestamp(2), value)))
    assert lake.good.expire(keep=2) == []
    retained_values = [
        collect_column(lake.good.read(version=version))
        for version in lake.good.retained()
    ]
    assert retained_values == [[0, 2], [0, 3]]
    assert len(list_data_files(lake.good)) == 3
    with pytest.raises(LookupError):
        lake.good.restore(2)


def test_expire_lists_but_does_not_delete_files_from_earlier_run(lake):
    for value in (1, 2):
        lake.good.overwrite_days(readings(make_reading(value=value)))
    files = list_data_files(lake.good)
    (replaced_folder,) = lake.good.version(1).folder_names()
    reopened_table = lake.reopened().good
    unreferenced_paths = reopened_table.expire(keep=1)
    assert [path for path in unreferenced_paths if "event_day" in path] == [
        f"{reopened_table.location.path}/data/{replaced_folder}"
    ]
    assert reopened_table.retained() == [2]
    assert list_data_files(reopened_table) == files


def test_expire_lists_orphaned_writes_but_not_pending_writes(lake):
    def get_write_path(staged) -> str:
        (folder,) = staged[str(may_date(1))]
        return f"{lake.good.location.path}/data/{folder.partition('/')[0]}"

    orphaned_write = lake.reopened().good.stage(readings(make_reading(value=1)))
    lake.good.append(readings(make_reading(value=2)))
    writer = lake.reopened().good
    pending_write = writer.stage(readings(make_reading(value=3)))
    assert lake.good.expire(keep=1) == [get_write_path(orphaned_write)]
    writer.commit("append", pending_write)
    assert collect_column(writer.read()) == [2, 3]


def test_materialize_writes_to_shared_checkpoint_dir(spark):
    files = materialize(readings(make_reading())).inputFiles()
    assert files and all(
        spark.conf.get("spark.checkpoint.dir") in path for path in files
    )
