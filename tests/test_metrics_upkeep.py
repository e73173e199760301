"""Tests for watermark- and ledger-based station metric updates against a full recompute."""

import pytest

from gaugelake.operators.metrics import get_watermark
from gaugelake.plans.compaction import compact
from gaugelake.plans.ledger import LEDGER_STORED, ledger_table, refresh_metrics
from gaugelake.plans.progress import Stopped, stop_after
from gaugelake.plans.transform import (
    WATERMARK_STORED,
    METRICS_STORED,
    NEW_ROWS_SCANNED,
    update_metrics_incrementally,
    merge_run_metrics,
)
from tests.samples import (
    may_timestamp,
    collect_counts,
    delivered,
    make_deliveries_df,
    may_date,
    make_reading,
    readings,
    compute_expected_counts,
    collect_rows,
    make_run,
    make_runs_df,
)


@pytest.fixture
def lake(lake):
    """Return a lake with an initial load that is not yet reflected in the metrics."""
    lake.good.append(
        readings(
            make_reading(may_timestamp(1), 99999),
            make_reading(may_timestamp(2)),
            make_reading(may_timestamp(2), station="B"),
        )
    )
    return lake


def get_table_versions(lake) -> dict[str, int]:
    return {
        name: table.head.number
        for name, table in lake.reopened().stored_tables().items()
    }


def assert_refresh_equals_recount(lake) -> None:
    refresh_metrics(lake, now_ms=9)
    assert collect_counts(lake.metrics.read()) == compute_expected_counts(
        lake.good.read()
    )


@pytest.mark.parametrize("step", [NEW_ROWS_SCANNED, METRICS_STORED, WATERMARK_STORED])
def test_incremental_update_counts_rows_exactly_once_after_interruption(lake, step):
    with pytest.raises(Stopped):
        update_metrics_incrementally(
            lake, lake.good.read(), now_ms=1, progress=stop_after(step)
        )
    lake = lake.reopened()
    lake.good.append(readings(make_reading(may_timestamp(1), loaded=1001)))
    assert (
        update_metrics_incrementally(lake, lake.good.read(), now_ms=2)
        == get_watermark(lake.state.read())
        == 1001
    )
    assert collect_counts(lake.metrics.read()) == [("A", 3, 1), ("B", 1, 0)]


def test_incremental_update_is_noop_without_new_rows(lake):
    update_metrics_incrementally(lake, lake.good.read(), now_ms=1)
    versions_before = get_table_versions(lake)
    assert update_metrics_incrementally(lake, lake.good.read(), now_ms=2) == 1000
    assert get_table_versions(lake) == versions_before


def test_merge_run_metrics_is_idempotent(lake):
    raw_df = make_deliveries_df(delivered(run=1), delivered(run=2))
    runs_df = make_runs_df(make_run(1, 10), make_run(2, 20))
    for _ in range(2):
        merge_run_metrics(lake.metrics, raw_df, runs_df, now_ms=1)
    assert collect_counts(lake.metrics.read()) == [("A", 2, 0)]


def test_refresh_handles_replays_removed_rows_late_data_and_rollbacks(lake):
    assert_refresh_equals_recount(lake)
    replay = make_reading(may_timestamp(1), 99999, loaded=2000)
    without_station_b = make_reading(may_timestamp(2), loaded=2000)
    before_watermark = make_reading(may_timestamp(3), 99999, station="C", loaded=5)
    for row in (replay, without_station_b, before_watermark):
        lake.good.overwrite_days(readings(row))
        assert_refresh_equals_recount(lake)
    lake.good.restore(1)
    assert_refresh_equals_recount(lake)
    assert get_watermark(lake.state.read()) == 2000


@pytest.mark.parametrize("step", [LEDGER_STORED, METRICS_STORED])
def test_refresh_recovers_from_interruption(lake, step):
    refresh_metrics(lake, now_ms=1)
    lake.good.overwrite_days(
        readings(make_reading(may_timestamp(2), 99999, loaded=2000))
    )
    with pytest.raises(Stopped):
        refresh_metrics(lake, now_ms=2, progress=stop_after(step))
    lake = lake.reopened()
    assert_refresh_equals_recount(lake)
    assert get_watermark(lake.state.read()) == 2000


def test_refresh_recovers_after_last_processed_ledger_snapshot_expires(lake):
    refresh_metrics(lake, now_ms=1)
    lake.good.overwrite_days(readings(make_reading(may_timestamp(2), 99999)))
    with pytest.raises(Stopped):
        refresh_metrics(lake, now_ms=2, progress=stop_after(LEDGER_STORED))
    ledger_table(lake).expire(keep=1)
    assert_refresh_equals_recount(lake)


def test_refresh_updates_only_changed_partitions_and_their_stations(lake):
    refresh_metrics(lake, now_ms=1)
    ledger_version = ledger_table(lake).head.number
    lake.good.append(readings(make_reading(may_timestamp(1))))
    refresh_metrics(lake, now_ms=2)
    assert ledger_table(lake).head.days_changed_since(ledger_version) == [
        str(may_date(1))
    ]
    assert collect_rows(lake.metrics.read(), "station", "updated_at_ms") == [
        ("A", 2),
        ("B", 1),
    ]


def test_refresh_is_noop_after_compaction(lake):
    lake.good.append(readings(make_reading(may_timestamp(1))))
    refresh_metrics(lake, now_ms=1)
    assert compact(lake.good) == 1
    versions_before = get_table_versions(lake)
    refresh_metrics(lake, now_ms=2)
    assert get_table_versions(lake) == versions_before


def test_refresh_corrects_double_counting_of_reloaded_partition(lake):
    update_metrics_incrementally(lake, lake.good.read(), now_ms=1)
    lake.good.overwrite_days(
        readings(make_reading(may_timestamp(1), 99999, loaded=2000))
    )
    update_metrics_incrementally(lake, lake.good.read(), now_ms=2)
    assert collect_counts(lake.metrics.read()) == [("A", 3, 2), ("B", 1, 0)]
    assert_refresh_equals_recount(lake)
