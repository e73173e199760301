"""Tie-breaking and boundary tests for the reporting queries, with hand-computed results."""

from datetime import date, datetime

import pytest

from gaugelake.queries import catalog
from gaugelake.queries.workspace import RUN_TIME_MS, SECOND_JOB
from tests.awkward_data import write_datasets
from tests.samples import (
    NOON,
    may_timestamp,
    delivered,
    epoch_ms,
    parse_timestamp,
    may_date,
    make_reading,
    make_reject,
    collect_rows,
    make_run,
)

MISSING_SENTINEL = 99999


@pytest.fixture
def ask(spark, tmp_path):
    """Return a helper that runs a query on only the given rows and collects the sorted result."""

    def run_query(name: str, **tables: list[tuple]) -> list[tuple]:
        return collect_rows(
            catalog.QUERIES[name](spark, write_datasets(tmp_path, tables))
        )

    return run_query


def make_timestamp(hour: int) -> datetime:
    return datetime(2010, 6, 1, hour)


@pytest.fixture
def store():
    """Return snapshot and file metadata in which snapshots 9 and 4 expire.

    Snapshot 5 has the same commit time as 4 but is retained because its ID is higher.
    """
    commit_hours = {9: 1, 4: 2, 5: 2, 1: 3, 2: 4}
    files = {
        "gone early": ("good", 0, 9, 4),
        "gone just in time": ("good", 0, 9, 5),
        "still retained": ("good", 0, 9, 1),
        "removed by nobody known": ("good", 0, 9, 77),
        "never added": ("good", 3, None, 4),
        "added to another table": ("good", 3, 8, None),
        "being written": ("good", 4, None, None),
        "without history": ("Good", 0, None, None),
    }
    return {
        "table_snapshots": [
            *(
                (snapshot_id, "good", make_timestamp(hour), "append")
                for snapshot_id, hour in commit_hours.items()
            ),
            (8, "bad", make_timestamp(9), "append"),
        ],
        "table_files": [
            (path, table, None, 10, make_timestamp(hour), *snapshot_ids)
            for path, (table, hour, *snapshot_ids) in files.items()
        ],
    }


def test_snapshot_expiry_releases_files_removed_up_to_oldest_retained_snapshot(
    ask, store
):
    assert ask("snapshot_expiry", **store) == [
        ("gone early", "good", 10, make_timestamp(2)),
        ("gone just in time", "good", 10, make_timestamp(2)),
    ]


def test_orphan_files_must_predate_latest_commit_of_their_table(ask, store):
    assert ask("orphan_files", **store) == [
        ("added to another table", "good", 10, make_timestamp(3), "unknown snapshot"),
        ("never added", "good", 10, make_timestamp(3), "no snapshot"),
    ]


def test_every_file_has_exactly_one_status(ask, store):
    assert ask("storage_footprint", **store) == [
        ("Good", "in flight", 1, 10),
        ("good", "in flight", 1, 10),
        ("good", "live", 1, 10),
        ("good", "orphan", 2, 20),
        ("good", "released", 2, 20),
        ("good", "retained", 1, 10),
    ]


def test_rollup_row_counts_are_additive_but_distinct_station_counts_are_not(ask):
    rows = [
        make_reading(may_timestamp(1), MISSING_SENTINEL),
        make_reading(may_timestamp(1), datatype=""),
    ]
    rows += [make_reading(may_timestamp(2), station="B")] * 2
    assert ask("missing_rollup", lake_good=rows) == [
        (None, None, 4, 1, 25.0, 2, 1),
        (None, "", 1, 0, 0.0, 1, 0),
        (None, "RAIN", 3, 1, 100 / 3, 2, 1),
        (may_date(1), None, 2, 1, 50.0, 1, 1),
        (may_date(1), "", 1, 0, 0.0, 1, 0),
        (may_date(1), "RAIN", 1, 1, 100.0, 1, 1),
        (may_date(2), None, 2, 0, 0.0, 1, 0),
        (may_date(2), "RAIN", 2, 0, 0.0, 1, 0),
    ]


def test_rolling_window_spans_seven_calendar_days_regardless_of_gaps(ask):
    rows = [
        make_reading(may_timestamp(1), MISSING_SENTINEL),
        *(make_reading(may_timestamp(day)) for day in (7, 8, 14, 15)),
    ]
    assert ask("rolling_missing_pct", lake_good=rows) == [
        ("A", may_date(1), 1, 1, 100.0, None),
        ("A", may_date(7), 2, 1, 50.0, None),
        ("A", may_date(8), 2, 0, 0.0, 100.0),
        ("A", may_date(14), 2, 0, 0.0, 50.0),
        ("A", may_date(15), 2, 0, 0.0, 0.0),
    ]


def test_worst_stations_requires_twenty_rows_and_breaks_ties_by_count_then_name(ask):
    counts_by_station = {"few": (19, 19), "perfect": (30, 0), "z": (40, 2)}
    counts_by_station |= dict.fromkeys("Zabcdefghi", (20, 1))
    rows = [
        make_reading(value=MISSING_SENTINEL if index < missing else 1, station=station)
        for station, (total, missing) in counts_by_station.items()
        for index in range(total)
    ]
    assert ask("worst_stations", lake_good=rows) == [
        (may_date(1), rank, station, *counts_by_station[station], 5.0)
        for rank, station in enumerate("zZabcdefgh", 1)
    ]


def test_scorecard_includes_stations_from_either_table(ask):
    good_rows = [
        make_reading(may_timestamp(1)),
        make_reading(may_timestamp(2), MISSING_SENTINEL),
        make_reading(value=MISSING_SENTINEL, station="B"),
    ]
    bad_rows = [make_reject(reason="a"), make_reject(reason="Z")]
    bad_rows += [make_reject(station="C", reason="x"), make_reject(station=None)]
    assert ask("station_scorecard", lake_good=good_rows, lake_bad=bad_rows) == [
        ("A", 2, 1, 2, 25.0, "Z", parse_timestamp(may_timestamp(1))),
        ("B", 1, 1, 0, 0.0, None, None),
        ("C", 0, 0, 1, 0.0, "x", None),
    ]


def test_daily_rain_uses_max_in_range_value_per_timestamp(ask):
    rows = [make_reading(value=value) for value in (3, 400, 400, 401, MISSING_SENTINEL)]
    rows += [
        make_reading(may_timestamp(1, "23:59:59"), 0),
        make_reading(may_timestamp(2, "00:00:00"), -1),
    ]
    rows += [make_reading(may_timestamp(3), datatype="rain")]
    assert ask("station_daily_rain", lake_good=rows) == [
        ("A", may_date(1), 2, 0, 400, 400),
        ("A", may_date(2), 1, 1, None, None),
    ]


def test_duplicate_check_compares_values_before_flags_and_ignores_ingestion_time(ask):
    rows = [make_reading(), make_reading(loaded=5), make_reading(datatype="LEVEL")]
    rows += [
        make_reading(station="B", flags=None),
        make_reading(station="B", flags=[""]),
    ]
    rows += [
        make_reading(station="C", flags=None),
        make_reading(value=MISSING_SENTINEL, station="C"),
    ]
    assert ask("check_duplicate_readings", lake_good=rows) == [
        ("A", "RAIN", parse_timestamp(NOON), 2, 1, 1, "identical"),
        ("B", "RAIN", parse_timestamp(NOON), 2, 1, 1, "flags differ"),
        ("C", "RAIN", parse_timestamp(NOON), 2, 1, MISSING_SENTINEL, "values differ"),
    ]


def test_value_range_is_inclusive_and_only_sentinel_counts_as_missing(ask):
    rows = [
        make_reading(value=value)
        for value in (-1, 0, 400, 401, MISSING_SENTINEL, MISSING_SENTINEL + 1)
    ]
    rows += [
        make_reading(station="B"),
        make_reading(value=MISSING_SENTINEL, datatype="LEVEL"),
    ]
    assert ask("check_value_range", lake_good=rows) == [
        ("LEVEL", 1, 0, None, None, 0, 0, 0),
        ("RAIN", 1, 6, -1, MISSING_SENTINEL + 1, 1, 2, 1),
    ]


def test_row_can_fail_multiple_ingest_checks(ask):
    noon_ms = epoch_ms(parse_timestamp(NOON))
    invalid_row = (
        parse_timestamp(may_timestamp(2)),
        "RAIN",
        "  ",
        None,
        -1,
        0,
        noon_ms,
    )
    rows = [
        make_reading(loaded=noon_ms),
        make_reading(station="\t", loaded=noon_ms),
        invalid_row,
    ]
    assert ask("check_ingest", lake_good=rows, lake_bad=[make_reject(loaded=5)]) == [
        (5, 0, 1, 0, 0, 0, 0),
        (noon_ms, 3, 0, 1, 1, 1, 1),
    ]


def test_rejects_are_grouped_by_stored_reason(ask):
    rows = [
        *[make_reject(reason="x", loaded=7)] * 2,
        make_reject(reason="x", station="B", loaded=3),
    ]
    rows += [make_reject(NOON, reason="X", station=None)]
    assert ask("check_bad_empty", lake_bad=rows) == [
        ("X", 1, 0, 1, 1000, 1000),
        ("x", 3, 2, 2, 3, 7),
    ]


def test_reject_is_counted_once_under_first_failed_rule(ask):
    rows = [
        delivered(None, -1),
        delivered(value=None, station=None),
        delivered(station=""),
    ]
    rows += [delivered(value=MISSING_SENTINEL), delivered(run=2)]
    assert ask("bad_reason_counts", raw_observations=rows) == [
        (1, "eventtime not parseable", 1, 25.0),
        (1, "station is null", 1, 25.0),
    ]


def test_validation_rules_are_evaluated_independently(ask):
    rows = [delivered(), delivered(station="")]
    rows += [delivered("", -1), delivered(NOON, None, None, None)]
    assert ask("rule_violation_combinations", raw_observations=rows) == [
        (False, False, False, False, False, 2, 2),
        (False, True, True, True, False, 1, 0),
        (True, False, False, False, True, 1, 1),
    ]


def test_flags_are_split_on_every_comma_and_empty_flags_are_counted(ask):
    rows = [
        delivered(attributes=None),
        delivered(value=MISSING_SENTINEL, attributes=""),
    ]
    rows += [delivered(value=None, station=None, attributes='"a, b",')]
    assert ask("attribute_flag_counts", raw_observations=rows) == [
        (1, "", 1, 1, 1),
        (1, '"a', 1, 0, 0),
        (2, ' b"', 1, 0, 0),
        (3, "", 1, 0, 0),
    ]


def test_unparseable_dates_are_grouped_by_pattern_with_min_value_as_example(ask):
    dates = [NOON, None, "", "2010-13-01T00:00:00", "2010-02-30T00:00:00", "٣ May 3 "]
    assert ask(
        "unparseable_date_shapes", raw_observations=list(map(delivered, dates))
    ) == [
        ("", 1, 1, ""),
        ("9999-99-99T99:99:99", 2, 1, "2010-02-30T00:00:00"),
        ("٣ May 9 ", 1, 1, "٣ May 3 "),
    ]


def test_out_of_window_rows_start_one_second_outside_run_window(ask):
    timestamps = [
        may_timestamp(1, "23:59:59"),
        may_timestamp(2, "00:00:00"),
        may_timestamp(3, "23:59:59"),
        may_timestamp(5),
        may_timestamp(5),
    ]
    raw_rows = [
        *map(delivered, timestamps),
        delivered(may_timestamp(9), -1),
        delivered(may_timestamp(9), run=2),
    ]
    tables = {
        "ingest_runs": [make_run(1, 10, first=2, last=3)],
        "lake_good": [make_reading(may_timestamp(1))] * 3,
    }
    assert ask("out_of_window_rows", raw_observations=raw_rows, **tables) == [
        (1, may_date(1), -1, 1, 1, 3),
        (1, may_date(5), 2, 2, 1, 0),
    ]


def test_day_is_stale_only_if_latest_run_is_strictly_newer(ask):
    raw_rows = [
        *(delivered(may_timestamp(day)) for day in (1, 2, 3)),
        *[delivered(may_timestamp(2), run=2)] * 2,
    ]
    good_rows = [
        make_reading(may_timestamp(1), loaded=10),
        make_reading(may_timestamp(2), loaded=9),
    ]
    runs = [make_run(1, 10), make_run(2, 10)]
    assert ask(
        "stale_days", raw_observations=raw_rows, ingest_runs=runs, lake_good=good_rows
    ) == [
        (may_date(2), 2, 10, 9, 2, 2),
        (may_date(3), 1, 10, None, 1, 1),
    ]


def test_watermark_advances_only_for_newer_rows(ask):
    state_rows = [("ahead", 21, 1), ("behind", 10, 1), ("level", 20, 1)]
    rows = [make_reading(loaded=10), make_reading(loaded=20), make_reading(loaded=20)]
    assert ask("watermark_advance", lake_state=state_rows, lake_good=rows) == [
        ("ahead", 21, 0, 21, 1),
        ("behind", 10, 2, 20, RUN_TIME_MS),
        ("level", 20, 0, 20, 1),
        (SECOND_JOB, 0, 3, 20, RUN_TIME_MS),
    ]


def test_ingest_window_includes_first_and_last_second(ask):
    timestamps = [
        "2010-04-30T23:59:59",
        may_timestamp(1, "00:00:00"),
        may_timestamp(31, "23:59:59"),
        "2010-06-01T00:00:00",
    ]
    raw_rows = [
        *map(delivered, timestamps),
        delivered(run=2),
        delivered(value=-1, run=3),
    ]
    assert ask("ingest_window", raw_observations=raw_rows) == [
        (may_date(1), 2, 2),
        (date(2010, 5, 31), 1, 1),
    ]


def test_public_schema_is_validated_after_basic_rules_without_trimming(ask):
    gauge = "GAUGE:00000001"
    rows = [delivered(station=gauge), delivered(station=gauge, attributes=None)]
    rows += [delivered(value=-1, datatype="SNOW"), delivered(datatype="RAIN ")]
    rows += [delivered(station=f"{gauge}\n", attributes="")]
    rows += [delivered(station=gauge, attributes=",,,")]
    assert ask("public_schema_validation", raw_observations=rows) == [
        (1, "good", 2),
        (1, "malformed attributes", 1),
        (1, "malformed station", 1),
        (1, "unknown datatype", 1),
        (1, "value < 0", 1),
    ]
