"""Tests for the data quality checks, using small lakes with known issues."""

from datetime import date, datetime

from gaugelake import DayWindow
from gaugelake.operators import checks
from gaugelake.plans.audit import audit
from gaugelake.plans.ledger import refresh_metrics
from gaugelake.schemas import DAY_REPORT, METRICS, STATE
from tests.samples import (
    may_timestamp,
    make_df,
    may_date,
    make_reading,
    readings,
    make_reject,
    make_rejects_df,
    collect_rows,
)


def make_day_report(
    day: int, row_count: int | None, hour: int = 0, area: int = 1
) -> tuple:
    return area, may_date(day), row_count, datetime(2010, 6, 1, hour)


def test_missing_days_report_nearest_days_with_data_even_outside_window():
    good_df = readings(
        make_reading("1970-01-01T00:00:00"), make_reading(may_timestamp(2), 99999)
    )
    assert collect_rows(
        checks.missing_days(good_df, DayWindow(may_date(1), may_date(3)))
    ) == [
        (may_date(1), date(1970, 1, 1), may_date(2)),
        (may_date(3), may_date(2), None),
    ]


def test_station_gaps_report_earliest_longest_gap_on_tie():
    days = {"always": range(1, 6), "elsewhere": [20], "once": [3]}
    good_df = readings(
        *[
            make_reading(may_timestamp(day), station=name)
            for name in days
            for day in days[name]
        ]
    )
    assert collect_rows(
        checks.find_station_gaps(good_df, DayWindow(may_date(1), may_date(5)))
    ) == [
        ("elsewhere", 5, 5, may_date(1)),
        ("once", 4, 2, may_date(1)),
    ]


def test_plans_reload_for_days_with_fewer_rows_than_latest_successful_report():
    reports = [
        make_day_report(3, 9),
        make_day_report(3, 2, hour=1),
        make_day_report(3, None, hour=2),
        make_day_report(3, 1, area=2),
    ]
    reports += [make_day_report(4, 1), make_day_report(5, 4), make_day_report(10, 0)]
    good_df = readings(
        make_reading(may_timestamp(3)),
        make_reading(may_timestamp(4)),
        make_reading(may_timestamp(10)),
    )
    reload_plan_df = checks.find_weeks_to_reload(good_df, make_df(DAY_REPORT, reports))
    assert collect_rows(reload_plan_df) == [
        (may_date(3), may_date(3), may_date(5), 2, 1, 6)
    ]


def test_rows_at_watermark_are_not_pending():
    good_df = readings(
        make_reading(loaded=10),
        make_reading(loaded=20),
        make_reading(may_timestamp(2), loaded=20),
    )
    state_df = make_df(STATE, [("a", 10, 0), ("b", 20, 0), ("c", 21, 0)])
    assert collect_rows(checks.compute_watermark_lag(state_df, good_df)) == [
        ("a", 10, 20, 10, "behind", 2, 2),
        ("b", 20, 20, 0, "fresh", 0, 0),
        ("c", 21, 20, -1, "ahead", 0, 0),
    ]


def test_identifies_each_type_of_metrics_inconsistency():
    stored_metrics = {
        "sound": (1, 0, 0.0),
        "impossible counts": (1, 2, 0.0),
        "wrong percentage": (2, 1, 0.5),
        "not in good": (0, 0, 0.0),
        "counts differ": (2, 0, 0.0),
    }
    metrics_df = make_df(
        METRICS, [(station, *row, 0) for station, row in stored_metrics.items()]
    )
    processed_rows = [
        make_reading(station=name)
        for name in ("sound", "counts differ", "not in metrics")
    ]
    good_df = readings(*processed_rows, make_reading(station="sound", loaded=1001))
    problems = collect_rows(
        checks.find_inconsistent_metrics(metrics_df, good_df, mark=1000),
        "station",
        "problem",
    )
    assert len(problems) == 5
    assert all(station == problem for station, problem in problems)


def test_audit_passes_valid_lake_and_counts_violations_in_invalid_lake(lake):
    reports_df = make_df(DAY_REPORT, [make_day_report(1, 1), make_day_report(2, 1)])
    lake.good.append(readings(make_reading(value=99999)))
    refresh_metrics(lake, now_ms=1)
    assert set(
        audit(lake, DayWindow(may_date(1), may_date(1)), reports_df).values()
    ) == {0}

    lake.good.append(
        readings(make_reading(value=401), *[make_reading(loaded=2000)] * 3)
    )
    lake.bad.append(make_rejects_df(*[make_reject()] * 4))
    assert audit(lake, DayWindow(may_date(1), may_date(2)), reports_df) == {
        "missing_days": 1,
        "rows_per_day": 2,
        "value_range": 1,
        "state_fresh": 3,
        "bad_empty": 4,
        "metrics_match": 1,
    }
