"""Operators that partition by day must match a sequential scan of each full time series."""

import random
from datetime import datetime, timedelta
from itertools import groupby

import pytest

from gaugelake.operators.rain import rain_spells
from gaugelake.operators.reports import outages
from tests.samples import make_reading, readings, collect_rows

HOUR = timedelta(hours=1)
STEPS = [
    timedelta(microseconds=1),
    HOUR / 4,
    HOUR,
    6 * HOUR,
    6 * HOUR + timedelta(seconds=1),
]


@pytest.fixture(scope="module")
def series() -> dict[str, list[tuple[datetime, int]]]:
    """Generate readings that hit exact gap limits, cross midnight and the epoch, and skip days."""
    rng = random.Random(3)
    series_by_station = {}
    for station, repeat_probability in {"": 0.3, "A": 0.8, "a": 0.97}.items():
        time = datetime(1969, 12, 20)
        value = 1
        points = []
        for _ in range(400):
            time += rng.choice(STEPS * 6 + [72 * HOUR])
            if rng.random() > repeat_probability:
                value = rng.choice([0, 1, 7, 400, 401, 99999, 99999])
            points.append((time, value))
        series_by_station[station] = points
    return series_by_station


@pytest.fixture(scope="module")
def good(series):
    rows = [
        make_reading(*point, station)
        for station, points in series.items()
        for point in points
    ]
    return readings(*rows, *rows[::5])


def test_outages_match_reference_implementation(series, good):
    expected = []
    for station, points in series.items():
        for is_missing, run in groupby(points, key=lambda point: point[1] == 99999):
            times = [time for time, _ in run]
            recovery_time = next((time for time, _ in points if time > times[-1]), None)
            if is_missing:
                expected.append(
                    (station, "RAIN", times[0], times[-1], len(times), recovery_time)
                )
    assert collect_rows(outages(good)) == expected


def test_rain_events_match_reference_implementation(series, good):
    expected = []
    for station, points in series.items():
        events = []
        for time, amount in [point for point in points if 1 <= point[1] <= 400]:
            if not events or time - max(events[-1]) > 6 * HOUR:
                events.append({})
            events[-1][time] = amount
        for event in events:
            peak = max(
                sum(event[t] for t in event if end - HOUR < t <= end) for end in event
            )
            total = sum(event.values())
            expected.append((station, min(event), max(event), len(event), total, peak))
    assert collect_rows(rain_spells(good)) == expected


def test_measurement_overrides_missing_sentinel_at_same_timestamp():
    assert outages(readings(make_reading(value=99999), make_reading(value=0))).isEmpty()
