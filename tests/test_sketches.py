"""Compare sketch estimates with exact results."""

import random
from bisect import bisect_left, bisect_right

import pytest

from gaugelake.operators.sketches import active_stations, value_quantiles
from tests.samples import may_timestamp, may_date, make_reading, readings, collect_rows


def test_daily_and_rolling_7_day_station_estimates_are_within_tolerance():
    stations_by_day = {
        1: range(5000),
        2: range(4000, 9000),
        7: range(10),
        8: [""],
        20: ["", " "],
    }
    rows = [
        make_reading(may_timestamp(day), station=str(n))
        for day, names in stations_by_day.items()
        for n in names
    ]
    estimates = collect_rows(active_stations(readings(*rows, *rows)))
    for (day, names), estimate in zip(stations_by_day.items(), estimates, strict=True):
        weekly_stations = {
            n for d in range(day - 6, day + 1) for n in stations_by_day.get(d, [])
        }
        assert estimate[:2] == (may_date(day), 2 * len(names))
        assert estimate[2:] == pytest.approx(
            (len(names), len(weekly_stations)), rel=0.03
        )


def test_quantiles_have_bounded_rank_error_and_ignore_missing_sentinels():
    rng = random.Random(1)
    values = sorted(
        [int(rng.expovariate(1 / 500)) for _ in range(30_000)] + [-5, 2**31 - 1]
    )
    rows = [make_reading(value=value) for value in values + [99999] * 5000]
    (stats,) = value_quantiles(readings(*rng.sample(rows, len(rows)))).collect()
    assert (stats.measured_rows, stats.min_value, stats.max_value) == (
        len(values),
        -5,
        2**31 - 1,
    )
    for quantile, estimate in [(0.5, stats.p50), (0.95, stats.p95), (0.99, stats.p99)]:
        assert estimate in values
        assert bisect_left(values, estimate) <= (quantile + 0.001) * len(values)
        assert bisect_right(values, estimate) >= (quantile - 0.001) * len(values)
