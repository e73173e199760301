"""Model tests using brute-force references, held-out data and injected faults."""

import math
import random
from datetime import datetime, timedelta
from itertools import product
from statistics import fmean, median, pstdev

import pytest
from pyspark.sql import functions as F

from gaugelake.functions.time import event_day
from gaugelake.models.clipping import ClippingConfig, compute_clipped_bounds
from gaugelake.models.clusters import cluster_stations
from gaugelake.models.faults import detect_suspect_readings
from gaugelake.models.imputation import estimate_rain
from gaugelake.models.missing_days import (
    forecast_missing_days,
    build_station_day_examples,
)
from gaugelake.operators.rain import aggregate_rain_by_timestamp
from gaugelake.queries.learning import (
    TRAINING_CUT,
    score_fault_detection,
    station_quality_clusters,
)
from gaugelake.sources.datasets import read_dataset
from tests.samples import (
    may_timestamp,
    collect_column,
    may_date,
    make_reading,
    readings,
    make_reject,
    make_rejects_df,
    collect_rows,
)


@pytest.fixture(scope="module")
def good(spark, data_root):
    return read_dataset(spark, str(data_root / "sf0.01"), "lake_good")


def compute_expected_clip_stats(values: list[int]) -> tuple:
    inliers, iterations = values, 0
    while iterations < 10:
        mean, threshold = fmean(inliers), 3.5 * pstdev(inliers) + 1e-6
        next_inliers = [value for value in inliers if abs(value - mean) <= threshold]
        if len(next_inliers) == len(inliers):
            break
        inliers, iterations = next_inliers, iterations + 1
    return (
        iterations,
        len(inliers),
        len(values) - len(inliers),
        min(inliers),
        max(inliers),
        fmean(inliers),
    )


@pytest.mark.parametrize("values_per_row", [4096, 2], ids=["within rows", "by passes"])
def test_sigma_clipping_matches_brute_force(values_per_row):
    rng = random.Random(5)
    series = {
        "single": [7],
        "equal": [3] * 20,
        "skewed": [int(rng.expovariate(0.1)) for _ in range(500)] + [2**31 - 1, -900],
        "narrow and large": [2**31 - 1 - rng.randrange(3) for _ in range(99)]
        + [2**31 - 30],
        "never settles": [0] * 30 + [4**power for power in range(15)],
    }
    rows = [
        make_reading(value=value, station=station)
        for station, values in series.items()
        for value in [*values, 99999]
    ]
    bounds = compute_clipped_bounds(
        readings(*rows), ClippingConfig(values_per_row=values_per_row)
    ).collect()
    assert {row.station: tuple(row[2:]) for row in bounds} == {
        station: pytest.approx(compute_expected_clip_stats(values), rel=1e-12)
        for station, values in series.items()
    }


def test_clusters_are_compact_and_assign_stations_to_nearest_centroid(spark, data_root):
    stations = station_quality_clusters(spark, str(data_root / "sf0.01")).collect()
    points_by_centroid = {}
    for row in stations:
        centroid = (row.centre_missing, row.centre_reject)
        points_by_centroid.setdefault(centroid, []).append(
            (row.missing_share, row.reject_share)
        )

    def compute_centroid(points):
        return [fmean(axis) for axis in zip(*points, strict=True)]

    def sum_squared_distances(centroid, points):
        return sum(math.dist(centroid, point) ** 2 for point in points)

    assert len(points_by_centroid) == len({row.cluster_no for row in stations}) == 4
    for centroid, points in points_by_centroid.items():
        assert math.dist(centroid, compute_centroid(points)) < 0.01
        assert all(
            min(points_by_centroid, key=lambda c: math.dist(c, point)) == centroid
            for point in points
        )
    all_points = [point for points in points_by_centroid.values() for point in points]
    within_cluster_sse = sum(
        sum_squared_distances(*cluster) for cluster in points_by_centroid.items()
    )
    assert within_cluster_sse <= 0.4 * sum_squared_distances(
        compute_centroid(all_points), all_points
    )


def test_single_station_forms_its_own_cluster():
    good_df = readings(
        *[make_reading()] * 15,
        *[make_reading(value=99999)] * 5,
        make_reading(station="small"),
    )
    clusters_df = cluster_stations(
        good_df, make_rejects_df(*[make_reject()] * 5, make_reject(station=None))
    )
    assert collect_rows(clusters_df) == [("A", 0.25, 0.2, 1, 0.25, 0.2)]


def test_forecast_outperforms_training_base_rate(good):
    train_df = build_station_day_examples(good).where(F.col("event_day") < TRAINING_CUT)
    base_rate = fmean(collect_column(train_df, "had_missing"))
    predictions = collect_rows(
        forecast_missing_days(good, TRAINING_CUT), "had_missing", "probability"
    )
    assert all(0 <= probability <= 1 for _, probability in predictions)
    brier_score = fmean(
        (probability - label) ** 2 for label, probability in predictions
    )
    assert brier_score <= 0.95 * fmean(
        (base_rate - label) ** 2 for label, _ in predictions
    )


def test_forecast_does_not_leak_same_day_or_future_data(good):
    def forecast_by_station(df):
        forecast_df = forecast_missing_days(df, TRAINING_CUT).where(
            F.col("event_day") == may_date(10)
        )
        return dict(collect_rows(forecast_df, "station", "probability"))

    masked_value = F.when(event_day() >= may_date(10), 99999).otherwise(F.col("value"))
    expected = forecast_by_station(good)
    assert expected and forecast_by_station(
        good.withColumn("value", masked_value)
    ) == pytest.approx(expected)


def test_imputation_outperforms_median_baseline_on_held_out_data(good):
    train_df = aggregate_rain_by_timestamp(
        good.where(event_day() < TRAINING_CUT)
    ).dropna()
    train_median = median(collect_column(train_df, "amount"))
    estimates = collect_rows(estimate_rain(good, TRAINING_CUT), "measured", "estimate")
    assert all(0 <= estimate <= 400 for _, estimate in estimates)
    held_out = [pair for pair in estimates if pair[0] is not None]
    mae = fmean(abs(estimate - measured) for measured, estimate in held_out)
    assert mae <= 0.9 * fmean(abs(train_median - measured) for measured, _ in held_out)


def test_imputation_uses_neighbours_across_midnight_without_target_leakage():
    def make_pre_midnight_readings(day, amount):
        return [
            make_reading(may_timestamp(day, f"23:{minute}:00"), amount)
            for minute in (15, 30, 45)
        ]

    def estimate_at_midnight(previous_value, target_value):
        train_rows = [
            row
            for day in range(1, 9)
            for row in make_pre_midnight_readings(day, 3 * day)
        ]
        df = readings(
            *train_rows,
            *make_pre_midnight_readings(20, previous_value),
            make_reading(may_timestamp(21, "00:00:00"), target_value),
        )
        return (
            estimate_rain(df, may_date(10))
            .where(event_day() == may_date(21))
            .first()
            .estimate
        )

    estimate = estimate_at_midnight(previous_value=20, target_value=99999)
    assert estimate_at_midnight(previous_value=20, target_value=400) == pytest.approx(
        estimate
    )
    assert estimate_at_midnight(previous_value=2, target_value=99999) < estimate / 2


def test_detects_injected_faults_without_flagging_healthy_gauges():
    rng = random.Random(11)
    timestamps = [
        datetime(2010, 3, 1) + timedelta(hours=3 * step) for step in range(480)
    ]
    stations = ["spiking", "stuck", "drifting", *[f"sound {n}" for n in range(10)]]
    series = {
        station: [int(rng.lognormvariate(2, 0.6)) for _ in timestamps]
        for station in stations
    }
    series["spiking"][100] = 9000
    series["stuck"][200:230] = [9] * 30
    series["drifting"][400:] = [value + 40 for value in series["drifting"][400:]]
    series["scattered"] = [900] + [rng.randrange(50, 400) for _ in timestamps[1:]]
    series["in other units"] = [rng.randrange(900, 1100) for _ in timestamps]
    series["dry"] = [0] * len(timestamps)
    series["out of order"] = [99999] * len(timestamps)
    rows = [
        make_reading(timestamp, value, station)
        for station, values in series.items()
        for timestamp, value in zip(timestamps, values, strict=True)
    ]
    detected = {}
    for row in detect_suspect_readings(readings(*rows, *rows[::7])).collect():
        detected.setdefault((row.station, row.fault), set()).add(row.eventtime)
    assert detected.pop(("spiking", "spike")) == {timestamps[100]}
    assert detected.pop(("scattered", "spike")) == {timestamps[0]}
    assert (
        set(timestamps[200:230])
        <= detected.pop(("stuck", "stuck"))
        <= set(timestamps[198:232])
    )
    assert (
        set(timestamps[432:])
        <= detected.pop(("drifting", "drift"))
        <= set(timestamps[400:])
    )
    assert not detected


def test_detects_faults_in_sparse_and_short_series():
    rng = random.Random(5)

    def generate_readings(
        station, days, readings_per_day, transform=lambda day, value: value
    ):
        for day, hour in product(days, range(readings_per_day)):
            timestamp = datetime(2010, 3, 1, hour) + timedelta(day)
            yield make_reading(
                timestamp, transform(day, int(rng.lognormvariate(2, 0.4))), station
            )

    every_third_day = range(0, 90, 3)
    every_ninth_day = range(0, 90, 9)
    rows = list(
        generate_readings(
            "drifting", every_third_day, 4, lambda day, value: value + 40 * (day >= 72)
        )
    )
    rows += generate_readings(
        "spiking", every_ninth_day, 1, lambda day, value: 350 if day == 45 else value
    )
    rows += generate_readings("seen once", [0], 1, lambda *_: 10**6)
    rows += generate_readings(
        "in other units", every_ninth_day, 1, lambda _, value: 20 * value
    )
    for number in range(10):
        rows += generate_readings(f"sparse {number}", every_third_day, 4)
        rows += generate_readings(f"short {number}", every_ninth_day[: number + 1], 1)
    detected_df = detect_suspect_readings(readings(*rows))
    assert (
        collect_column(detected_df.where("fault = 'drift'"), "station")
        == ["drifting"] * 24
    )
    other_stations_df = detected_df.where("station != 'drifting'")
    assert collect_rows(other_stations_df, "station", "fault", "value") == [
        ("seen once", "spike", 10**6),
        ("spiking", "spike", 350),
    ]


def test_fault_detection_meets_precision_and_recall_thresholds(spark, data_root):
    scores = score_fault_detection(spark, str(data_root / "sf0.01")).collect()
    assert sorted(row.fault for row in scores) == ["drift", "spike", "stuck"]
    assert all(row.precision > 0.75 and row.recall > 0.4 for row in scores)
