"""Test streaming jobs across micro-batches, including restarts after a mid-batch failure."""

import pytest
from pyspark.errors import StreamingQueryException

from gaugelake.plans import repair
from gaugelake.plans.ingest import GOOD_STORED, REJECTS_STORED
from gaugelake.plans.progress import stop_after
from gaugelake.streaming import monitors, observations, pages
from gaugelake.streaming.sink import BATCH_STORED, run_available_now
from tests.samples import (
    may_timestamp,
    collect_column,
    collect_counts,
    delivered,
    make_deliveries_df,
    epoch_ms,
    parse_timestamp,
    make_page_body,
    make_reading,
    readings,
    make_record,
    make_response,
    make_responses_df,
    collect_rows,
    make_run,
    make_runs_df,
)


@pytest.fixture
def feed(spark, lake, tmp_path):
    """Append rows to the source directory, then start the job and run it until they are stored.

    With ``stop``, the job first fails at that step, so that Spark replays the micro-batch.
    """
    source_dir = str(tmp_path / "arrivals")

    def append_and_run(job, df, stop=None) -> None:
        df.write.mode("append").parquet(source_dir)
        stream_df = spark.readStream.schema(df.schema).parquet(source_dir)
        if stop:
            with pytest.raises(StreamingQueryException, match="Stopped"):
                run_available_now(
                    job(stream_df, lake=lake.reopened(), progress=stop_after(stop))
                )
        run_available_now(job(stream_df, lake=lake.reopened()))
        lake.refresh()

    return append_and_run


@pytest.mark.parametrize("stop", [GOOD_STORED, BATCH_STORED])
def test_each_row_is_routed_exactly_once(lake, feed, stop):
    feed(
        observations.route, make_deliveries_df(delivered(value=1), delivered(value=-1))
    )
    feed(
        observations.route,
        make_deliveries_df(delivered(value=1), delivered(value=-2)),
        stop,
    )
    assert (collect_column(lake.good.read()), collect_column(lake.bad.read())) == (
        [1, 1],
        [-2, -1],
    )


def test_each_partition_contains_exactly_the_rows_of_its_latest_run(lake, feed):
    def job(raw_df, **kwargs):
        return observations.keep_latest_runs(
            raw_df, make_runs_df(make_run(1, 20), make_run(2, 10)), **kwargs
        )

    def make_batch(*entries):
        return make_deliveries_df(
            *[
                delivered(may_timestamp(day), value, run=run_id)
                for run_id, day, value in entries
            ]
        )

    feed(job, make_batch((2, 1, 21), (1, 2, 12), (2, 3, 23)))
    feed(job, make_batch((1, 1, 11), (2, 2, 22), (1, 2, 12)), BATCH_STORED)
    assert collect_column(lake.good.read()) == [11, 12, 12, 23]


def test_deduplication_drops_late_duplicates_and_keeps_distinct_rows(lake, feed):
    original = delivered(attributes=None)
    variants = [delivered(attributes=""), delivered(attributes=None, value=2)]
    feed(
        observations.pass_on_once,
        make_deliveries_df(original, original, delivered(may_timestamp(31), 3)),
    )
    feed(
        observations.pass_on_once,
        make_deliveries_df(original, *variants, delivered(None)),
        BATCH_STORED,
    )
    stored_rows = collect_rows(
        observations.distinct_table(lake).read(), "value", "attributes"
    )
    assert stored_rows == [(1, None), (1, ""), (2, None), (3, ",,R")]


@pytest.mark.parametrize("stop", [GOOD_STORED, REJECTS_STORED, BATCH_STORED])
def test_refetched_page_replaces_stored_page_unless_stale_or_invalid(lake, feed, stop):
    initial_df = make_responses_df(
        make_response(
            1,
            make_page_body(
                make_record(may_timestamp(1), 1),
                make_record(may_timestamp(2), 2),
                make_record(value=-1),
            ),
        ),
        make_response(
            2,
            make_page_body(make_record(may_timestamp(1), 3), make_record(value=-2)),
            request=2,
            minute=5,
        ),
    )
    refetched_df = make_responses_df(
        make_response(
            3, make_page_body(make_record(may_timestamp(3), 99999)), minute=1
        ),
        make_response(4, make_page_body(make_record(value=4)), request=2, minute=4),
        make_response(
            5, make_page_body(make_record(value=5)), request=2, minute=6, status=500
        ),
    )
    feed(pages.ingest_landing, initial_df)
    feed(pages.ingest_landing, refetched_df, stop)
    assert (collect_column(lake.good.read()), collect_column(lake.bad.read())) == (
        [3, 99999],
        [-2],
    )
    assert collect_rows(pages.page_totals(lake)) == [
        (1, 1, 3, 1, 1, 0),
        (2, 1, 2, 1, 0, 1),
    ]


def test_refetch_also_deletes_rows_moved_by_repairs(lake, feed):
    body = make_page_body(
        make_record(may_timestamp(1), 1),
        make_record(f"{may_timestamp(2)}Z", 2),
        make_record(value=-3),
    )
    feed(pages.ingest_landing, make_responses_df(make_response(1, body)))
    repair.recover_rejects(lake, 2000)
    repair.deduplicate_bad_table(lake.bad)
    assert (collect_column(lake.good.read()), collect_column(lake.bad.read())) == (
        [1, 2],
        [-3],
    )
    feed(
        pages.ingest_landing,
        make_responses_df(make_response(2, body.replace("Z", ""), minute=1)),
    )
    assert (collect_column(lake.good.read()), collect_column(lake.bad.read())) == (
        [1, 2],
        [-3],
    )


def test_pages_from_different_requests_can_share_an_id(lake, feed):
    response_a = make_response(1, make_page_body(make_record(value=1)))
    response_b = make_response(1, make_page_body(make_record(value=2)), request=2)
    feed(pages.ingest_landing, make_responses_df(response_a, response_b))
    feed(
        pages.ingest_landing,
        make_responses_df(
            make_response(2, make_page_body(make_record(value=3)), minute=1)
        ),
    )
    assert collect_column(lake.good.read()) == [2, 3]


def test_station_totals_count_replayed_batch_once(lake, feed):
    feed(monitors.track_stations, readings(make_reading(), make_reading(station="B")))
    feed(
        monitors.track_stations,
        readings(make_reading(value=99999, loaded=1)),
        BATCH_STORED,
    )
    assert collect_counts(monitors.read_live_metrics(lake)) == [
        ("A", 2, 1),
        ("B", 1, 0),
    ]


def test_late_row_updates_hourly_aggregate_and_can_trigger_alert(lake, feed):
    feed(
        monitors.track_hours,
        make_deliveries_df(
            *[delivered(may_timestamp(1))] * 9, delivered(may_timestamp(31), 99999)
        ),
    )
    feed(
        monitors.track_hours,
        make_deliveries_df(delivered(may_timestamp(1, "12:59:59"), 99999)),
        BATCH_STORED,
    )
    hourly_metrics = collect_rows(
        monitors.read_hourly_missing(lake), "hour_start", "missing_pct", "alert"
    )
    assert hourly_metrics == [
        (parse_timestamp(may_timestamp(1)), 10.0, True),
        (parse_timestamp(may_timestamp(31)), 100.0, False),
    ]


def test_station_is_marked_silent_when_other_stations_advance_event_time(lake, feed):
    def make_batch(*entries):
        ingestion_ts = epoch_ms(parse_timestamp(may_timestamp(20)))
        return readings(
            *[
                make_reading(may_timestamp(day), *rest, loaded=ingestion_ts)
                for day, *rest in entries
            ]
        )

    feed(
        monitors.track_status,
        make_batch((1, 1, "quiet"), (2, 2, "late"), (2, 3, "failing")),
    )
    future_dated_entry = (31, 4, "quiet")
    second_batch_df = make_batch(
        (5, 99999, "failing"), (1, 99999, "late"), future_dated_entry
    )
    feed(monitors.track_status, second_batch_df, BATCH_STORED)
    assert collect_rows(
        monitors.read_station_status(lake), "station", "last_value", "status"
    ) == [
        ("failing", 3, "outage"),
        ("late", 2, "ok"),
        ("quiet", 1, "silent"),
    ]


def test_status_table_stores_only_changed_or_newly_silent_stations(lake, feed):
    ingestion_ts = epoch_ms(parse_timestamp(may_timestamp(20)))
    other_stations = [f"other {i}" for i in range(50)]

    def ingest_and_count(day, *stations):
        df = readings(
            *[
                make_reading(may_timestamp(day), 1, station, loaded=ingestion_ts)
                for station in stations
            ]
        )
        feed(monitors.track_status, df)
        return monitors.station_status_table(lake).read().count()

    def get_active_stations():
        return collect_rows(
            monitors.read_station_status(lake).where("status != 'silent'"), "station"
        )

    assert ingest_and_count(1, "busy", *other_stations) == 51
    assert (ingest_and_count(4, "busy"), len(get_active_stations())) == (52, 51)
    assert (ingest_and_count(5, "busy"), get_active_stations()) == (
        52 + 1 + 51,
        [("busy",)],
    )
    assert (ingest_and_count(2, "other 7"), get_active_stations()) == (
        105,
        [("busy",), ("other 7",)],
    )
