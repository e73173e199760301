"""Tests for ingesting API pages and runs, including replays, interruptions and restarts."""

import pytest

from gaugelake import DayWindow
from gaugelake.plans.areas import reload_areas
from gaugelake.plans.backfill import CHUNK_FINISHED, backfill
from gaugelake.plans.end_to_end import load_window
from gaugelake.plans.ingest import (
    GOOD_STORED,
    REJECTS_STORED,
    IncompleteDownload,
    IngestOptions,
    IngestReport,
    ingest_responses,
    quarantine_responses,
)
from gaugelake.plans.progress import Stopped, stop_after
from gaugelake.plans.runs import (
    RUN_FINISHED,
    ingest_runs,
    overwrite_runs,
    quarantine_runs,
)
from gaugelake.schemas import STATION_AREA
from tests.samples import (
    may_timestamp,
    collect_column,
    collect_counts,
    delivered,
    make_deliveries_df,
    make_df,
    may_date,
    make_page_body,
    make_reading,
    readings,
    make_record,
    make_requests_df,
    make_response,
    make_responses_df,
    collect_rows,
    make_run,
    make_runs_df,
)

WINDOW = DayWindow(may_date(1), may_date(2))
ACCEPT_INCOMPLETE_OPTIONS = IngestOptions(accept_incomplete=True)


@pytest.fixture
def landed():
    """Return three responses: a data page, an empty page and a synthetic error page.

    The data page has two valid records, one out-of-window record and one invalid record.
    """
    body = make_page_body(
        make_record(may_timestamp(1), 1),
        make_record(may_timestamp(2), 99999),
        make_record(may_timestamp(9), 3),
        make_record(value=-4),
    )
    return make_responses_df(
        make_response(1, body),
        make_response(2, "{}", request=2),
        make_response(3, "<p>", request=3),
    )


@pytest.fixture
def queue():
    """Return raw observations and their ingest runs.

    Run 7 loads first, then run 2 overwrites its second day with fewer rows. Each has one
    invalid row, and run 2 also has an out-of-window row.
    """
    raw_df = make_deliveries_df(
        *[
            delivered(may_timestamp(day), value, run=7)
            for day, value in [(1, 1), (2, 2), (2, 3), (1, -7)]
        ],
        *[
            delivered(may_timestamp(day), value, run=2)
            for day, value in [(2, 4), (1, 5), (2, -2)]
        ],
    )
    return raw_df, make_runs_df(
        make_run(7, loaded=10), make_run(2, loaded=20, first=2), make_run(5, loaded=30)
    )


def test_ingest_reports_all_records_and_preserves_partitions_outside_window(
    lake, landed
):
    lake.good.append(
        readings(make_reading(may_timestamp(1), 50), make_reading(may_timestamp(9), 60))
    )
    assert ingest_responses(
        lake, landed, WINDOW, 2000, ACCEPT_INCOMPLETE_OPTIONS
    ) == IngestReport(
        pages_read=2, accepted_rows=2, rejected_rows=1, outside_window_rows=1
    )
    assert collect_column(lake.good.read()) == [1, 60, 99999]
    assert collect_column(lake.bad.read()) == [-4]


@pytest.mark.parametrize("step", [GOOD_STORED, REJECTS_STORED])
def test_restarted_ingest_writes_rows_exactly_once(lake, landed, step):
    with pytest.raises(Stopped):
        ingest_responses(
            lake, landed, WINDOW, 2000, ACCEPT_INCOMPLETE_OPTIONS, stop_after(step)
        )
    lake = lake.reopened()
    ingest_responses(lake, landed, WINDOW, 2000, ACCEPT_INCOMPLETE_OPTIONS)
    assert (collect_column(lake.good.read()), collect_column(lake.bad.read())) == (
        [1, 99999],
        [-4],
    )


def test_reloading_window_does_not_double_count(lake, landed):
    load_window(lake, landed, WINDOW, 1000, ACCEPT_INCOMPLETE_OPTIONS)
    load_window(
        lake, landed, WINDOW, 2000, ACCEPT_INCOMPLETE_OPTIONS, with_maintenance=True
    )
    assert collect_column(lake.bad.read()) == [-4]
    assert collect_counts(lake.metrics.read()) == [("A", 2, 1)]
    assert collect_column(lake.state.read(), "last_ingestion_ts_ms") == [2000]


@pytest.mark.parametrize(
    "attempts",
    [
        [make_response(1, make_page_body(make_record(), count=2))],
        [
            make_response(1, make_page_body(make_record(), count=2)),
            make_response(2, "", offset=2, status=503),
        ],
        [
            make_response(1, make_page_body(make_record())),
            make_response(2, make_page_body(count=2), offset=2),
        ],
        [make_response(1, make_page_body(make_record()), offset=2)],
        [
            make_response(1, make_page_body(make_record())),
            make_response(2, None, request=2, status=None),
        ],
    ],
    ids=[
        "absent page",
        "failed page",
        "count moved",
        "no first page",
        "request unanswered",
    ],
)
def test_incomplete_download_raises_before_any_write(lake, attempts):
    with pytest.raises(IncompleteDownload):
        load_window(
            lake,
            make_responses_df(*attempts),
            options=IngestOptions(extra_keys=["sensor"]),
        )
    assert [
        table.head.number for table in lake.reopened().stored_tables().values()
    ] == [0] * 4


def test_reload_areas_is_idempotent_and_limited_to_areas_of_complete_requests(lake):
    areas_df = make_df(STATION_AREA, [("A", 1), ("B", 1), ("C", 2)])
    lake.good.append(
        readings(
            *(make_reading(station=station) for station in "ABCD"),
            make_reading(may_timestamp(2), 2),
        )
    )
    in_area = make_record(value=5)
    other_area = make_record(value=6, station="C")
    out_of_window = make_record(may_timestamp(9), 7)
    responses_df = make_responses_df(
        make_response(
            1, make_page_body(in_area, other_area, out_of_window, make_record(value=-1))
        ),
        make_response(
            2, make_page_body(other_area, make_record(value=-2), count=3), request=2
        ),
    )
    for now_ms in (2000, 3000):
        incomplete_df = reload_areas(
            lake, make_requests_df(1, 2, 3), responses_df, areas_df, now_ms
        )
        counts = collect_rows(
            incomplete_df, "request_id", "declared_records", "records_read"
        )
        assert counts == [(2, 3, 2), (3, 0, 0)]
        stored_rows = collect_rows(lake.good.read(), "station", "value")
        assert stored_rows == [("A", 2), ("A", 5), ("C", 1), ("D", 1)]
        assert collect_column(lake.bad.read()) == [-1]


def test_malformed_responses_are_quarantined_with_full_body(lake):
    # Deliberately truncate the JSON body.
    body = make_page_body(*[make_record()] * 100)[:-1]
    quarantine = lake.table("quarantine")
    quarantine_responses(
        quarantine, make_responses_df(make_response(1, body), make_response(2, "{}"))
    )
    assert collect_rows(quarantine.read(), "body", "recovered") == [(body, True)]


@pytest.mark.parametrize("step", [GOOD_STORED, REJECTS_STORED, RUN_FINISHED])
@pytest.mark.parametrize("run_id", [7, 2])
def test_ingest_runs_recovers_from_interruption_at_any_step(lake, queue, step, run_id):
    with pytest.raises(Stopped):
        ingest_runs(lake, *queue, stop_after(step, run_id))
    lake = lake.reopened()
    ingest_runs(lake, *queue)
    assert collect_rows(lake.good.read(), "value", "ingestion_ts") == [(1, 10), (4, 20)]
    assert collect_rows(lake.bad.read(), "value", "ingestion_ts") == [
        (-7, 10),
        (-2, 20),
    ]
    assert ingest_runs(lake, *queue) == []


def test_applying_runs_is_idempotent(lake, queue):
    for _ in range(2):
        overwrite_runs(lake.good, *queue)
        quarantine_runs(lake.bad, *queue)
    assert (collect_column(lake.good.read()), collect_column(lake.bad.read())) == (
        [1, 4],
        [-7, -2],
    )
    assert lake.good.head.number == lake.bad.head.number == 2


def test_run_can_be_reapplied_after_rollback_and_snapshot_expiry(lake, queue):
    overwrite_runs(lake.good, *queue)
    lake.good.restore(1)
    lake.good.expire(keep=1)
    assert collect_column(lake.good.read()) == [1, 2, 3]
    overwrite_runs(lake.good, *queue)
    assert collect_column(lake.good.read()) == [1, 4]


def test_completed_run_becomes_pending_after_table_rollback(lake, queue):
    assert ingest_runs(lake, *queue) == [7, 2, 5]
    lake.good.restore(1)
    assert ingest_runs(lake, *queue) == [2]
    lake.bad.restore(0)
    assert ingest_runs(lake, *queue) == [7, 2]
    assert (collect_column(lake.good.read()), collect_column(lake.bad.read())) == (
        [1, 4],
        [-7, -2],
    )


def test_backfill_resumes_after_last_completed_chunk(lake, queue):
    lake.good.append(
        readings(
            make_reading(may_timestamp(2), 70),
            make_reading(may_timestamp(3), 80),
            make_reading(may_timestamp(9), 90),
        )
    )
    chunks = DayWindow(may_date(1), may_date(3)).chunks(1)
    with pytest.raises(Stopped):
        backfill(lake.good, *queue, chunks, "reload", stop_after(CHUNK_FINISHED))
    good_table = lake.reopened().good
    resumed_chunks = []
    assert collect_column(good_table.read()) == [1, 70, 80, 90]
    replaced_counts = backfill(
        good_table,
        *queue,
        chunks,
        "reload",
        lambda _, chunk: resumed_chunks.append(chunk),
    )
    assert resumed_chunks == chunks[1:]
    assert list(replaced_counts.values()) == [1, 1, 0]
    assert collect_column(good_table.read()) == [1, 4, 80, 90]
