"""Test data builders with sensible defaults, so tests specify only the relevant fields."""

import json
from collections import Counter
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from gaugelake import schemas
from gaugelake.frames import literal_frame

NOON = "2010-05-01T12:00:00"


def may_date(day: int) -> date:
    return date(2010, 5, day)


def may_timestamp(day: int, time_of_day: str = "12:00:00") -> str:
    """Return a May 2010 timestamp string in the source format."""
    return f"{may_date(day)}T{time_of_day}"


def parse_timestamp(text: str) -> datetime:
    return datetime.fromisoformat(text)


def epoch_ms(time: datetime) -> int:
    return (time - datetime(1970, 1, 1)) // timedelta(milliseconds=1)


def make_reading(
    time=NOON, value=1, station="A", datatype="RAIN", loaded=1000, flags=("", "", "R")
):
    """Build a row for the ``good`` table."""
    time = parse_timestamp(time) if isinstance(time, str) else time
    return time, datatype, station, flags, value, epoch_ms(time), loaded


def make_reject(
    time="junk", value=1, station="A", reason="eventtime not parseable", loaded=1000
):
    """Build a row for the ``bad`` table."""
    return time, "RAIN", station, ",,R", value, reason, loaded


def delivered(
    time=NOON, value=1, station="A", datatype="RAIN", attributes=",,R", run=1
):
    """Build a raw observation row as received by an ingest run."""
    return run, time, datatype, station, attributes, value


def make_run(run_id, loaded, first=1, last=31):
    """Build an ingest run row covering a date range in May 2010."""
    return run_id, loaded, may_date(first), may_date(last)


def make_record(time=NOON, value=1, station="A", **extra_fields):
    """Build an observation record for an API response page."""
    fields = {"date": time, "datatype": "RAIN", "station": station, "attributes": ",,R"}
    return {**fields, "value": value, **extra_fields}


def make_page_body(*records, count=None):
    """Build a valid JSON response body."""
    resultset = {"count": len(records) if count is None else count}
    return json.dumps({"metadata": {"resultset": resultset}, "results": records})


def make_response(page_id, body, request=1, offset=1, status=200, minute=0):
    """Build a response row for a page fetch attempted ``minute`` minutes into the download."""
    return (
        page_id,
        request,
        offset,
        datetime(2010, 6, 1) + timedelta(minutes=minute),
        status,
        body,
    )


def request(request_id):
    """Build a paginated request row for one area and one week."""
    return request_id, request_id, may_date(1), may_date(7), datetime(2010, 6, 1)


def make_df(schema: StructType, rows) -> DataFrame:
    return literal_frame(SparkSession.active(), rows, schema)


def readings(*rows) -> DataFrame:
    return make_df(schemas.GOOD, rows)


def make_rejects_df(*rows) -> DataFrame:
    return make_df(schemas.BAD, rows)


def make_deliveries_df(*rows) -> DataFrame:
    return make_df(schemas.RUN_OBSERVATION, rows)


def make_runs_df(*rows) -> DataFrame:
    return make_df(schemas.INGEST_RUN, rows)


def make_responses_df(*rows) -> DataFrame:
    return make_df(schemas.RESPONSE, rows)


def make_requests_df(*request_ids: int) -> DataFrame:
    return make_df(schemas.PAGE_REQUEST, map(request, request_ids))


def collect_rows(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns (all by default) as sorted tuples, with nulls first."""
    rows = map(tuple, df.select(*columns or "*").collect())
    return sorted(rows, key=lambda row: [(value is not None, value) for value in row])


def collect_column(df: DataFrame, column: str = "value") -> list:
    return [value for (value,) in collect_rows(df, column)]


def collect_counts(metrics_df: DataFrame) -> list[tuple]:
    return collect_rows(
        metrics_df, "station", "total_observations", "missing_observations"
    )


def compute_expected_counts(good_df: DataFrame) -> list[tuple]:
    """Return the expected `collect_counts` result for metrics up to date with ``good_df``."""
    rows = collect_rows(good_df, "station", "value")
    totals = Counter(station for station, _ in rows)
    return [
        (station, total, rows.count((station, 99999)))
        for station, total in totals.items()
    ]
