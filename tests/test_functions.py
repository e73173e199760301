"""Edge-case tests for column expressions. Malformed inputs are synthetic."""

import json
import random
from datetime import date, datetime

import pytest
from pyspark.sql import functions as F

from gaugelake import DayWindow
from gaugelake.functions import rules, time
from gaugelake.functions.measures import percent
from gaugelake.schemas import LONG, TEXT, TIME, columns
from tests.samples import make_df, may_date, make_page_body


def map_inputs_to_outputs(column_fn, inputs, input_type=TEXT) -> dict:
    """Apply ``column_fn`` to the inputs and return a dict mapping each input to its output."""
    df = make_df(columns(given=input_type), [[value] for value in inputs])
    return dict(df.select("given", column_fn(F.col("given"))).collect())


def test_parse_eventtime_accepts_only_valid_timestamps_in_exact_format():
    valid_inputs = ["2010-05-01T00:15:00", "2012-02-29T23:59:59", "1969-12-31T23:59:59"]
    invalid_inputs = [
        None,
        "",
        "junk",
        "2010-05-01",
        "2010-05-01 00:15:00",
        "2010-05-01T00:15:00.000",
        "2010-05-01T00:15:00Z",
        "2010-5-1T0:15:00",
        "2010/05/01T00:15:00",
        " 2010-05-01T00:15:00",
        "2010-05-01T00:15:00\n",
        "2010-02-30T00:00:00",
        "2010-05-01T24:00:00",
        "2010-05-01T23:59:60",
        "0000-01-01T00:00:00",
    ]
    expected = {
        text: datetime.fromisoformat(text) for text in valid_inputs
    } | dict.fromkeys(invalid_inputs)
    assert map_inputs_to_outputs(time.parse_eventtime, expected) == expected


def test_timestamp_in_session_timezone_dst_gap_is_parsed_as_utc():
    text = "2010-03-14T02:30:00"
    assert map_inputs_to_outputs(time.parse_eventtime, [text]) == {
        text: datetime(2010, 3, 14, 2, 30)
    }


def test_recover_eventtime_allows_at_most_one_format_deviation():
    timestamp = datetime(2010, 5, 1, 0, 15)
    expected = {
        "2010-05-01T00:15:00": timestamp,
        "2010-05-01 00:15:00": timestamp,
        "2010-05-01T00:15:00.000": timestamp,
        "2010-05-01T00:15:00Z": timestamp,
        "2010-05-01 00:15:00Z": None,
        "2010-05-01T00:15:00.000Z": None,
        "2010-05-01T00:15:00.001": None,
        "2010-02-30 00:15:00": None,
    }
    assert map_inputs_to_outputs(time.recover_eventtime, expected) == expected


def test_timestamp_round_trips_through_parse_and_format():
    inputs = ["0001-01-01T00:00:00", "1969-12-31T23:59:59", "9999-12-31T23:59:59"]
    formatted = map_inputs_to_outputs(
        lambda col: time.format_source_timestamp(time.parse_eventtime(col)), inputs
    )
    assert formatted == {text: text for text in inputs}


def test_event_day_truncates_to_utc_date_including_before_epoch():
    expected = {
        datetime(2010, 5, 1): may_date(1),
        datetime(2010, 5, 1, 23, 59, 59, 999999): may_date(1),
        datetime(1969, 12, 31, 23, 59, 59): date(1969, 12, 31),
    }
    assert map_inputs_to_outputs(time.event_day, expected, TIME) == expected


def test_parse_integer_accepts_only_sign_and_digits_within_int32_range():
    expected = {"7": 7, " +7 ": 7, "-0": 0, "007": 7, "-2147483648": -(2**31)}
    expected |= dict.fromkeys(
        ["2147483648", "7.0", "1e3", "\t7", "7\n", "", "true", None]
    )
    assert map_inputs_to_outputs(rules.parse_integer, expected) == expected


def test_percent_returns_zero_for_zero_denominator():
    percentages = map_inputs_to_outputs(
        lambda total: percent(F.lit(1), total), [0, 3], LONG
    )
    assert percentages == {0: 0.0, 3: pytest.approx(100 / 3)}


def test_chunks_cover_a_window_without_overlap():
    window = DayWindow(may_date(1), may_date(31))
    chunks = window.chunks(7)
    assert [len(chunk.days()) for chunk in chunks] == [7, 7, 7, 7, 3]
    assert [day for chunk in chunks for day in chunk.days()] == window.days()


def test_day_window_rejects_datetimes_and_reversed_bounds():
    with pytest.raises(TypeError):
        DayWindow(datetime(2010, 5, 1, 6), may_date(2))
    with pytest.raises(ValueError):
        DayWindow(may_date(2), may_date(1))
