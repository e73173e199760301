"""Test validation rules, rejection reasons and the contents of good and rejected rows."""

from gaugelake.operators.validation import (
    bad_rows,
    classify,
    good_rows,
    with_ingestion_ts,
)
from tests.samples import (
    NOON,
    delivered,
    make_deliveries_df,
    parse_timestamp,
    may_date,
    make_page_body,
    collect_rows,
)


def get_bad_reasons(rows, **options) -> list:
    return [
        row.bad_reason
        for row in classify(make_deliveries_df(*rows), **options).collect()
    ]


def test_bad_reason_is_first_failed_rule():
    expected = {
        delivered(None, None, None, None): "eventtime not parseable",
        delivered(value=-1, station=None, datatype=None): "datatype is null",
        delivered(value=None, station=None): "station is null",
        delivered(value=None): "value is null",
        delivered(value=-1): "value < 0",
    }
    assert get_bad_reasons(expected) == list(expected.values())


def test_zero_missing_sentinel_and_empty_strings_are_valid():
    rows = [
        delivered(value=0),
        delivered(value=99999),
        delivered(station="", datatype=""),
    ]
    assert get_bad_reasons([*rows, delivered(attributes=None)]) == [None] * 4


def test_strict_rules_are_applied_after_basic_rules():
    station_id = "GAUGE:00000001"
    expected = {
        delivered(value=-1, datatype="rain"): "value < 0",
        delivered(datatype="rain"): "unknown datatype",
        delivered(station=station_id + "\n", attributes=""): "malformed station",
        delivered(station=station_id, attributes=",,,"): "malformed attributes",
        delivered(station=station_id, attributes=None): None,
    }
    assert get_bad_reasons(expected, strict=True) == list(expected.values())


def test_good_rows_are_normalised_and_rejects_keep_raw_values():
    raw_df = make_deliveries_df(
        delivered("2010-05-01T00:15:00", 4), delivered(NOON, -4, attributes=" x,")
    )
    classified_df = classify(with_ingestion_ts(raw_df, 77))
    assert collect_rows(good_rows(classified_df)) == [
        (
            parse_timestamp("2010-05-01T00:15:00"),
            "RAIN",
            "A",
            ["", "", "R"],
            4,
            1272672900000,
            77,
            may_date(1),
        )
    ]
    assert collect_rows(bad_rows(classified_df)) == [
        (NOON, "RAIN", "A", " x,", -4, "value < 0", 77)
    ]


def test_attributes_are_split_at_every_comma():
    expected = {None: None, "": [""], ",": ["", ""], "P,, T,": ["P", "", " T", ""]}
    raw_df = make_deliveries_df(*[delivered(attributes=text) for text in expected])
    actual = [
        row.attributes_arr
        for row in good_rows(classify(with_ingestion_ts(raw_df, 1))).collect()
    ]
    assert actual == list(expected.values())
