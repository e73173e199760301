"""Tests for the insert-only, upsert and accumulating merge strategies."""

import pytest

from gaugelake.operators import merge
from gaugelake.operators.metrics import aggregate_station_batch
from gaugelake.plans.repair import merge_into
from gaugelake.schemas import INT, METRICS, TEXT, columns
from tests.samples import make_df, make_reading, readings, collect_rows

KEY_CONTENT_SCHEMA = columns(key=TEXT, content=INT)
TARGET_ROWS = [("both", 1), ("old", None)]
SOURCE_ROWS = [("both", None), ("new", 3)]


def test_insert_only_merge_preserves_existing_rows():
    merged_df = merge.insert_absent(
        make_df(KEY_CONTENT_SCHEMA, TARGET_ROWS),
        make_df(KEY_CONTENT_SCHEMA, SOURCE_ROWS),
        ["key"],
    )
    assert collect_rows(merged_df) == [
        ("both", 1, "kept"),
        ("new", 3, "inserted"),
        ("old", None, "kept"),
    ]


def test_upsert_replaces_entire_row_including_source_nulls():
    merged_df = merge.replace_or_insert(
        make_df(KEY_CONTENT_SCHEMA, TARGET_ROWS),
        make_df(KEY_CONTENT_SCHEMA, SOURCE_ROWS),
        ["key"],
    )
    assert collect_rows(merged_df) == [
        ("both", None, "replaced"),
        ("new", 3, "inserted"),
        ("old", None, "kept"),
    ]


@pytest.mark.parametrize("how", [merge.insert_absent, merge.replace_or_insert])
def test_merge_into_is_idempotent(lake, how):
    table = lake.table("pairs").create_from(make_df(KEY_CONTENT_SCHEMA, TARGET_ROWS))
    first_merge_df = merge_into(
        table, make_df(KEY_CONTENT_SCHEMA, SOURCE_ROWS), ["key"], how
    )
    merge_into(table, make_df(KEY_CONTENT_SCHEMA, SOURCE_ROWS), ["key"], how)
    assert collect_rows(table.read()) == collect_rows(first_merge_df.drop("action"))


def test_accumulate_updates_only_stations_in_batch():
    metrics_df = make_df(METRICS, [("A", 3, 0, 0.0, 1), ("idle", 2, 5, 0.5, 1)])
    batch_df = aggregate_station_batch(
        readings(make_reading(value=99999), make_reading(station="new"))
    )
    assert collect_rows(merge.accumulate(metrics_df, batch_df, now_ms=9)) == [
        ("A", 4, 1, 25.0, 9),
        ("idle", 2, 5, 0.5, 1),
        ("new", 1, 0, 0.0, 9),
    ]
