"""Tests for the Bloom filter used to avoid shuffling wide rows."""

import pytest

from gaugelake import frames
from tests.samples import collect_rows


@pytest.mark.parametrize(
    ("words", "most_flagged"), [(frames.FILTER_WORDS, 300), (16, 1200)]
)
def test_bloom_filter_has_no_false_negatives_and_bounded_false_positives(
    spark, monkeypatch, words, most_flagged
):
    monkeypatch.setattr(frames, "FILTER_WORDS", words)
    df = spark.range(3000).selectExpr("'mine' AS word", "int(id) AS id")
    keys_df = spark.range(0, 3000, 10).union(spark.range(2**40, 2**40 + 1))
    result_df = frames.with_bloom_filter_flag(df, keys_df, "wanted")
    flagged_ids = {
        row_id for (row_id,) in collect_rows(result_df.where("wanted"), "id")
    }
    assert result_df.columns == ["word", "id", "wanted"]
    assert flagged_ids >= set(range(0, 3000, 10)) and len(flagged_ids) <= most_flagged


def test_empty_bloom_filter_flags_no_rows(spark):
    result_df = frames.with_bloom_filter_flag(spark.range(9), spark.range(0), "wanted")
    assert collect_rows(result_df, "wanted") == [(False,)] * 9
