"""Tests for the utilities shared by the text operators."""

import random

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from gaugelake.llm.common.arrays import slice_by_weight
from gaugelake.llm.common.components import connected_components
from gaugelake.llm.common.counting import is_sampled, top_keys_by_count
from gaugelake.llm.common.gaussian import (
    chi_square_quantile,
    moment_sums,
    unpack_moments,
)
from gaugelake.llm.common.words import split_lowercase_words, extract_terms
from gaugelake.llm.statistics import with_statistics
from gaugelake.schemas import DOUBLE, LONG, columns
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_TEXTS,
    collect_by_id,
    documents,
    with_conflicting_columns,
)
from tests.samples import make_df, collect_rows


@settings(deadline=None, database=None)
@given(st.lists(st.none() | st.text("aAbé É\t\n\x00\u2003", max_size=40), max_size=6))
def test_word_hashes_match_iff_words_match(texts):
    hashes = split_lowercase_words(
        pa.array(["skipped", *texts], pa.string())[1:]
    ).hashes()
    expected = [plain.lower_words(text) for text in texts]
    assert hashes.counts.tolist() == list(map(len, expected))
    words = [word for doc_words in expected for word in doc_words]
    assert len(set(zip(words, hashes.values, strict=True))) == len(set(words))
    assert len(set(hashes.values)) == len(set(words))


def test_extract_terms_ignores_unicode_case_and_punctuation():
    hashes = extract_terms(
        pa.array(["«Ärger»\u00a0— ¿QUÉ?… x-1", "ärger qué x 1"])
    ).hashes()
    assert hashes.row(0).tolist() == hashes.row(1).tolist()


def test_slice_by_weight_covers_all_items_and_splits_after_oversized_item():
    assert list(slice_by_weight(np.array([3, 3, 50, 1, 1]), 10)) == [
        slice(0, 3),
        slice(3, 5),
    ]
    assert list(slice_by_weight(np.array([], int), 10)) == []


def test_top_keys_by_count_respects_limit_without_splitting_ties():
    counts_df = make_df(columns(key=LONG, count=LONG), [(1, 5), (2, 9), (3, 2), (4, 2)])
    assert top_keys_by_count(counts_df, 3)["key"].to_pylist() == [2, 1]
    assert top_keys_by_count(counts_df, 4)["key"].to_pylist() == [2, 1, 3, 4]


def test_sampling_approximates_target_size_and_keeps_all_rows_of_small_table(spark):
    ids_df = spark.range(10_000)
    assert ids_df.where(is_sampled(F.col("id"), 1000, 10_000)).count() == pytest.approx(
        1000, rel=0.1
    )
    assert ids_df.where(is_sampled(F.col("id"), 10_000, 10_000)).count() == 10_000


def test_moments_and_quantiles_match_known_values():
    points = np.random.default_rng(0).normal(size=(50, 2))
    df = make_df(columns(x=DOUBLE, y=DOUBLE), points.tolist())
    count, mean, covariance = unpack_moments(
        df.agg(moment_sums([df.x, df.y])).first()[0]
    )
    assert (count, mean) == (50, pytest.approx(points.mean(axis=0)))
    assert covariance == pytest.approx(np.cov(points.T, bias=True))
    assert chi_square_quantile(0.975, 6) == pytest.approx(14.449, abs=1e-3)


def test_connected_components_on_path_star_and_random_graphs():
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [
        *zip(path, path[1:], strict=False),
        *((900, leaf) for leaf in range(700, 899)),
        (5, 5),
    ]
    edges += [(rng.randrange(100, 300), rng.randrange(100, 300)) for _ in range(120)]
    roots = plain.components({node for edge in edges for node in edge}, edges)
    components_df = connected_components(make_df(columns(a=LONG, b=LONG), edges * 2))
    assert collect_rows(components_df) == sorted(
        pair for pair in roots.items() if pair[0] != pair[1]
    )


def test_statistics_match_reference_and_overwrite_conflicting_columns():
    texts = [*ODD_TEXTS, LONG_TEXT, "a b c d\na b c d", "c a b"]
    rows_by_id = collect_by_id(
        with_statistics(with_conflicting_columns(documents(texts), "n_words", "other"))
    )
    for text, row in zip(texts, rows_by_id.values(), strict=True):
        expected = plain.text_statistics(text)
        assert {name: row[name] for name in expected} == expected
        assert row.other == "mine"


def test_invalid_utf8_bytes_count_as_replacement_characters():
    invalid_utf8_df = documents(["x"]).withColumn(
        "text", F.lit(b"a\xff b").cast("string")
    )
    assert collect_rows(with_statistics(invalid_utf8_df), "n_words", "word_chars") == [
        (2, 3)
    ]
