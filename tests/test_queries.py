"""Tests that compare each catalog query with its reference SQL."""

from functools import partial

import pytest

from gaugelake.queries import catalog, streams
from tests.awkward_data import generate_edge_case_tables, write_datasets
from tests.comparison import assert_matches_sql

QUERIES_WITH_STATEMENT = [name for name in catalog.QUERIES if catalog.statement(name)]
QUERIES_WITHOUT_STATEMENT = [
    name for name in catalog.QUERIES if name not in QUERIES_WITH_STATEMENT
]
STREAMING_QUERIES = [name for name in QUERIES_WITH_STATEMENT if name in vars(streams)]


@pytest.fixture(scope="module", params=["typical", "awkward", "empty"])
def data_dir(request, data_root, tmp_path_factory) -> str:
    if request.param == "typical":
        return str(data_root / "sf0.001")
    tables = generate_edge_case_tables() if request.param == "awkward" else {}
    return write_datasets(tmp_path_factory.mktemp(request.param), tables)


@pytest.mark.parametrize("name", QUERIES_WITH_STATEMENT)
def test_query_matches_reference_sql(spark, data_dir, name):
    assert_matches_sql(
        catalog.QUERIES[name](spark, data_dir), catalog.statement(name), data_dir
    )


@pytest.mark.parametrize("name", QUERIES_WITHOUT_STATEMENT)
def test_query_without_reference_sql_returns_no_duplicates(spark, data_dir, name):
    """Smoke-test the query. Correctness of the results is covered by the operator tests."""
    rows = catalog.QUERIES[name](spark, data_dir).collect()
    assert len(set(rows)) == len(rows)


@pytest.mark.parametrize("name", STREAMING_QUERIES)
def test_streaming_query_matches_reference_sql_across_micro_batches(
    spark, tmp_path, monkeypatch, name
):
    stream_one_file_per_batch = partial(streams.stream_dataset, files_per_batch=1)
    monkeypatch.setattr(streams, "stream_dataset", stream_one_file_per_batch)
    data_dir = write_datasets(tmp_path, generate_edge_case_tables(seed=1), files=3)
    assert_matches_sql(
        catalog.QUERIES[name](spark, data_dir), catalog.statement(name), data_dir
    )
