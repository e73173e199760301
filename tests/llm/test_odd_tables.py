"""Tests for every corpus query on synthetic tables with duplicate rows and nulls in each column."""

import pytest

import corpus_pipeline
from gaugelake.llm import queries
from gaugelake.llm.language_model import (
    NetworkSettings,
    score_texts,
    train_language_model,
)
from gaugelake.schemas import INT, LONG, TEXT, columns
from tests.llm.corpus import replace_words, prose
from tests.samples import make_df, collect_rows

TEXT_ONE = prose(1, 200)
DOCUMENT = columns(doc_id=LONG, text=TEXT, lang=TEXT, source=TEXT, n_chars=LONG)
DOCUMENTS = [
    (None, prose(0), "en", "web", 1),
    (None, None, None, None, None),
    *[(1, TEXT_ONE, "en", None, None)] * 2,
    (2, replace_words(TEXT_ONE, [50]), None, "web", 5),
    (3, None, "en", "web", 0),
    (4, prose(0), "en", "web", 1),
]
IDS = [None, None, 1, 1, 2, 3, 4]


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("odd")
    urls = [
        "http://a.org/",
        None,
        "http://b.com/de/",
        "http://b.com/de/",
        "b.net",
        None,
        "://",
    ]
    tables = {
        "documents": (DOCUMENT, DOCUMENTS),
        "labels": (
            columns(doc_id=LONG, quality=INT, toxic=INT),
            [(None, 1, 1), (1, 1, 0), (1, 1, 0), (2, None, None), (3, 0, 0), (4, 0, 0)],
        ),
        "pages": (columns(page_id=LONG, url=TEXT), zip(IDS, urls, strict=True)),
        "benchmark": (
            columns(item_id=LONG, text=TEXT),
            [(None, None), *[(1, prose(9, 20))] * 2],
        ),
    }
    for name, (schema, rows) in tables.items():
        make_df(schema, rows).coalesce(2).write.parquet(f"{tmp_dir}/{name}.parquet")
    return str(tmp_dir)


@pytest.mark.parametrize(
    "query",
    [
        queries.quality_scores,
        queries.bpe_round_trip,
        queries.toxicity_scores,
        queries.url_verdicts,
        queries.benchmark_leaks,
        queries.quality_verdicts,
        queries.license_findings,
    ],
)
def test_query_preserves_all_rows_and_returns_same_result_for_duplicates(
    spark, data_dir, query
):
    rows = collect_rows(query(spark, data_dir))
    assert [row[0] for row in rows] == IDS
    assert rows[2] == rows[3]


def test_rare_words_are_looked_up_independently_per_row(spark, data_dir):
    documents_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    model = train_language_model(documents_df, NetworkSettings(shards=1), max_head=5)
    counts = collect_rows(
        score_texts(documents_df, model), "doc_id", "n_tokens", "n_known"
    )
    assert counts == [
        (i, n, n) for i, n in zip(IDS, [1, 121, 201, 201, 201, 1, 121], strict=True)
    ]


def test_null_id_row_gets_component_of_its_exact_duplicate(spark, data_dir):
    components = collect_rows(
        queries.jaccard_components(spark, data_dir), "doc_id", "component_id"
    )
    assert components == list(zip(IDS, [None, 4, 1, 1, 1, 3, 4], strict=True))


def test_line_dedup_does_not_match_duplicate_row_against_itself(spark, data_dir):
    deleted_counts = collect_rows(
        queries.deduplicated_lines(spark, data_dir), "doc_id", "n_deleted_lines"
    )
    assert deleted_counts == list(zip(IDS, [0, 0, 0, 0, 0, 0, 6], strict=True))


def test_pipeline_keeps_rows_with_same_id_together(spark, data_dir):
    rows = collect_rows(corpus_pipeline.run(spark, data_dir), "doc_id", "round_trips")
    assert rows == [(doc_id, True) for doc_id in (None, None, 1, 1, 3)]
