"""Tests for the corpus pipeline, using a synthetic corpus that exercises every stage."""

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from gaugelake.llm.datasets import held_out
from gaugelake.llm.queries import (
    QUALITY_FOLD,
    TOXICITY_FOLD,
    quality_scores,
    toxicity_scores,
)
from gaugelake.schemas import INT, LONG, TEXT, columns
from gaugelake.storage.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    collect_by_id,
    documents,
    replace_words,
    prose,
    values,
    with_conflicting_columns,
)
from tests.samples import make_df

PASSAGE = prose("passage", 60, 60)
ITEM = prose("item", 30)
ONE_LINE = prose("line", 300, 300)
TOXIC_TEXTS = {n: f"{prose(n)} zorblax" for n in range(200, 240)}
TEXTS = {
    0: f"{prose(0)} zorblax\n{PASSAGE}",
    1: f"{prose(1)}\n{PASSAGE}",
    2: f"{prose(2)}\n{PASSAGE}",
    3: prose(1),
    4: ONE_LINE,
    5: replace_words(ONE_LINE, [100]),
    6: f"{prose(6)} {ITEM}",
    7: None,
    8: "",
    9: "",
    10: LONG_TEXT,
    **{n: prose(n) for n in range(11, 200)},
    **TOXIC_TEXTS,
}


def write_corpus(
    output_dir, texts, transform_labels=lambda labels_df: labels_df
) -> str:
    labels = [(n, n % 2, None if n == 0 else int(n in TOXIC_TEXTS)) for n in texts]
    tables = {
        "documents": documents(texts).withColumn(
            "n_chars", F.length("text").cast("long")
        ),
        "labels": transform_labels(
            make_df(columns(doc_id=LONG, quality=INT, toxic=INT), labels)
        ),
        "benchmark": make_df(
            columns(item_id=LONG, text=TEXT), [(0, ITEM)] if texts else []
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{output_dir}/{name}.parquet")
    return str(output_dir)


def test_each_stage_removes_expected_content_and_preserves_schema(spark, tmp_path):
    data_dir = write_corpus(tmp_path, TEXTS)
    conflicting_cols = (
        "score",
        "document",
        "n_deleted_lines",
        "component_id",
        "leaks",
        "token_ids",
    )
    docs_df = with_conflicting_columns(
        spark.read.parquet(f"{data_dir}/documents.parquet"), *conflicting_cols
    )
    expected_dtypes = docs_df.dtypes
    remaining_ids = set(TEXTS)
    *filter_stages, (_, tokenize) = corpus_pipeline.STAGES
    for (_, stage), dropped_ids in zip(
        filter_stages, [{0, *TOXIC_TEXTS}, {3}, {5}, {6}], strict=True
    ):
        docs_df = materialize(stage(spark, docs_df, data_dir))
        rows, remaining_ids = collect_by_id(docs_df), remaining_ids - dropped_ids
        assert (docs_df.dtypes, set(rows)) == (expected_dtypes, remaining_ids)
    assert {row[name] for row in rows.values() for name in conflicting_cols} == {"mine"}
    assert {n: row.text for n, row in rows.items() if row.text != TEXTS[n]} == {
        2: prose(2)
    }
    assert rows[2].n_chars == len(prose(2))

    token_rows = collect_by_id(tokenize(spark, docs_df, data_dir))
    assert set(token_rows) == remaining_ids and all(
        row.round_trips for row in token_rows.values()
    )
    assert [n for n, row in token_rows.items() if not row.n_tokens] == [7, 8, 9]


def test_empty_corpus_returns_no_rows(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(tmp_path, {})).isEmpty()


@pytest.mark.parametrize(
    ("query", "label", "fold"),
    [
        (quality_scores, "quality", QUALITY_FOLD),
        (toxicity_scores, "toxic", TOXICITY_FOLD),
    ],
)
def test_held_out_labels_do_not_leak_into_scores(spark, tmp_path, query, label, fold):
    def flip_held_out_labels(labels_df):
        return labels_df.withColumn(
            label, F.abs(F.col(label) - held_out(*fold).cast("int"))
        )

    texts = {n: text for n, text in TEXTS.items() if n > 10}
    baseline_dir = write_corpus(tmp_path / "honest", texts)
    flipped_dir = write_corpus(tmp_path / "flipped", texts, flip_held_out_labels)
    expected = values(query(spark, baseline_dir), "score")
    assert values(query(spark, flipped_dir), "score") == pytest.approx(expected)
