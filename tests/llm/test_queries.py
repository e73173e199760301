"""Tests for the corpus queries against reference implementations and held-out labels."""

import hashlib
import os
import re
import struct
import subprocess
import sys
import zlib
from collections import Counter

import pyarrow.parquet as pq
import pytest
from tokenizers import Tokenizer

from gaugelake.llm import queries
from gaugelake.llm.datasets import TOKENIZER_FILE
from tests.conftest import ROOT
from tests.llm import plain
from tests.llm.corpus import collect_by_id, values
from tests.samples import collect_rows


@pytest.fixture(scope="module")
def data_dir(data_root):
    return str(data_root / "sf0.01")


@pytest.fixture(scope="module")
def texts(data_dir):
    return column(data_dir, "documents", "text")


def column(data_dir: str, table_name: str, column_name: str) -> dict:
    table = pq.read_table(f"{data_dir}/{table_name}.parquet")
    return dict(
        sorted(
            zip(
                table.column(0).to_pylist(), table[column_name].to_pylist(), strict=True
            )
        )
    )


def fold_of(doc_id: int, num_folds: int) -> int:
    return zlib.crc32(str(doc_id).encode()) % num_folds


def schema_starts_with(df, prefix: str) -> bool:
    return ", ".join(f"{name} {dtype}" for name, dtype in df.dtypes).startswith(prefix)


@pytest.mark.parametrize(
    ("query", "label", "folds", "fold", "threshold", "accuracy"),
    [
        (queries.quality_scores, "quality", 5, 0, 0.3, 0.97),
        (queries.toxicity_scores, "toxic", 3, 1, 0.7, 0.95),
    ],
)
def test_classifiers_meet_accuracy_target_on_held_out_labels(
    spark, data_dir, texts, query, label, folds, fold, threshold, accuracy
):
    result_df = query(spark, data_dir)
    assert schema_starts_with(
        result_df, "doc_id bigint, held_out boolean, score double, predicted int"
    )
    rows = collect_by_id(result_df)
    assert [row.held_out for row in rows.values()] == [
        fold_of(n, folds) == fold for n in texts
    ]
    assert all(row.predicted == (row.score >= threshold) for row in rows.values())
    labels = column(data_dir, "labels", label)
    correct = [
        rows[n].predicted == true_label
        for n, true_label in labels.items()
        if rows[n].held_out
    ]
    assert sum(correct) >= accuracy * len(correct)


def test_token_digests_match_tokenizers_library(spark, data_dir, texts):
    tokenizer = Tokenizer.from_file(
        os.path.join(os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    )

    def compute_digests(text):
        ids = tokenizer.encode(text, add_special_tokens=False).ids
        payloads = (
            struct.pack(f"<{len(ids)}I", *ids),
            tokenizer.decode(ids, False).encode(),
        )
        return len(ids), *(hashlib.sha256(payload).hexdigest() for payload in payloads)

    expected = [(doc_id, *compute_digests(text)) for doc_id, text in texts.items()]
    assert collect_rows(queries.bpe_round_trip(spark, data_dir)) == expected


def test_connected_components_and_degrees_match_all_pairs_reference(
    spark, data_dir, texts
):
    shingle_sets = {
        doc_id: set(map(hash, plain.shingles(text, 4)))
        for doc_id, text in texts.items()
    }
    edges = plain.jaccard_pairs(shingle_sets, 85)
    roots = plain.components(shingle_sets, edges)
    degrees = Counter(node for edge in edges for node in edge)
    result_df = queries.jaccard_components(spark, data_dir)
    assert schema_starts_with(
        result_df, "doc_id bigint, n_shingles bigint, component_id bigint"
    )
    expected = [(n, len(shingle_sets[n]), roots[n], degrees[n]) for n in texts]
    assert collect_rows(result_df.drop("set_id")) == expected


def test_url_verdicts_cover_all_pages_and_model_mostly_agrees_with_rules(
    spark, data_dir
):
    result_df = queries.url_verdicts(spark, data_dir)
    assert schema_starts_with(
        result_df, "page_id bigint, host string, path string, rule string, verdict"
    )
    rows = collect_by_id(result_df, "page_id")
    assert list(rows) == list(column(data_dir, "pages", "url"))
    matched_rows = [row for row in rows.values() if row.rule]
    agreeing_rows = [
        row
        for row in matched_rows
        if (row.block_probability > 0.5) == (row.verdict == "block")
    ]
    assert len(agreeing_rows) > 0.9 * len(matched_rows)


def test_line_deduplication_matches_reference(spark, data_dir, texts):
    expected = list(plain.remove_repeated_spans(texts, 3, 50).values())
    assert values(queries.deduplicated_lines(spark, data_dir), "text") == expected


def test_flags_documents_containing_benchmark_items_as_contaminated(
    spark, data_dir, texts
):
    def normalize(text):
        return " ".join(["", *re.findall(r"\w+", text.lower()), ""])

    items = [normalize(text) for text in column(data_dir, "benchmark", "text").values()]
    expected = [
        any(item in text for item in items) for text in map(normalize, texts.values())
    ]
    assert any(expected)
    assert values(queries.benchmark_leaks(spark, data_dir), "contaminated") == expected


def test_language_model_outperforms_unigram_baseline_on_held_out_texts(
    spark, data_dir, texts
):
    train_texts = [text for doc_id, text in texts.items() if fold_of(doc_id, 5) != 1]
    result_df = queries.language_model_scores(spark, data_dir)
    assert schema_starts_with(
        result_df.drop("doc_id", "held_out"), "n_tokens bigint, n_known bigint, train_"
    )
    rows = collect_by_id(result_df)
    for doc_id, expected in plain.unigram_scores(train_texts, texts).items():
        row = rows[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-9
        )
    held_out = [row for row in rows.values() if row.held_out]
    assert held_out[0].train_tokens == sum(
        len(plain.words(text)) + 1 for text in train_texts
    )
    assert sum(row.score for row in held_out) > 0.95 * sum(
        row.base_score for row in held_out
    )


def test_quality_rules_match_reference_statistics_and_meet_accuracy_target(
    spark, data_dir, texts
):
    rows = collect_by_id(queries.quality_verdicts(spark, data_dir))
    for doc_id, text in texts.items():
        counts = plain.text_statistics(text)
        base_failed = (
            counts["n_words"] < 50 or 2 * counts["n_repeat_words"] > counts["n_words"]
        )
        assert rows[doc_id][:7] == (doc_id, *counts.values(), base_failed)
    labels = column(data_dir, "labels", "quality")
    correct = [
        rows[n].kept == true_label
        for n, true_label in labels.items()
        if not rows[n].base_failed
    ]
    assert sum(correct) >= 0.98 * len(correct)


def test_detects_license_only_in_documents_with_a_notice(spark, data_dir, texts):
    expected = [
        bool(re.search("[Ll]icense|rights reserved", text)) for text in texts.values()
    ]
    licenses = values(queries.license_findings(spark, data_dir), "license")
    assert [family != "unknown" for family in licenses] == expected


def test_query_runs_from_command_line(data_root, tmp_path):
    data_dir = str(data_root / "sf0.001")
    command = [sys.executable, "-m", "gaugelake.llm", "--local-cores", "2"]
    args = ["license_findings", data_dir, str(tmp_path / "found.parquet")]
    subprocess.run([*command, *args], cwd=ROOT, check=True, timeout=300)
    licenses = column(str(tmp_path), "found", "license")
    assert list(licenses) == list(column(data_dir, "documents", "text"))
