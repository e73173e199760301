"""Tests for line-level deduplication against a brute-force reference implementation."""

import random

import pytest

from gaugelake.llm.line_dedup import (
    RunThresholds,
    delete_repeated_runs,
    find_repeated_runs,
)
from tests.llm import plain
from tests.llm.corpus import (
    ODD_TEXTS,
    collect_by_id,
    documents,
    prose,
    values,
    with_conflicting_columns,
)
from tests.samples import collect_rows


@pytest.mark.parametrize(
    "long_run", [RunThresholds(), RunThresholds(1, 50), RunThresholds(5, 12)]
)
def test_deletes_exactly_the_lines_in_long_repeated_runs(long_run):
    rng = random.Random(long_run.min_lines)
    lines = [
        prose(n, n_words, n_words)
        for n, n_words in enumerate([1, 1, 2, 3, 5, 8, 24, 26, 49, 50])
    ]
    lines += ["", " \t", f"  {lines[0]}\r"]
    texts = ["\n".join(rng.choices(lines, k=rng.randrange(25))) for _ in range(60)]
    texts = dict(zip(rng.sample(range(999), 84), [*texts, *ODD_TEXTS * 2], strict=True))
    expected = plain.remove_repeated_spans(
        texts, long_run.min_lines, long_run.min_words
    )
    deduplicated_df = delete_repeated_runs(documents(texts), long_run)
    assert values(deduplicated_df, "text") == list(expected.values())


def test_keeps_first_occurrence_of_run_whose_lines_appeared_separately():
    texts = ["a\n1\nb\n2\nc", "x\na\nb\nc", "y\na\n\nb\nc\nz", "a\nb"]
    assert collect_rows(find_repeated_runs(documents(texts)).distinct()) == [
        (2, 1, 4, 1)
    ]
    deduplicated_df = delete_repeated_runs(
        with_conflicting_columns(documents(texts), "n_deleted_lines", "lines")
    )
    assert [
        (row.text, row.n_deleted_lines, row.lines)
        for row in collect_by_id(deduplicated_df).values()
    ] == [
        (texts[0], 0, "mine"),
        (texts[1], 0, "mine"),
        ("y\nz", 4, "mine"),
        (texts[3], 0, "mine"),
    ]


def test_deduplicates_long_text_and_passage_shared_by_thousands_of_documents():
    long_text = "\n".join(map(str, range(40_000)))
    passage = prose(0, 60, 60)
    texts = [
        long_text,
        f"{long_text}\nend",
        *(f"own {n}\n{passage}" for n in range(3000)),
    ]
    expected = [long_text, "end", texts[2], *(f"own {n}" for n in range(1, 3000))]
    assert values(delete_repeated_runs(documents(texts)), "text") == expected


def test_empty_input_returns_no_rows():
    assert delete_repeated_runs(documents([])).isEmpty()
