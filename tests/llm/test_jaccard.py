"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest

from gaugelake.llm.common.arrays import RaggedArray
from gaugelake.llm.jaccard import (
    Similarity,
    counted_classes,
    join,
    similar_pairs,
    similarity_classes,
)
from gaugelake.llm.jaccard.families import derive_overlaps
from gaugelake.llm.jaccard.index import probe_posting_lists
from gaugelake.llm.jaccard.join import JoinSizeLimits
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_TEXTS,
    documents,
    replace_words,
    prose,
    values,
    with_conflicting_columns,
)
from tests.samples import collect_rows

TINY_WORK_SIZES = JoinSizeLimits(list_part=3, tile_shingles=2000)
UNORDERED_WORK_SIZES = JoinSizeLimits(common_shingles=0, list_part=20)


def generate_near_duplicates(seed: int) -> dict[int, str | None]:
    """Generate chained edits, truncations and copies so that many pairs fall near any threshold."""
    rng = random.Random(seed)
    texts = [prose(n, length) for n, length in enumerate([12, 30, 60, 100, 200, 400])]
    for edit_id in range(220):
        words = rng.choice(texts).split()
        words = words[rng.choice([0, 0, len(words) // 12]) :]
        positions = rng.sample(range(len(words)), rng.choice([0, 1, 1, 2, 3]))
        texts.append(replace_words(" ".join(words), positions, edit_id))
    texts += [" ".join(rng.choices("ab", k=rng.randrange(1, 40))) for _ in range(60)]
    texts += ODD_TEXTS * 2
    return dict(zip(rng.sample(range(-1000, 1000), len(texts)), texts, strict=True))


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [
        (Similarity(4, 85), TINY_WORK_SIZES),
        (Similarity(), UNORDERED_WORK_SIZES),
        (Similarity(1, 50), JoinSizeLimits()),
    ],
)
def test_similarity_classes_match_brute_force(similarity, sizes):
    texts = generate_near_duplicates(similarity.percent)
    shingle_sets = {
        doc_id: plain.shingles(text, similarity.words) for doc_id, text in texts.items()
    }
    roots = plain.components(
        shingle_sets, plain.jaccard_pairs(shingle_sets, similarity.percent)
    )
    corpus_df = with_conflicting_columns(
        documents(texts), "set_id", "size", "component_id", "shingles"
    )
    result_df = similarity_classes(corpus_df, similarity, sizes)
    assert collect_rows(result_df, "doc_id", "n_shingles", "component_id") == [
        (doc_id, len(shingle_sets[doc_id]), roots[doc_id]) for doc_id in sorted(texts)
    ]


def test_finds_all_similar_pairs_of_distinct_shingle_sets():
    texts, set_ids = generate_near_duplicates(1), {}
    for doc_id, text in sorted(texts.items()):
        set_ids.setdefault(frozenset(plain.shingles(text, 5)), doc_id)
    expected = plain.jaccard_pairs(
        {doc_id: shingles for shingles, doc_id in set_ids.items()}, 80
    )
    pairs_df, membership_df = similar_pairs(documents(texts), sizes=TINY_WORK_SIZES)
    assert collect_rows(pairs_df) == [
        (*pair, jaccard) for pair, jaccard in sorted(expected.items())
    ]
    assert values(membership_df, "set_id") == [
        set_ids[frozenset(plain.shingles(text, 5))] if plain.words(text) else doc_id
        for doc_id, text in sorted(texts.items())
    ]


@pytest.mark.parametrize(
    ("similarity", "sizes"),
    [(Similarity(4, 85), TINY_WORK_SIZES), (Similarity(2, 60), JoinSizeLimits())],
)
def test_link_counts_match_brute_force_with_duplicate_rows(similarity, sizes):
    texts = generate_near_duplicates(similarity.percent)
    duplicates = {doc_id: text for doc_id, text in texts.items() if doc_id % 5 == 0}
    ids = sorted([*texts, *duplicates])
    shingle_sets = {
        row: plain.shingles(texts[doc_id], similarity.words)
        for row, doc_id in enumerate(ids)
    }
    edges = plain.jaccard_pairs(shingle_sets, similarity.percent)
    roots = plain.components(shingle_sets, edges)
    degrees = Counter(row for edge in edges for row in edge)
    corpus_df = with_conflicting_columns(
        documents(texts).union(documents(duplicates)), "n_links", "copies", "close"
    )
    result_df = counted_classes(corpus_df, similarity, sizes)
    assert collect_rows(result_df, "doc_id", "component_id", "n_links") == [
        (doc_id, ids[roots[row]], degrees[row]) for row, doc_id in enumerate(ids)
    ]


@pytest.mark.parametrize("percent", [30, 50, 85, 100])
def test_sets_close_to_pivot_are_pairwise_similar(percent):
    similarity = Similarity(1, percent)
    pivot = set(range(40))
    rng = random.Random(percent)
    variants = [
        pivot ^ set(rng.sample(range(80), rng.randrange(25))) for _ in range(400)
    ]
    close_sets = [
        variant
        for variant in variants
        if similarity.is_close(len(variant & pivot), len(variant), len(pivot))
    ]
    assert 1 < len(close_sets) < len(variants)
    assert all(
        100 * len(a & b) >= percent * len(a | b) for a, b in combinations(close_sets, 2)
    )


def test_counts_near_duplicate_links_without_pairwise_comparison(monkeypatch):
    candidate_counts = []
    original_tally = join.tally_families

    def tally_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_tally(candidates_df, *args)

    monkeypatch.setattr(join, "tally_families", tally_spy)
    base_text = prose(0, 400)
    texts = [
        *(replace_words(base_text, [n % 400], n) for n in range(1500)),
        *[base_text] * 500,
    ]
    assert set(values(counted_classes(documents(texts)), "n_links")) == {1999}
    assert candidate_counts == [0]


def test_counted_classes_returns_no_rows_for_empty_input():
    assert counted_classes(documents([])).isEmpty()


def test_threshold_is_inclusive_and_long_texts_are_not_truncated():
    words = [f"w{i}" for i in range(40)]
    first_half = LONG_TEXT[: len(LONG_TEXT) // 2]
    texts = [
        " ".join(part) for part in (words[:20], words[:17], words[20:], words[20:36])
    ]
    texts += [
        LONG_TEXT,
        replace_words(LONG_TEXT, [5, -5]),
        f"{first_half} {prose('end', 100_000)}",
    ]
    result_df = similarity_classes(documents(texts), Similarity(words=1, percent=85))
    assert values(result_df, "component_id") == [0, 0, 2, 3, 4, 4, 6]


def test_clusters_large_near_duplicate_group_without_pairwise_comparison(monkeypatch):
    candidate_counts = []
    original_compare = join.compare_families

    def compare_spy(candidates_df, *args):
        candidate_counts.append(candidates_df.count())
        return original_compare(candidates_df, *args)

    monkeypatch.setattr(join, "compare_families", compare_spy)
    base_text = prose(0, 400)
    texts = [
        *(replace_words(base_text, [n % 400], n) for n in range(1500)),
        *[base_text] * 500,
    ]
    assert set(values(similarity_classes(documents(texts)), "component_id")) == {0}
    assert candidate_counts == [0]


@pytest.mark.parametrize("texts", [[], [None, "", None]], ids=["no rows", "no words"])
def test_empty_input_and_blank_texts_produce_no_matches(texts):
    assert values(similarity_classes(documents(texts)), "component_id") == list(
        range(len(texts))
    )


def test_block_skipping_returns_exactly_the_pairs_within_mutual_size_bounds():
    rng = random.Random(0)
    rows = [(n % 4, n, rng.randrange(1, 9), rng.randrange(12), 0, 3) for n in range(80)]
    names = ["token", "family", "size", "reach", "spare", "role"]
    batches = probe_posting_lists(
        pa.record_batch(list(map(list, zip(*rows, strict=True))), names=names)
    )
    actual = [
        pair
        for batch in batches
        for pair in zip(batch["one"], batch["other"], strict=True)
    ]
    pairs = combinations(rows, 2)
    assert sorted(actual) == [
        (left_id, right_id)
        for (left_token, left_id, left_size, left_bound, *_), (
            right_token,
            right_id,
            right_size,
            right_bound,
            *_,
        ) in pairs
        if left_token == right_token
        and left_size <= right_bound
        and right_size <= left_bound
    ]


def test_derived_overlaps_match_intersection_sizes():
    rng = random.Random(0)
    members, probes = (
        [rng.sample(range(6000), 4000) for _ in range(n)] for n in (5, 4)
    )
    overlaps = derive_overlaps(
        *(RaggedArray.from_arrow(pa.array(sets)) for sets in (members, probes))
    )
    assert np.array_equal(
        overlaps, [[len(set(m) & set(p)) for p in probes] for m in members]
    )
