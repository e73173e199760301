"""Tests for detecting benchmark contamination in documents."""

import numpy as np
import pytest

from gaugelake.llm.decontamination import (
    HammingIndex,
    LeakSearchConfig,
    find_leaks,
    compute_simhashes,
)
from gaugelake.schemas import LONG, TEXT, columns
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_TEXTS,
    documents,
    replace_words,
    prose,
    values,
    with_conflicting_columns,
)
from tests.samples import make_df

LENGTHS = [*range(8, 70), 150, 700]
ITEMS = {length: prose(f"item {length}", length) for length in LENGTHS}


def make_benchmark_df(rows):
    return make_df(columns(item_id=LONG, text=TEXT), rows)


@pytest.mark.parametrize("radius", [0, 3, 11])
def test_hamming_index_returns_exactly_the_fingerprints_within_radius(radius):
    rng = np.random.default_rng(radius)
    fingerprints = rng.integers(0, 2**64, 200, np.uint64)
    bit_flips = np.packbits(rng.random((2000, 64)) < rng.random((2000, 1)) / 4).view(
        np.uint64
    )
    queries = rng.choice(fingerprints, 2000) ^ bit_flips
    expected = np.nonzero(np.bitwise_count(queries[:, None] ^ fingerprints) <= radius)
    actual = HammingIndex(fingerprints, radius).neighbours(queries)
    assert set(zip(*actual, strict=True)) == set(zip(*expected, strict=True))


def test_simhash_bits_match_weighted_majority_of_window():
    rng = np.random.default_rng(0)
    hashes = rng.integers(0, 2**63, 30)
    weights = rng.integers(1, 9, 30).astype(np.int8)

    def reference_simhash(start, size):
        window = list(zip(hashes.tolist(), weights.tolist(), strict=True))[
            start : start + size
        ]
        votes = (sum(w if h >> bit & 1 else -w for h, w in window) for bit in range(64))
        return sum(1 << bit for bit, vote in enumerate(votes) if vote > 0)

    window_sizes = [1, 3, 12, 24, 48]
    assert [
        simhashes.tolist()
        for simhashes in compute_simhashes(hashes, weights, window_sizes)
    ] == [
        [reference_simhash(start, size) for start in range(31 - size)]
        for size in window_sizes
    ]


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(index_bytes=8000)]
)
def test_locates_items_regardless_of_length_and_formatting(search):
    reformatted = {n: item.upper().replace(" ", " , ") for n, item in ITEMS.items()}
    texts = [
        f"{prose(n, n % 7)} {item} {prose(-n, n % 5)}"
        for n, item in reformatted.items()
    ]
    leaks = values(
        find_leaks(documents(texts), make_benchmark_df(ITEMS.items()), search), "leaks"
    )
    assert leaks == [[(n, n % 7, n, 1.0)] for n in ITEMS]


def test_verification_accepts_small_edits_and_rejects_reordered_or_split_items():
    words = ITEMS[60].split()
    texts = [
        replace_words(ITEMS[60], [30]),
        " ".join(words[2:]),
        " ".join(reversed(words)),
    ]
    texts += [" ".join(words[:30]), " ".join(words[30:])]
    result_df = find_leaks(
        documents(texts, partitions=1), make_benchmark_df(ITEMS.items())
    )
    assert values(result_df, "contaminated") == [True, True, False, False, False]


def test_handles_edge_case_texts_and_benchmark_items():
    items = [
        (1, ITEMS[20]),
        (1, ITEMS[20]),
        (None, ITEMS[20]),
        (2, None),
        (3, ""),
        (4, "one"),
    ]
    texts = [f"{LONG_TEXT} {ITEMS[20]} {ITEMS[20]}", *ODD_TEXTS]
    result_df = find_leaks(
        with_conflicting_columns(documents(texts), "leaks", "contaminated"),
        make_benchmark_df(items),
    )
    expected_leaks = [(None, 200_000, 20, 1.0), (1, 200_000, 20, 1.0)]
    assert values(result_df, "leaks") == [expected_leaks, *[[]] * len(ODD_TEXTS)]


def test_empty_inputs_report_no_contamination():
    assert values(
        find_leaks(documents([ITEMS[20]]), make_benchmark_df([])), "contaminated"
    ) == [False]
    assert find_leaks(documents([]), make_benchmark_df(ITEMS.items())).isEmpty()
