"""Tests for the log-bilinear language model's gradient, normalisation and training."""

import math
import random

import numpy as np
import pytest

from gaugelake.llm.language_model import (
    NetworkSettings,
    score_texts,
    train_language_model,
)
from gaugelake.llm.language_model.network import Network
from tests.llm import plain
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_TEXTS,
    collect_by_id,
    documents,
    prose,
    with_conflicting_columns,
)

SMALL_NETWORK = NetworkSettings(shortlist=40, dimensions=8, batch=64, shards=2)


def counting(seed: int) -> str:
    """Generate a cyclic sequence in which each word determines the next."""
    return " ".join(f"w{(seed + step) % 30}" for step in range(100))


TRAINING_TEXTS = [*map(counting, range(200)), *map(prose, range(10)), *ODD_TEXTS]


@pytest.fixture(scope="module")
def model():
    return train_language_model(documents(TRAINING_TEXTS), SMALL_NETWORK, max_head=60)


@pytest.fixture
def network():
    rng = np.random.default_rng(0)
    noise_probs = rng.dirichlet(np.ones(12))
    return Network(
        noise_probs,
        SMALL_NETWORK,
        rng.normal(0, 0.4, Network.initial(noise_probs, SMALL_NETWORK).weights.shape),
    )


def test_gradient_matches_finite_differences_of_noise_contrastive_loss(network):
    rng = np.random.default_rng(1)
    contexts = rng.integers(0, 13, (6, 2))
    symbols = rng.integers(0, 12, 6)
    noise_samples = rng.integers(0, 12, (2, 4))

    def nce_loss(weights):
        inputs, positions, targets, biases = network.parts(weights)
        logits = (
            inputs[contexts].reshape(6, -1) @ positions @ targets.T
            + biases
            - math.log(4)
        )
        positive_loss = np.logaddexp(0, -logits[np.arange(6), symbols])
        return (
            positive_loss.sum()
            + np.logaddexp(
                0, np.take_along_axis(logits, noise_samples.repeat(3, 0), 1)
            ).sum()
        )

    steps = 1e-5 * np.eye(len(network.weights))
    base_weights = network.weights
    numerical_gradient = [
        (nce_loss(base_weights + step) - nce_loss(base_weights - step)) / 2e-5
        for step in steps
    ]
    assert network.gradient(contexts, symbols, noise_samples) == pytest.approx(
        numerical_gradient, abs=1e-4
    )


def test_probabilities_sum_to_one_for_new_and_cached_contexts(network):
    for context in ([3, 4], [4, 3], [12, 12], [3, 4]):
        log_probs = network.log_probabilities(np.tile(context, (12, 1)), np.arange(12))
        assert np.exp(log_probs).sum() == pytest.approx(1, abs=1e-5)


def test_counts_and_unigram_scores_match_reference_including_tail_words(model):
    texts = dict(enumerate([*ODD_TEXTS, LONG_TEXT, prose(0), prose(0), counting(0)]))
    rows_by_id = collect_by_id(
        score_texts(
            with_conflicting_columns(documents(texts), "score", "key", "tail"), model
        )
    )
    for doc_id, expected in plain.unigram_scores(TRAINING_TEXTS, texts).items():
        row = rows_by_id[doc_id]
        assert (row.n_tokens, row.n_known, row.base_score) == pytest.approx(
            expected, rel=1e-9
        )
        assert -math.inf < row.score < 0
    assert len(model.symbols.head) <= 60 < model.n_distinct
    assert model.symbols.masses.sum() == model.n_tokens + 0.5 * (model.n_distinct + 256)


def test_network_learns_word_order(model):
    ordered = " ".join(counting(7).split()[:60])
    shuffled = " ".join(random.Random(0).sample(ordered.split(), 60))
    ordered_row, shuffled_row = collect_by_id(
        score_texts(documents([ordered, shuffled]), model)
    ).values()
    assert ordered_row.base_score == pytest.approx(shuffled_row.base_score)
    assert (
        ordered_row.score > ordered_row.base_score / 3
        and shuffled_row.score < shuffled_row.base_score
    )


def test_empty_input_trains_uniform_model_and_scores_no_rows(model):
    untrained_model = train_language_model(documents([]), SMALL_NETWORK)
    row = score_texts(documents(["two words"]), untrained_model).first()
    assert (row.n_tokens, row.n_known) == (3, 0)
    assert (row.base_score, row.perplexity) == pytest.approx((0, 256), abs=1e-3)
    assert score_texts(documents([]), model).isEmpty()
