"""Multinomial logistic regression over the word n-grams of a paragraph."""

from __future__ import annotations

from dataclasses import dataclass, replace
from itertools import product

import numpy as np
import pandas as pd
import pyarrow as pa

from gaugelake.llm.common.arrays import RaggedArray, log_sum_exp, mix64
from gaugelake.llm.common.words import extract_terms

NGRAM_LENGTHS = (1, 2, 3)

# Class 0 is "unknown": no licence, or none of the known families.
UNKNOWN = 0


def hash_word_ngrams(words: RaggedArray, length: int) -> RaggedArray:
    ngrams = words.grams(length)
    return ngrams.holding(mix64(ngrams.values, length))


def lookup_ngram_indices(ngrams: RaggedArray, vocabulary: pd.Index) -> RaggedArray:
    """Return each row's distinct ``vocabulary`` indices, dropping out-of-vocabulary n-grams."""
    indices = vocabulary.get_indexer(ngrams.values)
    return ngrams.holding(indices).where(indices >= 0).distinct()


@dataclass(frozen=True)
class ParagraphClassifier:
    """A linear classifier. ``weights`` has a row per vocabulary n-gram and a column per class."""

    vocabulary: pd.Index
    weights: np.ndarray
    biases: np.ndarray

    @classmethod
    def untrained(cls, templates: pa.Array, n_classes: int) -> ParagraphClassifier:
        """Create a zero-weight classifier whose only features are the n-grams of ``templates``."""
        words = extract_terms(templates).hashes()
        ngrams = np.unique(
            np.concatenate([hash_word_ngrams(words, n).values for n in NGRAM_LENGTHS])
        )
        return cls(
            pd.Index(ngrams), np.zeros((len(ngrams), n_classes)), np.zeros(n_classes)
        )

    def features(self, words: RaggedArray) -> RaggedArray:
        indices, *higher_orders = (
            lookup_ngram_indices(hash_word_ngrams(words, n), self.vocabulary)
            for n in NGRAM_LENGTHS
        )
        for ngram_indices in higher_orders:
            indices = indices.followed_by(ngram_indices)
        return indices

    def logits(self, features: RaggedArray) -> np.ndarray:
        return features.total(self.weights[features.values]) + self.biases

    def probabilities(self, features: RaggedArray) -> np.ndarray:
        logits = self.logits(features)
        return np.exp(logits - log_sum_exp(logits)[:, None])

    def trained(
        self,
        features: RaggedArray,
        labels: np.ndarray,
        rng: np.random.Generator,
        epochs: int = 12,
        batch_size: int = 128,
        learning_rate: float = 0.5,
        weight_decay: float = 1e-3,
    ) -> ParagraphClassifier:
        """Return a copy trained with AdaGrad on L2-regularised cross-entropy loss."""
        model = replace(self, weights=self.weights.copy(), biases=self.biases.copy())
        weight_accumulator = np.ones_like(self.weights)
        bias_accumulator = np.ones_like(self.biases)
        order = np.concatenate([rng.permutation(len(labels)) for _ in range(epochs)])
        for batch in np.array_split(order, len(order) // batch_size + 1):
            batch_features = features.take(batch)
            errors = model.probabilities(batch_features)
            errors[np.arange(len(batch)), labels[batch]] -= 1
            grad_weights = weight_decay * model.weights
            grad_biases = errors.sum(axis=0)
            np.add.at(
                grad_weights, batch_features.values, errors[batch_features.owners]
            )
            weight_accumulator += np.square(grad_weights)
            bias_accumulator += np.square(grad_biases)
            model.weights[:] -= (
                learning_rate * grad_weights / np.sqrt(weight_accumulator)
            )
            model.biases[:] -= learning_rate * grad_biases / np.sqrt(bias_accumulator)
        return model

    def calibrated(
        self, features: RaggedArray, labels: np.ndarray
    ) -> ParagraphClassifier:
        """Return a copy with its temperature and unknown-class bias tuned on held-out examples."""
        logits = self.logits(features)
        is_unknown = np.arange(len(self.biases)) == UNKNOWN

        def loss(params: tuple[float, float]) -> float:
            adjusted = params[0] * logits + params[1] * is_unknown
            return (
                log_sum_exp(adjusted) - adjusted[np.arange(len(labels)), labels]
            ).mean()

        scale, offset = min(
            product(np.geomspace(0.5, 2, 9), np.linspace(-3, 3, 13)), key=loss
        )
        biases = scale * self.biases + offset * is_unknown
        return replace(self, weights=scale * self.weights, biases=biases)
