"""A log-bilinear language model trained with noise-contrastive estimation (Mnih and Teh, 2012).

The context embeddings are projected by position-specific matrices and summed into a predicted
embedding. A symbol's score is the dot product of its target embedding with that prediction, plus
its bias and unigram log probability. Training only discriminates true symbols from unigram noise,
so it never sums over the vocabulary; scoring does, and is exactly normalised.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import cached_property

import numpy as np

from gaugelake.llm.common.arrays import RaggedArray, log_sum_exp, mix64, sigmoid

# Number of examples that share noise samples, so that scoring the noise is a matrix product.
_SHARING = 32
_CONTEXT_BATCH_SIZE = 128
_CONTEXT_CACHE_SIZE = 1 << 22


@dataclass(frozen=True)
class NetworkSettings:
    """Model and training hyperparameters.

    The ``shortlist`` most frequent tokens each get their own symbol. Training makes ``epochs``
    passes over ``shards`` corpus shards, averaging the weights across tasks after each shard.
    """

    shortlist: int = 2000
    context: int = 2
    dimensions: int = 24
    noise_samples: int = 16
    batch: int = 2048
    learning_rate: float = 0.1
    shards: int = 4
    epochs: int = 1
    seed: int = 0


class Network:
    """A log-bilinear model whose parameter matrices are views into one flat weight vector."""

    def __init__(
        self, noise_probs: np.ndarray, settings: NetworkSettings, weights: np.ndarray
    ):
        self.noise = noise_probs
        self.settings = settings
        self.weights = weights.astype(np.float32)

    @classmethod
    def initial(cls, noise_probs: np.ndarray, settings: NetworkSettings) -> Network:
        """Initialise with zero target embeddings, reproducing the unigram model ``noise_probs``."""
        vocab_size = len(noise_probs)
        dim = settings.dimensions
        n_weights = (
            vocab_size + 1 + settings.context * dim + vocab_size
        ) * dim + vocab_size
        network = cls(noise_probs, settings, np.zeros(n_weights))
        inputs, positions, _, _ = network.parts(network.weights)
        inputs[:] = np.random.default_rng(settings.seed).normal(0, 0.1, inputs.shape)
        positions[:] = np.tile(np.eye(dim), (settings.context, 1)) / settings.context
        return network

    def parts(self, vector: np.ndarray) -> list[np.ndarray]:
        """Return views of the input embeddings, position matrices, target embeddings and biases.

        The last input embedding represents start-of-text padding.
        """
        vocab_size = len(self.noise)
        rows = vector[:-vocab_size].reshape(-1, self.settings.dimensions)
        return [
            rows[: vocab_size + 1],
            rows[vocab_size + 1 : -vocab_size],
            rows[-vocab_size:],
            vector[-vocab_size:],
        ]

    def contexts(self, symbols: RaggedArray) -> np.ndarray:
        """Return the preceding symbols for each position in each text, most recent first."""
        lagged = [
            np.where(
                symbols.positions < lag, len(self.noise), np.roll(symbols.values, lag)
            )
            for lag in range(1, self.settings.context + 1)
        ]
        return np.stack(lagged, axis=1)

    def log_probabilities(
        self, contexts: np.ndarray, symbols: np.ndarray
    ) -> np.ndarray:
        """Return the natural log probability of each symbol given its context."""
        inputs, positions, targets, biases = self.parts(self.weights)
        biases = biases + np.log(self.noise).astype(np.float32)
        predicted = inputs.take(contexts, axis=0).reshape(len(symbols), -1) @ positions
        scores = (
            np.einsum("nd,nd->n", predicted, targets.take(symbols, axis=0))
            + biases[symbols]
        )

        # Cache the softmax normaliser: it depends only on the context, and most contexts recur.
        keys = sum(
            mix64(column.copy(), lag) for lag, column in enumerate(contexts.T, 1)
        )
        keys, first_indices, inverse = np.unique(
            keys, return_index=True, return_inverse=True
        )
        cached_keys, cached_sums = self._remembered
        slots = keys % _CONTEXT_CACHE_SIZE
        log_sums = cached_sums[slots]
        misses = np.flatnonzero(cached_keys[slots] != keys)
        for start in range(0, len(misses), _CONTEXT_BATCH_SIZE):
            batch = misses[start : start + _CONTEXT_BATCH_SIZE]
            log_sums[batch] = log_sum_exp(
                predicted[first_indices[batch]] @ targets.T + biases
            )
        cached_keys[slots], cached_sums[slots] = keys, log_sums
        return scores.astype(np.float64) - log_sums[inverse]

    @cached_property
    def _remembered(self) -> tuple[np.ndarray, np.ndarray]:
        return np.zeros(_CONTEXT_CACHE_SIZE, np.int64), np.zeros(
            _CONTEXT_CACHE_SIZE, np.float32
        )

    def gradient(
        self, contexts: np.ndarray, symbols: np.ndarray, noise: np.ndarray
    ) -> np.ndarray:
        """Compute the gradient of the noise-contrastive loss.

        Each row of ``noise`` is shared by an equal-sized group of consecutive examples.
        """
        inputs, positions, targets, biases = self.parts(self.weights)
        (n_groups, n_samples), dim = noise.shape, self.settings.dimensions
        biases = biases - np.float32(np.log(n_samples))
        context_embeddings = inputs.take(contexts, axis=0).reshape(len(symbols), -1)
        predicted = context_embeddings @ positions
        grouped = predicted.reshape(n_groups, -1, dim)
        true_targets = targets.take(symbols, axis=0)
        noise_targets = targets.take(noise, axis=0)
        true_error = (
            sigmoid(np.einsum("nd,nd->n", predicted, true_targets) + biases[symbols])
            - 1
        )
        noise_error = sigmoid(
            grouped @ noise_targets.swapaxes(1, 2) + biases[noise][:, None, :]
        )
        grad_predicted = true_error[:, None] * true_targets + (
            noise_error @ noise_targets
        ).reshape(-1, dim)

        gradient = np.zeros_like(self.weights)
        grad_inputs, grad_positions, grad_targets, grad_biases = self.parts(gradient)
        grad_positions += context_embeddings.T @ grad_predicted
        _scatter_add(grad_inputs, contexts, grad_predicted @ positions.T)
        _scatter_add(grad_targets, symbols, true_error[:, None] * predicted)
        _scatter_add(grad_targets, noise, noise_error.swapaxes(1, 2) @ grouped)
        np.add.at(grad_biases, symbols, true_error)
        np.add.at(grad_biases, noise.ravel(), noise_error.sum(axis=1).ravel())
        return gradient


class AdaGradTrainer:
    """Trains a task-local copy of a network with AdaGrad."""

    def __init__(self, network: Network, learning_rate: float, seed: list[int]):
        self.network = Network(network.noise, network.settings, network.weights)
        self.rate = np.float32(learning_rate)
        self.random = np.random.default_rng(seed)
        self.energy = np.ones_like(network.weights)
        self.examples = 0

    def learn(self, texts: RaggedArray) -> None:
        """Train on every symbol in ``texts``, in shuffled mini-batches."""
        network = self.network
        settings = self.network.settings
        n_examples = len(texts.values)
        contexts = network.contexts(texts)
        groups = np.resize(
            self.random.permutation(n_examples), (-(-n_examples // _SHARING), _SHARING)
        )
        shape = len(groups), settings.noise_samples
        noise = self.random.choice(len(network.noise), shape, p=network.noise)
        step = max(settings.batch // _SHARING, 1)
        for start in range(0, len(groups), step):
            batch = groups[start : start + step].ravel()
            samples = noise[start : start + step]
            gradient = network.gradient(contexts[batch], texts.values[batch], samples)
            self.energy += np.square(gradient)
            network.weights -= self.rate * gradient / np.sqrt(self.energy)
        self.examples += n_examples


def _scatter_add(table: np.ndarray, rows: np.ndarray, values: np.ndarray) -> None:
    """Apply ``table[rows] += values``, accumulating over duplicate row indices."""
    flat_indices = rows.reshape(-1, 1) * table.shape[1] + np.arange(table.shape[1])
    np.add.at(table.reshape(-1), flat_indices.ravel(), values.ravel())
