"""Gaussian distributions estimated from moments aggregated in Spark."""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass
from itertools import combinations_with_replacement

import numpy as np
from pyspark.sql import Column
from pyspark.sql import functions as F


def moment_sums(vector: Sequence[Column]) -> Column:
    """Aggregate the count, sums and sums of pairwise products of a vector into one array."""
    pairs = combinations_with_replacement([F.lit(1.0), *vector], 2)
    return F.array(*(F.sum(left * right) for left, right in pairs))


def unpack_moments(sums: Sequence[float]) -> tuple[float, np.ndarray, np.ndarray]:
    """Compute the count, mean and covariance from the output of ``moment_sums``."""
    size = math.isqrt(2 * len(sums))
    products = np.zeros((size, size))
    products[np.triu_indices(size)] = sums
    products += np.triu(products, 1).T
    count = products[0, 0]
    mean = products[0, 1:] / count
    return count, mean, products[1:, 1:] / count - np.outer(mean, mean)


@dataclass(frozen=True)
class Gaussian:
    """A Gaussian whose ``whitener`` is the precomputed inverse Cholesky factor of its covariance."""

    mean: np.ndarray
    whitener: np.ndarray

    @classmethod
    def of(cls, mean: np.ndarray, covariance: np.ndarray) -> Gaussian:
        return cls(mean, np.tril(np.linalg.inv(np.linalg.cholesky(covariance))))

    @property
    def log_determinant(self) -> float:
        return float(-2 * np.log(np.diag(self.whitener)).sum())

    def squared_distance(self, points: np.ndarray) -> np.ndarray:
        """Return the squared Mahalanobis distance of each row from the mean."""
        return np.square((points - self.mean) @ self.whitener.T).sum(axis=1)

    def log_density(self, points: np.ndarray) -> np.ndarray:
        constant = self.log_determinant + len(self.mean) * math.log(2 * math.pi)
        return -0.5 * (self.squared_distance(points) + constant)


def chi_square_cdf(x: float, dof: int) -> float:
    """Evaluate the chi-square CDF at ``x`` using the incomplete gamma series."""
    shape, half_x = dof / 2, x / 2
    exponents = (shape + i for i in range(int(x) + 100))
    return sum(
        math.exp(n * math.log(half_x) - half_x - math.lgamma(n + 1)) for n in exponents
    )


def chi_square_quantile(probability: float, dof: int) -> float:
    """Invert ``chi_square_cdf`` by bisection."""
    low, high = 0.0, 100.0 + 10 * dof
    while high - low > 1e-9:
        middle = (low + high) / 2
        low, high = (
            (middle, high)
            if chi_square_cdf(middle, dof) < probability
            else (low, middle)
        )
    return high
