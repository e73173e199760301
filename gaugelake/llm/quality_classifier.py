"""Score text quality with regularised quadratic discriminant analysis (Friedman, 1989).

Good and poor documents are each modelled as a normal distribution over transformed statistics.
Good texts cluster tightly while poor ones vary along many dimensions, so each class needs its own
covariance matrix.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.gaussian import Gaussian, moment_sums, unpack_moments
from gaugelake.llm.common.tasks import Columns, with_arrow_columns
from gaugelake.llm.statistics import log_word_length, sqrt_ratio

# Prevents a feature that is constant in the training data from dominating every score.
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class QualityModel:
    """The two class densities and the prior log odds of a good document."""

    poor: Gaussian
    good: Gaussian
    prior_log_odds: float

    def log_odds(self, points: np.ndarray) -> np.ndarray:
        return (
            self.good.log_density(points)
            - self.poor.log_density(points)
            + self.prior_log_odds
        )


def quality_features() -> list[Column]:
    """Return the text statistics, transformed to be approximately normally distributed."""
    char_count_cols = ("n_symbols", "n_capitals", "n_digits", "n_stops")
    return [
        F.log1p("n_words"),
        F.log((F.col("n_words") + 1) / (F.col("n_lines") + 1)),
        log_word_length(),
        *(sqrt_ratio(name, "word_chars") for name in char_count_cols),
        sqrt_ratio("n_dup_lines", "n_lines"),
        sqrt_ratio("n_repeat_words", "n_words"),
        sqrt_ratio("n_distinct_words", "n_words"),
    ]


def fit_quality_model(
    examples: DataFrame,
    label_col: str = "quality",
    pooling: float = 0.05,
    shrinkage: float = 0.05,
) -> QualityModel:
    """Fit the model on ``with_statistics`` output whose ``label_col`` is 1 (good) or 0 (poor).

    A single aggregation computes the moments of both classes. Each covariance is blended with the
    pooled covariance by ``pooling``, then shrunk towards the pooled diagonal by ``shrinkage``.

    Rows with a null or any other label are ignored, and rows are not deduplicated. If either class
    is missing, every document's score is the smoothed fraction of good examples, which is 0.5 when
    there are no examples.
    """
    features = quality_features()
    by_class = examples.groupBy(F.col(label_col).try_cast("double")).agg(
        moment_sums(features)
    )
    rows = by_class.toDF("label", "sums").where("label IN (0, 1)").collect()
    class_moments = {int(row.label): unpack_moments(row.sums) for row in rows}
    poor_count, good_count = (
        class_moments[label][0] if label in class_moments else 0 for label in (0, 1)
    )
    prior = math.log((good_count + 1) / (poor_count + 1))
    identity = np.eye(len(features))
    if len(class_moments) < 2:
        standard_normal = Gaussian.of(np.zeros(len(features)), identity)
        return QualityModel(standard_normal, standard_normal, prior)

    pooled_cov = sum(count * cov for count, _, cov in class_moments.values()) / (
        poor_count + good_count
    )

    def fit_density(label: int) -> Gaussian:
        _, mean, cov = class_moments[label]
        blended_cov = (1 - pooling) * cov + pooling * pooled_cov
        shrunk_cov = (1 - shrinkage) * blended_cov + shrinkage * pooled_cov * identity
        return Gaussian.of(mean, shrunk_cov + _MIN_VARIANCE * identity)

    return QualityModel(fit_density(0), fit_density(1), prior)


def score_quality(statistics: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that a document is good, and its ``log_odds``.

    ``statistics`` is the output of ``with_statistics``. Null and empty texts are scored normally,
    using their zero counts. Identical texts get identical scores, and empty input returns no rows.
    """

    def score_batch(vectors: pa.Array) -> Columns:
        log_odds = model.log_odds(
            vectors.flatten().to_numpy().reshape(len(vectors), -1)
        )
        return {"score": np.exp(-np.logaddexp(0, -log_odds)), "log_odds": log_odds}

    return with_arrow_columns(
        statistics,
        F.array(quality_features()),
        score_batch,
        "score double, log_odds double",
    )
