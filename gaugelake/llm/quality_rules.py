"""Quality filtering with thresholds fitted per language and source.

A document is rejected when its statistics make it an outlier within its group. Each group's
location and scatter are minimum covariance determinant (MCD) estimates (Rousseeuw and Van Driessen,
1999). They are fitted on the most concentrated subset of the group, so the outliers being detected
cannot inflate the thresholds.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.arrays import RaggedArray
from gaugelake.llm.common.gaussian import (
    Gaussian,
    chi_square_quantile,
    chi_square_cdf,
    moment_sums,
    unpack_moments,
)
from gaugelake.llm.common.joins import look_up
from gaugelake.llm.common.tasks import Columns, with_arrow_columns
from gaugelake.llm.statistics import (
    STATISTICS,
    log_word_length,
    sqrt_ratio,
    with_statistics,
)
from gaugelake.storage.scratch import materialize

# Minimum standard deviation of each feature. Most documents have no symbols or duplicate lines, so
# without this a single occurrence would give an infinite distance.
TOLERANCES = {
    "word_length": 0.06,
    "symbols": 0.04,
    "capitals": 0.05,
    "digits": 0.07,
    "dup_lines": 0.2,
    "repeats": 0.2,
}

_NUM_FEATURES = len(TOLERANCES)
_ESTIMATE_SCHEMA = (
    "mean array<double>, scatter array<double>, whitener array<double>, log_det double"
)
_RINGS_PER_LOG_UNIT = 16
_GROUPS_PER_TASK = 500
_MAX_BROADCAST_ESTIMATES = 20_000


@dataclass(frozen=True)
class QualityRules:
    """Fixed thresholds and settings for the robust estimator.

    ``support`` is the fraction of a group used to fit its estimate. A normally distributed group
    retains at least a ``confidence`` fraction of its documents. Each group is shrunk towards the
    corpus estimate with ``prior_documents`` pseudo-observations, so one rule works for groups of
    any size. Iteration stops when no log determinant decreases by more than ``precision``, or after
    ``max_steps``.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    support: float = 0.6
    confidence: float = 0.9999
    prior_documents: float = 10.0
    precision: float = 0.02
    max_steps: int = 20


def apply_quality_rules(
    documents: DataFrame,
    groups: Sequence[str] = ("lang", "source"),
    rules: QualityRules = QualityRules(),
) -> DataFrame:
    """Return each document's ``doc_id``, statistics, ``base_failed``, ``kept`` and ``distance``.

    ``base_failed`` flags texts that are too short or too repetitive, including null and empty ones.
    These are excluded from fitting and have a null distance. Any other document is kept unless its
    Mahalanobis ``distance`` within its group exceeds the chi-square threshold.

    Null is a valid grouping value. Duplicates are all counted and get the same result, and a group
    of identical documents has the tolerances as its standard deviations. Empty input returns no
    rows.
    """
    group_key = F.to_json(F.struct(F.lit(0), *groups)).alias("group")
    is_short = F.col("n_words") < rules.min_words
    is_repetitive = 100 * F.col("n_repeat_words") > rules.max_repeat_percent * F.col(
        "n_words"
    )
    stats = materialize(
        with_statistics(documents.select("doc_id", "text", group_key)).drop("text")
    )
    stats = stats.withColumns({"base_failed": is_short | is_repetitive, **_features()})

    estimates = fit_robust_estimates(stats.where("NOT base_failed"), rules)
    squared_distance = F.when(~F.col("base_failed"), _squared_distance())
    is_inlier = squared_distance <= chi_square_quantile(rules.confidence, _NUM_FEATURES)
    return look_up(
        stats, estimates, "group", how="left", limit=_MAX_BROADCAST_ESTIMATES
    ).select(
        "doc_id",
        *STATISTICS,
        "base_failed",
        F.coalesce(is_inlier, F.lit(False)).alias("kept"),
        F.sqrt(squared_distance).alias("distance"),
    )


def fit_robust_estimates(vectors: DataFrame, rules: QualityRules) -> DataFrame:
    """Fit the MCD ``mean``, ``scatter`` and ``whitener`` of each ``group`` using all of its rows.

    ``vectors`` has a column for each name in ``TOLERANCES``. The whole corpus is fitted first.
    Each group is then fitted from two initialisations, its own moments and the corpus estimate,
    and the result with the smaller determinant is kept.
    """
    corpus_vectors = vectors.withColumn("group", F.lit(""))
    corpus_estimate = _run_concentration_steps(
        corpus_vectors,
        _fit_classical_estimates(corpus_vectors, rules, None),
        rules,
        None,
    )
    corpus_row = corpus_estimate.first()
    if corpus_row is None:
        return corpus_estimate
    prior = np.array(corpus_row.mean), np.reshape(
        corpus_row.scatter, (_NUM_FEATURES, _NUM_FEATURES)
    )
    group_init = _fit_classical_estimates(vectors, rules, prior)
    corpus_init = {
        "start": "corpus",
        "mean": corpus_row.mean,
        "whitener": corpus_row.whitener,
    }
    initial_estimates = group_init.union(
        group_init.withColumns(
            {name: F.lit(value) for name, value in corpus_init.items()}
        )
    )
    fitted = _run_concentration_steps(vectors, initial_estimates, rules, prior)
    best = F.min_by(
        F.struct("mean", "scatter", "whitener"), F.struct("log_det", "start")
    )
    return materialize(
        fitted.groupBy("group").agg(best.alias("best")).select("group", "best.*")
    )


def _features() -> dict[str, Column]:
    return {
        "word_length": log_word_length(),
        "symbols": sqrt_ratio("n_symbols", "word_chars"),
        "capitals": sqrt_ratio("n_capitals", "word_chars"),
        "digits": sqrt_ratio("n_digits", "word_chars"),
        "dup_lines": sqrt_ratio("n_dup_lines", "n_lines"),
        "repeats": sqrt_ratio("n_repeat_words", "n_words"),
    }


def _squared_distance() -> Column:
    """Return the squared Mahalanobis distance from a row's features to its joined estimate.

    The whitening matrix is lower triangular.
    """
    centred = [f"({name} - mean[{i}])" for i, name in enumerate(TOLERANCES)]
    whitened = (
        " + ".join(
            f"whitener[{row * _NUM_FEATURES + col}] * {centred[col]}"
            for col in range(row + 1)
        )
        for row in range(_NUM_FEATURES)
    )
    return F.expr(" + ".join(f"pow({coordinate}, 2)" for coordinate in whitened))


def _fit_classical_estimates(
    vectors: DataFrame, rules: QualityRules, prior: tuple | None
) -> DataFrame:
    sums = moment_sums([F.col(name) for name in TOLERANCES])
    group_moments = vectors.groupBy("group").agg(
        F.lit("own").alias("start"), sums.alias("rings")
    )
    return _estimate_from_rings(group_moments, rules, prior)


def _run_concentration_steps(
    vectors: DataFrame, estimates: DataFrame, rules: QualityRules, prior: tuple | None
) -> DataFrame:
    """Refit each estimate on its nearest rows until the determinants converge.

    To avoid sorting rows by distance, they are aggregated into narrow distance buckets (rings), so
    a group of any size is reduced to a few hundred sums before it reaches the task that fits it.
    """
    n_estimates = estimates.count()
    n_partitions = n_estimates // _GROUPS_PER_TASK + 1
    ring = F.floor(_RINGS_PER_LOG_UNIT * F.log(_squared_distance() + 1e-3)).alias(
        "ring"
    )
    sums = moment_sums([F.col(name) for name in TOLERANCES]).alias("sums")
    sorted_sums = F.flatten(
        F.sort_array(F.collect_list(F.struct("ring", "sums")))["sums"]
    )
    for _ in range(rules.max_steps):
        group_moments = (
            _with_estimates(vectors, estimates, n_estimates)
            .groupBy("group", "start", F.col("log_det").alias("before"), ring)
            .agg(sums)
            .coalesce(n_partitions)
            .groupBy("group", "start", "before")
            .agg(sorted_sums.alias("rings"))
            .coalesce(n_partitions)
        )
        estimates = _estimate_from_rings(group_moments, rules, prior)
        if estimates.where(
            F.col("before") - F.col("log_det") > rules.precision
        ).isEmpty():
            break
    return estimates


def _with_estimates(
    vectors: DataFrame, estimates: DataFrame, n_estimates: int
) -> DataFrame:
    """Join each row to every estimate for its group.

    A single estimate, such as the corpus-wide one, is added as literals to avoid the join.
    """
    if n_estimates == 1:
        estimate = estimates.first()
        return vectors.withColumns(
            {name: F.lit(estimate[name]) for name in estimates.columns}
        )
    return look_up(vectors, estimates, "group", limit=_MAX_BROADCAST_ESTIMATES)


def _estimate_from_rings(
    groups: DataFrame, rules: QualityRules, prior: tuple | None
) -> DataFrame:
    """Fit each group's estimate from ``rings``, its moment sums ordered by increasing distance."""
    # The consistency factor corrects for the variance lost by truncating a normal distribution.
    cutoff = chi_square_quantile(rules.support, _NUM_FEATURES)
    consistency_factor = rules.support / chi_square_cdf(cutoff, _NUM_FEATURES + 2)
    ridge = np.diag(np.square(list(TOLERANCES.values())))

    def fit_group(rings: np.ndarray) -> dict:
        rings = rings.reshape(-1, (_NUM_FEATURES + 1) * (_NUM_FEATURES + 2) // 2)
        sizes = rings[:, 0]
        remaining_support = rules.support * sizes.sum() - (np.cumsum(sizes) - sizes)
        count, mean, scatter = unpack_moments(
            np.clip(remaining_support / sizes, 0, 1) @ rings
        )
        scatter = consistency_factor * scatter
        if prior is not None:
            weight = count / (count + rules.prior_documents)
            mean = weight * mean + (1 - weight) * prior[0]
            scatter = weight * scatter + (1 - weight) * prior[1]
        fitted = Gaussian.of(mean, scatter + ridge)
        return {
            "mean": mean,
            "scatter": scatter.ravel(),
            "whitener": fitted.whitener.ravel(),
            "log_det": fitted.log_determinant,
        }

    def fit_batch(batch: pa.Array) -> Columns:
        rings = RaggedArray.from_arrow(batch)
        return pa.RecordBatch.from_pylist(
            [fit_group(rings.row(i)) for i in range(len(rings))]
        )

    return materialize(
        with_arrow_columns(groups, F.col("rings"), fit_batch, _ESTIMATE_SCHEMA).drop(
            "rings"
        )
    )
