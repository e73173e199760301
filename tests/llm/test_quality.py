"""Tests for the quality classifier and quality rules."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from gaugelake.llm.common.gaussian import chi_square_quantile, chi_square_cdf
from gaugelake.llm.quality_classifier import (
    fit_quality_model,
    quality_features,
    score_quality,
)
from gaugelake.llm.quality_rules import (
    TOLERANCES,
    QualityRules,
    apply_quality_rules,
    fit_robust_estimates,
)
from gaugelake.llm.statistics import with_statistics
from gaugelake.schemas import DOUBLE, LONG, TEXT, columns
from gaugelake.storage.scratch import materialize
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_TEXTS,
    collect_by_id,
    documents,
    prose,
    values,
    with_conflicting_columns,
)
from tests.samples import make_df


def junk(seed: int) -> str:
    """Generate low-quality text by corrupting prose in one of three ways."""
    text = prose(seed)
    return [text.upper(), text.replace(" ", "### "), text.replace(" ", " | ")][seed % 3]


@pytest.fixture(scope="module")
def examples():
    texts = [*(prose(n, 80 + n) for n in range(90)), *map(junk, range(30))]
    quality_label = (F.col("doc_id") < 90).cast("int")
    return materialize(
        with_statistics(documents(texts)).withColumn("quality", quality_label)
    )


def test_classifies_unseen_high_and_low_quality_texts(examples):
    texts = [*map(prose, range(500, 510)), *map(junk, range(510, 520))]
    scored_df = score_quality(
        with_statistics(documents(texts)), fit_quality_model(examples)
    )
    assert [score > 0.5 for score in values(scored_df, "score")] == [True] * 10 + [
        False
    ] * 10


def test_log_odds_match_regularized_gaussian_log_density_ratio(examples):
    features = np.array(
        values(examples.withColumn("x", F.array(quality_features())), "x")
    )
    positives = features[:90]
    negatives = features[90:]
    pooled_cov = 0.75 * np.cov(positives.T, bias=True) + 0.25 * np.cov(
        negatives.T, bias=True
    )

    def log_density(class_features):
        blended_cov = 0.8 * np.cov(class_features.T, bias=True) + 0.2 * pooled_cov
        covariance = 0.9 * blended_cov + np.diag(0.1 * np.diag(pooled_cov) + 1e-4)
        centred = features - class_features.mean(axis=0)
        distances = (centred @ np.linalg.inv(covariance) * centred).sum(axis=1)
        return -(distances + np.linalg.slogdet(covariance)[1]) / 2

    model = fit_quality_model(examples, pooling=0.2, shrinkage=0.1)
    expected = log_density(positives) - log_density(negatives) + np.log(91 / 31)
    assert values(score_quality(examples, model), "log_odds") == pytest.approx(
        expected, abs=1e-5
    )


def test_edge_case_scores_are_probabilities_and_equal_for_duplicates(examples):
    edge_cases_df = with_conflicting_columns(
        documents([*ODD_TEXTS, LONG_TEXT] * 2), "score", "log_odds", "n_words"
    )
    scores = values(
        score_quality(with_statistics(edge_cases_df), fit_quality_model(examples)),
        "score",
    )
    assert all(0 <= score <= 1 for score in scores)
    assert scores[: len(scores) // 2] == pytest.approx(scores[len(scores) // 2 :])


@pytest.mark.parametrize(
    ("label", "share"), [("NULL", 0.5), ("7", 0.5), ("1", 121 / 122)]
)
def test_score_falls_back_to_prior_when_a_class_is_missing(examples, label, share):
    model = fit_quality_model(examples.withColumn("quality", F.expr(label).cast("int")))
    assert values(score_quality(examples, model), "score") == pytest.approx(
        [share] * 120
    )
    assert score_quality(with_statistics(documents([])), model).isEmpty()


def test_quality_rules_apply_per_group_for_any_group_size():
    def make_tabular_text(seed):
        return prose(seed).replace(" ", " | ")

    groups = {
        ("en", "web"): [*map(prose, range(1400)), *map(make_tabular_text, range(500))],
        ("en", "tables"): [*map(make_tabular_text, range(200)), prose(0)],
        (None, None): [prose(1), LONG_TEXT],
        ("en", None): [junk(0)],
        ("de", "copies"): [prose(2)] * 40,
        ("de", "odd"): [
            *ODD_TEXTS,
            prose(3, 49),
            prose(3, 50),
            f"{prose(4, 30)} {prose(4, 30)}",
        ],
    }
    expected = [True] * 1400 + [False] * 500 + [True] * 200 + [False]
    expected += [True, True, False] + [True] * 40
    base_failed = (
        [False] * len(expected) + [True] * len(ODD_TEXTS) + [True, False, True]
    )
    expected += [False] * len(ODD_TEXTS) + [False, True, False]
    rows = [(*key, text) for key, texts in groups.items() for text in texts]
    schema = columns(doc_id=LONG, lang=TEXT, source=TEXT, text=TEXT)
    corpus_df = make_df(schema, [(doc_id, *row) for doc_id, row in enumerate(rows)])
    corpus_df = with_conflicting_columns(corpus_df, "group", "kept", "mean")
    results = list(collect_by_id(apply_quality_rules(corpus_df)).values())
    assert [row.kept for row in results] == expected
    assert [row.base_failed for row in results] == base_failed
    assert all((row.distance is None) == row.base_failed for row in results)


def test_robust_estimate_matches_multistart_search_with_one_third_outliers():
    rng = np.random.default_rng(0)
    points = rng.normal(size=(900, 6)) @ (np.eye(6) + 0.3)
    points[:300] = rng.normal(5, 8, size=(300, 6))

    def compute_mcd_log_det(support):
        for _ in range(30):
            centred = points - points[support].mean(axis=0)
            inverse_cov = np.linalg.inv(np.cov(points[support].T))
            support = np.argsort((centred @ inverse_cov * centred).sum(axis=1))[:540]
        return np.linalg.slogdet(np.cov(points[support].T, bias=True))[1]

    min_log_det = min(
        compute_mcd_log_det(rng.choice(900, 10, replace=False)) for _ in range(40)
    )
    features_df = make_df(columns(**dict.fromkeys(TOLERANCES, DOUBLE)), points.tolist())
    estimate = fit_robust_estimates(
        features_df.withColumn("group", F.lit("g")), QualityRules()
    ).first()
    raw_cov = (
        np.reshape(estimate.scatter, (6, 6))
        * chi_square_cdf(chi_square_quantile(0.6, 6), 8)
        / 0.6
    )
    assert np.linalg.slogdet(raw_cov)[1] == pytest.approx(min_log_det, abs=0.05)
    assert estimate.mean == pytest.approx([0] * 6, abs=0.25)


@pytest.mark.parametrize(
    "texts", [[], [None, "too short"]], ids=["no rows", "none long enough"]
)
def test_quality_rules_handle_empty_training_set(texts):
    assert values(apply_quality_rules(documents(texts), groups=[]), "kept") == [
        False
    ] * len(texts)
