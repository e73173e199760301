"""Tests for positive-unlabelled (PU) toxicity classification, using made-up insults."""

import pytest

from gaugelake.llm.toxicity import (
    ToxicityTrainingConfig,
    fit_toxicity_model,
    score_toxicity,
)
from tests.llm.corpus import (
    LONG_TEXT,
    ODD_TEXTS,
    documents,
    prose,
    values,
    with_conflicting_columns,
)

INSULTS = ["zorblax", "quexnik", "yarglot"]


def toxic(seed: int) -> str:
    return f"{prose(seed, 40)} {INSULTS[seed % 3]} {prose(-seed - 1, 40)}"


@pytest.fixture(scope="module")
def corpus():
    """Build a corpus that is 20% toxic. Only half of the toxic texts serve as labelled positives."""
    return documents(
        [*map(toxic, range(120)), *(prose(n, 81) for n in range(120, 600))]
    )


@pytest.fixture(scope="module")
def model(corpus):
    return fit_toxicity_model(corpus.where("doc_id < 60"), corpus, prior=0.2)


def test_detects_unlabelled_toxic_texts(corpus, model):
    scores = values(score_toxicity(corpus, model), "score")
    assert min(scores[:120]) > 0.7 and max(scores[120:]) < 0.1


def test_detects_insults_regardless_of_case_punctuation_and_padding(model):
    texts = ["ZORBLAX!", "«Quexnik»", "yarglots", f"{LONG_TEXT} zorblax"]
    assert min(values(score_toxicity(documents(texts), model), "score")) > 0.7


def test_flags_multiple_distinct_forms_of_a_stem_but_not_a_single_form():
    def make_text_with_forms(seed: int, num_forms: int) -> str:
        return " ".join(
            [prose(seed, 60), *(f"vrumblet{seed}x{n}" for n in range(num_forms))]
        )

    corpus = documents(
        [make_text_with_forms(n, 3 if n < 100 else 1) for n in range(600)]
    )
    model = fit_toxicity_model(corpus.where("doc_id < 50"), corpus, prior=1 / 6)
    texts = ["vrumblets, vrumbleted", "vrumblets", "vrumblets vrumblets"]
    scores = values(score_toxicity(documents(texts, partitions=1), model), "score")
    assert [score > 0.7 for score in scores] == [True, False, False]


def test_edge_case_texts_get_minimum_score_and_other_columns_are_preserved(model):
    scored_df = score_toxicity(
        with_conflicting_columns(documents(ODD_TEXTS * 2), "score", "cues"), model
    )
    (min_score,) = set(values(scored_df, "score"))
    assert 0 <= min_score < 0.1
    assert set(values(scored_df, "cues")) == {"mine"}
    assert score_toxicity(documents([]), model).isEmpty()


def test_classifies_correctly_with_capped_training_sample(corpus):
    config = ToxicityTrainingConfig(max_examples=150)
    model = fit_toxicity_model(corpus.where("doc_id < 60"), corpus, 0.2, config)
    assert [
        score > 0.7 for score in values(score_toxicity(corpus, model), "score")
    ] == [doc_id < 120 for doc_id in range(600)]


def test_score_falls_back_to_prior_without_training_examples(corpus):
    for positive_df, unlabelled_df in [
        (documents([]), corpus),
        (corpus, documents([])),
    ]:
        model = fit_toxicity_model(positive_df, unlabelled_df, prior=0.2)
        scores = values(score_toxicity(documents([None, toxic(0)]), model), "score")
        assert scores == pytest.approx([0.2, 0.2])


def test_invalid_prior_raises_value_error(corpus):
    with pytest.raises(ValueError, match="prior"):
        fit_toxicity_model(corpus, corpus, prior=1)
