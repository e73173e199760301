"""Toxicity classification with non-negative positive-unlabelled learning (Kiryo et al., 2017).

Moderation yields confirmed toxic texts (positives) but few confirmed negatives, so the unlabelled
corpus is used instead. It is a mixture with a known fraction of toxic text, the class prior, so
the negative-class risk is the loss on the corpus minus the prior times the loss on the positives.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.arrays import RaggedArray, sigmoid
from gaugelake.llm.common.counting import count_keys, is_sampled, top_keys_by_count
from gaugelake.llm.common.tasks import Columns, with_arrow_columns, sanitize_text
from gaugelake.llm.common.words import extract_terms

# Cues (features) are whole words plus prefixes of these byte lengths, to cover inflected forms.
STEM_LENGTHS = (3, 4, 5, 6, 7)

# Flag bit set in a cue's hash when multiple distinct words in the text share the stem.
_SHARED_STEM_SALT = 1


@dataclass(frozen=True)
class ToxicityTrainingConfig:
    """Hyperparameters for cue selection and weight fitting.

    Cues are counted over all positive and unlabelled documents. At most ``max_cues`` are selected
    from the ``max_candidates`` most frequent among the positives. Each needs an estimated precision
    above ``min_precision`` and a log-likelihood ratio of at least ``min_evidence`` for its
    overrepresentation among the positives. Weights are fitted on about ``max_examples`` positive
    and as many unlabelled documents, sampled by ID.
    """

    max_candidates: int = 200_000
    max_cues: int = 10_000
    min_precision: float = 0.5
    min_evidence: float = 4.0
    max_examples: int = 100_000
    sparsity: float = 1e-6
    steps: int = 400
    learning_rate: float = 0.1


@dataclass(frozen=True)
class ToxicityModel:
    """A logistic model over binary cue features.

    Weights are non-negative, so padding an insult with benign text never lowers the score.
    """

    cues: pd.Index
    weights: np.ndarray
    bias: float

    def scores(self, texts: pa.Array) -> np.ndarray:
        cue_indices = _lookup_cue_indices(texts, self.cues)
        return sigmoid(self.bias + cue_indices.total(self.weights[cue_indices.values]))


def fit_toxicity_model(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    config: ToxicityTrainingConfig = ToxicityTrainingConfig(),
) -> ToxicityModel:
    """Fit a model on confirmed toxic ``positives`` and a corpus whose toxic fraction is ``prior``.

    The corpus may include the positives. Null and empty texts are examples without cues, and
    documents are not deduplicated. If no cue is selected, for example when either input is empty,
    the model scores every text as the prior.
    """
    if not 0 < prior < 1:
        raise ValueError(f"the class prior must lie between 0 and 1, not at {prior}")
    n_positives = positives.count()
    n_unlabelled = unlabelled.count()
    cues = _select_informative_cues(
        positives, n_positives, unlabelled, n_unlabelled, prior, config
    )
    if cues.empty:
        return ToxicityModel(cues, np.zeros(0), float(np.log(prior / (1 - prior))))
    positive_examples = _build_examples(
        positives, n_positives, cues, config.max_examples
    )
    unlabelled_examples = _build_examples(
        unlabelled, n_unlabelled, cues, config.max_examples
    )
    parameters = _minimise_risk(
        positive_examples, unlabelled_examples, len(cues), prior, config
    )
    return ToxicityModel(cues, parameters[:-1], float(parameters[-1]))


def score_toxicity(
    documents: DataFrame, model: ToxicityModel, output_col: str = "score"
) -> DataFrame:
    """Add ``output_col``, scoring each full text from 0 (non-toxic) to 1, without a shuffle.

    Null and empty texts have no cues and get the model's lowest score. Identical texts get
    identical scores.
    """
    return with_arrow_columns(
        documents,
        sanitize_text(),
        lambda texts: {output_col: model.scores(texts)},
        f"`{output_col}` double",
    )


@dataclass(frozen=True)
class _Examples:
    """Deduplicated cue sets, each weighted by the fraction of documents that have it."""

    cues: RaggedArray
    shares: np.ndarray

    def loss_as_harmless(self, parameters: np.ndarray) -> tuple[float, np.ndarray]:
        """Return the mean sigmoid loss and its gradient, treating every example as negative.

        The bias is the last element of both ``parameters`` and the gradient.
        """
        scores = sigmoid(parameters[-1] + self.cues.total(parameters[self.cues.values]))
        logit_grad = self.shares * scores * (1 - scores)
        weight_grad = np.bincount(
            self.cues.values, logit_grad[self.cues.owners], len(parameters) - 1
        )
        return float(self.shares @ scores), np.append(weight_grad, logit_grad.sum())


def _hash_words_and_stems(texts: pa.Array) -> tuple[RaggedArray, RaggedArray]:
    """Return the word IDs of each text and, for each ID, the hashes of the word and its stems."""
    spans = extract_terms(texts)
    word_hashes = spans.hashes()
    word_ids, unique_hashes = pd.factorize(word_hashes.values)
    first_idx = np.flatnonzero(np.diff(np.maximum.accumulate(word_ids), prepend=-1))
    unique_spans = replace(
        spans, starts=spans.starts[first_idx], ends=spans.ends[first_idx]
    )
    stem_hashes = (
        ~unique_spans.cut_to(length).hashes().values for length in STEM_LENGTHS
    )
    keys = np.stack([unique_hashes, *stem_hashes], axis=1) & ~_SHARED_STEM_SALT
    length_mask = unique_spans.lengths[:, None] > np.array([0, *STEM_LENGTHS])
    return word_hashes.holding(word_ids), RaggedArray.of_counts(
        keys[length_mask], length_mask.sum(axis=1)
    )


def _extract_cues(word_ids: RaggedArray, keys: RaggedArray) -> RaggedArray:
    """Return each text's distinct cues, given the output of ``_hash_words_and_stems``.

    A single benign word may share a prefix with an insult, but several distinct words rarely do,
    so a stem shared by distinct words yields an additional cue.
    """
    word_ids = word_ids.where(keys.counts[word_ids.values] > 0).distinct()
    word_keys = keys.take(word_ids.values)
    text_keys = RaggedArray(
        word_keys.values, word_keys.offsets[word_ids.offsets]
    ).ascending()
    return text_keys.holding(
        text_keys.values | _SHARED_STEM_SALT * text_keys.repeats()
    ).distinct()


def _lookup_cue_indices(texts: pa.Array, cues: pd.Index) -> RaggedArray:
    """Return the indices into ``cues`` of the cues present in each text."""
    word_ids, keys = _hash_words_and_stems(texts)
    is_known = (cues.get_indexer(keys.values) >= 0) | (
        cues.get_indexer(keys.values | _SHARED_STEM_SALT) >= 0
    )
    text_cues = _extract_cues(word_ids, keys.where(is_known))
    indices = cues.get_indexer(text_cues.values)
    return text_cues.holding(indices).where(indices >= 0)


def _select_informative_cues(
    positives: DataFrame,
    n_positives: int,
    unlabelled: DataFrame,
    n_unlabelled: int,
    prior: float,
    config: ToxicityTrainingConfig,
) -> pd.Index:
    positive_counts = count_keys(
        positives, lambda texts: _extract_cues(*_hash_words_and_stems(texts)).values
    )
    top_cues = top_keys_by_count(
        positive_counts.where("count > 1"), config.max_candidates
    )
    candidates = pd.Index(top_cues["key"].to_numpy())
    count_table = count_keys(
        unlabelled, lambda texts: _lookup_cue_indices(texts, candidates).values
    ).toArrow()
    corpus_counts = np.bincount(
        count_table["key"], count_table["count"], len(candidates)
    )

    positive_rate = top_cues["count"].to_numpy() / (n_positives + 1)
    corpus_rate = (corpus_counts + 0.5) / (n_unlabelled + 1)
    lift = positive_rate / corpus_rate
    absence_lift = (1 - positive_rate) / (1 - corpus_rate)
    llr = n_positives * (
        positive_rate * np.log(lift) + (1 - positive_rate) * np.log(absence_lift)
    )
    is_informative = (corpus_counts > 0) & (lift > max(1, config.min_precision / prior))
    selected = np.flatnonzero(is_informative & (llr >= config.min_evidence))
    return candidates[
        selected[np.argsort(-llr[selected], kind="stable")[: config.max_cues]]
    ]


def _build_examples(
    documents: DataFrame, n_documents: int, cues: pd.Index, sample_size: int
) -> _Examples:
    def featurize(texts: pa.Array) -> Columns:
        return {"cues": _lookup_cue_indices(texts, cues).to_arrow()}

    sample = documents.where(
        is_sampled(F.col("doc_id"), sample_size, n_documents)
    ).select("text")
    cue_sets = (
        with_arrow_columns(sample, sanitize_text(), featurize, "cues array<long>")
        .groupBy("cues")
        .count()
    )
    cue_sets = (
        cue_sets.withColumn("order", F.xxhash64("cues")).toArrow().sort_by("order")
    )
    counts = cue_sets["count"].to_numpy()
    return _Examples(
        RaggedArray.from_arrow(cue_sets["cues"]), counts / max(counts.sum(), 1)
    )


def _minimise_risk(
    positives: _Examples,
    unlabelled: _Examples,
    n_cues: int,
    prior: float,
    config: ToxicityTrainingConfig,
) -> np.ndarray:
    """Minimise the non-negative risk using projected Adam, with an L1 penalty on the weights."""
    parameters = np.append(np.zeros(n_cues), np.log(prior / (1 - prior)))
    first_moment = np.zeros_like(parameters)
    second_moment = np.zeros_like(parameters)
    for step in range(1, config.steps + 1):
        positive_loss, positive_grad = positives.loss_as_harmless(parameters)
        unlabelled_loss, unlabelled_grad = unlabelled.loss_as_harmless(parameters)
        negative_grad = unlabelled_grad - prior * positive_grad
        if unlabelled_loss >= prior * positive_loss:
            grad = negative_grad - prior * positive_grad
        else:
            # True risk cannot be below zero, so the model is overfitting. Use gradient ascent.
            grad = -negative_grad
        grad[:-1] += config.sparsity
        first_moment = 0.9 * first_moment + 0.1 * grad
        second_moment = 0.99 * second_moment + 0.01 * np.square(grad)
        scale = np.sqrt(second_moment / (1 - 0.99**step)) + 1e-12
        parameters -= config.learning_rate * first_moment / (1 - 0.9**step) / scale
        parameters[:-1] = np.maximum(parameters[:-1], 0)
    return parameters
