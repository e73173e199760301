"""Classify paragraphs by licence family and confirm the predictions by template matching.

Paragraphs are split on newlines, except where a sentence is hard-wrapped. Positive training
examples are templates augmented with word dropout and corpus text. The unknown class is trained on
plain corpus text, hard negatives that resemble notices, and notices that name no known licence.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.arrays import RaggedArray
from gaugelake.llm.common.counting import is_sampled
from gaugelake.llm.common.tasks import with_arrow_columns, sanitize_text
from gaugelake.llm.common.words import extract_terms
from gaugelake.llm.licenses.classifier import (
    UNKNOWN,
    ParagraphClassifier,
    lookup_ngram_indices,
    hash_word_ngrams,
)
from gaugelake.llm.licenses.templates import NOTICE_FORMATS, HARD_NEGATIVES, TEMPLATES

_FINDINGS_SCHEMA = """findings array<struct<start: long, end: long, family: string, probability: double,
    similarity: double, confirmed: boolean>>"""

_MAX_EXAMPLE_LENGTH = 2000
_PARAGRAPH_BATCH_SIZE = 10_000

# Length range of a hard-wrapped line, in characters. Shorter lines are headings or tags.
_NARROWEST_WRAP, _WIDEST_WRAP = 50, 120


class TemplateMatcher:
    """Compares paragraphs with templates by word bigram overlap."""

    def __init__(self, templates: pa.Array):
        bigrams = hash_word_ngrams(extract_terms(templates).hashes(), 2).distinct()
        self.vocabulary = pd.Index(np.unique(bigrams.values))
        self.holds = np.zeros((len(self.vocabulary), len(templates)), np.int8)
        self.holds[self.vocabulary.get_indexer(bigrams.values), bigrams.owners] = 1
        self.sizes = np.maximum(bigrams.counts, 1)

    def similarities(self, words: RaggedArray) -> np.ndarray:
        """Return the fraction of each template's bigrams contained in each paragraph."""
        shared = lookup_ngram_indices(hash_word_ngrams(words, 2), self.vocabulary)
        return shared.total(self.holds[shared.values]) / self.sizes


@dataclass(frozen=True)
class LicenseScanner:
    """A trained paragraph classifier paired with a template matcher.

    Class ``n`` maps to ``families[n - 1]``, and ``template_classes`` holds each template's class.
    """

    families: list[str]
    classifier: ParagraphClassifier
    matcher: TemplateMatcher
    template_classes: np.ndarray

    def judge(self, paragraphs: pa.Array) -> Iterator[tuple[int, str, float, float]]:
        """Yield (index, family, probability, template similarity), skipping unknown predictions."""
        for start in range(0, len(paragraphs), _PARAGRAPH_BATCH_SIZE):
            words = extract_terms(
                paragraphs[start : start + _PARAGRAPH_BATCH_SIZE]
            ).hashes()
            probabilities = self.classifier.probabilities(
                self.classifier.features(words)
            )
            labels = probabilities.argmax(axis=1)
            candidates = np.flatnonzero(labels != UNKNOWN)
            for i, scores in zip(
                candidates,
                self.matcher.similarities(words.take(candidates)),
                strict=True,
            ):
                label = labels[i]
                similarity = scores[self.template_classes == label].max()
                yield start + i, self.families[label - 1], probabilities[
                    i, label
                ], similarity


def train_license_scanner(
    documents: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_paragraphs: int = 3000,
    examples_per_family: int = 300,
    seed: int = 0,
) -> LicenseScanner:
    """Train a scanner for the families in ``templates``, using ``documents`` as background text.

    The background is one line each from about ``max_paragraphs`` documents, sampled by id,
    excluding lines that contain at least half of a template. 20% of all examples are held out for
    calibration. Null and empty texts are ignored, and with no documents the scanner is trained on
    synthetic examples only.
    """
    families = list(templates)
    rng = np.random.default_rng(seed)
    template_texts = pa.array(
        [text for family in families for text in templates[family]]
    )
    matcher = TemplateMatcher(template_texts)
    sample = _sample_paragraphs(documents, max_paragraphs)
    is_background = (
        matcher.similarities(extract_terms(sample).hashes()).max(axis=1) < 0.5
    )
    background = [*sample.filter(is_background).to_pylist(), *HARD_NEGATIVES]

    examples = _generate_examples(templates, background, examples_per_family, rng)
    texts, labels = zip(*examples, strict=True)
    labels = np.array(labels)
    classifier = ParagraphClassifier.untrained(template_texts, len(families) + 1)
    features = classifier.features(extract_terms(pa.array(texts)).hashes())
    holdout_indices, train_indices = np.split(
        rng.permutation(len(texts)), [len(texts) // 5]
    )
    classifier = classifier.trained(
        features.take(train_indices), labels[train_indices], rng
    )
    classifier = classifier.calibrated(
        features.take(holdout_indices), labels[holdout_indices]
    )
    template_classes = np.repeat(
        np.arange(len(families)) + 1, [len(templates[f]) for f in families]
    )
    return LicenseScanner(families, classifier, matcher, template_classes)


def scan_licenses(
    documents: DataFrame,
    scanner: LicenseScanner,
    min_probability: float = 0.5,
    min_similarity: float = 0.6,
) -> DataFrame:
    """Scan every paragraph and add ``findings``, ``licenses`` and ``license``, without a shuffle.

    A finding is a paragraph, at character offsets ``[start, end)``, classified as a known
    ``family``. It is ``confirmed`` if its probability and its similarity to a template of that
    family meet their thresholds. ``licenses`` lists the distinct confirmed families in order of
    appearance. ``license`` is the first of them, or ``unknown`` if there are none, which is always
    the case for null or empty text.
    """

    def scan_batch(texts: pa.Array) -> dict[str, list]:
        paragraphs, row_indices = _split_paragraphs(texts)
        lengths = pc.utf8_length(paragraphs).to_numpy().astype(np.int64)
        starts = np.cumsum(lengths + 1) - lengths - 1
        starts -= starts[np.searchsorted(row_indices, row_indices)]
        findings: list[list] = [[] for _ in range(len(texts))]
        for i, family, probability, similarity in scanner.judge(paragraphs):
            confirmed = bool(
                probability >= min_probability and similarity >= min_similarity
            )
            span = starts[i], starts[i] + lengths[i]
            findings[row_indices[i]].append(
                (*span, family, probability, similarity, confirmed)
            )
        return {"findings": findings}

    licenses = F.array_distinct(
        F.filter("findings", lambda finding: finding["confirmed"])["family"]
    )
    scanned = with_arrow_columns(
        documents, sanitize_text(), scan_batch, _FINDINGS_SCHEMA
    ).withColumn("licenses", licenses)
    return scanned.withColumn(
        "license", F.coalesce(F.get("licenses", 0), F.lit("unknown"))
    )


def _split_paragraphs(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Return all paragraphs in order, along with the index of each one's source text."""
    split = pc.split_pattern(texts, "\n")
    lines = split.flatten()
    row_indices = pc.list_parent_indices(split).to_numpy()
    widths = pc.utf8_length(lines).to_numpy()
    ends_sentence = np.asarray(pc.match_substring_regex(lines, r"[.!?]\s*$"))
    has_words = np.asarray(pc.match_substring_regex(lines, r"[\pL\pN]"))
    is_wrapped = (
        (widths >= _NARROWEST_WRAP)
        & (widths <= _WIDEST_WRAP)
        & has_words
        & ~ends_sentence
    )
    is_continuation = (
        np.roll(is_wrapped, 1) & has_words & (np.diff(row_indices, prepend=-1) == 0)
    )
    starts = np.flatnonzero(~is_continuation)
    grouped = pa.ListArray.from_arrays(
        np.append(starts, len(lines)).astype(np.int32), lines
    )
    return pc.binary_join(grouped, pa.scalar("\n", lines.type)), row_indices[starts]


def _sample_paragraphs(documents: DataFrame, limit: int) -> pa.Array:
    sampled = documents.where(is_sampled(F.col("doc_id"), limit, documents.count()))
    split = sampled.select("doc_id", F.split(sanitize_text(), "\n").alias("paragraphs"))
    paragraph = F.get(
        "paragraphs", F.pmod(F.hash("doc_id"), F.size("paragraphs"))
    ).alias("paragraph")
    usable = split.select(paragraph).where(
        F.length("paragraph").between(1, _MAX_EXAMPLE_LENGTH)
    )
    return usable.toArrow()["paragraph"].combine_chunks().sort()


def _generate_examples(
    templates: Mapping[str, Sequence[str]],
    background: Sequence[str],
    examples_per_family: int,
    rng: np.random.Generator,
) -> Iterator[tuple[str, int]]:
    def sample_text(texts: Sequence[str]) -> str:
        return texts[rng.integers(len(texts))]

    def augment(text: str) -> str:
        """Apply word dropout if the text is long, then append background text half of the time."""
        words = text.split()
        retained_words = [
            word for word in words if len(words) < 16 or rng.random() > 0.1
        ]
        return " ".join(
            [*retained_words, sample_text(background) if rng.random() < 0.5 else ""]
        )

    for label, family_templates in enumerate(templates.values(), 1):
        for i in range(examples_per_family):
            yield augment(family_templates[i % len(family_templates)]), label
    for _ in range(2 * examples_per_family):
        yield augment(sample_text(HARD_NEGATIVES)), UNKNOWN
        name = sample_text(
            ("Other", "Other License", "Other Public License, version 2.0")
        )
        yield augment(sample_text(NOTICE_FORMATS).format(name)), UNKNOWN
    yield from ((paragraph, UNKNOWN) for paragraph in ["", *background])
