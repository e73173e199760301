"""Queries that run each text operator on a full corpus directory with production settings."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from gaugelake.llm import bpe
from gaugelake.llm.common.joins import join_decisions
from gaugelake.llm.datasets import held_out, read_table, load_standard_vocabulary
from gaugelake.llm.decontamination import find_leaks
from gaugelake.llm.jaccard import Similarity, counted_classes
from gaugelake.llm.language_model import score_texts, train_language_model
from gaugelake.llm.licenses import scan_licenses, train_license_scanner
from gaugelake.llm.line_dedup import delete_repeated_runs
from gaugelake.llm.quality_classifier import fit_quality_model, score_quality
from gaugelake.llm.quality_rules import apply_quality_rules
from gaugelake.llm.statistics import with_statistics
from gaugelake.llm.toxicity import ToxicityModel, fit_toxicity_model, score_toxicity
from gaugelake.llm.url_filter import ALLOW, BLOCK, UrlRule, filter_urls
from gaugelake.storage.scratch import materialize

QUALITY_THRESHOLD = 0.3
TOXICITY_THRESHOLD = 0.7

# (number of folds, index of the held-out fold)
QUALITY_FOLD = 5, 0
TOXICITY_FOLD = 3, 1
LANGUAGE_MODEL_FOLD = 5, 1

URL_RULES = (
    UrlRule(ALLOW, "org", "/"),
    UrlRule(BLOCK, "example.org", "/es/"),
    UrlRule(BLOCK, "example.org", "/en/1"),
    UrlRule(ALLOW, "com", "/fr/"),
    UrlRule(BLOCK, "com", "/de/"),
)


def quality_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's quality with a classifier trained outside the held-out fold."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    statistics = materialize(with_statistics(documents).drop("text"))
    labels = read_table(spark, data_dir, "labels").where(~held_out(*QUALITY_FOLD))
    model = fit_quality_model(
        statistics.join(labels.select("doc_id", "quality"), "doc_id")
    )
    return _select_predictions(
        score_quality(statistics, model), QUALITY_FOLD, QUALITY_THRESHOLD
    )


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count and SHA-256 digests of its token IDs and decoded text."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    lexicon = bpe.compile_lexicon(documents, load_standard_vocabulary())
    return bpe.round_trip(documents, lexicon, packed=True).select(
        "doc_id",
        (F.length("token_ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def train_toxicity_model(
    spark: SparkSession, documents: DataFrame, data_dir: str
) -> ToxicityModel:
    """Train a toxicity model using confirmed toxic documents outside the held-out fold.

    The other training labels are used only to estimate the class prior, the smoothed toxic rate.
    """
    labels = read_table(spark, data_dir, "labels").where(~held_out(*TOXICITY_FOLD))
    is_toxic = F.col("toxic") == 1
    prior = labels.agg((F.count_if(is_toxic) + 1) / (F.count("toxic") + 2)).first()[0]
    positives = join_decisions(
        documents, labels.where(is_toxic).select("doc_id"), "doc_id", "semi"
    )
    return fit_toxicity_model(positives, documents, prior)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained on confirmed positives and the corpus."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scored = score_toxicity(documents, train_toxicity_model(spark, documents, data_dir))
    return _select_predictions(scored, TOXICITY_FOLD, TOXICITY_THRESHOLD)


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's connected component and degree in the near-duplicate graph.

    Documents are linked at a Jaccard similarity threshold of 85% over 4-word shingles.
    """
    documents = read_table(spark, data_dir, "documents")
    return counted_classes(documents, Similarity(words=4, percent=85))


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page by URL rule, falling back to the model when no rule matches."""
    return filter_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def deduplicated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove previously seen spans of three lines or fifty words from each document's text."""
    return delete_repeated_runs(
        read_table(spark, data_dir, "documents").select("doc_id", "text")
    )


def benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag benchmark contamination per document, with the matched items and their positions."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = find_leaks(documents, read_table(spark, data_dir, "benchmark"))
    n_leaks = F.size("leaks").cast("long").alias("n_leaks")
    return scanned.select("doc_id", "contaminated", n_leaks, "leaks")


def language_model_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each document's log10 probability under unigram and neural language models.

    Both models are trained on the documents outside the held-out fold.
    """
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    model = train_language_model(documents.where(~held_out(*LANGUAGE_MODEL_FOLD)))
    return score_texts(documents, model).select(
        "doc_id",
        held_out(*LANGUAGE_MODEL_FOLD),
        "n_tokens",
        "n_known",
        F.lit(model.n_tokens).cast("long").alias("train_tokens"),
        "base_score",
        "score",
        "perplexity",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each document against fixed thresholds and the baseline for its language and source."""
    count_cols = "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"
    verdicts = apply_quality_rules(read_table(spark, data_dir, "documents"))
    return verdicts.select("doc_id", *count_cols, "base_failed", "kept", "distance")


def license_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the licenses declared in each document and the paragraphs that declare them."""
    documents = read_table(spark, data_dir, "documents").select("doc_id", "text")
    scanned = scan_licenses(documents, train_license_scanner(documents))
    return scanned.select("doc_id", "license", "licenses", "findings")


def _select_predictions(
    scored: DataFrame, fold: tuple[int, int], threshold: float
) -> DataFrame:
    predicted = (F.col("score") >= threshold).cast("int").alias("predicted")
    return scored.select("doc_id", held_out(*fold), "score", predicted)


QUERIES = (
    quality_scores,
    quality_verdicts,
    toxicity_scores,
    language_model_scores,
    license_findings,
    url_verdicts,
    deduplicated_lines,
    jaccard_components,
    benchmark_leaks,
    bpe_round_trip,
)
