"""URL filtering with explicit rules and a character-level language model as the fallback.

One character Markov model is trained on URLs allowed by the rules and another on URLs they block.
A URL that matches no rule is blocked if it more closely resembles the blocked URLs. Training and
scoring use joins and aggregations over built-in Spark expressions.
"""

import math
from collections.abc import Sequence
from dataclasses import dataclass
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.frames import let
from gaugelake.llm.common.joins import look_up
from gaugelake.storage.scratch import materialize

ALLOW, BLOCK = VERDICTS = "allow", "block"

_START, _END = "\x02", "\x03"
# Unseen characters back off to a uniform distribution over an alphabet of this size.
_ALPHABET_SIZE = 256
_MIN_VARIANCE = 1e-4


@dataclass(frozen=True)
class UrlRule:
    """A rule matching ``host`` (lowercase) and its subdomains for paths starting with ``path``."""

    verdict: str
    host: str
    path: str = "/"

    def __post_init__(self) -> None:
        if self.verdict not in VERDICTS:
            raise ValueError(
                f"a rule's verdict is one of {VERDICTS}, not {self.verdict!r}"
            )

    @property
    def name(self) -> str:
        return self.host + self.path


@dataclass(frozen=True)
class UrlModelSettings:
    """Settings for training and applying the variable-order Markov models.

    A context has up to ``max_order`` characters and is used only if it occurs at least
    ``min_context`` times in training. One in ``calibration_folds`` rule-matched URLs is held out
    for calibration. A URL is blocked if its calibrated probability exceeds ``block_above``.
    """

    max_order: int = 4
    min_context: int = 5
    calibration_folds: int = 5
    block_above: float = 0.5


def apply_url_rules(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Add ``host``, ``path``, and the matching ``rule`` and ``verdict`` (null if none matches).

    The host runs from the first ``://`` to ``/``, ``?`` or ``#``, with ASCII letters lowercased,
    and the path continues to ``?`` or ``#``. Both are empty if the URL is null or has no ``://``.
    The longest matching rule takes precedence, and block rules win ties.
    """
    url = F.coalesce("url", F.lit(""))
    host, path = (
        F.regexp_extract(url, "://([^/?#]*)([^?#]*)", group) for group in (1, 2)
    )
    url_parts = {
        "host": F.translate(host, ascii_uppercase, ascii_lowercase),
        "path": path,
    }

    def match_rule(rule: UrlRule) -> Column:
        in_domain = F.concat(F.lit("."), "host").endswith(f".{rule.host}")
        is_match = in_domain & F.col("path").startswith(rule.path)
        return F.when(is_match, F.lit([rule.name, rule.verdict]))

    ranked_rules = sorted(
        rules, key=lambda rule: (-len(rule.name), rule.verdict != BLOCK, rule.name)
    )
    best_match = F.coalesce(
        *map(match_rule, ranked_rules), F.lit(None).cast("array<string>")
    )
    return pages.withColumns(url_parts).withColumns(
        {"rule": best_match[0], "verdict": best_match[1]}
    )


def filter_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    settings: UrlModelSettings = UrlModelSettings(),
) -> DataFrame:
    """Return ``page_id``, ``host``, ``path``, ``rule``, ``verdict`` and model scores for each page.

    ``log_ratio`` is the per-character log-likelihood ratio of host and path under the blocked
    versus the allowed model, and ``block_probability`` is its calibrated probability. Null and
    malformed URLs are scored as an empty address. Duplicate URLs are each counted and get the same
    verdict. If the calibration set lacks either verdict, the probability is 0.5 and only rules
    block. Empty input returns no rows.
    """
    address = F.concat("host", "path")
    is_calibration = F.pmod(F.xxhash64(address), F.lit(settings.calibration_folds)) == 0
    labelled = apply_url_rules(pages.select("page_id", "url"), rules).drop("url")
    labelled = labelled.withColumn("trains", F.when(~is_calibration, F.col("verdict")))
    labelled = materialize(labelled.withColumn("row", F.monotonically_increasing_id()))
    ngrams = labelled.withColumn(
        "gram", F.explode(_char_ngrams(address, settings.max_order))
    )

    train_counts = [
        F.count_if(F.col("trains") == verdict).alias(verdict) for verdict in VERDICTS
    ]
    log_ratios = materialize(
        compute_ngram_log_ratios(
            materialize(ngrams.groupBy("gram").agg(*train_counts)), settings
        )
    )
    by_page = look_up(ngrams.select("row", "gram"), log_ratios, "gram").groupBy("row")
    mean_log_ratios = by_page.agg(F.avg("log_ratio").alias("log_ratio"))
    scored = materialize(labelled.join(mean_log_ratios, "row").drop("row", "trains"))

    slope, intercept = _fit_calibration(
        scored.where(is_calibration & F.col("rule").isNotNull())
    )
    probability = 0.5 + 0.5 * F.tanh((slope * F.col("log_ratio") + intercept) / 2)
    model_verdict = F.when(probability > settings.block_above, BLOCK).otherwise(ALLOW)
    return scored.withColumns(
        {
            "verdict": F.coalesce("verdict", model_verdict),
            "block_probability": probability,
        }
    )


def compute_ngram_log_ratios(
    counts: DataFrame, settings: UrlModelSettings
) -> DataFrame:
    """Compute log P(last character | context), blocked minus allowed, for each ``gram``.

    ``counts`` has one column per verdict with the n-gram counts from its training URLs. Orders are
    combined with Witten-Bell interpolation: a context seen n times and followed by t distinct
    characters gives a backoff weight of t / (n + t) to the next lower order.
    """
    order, gram = F.col("order"), F.col("gram")
    orders = counts.withColumn(
        "order", F.explode(F.sequence(F.lit(0), F.lit(settings.max_order)))
    )
    orders = orders.withColumns(
        {"context": F.substr(gram, -order - 1, order), "next": F.right(gram, F.lit(1))}
    )
    count_aggs = [F.sum(verdict).alias(f"{verdict}_seen") for verdict in VERDICTS]
    transitions = materialize(orders.groupBy("context", "next").agg(*count_aggs))
    total_aggs = [
        F.sum(f"{verdict}_seen").alias(f"{verdict}_total") for verdict in VERDICTS
    ]
    distinct_aggs = [
        F.count_if(F.col(f"{verdict}_seen") > 0).alias(f"{verdict}_kinds")
        for verdict in VERDICTS
    ]
    contexts = materialize(
        transitions.groupBy("context").agg(*total_aggs, *distinct_aggs)
    )

    stat_cols = [
        f"{verdict}_{stat}"
        for verdict in VERDICTS
        for stat in ("seen", "total", "kinds")
    ]
    ngram_stats = (
        look_up(look_up(orders, transitions, "context", "next"), contexts, "context")
        .groupBy("gram")
        .agg(
            F.sort_array(F.collect_list(F.struct("order", *stat_cols))).alias("orders")
        )
    )

    def log_probability(verdict: str) -> Column:
        def interpolate(backoff_prob: Column, stats: Column) -> Column:
            count, total, n_distinct = (
                stats[f"{verdict}_{stat}"] for stat in ("seen", "total", "kinds")
            )
            interpolated = (count + n_distinct * backoff_prob) / (total + n_distinct)
            return F.when(
                total >= max(settings.min_context, 1), interpolated
            ).otherwise(backoff_prob)

        return F.log(F.aggregate("orders", F.lit(1 / _ALPHABET_SIZE), interpolate))

    log_ratio = log_probability(BLOCK) - log_probability(ALLOW)
    return ngram_stats.select("gram", log_ratio.alias("log_ratio"))


def _char_ngrams(address: Column, order: int) -> Column:
    """Return the address's n-grams of ``order + 1`` characters, with start and end padding."""

    def build_ngrams(characters: Column) -> Column:
        starts = F.sequence(F.lit(1), F.size(characters) - order)
        return F.transform(
            starts,
            lambda start: F.array_join(F.slice(characters, start, order + 1), ""),
        )

    return let(
        F.split(F.concat(F.lit(_START * order), address, F.lit(_END)), ""), build_ngrams
    )


def _fit_calibration(examples: DataFrame) -> tuple[float, float]:
    """Fit the slope and intercept of the block log-odds, assuming Gaussian log ratios per class."""
    moments = F.count("*").alias("n"), F.avg("log_ratio").alias("mean")
    stats_df = examples.groupBy("verdict").agg(
        *moments, F.var_pop("log_ratio").alias("variance")
    )
    class_stats = {row.verdict: row for row in stats_df.collect()}
    if len(class_stats) < len(VERDICTS):
        return 0.0, 0.0
    allowed = class_stats[ALLOW]
    blocked = class_stats[BLOCK]
    pooled_variance = sum(row.n * row.variance for row in class_stats.values()) / (
        allowed.n + blocked.n
    )
    slope = max(blocked.mean - allowed.mean, 0) / (pooled_variance + _MIN_VARIANCE)
    return (
        slope,
        math.log(blocked.n / allowed.n) - slope * (allowed.mean + blocked.mean) / 2,
    )
