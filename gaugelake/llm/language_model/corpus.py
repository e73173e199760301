"""Train the network on a full corpus and score texts over an open vocabulary.

Texts are split on ASCII whitespace, with A to Z lowercased and an end-of-text token appended.
The network predicts symbols: each frequent token has its own, and all other words are hashed into
256 classes by their last two bytes. A word's probability within its class is proportional to its
smoothed count, and each class reserves one pseudocount for unseen words, so the probabilities of all
tokens sum to one.

The token count table grows with the corpus and stays in Spark. Only the most frequent tokens (the
head) are broadcast to tasks; the rest (the tail) are looked up with a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark import TaskContext
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.ml.stat import Summarizer
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.arrays import RaggedArray, mix64
from gaugelake.llm.common.counting import count_keys, top_keys_by_count
from gaugelake.llm.common.tasks import (
    Columns,
    with_arrow_columns,
    iter_chunks,
    map_batches,
    sanitize_text,
)
from gaugelake.llm.common.words import split_lowercase_words
from gaugelake.llm.language_model.network import (
    AdaGradTrainer,
    Network,
    NetworkSettings,
)
from gaugelake.storage.scratch import materialize

SMOOTHING = 0.5

_NUM_CLASSES = 256
_END_OF_TEXT = 0
_WEIGHTS_PER_ROW = 256
_TOKEN_BATCH_SIZE = 1 << 17


@dataclass(frozen=True)
class SymbolTable:
    """The most frequent tokens with their counts, and the smoothed count of each symbol."""

    head: pd.Index
    counts: np.ndarray
    masses: np.ndarray

    def look_up(self, tokens: RaggedArray) -> tuple[RaggedArray, np.ndarray]:
        """Return each token's symbol and its index in ``head`` (-1 if absent)."""
        head_idx = self.head.get_indexer(tokens.values)
        in_shortlist = (head_idx >= 0) & (head_idx < len(self.masses) - _NUM_CLASSES)
        return (
            tokens.holding(
                np.where(
                    in_shortlist, _NUM_CLASSES + head_idx, tokens.values % _NUM_CLASSES
                )
            ),
            head_idx,
        )


@dataclass(frozen=True)
class LanguageModel:
    """A trained network with its vocabulary and token counts.

    ``counts`` is a materialized table of all ``n_distinct`` training tokens, summing to ``n_tokens``.
    """

    counts: DataFrame
    n_tokens: int
    n_distinct: int
    symbols: SymbolTable
    network: Network


def tokenize(texts: pa.Array) -> RaggedArray:
    """Return each text's tokens as 64-bit keys, with the word class in the lowest byte."""
    spans = split_lowercase_words(texts)
    text_bytes = spans.text.values
    words = spans.hashes()
    suffixes = (
        text_bytes[np.maximum(spans.ends - 2, spans.starts)].astype(int) << 8
        | text_bytes[spans.ends - 1]
    )
    keys = words.values & -_NUM_CLASSES | mix64(suffixes) & (_NUM_CLASSES - 1)
    return RaggedArray.of_counts(
        np.insert(keys, words.offsets[1:], _END_OF_TEXT), words.counts + 1
    )


def train_language_model(
    documents: DataFrame,
    settings: NetworkSettings = NetworkSettings(),
    max_head: int = 500_000,
) -> LanguageModel:
    """Count and train on all tokens in ``documents``, sending the top ``max_head`` counts to tasks.

    A null or empty text contributes only its end-of-text token, and duplicates are counted each time.
    Empty input produces a model with a uniform distribution over classes. Counts are independent of
    partitioning, but the network's weights vary slightly because they are averaged across tasks.
    """
    counts = count_keys(documents, lambda texts: tokenize(texts).values)
    class_stats = counts.groupBy(F.pmod("key", F.lit(_NUM_CLASSES))).agg(
        F.sum("count"), F.count("*")
    )
    class_ids, totals, n_distinct = (
        np.array(class_stats.collect(), np.int64).reshape(-1, 3).T
    )
    head = top_keys_by_count(counts, max_head)
    head_keys = head["key"].to_numpy()
    head_counts = head["count"].to_numpy()

    shortlist_masses = head_counts[: settings.shortlist] + SMOOTHING
    class_masses = SMOOTHING + np.bincount(
        class_ids, totals + SMOOTHING * n_distinct, _NUM_CLASSES
    )
    class_masses -= np.bincount(
        head_keys[: settings.shortlist] % _NUM_CLASSES, shortlist_masses, _NUM_CLASSES
    )
    symbol_table = SymbolTable(
        pd.Index(head_keys),
        head_counts,
        np.concatenate((class_masses, shortlist_masses)),
    )

    network = Network.initial(symbol_table.masses / symbol_table.masses.sum(), settings)
    shard = F.pmod(F.xxhash64("doc_id"), F.lit(settings.shards))
    for round_idx in range(settings.epochs * settings.shards):
        network = _train_round(
            network,
            symbol_table,
            documents.where(shard == round_idx % settings.shards),
            round_idx,
        )
    return LanguageModel(
        counts, int(totals.sum()), int(n_distinct.sum()), symbol_table, network
    )


def score_texts(documents: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``n_tokens``, ``n_known``, ``base_score``, ``score`` and ``perplexity`` per ``doc_id``.

    ``score`` is the model's log10 probability of the whole text. ``base_score`` is the same under the
    unigram model, (count + 0.5) / (total count + 0.5 * (distinct tokens + 1)). ``n_known`` is the
    number of the text's tokens seen in training. A null or empty text has only the end-of-text token.
    Empty input returns no rows.
    """
    model_broadcast = documents.sparkSession.sparkContext.broadcast(
        (model.symbols, model.network)
    )

    def score_batch(texts: pa.Array) -> Columns:
        symbol_table, network = model_broadcast.value
        tokens = tokenize(texts)
        symbols, head_idx = symbol_table.look_up(tokens)
        split_points = range(_TOKEN_BATCH_SIZE, len(head_idx), _TOKEN_BATCH_SIZE)
        batches = np.split(network.contexts(symbols), split_points), np.split(
            symbols.values, split_points
        )
        symbol_log_probs = np.concatenate(
            list(map(network.log_probabilities, *batches))
        )
        log_per_count = symbol_log_probs - np.log(symbol_table.masses)[symbols.values]
        head_matches = tokens.holding(head_idx).where(head_idx >= 0)
        return {
            "n_tokens": tokens.counts,
            "n_known": head_matches.counts,
            "log_counts": head_matches.total(
                np.log10(symbol_table.counts[head_matches.values] + SMOOTHING)
            ),
            "log_per_count": tokens.total(log_per_count) / math.log(10),
            "tail": tokens.where(head_idx < 0).to_arrow(),
        }

    schema = """n_tokens long, n_known long, log_counts double, log_per_count double,
        tail array<long>"""
    texts = documents.select(
        "doc_id", "text", F.monotonically_increasing_id().alias("row")
    )
    scored = materialize(
        with_arrow_columns(texts, sanitize_text(), score_batch, schema).drop("text")
    )
    tail_stats = (
        scored.select("row", F.explode("tail").alias("key"))
        .join(model.counts, "key")
        .groupBy("row")
        .agg(F.count("*"), F.sum(F.log10(F.col("count") + SMOOTHING)))
        .toDF("row", "n_tail", "log_tail")
    )
    n_tokens = F.col("n_tokens")
    n_known = F.col("n_known") + F.zeroifnull("n_tail")
    log_unseen = (n_tokens - n_known) * math.log10(SMOOTHING)
    log_counts = F.col("log_counts") + F.zeroifnull("log_tail") + log_unseen
    log_total = math.log10(model.n_tokens + SMOOTHING * (model.n_distinct + 1))
    result = scored.join(tail_stats, "row", "left").select(
        "doc_id",
        "n_tokens",
        n_known.alias("n_known"),
        (log_counts - n_tokens * log_total).alias("base_score"),
        (log_counts + F.col("log_per_count")).alias("score"),
    )
    return result.withColumn("perplexity", F.pow(10.0, -F.col("score") / n_tokens))


def _train_round(
    network: Network, symbol_table: SymbolTable, documents: DataFrame, round_idx: int
) -> Network:
    """Train one replica per partition, then average the replicas weighted by example count."""
    settings = network.settings

    def train_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        seed = [settings.seed, round_idx, TaskContext.get().partitionId()]
        trainer = AdaGradTrainer(
            network, settings.learning_rate / math.sqrt(round_idx + 1), seed
        )
        for batch in batches:
            for texts in iter_chunks(batch["text"]):
                trainer.learn(symbol_table.look_up(tokenize(texts))[0])
        if trainer.examples:
            weights = trainer.network.weights
            starts = np.arange(0, len(weights), _WEIGHTS_PER_ROW)
            yield {
                "start": starts,
                "weights": RaggedArray(
                    weights, np.append(starts, len(weights))
                ).to_arrow(),
                "examples": np.full(len(starts), float(trainer.examples)),
            }

    schema = "start long, weights array<float>, examples double"
    replicas = map_batches(
        documents.select(sanitize_text().alias("text")), train_partition, schema
    )
    weighted_mean = Summarizer.mean(
        array_to_vector(F.col("weights")), F.col("examples")
    )
    weight_chunks = (
        replicas.groupBy("start")
        .agg(vector_to_array(weighted_mean).alias("weights"))
        .toArrow()
    )
    if not weight_chunks.num_rows:
        return network
    averaged_weights = RaggedArray.from_arrow(
        weight_chunks.sort_by("start")["weights"]
    ).values
    return Network(network.noise, settings, averaged_weights)
