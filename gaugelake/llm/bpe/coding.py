"""Encode a corpus as token ids and decode token ids back to text.

Spark finds the most frequent words in the corpus. Their BPE merges are precomputed and compiled
into a transducer that every executor memory-maps. All other words are encoded on the fly, so the
lexicon affects only performance, never the resulting ids.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.bpe.splitting import split_words
from gaugelake.llm.bpe.transducer import Transducer, compile_transducer
from gaugelake.llm.bpe.vocabulary import SHORT_WORD_BYTES, Vocabulary
from gaugelake.llm.common.arrays import RaggedArray
from gaugelake.llm.common.counting import sum_counts_by_key, top_keys_by_count
from gaugelake.llm.common.tasks import (
    Columns,
    with_arrow_columns,
    write_shared_file,
    summarize_texts,
    sanitize_text,
)
from gaugelake.llm.common.words import to_binary_array, to_utf8_bytes


@dataclass(frozen=True)
class VocabularyHandle:
    """A vocabulary and the ``SparkFiles`` name that executors use to load its transducer."""

    vocabulary: Vocabulary
    file_name: str

    def encode(self, texts: pa.Array) -> RaggedArray:
        words, offsets = split_words(texts, self.vocabulary.special)
        dict_encoded = words.dictionary_encode()
        unique_words = to_utf8_bytes(dict_encoded.dictionary)
        lexicon_ids, in_lexicon = Transducer.map(
            SparkFiles.get(self.file_name)
        ).look_up(unique_words)
        fallback_ids = self.vocabulary.merge(
            unique_words.heads(np.where(in_lexicon, 0, unique_words.counts))
        )
        ids = lexicon_ids.followed_by(fallback_ids).take(
            dict_encoded.indices.to_numpy()
        )
        return RaggedArray(ids.values, ids.offsets[offsets])


def compile_lexicon(
    documents: DataFrame, vocabulary: Vocabulary, max_words: int = 100_000
) -> VocabularyHandle:
    """Compile a lexicon of the special tokens and up to ``max_words`` most frequent words.

    Words are counted across all texts. Each batch emits only words that occur in it more than once,
    which keeps the long tail out of the shuffle. The file is written to shared storage, from which
    Spark also serves executors that join later. Empty input yields only the special tokens.
    """
    special_tokens = vocabulary.special

    def count_words(chunks: Iterator[pa.Array]) -> Columns:
        words = pa.chunked_array(
            [split_words(texts, special_tokens)[0] for texts in chunks]
        )
        keys, counts = words.value_counts().flatten()
        is_candidate = (counts.to_numpy() > 1) & (
            to_utf8_bytes(keys).counts <= SHORT_WORD_BYTES
        )
        return {"key": keys.filter(is_candidate), "count": counts.filter(is_candidate)}

    counts_df = sum_counts_by_key(
        summarize_texts(documents, count_words, "key binary, count long")
    )
    top_words = top_keys_by_count(counts_df, max_words)["key"].combine_chunks()
    ids = vocabulary.merge(to_utf8_bytes(top_words)).to_arrow().to_pylist()
    entries = dict(zip(top_words.to_pylist(), map(tuple, ids), strict=True))
    entries |= {token: (token_id,) for token, token_id in special_tokens.items()}

    path = write_shared_file(
        documents.sparkSession, ".arrow", compile_transducer(entries)
    )
    documents.sparkSession.sparkContext.addFile(path)
    return VocabularyHandle(vocabulary, path.rpartition("/")[2])


def encode(documents: DataFrame, lexicon: VocabularyHandle) -> DataFrame:
    """Add ``token_ids``, exactly matching the tokenizers library's output for each full text.

    No tokens are inserted, and there is no truncation or padding. Special tokens that appear in the
    text map to their own ids. Null and empty texts produce no ids. Rows are encoded without
    shuffling or deduplication.
    """

    def encode_batch(texts: pa.Array) -> Columns:
        return {"token_ids": lexicon.encode(texts).to_arrow()}

    return with_arrow_columns(
        documents, sanitize_text(), encode_batch, "token_ids array<int>"
    )


def decode(encoded_df: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Decode ``token_ids`` into a ``decoded`` text column, including special tokens.

    A null array decodes to an empty string, and null or unknown ids are skipped. Invalid UTF-8,
    such as from a sequence truncated mid-character, is replaced with U+FFFD.
    """

    def decode_batch(ids: pa.Array) -> Columns:
        return {"decoded": _decode_texts(RaggedArray.from_arrow(ids), vocabulary)}

    return with_arrow_columns(
        encoded_df, F.col("token_ids"), decode_batch, "decoded string"
    )


def round_trip(
    documents: DataFrame, lexicon: VocabularyHandle, packed: bool = False
) -> DataFrame:
    """Run ``encode`` and then ``decode`` using one Python worker per task instead of two.

    If ``packed`` is true, ``token_ids`` is a binary column of little-endian unsigned 32-bit
    integers, the format that training jobs read.
    """

    def round_trip_batch(texts: pa.Array) -> Columns:
        ids = lexicon.encode(texts)
        packed_ids = RaggedArray(
            ids.values.astype("<u4").view(np.uint8), 4 * ids.offsets
        )
        return {
            "token_ids": to_binary_array(packed_ids) if packed else ids.to_arrow(),
            "decoded": _decode_texts(ids, lexicon.vocabulary),
        }

    ids_type = "binary" if packed else "array<int>"
    return with_arrow_columns(
        documents,
        sanitize_text(),
        round_trip_batch,
        f"token_ids {ids_type}, decoded string",
    )


def _decode_texts(ids: RaggedArray, vocabulary: Vocabulary) -> list[str]:
    return [
        text.decode(errors="replace")
        for text in to_binary_array(vocabulary.spell(ids)).to_pylist()
    ]
