"""Language-independent word, line and character statistics for text."""

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from gaugelake.llm.common.arrays import RaggedArray, mix64
from gaugelake.llm.common.tasks import Columns, with_arrow_columns, sanitize_text
from gaugelake.llm.common.words import (
    Spans,
    between,
    is_continuation_byte,
    find_spans,
    to_utf8_bytes,
    words,
)

STATISTICS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "n_distinct_words",
    "n_capitals",
    "n_digits",
    "n_stops",
)

SYMBOLS = b"#*$%&|<>"
PUNCTUATION = b".,;:!?"
REPEAT_WINDOW = 3


def with_statistics(documents: DataFrame) -> DataFrame:
    """Add the ``STATISTICS`` columns for each full text in a single pass, without a shuffle.

    Words are delimited by ASCII whitespace, and ``word_chars`` counts their code points. Lines are
    delimited by line feeds, and blank lines are ignored. ``n_dup_lines`` counts duplicates of an
    earlier line, and ``n_repeat_words`` counts words covered by a repeated word trigram. Only ASCII
    uppercase letters and digits are counted as such. All counts are zero for null or empty text.
    """
    return with_arrow_columns(
        documents,
        sanitize_text(),
        _compute_statistics,
        ", ".join(f"{name} long" for name in STATISTICS),
    )


def sqrt_ratio(numerator_col: str, denominator_col: str) -> Column:
    """Return the square root of a ratio, as a variance-stabilising transform."""
    return F.sqrt(F.col(numerator_col) / F.greatest(F.col(denominator_col), F.lit(1)))


def log_word_length() -> Column:
    return F.log((F.col("word_chars") + 1) / (F.col("n_words") + 1))


def _compute_statistics(texts: pa.Array) -> Columns:
    encoded = to_utf8_bytes(texts)
    byte_values = encoded.values
    word_spans = words(encoded)
    word_hashes = word_spans.hashes()
    line_hashes = _hash_nonblank_lines(word_spans)
    return {
        "n_words": word_hashes.counts,
        "word_chars": word_hashes.total(word_spans.lengths)
        - encoded.count(is_continuation_byte(byte_values)),
        "n_symbols": encoded.count(_is_one_of(byte_values, SYMBOLS)),
        "n_dup_lines": line_hashes.counts - line_hashes.distinct().counts,
        "n_repeat_words": word_hashes.count(_in_repeated_window(word_hashes)),
        "n_lines": line_hashes.counts,
        "n_distinct_words": word_hashes.distinct().counts,
        "n_capitals": encoded.count(between(byte_values, "A", "Z")),
        "n_digits": encoded.count(between(byte_values, "0", "9")),
        "n_stops": encoded.count(_is_one_of(byte_values, PUNCTUATION)),
    }


def _is_one_of(byte_values: np.ndarray, characters: bytes) -> np.ndarray:
    return np.logical_or.reduce([byte_values == character for character in characters])


def _hash_nonblank_lines(word_spans: Spans) -> RaggedArray:
    lines = find_spans(word_spans.text, word_spans.text.values != ord("\n"))
    start_word_idx, end_word_idx = np.searchsorted(
        word_spans.starts, [lines.starts, lines.ends]
    )
    return lines.hashes().where(end_word_idx > start_word_idx)


def _in_repeated_window(word_hashes: RaggedArray) -> np.ndarray:
    ngrams = word_hashes.grams(REPEAT_WINDOW)
    duplicate_idx = np.flatnonzero(
        pd.Index(mix64(ngrams.values, ngrams.owners)).duplicated(keep=False)
    )
    start_word_idx = (
        duplicate_idx
        + (word_hashes.offsets - ngrams.offsets)[ngrams.owners[duplicate_idx]]
    )
    mask = np.zeros(len(word_hashes.values), bool)
    mask[start_word_idx[:, None] + np.arange(REPEAT_WINDOW)] = True
    return mask
