r"""Pre-tokenization: split texts into the words that byte-level BPE encodes independently.

Each special token is one word. The text between special tokens is split into matches of

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+

Boundaries are computed from adjacent character classes to avoid creating a Python object per word.
"""

import re
from collections.abc import Collection
from functools import cache
from itertools import pairwise

import numpy as np
import pyarrow as pa
from tokenizers.pre_tokenizers import ByteLevel

from gaugelake.llm.common.arrays import RaggedArray, concat_ranges
from gaugelake.llm.common.words import (
    to_binary_array,
    is_continuation_byte,
    to_utf8_bytes,
)

_LETTER, _NUMBER, _OTHER, _SPACE = range(4)

# Contraction suffixes from the pattern, without the leading apostrophe.
_CONTRACTIONS = (b"s", b"t", b"re", b"ve", b"m", b"ll", b"d")


def split_words(
    texts: pa.Array, special_tokens: Collection[bytes]
) -> tuple[pa.Array, np.ndarray]:
    """Return the words of all texts as one binary array, and each text's first word offset."""
    text_bytes = to_utf8_bytes(texts)
    data = text_bytes.values
    classes = _classify_bytes(text_bytes.values)
    special_starts, special_ends = _find_special_tokens(text_bytes, special_tokens)
    is_segment_boundary = np.zeros(len(data) + 1, bool)
    is_segment_boundary[
        np.concatenate((text_bytes.offsets, special_starts, special_ends))
    ] = True
    is_word_boundary = is_segment_boundary.copy()
    is_word_boundary[1:-1] |= classes[1:] != classes[:-1]

    # Split off the last whitespace character before a word. If it is a space, prefix it to the word.
    last_whitespace = np.flatnonzero(
        (classes[:-1] == _SPACE) & is_word_boundary[1:-1] & ~is_segment_boundary[1:-1]
    )
    is_word_boundary[last_whitespace[data[last_whitespace] == ord(" ")] + 1] = False
    for _ in range(2):
        last_whitespace -= is_continuation_byte(data[last_whitespace])
    is_word_boundary[last_whitespace] = True

    apostrophes = np.flatnonzero(is_word_boundary[:-1] & (data == ord("'")))
    for suffix in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(suffix, 1):
            matches = matches[~is_segment_boundary[matches + offset]]
            matches = matches[data[matches + offset] == letter]
        is_word_boundary[matches + 1], is_word_boundary[matches + 1 + len(suffix)] = (
            False,
            True,
        )

    is_word_boundary[
        concat_ranges(special_starts + 1, special_ends - special_starts - 1)
    ] = False
    word_offsets = np.flatnonzero(is_word_boundary)
    return to_binary_array(RaggedArray(data, word_offsets)), np.searchsorted(
        word_offsets, text_bytes.offsets
    )


@cache
def _classify_code_point(code_point: int) -> int:
    """Classify a code point using ``tokenizers``, whose Unicode version may differ from Python's."""
    pre_tokenizer = ByteLevel(add_prefix_space=False)
    for char_class, sample_char in ((_LETTER, "a"), (_NUMBER, "1"), (_OTHER, "!")):
        if len(pre_tokenizer.pre_tokenize_str(sample_char + chr(code_point))) == 1:
            return char_class
    return _SPACE


def _classify_bytes(data: np.ndarray) -> np.ndarray:
    """Map each UTF-8 byte to the class of the character it belongs to."""
    ascii_table = bytes(map(_classify_code_point, range(128))) + bytes(128)
    classes = np.frombuffer(bytearray(data).translate(ascii_table), np.uint8)
    non_ascii = np.flatnonzero(data >= 0x80)
    code_points = np.frombuffer(
        data[non_ascii].tobytes().decode().encode("utf-32-le"), "<u4"
    )
    unique_points, inverse = np.unique(code_points, return_inverse=True)
    char_classes = np.array(
        [_classify_code_point(point) for point in unique_points.tolist()], np.uint8
    )[inverse]
    classes[non_ascii] = char_classes[
        np.cumsum(~is_continuation_byte(data[non_ascii])) - 1
    ]
    return classes


def _find_special_tokens(
    text_bytes: RaggedArray, tokens: Collection[bytes]
) -> np.ndarray:
    """Return start and end offsets of the leftmost-longest matches of ``tokens`` in each text."""
    data = text_bytes.values.tobytes()
    present_tokens = sorted(
        (token for token in tokens if token in data), key=len, reverse=True
    )
    pattern = re.compile(b"|".join(map(re.escape, present_tokens)))
    bounds = pairwise(text_bytes.offsets.tolist()) if present_tokens else ()
    spans = [
        match.span()
        for start, end in bounds
        for match in pattern.finditer(data, start, end)
    ]
    return np.array(spans, np.int64).reshape(-1, 2).T
