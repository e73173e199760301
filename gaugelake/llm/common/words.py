"""Word tokenization and hashing on the UTF-8 bytes of Arrow text batches.

Words are compared by 64-bit hashes. Null texts are treated as empty.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from gaugelake.llm.common.arrays import RaggedArray, mix64, concat_ranges

_LOW_BYTE_MASKS = np.array([2 ** (8 * count) - 1 for count in range(9)], np.uint64)


@dataclass(frozen=True)
class Spans:
    """Ordered, non-empty byte ranges ``[start, end)`` within ``text``."""

    text: RaggedArray
    starts: np.ndarray
    ends: np.ndarray

    @property
    def lengths(self) -> np.ndarray:
        return self.ends - self.starts

    def cut_to(self, max_length: int) -> Spans:
        return replace(self, ends=np.minimum(self.ends, self.starts + max_length))

    def hashes(self) -> RaggedArray:
        """Hash each span in eight-byte blocks and return one row of span hashes per text."""
        padded = np.concatenate((self.text.values, np.zeros(8, np.uint8)))
        uint64_view = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))

        def hash_block(
            starts: np.ndarray, lengths: np.ndarray, offset: np.ndarray | int
        ) -> np.ndarray:
            n_bytes = np.minimum(lengths - offset, 8)
            return mix64(
                uint64_view[starts + offset] & _LOW_BYTE_MASKS[n_bytes],
                offset + n_bytes,
            )

        lengths = self.lengths
        hashes = hash_block(self.starts, lengths, 0)
        long_spans = np.flatnonzero(lengths > 8)
        extra_blocks = (lengths[long_spans] - 1) // 8
        spans = np.repeat(long_spans, extra_blocks)
        np.add.at(
            hashes,
            spans,
            hash_block(
                self.starts[spans], lengths[spans], 8 * concat_ranges(1, extra_blocks)
            ),
        )
        return RaggedArray(hashes, np.searchsorted(self.starts, self.text.offsets))


def to_utf8_bytes(texts: pa.Array) -> RaggedArray:
    """Convert texts to a ragged array with one row of bytes per text."""
    texts = texts.cast(pa.large_binary()).fill_null(b"")
    _, offsets, data = texts.buffers()
    offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
    data = np.frombuffer(data or b"", np.uint8)
    return RaggedArray(data[offsets[0] : offsets[-1]], offsets - offsets[0])


def to_binary_array(rows: RaggedArray) -> pa.Array:
    """Convert rows of bytes to an Arrow binary array, the inverse of ``to_utf8_bytes``."""
    buffers = [None, pa.py_buffer(rows.offsets), pa.py_buffer(rows.values)]
    return pa.Array.from_buffers(pa.large_binary(), len(rows), buffers)


def between(data: np.ndarray, first: str, last: str) -> np.ndarray:
    """Return a mask of the bytes between ``first`` and ``last``, inclusive."""
    return data - np.uint8(ord(first)) <= ord(last) - ord(first)


def is_continuation_byte(data: np.ndarray) -> np.ndarray:
    return between(data, "\x80", "\xbf")


def find_spans(text: RaggedArray, mask: np.ndarray) -> Spans:
    """Find the maximal runs of bytes within each text where ``mask`` is true."""
    is_boundary = np.ones(len(mask) + 1, bool)
    is_boundary[1:-1] = mask[1:] != mask[:-1]
    is_boundary[text.offsets] = True
    starts = np.flatnonzero(is_boundary[:-1] & mask)
    ends = np.flatnonzero(is_boundary[1:] & mask) + 1
    return Spans(text, starts, ends)


def words(text: RaggedArray) -> Spans:
    """Split each text on ASCII whitespace."""
    return find_spans(
        text, (text.values != ord(" ")) & ~between(text.values, "\t", "\r")
    )


def split_lowercase_words(texts: pa.Array) -> Spans:
    """Lowercase ASCII letters only, then split each text on ASCII whitespace."""
    return words(to_utf8_bytes(pc.ascii_lower(texts)))


def extract_terms(texts: pa.Array) -> Spans:
    """Extract lowercase alphanumeric terms for matching that ignores whitespace and punctuation.

    All non-ASCII characters count as letters, except Latin-1 controls and symbols (U+0080 to
    U+00BF) and the punctuation and symbol blocks (U+2000 to U+2FFF).
    """
    text = to_utf8_bytes(pc.utf8_lower(texts))
    data = text.values
    is_term_byte = between(data, "a", "z") | between(data, "0", "9") | (data >= 0x80)
    for lead_byte, width in ((0xC2, 2), (0xE2, 3)):
        is_term_byte[np.flatnonzero(data == lead_byte)[:, None] + np.arange(width)] = (
            False
        )
    return find_spans(text, is_term_byte)
