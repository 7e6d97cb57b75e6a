"""Word tokenization, implemented both as a Spark expression and with NumPy arrays.

A word is a run of ASCII letters, digits and non-ASCII characters, with A-Z lowercased.
"""

from __future__ import annotations

import string
from collections.abc import Iterator
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import lit, regexp_extract_all, translate

from beaconlake.llm.tasks import (
    sizes_to_offsets,
    mix64,
    sizes_to_parent_indices,
    sizes_to_local_indices,
    iter_batch_slices,
)

# Java matches this many times faster than the negated class of all separators.
WORD_PATTERN = r"[a-zA-Z0-9\x{80}-\x{10FFFF}]+"

_SPACE = ord(" ")
# Lowercases A-Z and maps every separator byte to a space.
_NORMALIZATION_TABLE = bytes(
    byte if byte >= 0x80 else ord(chr(byte).lower()) if chr(byte).isalnum() else _SPACE
    for byte in range(256)
)
_PREFIX_MASKS = np.array(
    [(1 << 8 * num_bytes) - 1 for num_bytes in range(9)], np.uint64
)
_GOLDEN_RATIO_64 = np.uint64(0x9E3779B97F4A7C15)
# Sized so that a batch's arrays fit in one CPU core's cache.
_BATCH_BYTES = 1 << 19


def lower_ascii(text: Column) -> Column:
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def extract_words(text: Column) -> Column:
    return regexp_extract_all(lower_ascii(text), lit(WORD_PATTERN), 0)


def normalize_phrase(phrase: str) -> bytes:
    """Return the phrase's words as UTF-8, separated and surrounded by single spaces."""
    return (
        b" " + b" ".join(phrase.encode().translate(_NORMALIZATION_TABLE).split()) + b" "
    )


class WordBatch:
    """The words in a batch of texts, indexed consecutively. A null text has no words.

    Text ``t`` spans word indices ``bounds[t]`` (inclusive) to ``bounds[t + 1]`` (exclusive).
    """

    def __init__(self, texts: pa.Array):
        encoded = [text or b"" for text in texts.cast(pa.large_binary()).to_pylist()]
        # Pad with trailing spaces so that any word can be read eight bytes at a time.
        self._raw = b" " + b" ".join(encoded) + b" " * 8
        self._folded = np.frombuffer(
            self._raw.translate(_NORMALIZATION_TABLE), np.uint8
        )
        self._text_starts = 1 + sizes_to_offsets([len(text) + 1 for text in encoded])
        is_word_byte = self._folded != _SPACE
        boundaries = np.flatnonzero(is_word_byte[1:] != is_word_byte[:-1]) + 1
        self._starts = boundaries[::2]
        self._ends = boundaries[1::2]
        self.sizes = self._ends - self._starts
        self.bounds = np.searchsorted(self._starts, self._text_starts)
        self.counts = np.diff(self.bounds)

    @classmethod
    def in_portions(cls, texts: pa.Array | pa.ChunkedArray) -> Iterator[WordBatch]:
        """Yield small batches in input order, without splitting any text."""
        for batch_slice in iter_batch_slices(texts, _BATCH_BYTES):
            yield cls(texts[batch_slice])

    @cached_property
    def owners(self) -> np.ndarray:
        """The index of the text that each word belongs to."""
        return sizes_to_parent_indices(self.counts)

    @cached_property
    def normal(self) -> bytes:
        """All words in ``normalize_phrase`` format; text boundaries are not marked."""
        keep_mask = self._folded != _SPACE
        keep_mask[0] = keep_mask[self._ends] = True
        return self._folded[keep_mask].tobytes()

    @cached_property
    def gaps(self) -> np.ndarray:
        """The byte offsets in ``normal`` of the space before each word and the trailing space."""
        return sizes_to_offsets(self.sizes + 1)

    def locate(self, start_word: int, end_word: int) -> tuple[int, int]:
        """Return the code point span of words ``[start_word, end_word)`` in their source text."""
        byte_offsets = np.array(
            [
                self._text_starts[self.owners[start_word]],
                self._starts[start_word],
                self._ends[end_word - 1],
            ]
        )
        text_start, start, stop = (
            byte_offsets - np.searchsorted(self._trailing_bytes, byte_offsets)
        ).tolist()
        return start - text_start, stop - text_start

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        hashes = mix64(self._read(self._starts, self.sizes))
        long_word_indices = np.flatnonzero(self.sizes > 8)
        extra_chunk_counts = (self.sizes[long_word_indices] - 1) // 8
        word_indices = np.repeat(long_word_indices, extra_chunk_counts)
        offsets = 8 * (sizes_to_local_indices(extra_chunk_counts) + 1)
        chunks = self._read(
            self._starts[word_indices] + offsets, self.sizes[word_indices] - offsets
        )
        np.add.at(
            hashes,
            word_indices,
            mix64(mix64(chunks) + offsets.astype(np.uint64) * _GOLDEN_RATIO_64),
        )
        return hashes

    def heads(self, size: int) -> np.ndarray:
        """Return the first ``size`` bytes (at most eight) of each word, packed into a uint64."""
        return self._read(self._starts, np.minimum(self.sizes, size))

    def _read(self, starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
        unaligned_view = np.ndarray(
            len(self._folded) - 7, "<u8", self._folded, strides=(1,)
        )
        return unaligned_view[starts] & _PREFIX_MASKS[np.minimum(sizes, 8)]

    @cached_property
    def _trailing_bytes(self) -> np.ndarray:
        """The offsets of UTF-8 continuation bytes."""
        return np.flatnonzero(np.frombuffer(self._raw, np.uint8) & 0xC0 == 0x80)
