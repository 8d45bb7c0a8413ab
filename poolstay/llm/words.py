"""Vectorized word splitting and hashing for batches of texts, without allocating a Python object per word."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash

from poolstay.llm.batches import (
    lengths_to_offsets,
    from_binary_array,
    ranges,
    to_binary_array,
)

# Spark SQL that splits the `text` column into words. Java's \s matches exactly the six ASCII whitespace characters.
WORDS_SQL = r"array_remove(split(text, r'\s'), '')"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)
_SHORT_WORD_BYTES = 32


@dataclass(frozen=True)
class Words:
    """Word offsets for a batch: word ``w`` is ``data[starts[w]:ends[w]]`` and text ``t`` spans words ``bounds[t]:bounds[t + 1]``."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def text_of(self, word_indices: np.ndarray) -> np.ndarray:
        """Return the index of the text containing each given word."""
        return np.searchsorted(self.bounds, word_indices, "right") - 1

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Short words are hashed in vectorized eight-byte blocks."""
        padded = np.concatenate([self.data, np.zeros(8, np.uint8)])
        uint64_view = np.ndarray(len(self.data), "<u8", padded, strides=(1,))
        lengths = self.ends - self.starts
        hashes = mix64(
            uint64_view[self.starts] & _BYTE_MASKS[np.minimum(lengths, 8)]
        ) + lengths.view(np.uint64)
        pending_indices = np.flatnonzero(lengths > 8)
        for offset in range(8, _SHORT_WORD_BYTES, 8):
            remaining_bytes = lengths[pending_indices] - offset
            blocks = (
                uint64_view[self.starts[pending_indices] + offset]
                & _BYTE_MASKS[np.minimum(remaining_bytes, 8)]
            )
            hashes[pending_indices] = mix64(hashes[pending_indices]) ^ blocks
            pending_indices = pending_indices[remaining_bytes > 8]
        for index in pending_indices:
            hashes[index] = xxhash.xxh3_64_intdigest(
                self.data[self.starts[index] : self.ends[index]]
            )
        return mix64(hashes)

    def strings(self, word_indices: np.ndarray) -> pa.BinaryArray:
        """Return the bytes of the words at the given indices."""
        word_and_gap_offsets = np.append(
            np.column_stack([self.starts, self.ends]), len(self.data)
        )
        return to_binary_array(word_and_gap_offsets, self.data).take(2 * word_indices)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return per-text offsets and the starting word index of each sliding window of ``size`` words."""
        counts = np.maximum(self.counts - size + 1, 0)
        return lengths_to_offsets(counts), ranges(self.bounds[:-1], counts)


def split_words(texts: pa.Array) -> Words:
    """Split non-null texts into words on ASCII whitespace."""
    offsets, data = from_binary_array(texts)
    is_word_byte = (data != ord(" ")) & (
        data - np.uint8(ord("\t")) > ord("\r") - ord("\t")
    )
    continues_word = np.zeros(len(data) + 1, bool)
    continues_word[1:-1] = is_word_byte[:-1] & is_word_byte[1:]
    continues_word[offsets] = False
    starts = np.flatnonzero(is_word_byte > continues_word[:-1])
    ends = np.flatnonzero(is_word_byte > continues_word[1:]) + 1
    return Words(data, starts, ends, np.searchsorted(starts, offsets))


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Compute the polynomial hash of every window of ``size`` consecutive hashes in O(log size) passes."""
    if size == 1:
        return hashes
    step = 1 if size % 2 else size // 2
    prefix_hashes = ngram_hashes(hashes, size - step)
    suffix_hashes = hashes if step == 1 else prefix_hashes
    return (
        prefix_hashes[:-step] * np.uint64(pow(_HASH_MULTIPLIER, step, 1 << 64))
        + suffix_hashes[size - step :]
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply a bijective bit-mixing function to unsigned 64-bit integers."""
    for _ in range(2):
        values = values * np.uint64(_HASH_MULTIPLIER)
        values ^= values >> np.uint64(32)
    return values
