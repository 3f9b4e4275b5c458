"""Vectorized word tokenization and hashing over UTF-8 bytes."""

from __future__ import annotations

import re
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from stagebook.llm.arrays import (
    flatten_bytes,
    mix64,
    lengths_to_offsets,
    local_indices,
    unaligned_view,
)

# ASCII word separators, written as the contents of a regex character class.
WHITE_SPACE = r"\x09-\x0D\x20"
NON_ALPHANUMERIC = r"\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F"

_HASH_MULTIPLIER = 0x9E3779B97F4A7C15
_LOW_BYTE_MASKS = np.array([(1 << 8 * count) - 1 for count in range(9)], np.uint64)


class TokenizedTexts(NamedTuple):
    """A batch of tokenized texts. ``data`` holds the ASCII-lowercased words, each followed by one space.

    Word i starts at byte ``starts[i]``. Text t spans words ``bounds[t]`` to ``bounds[t + 1]`` (exclusive).
    """

    data: bytes
    starts: np.ndarray
    bounds: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the number of ``size``-word sliding windows per text, and each window's start index and length.

        A text with at least one word but fewer than ``size`` produces a single window.
        """
        lengths = np.minimum(self.counts(), size)
        n_windows = np.where(lengths > 0, self.counts() - lengths + 1, 0)
        return (
            n_windows,
            np.repeat(self.bounds[:-1], n_windows) + local_indices(n_windows),
            np.repeat(lengths, n_windows),
        )

    def hashes(self) -> np.ndarray:
        """Compute a 64-bit hash of each word, reading eight bytes at a time."""
        starts = self.starts[:-1]
        sizes = np.diff(self.starts)
        chunks = unaligned_view(self.data, "<u8")
        hashes = mix64(chunks[starts] & _LOW_BYTE_MASKS[np.minimum(sizes, 8)])
        long_word_idx = np.flatnonzero(sizes > 8)
        n_tail_chunks = (sizes[long_word_idx] - 1) // 8
        word_idx = np.repeat(long_word_idx, n_tail_chunks)
        offsets = 8 * (local_indices(n_tail_chunks) + 1)
        tails = (
            chunks[starts[word_idx] + offsets]
            & _LOW_BYTE_MASKS[np.minimum(sizes[word_idx] - offsets, 8)]
        )
        np.add.at(
            hashes,
            word_idx,
            mix64(tails + offsets.astype(np.uint64) * _HASH_MULTIPLIER),
        )
        return hashes


def split_words(texts: pa.Array, separators: str) -> TokenizedTexts:
    """Tokenize non-null texts by splitting on runs of separators."""
    translation_table = re.sub(
        f"[{separators}]".encode(), b" ", bytes(range(256))
    ).lower()
    raw, text_offsets = flatten_bytes(
        pc.binary_join_element_wise(texts.cast(pa.binary()), b"", b" ")
    )
    data = np.frombuffer(raw.tobytes().translate(translation_table), np.uint8)
    spaces = np.flatnonzero(data == ord(" "))
    sizes = np.diff(spaces, prepend=-1)
    is_word_end = sizes > 1
    return TokenizedTexts(
        np.delete(data, spaces[~is_word_end]).tobytes(),
        lengths_to_offsets(sizes[is_word_end]),
        np.searchsorted(spaces[is_word_end], text_offsets),
    )


def ngram_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Combine each full sliding window of ``size`` hashes into one n-gram hash."""
    ngram_count = max(len(hashes) - size + 1, 0)
    combined = hashes[:ngram_count].copy()
    for offset in range(1, size):
        combined *= _HASH_MULTIPLIER
        combined += hashes[offset : offset + ngram_count]
    return combined
