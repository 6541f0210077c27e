"""Vectorised tokenisation and hashing of the words, lines and word windows in a batch of texts."""

from collections.abc import Callable
from functools import cached_property

import numpy as np
import pandas as pd
import pyarrow as pa

from shelfcast.functions.hashing import GOLDEN, MIX_SECOND, hash_combine, mix64
from shelfcast.llm.arrays import (
    from_binary_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
)

# Words are delimited by these bytes.
WHITESPACE = b" \t\n\x0b\x0c\r"
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# Bases for two independent Rabin-Karp hashes.
MAIN_BASE, SECOND_BASE = GOLDEN, MIX_SECOND

_LOW_BYTE_MASKS = np.array([(1 << 8 * n_bytes) - 1 for n_bytes in range(9)], np.uint64)


def byte_class(predicate: Callable[[int], bool]) -> bytes:
    """Build a ``bytes.translate`` lookup table marking the bytes that satisfy ``predicate``."""
    return bytes(map(predicate, range(256)))


_NON_WHITESPACE = byte_class(lambda byte: byte not in WHITESPACE)


def duplicate_mask(
    hashes: np.ndarray, group_ids: np.ndarray, with_first: bool = False
) -> np.ndarray:
    """Flag duplicate hashes within each group; ``with_first`` also flags their first occurrence."""
    return (
        pd.Series(hash_combine(hashes, group_ids))
        .duplicated(False if with_first else "first")
        .to_numpy()
    )


def window_coverage_mask(starts: np.ndarray, width: int, size: int) -> np.ndarray:
    """Return a mask of the ``size`` positions covered by any window. ``starts`` must be distinct."""
    deltas = np.zeros(size + 1, np.int32)
    deltas[starts] = 1
    deltas[starts + width] -= 1
    return np.cumsum(deltas[:-1], dtype=np.int32) > 0


class WordIndex:
    """Index of the words in a batch of non-null texts, stored as byte ranges into ``data``.

    ``data`` concatenates the texts with a newline after each. Word indices run across the whole
    batch, and ``counts`` holds the number of words per text.
    """

    def __init__(self, texts: pa.Array, word_bytes: bytes = _NON_WHITESPACE):
        data, sizes = from_binary_array(texts)
        self._bytes = np.insert(data, np.cumsum(sizes), ord("\n")).tobytes()
        self.data = np.frombuffer(self._bytes, np.uint8)
        self.text_starts = lengths_to_offsets(sizes + 1)
        boundaries = np.flatnonzero(np.diff(self.bytes_in(word_bytes), prepend=False))
        self.starts = boundaries[::2].copy()
        self.lengths = boundaries[1::2] - boundaries[::2]
        word_offsets = self.starts.searchsorted(self.text_starts)
        self.firsts = word_offsets[:-1]
        self.counts = np.diff(word_offsets)

    def __len__(self) -> int:
        return len(self.starts)

    def bytes_in(self, byte_table: bytes) -> np.ndarray:
        """Return a mask of the bytes in ``data`` that match a ``byte_class`` table."""
        return np.frombuffer(self._bytes.translate(byte_table), bool)

    def count_bytes(self, byte_table: bytes) -> np.ndarray:
        """Count the bytes per text that match a ``byte_class`` table, which must exclude newline."""
        return np.add.reduceat(
            self.bytes_in(byte_table), self.text_starts[:-1], dtype=np.int64
        )

    @cached_property
    def hashes(self) -> np.ndarray:
        return self.hash_bytes(self.starts, self.lengths)

    @cached_property
    def line_bounds(self) -> np.ndarray:
        """Start offset of each line in ``data``, followed by the end offset of the last line."""
        return np.concatenate([[0], np.flatnonzero(self.data == ord("\n")) + 1])

    def hash_bytes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Compute 64-bit hashes of variable-length ranges of ``data``, eight bytes at a time."""
        hashes = mix64(self._eights[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])
        multi_chunk_idx = np.flatnonzero(lengths > 8)
        n_extra_chunks = (lengths[multi_chunk_idx] - 1) // 8
        range_idx = np.repeat(multi_chunk_idx, n_extra_chunks)
        chunk_offsets = 8 * ranges(1, n_extra_chunks)
        chunks = self._eights[starts[range_idx] + chunk_offsets]
        chunks &= _LOW_BYTE_MASKS[np.minimum(lengths[range_idx] - chunk_offsets, 8)]
        hashes[multi_chunk_idx] += row_sums(
            hash_combine(chunks, chunk_offsets), n_extra_chunks
        )
        return hash_combine(hashes, lengths)

    def windows(self, width: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start word index of every ``width``-word window within a text."""
        window_counts = np.maximum(self.counts - width + 1, 0)
        return lengths_to_row_indices(window_counts), ranges(self.firsts, window_counts)

    def hash_windows(
        self, window_starts: np.ndarray, widths: np.ndarray | int, base: int = MAIN_BASE
    ) -> np.ndarray:
        """Compute each window's Rabin-Karp hash, a polynomial in ``base`` over its word hashes.

        The rolling hash is vectorised over all windows. Each is a difference of two prefix sums,
        rescaled using the inverse of the base modulo 2**64, so the cost is independent of the width.
        """
        powers = np.cumprod(np.full(len(self), base, np.uint64))
        inverse_powers = np.cumprod(
            np.full(len(self), pow(base, -1, 1 << 64), np.uint64)
        )
        prefix_sums = np.cumulative_sum(self.hashes * powers, include_initial=True)
        return mix64(
            (prefix_sums[window_starts + widths] - prefix_sums[window_starts])
            * inverse_powers[window_starts]
        )

    @cached_property
    def _eights(self) -> np.ndarray:
        """Strided view of the eight bytes at each offset of ``data`` as a little-endian uint64."""
        return np.ndarray(len(self.data), "<u8", self._bytes + bytes(8), strides=1)
