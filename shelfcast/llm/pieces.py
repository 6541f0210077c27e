r"""Pre-tokenization for byte-level BPE: split texts into pieces that merges cannot cross.

This is a vectorized implementation of the GPT-2 pattern (Radford et al., 2019), applied to a whole
batch at once::

    's|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+
"""

import re
import sys
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shelfcast.llm.arrays import (
    to_binary_array,
    from_binary_array,
    lengths_to_offsets,
    ranges,
)

_OTHER, _LETTER, _NUMBER, _SPACE = range(4)
_CONTRACTIONS = ("'s", "'t", "'re", "'ve", "'m", "'ll", "'d")
# Control characters that Arrow classifies as whitespace but Unicode does not.
_ASCII_SEPARATORS = slice(0x1C, 0x20)


def build_char_class_table() -> np.ndarray:
    """Build a lookup table that classifies each code point as letter, number, whitespace or other."""
    code_points = np.r_[:0xD800, 0xE000 : sys.maxunicode + 1].astype("<u4")
    data = np.frombuffer(code_points.tobytes().decode("utf-32-le").encode(), np.uint8)
    characters = to_binary_array(data, np.diff(_utf8_char_offsets(data))).view(
        pa.string()
    )
    class_table = np.full(sys.maxunicode + 1, _OTHER, np.uint8)
    predicates = {
        _LETTER: pc.utf8_is_alpha,
        _NUMBER: pc.utf8_is_numeric,
        _SPACE: pc.utf8_is_space,
    }
    for char_class, predicate in predicates.items():
        class_table[
            code_points[predicate(characters).to_numpy(zero_copy_only=False)]
        ] = char_class
    class_table[_ASCII_SEPARATORS] = _OTHER
    return class_table


def pretokenize(
    texts: pa.Array, class_table: np.ndarray, special_token_pattern: re.Pattern[bytes]
) -> tuple[pa.BinaryArray, np.ndarray]:
    """Return the flattened pieces of all texts and the number of pieces per text.

    Each match of ``special_token_pattern`` is kept as a single piece.
    """
    data, sizes = from_binary_array(texts)
    content = data.tobytes()
    text_bounds = lengths_to_offsets(sizes)
    spans = [
        match.span()
        for bounds in pairwise(text_bounds.tolist())
        for match in special_token_pattern.finditer(content, *bounds)
    ]
    char_offsets = _utf8_char_offsets(data)
    span_starts, span_ends = char_offsets.searchsorted(
        np.array(spans, np.int64).reshape(-1, 2).T
    )
    forced_splits = np.concatenate(
        [char_offsets.searchsorted(text_bounds), span_starts, span_ends]
    )
    is_boundary = _find_piece_boundaries(
        np.frombuffer(content.decode().encode("utf-32-le"), "<u4"),
        class_table,
        forced_splits,
    )
    is_boundary[ranges(span_starts + 1, span_ends - span_starts - 1)] = False
    bounds = char_offsets[np.flatnonzero(is_boundary)]
    return to_binary_array(data, np.diff(bounds)), np.diff(
        bounds.searchsorted(text_bounds)
    )


def _utf8_char_offsets(data: np.ndarray) -> np.ndarray:
    """Return the byte offset of each UTF-8 character, followed by the end offset."""
    return np.flatnonzero(np.append(data & 0xC0 != 0x80, True))


def _find_piece_boundaries(
    code_points: np.ndarray, class_table: np.ndarray, forced_splits: np.ndarray
) -> np.ndarray:
    """Return a mask of piece boundaries, with an entry before each character and one at the end.

    No piece crosses a position in ``forced_splits``.
    """
    num_chars = len(code_points)
    code_points = np.append(code_points, np.zeros(3, code_points.dtype))
    char_classes = class_table.take(code_points)
    is_forced = np.zeros(len(code_points), bool)
    is_forced[forced_splits] = True
    is_boundary = is_forced.copy()
    is_boundary[1:] |= char_classes[1:] != char_classes[:-1]
    # Split off the last character of a whitespace run. A plain space attaches to the next piece.
    is_last_space = (
        (char_classes[:-1] == _SPACE) & (char_classes[1:] != _SPACE) & ~is_forced[1:]
    )
    is_boundary[:-1] |= is_last_space
    is_boundary[1:] &= ~(is_last_space & (code_points[:-1] == ord(" ")))
    apostrophes = np.flatnonzero(is_boundary & (code_points == ord("'")))
    for contraction in _CONTRACTIONS:
        matches = apostrophes
        for offset, letter in enumerate(contraction[1:], 1):
            matches = matches[
                (code_points[matches + offset] == ord(letter))
                & ~is_forced[matches + offset]
            ]
        is_boundary[matches + 1], is_boundary[matches + len(contraction)] = False, True
    return is_boundary[: num_chars + 1]
