"""Text statistics used by the quality rules, computed in a single pass over each full text."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column

from shelfcast.llm.arrays import lengths_to_row_indices, row_sums
from shelfcast.llm.execution import apply_text_udf
from shelfcast.llm.words import (
    WHITESPACE,
    WordIndex,
    byte_class,
    window_coverage_mask,
    duplicate_mask,
)

REPEAT_WINDOW_SIZE = 5

_CHAR_COUNT_CLASSES = {
    # Skip UTF-8 continuation bytes so each code point is counted once.
    "word_chars": byte_class(lambda byte: byte not in WHITESPACE and byte >> 6 != 2),
    "n_symbols": byte_class(lambda byte: byte in b"#*$%&|<>"),
    "n_upper": byte_class(lambda byte: bytes([byte]).isupper()),
    "n_digits": byte_class(lambda byte: bytes([byte]).isdigit()),
    "n_marks": byte_class(lambda byte: byte in b".,;:!?"),
}
STATISTIC_NAMES = (
    "n_words",
    *_CHAR_COUNT_CLASSES,
    "n_lines",
    "n_dup_lines",
    "n_repeat_words",
    "n_distinct_words",
)


def text_statistics(text: Column | str = "text") -> Column:
    """Return a struct column with the ``STATISTIC_NAMES`` fields, all 0 for null or empty text.

    ``word_chars`` counts the code points in words. Blank lines are ignored, and a line is a
    duplicate if it exactly matches an earlier one. ``n_repeat_words`` counts the words covered by
    5-grams that occur at least twice, including their first occurrence.
    """
    fields = ", ".join(f"{name}: long" for name in STATISTIC_NAMES)
    return apply_text_udf(_compute_statistics, f"struct<{fields}>", text)


def _compute_statistics(texts: pa.Array) -> pa.StructArray:
    words = WordIndex(texts)
    counts = {
        name: words.count_bytes(byte_table)
        for name, byte_table in _CHAR_COUNT_CLASSES.items()
    }
    counts["n_words"] = words.counts
    counts["n_lines"], counts["n_dup_lines"] = _count_lines(words)
    text_idx, starts = words.windows(REPEAT_WINDOW_SIZE)
    repeat_starts = starts[
        duplicate_mask(
            words.hash_windows(starts, REPEAT_WINDOW_SIZE), text_idx, with_first=True
        )
    ]
    counts["n_repeat_words"] = row_sums(
        window_coverage_mask(repeat_starts, REPEAT_WINDOW_SIZE, len(words)),
        words.counts,
    )
    is_first_occurrence = ~duplicate_mask(
        words.hashes, lengths_to_row_indices(words.counts)
    )
    counts["n_distinct_words"] = row_sums(is_first_occurrence, words.counts)
    return pa.StructArray.from_arrays(
        [counts[name] for name in STATISTIC_NAMES], STATISTIC_NAMES
    )


def _count_lines(words: WordIndex) -> tuple[np.ndarray, np.ndarray]:
    bounds = words.line_bounds
    n_texts = len(words.counts)
    non_blank_lines = np.flatnonzero(np.diff(words.starts.searchsorted(bounds)))
    starts = bounds[non_blank_lines]
    text_idx = words.text_starts.searchsorted(starts, side="right") - 1
    is_duplicate = duplicate_mask(
        words.hash_bytes(starts, bounds[non_blank_lines + 1] - starts), text_idx
    )
    return np.bincount(text_idx, minlength=n_texts), np.bincount(
        text_idx[is_duplicate], minlength=n_texts
    )
