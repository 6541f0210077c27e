"""Substring deduplication: remove passages seen in an earlier document (after Lee et al., 2022).

Every fixed-width word window gets two Rabin-Karp hashes. One selects its shuffle bucket and the
other identifies it within that bucket, so the effective hash size grows with the corpus: the
collision probability per window is about 2**-44 at any scale. Duplicate windows are joined back
to their documents, merged into maximal spans and removed.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, collect_list, when, xxhash64

from shelfcast.functions.hashing import hash_combine
from shelfcast.llm.arrays import (
    to_binary_array,
    to_list_array,
    lengths_to_row_indices,
    ranges,
    row_sums,
    runs,
)
from shelfcast.llm.execution import (
    BUCKET_BYTES,
    select_id_and_text,
    map_text_batches,
    materialize,
)
from shelfcast.llm.shared_hashes import TextHashes, find_shared_hashes
from shelfcast.llm.words import SECOND_BASE, WordIndex, window_coverage_mask

_RESULT_SCHEMA = (
    "doc_id long, text string, n_words long, n_removed long, "
    "removed array<struct<start: long, end: long>>"
)


def remove_repeated_passages(
    docs: DataFrame, width: int = 13, bucket_bytes: int = BUCKET_BYTES
) -> DataFrame:
    """Remove every window of ``width`` words that also occurs in a document with a smaller id.

    Returns one row per input row: ``doc_id``, the remaining ``text``, ``n_words`` before removal,
    ``n_removed``, and the ``removed`` spans as zero-based, end-exclusive word offsets. Whitespace
    following a removed span is dropped too; all other formatting is preserved. Duplicates are
    detected on the original input.

    Null or empty text has no words and yields an empty string. Texts shorter than a window,
    repeats within one document and rows with a null id are left unchanged, and null-id rows never
    cause removals elsewhere. Rows with the same id are not deduplicated against each other. Texts
    are never truncated.
    """
    if width < 1:
        raise ValueError("width must be at least 1")
    docs = select_id_and_text(docs)
    duplicates = find_shared_hashes(
        docs, partial(_hash_windows, width=width), bucket_bytes=bucket_bytes
    )
    hashes_by_doc = materialize(
        duplicates.groupBy("doc_id").agg(collect_list("hash").alias("repeated"))
    )
    # Salt null ids with a hash of the text so they don't all land in one partition.
    salt = when(col("doc_id").isNull(), xxhash64("text")).otherwise(0)
    joined = docs.withColumn("lane", salt).join(
        hashes_by_doc.withColumn("lane", col("doc_id") * 0), ["doc_id", "lane"], "left"
    )
    return map_text_batches(
        joined.drop("lane"),
        partial(_remove_repeated_spans, width=width),
        _RESULT_SCHEMA,
    )


def _hash_windows(texts: pa.Array, width: int) -> TextHashes:
    words = WordIndex(texts)
    text_idx, window_starts = words.windows(width)
    return TextHashes(
        text_idx,
        words.hash_windows(window_starts, width),
        words.hash_windows(window_starts, width, SECOND_BASE),
    )


def _remove_repeated_spans(
    batch: pa.RecordBatch, width: int
) -> Iterator[pa.RecordBatch]:
    words = WordIndex(batch["text"])
    is_removed = window_coverage_mask(
        _find_repeated_windows(words, batch["repeated"], width), width, len(words)
    )
    word_text_idx = lengths_to_row_indices(words.counts)
    starts, lengths = runs(2 * word_text_idx + is_removed)
    starts, lengths = starts[is_removed[starts]], lengths[is_removed[starts]]
    text_idx = word_text_idx[starts]
    relative_starts = starts - words.firsts[text_idx]
    spans = pa.StructArray.from_arrays(
        [relative_starts, relative_starts + lengths], ["start", "end"]
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": _remove_word_ranges(words, text_idx, starts, starts + lengths),
            "n_words": words.counts,
            "n_removed": row_sums(is_removed, words.counts),
            "removed": to_list_array(
                spans, np.bincount(text_idx, minlength=len(batch))
            ),
        }
    )


def _find_repeated_windows(
    words: WordIndex, repeated_hashes: pa.ListArray, width: int
) -> np.ndarray:
    """Return the start word index of each window whose hash is in its text's ``repeated_hashes``."""
    hash_text_idx = lengths_to_row_indices(
        repeated_hashes.value_lengths().fill_null(0).to_numpy()
    )
    repeated_keys = hash_combine(
        repeated_hashes.flatten().to_numpy().view(np.uint64), hash_text_idx
    )
    text_idx, window_starts = words.windows(width)
    is_repeated = pd.Index(
        hash_combine(words.hash_windows(window_starts, width), text_idx)
    ).isin(repeated_keys)
    return window_starts[is_repeated]


def _remove_word_ranges(
    words: WordIndex, text_idx: np.ndarray, starts: np.ndarray, ends: np.ndarray
) -> pa.Array:
    """Return the texts with the given word ranges and their trailing whitespace removed."""
    text_ends = words.text_starts[1:] - 1
    next_word_starts = np.append(words.starts, len(words.data))[ends]
    removed_sizes = (
        np.minimum(next_word_starts, text_ends[text_idx]) - words.starts[starts]
    )
    keep_mask = np.ones(len(words.data), bool)
    keep_mask[text_ends] = False
    keep_mask[ranges(words.starts[starts], removed_sizes)] = False
    sizes = np.diff(words.text_starts) - 1
    np.subtract.at(sizes, text_idx, removed_sizes)
    return to_binary_array(words.data[keep_mask], sizes).view(pa.string())
