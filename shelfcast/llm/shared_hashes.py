"""Find hashes shared by multiple documents, at the scale of one hash per word.

Shuffling one row per hash would take several times the size of the corpus. Instead, hashes are
serialized into binary *packs*, one per text batch and bucket, at about ten bytes per hash. As in a
partial aggregation, each batch first resolves its own duplicate hashes and forwards only the
minimum document id of each for merging. A passage shared by a third of all documents therefore
adds only one entry per batch to its bucket.
"""

from collections.abc import Callable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from shelfcast.functions.hashing import mix64
from shelfcast.llm.arrays import to_binary_array, from_binary_array, runs
from shelfcast.llm.execution import BUCKET_BYTES, compute_num_buckets, map_text_batches

_PACK_SCHEMA = "bucket long, settled boolean, hashes binary, holders binary"
_SLICE_BYTES = 2 << 20
_MERGE_BYTES = 16 << 20


class TextHashes(NamedTuple):
    """Hashes with their text indices and partition keys (``routes``).

    Equal hashes are only guaranteed to match if their partition keys are also equal.
    """

    text: np.ndarray
    hashes: np.ndarray
    routes: np.ndarray


def find_shared_hashes(
    docs: DataFrame,
    hash_texts: Callable[[pa.Array], TextHashes],
    with_least: bool = False,
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Return (``doc_id``, ``hash``) pairs whose hash also occurs in a document with a smaller id.

    If ``with_least`` is set, also include the minimum ``doc_id`` of each such hash. The result may
    contain duplicate pairs. ``docs`` must have ``doc_id`` and ``text`` columns; rows with a null id
    are ignored.
    """
    num_buckets = compute_num_buckets(docs, bucket_bytes)

    def pack_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        text_indices, hashes, partition_keys = hash_texts(batch["text"])
        doc_ids = batch["doc_id"].to_numpy()[text_indices]
        min_indices, shared_indices = _find_min_and_shared_indices(
            hashes, doc_ids, with_least
        )
        yield _pack_by_bucket(
            partition_keys[min_indices] % num_buckets,
            False,
            hashes[min_indices],
            doc_ids[min_indices],
        )
        doc_buckets = mix64(doc_ids[shared_indices].view(np.uint64)) % num_buckets
        yield _pack_by_bucket(
            doc_buckets, True, hashes[shared_indices], doc_ids[shared_indices]
        )

    def merge_bucket(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hashes = doc_ids = np.empty(0, np.int64)
        for packs in _coalesce_packs(batches):
            new_hashes, lengths = from_binary_array(packs["hashes"], np.int64)
            new_doc_ids, _ = from_binary_array(packs["holders"], np.int64)
            is_resolved = np.repeat(packs["settled"].to_numpy(), lengths)
            yield pa.record_batch(
                {"doc_id": new_doc_ids[is_resolved], "hash": new_hashes[is_resolved]}
            )
            hashes = np.concatenate([hashes, new_hashes[~is_resolved]])
            doc_ids = np.concatenate([doc_ids, new_doc_ids[~is_resolved]])
            min_indices, shared_indices = _find_min_and_shared_indices(
                hashes, doc_ids, with_least
            )
            yield pa.record_batch(
                {"doc_id": doc_ids[shared_indices], "hash": hashes[shared_indices]}
            )
            hashes = hashes[min_indices]
            doc_ids = doc_ids[min_indices]

    packs = map_text_batches(
        docs.filter("doc_id IS NOT NULL"), pack_batch, _PACK_SCHEMA, _SLICE_BYTES
    )
    return packs.groupBy("bucket").applyInArrow(merge_bucket, "doc_id long, hash long")


def _find_min_and_shared_indices(
    hashes: np.ndarray, holders: np.ndarray, with_least: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per hash with the minimum document id, and the indices to report as shared."""
    order = np.argsort(hashes)
    starts, lengths = runs(hashes[order])
    holders = holders[order]
    is_above_min = holders > np.repeat(np.minimum.reduceat(holders, starts), lengths)
    min_indices = np.maximum.reduceat(np.where(is_above_min, -1, order), starts)
    shared_indices = order[is_above_min]
    if with_least:
        shared_indices = np.concatenate(
            [shared_indices, min_indices[np.logical_or.reduceat(is_above_min, starts)]]
        )
    return np.sort(min_indices), np.sort(shared_indices)


def _pack_by_bucket(
    bucket: np.ndarray, settled: bool, hashes: np.ndarray, holders: np.ndarray
) -> pa.RecordBatch:
    """Pack entries into one row per bucket, preserving text order so document ids compress well."""
    sort_keys = np.sort(bucket.astype(np.int64) << 32 | np.arange(len(bucket)))
    bucket = sort_keys >> 32
    order = sort_keys & 0xFFFFFFFF
    starts, lengths = runs(bucket)
    return pa.record_batch(
        {
            "bucket": bucket[starts],
            "settled": np.full(len(starts), settled),
            "hashes": to_binary_array(hashes[order], lengths),
            "holders": to_binary_array(holders[order], lengths),
        }
    )


def _coalesce_packs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Coalesce a bucket's packs into tables that amortize the sort cost but still fit in memory."""
    buffer, buffered_bytes = [], 0
    for batch in batches:
        buffer.append(batch)
        buffered_bytes += batch.nbytes
        if buffered_bytes >= _MERGE_BYTES:
            yield pa.Table.from_batches(buffer)
            buffer, buffered_bytes = [], 0
    if buffer:
        yield pa.Table.from_batches(buffer)
