"""Compact serialization of forest trees and histograms for shuffles and storage.

A serialized tree losslessly retains everything needed for prediction: the splits and the values
of the leaves and the root. Split fields of leaves and values of other internal nodes are omitted.
"""

import numpy as np
import pyarrow as pa

from shelfcast.models.trees.nodes import NODE_DTYPE, make_leaves

_CODEC = "zstd"
_HEADER_DTYPE = np.dtype([("nodes", "<i8"), ("bytes", "<i8")])
# ``step`` delta-encodes the left child index of consecutive splits, so it is nearly always 2.
_SPLIT_DTYPE = np.dtype([("feature", "<u2"), ("threshold", "<i2"), ("step", "<i4")])


def pack_tree(nodes: np.ndarray) -> bytes:
    """Serialize and compress a tree or subtree whose first node is the root."""
    is_split = nodes["jump"] != 0
    (split_indices,) = is_split.nonzero()
    splits = np.empty(len(split_indices), _SPLIT_DTYPE)
    splits["feature"], splits["threshold"] = (
        nodes["feature"][split_indices],
        nodes["threshold"][split_indices],
    )
    splits["step"] = np.diff(split_indices + nodes["jump"][split_indices], prepend=0)
    fields = (
        np.packbits(is_split),
        _to_byte_planes(splits),
        _to_byte_planes(nodes["value"][_root_and_leaf_indices(is_split)]),
    )
    payload = b"".join(field.tobytes() for field in fields)
    header = np.array((len(nodes), len(payload)), _HEADER_DTYPE)
    return header.tobytes() + pa.compress(payload, _CODEC, asbytes=True)


def unpack_tree(packed: bytes) -> np.ndarray:
    """Deserialize the output of ``pack_tree``, setting omitted fields to 0."""
    num_nodes, payload_size = np.frombuffer(packed, _HEADER_DTYPE, 1).item()
    payload = np.frombuffer(
        pa.decompress(packed[_HEADER_DTYPE.itemsize :], payload_size, _CODEC), np.uint8
    )
    split_bitmap, node_data = np.split(payload, [(num_nodes + 7) // 8])
    is_split = np.unpackbits(split_bitmap, count=num_nodes).view(bool)
    (split_indices,) = is_split.nonzero()
    split_planes, value_planes = np.split(
        node_data, [len(split_indices) * _SPLIT_DTYPE.itemsize]
    )
    splits = _from_byte_planes(split_planes, _SPLIT_DTYPE)

    nodes = make_leaves(np.zeros(num_nodes, np.float32))
    nodes["value"][_root_and_leaf_indices(is_split)] = _from_byte_planes(
        value_planes, NODE_DTYPE["value"]
    )
    nodes["feature"][split_indices], nodes["threshold"][split_indices] = (
        splits["feature"],
        splits["threshold"],
    )
    nodes["jump"][split_indices] = splits["step"].cumsum() - split_indices
    return nodes


def pack_sums(sums: np.ndarray) -> bytes:
    """Serialize and compress integer sums. Zigzag encoding keeps the unused high bytes at 0."""
    int_sums = sums.astype(np.int64).ravel()
    return pa.compress(
        _to_byte_planes((int_sums << 1) ^ (int_sums >> 63)).tobytes(),
        _CODEC,
        asbytes=True,
    )


def unpack_sums(packed: bytes, count: int) -> np.ndarray:
    """Deserialize the output of ``pack_sums`` into an array of ``count`` floats."""
    dtype = np.dtype(np.int64)
    planes = np.frombuffer(
        pa.decompress(packed, count * dtype.itemsize, _CODEC), np.uint8
    )
    zigzag = _from_byte_planes(planes, dtype)
    return ((zigzag >> 1) ^ -(zigzag & 1)).astype(float)


def _to_byte_planes(items: np.ndarray) -> np.ndarray:
    """Group bytes by their position within each item, since similar bytes compress better."""
    return items.view(np.uint8).reshape(-1, items.itemsize).T


def _from_byte_planes(planes: np.ndarray, dtype: np.dtype) -> np.ndarray:
    return np.frombuffer(planes.reshape(dtype.itemsize, -1).T.tobytes(), dtype)


def _root_and_leaf_indices(is_split: np.ndarray) -> np.ndarray:
    """Return the indices of the root and the leaves."""
    return np.flatnonzero(np.concatenate([[True], ~is_split[1:]]))
