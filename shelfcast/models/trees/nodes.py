"""Regression trees over binned features, stored as flat arrays for vectorized evaluation."""

import operator
from collections.abc import Iterator, Sequence
from functools import reduce

import numpy as np

# A row goes right if its bin for ``feature`` exceeds ``threshold``. ``jump`` is the relative offset
# of the left child, and the right child follows it, so blocks of nodes can be concatenated. A leaf
# has a jump of 0 and a threshold that no bin exceeds. ``rows`` counts a leaf's training rows.
NODE_DTYPE = np.dtype(
    [
        ("feature", "<u2"),
        ("threshold", "<i2"),
        ("jump", "<i4"),
        ("value", "<f4"),
        ("rows", "<f4"),
    ]
)
LEAF_THRESHOLD = np.iinfo(np.int16).max

# Maximum number of nodes in a model held as a single array (128 MB).
MAX_COMPACT_NODES = 8_000_000

# Forests sum leaf values as integer multiples of this unit, so tree order does not affect the sum.
FIXED_POINT_UNIT = 2.0**-16

_TRAVERSAL_BATCH_SIZE = 65_536
# QuickScorer represents leaves as bitvectors, processed in batches that fit in the CPU cache.
_WORD_BITS = 64
_LEAF_BATCH_SIZE = 512 * _WORD_BITS
_WORDS_PER_BATCH = 15_000
_QUICKSCORER_MAX_NODES_PER_TREE = 512


def make_leaves(values: np.ndarray, row_counts: np.ndarray | float = 0.0) -> np.ndarray:
    nodes = np.zeros(len(values), NODE_DTYPE)
    nodes["threshold"], nodes["value"], nodes["rows"] = (
        LEAF_THRESHOLD,
        values,
        row_counts,
    )
    return nodes


def join(blocks: Sequence[np.ndarray]) -> np.ndarray:
    """Concatenate blocks of nodes as raw bytes, which is much faster than copying field by field."""
    return np.concatenate([block.view(np.uint8) for block in blocks]).view(NODE_DTYPE)


def find_leaves(nodes: np.ndarray, roots: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return the leaf index each row of ``bins`` reaches from each root, shaped (roots, rows)."""
    flat_bins = bins.ravel()
    leaves = np.repeat(np.asarray(roots, np.intp), len(bins))
    row_offsets = np.tile(np.arange(len(bins)) * bins.shape[1], len(roots))
    active, positions = np.arange(len(leaves)), leaves
    while len(active):
        node = nodes.take(positions)
        positions = (
            positions
            + node["jump"]
            + (flat_bins.take(row_offsets + node["feature"]) > node["threshold"])
        )
        # Leaves point to themselves, so finished traversals are only dropped once they are the majority.
        (unfinished,) = (node["jump"] != 0).nonzero()
        if len(unfinished) < len(active) / 2:
            leaves[active] = positions
            active = active[unfinished]
            positions = positions[unfinished]
            row_offsets = row_offsets[unfinished]
    return leaves.reshape(len(roots), len(bins))


def predict_fixed_point(nodes: np.ndarray, bins: np.ndarray) -> np.ndarray:
    """Return each row's leaf value in a single tree, in multiples of ``FIXED_POINT_UNIT``."""
    blocks = np.array_split(bins, len(bins) // _TRAVERSAL_BATCH_SIZE + 1)
    leaves = np.concatenate([find_leaves(nodes, [0], block)[0] for block in blocks])
    return np.rint(nodes["value"][leaves] / FIXED_POINT_UNIT).astype(np.int64)


def sum_leaf_values(
    nodes: np.ndarray, roots: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Sum each row's leaf values in tree order, so that batching never affects the result.

    QuickScorer's cost scales with the number of leaves, and traversal's with tree depth. Both give
    bit-identical sums.
    """
    if len(nodes) < len(roots) * _QUICKSCORER_MAX_NODES_PER_TREE:
        return _quickscorer_sum(nodes, roots, bins)
    leaf_sums = np.zeros(len(bins))
    for row_slice in _slices(len(bins), _TRAVERSAL_BATCH_SIZE // 8):
        for tree_slice in _slices(
            len(roots), _TRAVERSAL_BATCH_SIZE // len(bins[row_slice])
        ):
            for leaves in find_leaves(nodes, roots[tree_slice], bins[row_slice]):
                leaf_sums[row_slice] += nodes["value"][leaves]
    return leaf_sums


def _slices(length: int, step: int) -> Iterator[slice]:
    return (slice(start, start + step) for start in range(0, length, step))


def _quickscorer_sum(
    nodes: np.ndarray, roots: np.ndarray, bins: np.ndarray
) -> np.ndarray:
    """Sum leaf values without tree traversal, using QuickScorer (Lucchese et al., 2015).

    Each bin of each feature has a bitvector of the leaves it can reach. The bitwise AND of a row's
    bitvectors identifies its exit leaf in each tree.
    """
    leaf_sums = np.zeros(len(bins))
    columns = np.ascontiguousarray(bins.T, np.intp)
    values, min_bins, max_bins = _leaf_bin_bounds(nodes, roots, len(columns))
    all_bins = np.arange(columns.max(initial=0) + 1, dtype=np.int16)[:, None]
    for leaf_slice in _slices(len(values), _LEAF_BATCH_SIZE):
        in_bounds = (min_bins[:, None, leaf_slice] <= all_bins) & (
            all_bins <= max_bins[:, None, leaf_slice]
        )
        bitvectors = np.packbits(in_bounds, axis=2, bitorder="little").view("<u8")
        # A word with no bits set indexes one past its last leaf, so pad that position with 0.
        value_table = np.pad(
            values[leaf_slice].reshape(-1, _WORD_BITS), ((0, 0), (0, 1))
        ).astype(float)
        word_offsets = np.arange(len(value_table)) * (_WORD_BITS + 1)
        for row_slice in _slices(len(bins), _WORDS_PER_BATCH // len(value_table)):
            words = (
                bits.take(column[row_slice], axis=0)
                for bits, column in zip(bitvectors, columns)
            )
            exit_values = value_table.take(
                np.bitwise_count(reduce(operator.iand, words) - 1) + word_offsets
            )
            exit_values[:, 0] += leaf_sums[row_slice]
            leaf_sums[row_slice] = exit_values.cumsum(axis=1)[:, -1]
    return leaf_sums


def _leaf_bin_bounds(
    nodes: np.ndarray, roots: np.ndarray, num_features: int
) -> tuple[np.ndarray, ...]:
    """Return the leaf values and, per feature, the minimum and maximum bin that reaches each leaf.

    Each tree is padded to a multiple of the word size with unreachable leaves.
    """
    positions, tree_ids, levels = np.asarray(roots), np.arange(len(roots)), []
    bounds = np.tile(
        np.array([[0], [LEAF_THRESHOLD]], np.int16), (len(roots), 1, num_features)
    )
    while len(positions):
        is_internal = nodes["jump"][positions] != 0
        levels.append(
            (
                tree_ids[~is_internal],
                nodes["value"][positions[~is_internal]],
                bounds[~is_internal],
            )
        )
        splits, left, right = (
            nodes[positions[is_internal]],
            bounds[is_internal],
            bounds[is_internal],
        )
        indices = np.arange(len(splits))
        features = splits["feature"]
        left[indices, 1, features] = np.minimum(
            left[indices, 1, features], splits["threshold"]
        )
        right[indices, 0, features] = np.maximum(
            right[indices, 0, features], splits["threshold"] + 1
        )
        positions = np.concatenate(
            [positions[is_internal] + splits["jump"] + side for side in (0, 1)]
        )
        tree_ids = np.tile(tree_ids[is_internal], 2)
        bounds = np.concatenate([left, right])

    tree_ids, values, bounds = map(np.concatenate, zip(*levels))
    padding = np.arange(len(roots)).repeat(-np.bincount(tree_ids) % _WORD_BITS)
    order = np.concatenate([tree_ids, padding]).argsort(kind="stable")
    bounds = np.concatenate(
        [bounds, np.full((len(padding), 2, num_features), -1, np.int16)]
    )[order]
    return np.pad(values, (0, len(padding)))[order], *np.ascontiguousarray(
        bounds.transpose(1, 2, 0)
    )
