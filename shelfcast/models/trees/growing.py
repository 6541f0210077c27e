"""Split finding for the forest, and in-memory growth of subtrees whose rows fit in one task.

Node IDs follow binary heap order: the root is 1, and the children of ``n`` are ``2n`` and
``2n + 1``. Labels and weights are integers, so their sums are exact in any order, and ties are
broken by a hash of the node ID. A node therefore gets the same split regardless of where its
histogram was aggregated.
"""

from typing import NamedTuple

import numpy as np

from shelfcast.functions.hashing import hash_combine
from shelfcast.models.trees.binning import MAX_BINS
from shelfcast.models.trees.nodes import join, make_leaves
from shelfcast.models.trees.settings import ForestSettings

# Split scores within this relative tolerance are treated as equal.
_ROUNDING_TOLERANCE = 1e-12


def sample_dtype(num_features: int) -> np.dtype:
    """Return the dtype of a bootstrap sample row. ``weight`` is the number of times it was drawn."""
    return np.dtype(
        [("label", "<i4"), ("weight", "u1"), ("bins", "u1", (num_features,))]
    )


def tree_seed(settings: ForestSettings, tree_id: int) -> np.ndarray:
    return hash_combine(hash_combine(np.zeros(1, np.uint64), settings.seed), tree_id)


class Histograms(NamedTuple):
    """Sparse histograms for a set of nodes: the non-empty bins, sorted by node, feature and bin.

    ``ends`` has one row per node, holding the end offset of each feature's bins.
    """

    bins: np.ndarray
    ends: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


class Splits(NamedTuple):
    """Each node's best split, with the weight and label sum of its left and right children."""

    worthwhile: np.ndarray
    feature: np.ndarray
    threshold: np.ndarray
    weights: np.ndarray
    totals: np.ndarray


def find_best_splits(
    histograms: Histograms, settings: ForestSettings, node_hashes: np.ndarray
) -> Splits:
    """Find the split that most reduces each node's squared error. ``node_hashes`` breaks ties."""
    bins, ends = histograms.bins, histograms.ends
    weights, label_sums = (
        _left_right_sums(values, ends)
        for values in (histograms.weights, histograms.totals)
    )
    scores = label_sums[0] ** 2 / weights[0] + label_sums[1] ** 2 / np.maximum(
        weights[1], 1
    )
    scores *= np.minimum(*weights) >= settings.min_samples_leaf
    best = _segment_argmax(scores, ends[:, -1], node_hashes)
    weights, label_sums = (
        np.array([left[best], right[best]]) for left, right in (weights, label_sums)
    )
    parent_weight = weights.sum(axis=0)
    parent_sum = label_sums.sum(axis=0)
    has_gain = scores[best] > parent_sum**2 / parent_weight * (1 + _ROUNDING_TOLERANCE)
    return Splits(
        worthwhile=has_gain & (parent_weight >= settings.min_samples_split),
        feature=(ends <= best[:, None]).sum(axis=1),
        threshold=(bins[best] + bins.take(best + 1, mode="clip")) // 2,
        weights=weights,
        totals=label_sums,
    )


def grow_subtree(
    sample: np.ndarray, settings: ForestSettings, tree_id: int, root_id: int = 1
) -> np.ndarray:
    """Grow the subtree rooted at node ``root_id``, level by level."""
    bins = np.ascontiguousarray(sample["bins"].T)
    weights = sample["weight"].astype(float)
    weighted_labels = weights * sample["label"]
    seed = tree_seed(settings, tree_id)
    min_split_weight = max(settings.min_samples_split, 2 * settings.min_samples_leaf)
    levels = [make_leaves(np.array([weighted_labels.sum() / weights.sum()]))]
    node_ids = np.array([root_id])
    positions = np.array([0])
    row_node = np.zeros(len(sample), np.intp)
    bin_index = _BinIndex(bins)
    for _ in range(root_id.bit_length() - 1, settings.max_depth):
        splits = find_best_splits(
            bin_index.sum(weights, weighted_labels),
            settings,
            hash_combine(seed, node_ids),
        )
        is_split = splits.worthwhile
        num_nodes = len(positions)
        level = levels[-1]
        parents = positions[is_split]
        first_child = 2 * (np.cumsum(is_split) - 1)
        level["feature"][parents] = splits.feature[is_split]
        level["threshold"][parents] = splits.threshold[is_split]
        level["jump"][parents] = len(level) - parents + first_child[is_split]
        levels.append(
            make_leaves(
                (splits.totals.T[is_split] / splits.weights.T[is_split]).ravel()
            )
        )

        goes_right = (
            bin_index.bins_of(splits.feature[row_node]) > splits.threshold[row_node]
        )
        row_child = row_node + goes_right * num_nodes
        distinct_rows = np.bincount(row_child, minlength=2 * num_nodes).reshape(
            2, num_nodes
        )
        is_active = (
            is_split & (distinct_rows > 1) & (splits.weights >= min_split_weight)
        ).ravel()
        active_rows = np.flatnonzero(is_active[row_child])
        if not len(active_rows):
            break
        bin_index.descend(active_rows, goes_right[active_rows], is_active)
        row_node = (np.cumsum(is_active) - 1)[row_child[active_rows]]
        weights = weights[active_rows]
        weighted_labels = weighted_labels[active_rows]
        positions = np.concatenate([first_child, first_child + 1])[is_active]
        node_ids = np.concatenate([2 * node_ids, 2 * node_ids + 1])[is_active]
    return join(levels)


class _BinIndex:
    """Maps each feature and row to its slot in the sparse histogram of the row's node."""

    def __init__(self, bins: np.ndarray):
        features = np.arange(len(bins))
        self._slots = features[:, None] * MAX_BINS + bins
        self._bins = np.tile(np.arange(MAX_BINS, dtype=np.int16), len(bins))
        self._ends = (features[None] + 1) * MAX_BINS

    def sum(self, weights: np.ndarray, weighted_labels: np.ndarray) -> Histograms:
        """Build the histograms of all active nodes, permanently dropping bins that are now empty."""
        slot_weights = self._sum_per_slot(weights)
        (non_empty,) = (slot_weights > 0).nonzero()
        slot_mapping = np.empty(len(slot_weights), np.intp)
        slot_mapping[non_empty] = np.arange(len(non_empty))
        self._slots, self._ends = slot_mapping.take(
            self._slots
        ), non_empty.searchsorted(self._ends)
        self._bins = self._bins.take(non_empty)
        return Histograms(
            self._bins,
            self._ends,
            slot_weights.take(non_empty),
            self._sum_per_slot(weighted_labels),
        )

    def bins_of(self, features: np.ndarray) -> np.ndarray:
        """Return each row's bin for the corresponding entry of ``features``."""
        return self._bins.take(
            self._slots.take(features * len(features) + np.arange(len(features)))
        )

    def descend(
        self, active_rows: np.ndarray, goes_right: np.ndarray, is_active: np.ndarray
    ) -> None:
        """Advance to the active child nodes, ordered as all left children, then all right children.

        Rows that go right move into a second copy of the slots, so no sorting is needed.
        """
        self._slots = self._slots.take(active_rows, axis=1)
        self._slots += goes_right * len(self._bins)
        self._ends = np.concatenate([self._ends, self._ends + len(self._bins)])[
            is_active
        ]
        self._bins = np.concatenate([self._bins, self._bins])

    def _sum_per_slot(self, values: np.ndarray) -> np.ndarray:
        tiled_values = np.concatenate([values] * len(self._slots))
        return np.bincount(self._slots.ravel(), tiled_values, len(self._bins))


def _left_right_sums(
    values: np.ndarray, ends: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each bin's inclusive prefix sum and exclusive suffix sum within its histogram."""
    lengths = np.ediff1d(ends, to_begin=ends[0, 0])
    prefix_sums = values.cumsum()
    boundary_sums = prefix_sums.take(ends.ravel() - 1)
    suffix_sums = boundary_sums.repeat(lengths)
    suffix_sums -= prefix_sums
    prefix_sums[lengths[0] :] -= boundary_sums[:-1].repeat(lengths[1:])
    return prefix_sums, suffix_sums


def _segment_argmax(
    scores: np.ndarray, ends: np.ndarray, node_hashes: np.ndarray
) -> np.ndarray:
    """Return each segment's argmax. Ties are broken by hash so that no feature is favored."""
    starts = np.concatenate([[0], ends[:-1]])
    max_scores = np.maximum.reduceat(scores, starts)
    ties = np.flatnonzero(
        scores >= (max_scores * (1 - _ROUNDING_TOLERANCE)).repeat(ends - starts)
    )
    tie_starts = ties.searchsorted(starts)
    tie_ends = ties.searchsorted(ends)
    return ties[tie_starts + node_hashes.view(np.int64) % (tie_ends - tie_starts)]
