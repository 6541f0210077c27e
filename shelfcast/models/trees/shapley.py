"""Exact path-dependent Shapley values for regression trees (Lundberg et al., 2020).

Each leaf is modeled as a product game. A feature in the coalition contributes a factor of 1 if
the row satisfies the path's conditions on it, and 0 otherwise. An absent feature contributes its
cover fraction: the fraction of training rows that satisfied those conditions. The Shapley values
of a product are integrals of polynomials (Owen, 1972), which Gaussian quadrature evaluates exactly.
They depend on the row only through the set of features whose conditions fail, so they are computed
once per leaf and distinct set, then looked up. Rows on the same side of every split in a tree share
a *cell*, and only one representative row per cell is evaluated on that tree.
"""

import numpy as np
import pandas as pd

MAX_INPUTS = 12

# Maximum number of (leaf, cell) pairs held in memory at once.
_MAX_CASES_PER_BATCH = 4_000_000


def shapley_values(
    nodes: np.ndarray, roots: np.ndarray, bins: np.ndarray
) -> tuple[np.ndarray, float]:
    """Return per-row feature attributions and the base value for the sum of the trees."""
    columns = np.ascontiguousarray(bins.T, np.intp)
    attributions = np.zeros(bins.shape)
    base_value = 0.0
    for root in roots:
        levels = _nodes_by_depth(nodes, root)
        cell_ids, representative_indices = _assign_cells(levels, columns)
        num_leaves = sum(np.count_nonzero(level["jump"] == 0) for level in levels)
        cell_attributions = []
        for batch in np.array_split(
            representative_indices,
            len(representative_indices) * num_leaves // _MAX_CASES_PER_BATCH + 1,
        ):
            values, cover_fractions, mismatch_masks = _leaf_paths(
                levels, np.ascontiguousarray(bins[batch].T)
            )
            cell_attributions.append(
                _tree_shapley_values(values, cover_fractions, mismatch_masks)
            )
        base_value += (values * cover_fractions.prod(axis=1)).sum()
        attributions += np.concatenate(cell_attributions).take(cell_ids, axis=0)
    return attributions, base_value


def _tree_shapley_values(
    values: np.ndarray, cover_fractions: np.ndarray, mismatch_masks: np.ndarray
) -> np.ndarray:
    """Compute per-row feature attributions for one tree from its root-to-leaf paths."""
    num_features = cover_fractions.shape[1]
    case_keys = mismatch_masks + (np.arange(len(values)) << num_features)[:, None]
    is_observed = np.zeros(len(values) << num_features, bool)
    is_observed[case_keys] = True
    distinct_keys = np.flatnonzero(is_observed)
    absent_factors = cover_fractions.T.take(distinct_keys >> num_features, axis=1)
    factor_deltas = (
        ~distinct_keys >> np.arange(num_features)[:, None] & 1
    ) - absent_factors
    integral = np.zeros_like(factor_deltas)
    points, weights = np.polynomial.legendre.leggauss((num_features + 1) // 2)
    for point, weight in zip((points + 1) / 2, weights / 2):
        factors = absent_factors + point * factor_deltas
        integral += weight * factors.prod(axis=0) / factors
    lookup_table = np.ascontiguousarray(
        (values[distinct_keys >> num_features] * factor_deltas * integral).T
    )

    key_to_index = np.empty(len(is_observed), np.intp)
    key_to_index[distinct_keys] = np.arange(len(distinct_keys))
    attributions = np.zeros((mismatch_masks.shape[1], num_features))
    for leaf_case_keys in case_keys:
        attributions += lookup_table.take(key_to_index[leaf_case_keys], axis=0)
    return attributions


def _nodes_by_depth(nodes: np.ndarray, root: int) -> list[np.ndarray]:
    """Group a tree's nodes by depth, left children before right ones. The last level is empty."""
    levels = [np.array([root])]
    while len(levels[-1]):
        parents = levels[-1][nodes["jump"][levels[-1]] != 0]
        left_children = parents + nodes["jump"][parents]
        levels.append(np.concatenate([left_children, left_children + 1]))
    return [nodes[level] for level in levels]


def _assign_cells(
    levels: list[np.ndarray], columns: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each row's cell ID and the index of one representative row per cell."""
    splits = np.concatenate([level[level["jump"] != 0] for level in levels])
    cell_keys = np.zeros(columns.shape[1], np.int64)
    key_space_size = 1
    for feature in np.unique(splits["feature"]):
        thresholds = np.unique(splits["threshold"][splits["feature"] == feature])
        if key_space_size * (len(thresholds) + 1) >= 1 << 63:
            cell_keys, key_space_size = pd.factorize(cell_keys)[0], len(cell_keys)
        bin_to_interval = thresholds.searchsorted(np.arange(thresholds[-1] + 2))
        cell_keys += (bin_to_interval * key_space_size).take(
            columns[feature], mode="clip"
        )
        key_space_size *= len(thresholds) + 1
    cell_ids, distinct_keys = pd.factorize(cell_keys)
    representative_indices = np.empty(len(distinct_keys), np.intp)
    representative_indices[cell_ids] = np.arange(len(cell_ids))
    return cell_ids, representative_indices


def _leaf_paths(levels: list[np.ndarray], columns: np.ndarray) -> list[np.ndarray]:
    """Return each leaf's value, per-feature cover fractions and per-row mismatch bitmasks."""
    row_counts = [level["rows"].astype(float) for level in levels]
    for depth in reversed(range(len(levels) - 1)):
        row_counts[depth][levels[depth]["jump"] != 0] = sum(
            np.split(row_counts[depth + 1], 2)
        )

    cover_fractions = np.ones((1, len(columns)))
    mismatch_masks = np.zeros((1, columns.shape[1]), np.uint16)
    leaves_by_level = []
    for level, level_counts, child_counts in zip(levels, row_counts, row_counts[1:]):
        is_split = level["jump"] != 0
        leaves_by_level.append(
            (
                level["value"][~is_split].astype(float),
                cover_fractions[~is_split],
                mismatch_masks[~is_split],
            )
        )
        feature = level["feature"][is_split].astype(np.uint16)
        goes_right = columns[feature] > level["threshold"][is_split, None]
        feature_bit = (1 << feature)[:, None]
        mismatch_masks = np.concatenate(
            [
                mismatch_masks[is_split] | goes_right * feature_bit,
                mismatch_masks[is_split] | ~goes_right * feature_bit,
            ]
        )
        cover_fractions = np.tile(cover_fractions[is_split], (2, 1))
        branch_fractions = child_counts / np.tile(level_counts[is_split], 2)
        cover_fractions[
            np.arange(len(cover_fractions)), np.tile(feature, 2)
        ] *= branch_fractions
    return [np.concatenate(parts) for parts in zip(*leaves_by_level)]
