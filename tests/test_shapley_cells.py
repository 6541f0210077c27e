"""Tests that Shapley values are computed once for rows with identical split outcomes."""

import numpy as np

from shelfcast.models.trees import shapley
from shelfcast.models.trees.nodes import make_leaves


def test_rows_with_identical_split_outcomes_are_deduplicated(monkeypatch):
    nodes = make_leaves(np.array([0, 10, 0, 20, 50]), np.array([0, 3, 0, 2, 1]))
    nodes[["feature", "threshold", "jump"]][0] = (1, 30, 1)
    nodes[["feature", "threshold", "jump"]][2] = (2, 10, 1)
    bins = np.random.default_rng(0).integers(0, 64, (300, 3))
    expected = np.concatenate(
        [shapley.shapley_values(nodes, [0], row[None])[0] for row in bins]
    )
    original_leaf_paths = shapley._leaf_paths
    row_counts = []

    def leaf_paths_spy(*args):
        row_counts.append(args[-1].shape[1])
        return original_leaf_paths(*args)

    monkeypatch.setattr(shapley, "_leaf_paths", leaf_paths_spy)
    np.testing.assert_array_equal(shapley.shapley_values(nodes, [0], bins)[0], expected)
    assert row_counts == [4]
