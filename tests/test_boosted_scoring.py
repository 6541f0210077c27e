"""Tests for scoring with a tree ensemble stored in a single node array."""

import numpy as np
import pytest

from shelfcast.models.trees.growing import grow_subtree, sample_dtype
from shelfcast.models.trees.nodes import find_leaves, join, make_leaves, sum_leaf_values
from shelfcast.models.trees.settings import ForestSettings


def random_tree(seed, depth):
    rng = np.random.default_rng(seed)
    sample = np.ones(3000, sample_dtype(4))
    sample["bins"] = bins = rng.integers(0, 64, (3000, 4))
    sample["label"] = 1e4 * (bins @ rng.normal(size=4) + rng.normal(size=3000))
    return grow_subtree(sample, ForestSettings(max_depth=depth), seed)


def make_ensemble_and_expected_sums(trees, n_rows):
    nodes = join(trees)
    roots = np.cumsum([0, *map(len, trees[:-1])])
    bins = np.random.default_rng(0).integers(0, 64, (n_rows, 4))
    expected = np.zeros(n_rows)
    for leaves in find_leaves(nodes, roots, bins):
        expected += nodes["value"][leaves]
    return (nodes, roots, bins), expected


@pytest.mark.parametrize("count", [0, 1, 700])
def test_shallow_tree_sums_are_exact_without_traversal(count, monkeypatch):
    trees = [
        make_leaves([0.1]),
        *(random_tree(*seed_and_depth) for seed_and_depth in enumerate([1, 6, 7, 8])),
    ]
    args, expected = make_ensemble_and_expected_sums(trees * 70, count)
    monkeypatch.delattr("shelfcast.models.trees.nodes.find_leaves")
    np.testing.assert_array_equal(sum_leaf_values(*args), expected)


@pytest.mark.parametrize("count", [0, 9000])
def test_deep_tree_sums_are_exact(count):
    args, expected = make_ensemble_and_expected_sums(
        [random_tree(seed, 20) for seed in range(10)], count
    )
    np.testing.assert_array_equal(sum_leaf_values(*args), expected)
