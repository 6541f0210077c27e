"""Tests for scoring with a saved forest."""

import numpy as np
import pytest

from shelfcast.models.batches import to_matrix
from shelfcast.models.trees.binning import BINS_COL, with_bins
from shelfcast.models.trees.nodes import NODE_DTYPE, sum_leaf_values
from shelfcast.models.trees.settings import ForestSettings
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.plans.learning import save_and_reload
from shelfcast.plans.workspace import Workspace
from shelfcast.sources.scratch import materialize
from tests.disk_use import get_shuffle_write_bytes
from tests.support import collect_column


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 6000, 1, 2).selectExpr(
        "id", "id % 101 AS a", "id % 37 AS b"
    )
    return materialize(
        features_df.selectExpr("*", "double(a * b + pmod(hash(id), 50)) AS sales")
    )


@pytest.fixture(scope="module")
def forest(spark, rows):
    model = TreeTrainer(rows, ["a", "b"], keys=["id"]).fit(
        ForestSettings(n_estimators=40)
    )
    return save_and_reload(Workspace.temporary(spark), "forest", model)


def test_scoring_sums_all_trees_without_shuffling_them(spark, forest, rows):
    subset_df = rows.filter("id < 60")
    trees = collect_column(forest.trees, "nodes", "tree")
    bins = to_matrix(
        with_bins(subset_df, forest.encoding.edges).toArrow().sort_by("id")[BINS_COL]
    )
    leaf_sums = sum(
        sum_leaf_values(np.frombuffer(nodes, NODE_DTYPE), [0], bins) for nodes in trees
    )

    bytes_before = get_shuffle_write_bytes(spark)
    predictions = collect_column(
        forest.transform(subset_df, rows_per_lane=20), "prediction", "id"
    )
    assert 0 < get_shuffle_write_bytes(spark) - bytes_before < sum(map(len, trees)) / 10
    expected = leaf_sums * forest.encoding.factor + forest.encoding.offset
    np.testing.assert_allclose(predictions, expected, rtol=1e-12)


@pytest.mark.parametrize("count", [0, 1])
def test_empty_buckets_produce_no_predictions(forest, rows, count):
    assert (
        len(forest.transform(rows.filter(f"id < {count}"), rows_per_lane=1).collect())
        == count
    )
