"""Tests for tuning trials, which evaluate a forest without persisting its trees."""

import time

import pytest

from shelfcast.models.trees.settings import ForestSettings
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.session import cleanup_shuffles
from shelfcast.sources.scratch import materialize
from tests.disk_use import list_shuffle_files, get_shuffle_write_bytes


@pytest.fixture(scope="module")
def rows(spark):
    """Return data where a third of the rows share features, forming a large unsplittable node."""
    features_df = spark.range(0, 9000, 1, 2).selectExpr(
        "id", "sign(id % 3) * (id % 101) AS a", "sign(id % 3) * (id % 37) AS b"
    )
    return materialize(
        features_df.selectExpr("*", "a * b + pmod(hash(id), 50) AS sales")
    )


def test_trial_shuffle_size_does_not_scale_with_tree_depth(spark, rows):
    trainer = TreeTrainer(rows, ["a", "b"], keys=["id"])
    num_trees = 20 * spark.sparkContext.defaultParallelism

    def measure_shuffle_bytes(depth):
        bytes_before = get_shuffle_write_bytes(spark)
        trainer.rmse(ForestSettings(num_trees, depth), rows.filter("id < 100"))
        return get_shuffle_write_bytes(spark) - bytes_before

    assert 0 < measure_shuffle_bytes(20) < 1.1 * measure_shuffle_bytes(1)


def test_trial_shuffle_size_does_not_scale_with_tree_count(spark, rows):
    trainer = TreeTrainer(rows, ["a", "b"], keys=["id"])

    def measure_shuffle_bytes(num_trees):
        bytes_before = get_shuffle_write_bytes(spark)
        trainer.rmse(ForestSettings(num_trees, 2), rows.filter("id < 10"))
        return get_shuffle_write_bytes(spark) - bytes_before

    assert 0 < measure_shuffle_bytes(12) < 1.5 * measure_shuffle_bytes(2)


@pytest.mark.parametrize("held_out", ["id >= 7000", "id = 8998"])
def test_distributed_trial_rmse_matches_fitted_forest(rows, held_out, monkeypatch):
    monkeypatch.setattr("shelfcast.models.trees.forest._LARGE_NODES_AT_ONCE", 12)
    trainer = TreeTrainer(
        rows.filter("id < 7000"), ["a", "b"], keys=["id"], rows_per_task=2000
    )
    settings = ForestSettings(5, 4)
    duplicated_df = rows.filter(held_out).union(rows.filter(held_out))
    scored_df = trainer.fit(settings).transform(duplicated_df)
    (expected,) = scored_df.selectExpr("sqrt(avg(pow(sales - prediction, 2)))").first()
    assert trainer.rmse(settings, duplicated_df) == pytest.approx(expected, rel=1e-12)


def test_shuffle_files_can_be_cleaned_up_after_trial(spark, rows):
    trainer = TreeTrainer(rows, ["a", "b"], keys=["id"])
    files_before = list_shuffle_files(spark)
    deadline = time.monotonic() + 60
    trainer.rmse(ForestSettings(4, 3), rows)
    while list_shuffle_files(spark) - files_before and time.monotonic() < deadline:
        cleanup_shuffles(spark)
    assert not list_shuffle_files(spark) - files_before
