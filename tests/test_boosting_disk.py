"""Tests for shuffle file cleanup during a long-running gradient boosting fit."""

import time

from pyspark.ml.regression import GBTRegressor

from shelfcast.models.trees.settings import BoostingSettings
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.session import cleanup_shuffles
from tests.disk_use import list_shuffle_files


def test_unused_shuffle_files_are_removed_during_boosting_fit(spark, monkeypatch):
    train_df = spark.range(0, 200, 1, 1).selectExpr(
        "id", "id % 7 AS a", "double(id % 7) AS sales"
    )
    trainer = TreeTrainer(train_df, ["a"], keys=["id"])
    original_fit = GBTRegressor.fit
    file_counts = []

    def slow_fit(estimator, vectors_df):
        existing_files = list_shuffle_files(spark)
        shuffled_df = vectors_df.repartition(2)
        shuffled_df.collect()
        new_files = list_shuffle_files(spark) - existing_files
        # Once a plan has survived a garbage collection, the frequent minor GCs cannot reclaim it.
        cleanup_shuffles(spark)
        del shuffled_df
        deadline = time.monotonic() + 60
        while new_files & list_shuffle_files(spark) and time.monotonic() < deadline:
            time.sleep(0.2)
        file_counts.extend([len(new_files), len(new_files & list_shuffle_files(spark))])
        return original_fit(estimator, vectors_df)

    monkeypatch.setattr(GBTRegressor, "fit", slow_fit)
    monkeypatch.setattr("shelfcast.session._RELEASE_SECONDS", 0.5)
    monkeypatch.setattr("shelfcast.session._WORK_PER_PAUSE", 3)
    assert len(trainer.fit(BoostingSettings(rounds=2, max_depth=1)).roots) == 2
    n_created, n_remaining = file_counts
    assert n_created > 0 and n_remaining == 0
