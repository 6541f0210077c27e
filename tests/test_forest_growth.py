"""Tests for scratch storage use and reproducibility of distributed forest training."""

import pytest

from shelfcast.models.trees.settings import ForestSettings
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.sources.scratch import materialize
from tests.support import collect_column


@pytest.fixture(scope="module")
def rows(spark):
    features_df = spark.range(0, 12_000, 1, 2).selectExpr(
        "id", "id % 101 AS a", "id % 37 AS b"
    )
    return materialize(
        features_df.selectExpr("*", "double(a * b + pmod(hash(id), 50)) AS sales")
    )


def test_scratch_storage_does_not_scale_with_tree_count(rows, tmp_path, monkeypatch):
    trainer = TreeTrainer(rows, ["a", "b"], keys=["id"], rows_per_task=9000)
    monkeypatch.setattr(
        "shelfcast.sources.scratch.checkpoint_root", lambda _: str(tmp_path)
    )

    def measure_stored_bytes(num_trees):
        files_before = set(tmp_path.rglob("*.parquet"))
        assert (
            trainer.fit(ForestSettings(num_trees, max_depth=3)).trees.count()
            == num_trees
        )
        return sum(
            file.stat().st_size
            for file in set(tmp_path.rglob("*.parquet")) - files_before
        )

    assert 0 < measure_stored_bytes(40) < 1.5 * measure_stored_bytes(2)


def test_single_task_and_distributed_node_splits_match(rows):
    def fit_and_predict(rows_per_task):
        trainer = TreeTrainer(
            rows, ["a", "b"], keys=["id"], rows_per_task=rows_per_task
        )
        forest = trainer.fit(ForestSettings(n_estimators=40, max_depth=7))
        return collect_column(forest.transform(rows), "prediction", "id")

    assert fit_and_predict(20_000) == fit_and_predict(5000)
