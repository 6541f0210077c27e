"""Tests for the storage footprint of a forest during training and after saving."""

from pathlib import Path

import numpy as np
import pytest
from shelfcast.models.trees.growing import grow_subtree, sample_dtype
from shelfcast.models.trees.packing import pack_tree, unpack_tree
from shelfcast.models.trees.settings import ForestSettings
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.plans.learning import save_and_reload
from shelfcast.sources.scratch import materialize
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
def trainer(rows):
    return TreeTrainer(rows, ["a", "b"], keys=["id"])


@pytest.mark.parametrize("size", [1, 2, 500])
def test_pack_tree_round_trip_preserves_splits_and_leaves(size):
    rng = np.random.default_rng(size)
    sample = np.ones(size, sample_dtype(300))
    sample["bins"] = rng.integers(0, 64, (size, 300))
    sample["label"] = rng.integers(-(2**29), 2**29, size)
    nodes = grow_subtree(sample, ForestSettings(), 0)
    expected = nodes.copy()
    expected["value"][1:][nodes["jump"][1:] != 0] = 0
    assert unpack_tree(pack_tree(nodes)).tobytes() == expected.tobytes()


def test_saved_forest_is_under_one_fifth_of_uncompressed_size(trainer, workspace):
    forest = save_and_reload(
        workspace, "forest", trainer.fit(ForestSettings(n_estimators=4))
    )
    raw_bytes = sum(map(len, collect_column(forest.trees, "nodes", "tree")))
    saved_bytes = sum(
        file.stat().st_size for file in Path(workspace.root).rglob("*.parquet")
    )
    assert 0 < saved_bytes < raw_bytes / 5


def test_large_forest_is_saved_in_batches_and_cleans_up_scratch_data(
    trainer, rows, workspace, tmp_path, monkeypatch
):
    settings = ForestSettings(n_estimators=60, max_depth=3)
    scratch_dir = tmp_path / "scratch"
    distributed_trainer = TreeTrainer(rows, ["a", "b"], keys=["id"], rows_per_task=5000)
    monkeypatch.setattr(
        "shelfcast.sources.scratch.checkpoint_root", lambda _: str(scratch_dir)
    )
    forest = save_and_reload(workspace, "forest", distributed_trainer.fit(settings))
    assert len(workspace.models.locations("forest")) == 2
    assert workspace.models.version("forest") == 1 and not list(scratch_dir.iterdir())
    expected, actual = (
        collect_column(model.transform(rows), "prediction", "id")
        for model in (trainer.fit(settings), forest)
    )
    assert actual == expected


def test_failure_between_batches_preserves_previous_table(spark, workspace):
    def failing_batches():
        yield spark.range(5, 9)
        raise RuntimeError("stopped")

    workspace.models.replace_in_turns(
        "model", [spark.range(1), spark.range(1, 2)], {"run": 1}
    )
    with pytest.raises(RuntimeError, match="stopped"):
        workspace.models.replace_in_turns("model", failing_batches(), {"run": 2})
    assert collect_column(workspace.models.read("model"), "id", "id") == [0, 1]
    assert workspace.models.properties("model") == {"run": 1}
