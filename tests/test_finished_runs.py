"""Tests that downstream queries reuse saved models only if the input files and settings match."""

from dataclasses import replace

import pytest
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.queries import learned
from tests.odd_tables import write_edge_case_tables


@pytest.fixture
def data_dir(tmp_path):
    return write_edge_case_tables(tmp_path)


@pytest.fixture
def fits(monkeypatch):
    """Record the settings passed to each ``TreeTrainer.fit`` call during the test."""
    calls, original_fit = [], TreeTrainer.fit

    def fit_spy(trainer, settings):
        calls.append(settings)
        return original_fit(trainer, settings)

    monkeypatch.setattr(TreeTrainer, "fit", fit_spy)
    return calls


def test_explanations_reuse_saved_model_and_training_always_refits(
    spark, data_dir, quick_recipe, fits
):
    learned.boosted_trees(spark, data_dir, quick_recipe)
    assert learned.top_features(spark, data_dir, quick_recipe).count() == 10
    assert len(fits) == 1
    learned.boosted_trees(spark, data_dir, quick_recipe)
    assert len(fits) == 2
