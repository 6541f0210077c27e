"""Tests for the scratch data written by the training stage."""

from dataclasses import replace

import pytest
from shelfcast.queries.features import create_feature_workspace
from shelfcast.session import run_concurrently
from shelfcast.sources.scratch import materialize, scratch_scope


@pytest.fixture(scope="module")
def featured(spark, small_dir):
    return create_feature_workspace(spark, small_dir)


@pytest.fixture
def scratch(tmp_path, monkeypatch):
    monkeypatch.setattr(
        "shelfcast.sources.scratch.checkpoint_root", lambda _: str(tmp_path)
    )
    return tmp_path


def test_scratch_scope_cleans_up_after_concurrent_actions(spark, scratch):
    (existing_df,) = run_concurrently(spark, [lambda: materialize(spark.range(3))])
    paths_before = set(scratch.iterdir())
    with scratch_scope(spark):
        run_concurrently(spark, [lambda: materialize(spark.range(2))] * 2)
        assert len(set(scratch.iterdir()) - paths_before) == 2
    assert set(scratch.iterdir()) == paths_before and existing_df.count() == 3
