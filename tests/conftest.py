"""Shared fixtures for the Spark session and test data directories."""

import os
from dataclasses import replace

import pytest

from shelfcast.models.trees.settings import BoostingSettings, ForestSettings
from shelfcast.models.tuning import BOOSTING_STUDY, FOREST_STUDY, SearchRange
from shelfcast.plans.learning import TrainingConfig
from shelfcast.plans.workspace import Workspace
from shelfcast.queries.learned import materialize_split
from shelfcast.session import get_spark
from tests.odd_tables import write_edge_case_tables


@pytest.fixture(scope="session")
def spark():
    conf = {
        "spark.driver.memory": "6g",
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_spark("local[*]", conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def scattered(spark):
    """Spark session with partition coalescing and auto broadcast joins off, to mimic large tables."""
    conf = {
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
    }
    for key, value in conf.items():
        spark.conf.set(key, value)
    yield spark
    for key in conf:
        spark.conf.unset(key)


def get_sample_data_dir(scale: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            f"set TEST_DATA_DIR to the folder that holds {scale}", pytrace=False
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def small_dir():
    return get_sample_data_dir("sf0.001")


@pytest.fixture(scope="session")
def medium_dir():
    return get_sample_data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    return write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(scope="session")
def split_rows(spark, medium_dir):
    """Materialized model input with a ``split`` column, large enough for accuracy checks."""
    return materialize_split(spark, medium_dir)


@pytest.fixture
def workspace(spark, tmp_path):
    return Workspace(spark, str(tmp_path / "workspace"))


@pytest.fixture(scope="session")
def quick_recipe():
    """Training config with small models and two trials per session, for integration tests."""
    small_forest_space = {**FOREST_STUDY.space, "n_estimators": SearchRange(5, 9)}
    return TrainingConfig(
        forest=ForestSettings(n_estimators=10),
        boosting=BoostingSettings(rounds=20, eta=0.2),
        forest_study=replace(FOREST_STUDY, space=small_forest_space),
        boosting_study=replace(BOOSTING_STUDY, base=BoostingSettings(rounds=20)),
        trials_per_session=2,
    )
