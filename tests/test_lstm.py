"""Tests for LSTM numerics and sharded training."""

import numpy as np
import pytest
from shelfcast.models.lstm import LstmSettings, train_lstm
from shelfcast.operators.splits import get_train_validation
from tests.support import collect_column


@pytest.fixture(scope="module")
def networks(split_rows):
    return train_lstm(get_train_validation(split_rows)[0])


def test_training_is_independent_of_partitioning(networks, split_rows):
    retrained = train_lstm(get_train_validation(split_rows)[0].repartition(5))
    np.testing.assert_allclose(retrained[-1].weights, networks[-1].weights, atol=1e-12)


def test_trains_on_single_row(split_rows):
    single_row_df = split_rows.orderBy("store_nbr", "family", "month").limit(1)
    (network,) = train_lstm(single_row_df, LstmSettings(epochs=1))
    assert collect_column(
        network.transform(single_row_df), "prediction", "month"
    ) == collect_column(single_row_df, "sales", "month")
