"""Tests for serializing the histograms that tasks emit for large forest nodes."""

import numpy as np
import pyarrow as pa

from shelfcast.models.batches import to_list_column
from shelfcast.models.trees import forest, packing
from shelfcast.models.trees.binning import BINS_COL, MAX_BINS
from shelfcast.models.trees.settings import ForestSettings


def test_pack_sums_round_trip_is_lossless():
    sums = np.array([0, 1, -1, 255, -256, 2**53 - 1, 1 - 2**53, 2**60, -(2**60)], float)
    np.testing.assert_array_equal(
        packing.unpack_sums(packing.pack_sums(sums), len(sums)), sums
    )


def test_packed_histogram_is_under_half_of_uncompressed_size():
    rng = np.random.default_rng(0)
    num_rows = 50_000
    num_features = 10
    examples = {
        "key": np.arange(num_rows),
        "label": rng.integers(-(2**29), 2**29, num_rows),
        BINS_COL: to_list_column(rng.integers(0, MAX_BINS, (num_rows, num_features))),
    }
    task = forest._TaskWork(
        ForestSettings(), num_features, rows_per_task=100, team_size=1
    )
    (output_batch,) = task.count(
        [pa.record_batch(examples)], {0: forest._TreeTop()}, {0: {1}}
    )
    assert (
        len(output_batch["histogram"][0].as_py())
        < np.zeros((2, num_features, MAX_BINS)).nbytes / 2
    )
