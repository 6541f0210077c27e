"""Train random forests and gradient-boosted trees on a shared training set."""

import math
import threading
from collections.abc import Sequence

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, col, count, monotonically_increasing_id, xxhash64

from shelfcast.functions.statistics import rmse
from shelfcast.models.trees import boosting
from shelfcast.models.trees.binning import (
    BINS_COL,
    BinEdges,
    compute_quantile_edges,
    to_single_precision,
    with_bins,
)
from shelfcast.models.trees.ensembles import CompactEnsemble, Encoding, Forest
from shelfcast.models.trees.forest import ROWS_PER_TASK, grow_and_score, grow_forest
from shelfcast.models.trees.nodes import FIXED_POINT_UNIT
from shelfcast.models.trees.settings import ForestSettings, EnsembleSettings
from shelfcast.schemas import LABEL, MODEL_INPUTS, SERIES_MONTH_KEYS
from shelfcast.session import cleanup_shuffles, periodic_shuffle_cleanup
from shelfcast.sources.scratch import materialize, scratch_scope

# Labels are mean-centered and quantized to integers, scaled so the largest uses this many bits.
_LABEL_BITS = 29
# One forest nearly saturates a cluster. Higher concurrency would only add shuffle data on disk.
_MAX_CONCURRENT_FORESTS = 3


class TreeTrainer:
    """Prepare null-free training rows once for any number of fits, including concurrent ones.

    ``keys`` identify a row and seed its random sampling, so a fit is independent of row order and
    partitioning. Trainers on the same rows can share their bin ``edges``.
    """

    def __init__(
        self,
        rows: DataFrame,
        inputs: Sequence[str] = MODEL_INPUTS,
        label: str = LABEL,
        keys: Sequence[str] = SERIES_MONTH_KEYS,
        rows_per_task: int = ROWS_PER_TASK,
        edges: BinEdges | None = None,
    ):
        self.spark = rows.sparkSession
        self.label = label
        self._rows_per_task = rows_per_task
        label_stats = rows.agg(
            count("*"), avg(label), F.min(label), F.max(label)
        ).first()
        self.row_count, mean, *self._bounds = label_stats
        if not self.row_count:
            raise ValueError("there are no rows to train on")
        edges = edges or compute_quantile_edges(rows, inputs)
        self.edges = {name: edges[name] for name in inputs}
        self._unit = 2.0 ** (math.frexp(max(map(abs, self._bounds)))[1] - _LABEL_BITS)
        self._mean = float(np.float32(mean / self._unit)) * self._unit
        quantized_label = F.round(
            to_single_precision(col(label) / self._unit) - self._mean / self._unit
        )
        columns = xxhash64(*keys).alias("key"), BINS_COL, quantized_label.alias("label")
        self._examples = materialize(with_bins(rows, self.edges).select(*columns))
        self._vectors: DataFrame | None = None
        self._lock = threading.Lock()
        self._forest_places = threading.Semaphore(_MAX_CONCURRENT_FORESTS)

    def fit(self, settings: EnsembleSettings) -> CompactEnsemble | Forest:
        """Fit a forest (trees averaged, within the label range) or boosted model (trees summed)."""
        if isinstance(settings, ForestSettings):
            forest_args = self.row_count, len(self.edges), settings, self._rows_per_task
            scale = self._unit / settings.n_estimators
            encoding = Encoding(self.edges, self._mean, scale, self._bounds)
            return Forest(encoding, lambda: grow_forest(self._examples, *forest_args))
        with self._lock:
            if self._vectors is None:
                self._vectors = boosting.prepare_training_data(
                    self._examples, self.row_count
                )
        # Every level of every tree shuffles its histograms, and no later job reads those files.
        with periodic_shuffle_cleanup(self.spark):
            model = boosting.build_estimator(settings).fit(self._vectors)
        tree_arrays = boosting.model_to_nodes(self.spark, model)
        return CompactEnsemble(
            self.spark, Encoding(self.edges, self._mean, self._unit), *tree_arrays
        )

    def rmse(self, settings: EnsembleSettings, validation_df: DataFrame) -> float:
        """Fit a model and return its RMSE on ``validation_df``. The model is discarded."""
        rows = validation_df.select(*self.edges, self.label)
        rmse_expr = rmse(col(self.label), col("prediction"))
        with scratch_scope(self.spark):
            model = self.fit(settings)
            if isinstance(model, Forest):
                with self._forest_places:
                    (result,) = (
                        self._forest_predictions(model, settings, rows)
                        .agg(rmse_expr)
                        .first()
                    )
            else:
                (result,) = model.transform(rows).agg(rmse_expr).first()
        cleanup_shuffles(self.spark)
        return result

    def _forest_predictions(
        self, forest: Forest, settings: ForestSettings, rows: DataFrame
    ) -> DataFrame:
        # Materialize the generated keys before use, so they stay stable across task retries.
        key = monotonically_increasing_id().alias("key")
        keyed_df = materialize(
            with_bins(rows, self.edges).select(key, BINS_COL, self.label)
        )
        scored_df = grow_and_score(
            self._examples,
            keyed_df,
            self.row_count,
            len(self.edges),
            settings,
            self._rows_per_task,
        )
        return scored_df.withColumn(
            "prediction", forest.encoding.prediction(col("ticks") * FIXED_POINT_UNIT)
        )
