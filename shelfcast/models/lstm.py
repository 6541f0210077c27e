"""A one-step LSTM regressor, trained by federated averaging across shards (McMahan et al., 2017).

In each epoch, every shard runs mini-batch Adam over its own rows, starting from the shared state.
Spark then averages the states, weighted by row count. Only that average, a few thousand values, is
collected to the driver.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import asdict, dataclass, replace

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    avg,
    col,
    count,
    count_if,
    inline,
    lit,
    posexplode,
    struct,
    when,
    xxhash64,
)

from shelfcast.models.batches import to_matrix
from shelfcast.models.lstm_cell import initial_weights, predict, run_adam
from shelfcast.operators.scaling import Ranges, scaled_columns, compute_value_ranges
from shelfcast.schemas import LABEL, MODEL_INPUTS
from shelfcast.session import cached
from shelfcast.sources.store import TableStore


@dataclass(frozen=True)
class LstmSettings:
    """Network and training hyperparameters. Sharding depends on the data, not the cluster size."""

    units: int = 64
    epochs: int = 5
    batch_size: int = 64
    learning_rate: float = 0.001
    seed: int = 42
    least_shards: int = 4
    rows_per_shard: int = 65_536


@dataclass(frozen=True)
class Lstm:
    """A trained network with the scaling parameters for its inputs and label."""

    KIND = "lstm"

    ranges: Ranges
    label_mean: float
    label_spread: float
    weights: list[float]

    def prediction(self) -> Column:
        """Return the prediction in label units, or NaN for a row with a missing input."""
        weights = np.array(self.weights)

        @arrow_udf("double")
        def predict_batch(inputs: pa.Array) -> pa.Array:
            return pa.array(predict(weights, to_matrix(inputs)))

        return (
            predict_batch(_scaled_inputs(self.ranges)) * self.label_spread
            + self.label_mean
        )

    def transform(self, df: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction as column ``output_col``."""
        return df.withColumn(output_col, self.prediction())

    def save(self, store: TableStore, name: str) -> None:
        scaling = asdict(self)
        weights_df = store.spark.createDataFrame(
            pa.table({"weights": [scaling.pop("weights")]})
        )
        store.replace(
            name, weights_df, properties={"kind": self.KIND, "scaling": scaling}
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> "Lstm":
        return cls(
            **store.properties(name)["scaling"],
            weights=store.read(name).first().weights,
        )


def _scaled_inputs(ranges: Ranges) -> Column:
    return array(*scaled_columns(ranges).values())


def train_lstm(
    train_df: DataFrame,
    settings: LstmSettings = LstmSettings(),
    ranges: Ranges | None = None,
    label_col: str = LABEL,
) -> list[Lstm]:
    """Train the network and return a snapshot of the model after each epoch.

    ``ranges`` defines the inputs and their scaling; by default it is computed from ``train_df``.
    """
    ranges = ranges or compute_value_ranges(train_df, MODEL_INPUTS)
    row_count, label_mean, label_range = train_df.agg(
        count("*"), avg(label_col), F.max(label_col) - F.min(label_col)
    ).first()
    if not row_count:
        raise ValueError("there are no rows to train on")
    base_model = Lstm(ranges, label_mean, label_range or 1.0, weights=[])
    num_shards = max(
        settings.least_shards, math.ceil(row_count / settings.rows_per_shard)
    )
    # The hash sets each row's shard and sort order. Casting to float keeps it stable across runs.
    row_hash = xxhash64(
        *(col(c).cast("float") if t == "double" else c for c, t in train_df.dtypes)
    )
    examples_df = train_df.select(
        row_hash.alias("lot"),
        _scaled_inputs(ranges).alias("x"),
        ((col(label_col) - label_mean) / base_model.label_spread).alias("y"),
    )

    weights = initial_weights(len(ranges), settings.units, settings.seed)
    state = np.stack([weights, np.zeros_like(weights), np.zeros_like(weights)])
    epoch_models = []
    with cached(
        examples_df.repartition(num_shards, "lot").sortWithinPartitions("lot")
    ) as sharded_df:
        for epoch in range(settings.epochs):
            state = _run_epoch(sharded_df, state, epoch, settings)
            epoch_models.append(replace(base_model, weights=state[0].tolist()))
    return epoch_models


def _run_epoch(
    examples_df: DataFrame, state: np.ndarray, epoch: int, settings: LstmSettings
) -> np.ndarray:
    def train_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        if shard_batches := list(batches):
            shard = pa.Table.from_batches(shard_batches)
            order = np.random.default_rng([settings.seed, epoch]).permutation(
                len(shard)
            )
            x = to_matrix(shard["x"])[order]
            y = shard["y"].to_numpy()[order]
            steps_done = epoch * math.ceil(len(y) / settings.batch_size)
            new_state = run_adam(
                state, steps_done, x, y, settings.batch_size, settings.learning_rate
            )
            yield pa.record_batch({"rows": [len(y)], "state": [new_state.ravel()]})

    averaged_df = (
        examples_df.mapInArrow(train_shard, "rows bigint, state array<double>")
        .select("rows", posexplode("state").alias("index", "value"))
        .groupBy("index")
        .agg((F.sum(col("value") * col("rows")) / F.sum("rows")).alias("value"))
    )
    return (
        averaged_df.toArrow().sort_by("index")["value"].to_numpy().reshape(state.shape)
    )


def compute_loss_curve(
    epoch_models: Sequence[Lstm], df: DataFrame, label_col: str = LABEL
) -> DataFrame:
    """Compute the training and validation mean squared error per epoch in a single pass."""
    squared_errors = {
        f"error_{epoch}": F.pow(model.prediction() - col(label_col), 2)
        for epoch, model in enumerate(epoch_models, 1)
    }
    is_train = col("split") == "train"
    epoch_metrics = (
        struct(
            lit(epoch).alias("epoch"),
            count_if(is_train).alias("train_rows"),
            count_if(~is_train).alias("validation_rows"),
            avg(when(is_train, col(error_col))).alias("loss"),
            avg(when(~is_train, col(error_col))).alias("val_loss"),
        )
        for epoch, error_col in enumerate(squared_errors, 1)
    )
    return (
        df.withColumns(squared_errors)
        .agg(array(*epoch_metrics).alias("points"))
        .select(inline("points"))
    )
