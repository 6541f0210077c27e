"""Quantile binning of the model inputs."""

from collections.abc import Mapping, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    coalesce,
    col,
    floor,
    lit,
    log2,
    try_divide,
    when,
)

from shelfcast.functions.parsing import finite_or_null
from shelfcast.models.batches import to_list_column, to_matrix

BINS_COL = "_bins"
MAX_BINS = 64

BinEdges = Mapping[str, Sequence[float]]

_GRID_BITS = 10


def to_single_precision(value: Column) -> Column:
    """Round to float precision so that fits are reproducible regardless of summation order."""
    return value.cast("float").cast("double")


def compute_quantile_edges(df: DataFrame, input_cols: Sequence[str]) -> BinEdges:
    """Compute the inner bin edges of each input from all rows, independent of partitioning.

    Values are first quantized to about three significant digits, which bounds the histogram size
    per input. Each bin then gets an equal share of row count and total magnitude combined: the long
    tail dominates squared error, and equal-frequency binning alone would put it in a single bin.
    """
    values_df = df.select(
        *(to_single_precision(col(name)).alias(name) for name in input_cols)
    )
    value = col("value")
    step = F.pow(lit(2), floor(log2(F.abs(value))) - _GRID_BITS)
    quantized = when(value == 0, 0.0).otherwise(floor(value / step) * step)
    histogram_df = (
        values_df.unpivot([], None, "name", "value")
        .filter(finite_or_null(value).isNotNull())
        .groupBy("name", quantized.alias("value"))
        .count()
    )
    input_window = Window.partitionBy("name")
    preceding_window = input_window.orderBy("value").rowsBetween(
        Window.unboundedPreceding, -1
    )
    row_fraction, magnitude_fraction = (
        coalesce(
            try_divide(
                F.sum(weight).over(preceding_window), F.sum(weight).over(input_window)
            ),
            lit(0),
        )
        for weight in (col("count"), col("count") * F.abs(value))
    )
    edge_rows = (
        histogram_df.withColumn(
            "bin", floor((row_fraction + magnitude_fraction) / 2 * MAX_BINS)
        )
        .filter("bin > 0")
        .groupBy("name", "bin")
        .agg(F.min("value").alias("edge"))
        .collect()
    )
    return {
        name: sorted(row.edge for row in edge_rows if row.name == name)
        for name in input_cols
    }


def with_bins(df: DataFrame, edges: BinEdges) -> DataFrame:
    """Add an array column of bin indices. The job fails if any input is missing."""
    inner_edges = [np.array(input_edges) for input_edges in edges.values()]

    @arrow_udf("array<smallint>")
    def find_bins(inputs: pa.Array) -> pa.Array:
        values = to_matrix(inputs)
        if np.isnan(values).any():
            raise ValueError("a model input is missing")
        bins = [
            np.searchsorted(*pair, side="right") for pair in zip(inner_edges, values.T)
        ]
        return to_list_column(np.column_stack(bins).astype(np.int16))

    return df.withColumn(BINS_COL, find_bins(array(*edges).cast("array<float>")))
