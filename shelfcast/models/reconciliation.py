"""Hierarchical forecast reconciliation across series, stores, families and the chain.

Each group is first forecast independently. The forecasts are then made coherent by weighted least
squares with structural scaling: a group's squared adjustment is divided by its number of series
(Athanasopoulos et al., 2017). At the optimum, two adjustments are subtracted from every series: one
for its store, and one for its family and the chain.

A store's adjustment follows from those of its families, so stores can be eliminated from the
equations. Spark aggregates the remaining terms, and the driver solves only a small linear system
with one row per family.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, col, collect_set, count, count_if, struct

from shelfcast.models.forecasting import (
    LEVELS,
    explode_hierarchy_levels,
    pack_series,
    with_additive_forecast,
)
from shelfcast.operators.monthly import filter_valid_series_rows
from shelfcast.schemas import HORIZON_MONTHS, SERIES_KEYS
from shelfcast.sources.scratch import materialize

# The system matrix for this many families takes 128 MB.
MAX_FAMILIES = 4096

_LEVELS = {**LEVELS, "chain": ()}
_GROUP_COLS = ("level", *SERIES_KEYS)


def reconciled_forecast(
    monthly_df: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return ``base_forecast`` and reconciled ``forecast`` for every group and future month.

    Forecasts start after the latest month in the data, and series that ended earlier are
    zero-filled up to that month. ``monthly_df`` is scanned twice.
    """
    valid_df = filter_valid_series_rows(monthly_df)
    first_month = F.min("month").over(Window.partitionBy(*SERIES_KEYS))
    exploded_df = valid_df.withColumn("opens", col("month") == first_month).select(
        explode_hierarchy_levels(_LEVELS), "month", "sales", "opens"
    )
    totals_df = exploded_df.groupBy(*_GROUP_COLS, "month").agg(
        F.sum("sales").alias("sales"), count_if("opens").alias("opened")
    )
    with_latest_df = totals_df.withColumn(
        "latest", valid_df.agg(F.max("month")).scalar()
    )
    packed_df = pack_series(
        with_latest_df,
        _GROUP_COLS,
        col("latest"),
        [F.sum("opened").alias("series_count")],
    )
    columns = (
        *_GROUP_COLS,
        "month",
        "series_count",
        "history_months",
        "status",
        "base_forecast",
    )
    base_df = with_additive_forecast(packed_df, horizon).withColumnRenamed(
        "forecast", "base_forecast"
    )
    return reconcile(materialize(base_df.select(*columns)))


def reconcile(base_df: DataFrame) -> DataFrame:
    """Add the reconciled ``forecast`` column.

    ``base_df`` should be materialized and must have a ``base_forecast`` for every group and month.
    """
    store_window = Window.partitionBy("store_nbr", "month")
    stores_df = base_df.filter("level = 'store'").selectExpr(
        "store_nbr", "month", "base_forecast AS own"
    )
    series_df = base_df.filter("level = 'series'").join(
        stores_df, ["store_nbr", "month"]
    )
    share = 0.5 / count("*").over(store_window)
    discrepancy = F.sum("base_forecast").over(store_window) - col("own")
    series_df = series_df.withColumns(
        {"share": share, "free_pull": share * discrepancy}
    )

    joined_df = series_df.join(
        broadcast(_compute_family_adjustments(base_df, series_df)), ["family", "month"]
    )
    store_adjustment = col("free_pull") - col("share") * F.sum("pull").over(
        store_window
    )
    adjusted_df = joined_df.withColumn(
        "forecast", col("base_forecast") - store_adjustment - col("pull")
    )
    exploded_df = adjusted_df.select(
        explode_hierarchy_levels(_LEVELS), "month", "forecast"
    )
    join_key = struct(*_GROUP_COLS, "month").alias("key")
    totals_df = exploded_df.groupBy(join_key).agg(F.sum("forecast").alias("forecast"))
    return base_df.select(join_key, "*").join(totals_df, "key").drop("key")


def _compute_family_adjustments(base_df: DataFrame, series_df: DataFrame) -> DataFrame:
    """Solve for the adjustment (``pull``) of each ``family`` and ``month``.

    ``free_pull`` in ``series_df`` is the store adjustment when all family adjustments are zero.
    """
    spark = base_df.sparkSession
    schema = "family string, month date, pull double"
    families_df = (
        base_df.filter("level = 'family'")
        .select("family")
        .distinct()
        .limit(MAX_FAMILIES + 1)
    )
    families = sorted(family for (family,) in families_df.collect())
    if len(families) > MAX_FAMILIES:
        raise ValueError(f"cannot reconcile more than {MAX_FAMILIES} product families")
    if not families:
        return spark.createDataFrame([], schema)

    totals_df = series_df.groupBy("family", "month").agg(
        F.sum("base_forecast").alias("of_series"), F.sum("free_pull").alias("free_pull")
    )
    table = (
        base_df.filter("level = 'family'")
        .join(totals_df, ["family", "month"])
        .toArrow()
    )
    table = table.sort_by([("family", "ascending"), ("month", "ascending")])
    series_counts, family_base, bottom_up, store_adjustments = (
        table[name].to_numpy().reshape(len(families), -1)
        for name in ("series_count", "base_forecast", "of_series", "free_pull")
    )
    chain_base = (
        base_df.filter("level = 'chain'")
        .toArrow()
        .sort_by("month")["base_forecast"]
        .to_numpy()
    )

    family_sizes = series_counts[:, 0]
    weights = np.diag(1 / family_sizes) + 1 / family_sizes.sum()
    sensitivity = np.diag(family_sizes) - _build_family_overlap_matrix(
        series_df, families
    )
    discrepancy = (bottom_up - family_base) / series_counts + (
        bottom_up.sum(axis=0) - chain_base
    ) / family_sizes.sum()
    system_matrix = np.eye(len(families)) + weights @ sensitivity
    adjustments = np.linalg.solve(
        system_matrix, discrepancy - weights @ store_adjustments
    )
    keys = table.select(["family", "month"])
    return spark.createDataFrame(keys.append_column("pull", [adjustments.ravel()]))


def _build_family_overlap_matrix(
    series_df: DataFrame, families: list[str]
) -> np.ndarray:
    """For each pair of families, sum ``share`` over the stores that sell both."""
    store_families_df = series_df.groupBy("store_nbr").agg(
        collect_set("family").alias("sold")
    )
    partial_sums_df = store_families_df.mapInArrow(
        partial(_sum_shares, families), "cell long, share double"
    )
    cells = partial_sums_df.groupBy("cell").agg(F.sum("share").alias("share")).toArrow()
    matrix = np.bincount(cells["cell"], cells["share"], len(families) ** 2)
    return matrix.reshape(len(families), -1)


def _sum_shares(
    families: list[str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    family_to_index = {family: i for i, family in enumerate(families)}
    matrix = np.zeros((len(families), len(families)))
    for batch in batches:
        for store_families in batch["sold"].to_pylist():
            indices = [family_to_index[family] for family in store_families]
            matrix[np.ix_(indices, indices)] += 0.5 / len(indices)
    nonzero_cells = np.flatnonzero(matrix)
    yield pa.record_batch(
        {"cell": nonzero_cells, "share": matrix.ravel()[nonzero_cells]}
    )
