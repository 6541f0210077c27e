"""Prediction intervals around the seasonal ARIMA forecasts."""

import sys
from statistics import NormalDist

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    avg,
    coalesce,
    col,
    get,
    greatest,
    least,
    lit,
    sqrt,
    try_divide,
    when,
    zip_with,
)

from shelfcast.functions.parsing import finite_or_null
from shelfcast.models.backtests import held_out_forecasts
from shelfcast.models.forecasting import pack_series, with_sarima_forecast
from shelfcast.operators.monthly import filter_valid_series_rows
from shelfcast.schemas import SERIES_KEYS, SERIES_MONTH_KEYS
from shelfcast.sources.scratch import materialize


def with_sarima_interval(series: DataFrame, level: float = 0.8) -> DataFrame:
    """Extend ``with_sarima_forecast`` with a central prediction interval, ``lower`` to ``upper``.

    The interval uses only the history. A series that falls back to its last value is modeled as a
    random walk. Variance cannot be estimated from a single month, so such a series has null bounds.
    """
    forecast_df = with_sarima_forecast(
        series.withColumn("monthly_step", _rms_monthly_change())
    )
    random_walk_stddev = col("monthly_step") * sqrt(col("step") + 1)
    stddev = coalesce(finite_or_null(get("fit.deviation", "step")), random_walk_stddev)
    margin = NormalDist().inv_cdf((1 + level) / 2) * stddev
    max_double = lit(sys.float_info.max)
    bounds = {
        "lower": greatest(col("forecast") - margin, -max_double),
        "upper": least(col("forecast") + margin, max_double),
    }
    return forecast_df.withColumns(
        {name: when(margin.isNotNull(), bound) for name, bound in bounds.items()}
    )


def forecast_intervals(
    monthly_df: DataFrame, model_rows_df: DataFrame, level: float = 0.8
) -> DataFrame:
    """Return intervals for the ``future`` of every series and the ``holdout`` of the model rows.

    ``covered`` flags held-out sales that fall within their bounds. ``coverage`` is the overall
    fraction that do, repeated on every row.
    """
    columns = (
        *SERIES_MONTH_KEYS,
        "history_months",
        "status",
        "sales",
        "forecast",
        "lower",
        "upper",
    )
    forecast_df = with_sarima_interval(
        pack_series(filter_valid_series_rows(monthly_df), SERIES_KEYS), level
    )
    splits = {
        "future": forecast_df.withColumn("sales", lit(None).cast("double")),
        "holdout": held_out_forecasts(
            model_rows_df, lambda df: with_sarima_interval(df, level)
        ),
    }
    future_df, holdout_df = (
        splits[name].select(lit(name).alias("split"), *columns) for name in splits
    )
    is_covered = col("sales").between(col("lower"), col("upper"))
    intervals_df = materialize(
        future_df.union(holdout_df).withColumn("covered", is_covered)
    )
    return intervals_df.withColumn(
        "coverage", intervals_df.agg(avg(col("covered").cast("int"))).scalar()
    )


def _rms_monthly_change() -> Column:
    """Return the root mean square of the month-over-month differences in ``history``."""
    num_diffs = col("history_months") - 1
    squared_diffs = zip_with(
        F.slice("history", 1, num_diffs),
        F.slice("history", 2, num_diffs),
        lambda a, b: F.pow(b - a, 2),
    )
    return sqrt(
        try_divide(
            aggregate(squared_diffs, lit(0.0), lambda acc, x: acc + x), num_diffs
        )
    )
