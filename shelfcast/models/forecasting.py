"""Statistical forecasts and backtests for every series.

Spark aggregates sales by month and packs each series into one row, whose size is bounded by the
number of months. Each task then fits a whole Arrow batch of series at once.
"""

from collections import defaultdict
from collections.abc import Hashable, Iterable, Iterator, Mapping, Sequence
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    array_repeat,
    coalesce,
    col,
    collect_list,
    concat,
    element_at,
    flatten,
    get,
    inline,
    isnan,
    lit,
    pandas_udf,
    posexplode,
    sort_array,
    struct,
    transform,
    unix_date,
    when,
    zip_with,
)

from shelfcast.functions.months import month_index, month_range, months_after
from shelfcast.functions.parsing import finite_or_null
from shelfcast.models.additive import AdditiveSettings, fit_components
from shelfcast.models.sarima import COEFFICIENTS, fit_forecast, forecast_deviations
from shelfcast.models.sarima_gaps import forecast_with_gaps
from shelfcast.operators.monthly import (
    filter_valid_series_rows,
    aggregate_monthly_total,
)
from shelfcast.schemas import HORIZON_MONTHS, SERIES_KEYS
from shelfcast.session import get_parallelism
from shelfcast.sources.scratch import materialize

# Differencing uses 13 months and the longest lag 13 more. Shorter series repeat their last value.
MIN_HISTORY_MONTHS = 27

LEVELS = {"series": SERIES_KEYS, "store": ("store_nbr",), "family": ("family",)}


def _batch_indices_by_key(keys: Iterable[Hashable], size: int) -> Iterator[list[int]]:
    """Yield indices grouped by non-None key, at most ``size`` at a time to fit in the CPU cache."""
    indices_by_key = defaultdict(list)
    for index, key in enumerate(keys):
        if key is not None:
            indices_by_key[key].append(index)
    for indices in indices_by_key.values():
        for start in range(0, len(indices), size):
            yield indices[start : start + size]


def _batch_indices_by_length(histories: pd.Series) -> Iterator[list[int]]:
    """Batch series by 10-year length bucket, since each is padded to the longest in its batch."""
    length_buckets = (
        None if history is None else len(history) // 120 for history in histories
    )
    return _batch_indices_by_key(length_buckets, size=512)


def _sarima_fit(history: Column, horizon: int) -> Column:
    @pandas_udf(
        "forecast array<double>, coefficients array<double>, deviation array<double>"
    )
    def fit_sarima(histories: pd.Series) -> pd.DataFrame:
        fits = [(None, None, None)] * len(histories)
        for indices in _batch_indices_by_length(histories):
            batch = list(histories.iloc[indices])
            forecasts, coefficients = fit_forecast(batch, horizon)
            deviations = forecast_deviations(batch, coefficients, horizon)
            for index, *fit in zip(indices, forecasts, coefficients, deviations):
                fits[index] = fit
        return pd.DataFrame(fits, columns=["forecast", "coefficients", "deviation"])

    return fit_sarima(history)


def _gap_sarima_fit(history: Column, horizon: int) -> Column:
    @pandas_udf("array<double>")
    def fit_gap_sarima(histories: pd.Series) -> pd.Series:
        fits = [None] * len(histories)
        for indices in _batch_indices_by_length(histories):
            forecasts = forecast_with_gaps(list(histories.iloc[indices]), horizon)
            for index, fit in zip(indices, forecasts):
                fits[index] = fit
        return pd.Series(fits, dtype=object)

    return fit_gap_sarima(history)


def _additive_fit(
    months: Column, history: Column, target_months: Column, settings: AdditiveSettings
) -> Column:
    @pandas_udf("trend array<double>, yearly array<double>")
    def fit_additive(
        days: pd.Series, histories: pd.Series, targets: pd.Series
    ) -> pd.DataFrame:
        fits = [(None, None)] * len(histories)
        calendar_keys = (
            None if history is None else (past.tobytes(), future.tobytes())
            for past, history, future in zip(days, histories, targets)
        )
        for indices in _batch_indices_by_key(calendar_keys, size=32):
            values = np.stack(list(histories.iloc[indices]))
            components = fit_components(
                days.iloc[indices[0]], values, targets.iloc[indices[0]], settings
            )
            for index, *fit in zip(indices, *components):
                fits[index] = fit
        return pd.DataFrame(fits, columns=["trend", "yearly"])

    history_days, target_days = (
        transform(dates, unix_date) for dates in (months, target_months)
    )
    return fit_additive(history_days, history, target_days)


def pack_series(
    monthly_df: DataFrame,
    keys: Sequence[str],
    cutoff: Column | None = None,
    extra_aggs: Sequence[Column] = (),
    fill_value: float = 0.0,
) -> DataFrame:
    """Return one row per series with a monthly sales ``history``, using ``fill_value`` for gaps.

    A history ends at the series' last month or, if given, at ``cutoff``. Rows after the cutoff are
    visible only to ``extra_aggs``, and series that start after it are dropped.
    """
    end_month = col("month") if cutoff is None else cutoff
    point = when(
        col("month") <= end_month, struct(month_index("month").alias("at"), "sales")
    )
    packed_df = (
        monthly_df.repartition(get_parallelism(monthly_df.sparkSession), *keys)
        .groupBy(*keys)
        .agg(
            F.min("month").alias("first_month"),
            F.max(end_month).alias("last_month"),
            sort_array(collect_list(point)).alias("points"),
            *extra_aggs,
        )
        .where(col("first_month") <= col("last_month"))
    )
    end_index = month_index("last_month") + 1
    history_months = end_index - month_index("first_month")

    def fill_gap_after(point: Column, index: Column) -> Column:
        gap_length = (
            coalesce(get("points", index + 1)["at"], end_index) - point["at"] - 1
        )
        return concat(array(point["sales"]), array_repeat(lit(fill_value), gap_length))

    return packed_df.withColumns(
        {
            "history": flatten(transform("points", fill_gap_after)),
            "history_months": history_months,
            "status": _fit_status(history_months),
        }
    ).drop("points")


def _fit_status(month_count: Column) -> Column:
    return when(month_count >= MIN_HISTORY_MONTHS, "fitted").otherwise("short")


def _history_if_fittable() -> Column:
    return when(col("status") == "fitted", col("history"))


def _explode_forecast_months(series: DataFrame, fit: Column, horizon: int) -> DataFrame:
    steps = posexplode(months_after("last_month", horizon)).alias("step", "month")
    fitted_df = series.withColumns(
        {"fit": fit, "last_value": element_at("history", -1)}
    )
    return fitted_df.drop("history").select("*", steps)


def with_naive_forecast(series: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Explode packed series to one row per future ``month`` with a seasonal naive ``forecast``."""
    future_df = _explode_forecast_months(series, F.slice("history", -12, 12), horizon)
    return future_df.withColumn(
        "forecast", coalesce(get("fit", col("step") % 12), "last_value")
    )


def with_sarima_forecast(series: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Explode packed series to one row per future ``month`` with ``forecast`` and coefficients."""
    future_df = _explode_forecast_months(
        series, _sarima_fit(_history_if_fittable(), horizon), horizon
    )
    forecast = coalesce(finite_or_null(get("fit.forecast", "step")), "last_value")
    coefficients = {
        name: get("fit.coefficients", i) for i, name in enumerate(COEFFICIENTS)
    }
    return future_df.withColumns({"forecast": forecast, **coefficients})


def with_gap_sarima_forecast(
    series: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Like ``with_sarima_forecast``, for histories in which NaN marks a missing month.

    ``status`` is based on ``known_months``, and a short series repeats its last observed value.
    """
    observed = F.filter("history", lambda value: ~isnan(value))
    counted_df = series.withColumns(
        {
            "known_months": F.size(observed),
            "last_known": element_at(observed, -1),
            "status": _fit_status(F.size(observed)),
        }
    )
    future_df = _explode_forecast_months(
        counted_df, _gap_sarima_fit(_history_if_fittable(), horizon), horizon
    )
    return future_df.withColumn(
        "forecast", coalesce(finite_or_null(get("fit", "step")), "last_known")
    )


def with_additive_forecast(
    series: DataFrame,
    horizon: int = HORIZON_MONTHS,
    settings: AdditiveSettings = AdditiveSettings(),
) -> DataFrame:
    """Explode packed series to one row per future ``month`` with ``forecast`` and components."""
    months = month_range("first_month", "last_month")
    future_months = months_after("last_month", horizon)
    fit = _additive_fit(months, _history_if_fittable(), future_months, settings)
    future_df = _explode_forecast_months(series, fit, horizon)
    trend = get("fit.trend", "step")
    yearly = get("fit.yearly", "step")
    forecast = coalesce(finite_or_null(trend + yearly), "last_value")
    return future_df.withColumns(
        {"trend": trend, "yearly": yearly, "forecast": forecast}
    )


def sarima_forecast(monthly_df: DataFrame, horizon: int = HORIZON_MONTHS) -> DataFrame:
    """Return seasonal ARIMA forecasts for the ``horizon`` months after each series ends."""
    forecast_df = with_sarima_forecast(
        pack_series(filter_valid_series_rows(monthly_df), SERIES_KEYS), horizon
    )
    return forecast_df.select(
        *SERIES_KEYS, "month", "history_months", "status", "forecast", *COEFFICIENTS
    )


def explode_hierarchy_levels(levels: Mapping[str, Sequence[str]]) -> Column:
    """Generate a ``level``, ``store_nbr`` and ``family`` row for each group a series belongs to."""
    level_structs = (
        struct(
            lit(level).alias("level"),
            *(when(lit(key in level_keys), col(key)).alias(key) for key in SERIES_KEYS),
        )
        for level, level_keys in levels.items()
    )
    return inline(array(*level_structs))


def forecast_array_columns(horizon: int = HORIZON_MONTHS) -> dict[str, Column]:
    """Return the SARIMA and additive forecasts of packed series as one array column per model."""
    months = month_range("first_month", "last_month")
    future_months = months_after("last_month", horizon)
    components = _additive_fit(
        months, _history_if_fittable(), future_months, AdditiveSettings()
    )
    fits = {
        "sarima": _sarima_fit(_history_if_fittable(), horizon)["forecast"],
        "additive": zip_with(
            components["trend"], components["yearly"], lambda a, b: a + b
        ),
    }
    last_value = element_at("history", -1)
    return {
        model: array(
            *(coalesce(finite_or_null(get(fit, i)), last_value) for i in range(horizon))
        )
        for model, fit in fits.items()
    }


def additive_forecast(
    monthly_df: DataFrame,
    levels: Mapping[str, Sequence[str]] = LEVELS,
    horizon: int = HORIZON_MONTHS,
    settings: AdditiveSettings = AdditiveSettings(),
) -> DataFrame:
    """Forecast total sales at each level as trend plus seasonality; rolled-up keys are null."""
    keys = ("level", *SERIES_KEYS)
    exploded_df = filter_valid_series_rows(monthly_df).select(
        explode_hierarchy_levels(levels), "month", "sales"
    )
    totals_df = exploded_df.groupBy(*keys, "month").agg(F.sum("sales").alias("sales"))
    forecast_df = with_additive_forecast(
        pack_series(totals_df, keys), horizon, settings
    )
    return forecast_df.select(
        *keys, "month", "history_months", "status", "trend", "yearly", "forecast"
    )


def chosen_forecast(
    monthly_df: DataFrame, best_models_df: DataFrame, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Forecast each series with its ``best_model``, falling back to the seasonal naive model.

    Only the selected model is fitted for each series.
    """
    forecasters = {
        "naive_lag12": with_naive_forecast,
        "sarima": with_sarima_forecast,
        "additive": with_additive_forecast,
    }
    models_df = best_models_df.select(*SERIES_KEYS, col("best_model").alias("model"))
    series = pack_series(filter_valid_series_rows(monthly_df), SERIES_KEYS).join(
        models_df, list(SERIES_KEYS), "left"
    )
    materialized_df = materialize(series.fillna({"model": "naive_lag12"}))
    repartitioned_df = materialized_df.repartition(
        get_parallelism(monthly_df.sparkSession), *SERIES_KEYS
    )
    columns = (*SERIES_KEYS, "month", "history_months", "model", "forecast")
    forecast_dfs = (
        forecaster(repartitioned_df.where(col("model") == model), horizon).select(
            *columns
        )
        for model, forecaster in forecasters.items()
    )
    return reduce(DataFrame.unionByName, forecast_dfs)


def total_forecast(
    monthly_df: DataFrame,
    horizon: int = HORIZON_MONTHS,
    settings: AdditiveSettings = AdditiveSettings(),
) -> DataFrame:
    """Return the chain's monthly total ``y`` with its fitted and forecast values ``yhat``."""
    points = sort_array(collect_list(struct("ds", "y"))).alias("points")
    packed_df = (
        aggregate_monthly_total(monthly_df).agg(points).where(F.size("points") >= 2)
    )
    months = col("points.ds")
    totals = col("points.y")
    target_months = concat(months, months_after(array_max(months), horizon))
    fitted_df = packed_df.withColumn(
        "fit", _additive_fit(months, totals, target_months, settings)
    )
    trend = get("fit.trend", "step")
    yearly = get("fit.yearly", "step")
    return fitted_df.select("*", posexplode(target_months).alias("step", "ds")).select(
        "ds",
        (col("step") >= F.size("points")).alias("is_future"),
        get(totals, "step").alias("y"),
        trend.alias("trend"),
        yearly.alias("yearly"),
        (trend + yearly).alias("yhat"),
    )
