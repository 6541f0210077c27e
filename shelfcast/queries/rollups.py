"""Queries for the monthly rollups and the calendars derived from them."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import (
    features,
    holidays,
    monthly,
    next_month,
    splits,
    timeseries,
)
from shelfcast.queries import inputs
from shelfcast.session import run_concurrently
from shelfcast.sources.inputs import Sources
from shelfcast.sources.scratch import materialize


def materialize_rollups(cleaned: Sources) -> monthly.Rollups:
    """Materialize the four monthly rollups so that downstream plans do not rescan daily tables."""
    write_actions = [partial(materialize, df) for df in monthly.build_rollups(cleaned)]
    return monthly.Rollups(*run_concurrently(cleaned.sales.sparkSession, write_actions))


def monthly_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return units sold per store, family and month."""
    return monthly.aggregate_monthly_sales(inputs.clean_sales(spark, data_dir))


def monthly_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean oil price per month."""
    return monthly.aggregate_monthly_oil(inputs.oil_daily(spark, data_dir))


def monthly_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of holidays and events per month."""
    return monthly.aggregate_monthly_holidays(inputs.active_holidays(spark, data_dir))


def monthly_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return transaction counts per store and month."""
    return monthly.monthly_transactions(inputs.clean_transactions(spark, data_dir))


def monthly_total(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total sales per month across all stores."""
    return monthly.aggregate_monthly_total(monthly_sales(spark, data_dir))


def monthly_context(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join monthly sales with stores, oil, holidays and transactions, without filling nulls."""
    cleaned = inputs.clean_tables(spark, data_dir)
    return monthly.build_monthly_context(monthly.build_rollups(cleaned), cleaned.stores)


def store_holiday_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the national, regional and local holidays that apply to each store per month."""
    return holidays.count_store_holidays(
        monthly_sales(spark, data_dir),
        inputs.clean_stores(spark, data_dir),
        inputs.active_holidays(spark, data_dir),
    )


def monthly_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return one row per series and month, from the series' first observed month to its last."""
    return timeseries.build_month_grid(
        monthly.filter_valid_series_rows(monthly_sales(spark, data_dir))
    )


def future_calendar(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each series' observed months plus the six-month forecast horizon."""
    return timeseries.build_future_calendar(
        monthly.filter_valid_series_rows(monthly_sales(spark, data_dir))
    )


def calendar_lag_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute lags and rolling means over calendar months rather than row offsets."""
    return features.build_calendar_lag_features(
        monthly_sales(spark, data_dir), monthly_oil(spark, data_dir)
    )


def next_month_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build each series' model inputs for the month after its last observation."""
    return next_month.next_month_features(
        monthly_sales(spark, data_dir),
        monthly_oil(spark, data_dir),
        monthly_holidays(spark, data_dir),
    )


def time_holdout(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split monthly sales into history and a holdout of the last six months."""
    return splits.time_holdout(materialize(monthly_sales(spark, data_dir)))


def pick_series(spark: SparkSession, data_dir: str, store: int = 1) -> DataFrame:
    """Return the given store's first product family as a regular monthly time series."""
    return splits.select_first_series(monthly_sales(spark, data_dir), store)


def sample_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a deterministic uniform sample of 5,000 monthly rows for charts."""
    return features.add_calendar_features(
        splits.sample_rows(monthly_sales(spark, data_dir))
    ).drop("year")
