"""Naive and statistical forecasts, and their backtests."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.models import backtests, forecasting, intervals, reconciliation
from shelfcast.operators import evaluation, naive
from shelfcast.operators.features import add_history_features
from shelfcast.operators.splits import get_train_validation
from shelfcast.plans import baseline_stage
from shelfcast.queries.features import (
    create_feature_workspace,
    model_rows,
    rollups_and_model_rows,
    split_model_rows,
)
from shelfcast.queries.inputs import clean_stores
from shelfcast.queries.rollups import monthly_sales
from shelfcast.sources.scratch import materialize


def _lagged_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    return add_history_features(materialize(monthly_sales(spark, data_dir)))


def seasonal_naive_rmse(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the RMSE of the seasonal naive forecast (last year's value) on the last six months."""
    return naive.seasonal_naive_rmse(_lagged_sales(spark, data_dir))


def naive_error_by_segment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the seasonal naive error by store, family, state, store type and cluster."""
    stores = clean_stores(spark, data_dir)
    return naive.naive_error_by_segment(_lagged_sales(spark, data_dir), stores)


def rolling_origin_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest three naive forecasts from every past month, at horizons of one to six months."""
    return naive.rolling_origin_backtest(monthly_sales(spark, data_dir))


def simple_rule_leaderboard(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank lags and rolling means as predictors on the ML models' validation set."""
    _, validation = get_train_validation(split_model_rows(spark, data_dir))
    return evaluation.simple_rule_leaderboard(validation)


def sarima_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months for every series with seasonal ARIMA."""
    return forecasting.sarima_forecast(monthly_sales(spark, data_dir))


def additive_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months for every series, store and family as trend plus seasonality."""
    return forecasting.additive_forecast(monthly_sales(spark, data_dir))


def reconciled_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return six-month forecasts reconciled across the series, store, family and chain levels."""
    return reconciliation.reconciled_forecast(
        materialize(monthly_sales(spark, data_dir))
    )


def forecast_intervals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute 80% prediction intervals for seasonal ARIMA, and their holdout coverage."""
    rollups, features = rollups_and_model_rows(spark, data_dir)
    return intervals.forecast_intervals(rollups.sales, features)


def total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return actuals, fitted values and a six-month forecast of total chain sales."""
    return forecasting.total_forecast(monthly_sales(spark, data_dir))


def complete_total_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``total_forecast`` on only the complete rows used by the ML models."""
    return forecasting.total_forecast(model_rows(spark, data_dir))


def total_forecast_tail(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the last five months of the total chain sales forecast."""
    return baseline_stage.forecast_tail(total_forecast(spark, data_dir))


def sarima_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest seasonal ARIMA on the last six months of every series."""
    features = materialize(model_rows(spark, data_dir))
    return backtests.series_backtest(features, forecasting.with_sarima_forecast)


def sarima_gap_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run ``sarima_backtest`` with gaps treated as missing values instead of zero demand."""
    return backtests.gap_backtest(materialize(model_rows(spark, data_dir)))


def additive_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the additive trend and seasonality model on the last six months of every series."""
    features = materialize(model_rows(spark, data_dir))
    return backtests.series_backtest(features, forecasting.with_additive_forecast)


def best_model_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Select the statistical model with the lowest holdout error for each series."""
    return backtests.best_model_per_series(materialize(model_rows(spark, data_dir)))


def best_model_forecast(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast six months for every series with its best model from the backtest."""
    rollups, features = rollups_and_model_rows(spark, data_dir)
    return forecasting.chosen_forecast(
        rollups.sales, backtests.best_model_per_series(features)
    )


def baseline_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the baseline stage: the naive error, and forecasts of every series and the total."""
    return baseline_stage.run(create_feature_workspace(spark, data_dir))


def baseline_backtests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest the three baselines on the last six months and save their errors."""
    return baseline_stage.run_backtests(create_feature_workspace(spark, data_dir))
