"""Publish six-month forecasts for every series."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit

from shelfcast.models.backtests import best_model_per_series
from shelfcast.models.forecasting import chosen_forecast
from shelfcast.models.intervals import forecast_intervals
from shelfcast.models.reconciliation import reconciled_forecast
from shelfcast.models.saved import load_model
from shelfcast.operators.features import select_model_rows
from shelfcast.operators.next_month import recursive_forecast
from shelfcast.plans.feature_stage import read_features, read_rollups
from shelfcast.plans.learning import BOOSTED
from shelfcast.plans.training_stage import TUNED
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES_MONTH_KEYS

FORECASTS_TABLE = "forecasts"
RECONCILED_TABLE = "reconciled_forecasts"
INTERVALS_TABLE = "forecast_intervals"


def run(workspace: Workspace, model_name: str = BOOSTED + TUNED) -> DataFrame:
    """Write each series' best statistical forecast and the forecast of a saved ML model.

    Series with less than a year of sales get the statistical forecast only.
    """
    monthly, oil, holidays, _ = read_rollups(workspace)
    best_models = best_model_per_series(select_model_rows(read_features(workspace)))
    predict = load_model(workspace.models, model_name).transform
    ml_forecasts = recursive_forecast(monthly, oil, holidays, predict).withColumn(
        "model", lit(model_name)
    )
    columns = (*SERIES_MONTH_KEYS, "model", "forecast")
    forecasts = (
        chosen_forecast(monthly, best_models)
        .select(*columns)
        .union(ml_forecasts.select(*columns))
    )
    workspace.tables.replace(FORECASTS_TABLE, forecasts)
    return workspace.tables.read(FORECASTS_TABLE)


def publish_reconciled(workspace: Workspace) -> DataFrame:
    """Write hierarchically reconciled forecasts at the series, store, family and chain levels."""
    workspace.tables.replace(
        RECONCILED_TABLE, reconciled_forecast(read_rollups(workspace).sales)
    )
    return workspace.tables.read(RECONCILED_TABLE)


def publish_intervals(workspace: Workspace) -> DataFrame:
    """Write seasonal ARIMA forecasts with prediction intervals and their holdout coverage."""
    monthly = read_rollups(workspace).sales
    model_rows = select_model_rows(read_features(workspace))
    workspace.tables.replace(INTERVALS_TABLE, forecast_intervals(monthly, model_rows))
    return workspace.tables.read(INTERVALS_TABLE)
