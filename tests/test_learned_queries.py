"""Tests for the trained models on holdout data and the queries that use them."""

import numpy as np
import pandas as pd
import pytest
from shelfcast.operators.splits import get_train_validation
from shelfcast.plans import learning
from shelfcast.plans.workspace import Workspace
from shelfcast.queries import learned
from shelfcast.queries.sql import build_statement
from shelfcast.schemas import SERIES_MONTH_KEYS
from tests.support import run_sql


@pytest.fixture(scope="module")
def full_size_models(spark, split_rows):
    return learning.fit_all(
        Workspace.temporary(spark), split_rows, learning.TrainingConfig()
    )


def test_ablation_adds_one_source_at_a_time(spark, small_dir, quick_recipe):
    result_pdf = learned.source_ablation(spark, small_dir, quick_recipe).toPandas()
    by_input_set = dict(list(result_pdf.groupby("input_set")))
    rmse_by_set = {
        name: ((pdf.sales - pdf.prediction) ** 2).mean() ** 0.5
        for name, pdf in by_input_set.items()
    }
    assert len(by_input_set) == 6 and len(set(map(len, by_input_set.values()))) == 1
    for name, pdf in by_input_set.items():
        np.testing.assert_allclose(pdf["rmse"], rmse_by_set[name])
        np.testing.assert_allclose(
            pdf["gain"], rmse_by_set["history"] - rmse_by_set[name], atol=1e-6
        )
        assert pdf["added_value"].isna().all() == (name in ("history", "stores"))

    transactions_pdf = run_sql(
        small_dir, build_statement("monthly_transactions")
    ).to_pandas()
    transactions_pdf["month"] = (
        pd.to_datetime(transactions_pdf["month"]) + pd.DateOffset(months=1)
    ).dt.date
    joined_pdf = by_input_set["transactions"].merge(
        transactions_pdf, "left", ["store_nbr", "month"]
    )
    assert (joined_pdf["added_value"] == joined_pdf["transactions"].fillna(0)).all()
    promotions_pdf = run_sql(
        small_dir, build_statement("monthly_promotions")
    ).to_pandas()
    joined_pdf = by_input_set["promotions"].merge(
        promotions_pdf, "left", list(SERIES_MONTH_KEYS)
    )
    assert (joined_pdf["added_value"] == joined_pdf["promo_count_sum"]).all()


def test_recursive_forecast_uses_predictions_as_lags_and_correlates_with_prior_year(
    spark, small_dir
):
    forecasts_pdf = (
        learned.recursive_forecast(spark, small_dir)
        .orderBy(*SERIES_MONTH_KEYS)
        .toPandas()
    )
    lags, predictions = (
        forecasts_pdf[x].to_numpy().reshape(-1, 6) for x in ("sales_lag_1", "forecast")
    )
    np.testing.assert_array_equal(lags[:, 1:], predictions[:, :-1])
    assert forecasts_pdf["forecast"].corr(forecasts_pdf["sales_lag_12"]) > 0.7
