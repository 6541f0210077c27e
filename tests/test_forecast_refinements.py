"""Tests for reconciliation, prediction intervals and SARIMA with gaps against NumPy references."""

import numpy as np
import pytest
from pyspark.sql.functions import col, expr, lit
from shelfcast.models.intervals import forecast_intervals
from shelfcast.models.reconciliation import reconciled_forecast
from shelfcast.models.sarima_gaps import forecast_with_gaps
from shelfcast.queries import baselines
from shelfcast.schemas import SERIES_KEYS, SERIES_MONTH_KEYS
from tests.support import MONTHLY_SCHEMA, month, make_df, collect_tuples

SEASONAL_PATTERN = np.array([5, 0, 9, 2, 7, 7, 30, 1, 4, 8, 20, 3])


def simulate_sarima(rng, num_months):
    """Simulate a SARIMA series with ``ar`` 0.3, ``ma`` -0.6 and ``seasonal_ma`` -0.5."""
    values = np.convolve(
        rng.normal(size=num_months), np.convolve([1, -0.6], [1, *[0] * 11, -0.5])
    )
    for lag, weight in ((1, 0.3), (1, 1), (12, 1)):
        for t in range(lag, num_months):
            values[t] += weight * values[t - lag]
    return values[:num_months] + np.resize(SEASONAL_PATTERN, num_months) + 100


def as_model_rows(monthly_df):
    return monthly_df.withColumn("sales_lag_12", lit(0.0))


def test_reconciled_forecast_matches_weighted_least_squares(spark, odd_dir):
    result_pdf = baselines.reconciled_forecast(spark, odd_dir).toPandas()
    assert result_pdf["month"].nunique() == 6 and set(result_pdf["status"]) == {
        "fitted",
        "short",
    }
    for _, month_pdf in result_pdf.groupby("month"):
        series_pdf = month_pdf[month_pdf["level"] == "series"]
        summing_matrix = np.ones((len(month_pdf), len(series_pdf)))
        for key in SERIES_KEYS:
            key_pdf = month_pdf[[key]]
            summing_matrix *= key_pdf.isna().to_numpy() | (
                key_pdf.to_numpy() == series_pdf[key].to_numpy()
            )
        assert list(summing_matrix.sum(axis=1)) == list(month_pdf["series_count"])
        weights = month_pdf["series_count"].to_numpy() ** -0.5
        solution, *_ = np.linalg.lstsq(
            summing_matrix * weights[:, None], month_pdf["base_forecast"] * weights
        )
        tolerance = 1e-10 * month_pdf["base_forecast"].abs().max()
        np.testing.assert_allclose(
            month_pdf["forecast"], summing_matrix @ solution, rtol=0, atol=tolerance
        )


def test_reconciliation_zero_fills_discontinued_series_and_handles_empty_input(spark):
    monthly_df = make_df(
        spark, MONTHLY_SCHEMA, [(1, "A", month(0), 4.0), (1, "B", month(2), 6.0)]
    )
    first_month_df = reconciled_forecast(monthly_df).where(col("month") == month(3))
    assert collect_tuples(
        first_month_df.where("store_nbr = 1"), "family", "history_months", "forecast"
    ) == [
        ("A", 3, 0),
        ("B", 1, 6),
        (None, 3, 6),
    ]
    assert reconciled_forecast(monthly_df.limit(0)).collect() == []


def test_intervals_for_short_and_constant_series(spark):
    histories = {"one": [5], "walk": [1, 4, 1], "zeros": [0] * 40}
    rows = [
        (1, name, month(i), float(x))
        for name in histories
        for i, x in enumerate(histories[name])
    ]
    monthly_df = make_df(spark, MONTHLY_SCHEMA, rows)
    result_df = forecast_intervals(monthly_df, as_model_rows(monthly_df))
    result_df = result_df.withColumn("width", col("upper") - col("lower"))
    widths = {
        name: [
            w
            for (w,) in collect_tuples(result_df.where(col("family") == name), "width")
        ]
        for name in histories
    }
    assert widths["one"] == [None] * 6 and widths["zeros"] == [0] * 12
    assert widths["walk"] == pytest.approx(
        2 * 1.28155 * 3 * np.sqrt(np.arange(1, 7)), rel=1e-5
    )
    assert collect_tuples(
        result_df.select("split", "covered", "coverage").distinct()
    ) == [
        ("future", None, 1),
        ("holdout", True, 1),
    ]


def test_intervals_are_calibrated_on_sample_data(spark, medium_dir):
    intervals_df = baselines.forecast_intervals(spark, medium_dir)
    pdf = intervals_df.dropna(subset="lower").orderBy("month").toPandas()
    width = pdf["upper"] - pdf["lower"]
    assert 0.62 < pdf["coverage"].iloc[0] < 0.92
    assert pdf["forecast"].between(pdf["lower"], pdf["upper"]).all()
    assert (width / (pdf["sales"] - pdf["forecast"]).abs()).median() < 6
    assert (
        width.groupby([pdf["split"], pdf["store_nbr"], pdf["family"]]).diff().min()
        > -1e-9
    )


def test_trend_and_seasonality_are_extrapolated_across_gaps():
    months = np.arange(66)
    actuals = 50 + 0.7 * months + SEASONAL_PATTERN[months % 12]
    closure_mask = (months > 20) & (months < 35) | (months > 57)
    off_season_mask = months % 12 > 7
    histories = [
        np.where(mask, np.nan, actuals)[:60]
        for mask in (closure_mask, off_season_mask, months % 12 == 1)
    ]
    closure_forecast, seasonal_forecast, missing_month_forecast = forecast_with_gaps(
        histories, 6
    )
    np.testing.assert_allclose(
        [closure_forecast, seasonal_forecast], [actuals[60:]] * 2
    )
    np.testing.assert_allclose(
        np.delete(missing_month_forecast, 1), np.delete(actuals[60:], 1)
    )
    assert actuals[60:].min() < missing_month_forecast[1] < actuals[60:].max()


def test_gap_backtest_rmse_is_comparable_to_seasonal_naive(
    spark, medium_dir, split_rows
):
    fitted_df = baselines.sarima_gap_backtest(spark, medium_dir).where(
        "status = 'fitted'"
    )
    by_series = fitted_df.join(
        split_rows.drop("sales"), list(SERIES_MONTH_KEYS)
    ).groupBy(*SERIES_KEYS)
    errors_pdf = by_series.agg(
        expr(
            "try_divide(max(series_rmse), sqrt(avg(pow(sales - sales_lag_12, 2)))) AS ratio"
        ),
        expr("max(known_months < history_months) AS gapped"),
    ).toPandas()
    assert errors_pdf["ratio"].median() < 1.3 and errors_pdf["gapped"].any()
