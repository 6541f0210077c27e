"""Tests for lag features, null filling, splits and scaling against hand-computed values."""

from collections import Counter
from datetime import date

import pytest

from shelfcast.operators import features, splits
from shelfcast.operators.monthly import Rollups
from shelfcast.operators.scaling import minmax_scale
from shelfcast.operators.timeseries import build_month_grid
from shelfcast.queries import rollups
from shelfcast.schemas import FEATURE_COLUMNS, MODEL_INPUTS, SERIES_MONTH_KEYS
from tests.support import MONTHLY_SCHEMA, collect_column, month, make_df, collect_tuples


def make_series_df(spark, sales_by_month):
    return make_df(
        spark,
        MONTHLY_SCHEMA,
        [(1, "A", month(i), sales) for i, sales in sales_by_month.items()],
    )


def make_monthly_values_df(spark, column_ddl, values):
    return make_df(
        spark,
        f"month date, {column_ddl}",
        [(month(i), value) for i, value in values.items()],
    )


def test_lags_are_row_based_and_month_grid_fills_gaps(spark):
    sparse_df = make_series_df(spark, {0: 10, 1: 20, 3: 40})
    assert collect_column(
        features.add_history_features(sparse_df), "sales_lag_1", "month"
    ) == [None, 10, 20]
    assert collect_column(build_month_grid(sparse_df), "sales_filled", "month") == [
        10,
        20,
        0,
        40,
    ]


def test_rolling_mean_requires_full_window_and_excludes_current_month(spark):
    lagged_df = features.add_history_features(
        make_series_df(spark, dict(enumerate([10, 20, 30, 40, 999])))
    )
    assert collect_column(lagged_df, "sales_roll_3", "month") == [
        None,
        None,
        None,
        20,
        30,
    ]


@pytest.mark.parametrize(
    ("across_series", "prices"),
    [(True, [50, 50, 60, 60, 60, 50, 60]), (False, [50, 50, 60, None, 50, 50, 60])],
)
def test_initial_oil_price_is_optionally_forward_filled_across_series(
    spark, across_series, prices
):
    sales = [(1, family, month(i), 1.0) for family in "AC" for i in range(3)]
    sales.append((1, "B", None, 1.0))
    tables = Rollups(
        sales=make_df(spark, MONTHLY_SCHEMA, sales),
        oil=make_monthly_values_df(spark, "oil_price double", {1: 50, 2: 60}),
        holidays=make_monthly_values_df(spark, "holiday_count bigint", {}),
        transactions=make_df(
            spark, "store_nbr bigint, month date, transactions bigint", []
        ),
    )
    initial_prices_df = features.get_initial_oil_prices(tables, across_series)
    features_df = features.build_monthly_features(
        tables, make_df(spark, "stores", []), initial_prices_df
    )
    assert collect_column(features_df, "oil_price", *SERIES_MONTH_KEYS) == prices


def test_promo_flag_is_not_selected_as_lag_feature():
    assert features.get_input_columns([*FEATURE_COLUMNS, "promo_flag_any"]) == list(
        MODEL_INPUTS
    )


def test_positional_split_holds_out_last_store(scattered):
    rows = [(store, "A", month(i), 1.0) for store in (3, 1, 2) for i in range(4)]
    _, validation_df = splits.get_train_validation(
        splits.positional_split(make_df(scattered, MONTHLY_SCHEMA, rows))
    )
    assert collect_tuples(validation_df, "store_nbr", "month") == [
        (3, month(i)) for i in (1, 2, 3)
    ]


def test_time_holdout_uses_last_six_months(spark):
    _, validation_df = splits.get_train_validation(
        splits.time_holdout(make_series_df(spark, dict.fromkeys(range(12), 1)))
    )
    expected = [(month(i), date(2020, 6, 1)) for i in range(6, 12)]
    assert collect_tuples(validation_df, "month", "cutoff") == expected


def test_constant_column_scales_to_zero(spark):
    df = make_df(spark, "x bigint, z double", [(2, 7), (4, 7), (6, 7)])
    assert collect_tuples(minmax_scale(df, ["x", "z"])) == [(0, 0), (0.5, 0), (1, 0)]


def test_sample_has_exact_size_and_is_uniform_and_independent_of_partitioning(
    spark, medium_dir
):
    monthly_df = rollups.monthly_sales(spark, medium_dir)
    population = collect_tuples(monthly_df, *SERIES_MONTH_KEYS)
    sample = collect_tuples(rollups.sample_rows(spark, medium_dir), *SERIES_MONTH_KEYS)
    assert len(set(sample)) == 5000 and set(sample) < set(population)
    assert sample == collect_tuples(
        splits.sample_rows(monthly_df.repartition(7)), *SERIES_MONTH_KEYS
    )
    for key_index in range(3):
        sample_counts, population_counts = (
            Counter(key[key_index] for key in keys) for keys in (sample, population)
        )
        assert all(
            abs(sample_counts[x] / 5000 - n / len(population)) < 0.015
            for x, n in population_counts.items()
        )
