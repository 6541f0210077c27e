"""Build the monthly feature table shared by all models and select model inputs from it."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql.functions import (
    asc_nulls_last,
    coalesce,
    col,
    max_by,
    min_by,
    month,
    struct,
    when,
    xxhash64,
    year,
)

from shelfcast.operators.monthly import (
    Rollups,
    filter_valid_series_rows,
    deduplicate_stores,
    join_monthly_context,
    join_monthly_value,
    join_stores,
)
from shelfcast.operators.ordering import add_previous_non_null
from shelfcast.operators.timeseries import (
    lag_columns,
    forward_fill,
    build_month_grid,
    forward_backward_fill,
    rolling_columns,
)
from shelfcast.schemas import FEATURE_COLUMNS, LABEL, SERIES_KEYS, SERIES_MONTH_KEYS


def series_key() -> Column:
    """Return store and family as a struct join key, which is null-safe like a grouping key."""
    return struct(*SERIES_KEYS).alias("series")


def _history_columns(series_window: WindowSpec) -> dict[str, Column]:
    """Return lag and rolling mean columns, which are null if the store or family is null."""
    has_series_keys = col("store_nbr").isNotNull() & col("family").isNotNull()
    columns = {
        **lag_columns(LABEL, series_window),
        **rolling_columns(LABEL, series_window),
    }
    return {name: when(has_series_keys, column) for name, column in columns.items()}


def add_history_features(monthly_df: DataFrame) -> DataFrame:
    """Add row-based lags and rolling means. A null month sorts last within its series."""
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy(asc_nulls_last("month"))
    return monthly_df.withColumns(_history_columns(series_window))


def add_calendar_features(df: DataFrame) -> DataFrame:
    """Add ``month_of_year`` and ``year``."""
    return df.withColumns({"month_of_year": month("month"), "year": year("month")})


def get_initial_oil_prices(rollups: Rollups, across_series: bool = True) -> DataFrame:
    """Return the initial oil price of each ``series``, with its source series in ``lent_by``.

    Oil prices are forward-filled across the whole table in store, family and month order. A series
    that starts before the first quote therefore inherits the last price of the preceding series,
    falling back to the first price in the table. Only this one row per series needs a global sort.
    If ``across_series`` is false, each series uses its own first price.
    """
    priced_df = join_monthly_value(rollups.sales, rollups.oil, "oil_price")
    priced_month = when(col("oil_price").isNotNull(), col("month"))
    first_last_df = priced_df.groupBy(*SERIES_KEYS).agg(
        min_by("oil_price", priced_month).alias("first"),
        max_by("oil_price", priced_month).alias("last"),
    )

    def price_with_source(price_col: str) -> Column:
        price_struct = struct(
            col(price_col).alias("opening_price"), series_key().alias("lent_by")
        )
        return when(col(price_col).isNotNull(), price_struct)

    if not across_series:
        return first_last_df.select(
            series_key(), price_with_source("first").alias("own")
        ).select("series", "own.*")
    candidates_df = first_last_df.withColumns(
        {name: price_with_source(name) for name in ("first", "last")}
    )
    filled_df = add_previous_non_null(
        candidates_df, SERIES_KEYS, value="last", initial="first", name="opening"
    )
    return filled_df.select(series_key(), "opening.*")


def build_monthly_features(
    rollups: Rollups, stores_df: DataFrame, initial_prices_df: DataFrame | None = None
) -> DataFrame:
    """Build the 20-column feature table with one row per store, family and month.

    Pass a subset of ``get_initial_oil_prices`` as ``initial_prices_df`` to build only those series.
    Monthly sales are read twice, so they should be materialized.
    """
    if initial_prices_df is None:
        initial_prices_df = get_initial_oil_prices(rollups)
    # Join stores at the series grain, so monthly rows stay narrow until their last shuffle, which
    # the series join and the window share. Both sort by the series hash first, since Spark
    # compares numbers much faster than structs.
    series_hash = xxhash64("series").alias("_hash")
    join_keys = ["_hash", "series"]
    series_df = initial_prices_df.select(
        series_hash, "series", "series.store_nbr", "opening_price"
    )
    series_attributes_df = join_stores(series_df, deduplicate_stores(stores_df)).drop(
        "store_nbr"
    )
    df = join_monthly_context(rollups).select("*", series_key())
    df = df.select("*", series_hash).join(series_attributes_df, join_keys)
    series_window = Window.partitionBy(*join_keys).orderBy(asc_nulls_last("month"))
    oil_price = coalesce(forward_fill("oil_price", series_window), "opening_price")
    df = df.withColumns({"oil_price": oil_price, **_history_columns(series_window)})
    return (
        add_calendar_features(df)
        .fillna(0, ["holiday_count", "transactions"])
        .select(*FEATURE_COLUMNS)
    )


def build_calendar_lag_features(monthly_df: DataFrame, oil_df: DataFrame) -> DataFrame:
    """Build calendar-month lags and means independently per series, with missing months as 0."""
    grid_df = build_month_grid(filter_valid_series_rows(monthly_df)).select(
        *SERIES_MONTH_KEYS, col("sales_filled").alias(LABEL)
    )
    series_window = Window.partitionBy(*SERIES_KEYS).orderBy("month")
    history_cols = _history_columns(series_window)
    return join_monthly_value(grid_df, oil_df, "oil_price").select(
        *grid_df.columns,
        forward_backward_fill("oil_price", series_window).alias("oil_price"),
        *(column.alias(name) for name, column in history_cols.items()),
    )


def get_input_columns(
    columns: Sequence[str],
    substrings: Sequence[str] = ("_lag_", "_roll_"),
    exact_names: Sequence[str] = ("oil_price", "holiday_count", "month_of_year"),
) -> list[str]:
    """Return the model input columns among ``columns``, preserving their order."""
    return [
        name
        for name in columns
        if name in exact_names or any(substring in name for substring in substrings)
    ]


def drop_incomplete_rows(
    features_df: DataFrame, required_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Drop rows with a missing value in any of ``required_cols``."""
    return features_df.dropna(subset=list(required_cols))


def select_model_rows(
    features_df: DataFrame, required_cols: Sequence[str] = FEATURE_COLUMNS
) -> DataFrame:
    """Drop incomplete rows and select the key, label and model input columns."""
    input_cols = get_input_columns(features_df.columns)
    return drop_incomplete_rows(features_df, required_cols).select(
        *SERIES_MONTH_KEYS, LABEL, *input_cols
    )
