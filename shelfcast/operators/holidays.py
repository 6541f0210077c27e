"""Match holidays to stores by locale."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_count,
    bit_or,
    col,
    count,
    expr,
    lit,
    lower,
    trim,
    when,
)

from shelfcast.functions.months import month_start
from shelfcast.operators.monthly import deduplicate_stores, join_stores

# Maps each locale to the store column its events join on. National events apply to all stores.
_LOCALE_COLUMNS = {"national": None, "regional": "state", "local": "city"}


def _normalize_text(col_name: str) -> Column:
    return lower(trim(col_name))


def count_store_holidays(
    monthly_df: DataFrame, stores_df: DataFrame, holidays_df: DataFrame
) -> DataFrame:
    """Count the national, regional and local events for each store and month with sales data.

    Events are pre-aggregated to a count and a bitmask of days per location and month. Each join is
    then many-to-one, even if stores and events are both heavily skewed toward one city.
    """
    locale = _normalize_text("locale")
    location = when(locale == "national", "").otherwise(_normalize_text("locale_name"))
    events_df = holidays_df.groupBy(
        month_start("date").alias("month"),
        locale.alias("locale"),
        location.alias("place"),
    ).agg(
        count("*").alias("events"),
        bit_or(expr("shiftleft(1L, dayofmonth(date))")).alias("days"),
    )
    store_months_df = (
        monthly_df.select("store_nbr", "month", "sales")
        .dropna()
        .drop("sales")
        .distinct()
    )
    df = join_stores(store_months_df, deduplicate_stores(stores_df)).withColumn(
        "all_days", lit(0)
    )
    for locale_type, store_col in _LOCALE_COLUMNS.items():
        df = (
            df.withColumn("place", _normalize_text(store_col) if store_col else lit(""))
            .join(
                events_df.filter(col("locale") == locale_type),
                ["month", "place"],
                "left",
            )
            .fillna(0, ["events", "days"])
            .withColumn("all_days", col("all_days").bitwiseOR(col("days")))
            .withColumnRenamed("events", f"{locale_type}_count")
            .drop("locale", "days")
        )
    count_cols = [f"{locale_type}_count" for locale_type in _LOCALE_COLUMNS]
    holiday_days = bit_count("all_days").cast("bigint").alias("holiday_days")
    return df.select("store_nbr", "month", *count_cols, holiday_days)
