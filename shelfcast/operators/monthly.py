"""Monthly rollups of the cleaned tables and the joins between them.

Every table is aggregated to months before any join, so daily rows are never shuffled. Map-side
partial aggregation combines them as they are read, even if the data is skewed toward one store.
"""

from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, count, try_sum

from shelfcast.functions.months import month_start
from shelfcast.operators.ordering import asc_nulls_last
from shelfcast.schemas import (
    CONTEXT_COLUMNS,
    SERIES_KEYS,
    SERIES_MONTH_KEYS,
    STORE_ATTRIBUTES,
)
from shelfcast.sources.inputs import Sources


class Rollups(NamedTuple):
    """The four monthly aggregate tables."""

    sales: DataFrame
    oil: DataFrame
    holidays: DataFrame
    transactions: DataFrame


def _month() -> Column:
    return month_start("date").alias("month")


def aggregate_monthly_sales(sales_df: DataFrame) -> DataFrame:
    """Sum units sold per store, family and month. Null keys form their own groups."""
    return sales_df.groupBy(*SERIES_KEYS, _month()).agg(F.sum("sales").alias("sales"))


def monthly_promotions(sales_df: DataFrame) -> DataFrame:
    """Aggregate like ``aggregate_monthly_sales``, adding row counts and promotion totals."""
    return sales_df.groupBy(*SERIES_KEYS, _month()).agg(
        F.sum("sales").alias("sales"),
        count("*").alias("row_count"),
        try_sum("promo_count").alias("promo_count_sum"),
        (avg("promo_count") > 0).cast("int").alias("promo_flag_any"),
    )


def aggregate_monthly_oil(oil_df: DataFrame) -> DataFrame:
    """Compute the mean daily oil price and the number of days covered per month."""
    return oil_df.groupBy(_month()).agg(
        avg("oil_price").alias("oil_price"), count("*").alias("day_count")
    )


def aggregate_monthly_holidays(holidays_df: DataFrame) -> DataFrame:
    """Count events per month across all types and locales. Same-day events count separately."""
    return holidays_df.groupBy(_month()).agg(count("*").alias("holiday_count"))


def monthly_transactions(transactions_df: DataFrame) -> DataFrame:
    """Sum transactions per store and month. As with other integers, 64-bit overflow gives null."""
    by_store_month = transactions_df.groupBy("store_nbr", _month())
    return by_store_month.agg(try_sum("transactions").alias("transactions"))


def build_rollups(cleaned_sources: Sources) -> Rollups:
    """Build all four monthly aggregate tables."""
    return Rollups(
        sales=aggregate_monthly_sales(cleaned_sources.sales),
        oil=aggregate_monthly_oil(cleaned_sources.oil),
        holidays=aggregate_monthly_holidays(cleaned_sources.holidays),
        transactions=monthly_transactions(cleaned_sources.transactions),
    )


def filter_valid_series_rows(monthly_df: DataFrame) -> DataFrame:
    """Keep rows whose store, family, month and sales are all non-null.

    Including the aggregated column prevents predicate pushdown below the rollup, which would parse
    each date a second time.
    """
    return monthly_df.dropna(subset=[*SERIES_MONTH_KEYS, "sales"])


def aggregate_monthly_total(
    monthly_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Sum sales (``y``) per month (``ds``) across series, optionally grouped by ``keys``."""
    return (
        monthly_df.groupBy(*keys, col("month").alias("ds"))
        .agg(F.sum("sales").alias("y"), count("*").alias("row_count"))
        .dropna(subset=["ds", "y"])
    )


def deduplicate_stores(stores_df: DataFrame) -> DataFrame:
    """Keep the first record for each store, ordered by city, state, type and cluster."""
    sort_order = asc_nulls_last(["city", "state", "type", "cluster"])
    row_number = F.row_number().over(
        Window.partitionBy("store_nbr").orderBy(*sort_order)
    )
    ranked_df = stores_df.dropna(subset="store_nbr").withColumn("_choice", row_number)
    return ranked_df.filter(col("_choice") == 1).drop("_choice")


def join_stores(df: DataFrame, stores_df: DataFrame) -> DataFrame:
    """Left-join the store attributes. Duplicate store records fan out the matching rows."""
    renamed_df = stores_df.withColumnRenamed("type", "store_type")
    return df.join(
        renamed_df.select("store_nbr", *STORE_ATTRIBUTES), "store_nbr", "left"
    )


def join_monthly_value(
    df: DataFrame, lookup_df: DataFrame, value_col: str
) -> DataFrame:
    """Left-join ``value_col`` from a lookup table with one row per month.

    Dates lie in the years 1 to 9999, so the lookup has under 120,000 rows and is safe to broadcast.
    """
    return df.join(broadcast(lookup_df.select("month", value_col)), "month", "left")


def join_monthly_context(rollups: Rollups) -> DataFrame:
    """Join monthly sales with store transactions, oil prices and holiday counts.

    Transactions grow with the number of stores, so Spark picks their join strategy from size
    statistics.
    """
    df = rollups.sales.join(rollups.transactions, ["store_nbr", "month"], "left")
    df = join_monthly_value(df, rollups.oil, "oil_price")
    return join_monthly_value(df, rollups.holidays, "holiday_count")


def build_monthly_context(rollups: Rollups, stores_df: DataFrame) -> DataFrame:
    """Join all five sources without filling nulls."""
    return join_stores(join_monthly_context(rollups), stores_df).select(
        *CONTEXT_COLUMNS
    )
