"""Clean raw exports into typed tables. Duplicates and null keys are kept unless noted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, coalesce, col, lit, lower, upper, when

from shelfcast.functions.parsing import (
    parse_date,
    parse_double,
    evaluate_once,
    strip,
    parse_long,
)
from shelfcast.operators.timeseries import fill_edges, interpolate_daily
from shelfcast.sources.inputs import Sources

# Lowercase values of ``transferred`` that mean the holiday was moved to another date.
TRANSFERRED_SPELLINGS = ("true", "1", "t")


def add_promotion_columns(sales_df: DataFrame) -> DataFrame:
    """Add ``promo_count`` (``onpromotion`` with nulls as 0) and ``promo_flag``."""
    promo_count = coalesce("onpromotion", lit(0))
    return sales_df.withColumns(
        {"promo_count": promo_count, "promo_flag": (promo_count > 0).cast("int")}
    )


def clean_sales(raw_df: DataFrame) -> DataFrame:
    """Parse daily sales and keep rows with non-negative amounts. Extra columns pass through."""
    valid_df = raw_df.withColumn(
        "sales", evaluate_once(parse_double(col("sales")))
    ).filter(col("sales") >= 0)
    parsed_cols = {
        "date": parse_date(col("date")),
        "onpromotion": parse_long(col("onpromotion")),
    }
    return add_promotion_columns(valid_df.withColumns(parsed_cols))


def classify_sales_amount(raw_amount: Column) -> Column:
    """Return the reason ``clean_sales`` rejects a raw amount, or ``clean`` if it is valid."""
    return (
        when(parse_double(raw_amount) >= 0, "clean")
        .when(raw_amount.isNull(), "missing")
        .when(parse_double(raw_amount).isNull(), "unreadable")
        .otherwise("negative")
    )


def get_rejected_sales(raw_df: DataFrame) -> DataFrame:
    """Return the raw rows that ``clean_sales`` rejects, with the reason in ``outcome``."""
    classified_df = raw_df.withColumn("outcome", classify_sales_amount(col("sales")))
    return classified_df.filter(col("outcome") != "clean")


def clean_stores(raw_df: DataFrame) -> DataFrame:
    """Parse the store table and drop exact duplicates. Conflicting records are all kept."""
    return raw_df.withColumn("cluster", parse_long(col("cluster"))).distinct()


def clean_transactions(raw_df: DataFrame) -> DataFrame:
    """Parse daily transactions and drop rows whose count is missing or unparseable."""
    parsed_df = raw_df.withColumn(
        "transactions", evaluate_once(parse_long(col("transactions")))
    )
    return parsed_df.dropna(subset="transactions").withColumn(
        "date", parse_date(col("date"))
    )


def clean_holidays(raw_df: DataFrame) -> DataFrame:
    """Parse the holiday calendar and normalize ``transferred`` to 0 or 1."""
    is_transferred = lower("transferred").isin(*TRANSFERRED_SPELLINGS)
    return raw_df.withColumns(
        {
            "date": parse_date(col("date")),
            "transferred": when(is_transferred, 1).otherwise(0),
        }
    )


def get_active_holidays(raw_df: DataFrame) -> DataFrame:
    """Return the events that were not transferred, with ``type`` stripped and uppercased."""
    active_df = clean_holidays(raw_df).filter(col("transferred") == 0)
    return active_df.withColumn("type", upper(strip(col("type"))))


def clean_oil(raw_df: DataFrame) -> DataFrame:
    """Parse the oil quotes, keeping rows with a null price."""
    return raw_df.select(
        parse_date(col("date")).alias("date"),
        parse_double(col("dcoilwtico")).alias("oil_price"),
    )


def build_daily_oil_prices(raw_df: DataFrame) -> DataFrame:
    """Interpolate an oil price for every day from the first quote to the last.

    Quotes are averaged per day first, so the window holds at most one row per calendar day.
    """
    daily_quotes_df = (
        clean_oil(raw_df).groupBy("date").agg(avg("oil_price").alias("oil_price"))
    )
    edge_filled_df = fill_edges(daily_quotes_df.dropna(subset="date"), "oil_price")
    return interpolate_daily(edge_filled_df, "oil_price").drop("filled")


def interpolate_daily_transactions(transactions_df: DataFrame) -> DataFrame:
    """Sum transactions per store and day, interpolating gaps within each store's date range."""
    daily_total = F.sum(col("transactions").cast("double")).alias("transactions")
    observed_df = transactions_df.groupBy("store_nbr", "date").agg(daily_total).dropna()
    return interpolate_daily(observed_df, "transactions", ["store_nbr"])


def clean_all(raw_sources: Sources) -> Sources:
    """Clean all five source tables."""
    return Sources(
        sales=clean_sales(raw_sources.sales),
        stores=clean_stores(raw_sources.stores),
        oil=build_daily_oil_prices(raw_sources.oil),
        holidays=get_active_holidays(raw_sources.holidays),
        transactions=clean_transactions(raw_sources.transactions),
    )
