"""Queries for cleaned source tables and data quality checks on the raw inputs."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import cleaning, quality, uploads
from shelfcast.sources.inputs import Sources, read_input, read_sources


def clean_tables(spark: SparkSession, data_dir: str) -> Sources:
    """Read and clean all five source tables."""
    return cleaning.clean_all(read_sources(spark, data_dir))


def clean_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed daily sales that have a valid amount, with promotion count and flag."""
    return cleaning.clean_sales(read_input(spark, data_dir, "daily_sales"))


def clean_stores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the typed, deduplicated stores table."""
    return cleaning.clean_stores(read_input(spark, data_dir, "stores"))


def clean_transactions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed daily transaction counts."""
    return cleaning.clean_transactions(
        read_input(spark, data_dir, "daily_transactions")
    )


def clean_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the full typed holiday calendar, with transferred events flagged."""
    return cleaning.clean_holidays(read_input(spark, data_dir, "holiday_events"))


def active_holidays(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the holidays and events that were not transferred to another date."""
    return cleaning.get_active_holidays(read_input(spark, data_dir, "holiday_events"))


def clean_oil(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return typed oil quotes without gap filling."""
    return cleaning.clean_oil(read_input(spark, data_dir, "oil_quotes"))


def oil_daily(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a gap-filled oil price for every calendar day."""
    return cleaning.build_daily_oil_prices(read_input(spark, data_dir, "oil_quotes"))


def transactions_daily_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a transaction count for every store and day, interpolating missing values."""
    return cleaning.interpolate_daily_transactions(clean_transactions(spark, data_dir))


def parse_sales_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse uploaded CSV files into typed rows, flagging malformed lines."""
    return uploads.parse_sales_files(read_input(spark, data_dir, "sales_files"))


def source_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the raw rows that violate each cleaning rule, per source."""
    return quality.build_quality_report(read_sources(spark, data_dir))


def repeated_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find duplicate keys in each source, whether their rows are identical or conflicting."""
    return quality.find_duplicate_keys(read_sources(spark, data_dir))
