"""Exploratory analysis queries for charting trends, seasonality, promotions and correlations."""

from pyspark.sql import DataFrame, SparkSession

from shelfcast.operators import distributions, features, monthly, profiling, promotions
from shelfcast.queries.features import feature_table, model_rows
from shelfcast.queries.inputs import clean_sales, clean_tables
from shelfcast.queries.rollups import monthly_sales, sample_rows
from shelfcast.sources.scratch import materialize


def sales_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the clean daily row count and the share of rows with zero sales."""
    return profiling.sales_summary(clean_sales(spark, data_dir))


def month_end_totals(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return total chain sales per calendar month, labelled by month-end date."""
    return profiling.month_end_totals(clean_sales(spark, data_dir))


def active_series_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return approximate distinct counts of the stores and series with sales in each month."""
    return profiling.active_series(clean_sales(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the length, completeness and recency of each series."""
    return profiling.series_coverage(materialize(monthly_sales(spark, data_dir)))


def promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean daily sales with and without promotion."""
    return promotions.promo_effect(clean_sales(spark, data_dir))


def promo_lift_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each series' promotion lift, the ratio of promoted to non-promoted sales."""
    return promotions.promo_lift_by_series(clean_sales(spark, data_dir))


def monthly_promo_effect(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare mean sales of complete monthly rows with and without any promotion."""
    sources = clean_tables(spark, data_dir)
    # One scan of the daily table gives both the sales and the promotion totals.
    totals = materialize(monthly.monthly_promotions(sources.sales))
    rollups = monthly.build_rollups(sources)
    rollups = rollups._replace(sales=totals, oil=materialize(rollups.oil))
    complete_rows = features.select_model_rows(
        features.build_monthly_features(rollups, sources.stores)
    )
    return promotions.monthly_promo_effect(complete_rows, totals)


def seasonality_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact box plot statistics of monthly sales for each month of the year."""
    return distributions.seasonality_box(monthly_sales(spark, data_dir))


def sampled_seasonality_box(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute ``seasonality_box`` on ``sample_rows``, to match a chart that plots that sample."""
    return distributions.seasonality_box(sample_rows(spark, data_dir))


def daily_sales_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute approximate quartiles of daily sales per family and month of the year."""
    return distributions.daily_sales_quartiles(clean_sales(spark, data_dir))


def monthly_mean_trend(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean sales across series for each month, with a 95% confidence interval."""
    return distributions.mean_trend(model_rows(spark, data_dir))


def correlation_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the correlations between sales, oil price and holiday count."""
    return profiling.correlation_matrix(model_rows(spark, data_dir))


def series_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Correlate each series' sales with oil price, holidays and store traffic."""
    return profiling.series_correlations(feature_table(spark, data_dir))
