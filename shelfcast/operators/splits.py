"""Train/validation splits and sampling of monthly rows."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import add_months, col, lit, when, xxhash64

from shelfcast.operators.monthly import filter_valid_series_rows
from shelfcast.operators.ordering import add_row_numbers
from shelfcast.operators.timeseries import build_month_grid
from shelfcast.schemas import HORIZON_MONTHS, SERIES_MONTH_KEYS
from shelfcast.sources.scratch import materialize


def _split_label(is_train: Column) -> Column:
    return when(is_train, "train").otherwise("validation")


def get_train_validation(df: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Return the training and validation sets of a DataFrame with a ``split`` column."""
    return df.filter(col("split") == "train"), df.filter(col("split") == "validation")


def positional_split(
    df: DataFrame, train_percent: int = 80, order_by: Sequence[str] = SERIES_MONTH_KEYS
) -> DataFrame:
    """Add ``position`` and ``split``. By default the highest-numbered stores are held out."""
    is_train = col("position") * 100 <= col("total_rows") * train_percent
    return (
        add_row_numbers(df, order_by)
        .withColumn("split", _split_label(is_train))
        .drop("total_rows")
    )


def time_holdout(df: DataFrame, months: int = HORIZON_MONTHS) -> DataFrame:
    """Add ``cutoff`` and ``split``, holding out the table's last ``months`` for validation.

    Rows with a null month are dropped. The input is scanned twice, so it should be materialized.
    """
    cutoff = df.agg(add_months(F.max("month"), -months)).scalar()
    with_cutoff = df.filter(col("month").isNotNull()).withColumn("cutoff", cutoff)
    return with_cutoff.withColumn("split", _split_label(col("month") <= col("cutoff")))


def sample_rows(
    df: DataFrame,
    size: int = 5000,
    seed: int = 42,
    keys: Sequence[str] = SERIES_MONTH_KEYS,
) -> DataFrame:
    """Return a uniform sample without replacement, determined only by the keys and the seed.

    Takes the ``size`` rows with the smallest hash, so each task keeps only that many.
    """
    return df.orderBy(xxhash64(lit(seed), *keys), *keys).limit(size)


def select_first_series(monthly: DataFrame, store: int = 1) -> DataFrame:
    """Return the store's first family as a regular monthly series, filling gaps with 0."""
    store_sales = materialize(
        filter_valid_series_rows(monthly).filter(col("store_nbr") == store)
    )
    first_series = store_sales.filter(
        col("family") == store_sales.agg(F.min("family")).scalar()
    )
    return build_month_grid(first_series).select(
        *SERIES_MONTH_KEYS, col("sales_filled").alias("sales")
    )
