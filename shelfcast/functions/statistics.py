"""Aggregate expressions for error metrics and correlations."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    count,
    count_if,
    covar_pop,
    signum,
    sqrt,
    stddev_pop,
    try_divide,
    when,
)

# Correlations below this magnitude are treated as floating-point noise.
_NEGLIGIBLE_CORRELATION = 1e-9


def rmse(actual: Column, predicted: Column) -> Column:
    """Compute the root mean squared error over rows where both values are non-null."""
    return sqrt(avg(F.pow(actual - predicted, 2)))


def error_summary(actual: Column, predicted: Column) -> list[Column]:
    """Return ``scored_rows``, ``skipped_rows`` and ``rmse`` so missing predictions are reported."""
    error = actual - predicted
    return [
        count(error).alias("scored_rows"),
        count_if(error.isNull()).alias("skipped_rows"),
        rmse(actual, predicted).alias("rmse"),
    ]


def pearson_corr(x: Column, y: Column) -> Column:
    """Compute the Pearson correlation over non-null pairs, or null if either column is constant.

    The built-in ``corr`` fails on a constant column under ANSI mode.
    """
    x, y = when(y.isNotNull(), x), when(x.isNotNull(), y)
    r = try_divide(covar_pop(x, y), stddev_pop(x) * stddev_pop(y))
    clamped = when(F.abs(r) < _NEGLIGIBLE_CORRELATION, 0.0).when(
        F.abs(r) > 1, signum(r)
    )
    return when((F.min(x) < F.max(x)) & (F.min(y) < F.max(y)), clamped.otherwise(r))
