"""Min-max scaling of scalar columns."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, coalesce, col, lit

Ranges = Mapping[str, Sequence[float]]


def compute_value_ranges(df: DataFrame, columns: Sequence[str]) -> Ranges:
    """Return the min and max of each column, or 0 and 0 if it has no non-null values."""

    def min_max(name: str) -> Column:
        bounds = (
            coalesce(agg_fn(name).cast("double"), lit(0.0)) for agg_fn in (F.min, F.max)
        )
        return array(*bounds).alias(name)

    return df.agg(*map(min_max, columns)).first().asDict()


def scaled_columns(ranges: Ranges) -> dict[str, Column]:
    """Build expressions scaling each column to [0, 1]. Constants map to 0, not MLlib's 0.5."""
    return {
        name: (col(name) - low) / (high - low or 1.0)
        for name, (low, high) in ranges.items()
    }


def minmax_scale(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Scale each column by its own min and max. The input is scanned twice."""
    return df.withColumns(scaled_columns(compute_value_ranges(df, columns)))
