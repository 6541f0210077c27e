"""Regular grids, interpolation, lags and rolling means for many series at once.

Every input has one row per series and time step, so window partition size is bounded by the date
range, regardless of how many daily rows were aggregated.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    add_months,
    coalesce,
    col,
    date_add,
    datediff,
    explode,
    last,
    lead,
    lit,
    posexplode,
    sequence,
    when,
)

from shelfcast.functions.months import month_range
from shelfcast.schemas import HORIZON_MONTHS, LAGS, ROLLING_WINDOW_SIZES, SERIES_KEYS


def build_month_grid(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Return one row per month between each series' first and last month.

    Added months have ``observed`` false, null ``sales`` and 0 in ``sales_filled``. Each row is
    exploded to fill the gap after it, which avoids a join with a calendar table.
    """
    next_month = lead("month").over(Window.partitionBy(*keys).orderBy("month"))
    spans = monthly.withColumn("_until", coalesce(add_months(next_month, -1), "month"))
    is_observed = col("_step") == 0
    steps = posexplode(month_range("month", "_until")).alias("_step", "month")
    return spans.select(*keys, "sales", steps).select(
        *keys,
        "month",
        is_observed.alias("observed"),
        when(is_observed, col("sales")).alias("sales"),
        when(is_observed, col("sales")).otherwise(0.0).alias("sales_filled"),
    )


def build_future_calendar(
    monthly: DataFrame, keys: Sequence[str] = SERIES_KEYS, horizon: int = HORIZON_MONTHS
) -> DataFrame:
    """Return each series' observed months (``horizon`` 0) plus the future months to forecast."""
    is_last = col("month") == F.max("month").over(Window.partitionBy(*keys))
    return (
        monthly.withColumn("_ahead", when(is_last, horizon).otherwise(0))
        .withColumn("horizon", explode(sequence(lit(0), "_ahead")))
        .select(
            *keys,
            add_months("month", "horizon").alias("ds"),
            "horizon",
            when(col("horizon") == 0, col("sales")).alias("y"),
        )
    )


def fill_edges(daily: DataFrame, value_col: str, keys: Sequence[str] = ()) -> DataFrame:
    """Keep non-null days, plus each series' first and last day filled with the nearest value.

    Interpolating the result keeps the series flat before its first and after its last value.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    is_edge = (
        F.lag("date").over(date_window).isNull()
        | lead("date").over(date_window).isNull()
    )
    flagged = daily.withColumns(
        {
            "_anchor": is_edge | col(value_col).isNotNull(),
            value_col: forward_backward_fill(value_col, date_window),
        }
    )
    return flagged.filter("_anchor").drop("_anchor")


def interpolate_daily(
    observations: DataFrame, value_col: str, keys: Sequence[str] = ()
) -> DataFrame:
    """Return one row per day between each series' first and last date.

    Added days are linearly interpolated and flagged as ``filled``.
    """
    date_window = Window.partitionBy(*keys).orderBy("date")
    start_value = col(value_col).cast("double")
    step = col("_step")
    spans = observations.withColumns(
        {
            "_days": coalesce(datediff(lead("date").over(date_window), "date"), lit(1)),
            "_rise": coalesce(
                lead(start_value).over(date_window) - start_value, lit(0.0)
            ),
        }
    )
    return spans.withColumn(
        "_step", explode(sequence(lit(0), col("_days") - 1))
    ).select(
        *keys,
        date_add("date", step).alias("date"),
        (start_value + col("_rise") * step / col("_days")).alias(value_col),
        (step > 0).alias("filled"),
    )


def forward_fill(value_col: str, window: WindowSpec) -> Column:
    """Fill nulls with the last preceding non-null value in the ordered window."""
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return last(value_col, ignorenulls=True).over(running_window)


def forward_backward_fill(value_col: str, window: WindowSpec) -> Column:
    """Apply ``forward_fill``, then backfill leading nulls with the first non-null value."""
    full_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return coalesce(
        forward_fill(value_col, window),
        F.first(value_col, ignorenulls=True).over(full_window),
    )


def lag_columns(
    value_col: str, window: WindowSpec, lags: Sequence[int] = LAGS
) -> dict[str, Column]:
    """Build ``<value_col>_lag_k``, the value k rows back (k months on ``build_month_grid`` output)."""
    return {
        f"{value_col}_lag_{lag}": F.lag(value_col, lag).over(window) for lag in lags
    }


def rolling_columns(
    value_col: str, window: WindowSpec, sizes: Sequence[int] = ROLLING_WINDOW_SIZES
) -> dict[str, Column]:
    """Build ``<value_col>_roll_r``, the mean of the r preceding rows, null if any is missing."""

    def rolling_mean(size: int) -> Column:
        first, *rest = (
            F.lag(value_col, lag).over(window) for lag in range(size, 0, -1)
        )
        return sum(rest, first) / size

    return {f"{value_col}_roll_{size}": rolling_mean(size) for size in sizes}
