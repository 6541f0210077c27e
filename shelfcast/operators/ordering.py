"""Row numbers, running totals and forward fills over a globally ordered table.

An unpartitioned window would send every row to one task. These operators range-partition the data,
compute within each partition, and combine the results using one summary row per partition.
The partitions are materialized first, because Spark resamples the range bounds in every plan.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc_nulls_first,
    first,
    isnotnull,
    isnull,
    last,
    max_by,
    min_by,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    struct,
    when,
)

from shelfcast.sources.scratch import materialize

_PARTITION_ID_COL = "_slice"


def asc_nulls_last(columns: Sequence[str]) -> list[Column]:
    """Return the project's standard sort order: ascending, strings by code point, nulls last."""
    return [F.asc_nulls_last(column) for column in columns]


def _sort_key(columns: Sequence[str]) -> Column:
    """Return a struct that sorts like ``asc_nulls_last``, for use in ``min_by`` and ``max_by``."""
    return struct(
        *(field for column in columns for field in (isnull(column), col(column)))
    )


def _range_partition(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    partitioned_df = df.repartitionByRange(*asc_nulls_last(order_cols))
    return materialize(
        partitioned_df.withColumn(_PARTITION_ID_COL, spark_partition_id())
    )


def add_row_numbers(df: DataFrame, order_cols: Sequence[str]) -> DataFrame:
    """Add a 1-based ``position`` in the given order and ``total_rows``. Materializes the rows."""
    sorted_df = df.repartitionByRange(*asc_nulls_last(order_cols)).sortWithinPartitions(
        *asc_nulls_last(order_cols)
    )
    return add_presorted_row_numbers(sorted_df, spark_partition_id())


def add_presorted_row_numbers(df: DataFrame, partition_key: Column) -> DataFrame:
    """Like ``add_row_numbers``, for rows already emitted in order by one task per partition key."""
    id_cols = {
        _PARTITION_ID_COL: partition_key,
        "_serial": monotonically_increasing_id(),
    }
    partitioned_df = materialize(df.withColumns(id_cols))
    sizes_df = partitioned_df.groupBy(_PARTITION_ID_COL).agg(
        F.count("*").alias("size"), F.max("_serial").alias("last")
    )
    offsets_df = sizes_df.select(
        _PARTITION_ID_COL,
        (F.sum("size").over(Window.orderBy(_PARTITION_ID_COL)) - col("last")).alias(
            "_shift"
        ),
        F.sum("size").over(Window.partitionBy()).alias("total_rows"),
    )
    position = (col("_serial") + col("_shift")).alias("position")
    joined_df = partitioned_df.join(
        broadcast(materialize(offsets_df)), _PARTITION_ID_COL
    )
    return joined_df.select(*df.columns, position, "total_rows")


def running_total(
    df: DataFrame, group_col: str, order_col: str, weight_col: str
) -> DataFrame:
    """Add the ``running_total`` and ``group_total`` of ``weight_col``, for groups of any size."""
    partitioned_df = _range_partition(df, [group_col, order_col])
    group_window = Window.partitionBy(group_col)
    subtotals_df = partitioned_df.groupBy(_PARTITION_ID_COL, group_col).agg(
        F.sum(weight_col).alias("subtotal")
    )
    offsets_df = subtotals_df.select(
        struct(_PARTITION_ID_COL, group_col).alias("_piece"),
        (
            F.sum("subtotal").over(group_window.orderBy(_PARTITION_ID_COL))
            - col("subtotal")
        ).alias("_before"),
        F.sum("subtotal").over(group_window).alias("group_total"),
    )
    local_running_total = F.sum(weight_col).over(
        Window.partitionBy("_piece").orderBy(*asc_nulls_last([order_col]))
    )
    return (
        partitioned_df.withColumn("_piece", struct(_PARTITION_ID_COL, group_col))
        .join(offsets_df, "_piece")
        .select(
            *df.columns,
            (col("_before") + local_running_total).alias("running_total"),
            "group_total"
        )
    )


def add_previous_non_null(
    df: DataFrame, order_cols: Sequence[str], value: str, initial: str, name: str
) -> DataFrame:
    """Add the last non-null ``value`` from strictly preceding rows as column ``name``.

    Rows with no such value fall back to the first non-null ``initial`` in the whole table.
    """
    partitioned_df = _range_partition(df, order_cols)
    sort_key = _sort_key(order_cols)
    boundaries_df = partitioned_df.groupBy(_PARTITION_ID_COL).agg(
        max_by(value, when(isnotnull(value), sort_key)).alias("_last"),
        min_by(initial, when(isnotnull(initial), sort_key)).alias("_first"),
    )

    def previous_non_null(column: str, window: WindowSpec) -> Column:
        preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
        return last(column, ignorenulls=True).over(preceding_window)

    summary_window = Window.orderBy(_PARTITION_ID_COL)
    unbounded_window = summary_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    global_first = first("_first", ignorenulls=True).over(unbounded_window)
    fallback = coalesce(previous_non_null("_last", summary_window), global_first)
    fallbacks_df = boundaries_df.select(_PARTITION_ID_COL, fallback.alias("_carried"))
    local_previous = previous_non_null(
        value,
        Window.partitionBy(_PARTITION_ID_COL).orderBy(*asc_nulls_last(order_cols)),
    )
    joined_df = partitioned_df.withColumn(name, local_previous).join(
        broadcast(fallbacks_df), _PARTITION_ID_COL
    )
    return joined_df.select(*df.columns, coalesce(name, "_carried").alias(name))


def take_first_rows(
    df: DataFrame, order_cols: Sequence[str], count: int, name: str
) -> DataFrame:
    """Return the first ``count`` rows, numbered from 1 in column ``name``."""
    return _add_row_numbers_single_partition(
        df.orderBy(*asc_nulls_last(order_cols)).limit(count), order_cols, name
    )


def take_last_rows(
    df: DataFrame, order_cols: Sequence[str], count: int, name: str
) -> DataFrame:
    """Return the last ``count`` rows, numbered from 1 in ascending order in column ``name``."""
    return _add_row_numbers_single_partition(
        df.orderBy(*map(desc_nulls_first, order_cols)).limit(count), order_cols, name
    )


def _add_row_numbers_single_partition(
    small_df: DataFrame, order_cols: Sequence[str], name: str
) -> DataFrame:
    return small_df.select(
        row_number().over(Window.orderBy(*asc_nulls_last(order_cols))).alias(name), "*"
    )
