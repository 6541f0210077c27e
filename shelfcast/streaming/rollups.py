"""Monthly aggregates and derived metrics, updated incrementally as daily rows arrive.

Spark keeps the running sums in streaming state and emits those that changed. They are totals,
not deltas, so writing a micro-batch is idempotent.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, sqrt, try_divide, try_sum, when
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.months import month_start
from shelfcast.operators.cleaning import clean_sales, clean_transactions
from shelfcast.operators.features import add_history_features
from shelfcast.operators.monthly import (
    filter_valid_series_rows,
    monthly_promotions,
    aggregate_monthly_sales,
)
from shelfcast.operators.next_month import next_month_lags
from shelfcast.plans.workspace import Workspace
from shelfcast.schemas import SERIES_KEYS, SERIES_MONTH_KEYS
from shelfcast.sources.store import (
    Partitioning,
    TableStore,
    partition_by_hash,
    partition_by_month,
    partition_by_year,
)
from shelfcast.streaming.sinks import Batch, on_changes

MONTHLY_SALES_TABLE = "live_monthly_sales"
SERIES_LAGS_TABLE = "live_series_lags"
SALES_PER_TRANSACTION_TABLE = "live_sales_per_transaction"
NAIVE_ERROR_TABLE = "live_naive_error"

# A batch reads and rewrites only its series' buckets. The count is fixed at table creation.
SERIES_BUCKETS = 16

_MONTH_PARTITIONING = partition_by_month("month")


def start_monthly_sales(
    raw_sales_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Upsert sales and promotion totals per store, family and month into ``MONTHLY_SALES_TABLE``."""

    def upsert_batch(updates_df: DataFrame, _batch: Batch) -> None:
        workspace.tables.upsert(
            MONTHLY_SALES_TABLE, updates_df, SERIES_MONTH_KEYS, _MONTH_PARTITIONING
        )

    totals_df = monthly_promotions(clean_sales(raw_sales_df))
    return on_changes(
        totals_df, upsert_batch, workspace.stream_state(MONTHLY_SALES_TABLE), interval
    )


def _partition_by_series(buckets: int) -> Partitioning:
    return partition_by_hash(", ".join(SERIES_KEYS), buckets)


def _read_buckets(tables: TableStore, name: str, updates_df: DataFrame) -> DataFrame:
    """Read only the buckets that contain the updated series."""
    return tables.read(name, tables.partitions_of(name, updates_df))


def _apply_series_changes(
    tables: TableStore, job_name: str, updates_df: DataFrame, buckets: int
) -> DataFrame:
    """Upsert into the job's own monthly totals and return the full history of the updated series."""
    tables.upsert(
        f"{job_name}_sums", updates_df, SERIES_MONTH_KEYS, _partition_by_series(buckets)
    )
    return _read_buckets(tables, f"{job_name}_sums", updates_df).join(
        updates_df, list(SERIES_KEYS), "semi"
    )


def start_series_lags(
    raw_sales_df: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
    buckets: int = SERIES_BUCKETS,
) -> StreamingQuery:
    """Upsert each series' next-month lags and rolling means into ``SERIES_LAGS_TABLE``."""

    def upsert_batch(updates_df: DataFrame, _batch: Batch) -> None:
        lags_df = next_month_lags(
            _apply_series_changes(
                workspace.tables, SERIES_LAGS_TABLE, updates_df, buckets
            )
        )
        workspace.tables.upsert(
            SERIES_LAGS_TABLE, lags_df, SERIES_KEYS, _partition_by_series(buckets)
        )

    totals_df = filter_valid_series_rows(
        aggregate_monthly_sales(clean_sales(raw_sales_df))
    )
    return on_changes(
        totals_df, upsert_batch, workspace.stream_state(SERIES_LAGS_TABLE), interval
    )


def start_sales_per_transaction(
    raw_sales_df: DataFrame,
    raw_transactions_df: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
) -> StreamingQuery:
    """Upsert each store's monthly units per transaction into ``SALES_PER_TRANSACTION_TABLE``.

    The streams are unioned into one aggregation. Unlike a stream-stream join, this keeps no daily
    rows in state, and either stream may lag the other by any amount.
    """

    def upsert_batch(updates_df: DataFrame, _batch: Batch) -> None:
        ratio = when(col("transactions") > 0, col("sales") / col("transactions"))
        ratios_df = updates_df.withColumn("sales_per_transaction", ratio)
        workspace.tables.upsert(
            SALES_PER_TRANSACTION_TABLE,
            ratios_df,
            ["store_nbr", "month"],
            _MONTH_PARTITIONING,
        )

    totals_df = (
        clean_sales(raw_sales_df)
        .unionByName(clean_transactions(raw_transactions_df), allowMissingColumns=True)
        .groupBy("store_nbr", month_start("date").alias("month"))
        .agg(
            F.sum("sales").alias("sales"), try_sum("transactions").alias("transactions")
        )
        .dropna(subset=["store_nbr", "month", "sales"])
    )
    return on_changes(
        totals_df,
        upsert_batch,
        workspace.stream_state(SALES_PER_TRANSACTION_TABLE),
        interval,
    )


def start_naive_error(
    raw_sales_df: DataFrame,
    workspace: Workspace,
    interval: str | None = None,
    buckets: int = SERIES_BUCKETS,
) -> StreamingQuery:
    """Upsert the seasonal naive forecast's RMSE per family and month into ``NAIVE_ERROR_TABLE``.

    An updated month can affect the predictions for every later month of its series. Each batch
    therefore recomputes the squared errors of the updated series, then their bucket subtotals,
    and finally, from all subtotals, each family's RMSE from its earliest updated month onward.
    """
    tables = workspace.tables
    squared_errors_table = f"{NAIVE_ERROR_TABLE}_squares"
    subtotals_table = f"{NAIVE_ERROR_TABLE}_buckets"

    def upsert_batch(updates_df: DataFrame, _batch: Batch) -> None:
        lags_df = add_history_features(
            _apply_series_changes(tables, NAIVE_ERROR_TABLE, updates_df, buckets)
        )
        squared_error = F.pow(col("sales") - col("sales_lag_12"), 2).alias("square")
        tables.upsert(
            squared_errors_table,
            lags_df.select(*SERIES_MONTH_KEYS, squared_error),
            SERIES_KEYS,
            _partition_by_series(buckets),
        )

        bucket = expr(tables.partitioning(squared_errors_table).expression).alias(
            "bucket"
        )
        grouped = _read_buckets(tables, squared_errors_table, updates_df).groupBy(
            bucket, "family", "month"
        )
        count_exprs = count("square").alias("scored"), count("*").alias("rows")
        subtotals_df = grouped.agg(*count_exprs, F.sum("square").alias("squares"))
        tables.upsert(
            subtotals_table,
            subtotals_df,
            ["bucket", "family", "month"],
            Partitioning("bucket"),
        )

        earliest_month_df = updates_df.groupBy("family").agg(
            F.min("month").alias("since")
        )
        affected_df = (
            tables.read(subtotals_table)
            .join(earliest_month_df, "family")
            .filter("month >= since")
        )
        errors_df = affected_df.groupBy("family", "month").agg(
            F.sum("scored").alias("scored_rows"),
            (F.sum("rows") - F.sum("scored")).alias("skipped_rows"),
            sqrt(try_divide(F.sum("squares"), F.sum("scored"))).alias("rmse"),
        )
        tables.upsert(
            NAIVE_ERROR_TABLE,
            errors_df,
            ["family", "month"],
            partition_by_year("month"),
        )

    totals_df = filter_valid_series_rows(
        aggregate_monthly_sales(clean_sales(raw_sales_df))
    )
    return on_changes(
        totals_df, upsert_batch, workspace.stream_state(NAIVE_ERROR_TABLE), interval
    )
