"""Streaming ingestion and cleaning of daily sales rows and uploaded files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, lit
from pyspark.sql.streaming import StreamingQuery

from shelfcast.functions.months import month_start
from shelfcast.functions.parsing import parse_date, parse_double
from shelfcast.operators.cleaning import clean_sales, get_rejected_sales
from shelfcast.operators.uploads import (
    build_load_log,
    filter_valid_lines,
    parse_sales_files,
)
from shelfcast.plans.workspace import Workspace
from shelfcast.session import cached
from shelfcast.streaming.sinks import Batch, append_once, on_changes

STREAMED_SALES_TABLE = "streamed_sales"
QUARANTINE_TABLE = "streamed_sales_quarantine"
UPLOADED_SALES_TABLE = "uploaded_sales"
UPLOAD_LOG_TABLE = "upload_log"


def start_cleaning(
    raw_sales_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Append valid daily rows to ``STREAMED_SALES_TABLE`` and the rest to ``QUARANTINE_TABLE``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        append_once(
            workspace.tables, STREAMED_SALES_TABLE, clean_sales(batch_df), batch
        )
        append_once(
            workspace.tables, QUARANTINE_TABLE, get_rejected_sales(batch_df), batch
        )

    return on_changes(
        raw_sales_df,
        process_batch,
        workspace.stream_state(STREAMED_SALES_TABLE),
        interval,
    )


def summarize_cleaning_outcomes(workspace: Workspace) -> DataFrame:
    """Aggregate row counts and sales by month and outcome from the ``start_cleaning`` tables."""
    clean_df = workspace.tables.read(STREAMED_SALES_TABLE).select(
        "date", lit("clean"), "sales"
    )
    rejected_df = workspace.tables.read(QUARANTINE_TABLE).select(
        parse_date(col("date")), "outcome", parse_double(col("sales"))
    )
    return (
        clean_df.union(rejected_df)
        .toDF("date", "outcome", "sales")
        .groupBy(month_start("date").alias("month"), "outcome")
        .agg(count("*").alias("row_count"), F.sum("sales").alias("sales"))
    )


def start_uploads(
    files_df: DataFrame, workspace: Workspace, interval: str | None = None
) -> StreamingQuery:
    """Append valid lines to ``UPLOADED_SALES_TABLE`` and log each upload in ``UPLOAD_LOG_TABLE``."""

    def process_batch(batch_df: DataFrame, batch: Batch) -> None:
        with cached(parse_sales_files(batch_df)) as lines_df:
            append_once(
                workspace.tables,
                UPLOADED_SALES_TABLE,
                filter_valid_lines(lines_df),
                batch,
            )
            append_once(
                workspace.tables,
                UPLOAD_LOG_TABLE,
                build_load_log(batch_df, lines_df),
                batch,
            )

    return on_changes(
        files_df, process_batch, workspace.stream_state(UPLOADED_SALES_TABLE), interval
    )
