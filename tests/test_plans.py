"""Tests for physical plan properties that affect performance on a large cluster."""

import contextlib
import io
import re

import pytest
from pyspark.sql.functions import count_distinct, spark_partition_id

from shelfcast.operators.uploads import parse_sales_files
from shelfcast.queries import baselines, exploration, features, inputs, rollups
from tests.support import make_df, collect_tuples


def get_physical_plan(df) -> str:
    with contextlib.redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def get_plan_operators(df) -> list[str]:
    return re.findall(r"^\(\d+\) (\w+)", get_physical_plan(df), re.MULTILINE)


def test_daily_sales_are_pruned_and_partially_aggregated_before_single_shuffle(
    spark, small_dir
):
    monthly_df = rollups.monthly_sales(spark, small_dir)
    operators = [
        op
        for op in get_plan_operators(monthly_df)
        if op in ("HashAggregate", "Exchange")
    ]
    assert operators == ["HashAggregate", "Exchange", "HashAggregate"]
    read_schema = (
        "ReadSchema: struct<date:string,store_nbr:bigint,family:string,sales:string>"
    )
    assert read_schema in get_physical_plan(monthly_df)
    assert "EqualTo(store_nbr,1)" in get_physical_plan(
        monthly_df.where("store_nbr = 1")
    )


@pytest.mark.parametrize(
    "query",
    [
        inputs.source_quality_report,
        rollups.monthly_context,
        rollups.calendar_lag_features,
        rollups.future_calendar,
        rollups.next_month_features,
        exploration.month_end_totals,
        baselines.rolling_origin_backtest,
        baselines.additive_forecast,
        baselines.total_forecast,
    ],
)
def test_daily_sales_table_is_scanned_once(spark, small_dir, query):
    assert get_physical_plan(query(spark, small_dir)).count("daily_sales.parquet") == 1


def test_feature_plan_has_no_python_udfs_or_nested_loop_joins(scattered, small_dir):
    operators = " ".join(
        get_plan_operators(features.feature_table(scattered, small_dir))
    )
    assert not re.search("Python|Arrow|Pandas|Cartesian|NestedLoop", operators)


@pytest.mark.parametrize(
    "query",
    [baselines.sarima_forecast, baselines.additive_forecast, baselines.sarima_backtest],
)
def test_each_series_is_fitted_once(spark, small_dir, query):
    assert get_plan_operators(query(spark, small_dir)).count("ArrowEvalPython") == 1


def test_only_large_uploads_are_split_across_partitions(spark):
    uploads = [
        (1, "small", "id\n" + "7\n" * 100),
        (2, "large", "x,id\n" + ",8\n" * 1000),
    ]
    parsed_df = parse_sales_files(
        make_df(spark, "sales_files", uploads), large_bytes=1000
    )
    grouped = parsed_df.withColumn("task", spark_partition_id()).groupBy(
        "file_id", "id"
    )
    summary_df = grouped.agg(count_distinct("line_no"), count_distinct("task") > 1)
    assert collect_tuples(summary_df) == [(1, 7, 100, False), (2, 8, 1000, True)]
