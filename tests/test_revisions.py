"""Tests for out-of-order revisions and refreshes after an interrupted run."""

from datetime import datetime

import pytest
from pyspark.sql.functions import spark_partition_id

from shelfcast.models.forecasting import sarima_forecast
from shelfcast.operators import cleaning
from shelfcast.operators.monthly import aggregate_monthly_sales
from shelfcast.operators.revisions import merge_revisions, get_latest_revisions
from shelfcast.operators.skew import salted_anti_join
from shelfcast.queries.inputs import clean_sales, clean_tables
from tests.support import assert_same_rows, month, make_df, collect_tuples


def test_salted_anti_join_distributes_hot_keys_and_matches_plain_anti_join(scattered):
    skewed_df = scattered.range(3000).selectExpr(
        "id", "nullif(if(id < 2400, id % 3, id), 2) AS key"
    )
    excluded_keys_df = make_df(scattered, "key bigint", [(0,), (2500,), (None,)])
    result_df = salted_anti_join(
        skewed_df, excluded_keys_df, ["key"], rows_per_lane=100
    )
    assert_same_rows(
        result_df, skewed_df.join(excluded_keys_df, "key", "anti").select("id", "key")
    )
    num_partitions = (
        result_df.select("key", spark_partition_id())
        .filter("key = 1")
        .distinct()
        .count()
    )
    assert num_partitions > 2


def test_unrevised_days_in_revised_month_bypass_merge(spark):
    days = [f"2020-01-{day:02}" for day in range(1, 31)]
    sales = [(1, day, store, "A", "1", "") for store in range(20) for day in days]
    revisions = [
        (store, days[0], store, "A", "5", "", datetime(2024, 1, 1))
        for store in range(20)
    ]
    unchanged_df, merged_df = merge_revisions(
        cleaning.clean_sales(make_df(spark, "daily_sales", sales)),
        get_latest_revisions(make_df(spark, "sales_revisions", revisions)),
    )
    assert collect_tuples(unchanged_df, "sales") == [(1,)] * 580
    assert collect_tuples(merged_df, "store_nbr", "sales") == [
        (store, 5) for store in range(20)
    ]
