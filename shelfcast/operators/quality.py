"""Data quality checks on the raw sources: invalid rows and duplicate keys."""

from collections.abc import Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    isnull,
    lit,
    shiftright,
    unix_date,
    when,
)

from shelfcast.functions.parsing import parse_date, parse_double, evaluate_once
from shelfcast.operators.sieve import split_by_bloom_filter
from shelfcast.sources.inputs import Sources


def build_quality_report(raw_sources: Sources) -> DataFrame:
    """Report ``failed_rows`` and ``total_rows`` per table and check, using one scan per table."""
    date_checks = {"bad_date": parse_date(col("date")).isNull()}
    sales_checks = {
        **date_checks,
        **_amount_checks("sales"),
        "no_family": isnull("family"),
    }
    transaction_checks = {**date_checks, **_amount_checks("transactions")}
    oil_checks = {**date_checks, "bad_amount": parse_double(col("dcoilwtico")).isNull()}
    has_null_attribute = isnull("city") | isnull("state") | isnull("type")
    store_checks = {
        "no_store": isnull("store_nbr"),
        "incomplete": has_null_attribute | parse_double(col("cluster")).isNull(),
    }
    failures_by_table = {
        "daily_sales": _count_failures_by_store(
            raw_sources.sales, sales_checks, raw_sources.stores
        ),
        "daily_transactions": _count_failures_by_store(
            raw_sources.transactions, transaction_checks, raw_sources.stores
        ),
        "oil_quotes": raw_sources.oil.agg(*_failure_counts(oil_checks)),
        "holiday_events": raw_sources.holidays.agg(*_failure_counts(date_checks)),
        "stores": raw_sources.stores.agg(*_failure_counts(store_checks)),
    }
    reports = (
        counts_df.unpivot("total_rows", None, "check_name", "failed_rows").select(
            lit(table_name).alias("table_name"),
            "check_name",
            "failed_rows",
            "total_rows",
        )
        for table_name, counts_df in failures_by_table.items()
    )
    return reduce(DataFrame.unionByName, reports)


def _amount_checks(column: str) -> dict[str, Column]:
    amount = parse_double(col(column))
    return {"bad_amount": amount.isNull(), "negative_amount": amount < 0}


def _failure_counts(checks: Mapping[str, Column]) -> list[Column]:
    counts = [count_if(failed).alias(name) for name, failed in checks.items()]
    return [count("*").alias("total_rows"), *counts]


def _count_failures_by_store(
    df: DataFrame, checks: Mapping[str, Column], stores_df: DataFrame
) -> DataFrame:
    """Count failures, pre-aggregating so that only one row per store joins the store table."""
    per_store_df = df.groupBy("store_nbr").agg(*_failure_counts(checks))
    known_stores_df = stores_df.select(
        "store_nbr", lit(True).alias("listed")
    ).distinct()
    unmatched_count = when(isnull("listed"), col("total_rows"))
    joined_df = per_store_df.join(known_stores_df, "store_nbr", "left").withColumn(
        "unknown_store", unmatched_count
    )
    count_cols = ["total_rows", "unknown_store", *checks]
    return joined_df.agg(
        *(coalesce(F.sum(name), lit(0)).alias(name) for name in count_cols)
    )


def find_duplicate_keys(raw_sources: Sources) -> DataFrame:
    """Return the duplicate keys per source. ``versions`` is 1 if the rows are exact duplicates."""
    tables_with_keys = {
        "daily_sales": (raw_sources.sales, ["date", "store_nbr", "family"]),
        "daily_transactions": (raw_sources.transactions, ["date", "store_nbr"]),
        "oil_quotes": (raw_sources.oil, ["date"]),
        "stores": (raw_sources.stores, ["store_nbr"]),
    }
    reports = (
        _count_duplicates(df, key_cols).select(lit(table_name).alias("table_name"), "*")
        for table_name, (df, key_cols) in tables_with_keys.items()
    )
    return reduce(
        lambda acc, df: acc.unionByName(df, allowMissingColumns=True), reports
    )


def _find_duplicate_day_candidates(
    df: DataFrame, series_keys: Sequence[str]
) -> DataFrame:
    """Return all rows with a duplicate date within their series, plus a few false positives.

    Dates are grouped into 32-day buckets encoded as bitmasks, so each bucket is shuffled as one
    narrow row. A bucket contains a duplicate if and only if it has more rows than set bits.
    """
    dated_df = df.withColumn("_day", evaluate_once(unix_date(parse_date(col("date")))))
    bucketed_df = dated_df.dropna(subset=["_day", *series_keys]).withColumn(
        "_stretch", shiftright("_day", 5)
    )
    bucket_keys = [*series_keys, "_stretch"]
    distinct_days = expr("bit_count(bit_or(shiftleft(1L, _day & 31)))")
    duplicate_buckets_df = (
        bucketed_df.groupBy(*bucket_keys)
        .agg((count("*") > distinct_days).alias("repeats"))
        .filter("repeats")
    )
    return split_by_bloom_filter(bucketed_df, duplicate_buckets_df, bucket_keys)[
        0
    ].select(*df.columns)


def _count_duplicates(df: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Count duplicates per key. Both aggregations combine map-side to avoid hot-key skew."""
    if "date" in key_cols:
        df = _find_duplicate_day_candidates(
            df, [name for name in key_cols if name != "date"]
        )
    versions_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
    if "date" in key_cols:
        versions_df = versions_df.withColumn("date", parse_date(col("date")))
    return (
        versions_df.groupBy(*key_cols)
        .agg(F.sum("copies").alias("row_count"), count("*").alias("versions"))
        .filter(col("row_count") > 1)
        .dropna(subset=list(key_cols))
    )
