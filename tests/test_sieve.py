"""Tests for splitting rows with a Bloom filter and using it to detect duplicate keys."""

import re
from datetime import date

import pytest

from shelfcast.operators.quality import find_duplicate_keys
from shelfcast.operators.sieve import split_by_bloom_filter
from shelfcast.sources.inputs import SOURCE_TABLES, Sources
from tests.support import assert_same_rows, make_df, collect_tuples


@pytest.mark.parametrize("words", [1, 1000])
def test_bloom_filter_split_preserves_rows_and_has_no_false_negatives(spark, words):
    df = spark.range(2000).selectExpr("id", "nullif(id % 1000, 7) AS key")
    candidates_df, unmatched_df = split_by_bloom_filter(
        df, spark.range(0, 1000, 10).toDF("key"), ["key"], words
    )
    assert_same_rows(candidates_df.union(unmatched_df), df)
    assert unmatched_df.filter("key % 10 = 0").isEmpty()


def test_finds_duplicate_keys_without_shuffling_all_rows(spark, capsys):
    days = [f"2020-01-{day:02}" for day in range(1, 31)]
    sales = [(1, day, store, "A", "1", "") for store in range(200) for day in days]
    sales += [sales[0], (2, "2020-01-05T08:00", 3, "A", "2", "")]
    sales += [(3, "1960-01-31", 4, "A", "1", ""), (4, days[0], None, "A", "1", "")] * 2
    empty_dfs = (make_df(spark, name, []) for name in SOURCE_TABLES[1:])
    duplicates_df = find_duplicate_keys(
        Sources(make_df(spark, "daily_sales", sales), *empty_dfs)
    )
    assert collect_tuples(duplicates_df) == [
        ("daily_sales", date(1960, 1, 31), 4, "A", 2, 1),
        ("daily_sales", date(2020, 1, 1), 0, "A", 2, 1),
        ("daily_sales", date(2020, 1, 5), 3, "A", 2, 2),
    ]
    duplicates_df.explain("formatted")
    shuffle_row_counts = re.findall(
        r"ShuffleQueryStage.*rowCount=([\d.E+]+)", capsys.readouterr().out
    )
    assert 0 < max(map(float, shuffle_row_counts)) < len(sales) / 5
