"""Tests for global ordering across many partitions against pure Python references."""

import random
from itertools import accumulate

from shelfcast.operators.ordering import (
    take_first_rows,
    take_last_rows,
    add_row_numbers,
    add_previous_non_null,
    running_total,
)
from tests.support import collect_column, make_df, collect_tuples

# Keys are sorted with nulls last and skewed so that one group holds most rows.
KEYS = [
    (group, step)
    for group, size in [(1, 5), (2, 300), (None, 9)]
    for step in range(size)
]
KEYS.insert(305, (2, None))


def make_shuffled_df(spark, values):
    rows = [(*key, value) for key, value in zip(KEYS, values)]
    random.Random(0).shuffle(rows)
    return make_df(spark, "a int, b int, value bigint", rows).repartition(3)


def test_row_numbers_follow_sort_order(scattered):
    numbered_df = add_row_numbers(
        make_shuffled_df(scattered, range(1, 999)), ["a", "b"]
    )
    expected = [(position, position, len(KEYS)) for position in range(1, len(KEYS) + 1)]
    assert collect_tuples(numbered_df, "value", "position", "total_rows") == expected


def test_running_total_resets_per_group(scattered):
    totals_df = running_total(
        make_shuffled_df(scattered, range(999)), "a", "b", "value"
    )
    expected = []
    for group in (1, 2, None):
        values = [value for value, key in enumerate(KEYS) if key[0] == group]
        expected += [(*pair, sum(values)) for pair in zip(values, accumulate(values))]
    assert (
        collect_tuples(totals_df, "value", "running_total", "group_total") == expected
    )


def test_forward_fill_spans_all_null_partitions(scattered):
    values = [i if i in (3, 250, 305) else None for i in range(len(KEYS))]
    filled_df = add_previous_non_null(
        make_shuffled_df(scattered, values), ["a", "b"], "value", "value", "above"
    )
    expected = list(accumulate(values[:-1], lambda acc, x: x or acc, initial=3))
    assert [row[2] for row in collect_tuples(filled_df, "a", "b", "above")] == expected


def test_take_first_and_last_rows(spark):
    df = make_shuffled_df(spark, range(999))
    assert collect_column(
        take_first_rows(df, ["a", "b"], 2, "place"), "value", "place"
    ) == [0, 1]
    assert collect_column(
        take_last_rows(df, ["a", "b"], 2, "place"), "value", "place"
    ) == [313, 314]
