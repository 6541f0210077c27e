"""Tests for the null-safe row matching used to refresh the monthly tables."""

from shelfcast.functions.matching import null_safe_anti_join
from shelfcast.operators.cleaning import clean_all
from tests.support import month, make_df, collect_tuples


def test_anti_join_matches_nulls_and_nans_and_preserves_duplicates(spark):
    schema = "key bigint, value double"
    common_rows = [(None, 1), (1, None), (2, float("nan"))]
    left_df = make_df(spark, schema, [*common_rows, (0, 1), (1, 0), (1, 0)])
    unmatched_df = null_safe_anti_join(
        left_df, make_df(spark, schema, common_rows), left_df.columns
    )
    assert collect_tuples(unmatched_df) == [(0, 1), (1, 0), (1, 0)]
