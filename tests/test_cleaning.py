"""Tests for string parsing and per-table cleaning rules. The invalid values are synthetic."""

import math
import re
from datetime import date
from decimal import Decimal
from itertools import product

import pytest
from pyspark.sql.functions import col

from shelfcast.functions.parsing import parse_date, parse_double, strip, parse_long
from shelfcast.operators import cleaning
from tests.support import collect_column, make_df, collect_tuples

INVALID_NUMBERS = ["", " ", ".", "+", "e5", "1e", "1 2", "1.2.3", "\t5", "5\n"]
INVALID_NUMBERS += ["NaN", "inf", "Infinity", "1e999", "9" * 400]
INVALID_NUMBERS += ["0x10", "0x1p3", "5d", "5f", "12,50", "1_0", "\u0665", "--1", None]
INVALID_DATES = [
    "2021-02-29",
    "2020-2-3",
    "2020",
    "20200203",
    "03/02/2020",
    " 2020-02-03",
    "0000-01-01",
]
INVALID_DATES += [
    "2020-02-031",
    "2020-02-03\n",
    "2020-02-03t1",
    "2020-13-01",
    "+2020-02-03",
    "",
    None,
]

PARSER_CASES = {
    parse_double: {
        "5": 5,
        "5.": 5,
        ".5": 0.5,
        "-5.25": -5.25,
        "+5E2": 500,
        "  7 ": 7,
        "1e-999": 0,
    }
    | {"0" * 400 + "1": 1}
    | dict.fromkeys(INVALID_NUMBERS),
    parse_long: {
        "12.7": 12,
        "-12.7": -12,
        "-.9": 0,
        " 3.0 ": 3,
        "+1.5e3": 1500,
        "5.": 5,
    }
    | {str(2**63 - 1): 2**63 - 1, f"{2**63 - 1}.9": 2**63 - 1, str(-(2**63)): -(2**63)}
    | {"1e-999999999": 0, "2." + "9" * 19: 2, "-." + "9" * 40: 0, "2.99e1": 29}
    | {
        f"2.{'9' * 30}e1": 29,
        f"-9.{'9' * 30}e-1": 0,
        f".{'0' * 50}7E+52": 70,
        "0e2147483647": 0,
    }
    | dict.fromkeys([*INVALID_NUMBERS, str(2**63), str(-(2**63) - 1), "1e19", "1e300"]),
    parse_date: dict.fromkeys(
        ["2020-02-29", "2020-02-29 23:59", "2020-02-29Tx\ny"], date(2020, 2, 29)
    )
    | {"0001-01-01": date(1, 1, 1), "9999-12-31 ": date(9999, 12, 31)}
    | dict.fromkeys(INVALID_DATES),
    strip: {
        "\t Work Day\u00a0\n": "Work Day",
        "\u3000": "",
        "a  b": "a  b",
        None: None,
    },
}


@pytest.mark.parametrize("read", PARSER_CASES)
def test_strings_are_parsed_strictly(spark, read):
    texts_df = make_df(
        spark, "text string", [(text,) for text in PARSER_CASES[read]]
    ).repartition(2)
    assert (
        dict(texts_df.select("text", read(col("text"))).collect()) == PARSER_CASES[read]
    )


def test_numeric_parsers_match_grammar_for_all_short_strings(spark):
    grammar = re.compile(r" *[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)? *")
    texts = [
        "".join(chars)
        for length in range(6)
        for chars in product("09.e+- ", repeat=length)
    ]
    parsed_df = make_df(spark, "text string", [(text,) for text in texts]).select(
        "text", parse_double(col("text")), parse_long(col("text"))
    )
    for text, double_value, long_value in parsed_df.collect():
        if grammar.fullmatch(text) and math.isfinite(float(text)):
            truncated = int(Decimal(text))
            assert (double_value, long_value) == (
                float(text),
                truncated if abs(truncated) < 2**63 else None,
            ), text
        else:
            assert (double_value, long_value) == (None, None), text


def test_every_sales_row_is_either_clean_or_rejected(spark):
    amounts = ["5", "0", "-1", None, "NaN", "abc"]
    raw_df = make_df(
        spark,
        "daily_sales",
        [(i, None, 1, "A", x, None) for i, x in enumerate(amounts)],
    )
    assert collect_column(cleaning.clean_sales(raw_df), "sales", "id") == [5, 0]
    outcomes = collect_column(cleaning.get_rejected_sales(raw_df), "outcome", "id")
    assert outcomes == ["negative", "missing", "unreadable", "unreadable"]


def test_clean_sales_derives_promotion_columns(spark):
    counts = [None, "0", "3.9", "-2"]
    raw_df = make_df(
        spark, "daily_sales", [(i, None, 1, "A", "1", x) for i, x in enumerate(counts)]
    )
    actual = collect_tuples(
        cleaning.clean_sales(raw_df), "id", "onpromotion", "promo_count", "promo_flag"
    )
    assert actual == [(0, None, 0, 0), (1, 0, 0, 0), (2, 3, 3, 1), (3, -2, -2, 0)]


def test_clean_stores_removes_duplicates_but_keeps_conflicting_rows(spark):
    rows = [(1, "X", "S", "t", "3"), (1, "X", "S", "t", "3.0"), (1, "Y", "S", "t", "3")]
    assert collect_tuples(
        cleaning.clean_stores(make_df(spark, "stores", rows)), "city"
    ) == [("X",), ("Y",)]


def test_transferred_flag_accepts_only_three_truthy_strings(spark):
    raw_values = ["True", "T", "1", "False", "yes", " true", None]
    rows = [(None, "x", None, None, str(i), text) for i, text in enumerate(raw_values)]
    holidays_df = cleaning.clean_holidays(make_df(spark, "holiday_events", rows))
    assert collect_column(holidays_df, "transferred", "description") == [
        1,
        1,
        1,
        0,
        0,
        0,
        0,
    ]


@pytest.mark.parametrize(
    ("quotes", "prices"),
    [
        ([(1, None), (2, "10"), (5, "16"), (6, ".")], [10, 10, 12, 14, 16, 16]),
        ([(1, "10"), (1, "10"), (1, "40"), (2, None), (3, "30")], [20, 25, 30]),
        ([(1, None), (2, None), (3, None)], [None, None, None]),
        ([(4, "7")], [7]),
    ],
)
def test_oil_prices_are_interpolated_with_constant_extrapolation(spark, quotes, prices):
    dated_quotes = [(f"2020-01-0{day}", price) for day, price in quotes]
    raw_df = make_df(spark, "oil_quotes", [*dated_quotes, ("undated", "1")])
    assert (
        collect_column(cleaning.build_daily_oil_prices(raw_df), "oil_price", "date")
        == prices
    )
