"""Strict parsers for string fields in source exports. Invalid values become null."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    concat,
    explode,
    length,
    lit,
    octet_length,
    regexp_extract,
    regexp_replace,
    rpad,
    substring,
    when,
)

# A number with fewer digits than this cannot overflow a double.
_MAX_SAFE_DIGITS = 300
# Captures the sign, integer digits, fractional digits and exponent.
_NUMBER_PARTS_PATTERN = r"\A *([+-]?)([0-9]*)\.?([0-9]*)[eE]?([+-]?[0-9]*)"


def finite_or_null(value: Column) -> Column:
    """Replace NaN and infinite values with null."""
    return when(F.abs(value) < float("inf"), value)


def evaluate_once(value: Column) -> Column:
    """Wrap an expensive expression in a single-row generator so that it is evaluated only once.

    Use this for a column that is both filtered on and selected. Predicate pushdown would otherwise
    inline the expression into the filter and evaluate it twice.
    """
    return explode(array(value))


def parse_double(text: Column) -> Column:
    """Parse a finite decimal such as ``5``, ``.5`` or ``+5E2``, ignoring surrounding spaces.

    A plain cast also accepts ``NaN``, ``inf``, ``1d`` and hexadecimal. Restricting the character
    set rejects those and leaves syntax validation to the cast. The first branch is a fast path for
    the common case.
    """
    value = text.try_cast("double")
    is_plain_decimal = ~text.rlike("[^0-9.]") & (octet_length(text) < _MAX_SAFE_DIGITS)
    return when(is_plain_decimal, value).when(
        ~text.rlike("[^0-9.eE+ -]"), finite_or_null(value)
    )


def parse_long(text: Column) -> Column:
    """Parse a number, truncating toward zero. Exact over the 64-bit range and null on overflow."""
    magnitude = F.abs(parse_double(text))
    # Truncate the digits as a string, since any cast would round up a long fractional part.
    sign, integer, fraction, exponent = (
        regexp_extract(text, _NUMBER_PARTS_PATTERN, n) for n in range(1, 5)
    )
    decimal_pos = length(integer) + coalesce(exponent.try_cast("int"), lit(0))
    truncated = concat(
        sign, lit("0"), rpad(concat(integer, fraction), decimal_pos, "0")
    )
    return (
        when(~text.rlike("[^0-9]"), text.try_cast("bigint"))
        .when(magnitude < 1, 0)
        .when(magnitude < 1e19, truncated.try_cast("bigint"))
    )


def parse_date(text: Column) -> Column:
    """Parse a valid ``YYYY-MM-DD`` date, ignoring any suffix that starts with a space or ``T``."""
    is_well_formed = text.rlike(r"\A(?!0000)\d\d\d\d-\d\d-\d\d(?![^ T])")
    return when(is_well_formed, substring(text, 1, 10).try_cast("date"))


def strip(text: Column) -> Column:
    """Strip leading and trailing Unicode whitespace. ``trim`` alone would keep tabs."""
    return regexp_replace(text, r"(?U)\A\s++|(?<!\s)\s++\z", "")
