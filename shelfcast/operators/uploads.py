"""Parse sales CSV files uploaded by stores, each held as a single string with its own header."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    array_size,
    coalesce,
    col,
    count_if,
    get,
    lit,
    octet_length,
    posexplode_outer,
    regexp_replace,
    replace,
    split,
    transform,
    when,
)

from shelfcast.functions.csv_lines import unquote_field, split_csv_line
from shelfcast.functions.parsing import parse_date, parse_double, parse_long
from shelfcast.operators.cleaning import add_promotion_columns
from shelfcast.session import get_parallelism

_BYTE_ORDER_MARK = r"\A\x{FEFF}"
_COLUMN_PARSERS = {
    "id": parse_long,
    "date": parse_date,
    "store_nbr": parse_long,
    "family": lambda text: text,
    "sales": parse_double,
    "onpromotion": parse_long,
}


def _split_records(files: DataFrame) -> DataFrame:
    """Explode files into records with line ``index``, header ``width`` and column positions ``at``."""
    lines = split(replace("content", lit("\r\n"), lit("\n")), "\n")
    first_line = regexp_replace(get("lines", 0), _BYTE_ORDER_MARK, "")
    header = transform(split_csv_line(first_line), unquote_field)
    with_header = files.select("file_id", lines.alias("lines")).withColumn(
        "header", header
    )
    positions = array(
        *(array_position("header", name).cast("int") - 1 for name in _COLUMN_PARSERS)
    )
    return (
        with_header.select(
            "file_id",
            "lines",
            array_size("header").alias("width"),
            positions.alias("at"),
        )
        .select(
            "file_id", "width", "at", posexplode_outer("lines").alias("index", "line")
        )
        .filter((col("index") > 0) & (col("line") != ""))
    )


def parse_sales_files(files: DataFrame, large_bytes: int = 16 << 20) -> DataFrame:
    """Parse each non-empty line after the header into a typed row, matching columns by name.

    A line is ``malformed``, with null values, if it or its header has invalid quoting or if it
    has more fields than the header. Most files are parsed without a shuffle; the lines of files
    larger than ``large_bytes`` are repartitioned first.
    """
    is_large = octet_length("content") > large_bytes
    num_partitions = get_parallelism(files.sparkSession)
    repartitioned = _split_records(files.filter(is_large)).repartition(
        num_partitions, "file_id", "index"
    )
    records = (
        _split_records(files.filter(~is_large))
        .union(repartitioned)
        .withColumn("fields", split_csv_line(col("line")))
    )
    is_well_formed = array_size("fields") <= col("width")
    raw_fields = records.select(
        "file_id",
        (col("index") + 1).alias("line_no"),
        when(is_well_formed, "ok").otherwise("malformed").alias("status"),
        *(
            when(is_well_formed, unquote_field(get("fields", col("at")[i]))).alias(name)
            for i, name in enumerate(_COLUMN_PARSERS)
        ),
    )
    return raw_fields.withColumns(
        {name: parser(col(name)) for name, parser in _COLUMN_PARSERS.items()}
    )


def _is_valid_sale() -> Column:
    return coalesce(col("sales") >= 0, lit(False))


def filter_valid_lines(lines: DataFrame) -> DataFrame:
    """Return the valid parsed lines as clean sales, keeping their source file and line number."""
    return add_promotion_columns(lines.filter(_is_valid_sale()).drop("status"))


def build_load_log(files: DataFrame, lines: DataFrame) -> DataFrame:
    """Count the loaded, rejected and malformed lines of each file, and sum its loaded sales."""
    is_malformed = col("status") == "malformed"
    counts = lines.groupBy("file_id").agg(
        count_if(_is_valid_sale()).alias("loaded_rows"),
        count_if(~_is_valid_sale() & ~is_malformed).alias("rejected_rows"),
        count_if(is_malformed).alias("malformed_rows"),
        F.sum(when(_is_valid_sale(), col("sales"))).alias("sales"),
    )
    return (
        files.select("file_id", "file_name").join(counts, "file_id", "left").fillna(0)
    )
