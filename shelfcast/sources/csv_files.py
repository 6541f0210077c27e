"""The CSV dialect shared by all exports, and readers for the five CSV sources."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.functions import coalesce, col, lit, regexp_replace, when
from pyspark.sql.types import LongType, StructType

from shelfcast.functions.parsing import parse_long
from shelfcast.schemas import INPUT_SCHEMAS
from shelfcast.sources.filesystem import FileSystem

log = logging.getLogger(__name__)

# RFC 4180 with a header: quotes are escaped by doubling; backslashes and whitespace are preserved.
CSV_OPTIONS = {
    "header": True,
    "escape": '"',
    "multiLine": True,
    "emptyValue": "",
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Field values that are read as null.
MISSING_MARKERS = ("", "NA", "N/A", "NaN", "nan", "NULL", "null")

# Match a line that is a complete record, with no unterminated quoted field.
_FIELD_PATTERN = r'(?:"(?:[^"]++|"")*+"|[^,"][^,]*+|)'
_RECORD_PATTERN = rf"\A{_FIELD_PATTERN}(?:,{_FIELD_PATTERN})*+\z"


class CsvSource(NamedTuple):
    """A CSV source: its target raw table, file or directory name, and schema."""

    name: str
    file_name: str
    schema: str


CSV_SOURCES = (
    CsvSource("train", "train.csv", INPUT_SCHEMAS["daily_sales"]),
    CsvSource("stores", "stores.csv", INPUT_SCHEMAS["stores"]),
    CsvSource("oil", "oil.csv", INPUT_SCHEMAS["oil_quotes"]),
    CsvSource("holidays", "holidays_events.csv", INPUT_SCHEMAS["holiday_events"]),
    CsvSource("transactions", "transactions.csv", INPUT_SCHEMAS["daily_transactions"]),
)


def read_csv(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """Read a CSV file, or a directory of files with the same header, selecting columns by name.

    Columns may appear in any order and extra ones are ignored. A parallel scan first checks for
    multiline records. If there are none, files of any size can be split across tasks; otherwise,
    each file of this source is read by a single task.
    """
    reader = spark.read.options(**CSV_OPTIONS, enforceSchema=False)
    line = col("value")
    if (
        spark.read.text(path)
        .filter(line.contains('"') & ~line.rlike(_RECORD_PATTERN))
        .isEmpty()
    ):
        raw_df = reader.csv(path, multiLine=False)
    else:
        log.info("%s has records of several lines, so its files are not split", path)
        raw_df = _read_whole_files(spark, reader, path)
    expected_schema = StructType.fromDDL(schema)
    missing_columns = [
        name for name in expected_schema.names if name not in raw_df.columns
    ]
    if missing_columns:
        raise ValueError(f"{path} lacks the columns {', '.join(missing_columns)}")

    def parse_field(field):
        value = when(~col(field.name).isin(*MISSING_MARKERS), col(field.name))
        return (parse_long(value) if field.dataType == LongType() else value).alias(
            field.name
        )

    return raw_df.select(*map(parse_field, expected_schema))


def _read_whole_files(
    spark: SparkSession, reader: DataFrameReader, path: str
) -> DataFrame:
    """Read multiline CSV files, preserving line endings inside quoted values.

    Spark normalizes a file's line separator to LF even inside values, so CRLF files are read with
    LF as the separator. This leaves a trailing CR on each record's last field and a lone CR on
    blank lines, so the trailing CR is stripped and blank lines are dropped.
    """
    (is_crlf,) = (
        spark.read.text(path, lineSep="\n").select(col("value").endswith("\r")).first()
    )
    if not is_crlf:
        return reader.csv(path)
    raw_df = reader.csv(path, lineSep="\n")
    column_names = [name.removesuffix("\r") for name in raw_df.columns]
    raw_df = raw_df.toDF(*column_names)
    first_col, *other_cols = (raw_df[index] for index in range(len(column_names)))
    is_blank_line = (
        first_col.eqNullSafe("\r") & coalesce(*other_cols, lit(None)).isNull()
    )
    trimmed_last_col = regexp_replace(raw_df[len(column_names) - 1], r"\r\z", "")
    return raw_df.filter(~is_blank_line).withColumn(column_names[-1], trimmed_last_col)


def find_available_sources(spark: SparkSession, input_dir: str) -> list[CsvSource]:
    """Return the sources present in ``input_dir``, logging a warning for each missing one."""
    fs = FileSystem(spark, input_dir)
    available_sources = []
    for source in CSV_SOURCES:
        if fs.exists(f"{input_dir}/{source.file_name}"):
            available_sources.append(source)
        else:
            log.warning(
                "source %s is missing: %s/%s", source.name, input_dir, source.file_name
            )
    return available_sources
