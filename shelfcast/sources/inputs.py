"""Batch and streaming readers for input tables stored as ``<name>.parquet`` in one directory."""

from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_xor, xxhash64

from shelfcast.schemas import INPUT_SCHEMAS


class Sources(NamedTuple):
    """The five source tables used by every forecast, either raw or cleaned."""

    sales: DataFrame
    stores: DataFrame
    oil: DataFrame
    holidays: DataFrame
    transactions: DataFrame


SOURCE_TABLES = (
    "daily_sales",
    "stores",
    "oil_quotes",
    "holiday_events",
    "daily_transactions",
)


def read_input(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema, from a single file or a directory."""
    return spark.read.schema(INPUT_SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_sources(spark: SparkSession, data_dir: str) -> Sources:
    """Read the five raw source tables."""
    return Sources(*(read_input(spark, data_dir, name) for name in SOURCE_TABLES))


def compute_source_fingerprint(spark: SparkSession, data_dir: str) -> int | None:
    """Hash the path, size and modification time of every source file without reading contents."""
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load([f"{data_dir}/{name}.parquet" for name in SOURCE_TABLES])
    return files_df.agg(
        bit_xor(xxhash64("path", "length", "modificationTime"))
    ).first()[0]


def stream_input(
    spark: SparkSession, data_dir: str, name: str, files_per_batch: int | None = None
) -> DataFrame:
    """Read an input table as a file stream."""
    reader = spark.readStream.schema(INPUT_SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    # The file stream source rejects a single-file path but accepts a glob that matches it.
    return reader.parquet(f"{data_dir}/{name}.{{parquet}}")
