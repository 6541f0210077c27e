"""Helpers for inspecting the shuffle disk usage of a local Spark session."""

from pathlib import Path

from pyspark.sql import SparkSession


def list_shuffle_files(spark: SparkSession) -> set[Path]:
    """Return the shuffle data files that have not been cleaned up yet."""
    local_dirs = spark._jsc.sc().env().blockManager().diskBlockManager().localDirs()
    return {
        file
        for local_dir in local_dirs
        for file in Path(local_dir.getPath()).rglob("shuffle_*.data")
    }


def get_shuffle_write_bytes(spark: SparkSession) -> int:
    """Return the total shuffle bytes written by the session so far."""
    sc = spark._jsc.sc()
    sc.listenerBus().waitUntilEmpty()
    return sc.statusStore().executorSummary("driver").totalShuffleWrite()
