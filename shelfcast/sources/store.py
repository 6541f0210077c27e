"""A directory-based store of versioned tables with atomic commits.

Spark's overwrite mode deletes a table before writing its replacement, so an interrupted write
loses the data, and a table cannot be overwritten by a query that reads it. Here every write goes
to a new directory, and a small numbered manifest then lists the directories in the table::

    train_clean/_versions/2.json
    train_clean/20240901T060000-5f0c1a2b/_part=2024-08-01/part-00000.parquet

Nothing is ever deleted; ``unused_folders`` lists what a retention job may remove. Each table
supports one writer process at a time.
"""

import json
import threading
import uuid
from collections.abc import Collection, Iterable, Sequence
from datetime import datetime, timezone
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr
from pyspark.sql.types import StructType

from shelfcast.functions.matching import null_safe_anti_join
from shelfcast.session import cached
from shelfcast.sources.csv_files import CSV_OPTIONS
from shelfcast.sources.filesystem import FileSystem

_PARTITION_COL = "_part"
# Number of appended directories at one level that are compacted into one at the next level.
_FAN_IN = 8
_FORMAT_OPTIONS = {"parquet": {}, "json": {}, "csv": CSV_OPTIONS}


class Partitioning(NamedTuple):
    """A partition spec, defined by a SQL expression that computes each row's partition value.

    If ``gather`` is set, rows are shuffled by partition value before the write. This helps when
    there are many partitions, since otherwise every task writes a file to each of them.
    """

    expression: str
    gather: bool = True


def partition_by_month(column: str) -> Partitioning:
    """Partition by the month of a date column, which suits updates that cluster in time."""
    return Partitioning(f"coalesce(string(trunc({column}, 'month')), 'undated')")


def partition_by_year(column: str) -> Partitioning:
    """Partition by the year of a date column."""
    return Partitioning(f"coalesce(string(year({column})), 'undated')", gather=False)


def partition_by_hash(columns: str, num_buckets: int) -> Partitioning:
    """Hash-partition on the given columns into a fixed number of buckets."""
    return Partitioning(f"string(pmod(xxhash64({columns}), {num_buckets}))")


class _TableVersion(NamedTuple):
    """The contents of a manifest. Paths are relative, so the store can be relocated."""

    schema: dict
    file_format: str
    partitioning: Sequence | None
    folders: list[str]
    properties: dict
    appends: int = 0


def _parse_partition_value(folder: str) -> str:
    return folder.rpartition("=")[2]


class TableStore:
    """Reads and writes versioned tables under a root directory."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._files = FileSystem(spark, root)
        self._commit_lock = threading.Lock()

    def version(self, name: str) -> int:
        """Return the table's latest version number, or 0 if it does not exist.

        Manifests are numbered consecutively, so binary search finds the latest without a listing.
        """
        low, high = 0, 1
        while self._files.exists(self._pointer(name, high)):
            low, high = high, high * 2
        while high - low > 1:
            mid = (low + high) // 2
            if self._files.exists(self._pointer(name, mid)):
                low = mid
            else:
                high = mid
        return low

    def exists(self, name: str) -> bool:
        return self._files.exists(self._pointer(name, 1))

    def properties(self, name: str) -> dict:
        """Return the JSON table properties committed with the data."""
        return self._current(name).properties

    def locations(self, name: str) -> list[str]:
        """Return the data directories of the table's current version."""
        return [
            f"{self.root}/{name}/{folder}" for folder in self._current(name).folders
        ]

    def read(self, name: str, partitions: Collection[str] | None = None) -> DataFrame:
        """Read a snapshot of the table or the given partitions, unaffected by later commits."""
        metadata = self._current(name)
        folders = [
            folder
            for folder in metadata.folders
            if partitions is None or _parse_partition_value(folder) in partitions
        ]
        return self._read_folders(name, metadata, folders)

    def partitioning(self, name: str) -> Partitioning:
        """Return the partition spec that the table was created with."""
        partitioning = self._current(name).partitioning
        if partitioning is None:
            raise ValueError(f"table {name} is not partitioned")
        return Partitioning(*partitioning)

    def partitions(self, name: str) -> set[str]:
        """Return the values of all non-empty partitions."""
        return set(map(_parse_partition_value, self._current(name).folders))

    def partitions_of(self, name: str, rows: DataFrame) -> set[str]:
        """Collect the distinct partition values of ``rows``: at most one per period or bucket."""
        partitions_df = rows.selectExpr(self.partitioning(name).expression).distinct()
        return {value for (value,) in partitions_df.collect()}

    def replace(
        self,
        name: str,
        rows: DataFrame,
        partitioning: Partitioning | None = None,
        file_format: str = "parquet",
        properties: dict | None = None,
    ) -> None:
        """Create or replace a table."""
        metadata = _TableVersion(
            rows.schema.jsonValue(), file_format, partitioning, [], properties or {}
        )
        folders = self._write(name, rows, metadata)
        with self._commit_lock:
            self._commit(name, metadata._replace(folders=folders))

    def replace_in_turns(
        self, name: str, batches: Iterable[DataFrame], properties: dict
    ) -> None:
        """Create or replace a table from one or more batches, committing after the last one."""
        folders = []
        for batch_df in batches:
            metadata = _TableVersion(
                batch_df.schema.jsonValue(), "parquet", None, [], properties
            )
            folders += self._write(name, batch_df, metadata)
            # A reference to the plan would keep its shuffle files on disk during the next batch.
            del batch_df
        with self._commit_lock:
            self._commit(name, metadata._replace(folders=folders))

    def append(self, name: str, rows: DataFrame) -> None:
        """Append rows, creating the table if needed. Safe to call from multiple threads."""
        initial = _TableVersion(rows.schema.jsonValue(), "parquet", None, [], {})
        folders = self._write(
            name, rows, self._current(name) if self.exists(name) else initial
        )
        with self._commit_lock:
            current = self._current(name) if self.exists(name) else initial
            self._commit(name, current._replace(folders=current.folders + folders))

    def append_compacting(self, name: str, rows: DataFrame, properties: dict) -> None:
        """Atomically append rows and set ``properties``, with compaction for unbounded streams.

        Compaction is tiered: every eighth append merges the previous seven into its directory,
        every 64th also merges the seven compacted directories before those, and so on. Directory
        count and write amplification both grow logarithmically with the number of appends.
        """
        initial = _TableVersion(rows.schema.jsonValue(), "parquet", None, [], {})
        current = self._current(name) if self.exists(name) else initial
        num_retained = len(current.folders)
        count = current.appends + 1
        while count % _FAN_IN == 0:
            num_retained = num_retained - (_FAN_IN - 1)
            count = count // _FAN_IN
        if current.folders[num_retained:]:
            rows = self._read_folders(
                name, current, current.folders[num_retained:]
            ).unionByName(rows)
        folders = current.folders[:num_retained] + self._write(name, rows, current)
        updated = current._replace(
            folders=folders, properties=properties, appends=current.appends + 1
        )
        self._commit(name, updated)

    def replace_partitions(
        self, name: str, rows: DataFrame, prepartitioned_df: DataFrame | None = None
    ) -> None:
        """Overwrite the partitions present in the input, leaving all others untouched.

        ``prepartitioned_df`` holds additional rows read directly from the table's files. They are
        already grouped by partition, so they are written without a shuffle.
        """
        folders = self._write(name, rows, self._current(name), prepartitioned_df)
        overwritten = set(map(_parse_partition_value, folders))
        with self._commit_lock:
            current = self._current(name)
            retained = [
                folder
                for folder in current.folders
                if _parse_partition_value(folder) not in overwritten
            ]
            schema = rows.schema.jsonValue()
            self._commit(
                name, current._replace(schema=schema, folders=retained + folders)
            )

    def upsert(
        self,
        name: str,
        updates_df: DataFrame,
        keys: Sequence[str],
        partitioning: Partitioning,
    ) -> None:
        """Upsert rows by key, rewriting only the affected partitions.

        Key matching is null-safe. ``partitioning`` must depend only on the keys and is used only
        if this call creates the table.
        """
        if not self.exists(name):
            self.replace(name, updates_df, partitioning)
            return
        with cached(updates_df):
            affected_partitions = self.partitions_of(name, updates_df)
            if affected_partitions:
                unchanged_df = null_safe_anti_join(
                    self.read(name, affected_partitions), updates_df, keys
                )
                self.replace_partitions(name, unchanged_df.unionByName(updates_df))

    def unused_folders(self, name: str) -> list[str]:
        """List directories orphaned by old versions or failed writes. Do not call during a write."""
        table_path = f"{self.root}/{name}"
        referenced = set(self._current(name).folders)
        partition_parents = {
            folder.partition("/")[0] for folder in referenced
        } - referenced
        candidates = []
        for entry in self._files.names(table_path):
            candidates += (
                self._partition_folders(name, entry)
                if entry in partition_parents
                else [entry]
            )
        return [
            f"{table_path}/{folder}"
            for folder in candidates
            if folder not in referenced | {"_versions"}
        ]

    def _pointer(self, name: str, version: int) -> str:
        return f"{self.root}/{name}/_versions/{version}.json"

    def _current(self, name: str) -> _TableVersion:
        version = self.version(name)
        if not version:
            raise FileNotFoundError(f"no table {name} in {self.root}")
        return _TableVersion(
            **json.loads(self._files.read_text(self._pointer(name, version)))
        )

    def _commit(self, name: str, metadata: _TableVersion) -> None:
        manifest_path = self._pointer(name, self.version(name) + 1)
        self._files.create_text(manifest_path, json.dumps(metadata._asdict()))

    def _read_folders(
        self, name: str, metadata: _TableVersion, folders: Sequence[str]
    ) -> DataFrame:
        reader = self.spark.read.schema(StructType.fromJson(metadata.schema))
        paths = [f"{self.root}/{name}/{folder}" for folder in folders]
        return reader.load(
            paths, metadata.file_format, **_FORMAT_OPTIONS[metadata.file_format]
        )

    def _write(
        self,
        name: str,
        rows: DataFrame,
        metadata: _TableVersion,
        prepartitioned_df: DataFrame | None = None,
    ) -> list[str]:
        folder = f"{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:8]}"
        writer = rows.write
        if metadata.partitioning:
            expression, rebalance = metadata.partitioning
            with_partition_df = rows.withColumn(_PARTITION_COL, expr(expression))
            # Rebalancing coalesces small partitions into few files and splits skewed ones across tasks.
            output_df = (
                with_partition_df.hint("rebalance", _PARTITION_COL)
                if rebalance
                else with_partition_df
            )
            if prepartitioned_df is not None:
                output_df = output_df.unionByName(
                    prepartitioned_df.withColumn(_PARTITION_COL, expr(expression))
                )
            writer = output_df.write.partitionBy(_PARTITION_COL)
        writer = writer.format(metadata.file_format).options(
            **_FORMAT_OPTIONS[metadata.file_format]
        )
        writer.save(f"{self.root}/{name}/{folder}")
        return (
            self._partition_folders(name, folder) if metadata.partitioning else [folder]
        )

    def _partition_folders(self, name: str, folder: str) -> list[str]:
        entries = self._files.names(f"{self.root}/{name}/{folder}")
        return [
            f"{folder}/{entry}"
            for entry in entries
            if entry.startswith(f"{_PARTITION_COL}=")
        ]
