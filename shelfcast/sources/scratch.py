"""Scratch storage in the shared checkpoint directory, so intermediate results survive executor loss."""

import tempfile
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from shelfcast.sources.filesystem import FileSystem

_scoped_scratch_dirs: ContextVar[list[str]] = ContextVar("made_in_scope")


def checkpoint_root(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise ValueError(
            "set spark.checkpoint.dir to a folder that every executor can reach"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="shelfcast-"))
    return sc.getCheckpointDir()


def create_scratch_dir(spark: SparkSession, label: str) -> str:
    """Create a shared directory, deleted when its ``scratch_scope`` or the application exits."""
    root = checkpoint_root(spark)
    scratch_dir = FileSystem(spark, root).temporary_folder(root, f"shelfcast-{label}")
    _scoped_scratch_dirs.get([]).append(scratch_dir)
    return scratch_dir


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete the scratch directories created inside a ``with`` block when it exits.

    This covers directories created by this thread and by actions it passes to ``run_concurrently``.
    """
    scratch_dirs = []
    token = _scoped_scratch_dirs.set(scratch_dirs)
    try:
        yield
    finally:
        _scoped_scratch_dirs.reset(token)
        for scratch_dir in scratch_dirs:
            FileSystem(spark, scratch_dir).remove_temporary(scratch_dir)


def materialize(df: DataFrame) -> DataFrame:
    """Compute a DataFrame once and truncate its lineage.

    The data is written as Parquet rather than checkpointed, so downstream plans can prune columns
    and choose join strategies from accurate size statistics.
    """
    return materialize_and_cleanup(df.sparkSession, lambda: df)


def materialize_and_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Materialize the result of ``build_fn`` and delete any scratch data it created."""
    path = f"{create_scratch_dir(spark, 'rows')}/data"
    with scratch_scope(spark):
        df = build_fn()
        df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
