"""Spark session configuration and helpers for caching, shuffle cleanup and concurrent actions."""

import gc
import threading
import time
from collections.abc import Callable, Iterable, Iterator, Mapping
from concurrent.futures import ThreadPoolExecutor, as_completed
from contextlib import contextmanager
from contextvars import copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

Result = TypeVar("Result")

_SPARK_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.ui.enabled": "false",
    # One store may hold a third of the rows, so split skewed join partitions even if it adds a shuffle.
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "true",
    # Sketches per family and month have several hundred groups; the default falls back to a sort at 128.
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "2048",
    # Streams accept arbitrarily late data, so their state is unbounded and must stay off the heap.
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    # Trials, epochs and micro-batches repeat the same plans, so let them share the codegen cache.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.artifact.isolation.enabled": "false",
    # Recording a Python call site for every column makes wide plans slow to build.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

# Shuffle cleanup pauses the driver for GC, so wait the longer of a minimum interval (in seconds)
# and a multiple of the last pause before running it again.
_RELEASE_SECONDS, _WORK_PER_PAUSE = 10, 30
_shuffle_cleanup_lock = threading.Lock()


def get_spark(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session tuned for these jobs. The jobs also run on any other session."""
    conf = {**_SPARK_CONF, **(settings or {})}
    builder = SparkSession.builder.appName("shelfcast").config(map=conf)
    return (builder.master(master) if master else builder).getOrCreate()


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for compute-heavy stages, which AQE would over-coalesce."""
    shuffle_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    return max(shuffle_partitions, spark.sparkContext.defaultParallelism)


@contextmanager
def cached(df: DataFrame) -> Iterator[DataFrame]:
    """Cache a DataFrame within a ``with`` block. If it was already cached, it stays cached."""
    if df.is_cached:
        yield df
        return
    try:
        yield df.persist()
    finally:
        df.unpersist()


def cleanup_shuffles(spark: SparkSession) -> None:
    """Force garbage collection so that Spark deletes the shuffle files of completed jobs.

    Spark deletes them only after their plans are collected, which can take long with a large heap.
    """
    gc.collect()
    spark._jvm.System.gc()


@contextmanager
def periodic_shuffle_cleanup(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files periodically during a ``with`` block that runs many jobs.

    When several blocks run concurrently, only one of them runs the cleanup, which covers them all.
    """
    stop_event = threading.Event()

    def run_cleanup_loop() -> None:
        while not stop_event.wait(_RELEASE_SECONDS):
            if not _shuffle_cleanup_lock.acquire(blocking=False):
                continue
            try:
                while not stop_event.is_set():
                    start_time = time.monotonic()
                    cleanup_shuffles(spark)
                    stop_event.wait(
                        max(
                            _RELEASE_SECONDS,
                            _WORK_PER_PAUSE * (time.monotonic() - start_time),
                        )
                    )
            finally:
                _shuffle_cleanup_lock.release()

    thread = threading.Thread(target=run_cleanup_loop, daemon=True)
    thread.start()
    try:
        yield
    finally:
        stop_event.set()
        thread.join()


def run_concurrently(
    spark: SparkSession, actions: Iterable[Callable[[], Result]], threads: int = 8
) -> list[Result]:
    """Run independent Spark actions concurrently and return their results in input order.

    The first exception is raised after running actions finish; pending ones are cancelled. Actions
    inherit the caller's context variables, and therefore its ``scratch_scope``.
    """
    pool = ThreadPoolExecutor(threads)
    try:
        targets = (inheritable_thread_target(spark)(action) for action in actions)
        futures = [pool.submit(copy_context().run, target) for target in targets]
        for future in as_completed(futures):
            future.result()
        return [future.result() for future in futures]
    finally:
        pool.shutdown(cancel_futures=True)
