"""Helpers for batching text into NumPy and materializing intermediate results of corpus operators."""

from collections.abc import Callable, Iterable, Iterator, Mapping
from contextlib import contextmanager
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    octet_length,
)

from shelfcast.session import get_parallelism
from shelfcast.sources.scratch import materialize_and_cleanup

# Bytes of text a task processes at once. The derived arrays use about 20x as much memory.
SLICE_BYTES = 1 << 20
# Bytes of text whose hashes are shuffled into a single bucket.
BUCKET_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = {
    "spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"
}


@contextmanager
def temporary_sql_conf(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Apply SQL settings within a ``with`` block and restore the previous values on exit."""
    previous_settings = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        yield
    finally:
        for key, value in previous_settings.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def materialize(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory and clean up its upstream shuffle files."""
    return materialize_with_cleanup(df.sparkSession, lambda: df)


def materialize_with_cleanup(
    spark: SparkSession, build_fn: Callable[[], DataFrame]
) -> DataFrame:
    """Like ``materialize`` for the result of ``build_fn``, but also delete its intermediates."""
    with temporary_sql_conf(spark, _SHUFFLE_CLEANUP_CONF):
        return materialize_and_cleanup(spark, build_fn)


def sanitize_text(text: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 with replacement characters."""
    return make_valid_utf8(coalesce(text, lit("")))


def select_id_and_text(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` cast to long and the sanitized, non-null ``text``."""
    return docs.select(
        col("doc_id").cast("long").alias("doc_id"), sanitize_text().alias("text")
    )


def compute_num_buckets(docs: DataFrame, bucket_bytes: int = BUCKET_BYTES) -> int:
    """Return a bucket count that keeps the average text per bucket within ``bucket_bytes``."""
    (total_bytes,) = docs.agg(F.sum(octet_length("text"))).first()
    return max(
        get_parallelism(docs.sparkSession), (total_bytes or 0) // bucket_bytes + 1
    )


def slice_by_size(sizes: pa.Array, limit: int = SLICE_BYTES) -> Iterator[slice]:
    """Return slices of consecutive rows whose sizes sum to about ``limit``, never splitting a row."""
    sizes = sizes.fill_null(0).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // limit
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    return (slice(*bounds) for bounds in pairwise([*starts, len(sizes)]))


def apply_text_udf(
    func: Callable[[pa.Array], pa.Array], return_type: str, text: Column | str
) -> Column:
    """Apply ``func`` to a text column as an Arrow UDF, one size-bounded slice at a time."""

    @arrow_udf(return_type)
    def text_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            for row_slice in slice_by_size(pc.binary_length(texts)):
                yield func(texts[row_slice])

    return text_udf(sanitize_text(text))


def map_text_batches(
    docs: DataFrame,
    func: Callable[[pa.RecordBatch], Iterable[pa.RecordBatch]],
    schema: str,
    slice_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Flat-map ``func`` over size-bounded slices of ``docs``, whose ``text`` must be non-null."""

    def process_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row_slice in slice_by_size(
                pc.binary_length(batch["text"]), slice_bytes
            ):
                yield from func(batch[row_slice])

    return docs.mapInArrow(process_batches, schema)
