"""Salted joins for skewed daily tables, where one key may hold a large share of the rows."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    desc,
    explode,
    lit,
    monotonically_increasing_id,
    sequence,
)

from shelfcast.sources.scratch import materialize

# Expected number of rows from a full salt bucket in the sample used to detect hot keys.
_SAMPLES_PER_SALT_BUCKET = 100
# Caps the broadcast size. Any further key has under 1/100,000 of the rows and uses one salt bucket.
_MAX_HOT_KEYS = 100_000


def salted_anti_join(
    df: DataFrame,
    exclude_df: DataFrame,
    keys: Sequence[str],
    rows_per_lane: int = 500_000,
) -> DataFrame:
    """Return the rows of a materialized table whose key is not in ``exclude_df``. Keep null keys.

    Each hot key is salted into buckets of about ``rows_per_lane`` rows, and its ``exclude_df`` row
    is replicated to every bucket. Sampling affects only partitioning, never the result. AQE skew
    handling is no substitute: it uses compressed size, and duplicates compress to almost nothing.
    """
    keys = list(keys)
    key_sample = df.select(*keys).sample(
        min(1.0, _SAMPLES_PER_SALT_BUCKET / rows_per_lane), seed=0
    )
    bucket_counts = key_sample.groupBy(*keys).agg(
        ceil(count("*") / _SAMPLES_PER_SALT_BUCKET).alias("_lanes")
    )
    top_keys = (
        bucket_counts.filter(col("_lanes") > 1)
        .orderBy(desc("_lanes"))
        .limit(_MAX_HOT_KEYS)
    )
    hot_keys = broadcast(materialize(top_keys))
    num_buckets = coalesce("_lanes", lit(1))
    salted = (
        df.withColumn("_lane", monotonically_increasing_id())
        .join(hot_keys, keys, "left")
        .withColumn("_lane", col("_lane") % num_buckets)
    )
    replicated = (
        exclude_df.select(*keys)
        .join(hot_keys, keys, "left")
        .select(*keys, explode(sequence(lit(0), num_buckets - 1)).alias("_lane"))
    )
    return salted.join(replicated, [*keys, "_lane"], "anti").select(*df.columns)
