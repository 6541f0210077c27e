"""Salted joins and group aggregates for skewed data, where one key may dominate the rows.

A partial aggregation detects the hot keys, and each gets as many salt values as it needs. Salting
only affects partitioning, never the result. The input is scanned more than once, so it should be
materialized first.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    ceil,
    coalesce,
    col,
    count,
    explode,
    lit,
    pmod,
    sequence,
    struct,
    when,
    xxhash64,
)

from shelfcast.llm.execution import materialize
from shelfcast.session import get_parallelism

SALT_COL = "_lane"

# A key is hot if it exceeds a quarter of a task's rows, so there are at most four per task.
_SALTS_PER_TASK = 4
_MIN_HOT_KEY_THRESHOLD = 64


class HotKeys:
    """Detects keys whose total weight exceeds ``limit`` and computes optional ``totals`` for them.

    The default limit bounds the number of hot keys by the parallelism, so they are broadcast. With
    an explicit limit, Spark picks the join strategy from the size of the materialized table. Null
    is treated as a regular key.
    """

    def __init__(
        self,
        rows: DataFrame,
        keys: Sequence[str],
        totals: Mapping[str, Column] | None = None,
        weight: Column | None = None,
        limit: int | None = None,
    ):
        self.keys = list(keys)
        weight = count("*") if weight is None else F.sum(weight)
        threshold = limit or _default_hot_key_threshold(rows, weight)
        num_salts = ceil(weight / threshold).alias("_lanes")
        key_stats = struct(
            num_salts, *(agg.alias(name) for name, agg in (totals or {}).items())
        )
        stats_df = (
            rows.groupBy(*keys).agg(key_stats.alias("_hot")).filter("_hot._lanes > 1")
        )
        hot_df = materialize(
            stats_df.withColumnsRenamed({key: f"_hot_{key}" for key in keys})
        )
        self._table = hot_df if limit else broadcast(hot_df)

    def spread(self, rows: DataFrame, by: Column | str) -> DataFrame:
        """Add ``SALT_COL``, hashed from ``by``, and ``_hot`` (a hot key's aggregates, else null)."""
        salt = coalesce(pmod(xxhash64(by), "_hot._lanes"), lit(0))
        return self._marked(rows).withColumn(SALT_COL, salt)

    def copies(self, lookup_df: DataFrame) -> DataFrame:
        """Replicate each row once per ``SALT_COL`` value of its key."""
        salts = sequence(lit(0).cast("long"), coalesce("_hot._lanes", lit(1)) - 1)
        return self._marked(lookup_df).select(
            *lookup_df.columns, explode(salts).alias(SALT_COL)
        )

    def join(
        self,
        rows: DataFrame,
        lookup_df: DataFrame,
        by: Column | str,
        how: str = "inner",
    ) -> DataFrame:
        """Run a salted inner or left join on the keys, replicating ``lookup_df`` for hot keys."""
        salted_df = self.spread(rows, by).drop("_hot")
        return salted_df.join(self.copies(lookup_df), [*self.keys, SALT_COL], how).drop(
            SALT_COL
        )

    def is_empty(self) -> bool:
        return self._table.isEmpty()

    def split(self, rows: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Return the rows with non-hot keys and the rows with hot keys, in that order."""
        marked_df = self._marked(rows)
        is_cold = col("_hot").isNull()
        return marked_df.filter(is_cold).drop("_hot"), marked_df.filter(~is_cold).drop(
            "_hot"
        )

    def _marked(self, rows: DataFrame) -> DataFrame:
        join_condition = [col(key).eqNullSafe(col(f"_hot_{key}")) for key in self.keys]
        return rows.join(self._table, join_condition, "left").select(
            *rows.columns, "_hot"
        )


def _default_hot_key_threshold(rows: DataFrame, weight: Column) -> int:
    (total,) = rows.agg(weight).first()
    return max(
        _MIN_HOT_KEY_THRESHOLD,
        (total or 0) // (_SALTS_PER_TASK * get_parallelism(rows.sparkSession)),
    )


def with_group_aggregates(
    rows: DataFrame, keys: Sequence[str], totals: Mapping[str, Column], by: Column | str
) -> DataFrame:
    """Add per-key aggregates to every row. The salt source ``by`` should vary within a key.

    Hot keys reuse the partial aggregation that detected them; all other keys use a window.
    """
    window = Window.partitionBy(*keys, SALT_COL)
    agg_cols = {
        name: when(col("_hot").isNull(), agg.over(window)).otherwise(col("_hot")[name])
        for name, agg in totals.items()
    }
    return (
        HotKeys(rows, keys, totals)
        .spread(rows, by)
        .withColumns(agg_cols)
        .drop("_hot", SALT_COL)
    )
