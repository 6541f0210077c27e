"""Null-safe join helpers."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def null_safe_anti_join(
    left_df: DataFrame, right_df: DataFrame, join_keys: Sequence[str]
) -> DataFrame:
    """Return the rows of ``left_df`` with no null-safe match in ``right_df`` on ``join_keys``.

    Joining on a struct of the keys is equivalent, but Spark's sort rebuilds it for each comparison.
    """
    right_keys_df = right_df.select(
        *(col(name).alias(f"_other_{name}") for name in join_keys)
    )
    join_conditions = [
        col(name).eqNullSafe(col(f"_other_{name}")) for name in join_keys
    ]
    return left_df.join(right_keys_df, join_conditions, "anti")
