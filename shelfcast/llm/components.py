"""Connected components by alternating large-star and small-star steps (Kiveris et al., 2014)."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    greatest,
    inline,
    least,
    struct,
    when,
)

from shelfcast.llm.execution import materialize
from shelfcast.llm.hot_keys import with_group_aggregates


def connected_components(pairs_df: DataFrame) -> DataFrame:
    """Return each non-root ``node`` with its ``root``, the minimum node id in its component.

    ``pairs_df`` has two id columns. Edge direction, duplicates, self-loops and nulls are ignored.
    The number of iterations is logarithmic in the component size. Each iteration is materialized,
    so none is recomputed when an executor is lost.
    """
    id_cols = pairs_df.columns
    oriented_df = pairs_df.select(
        greatest(*id_cols).alias("node"), least(*id_cols).alias("other")
    )
    edges = materialize(oriented_df.filter("node != other"))
    while True:
        edges = materialize(_small_star(_large_star(edges)))
        if _is_star_forest(edges):
            return edges.withColumnRenamed("other", "root")


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    reversed_edge = struct(col("other").alias("node"), col("node").alias("other"))
    return edges.select(inline(array(struct("node", "other"), reversed_edge)))


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_aggregates(edges, ["node"], {"least": F.min("other")}, by="other")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_df = _with_min_neighbour(_symmetrize_edges(edges)).filter("other > node")
    return larger_df.select(
        col("other").alias("node"), least("node", "least").alias("other")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    src_node = when(col("other") == col("least"), col("node")).otherwise(col("other"))
    stars_df = _with_min_neighbour(edges).select(
        src_node.alias("node"), col("least").alias("other")
    )
    return stars_df.distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Check for convergence: every node with a smaller neighbour must have degree one."""
    not_converged = (F.min("other") < col("node")) & (count("*") > 1)
    return (
        _symmetrize_edges(edges)
        .groupBy("node")
        .agg(not_converged.alias("open"))
        .filter("open")
        .isEmpty()
    )
