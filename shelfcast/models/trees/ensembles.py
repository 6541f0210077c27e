"""Fitted tree ensembles: scoring, explaining, saving and loading."""

import math
from collections import defaultdict
from collections.abc import Callable, Iterable, Iterator
from dataclasses import asdict, dataclass
from functools import cached_property, reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    greatest,
    inline,
    least,
    lit,
    monotonically_increasing_id,
    pmod,
    struct,
    xxhash64,
)

from shelfcast.models.batches import group_batches, to_list_column, to_matrix
from shelfcast.models.trees.binning import BINS_COL, BinEdges, with_bins
from shelfcast.models.trees.nodes import (
    MAX_COMPACT_NODES,
    NODE_DTYPE,
    FIXED_POINT_UNIT,
    predict_fixed_point,
    sum_leaf_values,
)
from shelfcast.models.trees.packing import pack_tree, unpack_tree
from shelfcast.models.trees.shapley import MAX_INPUTS, shapley_values
from shelfcast.sources.scratch import materialize, scratch_scope
from shelfcast.sources.store import TableStore

_SALT_COL = "_lane"
# Larger batches let more rows share the computation for the same decision path.
_EXPLAIN_BATCH_SIZE = 100_000
# Larger batches amortize the cost of enumerating the leaves.
_SCORE_BATCH_SIZE = 100_000


@dataclass(frozen=True)
class Encoding:
    """Feature bin edges and the transform from a sum of leaf values to a prediction."""

    edges: BinEdges
    offset: float
    factor: float
    bounds: list[float] | None = None

    def prediction(self, leaf_sum: Column) -> Column:
        value = leaf_sum * self.factor + self.offset
        if self.bounds is None:
            return value
        return least(greatest(value, lit(self.bounds[0])), lit(self.bounds[1]))


class CompactEnsemble:
    """Depth-limited trees that are broadcast to executors. Can also score streaming DataFrames."""

    KIND = "compact_trees"

    def __init__(
        self,
        spark: SparkSession,
        encoding: Encoding,
        nodes: np.ndarray,
        roots: np.ndarray,
    ):
        if len(nodes) > MAX_COMPACT_NODES:
            raise ValueError(f"{len(nodes)} nodes are too many to broadcast")
        self.encoding = encoding
        self.nodes = nodes
        self.roots = roots
        self._shared = spark.sparkContext.broadcast((nodes, roots))

    def transform(self, rows: DataFrame, output_col: str = "prediction") -> DataFrame:
        """Add the prediction as column ``output_col``."""
        binned_df = with_bins(rows, self.encoding.edges)
        return binned_df.withColumn(output_col, self._prediction()).drop(BINS_COL)

    def explain(self, rows: DataFrame) -> DataFrame:
        """Return one row per input row and feature, with that feature's Shapley value.

        ``base_value`` plus an input row's ``attribution`` values equals its ``prediction``.
        """
        features = list(self.encoding.edges)
        broadcast_model = self._shared
        if len(features) > MAX_INPUTS:
            raise ValueError(f"attributions are limited to {MAX_INPUTS} inputs")

        @arrow_udf("array<double>")
        def shapley_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for bins in map(
                pa.concat_arrays, group_batches(batches, _EXPLAIN_BATCH_SIZE)
            ):
                attributions, base_value = shapley_values(
                    *broadcast_model.value, to_matrix(bins)
                )
                yield to_list_column(
                    np.column_stack([attributions, np.full(len(bins), base_value)])
                )

        num_partitions = 2 * rows.sparkSession.sparkContext.defaultParallelism
        binned_df = with_bins(rows.repartition(num_partitions), self.encoding.edges)
        scored_df = binned_df.withColumns(
            {"_shares": shapley_udf(BINS_COL), "prediction": self._prediction()}
        )
        feature_structs = (
            struct(
                lit(name).alias("feature"),
                col(name).cast("double").alias("feature_value"),
                (col("_shares")[index] * self.encoding.factor).alias("attribution"),
            )
            for index, name in enumerate(features)
        )
        return scored_df.select(
            *(name for name in rows.columns if name not in features),
            inline(array(*feature_structs)),
            self.encoding.prediction(col("_shares")[len(features)]).alias("base_value"),
            "prediction",
        )

    def save(self, store: TableStore, name: str) -> None:
        properties = {"kind": self.KIND, "encoding": asdict(self.encoding)}
        model_table = pa.table({"nodes": [self.nodes.tobytes()], "roots": [self.roots]})
        store.replace(
            name, store.spark.createDataFrame(model_table), properties=properties
        )

    @classmethod
    def load(cls, store: TableStore, name: str) -> "CompactEnsemble":
        encoding = Encoding(**store.properties(name)["encoding"])
        nodes, roots = store.read(name).select("nodes", "roots").first()
        return cls(
            store.spark, encoding, np.frombuffer(nodes, NODE_DTYPE), np.array(roots)
        )

    def _prediction(self) -> Column:
        broadcast_model = self._shared

        @arrow_udf("double")
        def leaf_sum_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for bins in map(
                pa.concat_arrays, group_batches(batches, _SCORE_BATCH_SIZE)
            ):
                yield pa.array(sum_leaf_values(*broadcast_model.value, to_matrix(bins)))

        return self.encoding.prediction(leaf_sum_udf(BINS_COL))


class Forest:
    """Deep trees, kept in a DataFrame because their size grows with the training data.

    The DataFrame has columns ``tree`` and ``packed`` (the serialized nodes), and ``get_rounds``
    returns it one round of trees at a time. It may be a lazy plan, so save and reload the model to
    use it more than once.
    """

    KIND = "forest"

    def __init__(
        self,
        encoding: Encoding,
        get_rounds: Callable[[], Iterable[DataFrame]],
        stored: bool = False,
    ):
        self.encoding = encoding
        self._turns = get_rounds
        self._stored = stored

    @cached_property
    def packed(self) -> DataFrame:
        """The serialized trees. Built on first access, since evaluation alone does not need them."""
        return reduce(DataFrame.union, self._turns())

    @property
    def trees(self) -> DataFrame:
        """Each ``tree`` with its unpacked ``nodes``, for inspecting the model."""
        return _convert_tree_column(
            self.packed, "packed", "nodes", lambda packed: unpack_tree(packed).tobytes()
        )

    def transform(
        self,
        rows: DataFrame,
        output_col: str = "prediction",
        rows_per_lane: int = 500_000,
    ) -> DataFrame:
        """Add the prediction as column ``output_col``.

        Rows are salted into groups of about ``rows_per_lane``. Each task scores one salt group
        against one partition of the trees, which it reads directly from storage. Only the rows and
        their partial sums are shuffled.
        """
        # Materialize the generated row IDs so that they stay stable across task retries.
        binned_df = with_bins(rows, self.encoding.edges)
        row_id = monotonically_increasing_id().alias("serial")
        indexed_df = materialize(
            binned_df.select(struct(*rows.columns).alias("row"), BINS_COL, row_id)
        )
        num_salts = indexed_df.count() // rows_per_lane + 1

        def group_by_salt(column: str) -> GroupedData:
            salt = pmod(xxhash64("serial"), lit(num_salts)).alias(_SALT_COL)
            return indexed_df.select(salt, "serial", column).groupBy(_SALT_COL)

        packed_df = group_by_salt(BINS_COL).applyInArrow(
            _pack_salt_group, f"{_SALT_COL} long, rows long, bins binary"
        )
        partitioned_df = packed_df.repartitionById(
            num_salts, col(_SALT_COL).cast("int")
        )
        num_tree_partitions = math.ceil(
            2 * rows.sparkSession.sparkContext.defaultParallelism / num_salts
        )
        trees_df = (self.packed if self._stored else materialize(self.packed)).select(
            "packed"
        )
        pairs_df = trees_df.coalesce(num_tree_partitions).crossJoin(
            partitioned_df.hint("shuffle_replicate_nl")
        )
        partial_sums = pairs_df.mapInArrow(
            _score_salt_groups, f"{_SALT_COL} long, ticks binary"
        ).groupBy(_SALT_COL)
        schema = indexed_df.select("row", lit(0.0).alias("sum")).schema
        summed_df = (
            group_by_salt("row")
            .cogroup(partial_sums)
            .applyInArrow(_attach_leaf_sums, schema)
        )
        return summed_df.select(
            "row.*", self.encoding.prediction(col("sum")).alias(output_col)
        )

    def save(self, store: TableStore, name: str) -> None:
        properties = {"kind": self.KIND, "encoding": asdict(self.encoding)}
        with scratch_scope(store.spark):
            store.replace_in_turns(name, self._turns(), properties)

    @classmethod
    def load(cls, store: TableStore, name: str) -> "Forest":
        """Load a forest that was saved with either packed or unpacked nodes."""
        trees_df = store.read(name)
        if "nodes" in trees_df.columns:
            trees_df = _convert_tree_column(
                trees_df,
                "nodes",
                "packed",
                lambda tree: pack_tree(np.frombuffer(tree, NODE_DTYPE)),
            )
        return cls(
            Encoding(**store.properties(name)["encoding"]),
            lambda: [trees_df],
            stored=True,
        )


def _convert_tree_column(
    trees_df: DataFrame,
    input_col: str,
    output_col: str,
    convert: Callable[[bytes], bytes],
) -> DataFrame:
    """Convert ``input_col`` to ``output_col`` one tree at a time, since each tree may be large."""

    def convert_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for row in (row for batch in batches for row in batch.to_pylist()):
            yield pa.record_batch(
                {"tree": [row["tree"]], output_col: [convert(row[input_col])]}
            )

    return trees_df.mapInArrow(convert_partition, f"tree long, {output_col} binary")


def _pack_salt_group(rows: pa.Table) -> pa.Table:
    bins = to_matrix(rows.sort_by("serial")[BINS_COL]).astype(np.uint8)
    return pa.table(
        {_SALT_COL: rows[_SALT_COL][:1], "rows": [len(bins)], "bins": [bins.tobytes()]}
    )


def _score_salt_groups(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For each salt group, sum each row's fixed-point leaf values over the trees joined to it."""
    sums_by_salt = defaultdict(int)
    for pair in (pair for batch in batches for pair in batch.to_pylist()):
        bins = np.frombuffer(pair["bins"], np.uint8).reshape(pair["rows"], -1)
        sums_by_salt[pair[_SALT_COL]] += predict_fixed_point(
            unpack_tree(pair["packed"]), bins
        )
    for salt, leaf_sums in sums_by_salt.items():
        yield pa.record_batch({_SALT_COL: [salt], "ticks": [leaf_sums.tobytes()]})


def _attach_leaf_sums(rows: pa.Table, partial_sums: pa.Table) -> pa.Table:
    arrays = (np.frombuffer(blob.as_py(), np.int64) for blob in partial_sums["ticks"])
    leaf_sums = sum(arrays, np.zeros(len(rows), np.int64))
    return pa.table(
        {"row": rows.sort_by("serial")["row"], "sum": leaf_sums * FIXED_POINT_UNIT}
    )
