"""Distributed random forest training. A node's size affects where it is split, but not the split.

Bootstrap weights are derived from the row key and the tree ID, so no tree's sample is ever stored.
Nodes too large for one task are split level by level, using histograms that Spark aggregates over
a single copy of the rows (Panda et al., 2009). These nodes form each tree's *top*.

The small nodes below are grown into full subtrees within tasks. Nodes of different trees with
similar mean labels contain largely the same rows, so they are bucketed by mean into *bands*, and
each task handles one band for one *tree group* (``team``). A band's rows are shuffled once, and
each tree group's task filters them to the rows it needs. Finally, the *parts* of each tree are
merged into one row, one *round* of trees at a time. A forest that is only evaluated skips the
merge: the rows to score are shuffled with the training examples, and each subtree scores them in
the task that grew it.
"""

import math
from collections import defaultdict
from collections.abc import Collection, Iterable, Iterator
from dataclasses import dataclass, field
from functools import reduce
from itertools import starmap
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from shelfcast.functions.hashing import hash_combine, mix64
from shelfcast.models.batches import group_batches, to_matrix
from shelfcast.models.trees.binning import BINS_COL, MAX_BINS
from shelfcast.models.trees.growing import (
    Histograms,
    find_best_splits,
    grow_subtree,
    sample_dtype,
    tree_seed,
)
from shelfcast.models.trees.nodes import join, predict_fixed_point, make_leaves
from shelfcast.models.trees.packing import (
    pack_tree,
    pack_sums,
    unpack_tree,
    unpack_sums,
)
from shelfcast.models.trees.settings import ForestSettings
from shelfcast.session import cleanup_shuffles
from shelfcast.sources.scratch import materialize

ROWS_PER_TASK = 200_000

# Bounds a task's memory even if the trees in its group have no rows in common.
_MAX_TREE_GROUP_SIZE = 32
# Training uses enough rounds to keep the number of large nodes per level below this limit.
_LARGE_NODES_AT_ONCE = 100_000
# A round's parts are on disk twice while it is saved. Exceeded only to keep the cluster busy.
_STORED_TREES_PER_ROUND = 50
_ROWS_PER_BLOCK = 500_000
# Above this many rows, splitting a node individually is faster than level-wise growth.
_ROWS_PER_SUBTREE = 4096

# ``needs`` is a bitmap with one bit per tree group and row.
_PACK_SCHEMA = "band long, scored boolean, rows binary, needs binary"
_TICKS_SCHEMA = "key long, ticks long"
_PART_SCHEMA = "tree long, node long, packed binary"
_HISTOGRAM_SCHEMA = "tree long, node long, histogram binary"
_SPLIT_SCHEMA = f"{_PART_SCHEMA}, weights array<double>, means array<double>"
# In a large bootstrap sample, the number of times each row is drawn follows Poisson(1).
_POISSON_CDF = np.cumsum([1 / (math.e * math.factorial(k)) for k in range(20)])


@dataclass
class _TreeTop:
    """The upper levels of a tree grown so far, keyed by node ID.

    ``splits`` holds each split's feature and threshold, ``small`` each small node's mean and
    weight, and ``leaves`` the value of each large node that is not split.
    """

    splits: dict[int, tuple[int, int]] = field(default_factory=dict)
    small: dict[int, tuple[float, float]] = field(default_factory=dict)
    leaves: dict[int, float] = field(default_factory=dict)

    def bands(self, rows_per_band: int) -> dict[int, int]:
        """Assign each small node to a band by sorting on mean and bucketing cumulative weight."""
        band_by_node, cumulative_weight = {}, 0.0
        for node_id, (_, weight) in sorted(
            self.small.items(), key=lambda item: item[::-1]
        ):
            band_by_node[node_id] = int(
                (cumulative_weight + weight / 2) // rows_per_band
            )
            cumulative_weight += weight
        return band_by_node

    def route(
        self, columns: np.ndarray, indices: np.ndarray, target_ids: Collection[int]
    ) -> Iterator[tuple[int, np.ndarray]]:
        """Route the rows at ``indices``, yielding each target node reached and its row indices."""
        path_ids = {
            node_id >> shift
            for node_id in target_ids
            for shift in range(node_id.bit_length())
        }
        stack = [(1, indices)] if target_ids and len(indices) else []
        while stack:
            node_id, indices = stack.pop()
            if node_id in target_ids:
                yield node_id, indices
                continue
            feature, threshold = self.splits[node_id]
            goes_right = columns[feature].take(indices) > threshold
            for child_id, mask in enumerate((~goes_right, goes_right), 2 * node_id):
                if child_id in path_ids and mask.any():
                    stack.append((child_id, indices.compress(mask)))


class _RowShard(NamedTuple):
    """The rows of one band that one tree group needs."""

    team: int
    band: int
    examples: np.ndarray
    scored: np.ndarray


def grow_forest(
    examples: DataFrame,
    row_count: int,
    inputs: int,
    settings: ForestSettings,
    rows_per_task: int = ROWS_PER_TASK,
) -> Iterator[DataFrame]:
    """Train a forest, yielding one DataFrame of ``tree`` and ``packed`` nodes per round.

    Trees with an empty bootstrap sample are omitted. Once the caller drops its reference to a
    round, that round's shuffle files are cleaned up during the next one.
    """
    rounds = _turns(
        examples, row_count, inputs, settings, rows_per_task, _STORED_TREES_PER_ROUND
    )
    return starmap(_build_full_trees, rounds)


def grow_and_score(
    examples: DataFrame,
    scoring_df: DataFrame,
    row_count: int,
    inputs: int,
    settings: ForestSettings,
    rows_per_task: int = ROWS_PER_TASK,
) -> DataFrame:
    """Train the same trees as ``grow_forest`` and add each row's fixed-point leaf sum as ``ticks``.

    ``scoring_df`` must be binned and have a unique ``key``. Every tree is grown in full, but none
    is shuffled or stored.
    """
    unlabelled_df = scoring_df.select("key", BINS_COL, lit(0).alias("label"))
    rounds = _turns(
        examples, row_count, inputs, settings, rows_per_task, settings.n_estimators
    )
    partial_sums = [
        _grow_small_nodes(train_df, tops, worker, unlabelled_df)
        for train_df, tops, worker, _ in rounds
    ]
    sums_df = (
        reduce(DataFrame.union, partial_sums)
        .groupBy("key")
        .agg(F.sum("ticks").alias("ticks"))
    )
    return scoring_df.join(sums_df, "key", "left").fillna(0, "ticks")


def _turns(
    examples: DataFrame,
    row_count: int,
    inputs: int,
    settings: ForestSettings,
    rows_per_task: int,
    trees_per_round: int,
) -> Iterator[tuple[DataFrame, dict[int, _TreeTop], "_TaskWork", pa.Table | None]]:
    """Yield the examples, completed tree tops, worker and any large nodes for each round."""
    num_cores = examples.sparkSession.sparkContext.defaultParallelism
    tree_ids = range(settings.n_estimators)
    num_bands = math.ceil(row_count / rows_per_task)

    def make_worker(tops: dict[int, _TreeTop]) -> _TaskWork:
        team_size = min(
            math.ceil(len(tops) * num_bands / (4 * num_cores)), _MAX_TREE_GROUP_SIZE
        )
        return _TaskWork(settings, inputs, rows_per_task, team_size)

    if num_bands == 1:
        tops = {tree_id: _TreeTop(small={1: (0.0, row_count)}) for tree_id in tree_ids}
        yield examples, tops, make_worker(tops), None
        return

    num_partitions = max(
        min(num_cores, 2 * num_bands), math.ceil(row_count / _ROWS_PER_BLOCK)
    )
    examples = materialize(examples.repartition(num_partitions, "key"))
    round_size = min(
        max(trees_per_round, num_cores // num_bands),
        max(_LARGE_NODES_AT_ONCE // num_bands, 1),
    )
    for start in tree_ids[::round_size]:
        tops = {tree_id: _TreeTop() for tree_id in tree_ids[start : start + round_size]}
        worker = make_worker(tops)
        large = _grow_tree_tops(examples, tops, worker)
        cleanup_shuffles(examples.sparkSession)
        yield examples, tops, worker, large


def _build_full_trees(
    examples: DataFrame,
    tops: dict[int, _TreeTop],
    worker: "_TaskWork",
    large: pa.Table | None,
) -> DataFrame:
    subtrees_df = _grow_small_nodes(examples, tops, worker)
    if large is None:
        return subtrees_df.drop("node")
    parts_df = examples.sparkSession.createDataFrame(large, _PART_SCHEMA).union(
        subtrees_df
    )
    return parts_df.groupBy("tree").applyInArrow(
        _merge_tree_parts, "tree long, packed binary"
    )


def _grow_tree_tops(
    examples: DataFrame, tops: dict[int, _TreeTop], worker: "_TaskWork"
) -> pa.Table:
    """Grow ``tops`` in place until only small nodes remain, and return each large node as a part."""
    large = {tree_id: {1} for tree_id in tops}
    parts = []
    while large:
        level = _split_large_nodes(examples, tops, large, worker)
        large = {}
        parts.append(level.select(["tree", "node", "packed"]))
        for split in level.to_pylist():
            top, (node,) = tops[split["tree"]], unpack_tree(split["packed"])
            top.splits[split["node"]] = int(node["feature"]), int(node["threshold"])
            if not node["jump"]:
                top.leaves[split["node"]] = float(node["value"])
            children = zip(split["means"], split["weights"])
            for child_id, (mean, weight) in enumerate(children, 2 * split["node"]):
                if weight > worker.rows_per_task:
                    large.setdefault(split["tree"], set()).add(child_id)
                else:
                    top.small[child_id] = mean, weight
    return pa.concat_tables(parts).combine_chunks()


def _split_large_nodes(
    examples: DataFrame,
    tops: dict[int, _TreeTop],
    large: dict[int, set[int]],
    worker: "_TaskWork",
) -> pa.Table:
    """Split one level in a single pass over the examples, returning one row per large node."""
    broadcast_state = examples.sparkSession.sparkContext.broadcast((tops, large))
    histograms_df = examples.mapInArrow(
        lambda batches: worker.count(batches, *broadcast_state.value), _HISTOGRAM_SCHEMA
    )
    splits_df = histograms_df.groupBy("tree", "node").applyInArrow(
        lambda group: worker.split(group), _SPLIT_SCHEMA
    )
    try:
        return splits_df.toArrow()
    finally:
        broadcast_state.unpersist()


def _grow_small_nodes(
    examples: DataFrame,
    tops: dict[int, _TreeTop],
    worker: "_TaskWork",
    scoring_df: DataFrame | None = None,
) -> DataFrame:
    """Return each small node's subtree as a part, or partial leaf sums if given ``scoring_df``."""
    spark = examples.sparkSession
    broadcast_tops = spark.sparkContext.broadcast(tops)
    packed_df = examples.mapInArrow(
        lambda batches: worker.deal(batches, broadcast_tops.value), _PACK_SCHEMA
    )
    if scoring_df is not None:
        packed_df = packed_df.union(
            scoring_df.mapInArrow(
                lambda batches: worker.deal(batches, broadcast_tops.value, True),
                _PACK_SCHEMA,
            )
        )
    max_band = max(
        max(top.bands(worker.rows_per_task).values(), default=0)
        for top in tops.values()
    )
    bands_df = packed_df.repartitionById(max_band + 1, col("band").cast("int"))
    num_groups = len(worker.teams(tops))
    groups_df = spark.range(0, num_groups, 1, num_groups).toDF("team")
    # The cross join pairs partitions, so each task streams one band for one tree group without
    # duplicating the shuffled data.
    pairs_df = bands_df.crossJoin(groups_df.hint("shuffle_replicate_nl"))
    process_shard, schema = (
        (worker.grow_band, _PART_SCHEMA)
        if scoring_df is None
        else (worker.score_band, _TICKS_SCHEMA)
    )

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for shard in worker.pick(batches):
            yield from process_shard(shard, broadcast_tops.value)

    return pairs_df.mapInArrow(process_partition, schema)


class _TaskWork:
    """The training steps that run on executors."""

    def __init__(
        self, settings: ForestSettings, inputs: int, rows_per_task: int, team_size: int
    ):
        self.settings, self.inputs = settings, inputs
        self.rows_per_task = rows_per_task
        self.team_size = team_size
        self._row_type = np.dtype(
            [("key", "<u8"), ("label", "<i4"), ("bins", "u1", (inputs,))]
        )

    def teams(self, tops: dict[int, _TreeTop]) -> list[list[int]]:
        """Split the tree IDs into groups of at most ``team_size``."""
        tree_ids = sorted(tops)
        group_size = self.team_size
        return [
            tree_ids[start : start + group_size]
            for start in range(0, len(tree_ids), group_size)
        ]

    def count(
        self,
        batches: Iterator[pa.RecordBatch],
        tops: dict[int, _TreeTop],
        large: dict[int, set[int]],
    ) -> Iterator[pa.RecordBatch]:
        """Yield a partial histogram for each large node and block of rows."""
        for rows in self._blocks(batches):
            keys, labels, columns = _to_column_arrays(rows)
            for tree_id, node_ids in large.items():
                weights, in_bag = self._draw(keys, tree_id)
                for node_id, indices in tops[tree_id].route(columns, in_bag, node_ids):
                    packed_histogram = pack_sums(
                        _build_histogram(columns, labels, weights, indices)
                    )
                    yield pa.record_batch(
                        {
                            "tree": [tree_id],
                            "node": [node_id],
                            "histogram": [packed_histogram],
                        }
                    )

    def split(self, histograms: pa.Table) -> pa.Table:
        """Build a large node from its partial histograms, with any children's weights and means."""
        tree_id = histograms["tree"][0].as_py()
        node_id = histograms["node"][0].as_py()
        size = 2 * self.inputs * MAX_BINS
        histogram = sum(
            unpack_sums(blob.as_py(), size) for blob in histograms["histogram"]
        )
        node, weights, means = self._node(histogram, tree_id, node_id)
        part = {"tree": [tree_id], "node": [node_id], "packed": [pack_tree(node)]}
        return pa.table({**part, "weights": [weights], "means": [means]})

    def deal(
        self,
        batches: Iterator[pa.RecordBatch],
        tops: dict[int, _TreeTop],
        is_scoring: bool = False,
    ) -> Iterator[pa.RecordBatch]:
        """Partition rows by band, with a bitmap of the tree groups that need each row.

        With ``is_scoring``, every tree needs every row. Rows that reach a leaf in a tree's top are
        assigned to band 0.
        """
        tree_groups = self.teams(tops)
        bands_by_tree = {
            tree_id: top.bands(self.rows_per_task)
            | dict.fromkeys(top.leaves if is_scoring else (), 0)
            for tree_id, top in tops.items()
        }
        for rows in self._blocks(batches):
            (keys, _, columns), required_by_band = _to_column_arrays(rows), defaultdict(
                dict
            )
            for group_id, tree_ids in enumerate(tree_groups):
                indices_by_band = defaultdict(list)
                for tree_id in tree_ids:
                    selected = (
                        np.arange(len(rows))
                        if is_scoring
                        else self._draw(keys, tree_id)[1]
                    )
                    for node_id, indices in tops[tree_id].route(
                        columns, selected, bands_by_tree[tree_id]
                    ):
                        indices_by_band[bands_by_tree[tree_id][node_id]].append(
                            indices.astype(np.int32)
                        )
                for band, indices in indices_by_band.items():
                    (unique_indices,) = _membership_mask(len(rows), indices).nonzero()
                    required_by_band[band][group_id] = unique_indices.astype(np.int32)
            for band, indices_by_group in required_by_band.items():
                in_band = _membership_mask(len(rows), indices_by_group.values())
                positions = in_band.cumsum() - 1
                bitmap = np.zeros((len(tree_groups), in_band.sum()), bool)
                for group_id, indices in indices_by_group.items():
                    bitmap[group_id, positions.take(indices)] = True
                payload = {
                    "rows": [rows.compress(in_band).tobytes()],
                    "needs": [np.packbits(bitmap, axis=1).tobytes()],
                }
                yield pa.record_batch(
                    {"band": [band], "scored": [is_scoring], **payload}
                )

    def pick(self, batches: Iterator[pa.RecordBatch]) -> Iterator[_RowShard]:
        """Filter each band's rows to those needed by the tree group joined to it."""
        buffers_by_shard = defaultdict(lambda: (bytearray(), bytearray()))
        for record in (record for batch in batches for record in batch.to_pylist()):
            rows = np.frombuffer(record["rows"], self._row_type)
            bitmap = np.frombuffer(record["needs"], np.uint8).reshape(
                -1, (len(rows) + 7) // 8
            )
            group_rows = rows.compress(
                np.unpackbits(bitmap[record["team"]], count=len(rows))
            )
            buffers_by_shard[record["team"], record["band"]][record["scored"]].extend(
                group_rows.tobytes()
            )
        for shard_key, buffers in buffers_by_shard.items():
            yield _RowShard(
                *shard_key,
                *(np.frombuffer(buffer, self._row_type) for buffer in buffers),
            )

    def grow_band(
        self, shard: _RowShard, tops: dict[int, _TreeTop]
    ) -> Iterator[pa.RecordBatch]:
        """Yield the packed subtrees of one tree group in one band."""
        for tree_id, parts in self._band_parts(shard, tops):
            for node_id, nodes in parts.items():
                yield pa.record_batch(
                    {"tree": [tree_id], "node": [node_id], "packed": [pack_tree(nodes)]}
                )

    def score_band(
        self, shard: _RowShard, tops: dict[int, _TreeTop]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each scoring row's partial leaf sum over one tree group's subtrees in one band."""
        rows = shard.scored
        (keys, _, columns), leaf_sums = _to_column_arrays(rows), np.zeros(
            len(rows), np.int64
        )
        for tree_id, parts in self._band_parts(shard, tops):
            if shard.band == 0:
                parts |= {
                    leaf_id: make_leaves([value])
                    for leaf_id, value in tops[tree_id].leaves.items()
                }
            for node_id, indices in tops[tree_id].route(
                columns, np.arange(len(rows)), parts
            ):
                leaf_sums[indices] += predict_fixed_point(
                    parts[node_id], rows["bins"][indices]
                )
        if len(rows):
            yield pa.record_batch({"key": keys.view(np.int64), "ticks": leaf_sums})

    def _band_parts(
        self, shard: _RowShard, tops: dict[int, _TreeTop]
    ) -> Iterator[tuple[int, dict[int, np.ndarray]]]:
        """Yield each tree ID in the group with its subtrees in this band, keyed by node ID."""
        keys, labels, columns = _to_column_arrays(shard.examples)
        for tree_id in self.teams(tops)[shard.team]:
            band_by_node = tops[tree_id].bands(self.rows_per_task)
            target_ids = {
                node_id
                for node_id in band_by_node
                if band_by_node[node_id] == shard.band
            }
            (weights, in_bag), parts = self._draw(keys, tree_id), {}
            for node_id, indices in tops[tree_id].route(columns, in_bag, target_ids):
                parts[node_id] = self._subtree(
                    columns, labels, weights, indices, tree_id, node_id
                )
            yield tree_id, parts

    def _subtree(
        self,
        columns: np.ndarray,
        labels: np.ndarray,
        weights: np.ndarray,
        indices: np.ndarray,
        tree_id: int,
        root_id: int,
    ) -> np.ndarray:
        """Grow a subtree, using histogram subtraction to scan only each node's smaller child."""
        parts = {}
        stack = [
            (root_id, indices, _build_histogram(columns, labels, weights, indices))
        ]
        while stack:
            node_id, indices, histogram = stack.pop()
            if len(indices) <= _ROWS_PER_SUBTREE:
                sample = np.empty(len(indices), sample_dtype(self.inputs))
                sample["label"], sample["weight"] = labels.take(indices), weights.take(
                    indices
                )
                sample["bins"] = columns.take(indices, axis=1).T
                parts[node_id] = grow_subtree(sample, self.settings, tree_id, node_id)
                continue
            (node,) = parts[node_id] = self._node(histogram, tree_id, node_id)[0]
            if node["jump"]:
                goes_right = columns[node["feature"]].take(indices) > node["threshold"]
                children = enumerate(
                    map(indices.compress, (~goes_right, goes_right)), 2 * node_id
                )
                smaller, larger = sorted(children, key=lambda child: len(child[1]))
                smaller_histogram = _build_histogram(
                    columns, labels, weights, smaller[1]
                )
                stack += [
                    (*larger, histogram - smaller_histogram),
                    (*smaller, smaller_histogram),
                ]
        return _assemble_nodes(parts)

    def _node(
        self, histogram: np.ndarray, tree_id: int, node_id: int
    ) -> tuple[np.ndarray, ...]:
        """Return a node and its children's weights and means. Any nonzero jump marks a split."""
        weights, label_sums = histogram.reshape(2, -1)
        (slots,) = weights.nonzero()
        ends = slots.searchsorted(np.arange(1, self.inputs + 1)[None] * MAX_BINS)
        sparse_histogram = Histograms(
            slots % MAX_BINS, ends, weights[slots], label_sums[slots]
        )
        best = find_best_splits(
            sparse_histogram,
            self.settings,
            hash_combine(tree_seed(self.settings, tree_id), node_id),
        )
        node = make_leaves(best.totals.sum(axis=0) / best.weights.sum(axis=0))
        if not best.worthwhile[0] or node_id.bit_length() > self.settings.max_depth:
            return node, np.empty(0), np.empty(0)
        node["feature"], node["threshold"], node["jump"] = (
            best.feature,
            best.threshold,
            1,
        )
        return node, best.weights[:, 0], best.totals[:, 0] / best.weights[:, 0]

    def _draw(self, keys: np.ndarray, tree_id: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the tree's Poisson bootstrap weights and the indices of its in-bag rows."""
        uniform = mix64(keys ^ tree_seed(self.settings, tree_id)) / 2.0**64
        weights = np.zeros(len(keys), np.uint8)
        for cumulative_prob in _POISSON_CDF[_POISSON_CDF < uniform.max(initial=0)]:
            weights += uniform > cumulative_prob
        return weights, np.flatnonzero(weights > 0)

    def _blocks(self, batches: Iterator[pa.RecordBatch]) -> Iterator[np.ndarray]:
        for examples in map(
            pa.Table.from_batches, group_batches(batches, _ROWS_PER_BLOCK)
        ):
            rows = np.empty(len(examples), self._row_type)
            rows["key"] = examples["key"].to_numpy().view(np.uint64)
            rows["label"], rows["bins"] = examples["label"].to_numpy(), to_matrix(
                examples[BINS_COL]
            )
            yield rows


def _to_column_arrays(rows: np.ndarray) -> tuple[np.ndarray, ...]:
    """Return the keys, labels and per-feature bins as contiguous arrays."""
    return tuple(
        map(np.ascontiguousarray, (rows["key"], rows["label"], rows["bins"].T))
    )


def _membership_mask(size: int, index_arrays: Iterable[np.ndarray]) -> np.ndarray:
    """Return a boolean mask of length ``size`` that is true at every index in ``index_arrays``."""
    mask = np.zeros(size, bool)
    mask[np.concatenate(list(index_arrays))] = True
    return mask


def _build_histogram(
    columns: np.ndarray, labels: np.ndarray, weights: np.ndarray, indices: np.ndarray
) -> np.ndarray:
    """Sum the weights and weighted labels of the rows at ``indices`` by feature and bin."""
    row_weights = weights.take(indices).astype(float)
    weighted_labels = row_weights * labels.take(indices)
    histogram = np.empty((2, len(columns), MAX_BINS))
    for feature, column in enumerate(columns):
        bins = column.take(indices).astype(np.intp)
        histogram[0, feature] = np.bincount(bins, row_weights, MAX_BINS)
        histogram[1, feature] = np.bincount(bins, weighted_labels, MAX_BINS)
    return histogram


def _merge_tree_parts(parts: pa.Table) -> pa.Table:
    subtrees = map(unpack_tree, parts["packed"].to_pylist())
    nodes = _assemble_nodes(dict(zip(parts["node"].to_pylist(), subtrees)))
    return pa.table({"tree": parts["tree"][:1], "packed": [pack_tree(nodes)]})


def _assemble_nodes(parts: dict[int, np.ndarray]) -> np.ndarray:
    """Merge parts into one tree: their roots in node ID order, then all remaining nodes."""
    node_ids = np.array(sorted(parts))
    subtrees = [parts[node_id] for node_id in node_ids]
    roots = join([nodes[:1] for nodes in subtrees])
    descendants = [nodes[1:] for nodes in subtrees]
    sizes = np.array(list(map(len, descendants)))
    starts = len(roots) + sizes.cumsum() - sizes
    left_children = np.where(sizes > 0, starts, node_ids.searchsorted(2 * node_ids))
    roots["jump"] = np.where(
        roots["jump"] != 0, left_children - np.arange(len(roots)), 0
    )
    return join([roots, *descendants])
