"""An exact Jaccard self-join on word shingles, using prefix filtering with multiple orderings.

Under any global ordering of shingles, two similar sets share at least one of their first few
shingles, the *prefix*. Applying this filter under several orderings leaves fewer candidate pairs
to verify (Rong et al., 2013). The steps are:

1. Group documents with identical sets into an equivalence *class*, represented by its minimum id.
2. Prune sets that share too few shingles with the rest of the corpus to have any match.
3. Compute prefixes of the remaining sets under three orderings. Ascending frequency generates the
   candidate pairs; hash order and descending frequency filter them.
4. Verify the pairs that pass all three filters against their full sets.

Shingles are compared by 64-bit hashes and full sets by 128-bit digests.
"""

from collections.abc import Iterator
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_intersect,
    arrays_overlap,
    call_function,
    coalesce,
    col,
    collect_list,
    count,
    desc,
    explode,
    greatest,
    least,
    lit,
    min_by,
    monotonically_increasing_id,
    posexplode,
    reverse,
    row_number,
    sort_array,
    struct,
    when,
)

from shelfcast.functions.hashing import hash_combine
from shelfcast.llm.arrays import to_list_array, lengths_to_row_indices, ranges, row_sums
from shelfcast.llm.components import connected_components
from shelfcast.llm.execution import (
    select_id_and_text,
    map_text_batches,
    materialize,
    apply_text_udf,
)
from shelfcast.llm.hot_keys import HotKeys, with_group_aggregates
from shelfcast.llm.shared_hashes import TextHashes, find_shared_hashes
from shelfcast.llm.words import WordIndex, duplicate_mask

_FILTER_ORDERS = ("by_hash", "commonest_first")


class JaccardJoin:
    """Finds documents whose shingle sets have a Jaccard similarity of at least ``threshold``.

    A shingle set holds the distinct ``width``-word n-grams of the full text after ASCII
    lowercasing. A shorter text forms a single shingle. Null, empty and blank texts have no shingles
    and never match, and rows with a null id never match either. Rows that share an id are treated
    as one document with multiple sets. The constructor reads ``doc_id`` and ``text`` and eagerly
    materializes the index.

    ``classes`` has one row per input row: ``doc_id``, ``n_shingles`` and ``class_id``, the minimum
    id among documents with an identical set.
    """

    def __init__(self, docs: DataFrame, width: int = 5, threshold: float = 0.8):
        if width < 1 or not 0 < threshold <= 1:
            raise ValueError(
                "width must be at least 1, and threshold above 0 and at most 1"
            )
        self._width = width
        self._threshold = Fraction(threshold).limit_denominator(1_000_000)
        docs = select_id_and_text(docs)
        self.classes = materialize(self._classify(docs))
        self._sets = materialize(self._sets_with_a_chance(docs))
        self._prefixes = materialize(self._find_prefixes())

    def pairs(self) -> DataFrame:
        """Return all similar class pairs as ``class_id``, the larger ``other_id`` and ``jaccard``.

        The output is quadratic in the size of a near-duplicate cluster; ``components`` is not.
        """
        singleton_cols = {"group": col("set_id"), "outsider": lit(True)}
        edges = self._verified(
            self._meetings(self._postings(self._prefixes).withColumns(singleton_cols))
        )
        id_cols = "doc_id_a", "doc_id_b"
        ordered_ids = least(*id_cols).alias("class_id"), greatest(*id_cols).alias(
            "other_id"
        )
        return (
            edges.select(*ordered_ids, "jaccard")
            .filter("class_id != other_id")
            .distinct()
        )

    def components(self) -> DataFrame:
        """Return ``classes`` with ``component_id``, the minimum connected id (null for a null id).

        Only edges that could merge two components are searched for. Each set is first compared with
        the *leader* of each of its prefix shingles, and sets that match the same leader form a
        group. After that only cross-group pairs are compared, so a million near-duplicates need
        about a million comparisons.
        """
        leader_edges = materialize(self._verified(self._leader_meetings()))
        other_edges = self._verified(
            self._meetings(materialize(self._grouped_postings(leader_edges)))
        )
        edges = leader_edges.unionByName(other_edges).select("doc_id_a", "doc_id_b")
        roots = connected_components(
            edges.union(self.classes.select("doc_id", "class_id"))
        )
        with_roots = self.classes.join(
            roots.withColumnRenamed("node", "doc_id"), "doc_id", "left"
        )
        component_id = coalesce("root", "doc_id").alias("component_id")
        return with_roots.select("doc_id", "n_shingles", component_id, "class_id")

    def _classify(self, docs: DataFrame) -> DataFrame:
        schema = "doc_id long, n_shingles long, digest_low long, digest_high long"
        digests = materialize(
            map_text_batches(
                docs, partial(_compute_set_digests, width=self._width), schema
            )
        )
        keys = ["n_shingles", "digest_low", "digest_high"]
        min_id_agg = {"least": F.min("doc_id")}
        can_match = col("doc_id").isNotNull() & (col("n_shingles") > 0)
        class_id = (
            when(can_match, col("least")).otherwise(col("doc_id")).alias("class_id")
        )
        with_min_id = with_group_aggregates(digests, keys, min_id_agg, by="doc_id")
        return with_min_id.select("doc_id", "n_shingles", class_id)

    def _sets_with_a_chance(self, docs: DataFrame) -> DataFrame:
        """Return the sets of classes that share enough shingles with the corpus to have a match."""
        shared_hashes = find_shared_hashes(
            docs, partial(_hash_shingles, width=self._width), with_least=True
        )
        max_overlaps = materialize(
            shared_hashes.groupBy("doc_id").agg(count("*").alias("shared"))
        )
        representatives = self.classes.filter("doc_id = class_id").join(
            max_overlaps, "doc_id"
        )
        eligible = representatives.filter(
            col("shared") >= self._least_overlap(col("n_shingles"))
        )
        shingles = apply_text_udf(
            partial(_build_shingle_lists, width=self._width), "array<long>", "text"
        )
        sets = docs.join(eligible, "doc_id", "semi").select(
            "doc_id", shingles.alias("shingles")
        )
        return sets.withColumns(
            {
                "set_id": monotonically_increasing_id(),
                "size": F.size("shingles").cast("long"),
            }
        )

    def _find_prefixes(self) -> DataFrame:
        """Compute each set's prefix under every ordering.

        Shingles unique to one set sort first in all orderings. They count toward the prefix length
        but can never match, so they are not stored.
        """
        exploded = self._sets.select(
            "set_id", "size", explode("shingles").alias("shingle")
        )
        with_freq = with_group_aggregates(
            exploded, ["shingle"], {"holders": count("*")}, by="set_id"
        )
        ranked = sort_array(collect_list(struct("holders", "shingle"))).alias("ranked")
        sets = with_freq.filter("holders > 1").groupBy("set_id", "size").agg(ranked)
        prefix_len = (F.size("ranked") - self._least_overlap(col("size")) + 1).cast(
            "int"
        )
        num_unique = (col("size") - F.size("ranked")).cast("double")
        inverse_freq_sum = aggregate(
            "ranked.holders", num_unique, lambda acc, freq: acc + 1 / freq
        )
        return sets.filter(prefix_len > 0).select(
            "set_id",
            "size",
            F.size("ranked").alias("shared"),
            (inverse_freq_sum / col("size")).alias("rarity"),
            F.slice("ranked.shingle", 1, prefix_len).alias("rarest_first"),
            F.slice(sort_array("ranked.shingle"), 1, prefix_len).alias("by_hash"),
            F.slice(reverse("ranked.shingle"), 1, prefix_len).alias("commonest_first"),
        )

    @staticmethod
    def _postings(prefixes: DataFrame, *extra_cols: str) -> DataFrame:
        """Explode rarest-first prefixes into postings; ``rest`` counts this and later shingles."""
        exploded = prefixes.select(
            "*", posexplode("rarest_first").alias("place", "shingle")
        )
        remaining = (col("shared") - col("place")).cast("long").alias("rest")
        return exploded.select(
            "shingle", "set_id", "size", "rarity", remaining, *extra_cols
        )

    def _leader_meetings(self) -> DataFrame:
        """Pair each set with its prefix shingles' leaders: the lowest-rarity set per shingle."""
        leader_agg = {"leader": F.min(struct("rarity", "set_id", "size", "rest"))}
        with_leader = with_group_aggregates(
            self._postings(self._prefixes), ["shingle"], leader_agg, by="set_id"
        )
        positional_filter = self._suffices(
            least("rest", "leader.rest"), "size", "leader.size"
        )
        candidates = with_leader.filter("set_id != leader.set_id").filter(
            positional_filter
        )
        return candidates.selectExpr("set_id AS a", "leader.set_id AS b").distinct()

    def _grouped_postings(self, leader_edges: DataFrame) -> DataFrame:
        """Return postings with ``group`` and ``outsider``, true if not in the leader's group.

        Leaders are excluded because they have already been compared with all their candidates.
        """
        best_leader = min_by("b", struct("rarity_b", "b")).alias("group")
        groups = leader_edges.groupBy(col("a").alias("set_id")).agg(best_leader)
        with_group = self._prefixes.join(groups, "set_id", "left")
        with_group = with_group.withColumn("group", coalesce("group", "set_id"))
        leader_agg = {"leader": F.min(struct("rarity", "set_id", "group"))}
        postings = materialize(self._postings(with_group, "group"))
        with_leader = with_group_aggregates(
            postings, ["shingle"], leader_agg, by="set_id"
        )
        return with_leader.filter("set_id != leader.set_id").selectExpr(
            "shingle",
            "set_id",
            "size",
            "rest",
            "group",
            "group != leader.group AS outsider",
        )

    def _meetings(self, postings: DataFrame) -> DataFrame:
        """Generate cross-group candidate pairs that share a shingle and pass the positional filter.

        Every such pair has at least one ``outsider``. That flag is part of the join key, so the
        join never produces pairs within the leader's group.
        """
        set_info = struct("size", "set_id", "rest", "group")
        index_postings = postings.filter(self._suffices(col("rest"), "size", "size"))
        index_side = index_postings.select("shingle", "outsider", set_info.alias("a"))
        probe_flags = when(col("outsider"), lit([True, False])).otherwise(lit([True]))
        probe_flag = explode(probe_flags).alias("outsider")
        probe_side = postings.select("shingle", probe_flag, set_info.alias("b"))
        joined = HotKeys(probe_side, ["shingle", "outsider"]).join(
            probe_side, index_side, by="b.set_id"
        )
        positional_filter = self._suffices(
            least("a.rest", "b.rest"), "a.size", "b.size"
        )
        candidates = joined.filter("a.group != b.group AND a < b").filter(
            positional_filter
        )
        return candidates.selectExpr("a.set_id AS a", "b.set_id AS b").distinct()

    def _verified(self, candidates: DataFrame) -> DataFrame:
        """Apply the remaining prefix filters, then keep the pairs that meet the threshold."""
        candidates = materialize(candidates)
        hot_keys_per_side = [HotKeys(candidates, [side]) for side in "ab"]
        with_prefixes = _join_pair_sets(
            candidates, hot_keys_per_side, self._prefixes, "rarity", *_FILTER_ORDERS
        )
        for order in _FILTER_ORDERS:
            with_prefixes = with_prefixes.filter(
                arrays_overlap(f"{order}_a", f"{order}_b")
            )
        filtered = with_prefixes.select("a", "b", "rarity_b")
        with_sets = _join_pair_sets(
            filtered, hot_keys_per_side, self._sets, "doc_id", "size", "shingles"
        )
        overlap = F.size(array_intersect("shingles_a", "shingles_b")).cast("long")
        jaccard = overlap / (col("size_a") + col("size_b") - overlap)
        matches = with_sets.filter(self._suffices(overlap, "size_a", "size_b"))
        return matches.select(
            *filtered.columns, "doc_id_a", "doc_id_b", jaccard.alias("jaccard")
        )

    def _suffices(self, overlap: Column, size_col: str, other_size_col: str) -> Column:
        """Check whether ``overlap`` meets the threshold for two sets, using integer arithmetic."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return (
            overlap * (numerator + denominator)
            >= (col(size_col) + col(other_size_col)) * numerator
        )

    def _least_overlap(self, size: Column) -> Column:
        """Return the minimum overlap a set of this size needs to meet the threshold."""
        numerator, denominator = self._threshold.as_integer_ratio()
        return call_function(
            "div", size * numerator + (denominator - 1), lit(denominator)
        )


def drop_near_duplicates(
    docs: DataFrame, width: int = 5, threshold: float = 0.8
) -> DataFrame:
    """Keep the row with the minimum id in each near-duplicate cluster, preserving all columns.

    If several rows share that id, one with the greatest text is kept. All null-id rows are kept.
    """
    components = JaccardJoin(docs, width, threshold).components()
    keyed_rows = docs.select(
        col("doc_id").cast("long").alias("doc_id"), struct("*").alias("row")
    )
    representatives = keyed_rows.join(
        components.filter("doc_id = component_id"), "doc_id", "semi"
    )
    row_num = row_number().over(Window.partitionBy("doc_id").orderBy(desc("row.text")))
    deduplicated = representatives.withColumn("place", row_num).filter("place = 1")
    return deduplicated.select("row.*").union(docs.filter(col("doc_id").isNull()))


def _join_pair_sets(
    pairs: DataFrame, hot_keys_per_side: list[HotKeys], sets: DataFrame, *col_names: str
) -> DataFrame:
    """Join in columns of sets ``a`` and ``b``. Salted, as a leader may be in a third of all pairs."""
    for hot_keys in hot_keys_per_side:
        (side,) = hot_keys.keys
        suffixed_cols = (col(name).alias(f"{name}_{side}") for name in col_names)
        lookup_df = sets.select(col("set_id").alias(side), *suffixed_cols)
        pairs = hot_keys.join(pairs, lookup_df, by=struct("a", "b"))
    return pairs


def _hash_shingles(texts: pa.Array, width: int) -> TextHashes:
    """Return the distinct shingle hashes of each text."""
    words = WordIndex(pc.ascii_lower(texts))
    widths = np.minimum(words.counts, width)
    shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
    row_indices = lengths_to_row_indices(shingle_counts)
    hashes = words.hash_windows(
        ranges(words.firsts, shingle_counts), widths[row_indices]
    )
    distinct_mask = ~duplicate_mask(hashes, row_indices)
    return TextHashes(
        row_indices[distinct_mask], hashes[distinct_mask], hashes[distinct_mask]
    )


def _build_shingle_lists(texts: pa.Array, width: int) -> pa.Array:
    row_indices, hashes, _ = _hash_shingles(texts, width)
    return to_list_array(
        hashes.view(np.int64), np.bincount(row_indices, minlength=len(texts))
    )


def _compute_set_digests(batch: pa.RecordBatch, width: int) -> Iterator[pa.RecordBatch]:
    """Yield each set's size and an order-independent digest made of two hash sums."""
    row_indices, hashes, _ = _hash_shingles(batch["text"], width)
    sizes = np.bincount(row_indices, minlength=len(batch))
    low, high = (
        row_sums(hash_combine(hashes, seed), sizes).view(np.int64) for seed in (1, 2)
    )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "n_shingles": sizes,
            "digest_low": low,
            "digest_high": high,
        }
    )
