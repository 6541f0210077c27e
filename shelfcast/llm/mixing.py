"""Mix sources according to target weights, packing fixed-length blocks into output shards.

Each source's documents are concatenated in pseudorandom order into one word stream, which is split
into blocks. Every shard samples how many of its slots go to each source. A source's slots, numbered
across all shards, map to its blocks through a pseudorandom permutation that changes with each pass
(epoch) over the source. Both steps depend only on the shard index, so tasks plan shards
independently, and a single join on block index finds the documents. Text is shuffled only when the
requested output includes it.
"""

import math
from collections.abc import Callable, Iterator, Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from functools import partial
from itertools import cycle

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    arrays_zip,
    broadcast,
    call_function,
    col,
    collect_list,
    count,
    explode,
    greatest,
    inline,
    least,
    lit,
    regexp_extract_all,
    sequence,
    shiftright,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from shelfcast.functions.hashing import hash_combine
from shelfcast.llm.arrays import lengths_to_row_indices, ranges
from shelfcast.llm.execution import materialize, apply_text_udf
from shelfcast.llm.hot_keys import HotKeys
from shelfcast.llm.words import WORD_PATTERN, WordIndex
from shelfcast.session import get_parallelism

Weights = Mapping[str | None, float]

# Weights are configured per source, so the source list must be small enough to collect.
MAX_SOURCES = 100_000

_CONTENT_KEY_COLS = ["row_key", "row_check"]
_ROW_KEY_COLS = [*_CONTENT_KEY_COLS, "copy"]
_COPIES_PER_CHUNK = 1024
_FEISTEL_ROUNDS = 6


@dataclass(frozen=True)
class MixSettings:
    """Settings for the size and layout of a mixture.

    The target size is ``total_share`` times the corpus word count. Each source contributes at most
    ``max_passes`` times its own word count.
    """

    total_share: float = 1.0
    max_passes: float = 2.0
    block_words: int = 2048
    blocks_per_shard: int = 4096
    seed: int = 0


def cyclic_weights(*pattern: float) -> Callable[[Sequence[str | None]], Weights]:
    """Return a function that assigns weights to the sorted sources by cycling through ``pattern``."""
    return lambda sources: dict(zip(sources, cycle(pattern)))


class Mixture:
    """A weighted mixture of ``docs``, which must have ``doc_id``, ``text`` and ``source`` columns.

    ``weights`` is a mapping from source to weight, or a function that builds one from the sources,
    sorted by code point with nulls last. Null is treated like any other source, and sources without
    a weight are not sampled. A null or blank text has size 0 and is never sampled. Duplicate rows
    and rows with a null id count as separate documents. A long text spans several blocks, and a
    final partial pass may sample only some of them.

    Each source contributes exactly its target word count, rounded down. The result depends on the
    rows and the seed, but not on row order or partitioning.
    """

    def __init__(
        self,
        docs: DataFrame,
        weights: Weights | Callable[[Sequence[str | None]], Weights],
        settings: MixSettings = MixSettings(),
    ):
        self._docs = docs
        self._settings = settings
        spark = docs.sparkSession
        size = apply_text_udf(
            lambda texts: pa.array(WordIndex(texts).counts), "long", "text"
        )
        source = col("source").cast("string").alias("source")
        doc_sizes = materialize(
            docs.select("doc_id", source, size.alias("size"), *self._row_hashes())
        )
        totals = dict(
            doc_sizes.groupBy("source").sum("size").limit(MAX_SOURCES + 1).collect()
        )
        if len(totals) > MAX_SOURCES:
            raise ValueError(
                f"more than {MAX_SOURCES} sources; group them before mixing"
            )
        names = sorted(totals, key=lambda name: (name is None, name))
        weights = weights(names) if callable(weights) else weights
        sizes = [totals[name] for name in names]
        targets = compute_source_targets(
            sizes, [weights.get(name, 0) for name in names], settings
        )
        self._sizes = np.array(sizes, np.int64)
        self._wanted = np.array([math.floor(target) for target in targets], np.int64)
        sources = {
            "name": pa.array(names, pa.string()),
            "source_index": np.arange(len(names)),
            "source_size": self._sizes,
            "target": np.array(targets, float),
        }
        source_lookup = broadcast(spark.createDataFrame(pa.table(sources)))
        indexed_docs = doc_sizes.join(
            source_lookup, col("source").eqNullSafe(col("name"))
        ).drop("name")
        self._layout = materialize(_explode_copies(_with_word_offsets(indexed_docs)))

    def slots(self) -> DataFrame:
        """Return ``source_index``, ``pass``, ``block`` and ``words`` per ``shard`` and ``slot``."""
        spark = self._docs.sparkSession
        plan = _SlotPlan(self._sizes, self._wanted, self._settings)
        shards = spark.range(
            0, plan.shards, 1, max(1, min(plan.shards, get_parallelism(spark)))
        )
        schema = "shard long, slot long, source_index long, pass long, block long, words long"
        return shards.mapInArrow(partial(_plan_shards, plan), schema)

    def placements(self) -> DataFrame:
        """Return one row per contiguous span of a document's words in the mixture.

        Each row places ``length`` words of ``doc_id``, beginning at word ``start``, at ``position``
        in a ``slot`` of a ``shard``, for the given ``pass`` over its ``source``. All indices are
        zero-based.
        """
        block_words = lit(self._settings.block_words)
        doc_end = col("offset") + col("size")
        block_bounds = (
            call_function("div", offset, block_words)
            for offset in ("offset", doc_end - 1)
        )
        doc_blocks = self._layout.filter("size > 0").withColumn(
            "block", explode(sequence(*block_bounds))
        )
        block_start = col("block") * block_words
        span_start = greatest("offset", block_start)
        # Force a sort-merge join: Spark estimates the size of the slots from the small range of
        # shard indices that generates them, and would otherwise broadcast them.
        spans = doc_blocks.join(
            self.slots().hint("merge"), ["source_index", "block"]
        ).select(
            *("shard", "slot", "source", "pass", "doc_id", "size"),
            *_ROW_KEY_COLS,
            (span_start - block_start).alias("position"),
            (span_start - col("offset")).alias("start"),
            (least(doc_end, block_start + col("words")) - span_start).alias("length"),
        )
        return spans.filter("length > 0")

    def account(self) -> DataFrame:
        """Return each input row's ``size``, its source's size and ``target``, and words ``taken``."""
        sampled_counts = (
            self.placements()
            .groupBy(*_ROW_KEY_COLS)
            .agg(F.sum("length").alias("taken"))
        )
        rows = self._layout.join(sampled_counts, _ROW_KEY_COLS, "left").fillna(
            0, "taken"
        )
        return rows.select("doc_id", "size", "source_size", "target", "taken", "source")

    def documents(self) -> DataFrame:
        """Return the input rows with all their columns, once for each pass that samples them.

        A fully sampled text is unchanged; otherwise its sampled words are joined with spaces. Rows
        with the same id, source and text all get their other columns from an arbitrary one of them.
        """
        spans = sort_array(collect_list(struct("start", "length"))).alias("spans")
        is_fully_sampled = (F.sum("length") == F.max("size")).alias("whole")
        samples = (
            self.placements()
            .groupBy(*_ROW_KEY_COLS, "pass")
            .agg(spans, is_fully_sampled)
        )
        text = when(col("whole"), col("row.text")).otherwise(
            array_join(_extract_span_words(), " ")
        )
        sampled_rows = self._with_rows(samples)
        return sampled_rows.select(
            col("row").withField("text", text).alias("row")
        ).select("row.*")

    def blocks(self) -> DataFrame:
        """Return the training blocks: ``shard``, ``slot``, ``source``, ``doc_ids`` and ``text``."""
        span = struct("start", "length", "shard", "slot", "source", "position")
        samples = (
            self.placements()
            .groupBy(*_ROW_KEY_COLS)
            .agg(collect_list(span).alias("spans"))
        )
        with_span_texts = self._with_rows(samples).withColumn(
            "texts", _extract_span_words()
        )
        span_rows = with_span_texts.select(
            "row.doc_id", inline(arrays_zip("spans", "texts"))
        )
        sorted_spans = sort_array(
            collect_list(struct("spans.position", "doc_id", "texts"))
        )
        return span_rows.groupBy("spans.shard", "spans.slot", "spans.source").agg(
            sorted_spans["doc_id"].alias("doc_ids"),
            array_join(sorted_spans["texts"], " ").alias("text"),
        )

    def _row_hashes(self) -> list[Column]:
        """Return two hashes that jointly identify a row's content; the first also orders the stream."""
        content = col("doc_id"), col("source").isNull(), col("source"), col("text")
        seed = lit(self._settings.seed)
        return [
            xxhash64(seed, lit(name), *content).alias(name)
            for name in _CONTENT_KEY_COLS
        ]

    def _with_rows(self, samples: DataFrame) -> DataFrame:
        """Join each sample to its input ``row``, deduplicating rows so each text is shuffled once.

        Heavily duplicated rows use a salted join to avoid skew.
        """
        rows = self._docs.select(struct("*").alias("row"), *self._row_hashes())
        hot_keys = HotKeys(self._layout, _CONTENT_KEY_COLS)
        if hot_keys.is_empty():
            return _drop_identical_rows(rows).join(samples, _CONTENT_KEY_COLS)
        (rows, hot_rows), (samples, hot_samples) = hot_keys.split(rows), hot_keys.split(
            materialize(samples)
        )
        hot_joined = hot_keys.join(
            hot_samples, _drop_identical_rows(hot_rows), by="copy"
        )
        return (
            _drop_identical_rows(rows)
            .join(samples, _CONTENT_KEY_COLS)
            .unionByName(hot_joined)
        )


def compute_source_targets(
    sizes: Sequence[int], weights: Sequence[float], settings: MixSettings
) -> list[Fraction]:
    """Allocate the word budget by weight, redistributing any excess over a source's cap."""
    if any(weight < 0 for weight in weights):
        raise ValueError("weights must not be negative")
    limits = [size * Fraction(settings.max_passes) for size in sizes]
    weights = list(map(Fraction, weights))
    remaining_words = sum(sizes) * Fraction(settings.total_share)
    remaining_weight = sum(weights)
    targets = [Fraction(0)] * len(sizes)
    weighted_sources = (source for source, weight in enumerate(weights) if weight)
    for source in sorted(
        weighted_sources, key=lambda source: limits[source] / weights[source]
    ):
        targets[source] = min(
            limits[source], remaining_words * weights[source] / remaining_weight
        )
        remaining_words = remaining_words - targets[source]
        remaining_weight = remaining_weight - weights[source]
    return targets


def permute(indexes: np.ndarray, counts: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Map each index through the pseudorandom permutation of ``range(count)`` for its key.

    Uses a Feistel network over the next power of four, with cycle walking until the value is in
    range (Black and Rogaway, 2002). No lookup table is needed, however many blocks a source has.
    """
    half_bits = ((np.frexp(counts)[1] + 1) // 2).astype(np.uint64)
    values = indexes.astype(np.uint64)
    counts = counts.astype(np.uint64)
    pending = np.arange(len(values))
    while len(pending):
        bits = half_bits[pending]
        mask = (1 << bits) - 1
        left = values[pending] >> bits
        right = values[pending] & mask
        for round_index in range(_FEISTEL_ROUNDS):
            left, right = right, left ^ (
                hash_combine(hash_combine(keys[pending], round_index), right) & mask
            )
        values[pending] = left << bits | right
        pending = pending[values[pending] >= counts[pending]]
    return values.astype(np.int64)


class _SlotPlan:
    """Assigns a block to each slot. A source's trailing partial block comes last in each full pass."""

    def __init__(self, sizes: np.ndarray, targets: np.ndarray, settings: MixSettings):
        self.sizes = sizes
        self.wanted = targets
        self.settings = settings
        self.blocks = -(-sizes // settings.block_words)
        full_passes, remainder = np.divmod(targets, np.maximum(sizes, 1))
        self.quotas = full_passes * self.blocks - (-remainder // settings.block_words)
        self.shards = int(-(-self.quotas.sum() // settings.blocks_per_shard))

    def shard(self, shard: int) -> pa.RecordBatch:
        seed = self.settings.seed
        block_words = self.settings.block_words
        offsets, counts = self._source_counts(shard)
        source = lengths_to_row_indices(counts)
        passes, index_in_pass = np.divmod(ranges(offsets, counts), self.blocks[source])
        size = self.sizes[source]
        words_in_pass = np.minimum(size, self.wanted[source] - passes * size)
        keys = hash_combine(
            hash_combine(hash_combine(source.astype(np.uint64), seed), passes), 1
        )
        block = index_in_pass.copy()
        is_full = index_in_pass < size // block_words
        block[is_full] = permute(
            index_in_pass[is_full], size[is_full] // block_words, keys[is_full]
        )
        return pa.record_batch(
            {
                "shard": np.full(len(source), shard),
                "slot": np.random.default_rng([seed, shard]).permutation(len(source)),
                "source_index": source,
                "pass": passes,
                "block": block,
                "words": np.minimum(
                    block_words, words_in_pass - index_in_pass * block_words
                ),
            }
        )

    def _source_counts(self, shard: int) -> tuple[np.ndarray, np.ndarray]:
        """Return each source's slot count in all preceding shards, and in this shard.

        Bisects the shard range until only this shard remains. Each split is seeded by its range,
        so all shards compute the same splits and their counts sum exactly to the quotas.
        """
        low = 0
        high = self.shards
        offsets = np.zeros_like(self.quotas)
        counts = self.quotas
        while high - low > 1:
            middle = (low + high) // 2
            rng = np.random.default_rng([self.settings.seed, low, high])
            first_half = _draw(
                rng, (middle - low) * self.settings.blocks_per_shard, counts
            )
            if shard < middle:
                high, counts = middle, first_half
            else:
                low = middle
                offsets = offsets + first_half
                counts = counts - first_half
        return offsets, counts


def _draw(
    rng: np.random.Generator, num_slots: int, available: np.ndarray
) -> np.ndarray:
    """Sample multinomial counts proportional to and capped at ``available``, resampling any excess."""
    counts = np.zeros_like(available)
    while shortfall := num_slots - counts.sum():
        remaining = available - counts
        counts += np.minimum(
            rng.multinomial(shortfall, remaining / remaining.sum()), remaining
        )
    return counts


def _plan_shards(
    plan: _SlotPlan, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        yield from map(plan.shard, batch["id"].to_pylist())


def _drop_identical_rows(rows: DataFrame) -> DataFrame:
    """Keep one arbitrary row per content key. Spark deduplicates map-side before the shuffle."""
    row_number = F.row_number().over(
        Window.partitionBy(*_CONTENT_KEY_COLS).orderBy("row_key")
    )
    return rows.withColumn("number", row_number).filter("number = 1").drop("number")


def _with_word_offsets(rows: DataFrame) -> DataFrame:
    """Return distinct rows with their number of ``copies`` and word ``offset`` in the source stream.

    The prefix sum is computed within ranges of ``row_key``, and only one total per range is
    exchanged, so even the largest source is distributed across all tasks.
    """
    range_bits = (4 * get_parallelism(rows.sparkSession)).bit_length()
    rows = rows.withColumn("range", shiftright("row_key", 64 - range_bits))
    keys = ["source_index", "range"]
    range_window = Window.partitionBy("source_index").orderBy("range")
    totals = rows.groupBy(*keys).agg(F.sum("size").alias("size"))
    range_offsets = totals.select(
        *keys, (F.sum("size").over(range_window) - col("size")).alias("base")
    )
    distinct_rows = rows.groupBy(*rows.columns).agg(count("*").alias("copies"))
    row_window = Window.partitionBy(*keys).orderBy(*_CONTENT_KEY_COLS)
    word_count = col("size") * col("copies")
    offset = col("base") + F.sum(word_count).over(row_window) - word_count
    return (
        distinct_rows.join(range_offsets, keys)
        .withColumn("offset", offset)
        .drop("range", "base")
    )


def _explode_copies(distinct_rows: DataFrame) -> DataFrame:
    """Explode each row into its ``copies``, numbered from 1 and placed at consecutive offsets.

    Copies are distributed across tasks in chunks.
    """
    chunk_starts = sequence(lit(1), col("copies"), lit(_COPIES_PER_CHUNK))
    chunks = distinct_rows.withColumn("first", explode(chunk_starts))
    chunks = chunks.repartition(
        get_parallelism(distinct_rows.sparkSession), *_CONTENT_KEY_COLS, "first"
    )
    chunk_end = least(col("first") + (_COPIES_PER_CHUNK - 1), col("copies"))
    rows = chunks.withColumn("copy", explode(sequence(col("first"), chunk_end)))
    offset = col("offset") + (col("copy") - 1) * col("size")
    return rows.withColumn("offset", offset).drop("first", "copies")


def _extract_span_words() -> Column:
    """Extract the words of ``row.text`` for each of the ``spans``, splitting the text only once."""

    def extract_spans(words: Column) -> Column:
        def extract_span(span: Column) -> Column:
            start = (span["start"] + 1).cast("int")
            length = span["length"].cast("int")
            return array_join(F.slice(words, start, length), " ")

        return transform("spans", extract_span)

    return transform(
        array(regexp_extract_all("row.text", lit(WORD_PATTERN), 0)), extract_spans
    )[0]
