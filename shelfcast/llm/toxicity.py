"""Toxicity scoring with non-negative positive-unlabelled (PU) learning (Kiryo et al., 2017).

Moderation labels toxic text but never confirms clean text. Unlabelled text is a mixture of both
in known proportions, so the risk on clean text equals the risk on unlabelled text minus ``prior``
times the risk on toxic text. Constraining this estimate to be non-negative prevents overfitting.

The model is linear in *terms*: whole words and word prefixes, which capture inflections. Only the
positive examples are sampled. Every unlabelled text is used both for feature selection and in one
of the shards whose classifiers are averaged.
"""

import math
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    broadcast,
    col,
    desc,
    lit,
    monotonically_increasing_id,
    pmod,
    xxhash64,
)

from shelfcast.functions.hashing import hash_combine
from shelfcast.llm.arrays import to_list_array, lengths_to_row_indices, ranges, runs
from shelfcast.llm.execution import (
    map_text_batches,
    materialize,
    apply_text_udf,
    sanitize_text,
)
from shelfcast.llm.pu_learning import DesignMatrix, fit_weights, sigmoid
from shelfcast.llm.words import WordIndex, byte_class, duplicate_mask

_WORD_BYTES = byte_class(lambda byte: byte > 127 or chr(byte).isalnum())
# Latin-1 symbols, general punctuation and CJK punctuation delimit words, like ASCII punctuation.
_UNICODE_PUNCTUATION_PATTERN = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{303F}]"
# Byte lengths of the word prefixes used as terms.
_PREFIX_LENGTHS = (4, 5, 6, 7, 8, 10, 12)
# A selected term must meet both thresholds: effect size (odds ratio) and significance (G-test).
_MIN_ODDS_RATIO = 3
_MIN_G_STATISTIC = 19.5
# Each example contributes only its top terms, so near-duplicates cannot dominate the selection.
_NOMINATIONS = 16
_TERM_COUNTS_TYPE = "struct<terms: array<int>, counts: array<int>, forms: long>"


@dataclass(frozen=True)
class ToxicitySettings:
    """Size limits for training.

    Up to ``max_examples`` toxic texts are sampled by hash. Their ``max_candidates`` most frequent
    terms are counted over the corpus, and up to ``max_terms`` of those become features. One
    classifier is fitted per shard of about ``shard_rows`` unlabelled texts.
    """

    max_examples: int = 20_000
    max_candidates: int = 500_000
    max_terms: int = 2_000
    shard_rows: int = 100_000


@dataclass(frozen=True)
class ToxicityModel:
    """A fitted model: term hashes and one weight per ``_build_design_matrix`` column."""

    terms: np.ndarray
    weights: np.ndarray

    def score(self, text: Column | str = "text") -> Column:
        """Score the full text from 0 to 1 (most likely toxic). Null is scored as empty text."""
        terms = pd.Index(self.terms)
        weights = self.weights

        def score_texts(texts: pa.Array) -> pa.Array:
            return pa.array(
                sigmoid(
                    _build_design_matrix(_count_terms_per_text(texts, terms)).margins(
                        weights
                    )
                )
            )

        return apply_text_udf(score_texts, "double", text)


def fit_from_labels(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Fit a model with the ``docs`` labelled ``toxic`` as positives and all ``docs`` as unlabelled.

    Labels of 0 are used only to estimate the prior. Null labels and ids are ignored, and an id
    with multiple labels is toxic if any of them is positive.
    """
    doc_labels = labels.dropna(subset=["doc_id", "toxic"]).groupBy("doc_id")
    doc_labels = doc_labels.agg(F.max(col("toxic").cast("int")).alias("toxic"))
    (prior,) = doc_labels.agg(avg("toxic")).first()
    sampled_ids = (
        doc_labels.where("toxic = 1")
        .orderBy(xxhash64("doc_id"))
        .limit(settings.max_examples)
    )
    toxic = docs.select("doc_id", "text").join(broadcast(sampled_ids), "doc_id", "semi")
    return fit(toxic, docs, prior or 0.0, settings)


def fit(
    toxic: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings = ToxicitySettings(),
) -> ToxicityModel:
    """Fit a model on the ``text`` of both inputs; ``prior`` is the toxic fraction of ``unlabelled``.

    Rows are not deduplicated. If either input is empty or no term is discriminative, the model
    scores every text as ``prior``.
    """
    if not 0 <= prior <= 1:
        raise ValueError("prior must lie between 0 and 1")
    unlabelled = unlabelled.select(sanitize_text().alias("text"))
    positives = _sample_positives(toxic, settings.max_examples)
    terms = _select_terms(positives, unlabelled, prior, settings)
    if not len(terms) or prior in (0, 1):
        odds = (prior + 1e-12) / (1 - prior + 1e-12)
        return ToxicityModel(terms[:0], np.array([math.log(odds), 0.0]))
    return ToxicityModel(
        terms, _fit_and_average_shards(positives, unlabelled, terms, prior, settings)
    )


def _sample_positives(toxic: DataFrame, max_examples: int) -> DataFrame:
    positives = materialize(toxic.select(sanitize_text().alias("text")))
    if positives.count() <= max_examples:
        return positives
    return materialize(positives.orderBy(xxhash64("text")).limit(max_examples))


def _select_terms(
    positives: DataFrame,
    unlabelled: DataFrame,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Select the terms most significantly overrepresented in positives versus unlabelled texts."""
    positive_counts = materialize(
        _count_corpus_terms(positives, lambda extracted: extracted.terms)
    )
    candidates = _collect_top_terms(positive_counts, settings.max_candidates)
    if candidates.empty:
        return np.empty(0, np.int64)
    candidates_broadcast = positives.sparkSession.sparkContext.broadcast(
        candidates.index
    )

    def filter_candidates(extracted: _ExtractedTerms) -> np.ndarray:
        return extracted.terms[
            candidates_broadcast.value.get_indexer(extracted.terms) >= 0
        ]

    corpus_counts = _collect_term_counts(
        _count_corpus_terms(unlabelled, filter_candidates)
    )
    g_scores = _g_statistic(
        candidates, corpus_counts.reindex(candidates.index, fill_value=0), prior
    )
    g_scores = g_scores[g_scores >= _MIN_G_STATISTIC].sort_values(
        ascending=False, kind="stable"
    )
    if g_scores.empty:
        return np.empty(0, np.int64)
    ranked_terms = g_scores.index

    def select_top_per_text(extracted: _ExtractedTerms) -> np.ndarray:
        text_idx, term_idx, _ = _count_text_term_pairs(extracted, ranked_terms)
        _, terms_per_text = runs(text_idx)
        return ranked_terms.to_numpy()[
            term_idx[ranges(0, terms_per_text) < _NOMINATIONS]
        ]

    return _collect_top_terms(
        _count_corpus_terms(positives, select_top_per_text), settings.max_terms
    ).index.to_numpy()


def _g_statistic(
    positive_counts: pd.Series, corpus_counts: pd.Series, prior: float
) -> pd.Series:
    """Compute the G statistic of each term's count in the positives against its corpus rate."""
    if not corpus_counts.any():
        return corpus_counts
    expected = corpus_counts.clip(lower=1) * (
        positive_counts.sum() / corpus_counts.sum()
    )
    g_scores = 2 * (
        positive_counts * np.log(positive_counts / expected)
        - positive_counts
        + expected
    )
    min_lift = _MIN_ODDS_RATIO / (1 + (_MIN_ODDS_RATIO - 1) * prior)
    return g_scores.where(positive_counts > min_lift * expected, 0)


def _fit_and_average_shards(
    positives: DataFrame,
    unlabelled: DataFrame,
    terms: np.ndarray,
    prior: float,
    settings: ToxicitySettings,
) -> np.ndarray:
    """Fit the positives against each shard of unlabelled texts and average the weights."""
    vocabulary = pd.Index(terms)
    n_features = 2 + 2 * len(terms)
    term_counts = apply_text_udf(
        lambda texts: _count_terms_per_text(texts, vocabulary),
        _TERM_COUNTS_TYPE,
        "text",
    ).alias("row")
    positive_rows = (
        positives.select(term_counts).orderBy("row").toArrow()["row"].combine_chunks()
    )
    positive_rows = positives.sparkSession.sparkContext.broadcast(positive_rows)

    def fit_shard(shard: pa.Table) -> pa.Table:
        unlabelled_matrix = _build_design_matrix(shard["row"].combine_chunks())
        weights = fit_weights(
            _build_design_matrix(positive_rows.value),
            unlabelled_matrix,
            prior,
            n_features,
        )
        row_counts = np.full(n_features, len(shard))
        return pa.table(
            {"column": np.arange(n_features), "weight": weights, "rows": row_counts}
        )

    # Shard by row id rather than content so heavily duplicated texts are spread evenly.
    unlabelled_rows = materialize(
        unlabelled.select(term_counts, monotonically_increasing_id().alias("number"))
    )
    n_shards = math.ceil(unlabelled_rows.count() / settings.shard_rows)
    sharded = unlabelled_rows.select(
        pmod(xxhash64("number"), lit(n_shards)).alias("shard"), "row"
    )
    shard_weights = sharded.groupBy("shard").applyInArrow(
        fit_shard, "column long, weight double, rows long"
    )
    weighted_mean = F.sum(col("weight") * col("rows")) / F.sum("rows")
    averaged = (
        shard_weights.groupBy("column").agg(weighted_mean.alias("weight")).toArrow()
    )
    return averaged.sort_by("column")["weight"].to_numpy()


class _ExtractedTerms(NamedTuple):
    """Terms extracted from a batch of texts.

    ``text`` (text index) and ``terms`` (term hash) are parallel arrays with one entry per term of
    each distinct word in a text. ``forms`` is the number of distinct words per text.
    """

    text: np.ndarray
    terms: np.ndarray
    forms: np.ndarray


def _extract_terms(texts: pa.Array) -> _ExtractedTerms:
    words = WordIndex(
        pc.utf8_lower(
            pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
        ),
        _WORD_BYTES,
    )
    text_idx = lengths_to_row_indices(words.counts)
    distinct_idx = np.flatnonzero(~duplicate_mask(words.hashes, text_idx))
    term_groups = [(distinct_idx, hash_combine(words.hashes[distinct_idx], 1))]
    eligible_idx = distinct_idx
    for length in _PREFIX_LENGTHS:
        eligible_idx = eligible_idx[words.lengths[eligible_idx] >= length]
        term_groups.append(
            (
                eligible_idx,
                words.hash_bytes(
                    words.starts[eligible_idx], np.full(len(eligible_idx), length)
                ),
            )
        )
    word_idx, terms = map(np.concatenate, zip(*term_groups))
    n_distinct_words = np.bincount(text_idx[distinct_idx], minlength=len(texts))
    return _ExtractedTerms(text_idx[word_idx], terms.view(np.int64), n_distinct_words)


def _count_text_term_pairs(
    extracted: _ExtractedTerms, terms: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, index in ``terms`` and count of each pair, sorted by text then term."""
    term_idx = terms.get_indexer(extracted.terms)
    pairs, counts = np.unique(
        (extracted.text << 32 | term_idx)[term_idx >= 0], return_counts=True
    )
    return pairs >> 32, pairs & 0xFFFFFFFF, counts


def _count_terms_per_text(texts: pa.Array, terms: pd.Index) -> pa.StructArray:
    """Return one ``_TERM_COUNTS_TYPE`` struct per text."""
    extracted = _extract_terms(texts)
    text_idx, *columns = _count_text_term_pairs(extracted, terms)
    lengths = np.bincount(text_idx, minlength=len(texts))
    list_arrays = [
        to_list_array(values.astype(np.int32), lengths) for values in columns
    ]
    return pa.StructArray.from_arrays(
        [*list_arrays, extracted.forms], ["terms", "counts", "forms"]
    )


def _build_design_matrix(term_counts: pa.StructArray) -> DesignMatrix:
    """Build the features: an intercept, the distinct word count, and each term's count and density."""
    terms, counts, n_distinct_words = term_counts.flatten()
    n_distinct_words = n_distinct_words.to_numpy()
    text_idx = lengths_to_row_indices(terms.value_lengths().to_numpy())
    terms = terms.flatten().to_numpy()
    counts = counts.flatten().to_numpy()
    density_pct = 100 * counts / n_distinct_words[text_idx]
    return DesignMatrix(
        dense=np.stack(
            [np.ones(len(n_distinct_words)), np.log1p(n_distinct_words / 100)]
        ),
        rows=np.tile(text_idx, 2),
        columns=np.concatenate([2 * terms, 2 * terms + 1]).astype(np.intp),
        values=np.log1p(np.concatenate([counts, density_pct])),
    )


def _count_corpus_terms(
    texts: DataFrame, term_selector: Callable[[_ExtractedTerms], np.ndarray]
) -> DataFrame:
    """Return ``term`` and its total ``count`` across all texts for the terms ``term_selector`` keeps."""

    def count_batch(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
        terms, counts = np.unique(
            term_selector(_extract_terms(batch["text"])), return_counts=True
        )
        yield pa.record_batch({"term": terms, "count": counts})

    partial_counts = map_text_batches(
        texts, count_batch, "term long, count long", slice_bytes=2 << 20
    )
    return partial_counts.groupBy("term").agg(F.sum("count").alias("count"))


def _collect_top_terms(counts: DataFrame, max_terms: int) -> pd.Series:
    return _collect_term_counts(
        counts.where("count > 1").orderBy(desc("count"), "term").limit(max_terms)
    )


def _collect_term_counts(counts: DataFrame) -> pd.Series:
    """Collect term counts to the driver, sorted by term. The input must be bounded in size."""
    return counts.toArrow().to_pandas().set_index("term")["count"].sort_index()
