"""Remove boilerplate lines using log template mining (based on Drain, He et al., 2017).

A fixed-depth parse tree assigns each line to a *leaf*, first by token count and then by leading
tokens. Tokens containing a digit are masked as variables up front. Within a leaf, a *field* is a
(position, token) pair, and its *support* is the number of documents that contain it. A line matches
a template if enough of its fields have high support; its low-support fields also become variables.
Lines whose template occurs in enough documents are dropped.

Counting support, instead of merging lines incrementally, makes the result independent of row order
and allows a skewed leaf to be salted across many tasks.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, lit, pmod, struct, xxhash64

from shelfcast.functions.hashing import hash_combine
from shelfcast.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
    lengths_to_row_indices,
    ranges,
    row_sums,
)
from shelfcast.llm.execution import (
    BUCKET_BYTES,
    compute_num_buckets,
    select_id_and_text,
    map_text_batches,
    materialize,
    materialize_with_cleanup,
)
from shelfcast.llm.hot_keys import SALT_COL, HotKeys, with_group_aggregates
from shelfcast.llm.words import WordIndex, byte_class, duplicate_mask

WILDCARD = "<*>"

_DIGITS = byte_class(lambda byte: bytes([byte]).isdigit())
_WILDCARD_HASH = 0
_LINE_SCHEMA = (
    "doc_id long, row_key long, line int, leaf long, bytes long, tokens binary"
)
_MATCH_SCHEMA = "doc_id long, row_key long, line int, template long, first int, variables array<int>"
_RESULT_SCHEMA = (
    "doc_id long, text string, n_lines long, n_dropped long, templates array<string>"
)


@dataclass(frozen=True)
class TemplateSettings:
    """Settings for template matching.

    Attributes:
        leading_tokens: Number of leading tokens the parse tree uses to assign a line to a leaf.
        similarity: Minimum fraction of a line's fields that its template must retain.
        min_documents: Minimum number of documents in which a template must occur to be dropped.
    """

    leading_tokens: int = 2
    similarity: float = 0.7
    min_documents: int = 5


def drop_template_lines(
    docs: DataFrame,
    settings: TemplateSettings = TemplateSettings(),
    bucket_bytes: int = BUCKET_BYTES,
) -> DataFrame:
    """Remove all lines that match a frequent template, including the first occurrence.

    Returns one row per input row: ``doc_id``, the remaining ``text``, the original ``n_lines``,
    ``n_dropped``, and the sorted ``templates`` that were dropped. Deduplicate whole documents
    first, or heavily duplicated ones will lose all their lines.

    A null or empty text has no lines and yields an empty text. Blank lines are preserved. Rows with
    the same id and text count as one document, and a null id is treated like any other id. Long
    lines and texts are never truncated.
    """
    if not 0 < settings.similarity <= 1 or settings.min_documents < 2:
        raise ValueError(
            "similarity must be above 0 and at most 1, and min_documents at least 2"
        )
    docs = select_id_and_text(docs).withColumn("row_key", xxhash64("doc_id", "text"))
    matches = materialize_with_cleanup(
        docs.sparkSession, lambda: _match_lines(docs, settings, bucket_bytes)
    )
    with_doc_counts = with_group_aggregates(
        matches, ["template"], {"documents": F.sum("first")}, by="row_key"
    )
    frequent_matches = with_doc_counts.filter(
        col("documents") >= settings.min_documents
    )
    join_key = struct("doc_id", "row_key").alias("row")
    drops = frequent_matches.groupBy(join_key).agg(
        collect_list(struct("line", "variables")).alias("drops")
    )
    docs_with_drops = (
        docs.select("doc_id", "text", join_key).join(drops, "row", "left").drop("row")
    )
    return map_text_batches(docs_with_drops, _drop_lines, _RESULT_SCHEMA)


def _match_lines(
    docs: DataFrame, settings: TemplateSettings, bucket_bytes: int
) -> DataFrame:
    """Return the lines that match a template, bucketing by leaf and salting skewed leaves."""
    lines = map_text_batches(
        docs, partial(_parse_lines, depth=settings.leading_tokens), _LINE_SCHEMA
    )
    hot_leaves = HotKeys(
        lines, ["leaf"], weight=col("bytes"), limit=max(1, bucket_bytes // 16)
    )
    bucket = pmod(
        xxhash64("leaf", SALT_COL), lit(compute_num_buckets(docs, bucket_bytes))
    )
    bucketed_lines = materialize(
        hot_leaves.spread(lines, by="row_key")
        .withColumns({"bucket": bucket, "crowded": col("_hot").isNotNull()})
        .drop("_hot", SALT_COL, "bytes")
    )
    partial_support = bucketed_lines.filter("crowded").groupBy("bucket")
    partial_support = partial_support.applyInArrow(
        _count_fields, "bucket long, field long, support long"
    )
    total_support = partial_support.withColumn(
        "support", F.sum("support").over(Window.partitionBy("field"))
    )
    frequent_fields = materialize(
        total_support.filter(col("support") >= settings.min_documents)
    )

    def match_bucket(lines: pa.Table, global_support: pa.Table) -> pa.Table:
        return _assign_templates(lines, global_support, settings)

    cogrouped = bucketed_lines.groupBy("bucket").cogroup(
        frequent_fields.groupBy("bucket")
    )
    return cogrouped.applyInArrow(match_bucket, _MATCH_SCHEMA)


def _parse_lines(batch: pa.RecordBatch, depth: int) -> Iterator[pa.RecordBatch]:
    """Yield the leaf and the 32-bit token hashes of each non-blank line.

    Lines in which every token contains a digit are not masked; otherwise all such lines with the
    same token count would be indistinguishable.
    """
    words = WordIndex(batch["text"])
    counts = np.diff(words.starts.searchsorted(words.line_bounds))
    lines = np.flatnonzero(counts)
    counts = counts[lines]
    first_lines = words.line_bounds.searchsorted(words.text_starts)
    doc_indices = first_lines.searchsorted(lines, side="right") - 1

    has_digit = np.zeros(len(words), bool)
    has_digit[
        words.starts.searchsorted(np.flatnonzero(words.bytes_in(_DIGITS)), "right") - 1
    ] = True
    tokens = np.maximum(words.hashes >> 32, 1).astype(np.uint32)
    tokens[has_digit & np.repeat(row_sums(has_digit, counts) < counts, counts)] = (
        _WILDCARD_HASH
    )

    leaf = hash_combine(counts.astype(np.uint64), 1)
    token_offsets = lengths_to_offsets(counts)[:-1]
    for position in range(depth):
        leaf = hash_combine(
            leaf, tokens[token_offsets + np.minimum(position, counts - 1)]
        )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"].take(doc_indices),
            "row_key": batch["row_key"].take(doc_indices),
            "line": (lines - first_lines[doc_indices]).astype(np.int32),
            "leaf": leaf.view(np.int64),
            "bytes": np.diff(words.line_bounds)[lines],
            "tokens": to_binary_array(tokens, counts),
        }
    )


class _FieldIndex:
    """Maps each token in a table of lines to its slot (leaf and position), field and support."""

    def __init__(self, lines: pa.Table):
        self.tokens, self.counts = from_binary_array(lines["tokens"], np.uint32)
        self.line, self.position = lengths_to_row_indices(self.counts), ranges(
            0, self.counts
        )
        self.slots = hash_combine(
            lines["leaf"].to_numpy().view(np.uint64)[self.line], self.position
        )
        fields = hash_combine(self.slots, self.tokens)
        self.distinct, self.index = np.unique(
            fields.view(np.int64), return_inverse=True
        )
        is_first_in_doc = ~duplicate_mask(
            fields, lines["row_key"].to_numpy()[self.line]
        )
        self.support = np.bincount(
            self.index[is_first_in_doc], minlength=len(self.distinct)
        )


def _count_fields(lines: pa.Table) -> pa.Table:
    fields = _FieldIndex(lines)
    bucket = np.full(len(fields.distinct), lines["bucket"][0].as_py())
    return pa.table(
        {"bucket": bucket, "field": fields.distinct, "support": fields.support}
    )


def _assign_templates(
    lines: pa.Table, global_support: pa.Table, settings: TemplateSettings
) -> pa.Table:
    """Assign a template to each matching line.

    A line's support is the minimum support among the top ``similarity`` fraction of its fields. The
    line matches if that is at least ``min_documents``. Fields whose support is below
    ``min_documents``, or below half the line's support, become variables.
    """
    _, leaf_indices, leaf_sizes = np.unique(
        lines["leaf"], return_inverse=True, return_counts=True
    )
    lines = lines.filter(
        (leaf_sizes[leaf_indices] >= settings.min_documents)
        | lines["crowded"].to_numpy()
    )
    fields = _FieldIndex(lines)
    hot_field_indices = fields.distinct.searchsorted(global_support["field"].to_numpy())
    fields.support[hot_field_indices] = global_support["support"].to_numpy()
    support = fields.support[fields.index]

    min_constants = (
        np.ceil(settings.similarity * fields.counts - 1e-9).astype(np.int64).clip(1)
    )
    sorted_support = np.sort(fields.line << 40 | support) & ((1 << 40) - 1)
    line_support = sorted_support[lengths_to_offsets(fields.counts)[1:] - min_constants]
    has_low_support = (support < settings.min_documents) | (
        2 * support < line_support[fields.line]
    )
    tokens = np.where(has_low_support, _WILDCARD_HASH, fields.tokens)
    template = row_sums(hash_combine(fields.slots, tokens), fields.counts)
    is_variable = tokens == _WILDCARD_HASH
    positions = fields.position[is_variable].astype(np.int32)
    variables = to_list_array(positions, row_sums(is_variable, fields.counts))

    is_match = line_support >= settings.min_documents
    lines, template = lines.filter(is_match), template[is_match]
    is_first_in_doc = ~duplicate_mask(template, lines["row_key"].to_numpy())
    return pa.table(
        {
            **{name: lines[name] for name in ("doc_id", "row_key", "line")},
            "template": template.view(np.int64),
            "first": is_first_in_doc.astype(np.int32),
            "variables": variables.filter(is_match),
        }
    )


def _drop_lines(batch: pa.RecordBatch) -> Iterator[pa.RecordBatch]:
    texts = []
    line_counts = []
    drop_counts = []
    templates = []
    for text, drops in zip(batch["text"].to_pylist(), batch["drops"].to_pylist()):
        lines = text.split("\n") if text else []
        variables_by_line = {drop["line"]: drop["variables"] for drop in drops or ()}
        texts.append(
            "\n".join(
                line for i, line in enumerate(lines) if i not in variables_by_line
            )
        )
        line_counts.append(len(lines))
        drop_counts.append(len(variables_by_line))
        templates.append(
            sorted(
                {
                    _render_template(lines[i], variables_by_line[i])
                    for i in variables_by_line
                }
            )
        )
    yield pa.record_batch(
        {
            "doc_id": batch["doc_id"],
            "text": texts,
            "n_lines": line_counts,
            "n_dropped": drop_counts,
            "templates": pa.array(templates, pa.list_(pa.string())),
        }
    )


def _render_template(line: str, variable_positions: list[int]) -> str:
    tokens = line.encode().split()
    for position in variable_positions:
        tokens[position] = WILDCARD.encode()
    return b" ".join(tokens).decode()
