"""Entry points that run each corpus operator on a full table in a data directory."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    concat_ws,
    crc32,
    length,
    lit,
    lower,
    regexp_replace,
    replace,
    sha2,
    size,
    trim,
)

from shelfcast.llm import quality_rules, toxicity
from shelfcast.llm.bpe import BytePairTokenizer
from shelfcast.llm.exact_dedup import ExactDedupIndex
from shelfcast.llm.execution import materialize
from shelfcast.llm.html_extraction import extract_main_text
from shelfcast.llm.jaccard_join import JaccardJoin
from shelfcast.llm.line_dedup import drop_template_lines
from shelfcast.llm.mixing import MixSettings, Mixture, cyclic_weights
from shelfcast.llm.substring_dedup import remove_repeated_passages
from shelfcast.llm.words import WHITESPACE
from shelfcast.sources.scratch import create_scratch_dir

# Texts scoring at or above this threshold are classified as toxic.
TOXICITY_THRESHOLD = 0.7
TOKENIZER_FILE = "byte_bpe_50k.json"

# DuckDB equivalent of ``exact_dedup``.
EXACT_DEDUP_SQL = r"""
WITH compared AS (
    SELECT
        doc_id,
        length(coalesce(text, '')) AS code_points,
        regexp_replace(coalesce(text, ''), '[\x20\x09-\x0D]', '', 'g') AS content
    FROM documents
)
SELECT
    doc_id,
    first_value(doc_id) OVER (PARTITION BY content ORDER BY code_points DESC, doc_id) AS keep_id,
    count(*) OVER (PARTITION BY content) AS group_size,
    doc_id = keep_id AS kept,
    sha256(content) AS text_sha256
FROM compared
"""


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{data_dir}/{name}.parquet")


def held_out() -> Column:
    """Flag the holdout set: the third of the documents excluded from all model training."""
    return crc32(col("doc_id").cast("string")) % 3 == 1


def train_toxicity_model(spark: SparkSession, data_dir: str) -> toxicity.ToxicityModel:
    """Train a toxicity model on the documents and labels, excluding the holdout set."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    return toxicity.fit_from_labels(
        docs.filter(~held_out()), labels.filter(~held_out())
    )


def build_default_mixture(docs: DataFrame) -> Mixture:
    """Build a mixture of 1.5x the corpus words, with cyclic weights 3, 1, 2 and at most two passes."""
    return Mixture(
        docs, cyclic_weights(3, 1, 2), MixSettings(total_share=1.5, max_passes=2)
    )


def load_default_tokenizer(
    spark: SparkSession, tokenizer_dir: str | None = None
) -> BytePairTokenizer:
    """Load the tokenizer from ``tokenizer_dir``, or else the ``TOKENIZER_DIR`` environment variable."""
    directory = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not directory:
        raise ValueError(f"set TOKENIZER_DIR to the folder that holds {TOKENIZER_FILE}")
    return BytePairTokenizer(spark, os.path.join(directory, TOKENIZER_FILE))


def tokenize_documents(docs: DataFrame, tokenizer: BytePairTokenizer) -> DataFrame:
    """Return each document's token ``ids``, token count, and digests of the ids and decoded text."""
    round_trips = docs.select("doc_id", tokenizer.round_trip("text").alias("trip"))
    return round_trips.select(
        "doc_id",
        size("trip.ids").cast("long").alias("n_tokens"),
        sha2(concat_ws(",", col("trip.ids").cast("array<string>")), 256).alias(
            "ids_sha256"
        ),
        sha2("trip.decoded", 256).alias("decoded_sha256"),
        "trip.ids",
    )


def substring_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove 13-word n-grams that occur in an earlier document, and summarise each result."""
    deduplicated = remove_repeated_passages(read_table(spark, data_dir, "documents"))
    text_digest = sha2(_collapse_spaces(col("text")), 256).alias("kept_sha256")
    return deduplicated.select("doc_id", "n_words", "n_removed", text_digest, "removed")


def page_text(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each page."""
    pages = read_table(spark, data_dir, "pages").select(
        "page_id", "url", extract_main_text().alias("text")
    )
    return pages.withColumn("n_chars", length("text").cast("long"))


def bpe_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return digests of each document's token ids and decoded text."""
    docs = read_table(spark, data_dir, "documents")
    return tokenize_documents(docs, load_default_tokenizer(spark)).drop("ids")


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's statistics and whether it passes the base checks and learned rules."""
    statistics = materialize(
        quality_rules.compute_quality_statistics(
            read_table(spark, data_dir, "documents")
        )
    )
    labels = read_table(spark, data_dir, "labels").filter(~held_out())
    rules = quality_rules.learn_quality_rules(statistics, labels)
    count_cols = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]
    flagged = quality_rules.apply_quality_rules(statistics, rules)
    return flagged.select("doc_id", *count_cols, "base_failed", "kept", "rejected_by")


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines whose template occurs in five or more documents."""
    return drop_template_lines(read_table(spark, data_dir, "documents"))


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity ``score`` and whether it was ``held_out`` from training."""
    score = train_toxicity_model(spark, data_dir).score().alias("score")
    docs = read_table(spark, data_dir, "documents")
    scored = docs.select("doc_id", held_out().alias("held_out"), score)
    return scored.withColumn(
        "predicted", (col("score") >= TOXICITY_THRESHOLD).cast("int")
    )


def source_mixture(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words the default mixture samples from each document."""
    return build_default_mixture(read_table(spark, data_dir, "documents")).account()


def jaccard_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicate documents at a Jaccard threshold of 0.8 on five-word shingles."""
    return JaccardJoin(read_table(spark, data_dir, "documents")).components()


def exact_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Choose one document to keep from each group whose texts differ only in whitespace."""
    # The streaming file source rejects a single-file path but accepts a glob that matches it.
    index = ExactDedupIndex(
        spark, f"{data_dir}/documents.{{parquet}}", create_scratch_dir(spark, "copies")
    )
    digest = lower(F.hex("digest")).alias("text_sha256")
    return index.decisions().select("doc_id", "keep_id", "group_size", "kept", digest)


def _collapse_spaces(text: Column) -> Column:
    for character in WHITESPACE.decode().strip(" "):
        text = replace(text, lit(character), lit(" "))
    return trim(regexp_replace(text, "  +", " "))
