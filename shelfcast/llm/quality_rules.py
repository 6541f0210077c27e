"""Quality filter based on interpretable threshold rules learned from labelled documents."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, greatest, lit, xxhash64

from shelfcast.llm.decision_lists import (
    RuleLearnerSettings,
    Rule,
    first_matching_rule,
    learn_rules,
)
from shelfcast.llm.text_statistics import text_statistics

# Ratio features available to rules in addition to ``n_words``, as (numerator, denominator).
RATIO_FEATURES = {
    "mean_word_length": ("word_chars", "n_words"),
    "symbols_per_word": ("n_symbols", "n_words"),
    "marks_per_word": ("n_marks", "n_words"),
    "upper_case_share": ("n_upper", "word_chars"),
    "digit_share": ("n_digits", "word_chars"),
    "words_per_line": ("n_words", "n_lines"),
    "duplicate_line_share": ("n_dup_lines", "n_lines"),
    "repeated_word_share": ("n_repeat_words", "n_words"),
    "distinct_word_share": ("n_distinct_words", "n_words"),
}


def compute_quality_statistics(docs: DataFrame) -> DataFrame:
    """Return ``doc_id`` and text statistics for each input row. Null text is treated as empty."""
    return docs.select("doc_id", text_statistics().alias("counts")).select(
        "doc_id", "counts.*"
    )


def learn_quality_rules(
    statistics: DataFrame,
    labels: DataFrame,
    max_examples: int = 100_000,
    settings: RuleLearnerSettings = RuleLearnerSettings(),
) -> list[Rule]:
    """Learn rules that reject documents that pass the base checks but are labelled ``quality`` 0.

    Trains on at most ``max_examples`` labelled rows, sampled by a hash of ``doc_id``. Null labels
    and ids are ignored, and an id with multiple labels gets the lowest one. Returns no rules unless
    both classes are present.
    """
    doc_labels = labels.dropna(subset=["doc_id", "quality"]).groupBy("doc_id")
    doc_labels = doc_labels.agg((F.min(col("quality").cast("int")) == 0).alias("poor"))
    feature_cols = [column.alias(name) for name, column in _feature_columns().items()]
    passing_docs = statistics.where(~_fails_base_checks())
    labelled = passing_docs.select("doc_id", *feature_cols).join(doc_labels, "doc_id")
    sampled = labelled.orderBy(xxhash64("doc_id"), *labelled.columns).limit(
        max_examples
    )
    examples = sampled.drop("doc_id").toArrow().to_pandas()
    is_low_quality = examples.pop("poor").to_numpy(bool)
    return learn_rules(examples, is_low_quality, settings)


def apply_quality_rules(statistics: DataFrame, rules: list[Rule]) -> DataFrame:
    """Add ``base_failed``, ``rejected_by`` (the first matching rule, or null) and ``kept`` columns."""
    flagged = statistics.withColumns(
        {
            "base_failed": _fails_base_checks(),
            "rejected_by": first_matching_rule(rules, _feature_columns()),
        }
    )
    return flagged.withColumn("kept", ~col("base_failed") & col("rejected_by").isNull())


def _fails_base_checks() -> Column:
    """Flag documents with fewer than 10 words, or more than 20% of words in repeated n-grams."""
    return (col("n_words") < 10) | (100 * col("n_repeat_words") > 20 * col("n_words"))


def _feature_columns() -> dict[str, Column]:
    ratios = {
        name: col(numer) / greatest(denom, lit(1))
        for name, (numer, denom) in RATIO_FEATURES.items()
    }
    return {"n_words": col("n_words").cast("double"), **ratios}
