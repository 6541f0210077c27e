"""Tests for text statistics against a Python reference, and for learned rules on held-out rows."""

from collections import Counter

import numpy as np
import pandas as pd
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import avg, col

from shelfcast.llm import quality_rules, queries
from shelfcast.llm.decision_lists import (
    Condition,
    Rule,
    first_matching_rule,
    learn_rules,
)
from shelfcast.llm.text_statistics import _compute_statistics
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, split_words
from tests.support import make_df, collect_tuples

FRAGMENTS = ["a ", "a\n", "é#", "\r", "\n", "😀"]
BASE_COUNT_COLUMNS = [
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
]


def expected_base_counts(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    ngrams = [tuple(words[start : start + 5]) for start in range(len(words) - 4)]
    ngram_counts = Counter(ngrams)
    repeated_positions = {
        i + offset
        for i, ngram in enumerate(ngrams)
        if ngram_counts[ngram] > 1
        for offset in range(5)
    }
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        len(repeated_positions),
    )


@settings(database=None, deadline=None, max_examples=300)
@given(st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join), min_size=1))
def test_counts_match_python_reference(texts):
    actual = [
        tuple(row[name] for name in BASE_COUNT_COLUMNS)
        for row in _compute_statistics(pa.array(texts)).to_pylist()
    ]
    assert actual == list(map(expected_base_counts, texts))


def test_sequential_covering_recovers_true_rules_despite_label_noise():
    rng = np.random.default_rng(0)
    features = pd.DataFrame(rng.random((8000, 4)), columns=list("abcd"))
    true_labels = (
        ((features.a > 0.7) & (features.b <= 0.4)) | (features.c > 0.9)
    ).to_numpy()
    noisy_labels = true_labels ^ (rng.random(8000) < 0.03)
    rules = learn_rules(features[:6000], noisy_labels[:6000])
    predictions = np.any([rule.test(features) for rule in rules], axis=0)
    assert (predictions == true_labels)[6000:].mean() > 0.99
    assert len(rules) <= 4
    assert "d" not in {
        condition.feature for rule in rules[:2] for condition in rule[:2]
    }


def test_uninformative_features_yield_no_rules():
    features = pd.DataFrame({"tied": np.ones(300), "two": np.arange(300) % 2})
    assert learn_rules(features, np.arange(300) % 3 == 0) == []
    assert learn_rules(features, np.ones(300, bool)) == []


def test_first_matching_rule_takes_precedence(spark):
    rules = [
        Rule([Condition("x", True, 1), Condition("x", False, 2)]),
        Rule([Condition("x", True, 0)]),
    ]
    matched_df = spark.range(4).select(
        "id", first_matching_rule(rules, {"x": col("id")})
    )
    assert collect_tuples(matched_df) == [
        (0, None),
        (1, "x > 0"),
        (2, "x > 1 AND x <= 2"),
        (3, "x > 0"),
    ]


def test_handles_edge_case_rows_and_empty_input(spark):
    texts = [*EDGE_CASE_TEXTS, " ".join(map(str, range(300_000)))]
    rows = [*enumerate(texts), (6, texts[6]), (None, texts[6])]
    statistics_df = quality_rules.compute_quality_statistics(make_corpus(spark, rows))
    for labels in ([], [(0, 0), (6, 1), (6, None), (None, 0)]):
        rules = quality_rules.learn_quality_rules(
            statistics_df, make_df(spark, "doc_id long, quality int", labels)
        )
        assert rules == []
    retained_df = quality_rules.apply_quality_rules(statistics_df, rules).where("kept")
    assert collect_tuples(retained_df, "doc_id", "n_words") == [
        (6, 300_000),
        (6, 300_000),
        (None, 300_000),
    ]
    assert (
        quality_rules.apply_quality_rules(
            quality_rules.compute_quality_statistics(make_corpus(spark, [])), []
        ).collect()
        == []
    )


def test_query_matches_reference_counts_and_held_out_labels_on_sample_documents(
    spark, medium_dir
):
    results_df = queries.quality_verdicts(spark, medium_dir)
    rows = collect_tuples(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    assert collect_tuples(results_df, "doc_id", *BASE_COUNT_COLUMNS) == [
        (doc_id, *expected_base_counts(text)) for doc_id, text in rows
    ]
    assert results_df.where(
        "base_failed != (n_words < 10 OR 5 * n_repeat_words > n_words)"
    ).isEmpty()

    labels_df = queries.read_table(spark, medium_dir, "labels").where(
        queries.held_out()
    )
    by_label = (
        results_df.where("NOT base_failed").join(labels_df, "doc_id").groupBy("quality")
    )
    (_, low_quality_pass_rate), (_, high_quality_pass_rate) = collect_tuples(
        by_label.agg(avg(col("kept").cast("int")))
    )
    assert low_quality_pass_rate < 0.2 and high_quality_pass_rate > 0.97
