"""Tests for positive-unlabelled learning on held-out rows. The toxic terms are made-up words."""

import random

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, when

from shelfcast.llm import queries, toxicity
from shelfcast.llm.pu_learning import DesignMatrix, risk_gradient, sigmoid
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_words
from tests.support import collect_column, make_df, collect_tuples

LABELS_SCHEMA = "doc_id long, toxic int"


def make_synthetic_texts(count):
    """Yield random texts, appending toxic terms with random suffixes to every fifth one."""
    rng = random.Random(0)
    vocabulary = random_words(rng, 400)
    for index in range(count):
        words = rng.choices(vocabulary, k=rng.randint(10, 120))
        if index % 5 == 0:
            words += [
                rng.choice(["Grobnak", "«zwirgl"]) + suffix + "!"
                for suffix in random_words(rng, 2)
            ]
        yield " ".join(words)


@pytest.mark.parametrize(("prior", "corrected"), [(0.2, False), (0.95, True)])
def test_non_negative_risk_gradient_matches_finite_differences(prior, corrected):
    rng = np.random.default_rng(0)

    def make_design_matrix(n_rows, shift):
        indices = rng.integers(0, (n_rows, 2), (40, 2)).T
        return DesignMatrix(np.full((1, n_rows), shift), *indices, rng.random(40))

    positive = make_design_matrix(20, 1.0)
    unlabelled = make_design_matrix(50, -1.0)
    weights = np.array([0.7, 0.3, -0.2])

    def compute_risks(weights):
        margins = positive.margins(weights)
        negative_risk = (
            sigmoid(unlabelled.margins(weights)).mean()
            - prior * sigmoid(margins).mean()
        )
        return np.array([prior * sigmoid(-margins).mean(), negative_risk])

    assert (compute_risks(weights)[1] < 0) == corrected
    differences = np.array(
        [
            compute_risks(weights + step) - compute_risks(weights - step)
            for step in 1e-6 * np.eye(3)
        ]
    )
    expected = differences / 2e-6 @ ([0, -1] if corrected else [1, 1])
    np.testing.assert_allclose(
        risk_gradient(positive, unlabelled, prior, weights), expected, 1e-5
    )


def test_detects_unlabelled_toxic_texts_without_negative_labels(spark):
    docs_df = make_corpus(spark, enumerate(make_synthetic_texts(1500)))
    positive_df = docs_df.filter("doc_id % 5 = 0 AND doc_id < 500")
    unlabelled_df = docs_df.filter("doc_id < 1200")
    settings = toxicity.ToxicitySettings(max_examples=80, shard_rows=400)
    model = toxicity.fit(positive_df, unlabelled_df, 0.2, settings)
    flagged_df = docs_df.filter(model.score() >= queries.TOXICITY_THRESHOLD)
    assert collect_column(flagged_df, "doc_id", "doc_id") == list(range(0, 1500, 5))

    text_with_toxic_tail = "harmless " * 300_000 + "GROBNAKish zwirgled"
    edge_case_df = make_corpus(
        spark, enumerate([*EDGE_CASE_TEXTS, text_with_toxic_tail])
    )
    *scores, toxic_score = collect_column(
        edge_case_df.withColumn("score", model.score()), "score", "doc_id"
    )
    assert (
        scores[0] == scores[1]
        and all(0 <= score < 0.1 for score in scores)
        and toxic_score > 0.9
    )


@pytest.mark.parametrize(
    ("texts", "labels", "prior"),
    [
        ([], [(0, 1), (1, 0)], 0.5),
        (EDGE_CASE_TEXTS, [], 0),
        (
            EDGE_CASE_TEXTS,
            [(0, 1), (0, 0), (1, 0), (2, 0), (3, 0), (3, 0), (4, None), (None, 1)],
            0.25,
        ),
    ],
)
def test_score_falls_back_to_prior_without_usable_training_data(
    spark, texts, labels, prior
):
    model = toxicity.fit_from_labels(
        make_corpus(spark, enumerate(texts)), make_df(spark, LABELS_SCHEMA, labels)
    )
    (score,) = spark.range(1).select(model.score(lit("any"))).first()
    assert score == pytest.approx(prior, abs=1e-9)


def test_predicts_held_out_labels_without_leakage(spark, medium_dir, tmp_path):
    labels_df = queries.read_table(spark, medium_dir, "labels")
    scores_df = queries.toxicity_scores(spark, medium_dir)
    by_label = scores_df.filter("held_out").join(labels_df, "doc_id").groupBy("toxic")
    (_, false_positive_rate), (_, recall) = collect_tuples(
        by_label.agg(avg("predicted"))
    )
    assert false_positive_rate < 0.03 and recall > 0.6

    flipped_label = when(queries.held_out(), 1 - col("toxic")).otherwise(col("toxic"))
    labels_df.withColumn("toxic", flipped_label).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    (tmp_path / "documents.parquet").symlink_to(f"{medium_dir}/documents.parquet")
    retrained_scores = collect_column(
        queries.toxicity_scores(spark, str(tmp_path)), "score", "doc_id"
    )
    assert retrained_scores == collect_column(scores_df, "score", "doc_id")
