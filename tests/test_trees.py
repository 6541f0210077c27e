"""Tests for tree growing and Shapley values against brute force, and for ensembles on Spark."""

from itertools import combinations
from math import comb

import numpy as np
import pyarrow as pa
import pytest
from pyspark.ml.functions import array_to_vector
from pyspark.sql import functions as F
from pyspark.sql.functions import col
from shelfcast.models.trees import boosting
from shelfcast.models.trees.binning import BINS_COL, MAX_BINS, compute_quantile_edges
from shelfcast.models.trees.growing import grow_subtree, sample_dtype
from shelfcast.models.trees.nodes import NODE_DTYPE, join, make_leaves, sum_leaf_values
from shelfcast.models.trees.settings import BoostingSettings, ForestSettings
from shelfcast.models.trees.shapley import shapley_values
from shelfcast.models.trees.training import TreeTrainer
from shelfcast.sources.scratch import materialize
from tests.support import collect_column

INPUTS = ["a", "b", "constant"]
SMALL_MODELS = [ForestSettings(n_estimators=20), BoostingSettings(rounds=40, eta=0.2)]


def random_sample(seed, size=200, inputs=4):
    rng = np.random.default_rng(seed)
    sample = np.zeros(size, sample_dtype(inputs))
    sample["bins"] = bins = rng.integers(0, 12, (size, inputs))
    sample["label"] = 1e5 * (
        bins[:, 0] * bins[:, 1] - 3.0 * bins[:, 2] + rng.normal(size=size)
    )
    sample["weight"] = rng.integers(1, 4, size)
    return sample


def fit_brute_force_tree(sample, settings, node_mask, depth=0):
    weights = sample["weight"].astype(float)

    def score(mask):
        return (weights @ (sample["label"] * mask)) ** 2 / (weights @ mask)

    best_score, best_split = score(node_mask) * (1 + 1e-12), None
    if (
        depth != settings.max_depth
        and weights @ node_mask >= settings.min_samples_split
    ):
        for values in sample["bins"].T:
            for threshold in set(values[node_mask]):
                child_masks = node_mask & (values <= threshold), node_mask & (
                    values > threshold
                )
                is_valid = (
                    min(weights @ mask for mask in child_masks)
                    >= settings.min_samples_leaf
                )
                if is_valid and sum(map(score, child_masks)) > best_score:
                    best_score, best_split = sum(map(score, child_masks)), child_masks
    if best_split:
        return sum(
            fit_brute_force_tree(sample, settings, mask, depth + 1)
            for mask in best_split
        )
    return node_mask * (weights @ (sample["label"] * node_mask)) / (weights @ node_mask)


def conditional_expectation(nodes, node_index, row, coalition):
    """Return a subtree's expected output given the ``coalition`` features, and its training row count."""
    node = nodes[node_index]
    if not node["jump"]:
        return float(node["value"]), float(node["rows"])
    outputs, row_counts = zip(
        *(
            conditional_expectation(
                nodes, node_index + node["jump"] + i, row, coalition
            )
            for i in (0, 1)
        )
    )
    if node["feature"] in coalition:
        return outputs[int(row[node["feature"]] > node["threshold"])], sum(row_counts)
    return np.average(outputs, weights=row_counts), sum(row_counts)


def subtree_depth(nodes, node_index):
    child_offset = nodes["jump"][node_index]
    return (
        1
        + max(subtree_depth(nodes, node_index + child_offset + side) for side in (0, 1))
        if child_offset
        else 0
    )


@pytest.mark.parametrize(
    "limits", [(20, 2, 1), (3, 2, 1), (20, 12, 4), (5, 30, 1), (1, 2, 1)]
)
def test_grow_subtree_matches_brute_force(limits):
    settings = ForestSettings(3, *limits)
    for tree_id, sample in enumerate(map(random_sample, range(3))):
        expected = fit_brute_force_tree(sample, settings, np.ones(200, bool))
        actual = sum_leaf_values(
            grow_subtree(sample, settings, tree_id), [0], sample["bins"]
        )
        np.testing.assert_allclose(actual, expected, rtol=1e-6)


def test_shapley_values_for_single_split():
    nodes = make_leaves(np.array([0, 10, 30]), np.array([0, 3, 1]))
    nodes[["feature", "threshold", "jump"]][0] = (1, 4, 1)
    attributions, base_value = shapley_values(nodes, [0], np.array([[9, 4], [0, 5]]))
    assert base_value == 15
    np.testing.assert_allclose(attributions, [[0, -5], [0, 15]])


def test_shapley_values_match_sum_over_all_coalitions():
    trees = [
        grow_subtree(random_sample(tree_id, inputs=5), ForestSettings(3, 6), tree_id)
        for tree_id in range(3)
    ]
    nodes = join(trees)
    roots = np.cumsum([0, *map(len, trees[:-1])])
    nodes["rows"] = np.random.default_rng(0).integers(1, 9, len(nodes))
    bins = random_sample(5, size=4, inputs=5)["bins"]
    attributions, base_value = shapley_values(nodes, roots, bins)

    def coalition_value(row, coalition):
        return sum(
            conditional_expectation(nodes, root, row, coalition)[0] for root in roots
        )

    assert base_value == pytest.approx(coalition_value(None, ()))
    for row, actual in zip(bins, attributions):
        expected = np.zeros(5)
        for coalition in (
            subset for size in range(5) for subset in combinations(range(5), size)
        ):
            for feature in set(range(5)) - set(coalition):
                contribution = coalition_value(
                    row, (*coalition, feature)
                ) - coalition_value(row, coalition)
                expected[feature] += contribution / (5 * comb(4, len(coalition)))
        np.testing.assert_allclose(actual, expected, atol=1e-9)


@pytest.fixture(scope="module")
def rows(spark):
    """Return a smooth signal in which a third of the rows have identical features."""
    rng = np.random.default_rng(0)
    a, b = rng.uniform(0, 10, (2, 1500)) * (np.arange(1500) % 3 > 0)
    sales = a * a + 20 * (b > 5) + rng.uniform(size=1500)
    columns = {
        "id": np.arange(1500),
        "a": a,
        "b": b,
        "constant": [1] * 1500,
        "sales": sales,
    }
    return materialize(spark.createDataFrame(pa.table(columns)).coalesce(2))


@pytest.fixture(scope="module")
def trainer(rows):
    return TreeTrainer(rows.where("id < 1200"), INPUTS, keys=["id"])


def normalized_holdout_rmse(model, df):
    scored_df = model.transform(df.where("id >= 1200"))
    return scored_df.selectExpr(
        "sqrt(avg(pow(sales - prediction, 2))) / stddev(sales)"
    ).first()[0]


@pytest.mark.parametrize("settings", SMALL_MODELS)
def test_fit_is_independent_of_row_order_and_partitioning(
    scattered, trainer, rows, settings
):
    repartitioned_trainer = TreeTrainer(
        rows.where("id < 1200").repartition(5), INPUTS, keys=["id"]
    )
    actual = collect_column(
        repartitioned_trainer.fit(settings).transform(rows), "prediction", "id"
    )
    assert actual == collect_column(
        trainer.fit(settings).transform(rows), "prediction", "id"
    )


def test_bucketed_scoring_preserves_all_predictions(trainer, rows):
    forest = trainer.fit(SMALL_MODELS[0])
    expected = collect_column(forest.transform(rows), "prediction", "id")
    assert (
        collect_column(forest.transform(rows, rows_per_lane=40), "prediction", "id")
        == expected
    )
    min_sales, max_sales = (
        rows.where("id < 1200").agg(F.min("sales"), F.max("sales")).first()
    )
    assert min_sales <= min(expected) and max(expected) <= max_sales


@pytest.mark.parametrize("settings", SMALL_MODELS)
def test_trial_rmse_matches_fitted_model(trainer, rows, settings):
    holdout_df = rows.where("id >= 1200")
    scored_df = trainer.fit(settings).transform(holdout_df)
    (expected,) = scored_df.selectExpr("sqrt(avg(pow(sales - prediction, 2)))").first()
    assert trainer.rmse(settings, holdout_df) == pytest.approx(expected, rel=1e-12)


def test_boosting_respects_rounds_and_max_depth(trainer):
    model = trainer.fit(BoostingSettings(rounds=7, max_depth=3))
    assert [subtree_depth(model.nodes, root) for root in model.roots] == [3] * 7


def test_boosted_trees_have_varied_root_splits(trainer):
    model = trainer.fit(BoostingSettings(rounds=10, eta=0.3, max_depth=2))
    assert len(set(model.nodes[model.roots][["feature", "threshold"]].tolist())) > 3


@pytest.mark.parametrize("rows_per_task", [10_000, 100])
def test_forest_trees_have_varied_roots_and_respect_max_depth(rows, rows_per_task):
    trainer = TreeTrainer(rows, INPUTS, keys=["id"], rows_per_task=rows_per_task)
    forest = trainer.fit(ForestSettings(n_estimators=30, max_depth=2))
    trees = [
        np.frombuffer(nodes, NODE_DTYPE)
        for nodes in collect_column(forest.trees, "nodes", "tree")
    ]
    assert [subtree_depth(nodes, 0) for nodes in trees] == [2] * 30
    assert len({nodes[["feature", "threshold"]][0].item() for nodes in trees}) > 1
    assert len({nodes["value"][0] for nodes in trees}) == 30


def test_single_task_and_distributed_forests_match(trainer, rows):
    settings = ForestSettings(n_estimators=6, max_depth=9, min_samples_leaf=2)
    distributed_trainer = TreeTrainer(
        rows.where("id < 1200"), INPUTS, keys=["id"], rows_per_task=150
    )
    predictions = (
        collect_column(t.fit(settings).transform(rows), "prediction", "id")
        for t in (trainer, distributed_trainer)
    )
    assert next(predictions) == next(predictions)


def test_bin_edges_are_computed_from_all_rows(spark):
    df = spark.range(200_000).selectExpr(
        "if(id = 123456, 1e12, id) AS rare", "-id AS even", "7 AS flat"
    )
    edges = compute_quantile_edges(df, df.columns)
    assert max(edges["rare"]) > 190_000 and edges["flat"] == []
    assert len(edges["rare"]) < len(edges["even"]) == MAX_BINS - 1


def test_converted_trees_match_mllib_predictions(spark):
    sample = random_sample(1)
    bins = sample["bins"].astype(np.int16)
    binned_df = spark.createDataFrame(
        pa.table({BINS_COL: list(bins), "label": sample["label"] / 1e5})
    )
    train_df = binned_df.coalesce(1).withColumn(
        "features", array_to_vector(col(BINS_COL))
    )
    model = boosting.build_estimator(BoostingSettings(3)).fit(train_df)
    expected = [row.prediction for row in model.transform(train_df).collect()]
    np.testing.assert_allclose(
        sum_leaf_values(*boosting.model_to_nodes(spark, model), bins),
        expected,
        atol=1e-4,
    )


def assert_attributions_add_up(model, df):
    attributions_pdf = model.explain(df).toPandas()
    totals_pdf = attributions_pdf.groupby("id").agg(
        {"attribution": "sum", "prediction": "first"}
    )
    (base_value,) = attributions_pdf["base_value"].unique()
    np.testing.assert_allclose(
        base_value + totals_pdf["attribution"], totals_pdf["prediction"], atol=1e-9
    )
    assert len(attributions_pdf) == 3 * len(totals_pdf) == 4500
    assert not attributions_pdf.loc[
        attributions_pdf["feature"] == "constant", "attribution"
    ].any()


def test_attributions_sum_to_predictions(trainer, rows):
    assert_attributions_add_up(trainer.fit(SMALL_MODELS[1]), rows)


@pytest.mark.parametrize("kept", ["id = 1", "id IN (0, 3, 6)"])
def test_unsplittable_data_gives_constant_prediction_within_label_range(rows, kept):
    min_sales, max_sales = rows.where(kept).agg(F.min("sales"), F.max("sales")).first()
    trainer = TreeTrainer(rows.where(kept), INPUTS, keys=["id"])
    for settings in SMALL_MODELS:
        (prediction,) = set(
            collect_column(
                trainer.fit(settings).transform(rows.limit(5)), "prediction", "id"
            )
        )
        assert min_sales * (1 - 1e-5) <= prediction <= max_sales * (1 + 1e-5)
