"""Gradient-boosted trees fitted with MLlib and flattened to arrays for scoring and explanation."""

import numpy as np
from pyspark.ml.functions import array_to_vector
from pyspark.ml.regression import GBTRegressionModel, GBTRegressor
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from shelfcast.models.trees.binning import BINS_COL, MAX_BINS
from shelfcast.models.trees.nodes import MAX_COMPACT_NODES, make_leaves
from shelfcast.models.trees.settings import BoostingSettings
from shelfcast.sources.scratch import checkpoint_root, create_scratch_dir

# Each level of each tree runs as a job, so tasks must be large enough to amortize scheduling.
_ROWS_PER_TASK = 100_000


def prepare_training_data(examples_df: DataFrame, row_count: int) -> DataFrame:
    """Convert examples to MLlib format, partitioned and sorted by key for reproducible sampling.

    The result is checkpointed to truncate the lineage, which would otherwise be serialized with
    each of thousands of tasks.
    """
    spark = examples_df.sparkSession
    checkpoint_dir = checkpoint_root(spark)
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(checkpoint_dir)
    num_partitions = row_count // _ROWS_PER_TASK + 1
    partitioned_df = examples_df.repartition(
        num_partitions, "key"
    ).sortWithinPartitions("key")
    return partitioned_df.select(
        array_to_vector(col(BINS_COL)).alias("features"), "label"
    ).checkpoint()


def build_estimator(settings: BoostingSettings) -> GBTRegressor:
    """Build an MLlib ``GBTRegressor`` from the settings."""
    return GBTRegressor(
        maxIter=settings.rounds,
        maxDepth=settings.max_depth,
        maxBins=MAX_BINS,
        # MLlib fits each tree to twice the residual.
        stepSize=settings.eta / 2,
        subsamplingRate=settings.subsample,
        featureSubsetStrategy=str(float(settings.colsample)),
        # Every task is serialized with all trees since the last checkpoint. Node ID caching stays
        # off because its extra stages cost more than it saves on trees this shallow.
        checkpointInterval=5,
        seed=settings.seed,
    )


def model_to_nodes(
    spark: SparkSession, model: GBTRegressionModel
) -> tuple[np.ndarray, np.ndarray]:
    """Flatten an ensemble fitted on bin indices into ``(nodes, roots)`` arrays."""
    if model.totalNumNodes > MAX_COMPACT_NODES:
        raise ValueError(
            f"{model.totalNumNodes} nodes are too many to hold in one piece"
        )
    # Saving the model and reading it back is the public way to access its nodes.
    path = f"{create_scratch_dir(spark, 'trees')}/model"
    model.save(path)
    nodes_df = spark.read.parquet(f"{path}/data").selectExpr(
        "treeID AS tree",
        "nodeData.id",
        "nodeData.prediction",
        "nodeData.rawCount",
        "nodeData.leftChild",
        "nodeData.rightChild",
        "nodeData.split.featureIndex",
        "get(nodeData.split.leftCategoriesOrThreshold, 0) AS threshold",
    )
    nodes_pdf = (
        nodes_df.toArrow().to_pandas().sort_values(["tree", "id"], ignore_index=True)
    )

    weights = np.array(model.treeWeights)[nodes_pdf["tree"]]
    nodes = make_leaves(nodes_pdf["prediction"] * weights, nodes_pdf["rawCount"])
    roots = np.flatnonzero(nodes_pdf["id"] == 0)
    splits = nodes_pdf[nodes_pdf["leftChild"] >= 0]
    children = (
        roots[splits["tree"], None] + splits[["leftChild", "rightChild"]].to_numpy()
    )
    # Order the roots first, then each pair of children, so that siblings are adjacent.
    order = np.concatenate([roots, children.ravel()])
    new_index = np.argsort(order)
    nodes["feature"][splits.index] = splits["featureIndex"]
    nodes["threshold"][splits.index] = np.floor(splits["threshold"])
    nodes["jump"][splits.index] = new_index[children[:, 0]] - new_index[splits.index]
    return nodes[order], np.arange(len(roots))
