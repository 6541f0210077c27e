"""From raw documents to token ids: filter, deduplicate, mix and tokenize.

    spark-submit --conf spark.checkpoint.dir=SHARED corpus_pipeline.py DATA_DIR OUTPUT

``DATA_DIR`` contains ``documents.parquet`` and ``labels.parquet``. Each stage consumes the full
output of the previous one, and all but the last preserve the input columns. Null texts are treated
as empty strings, and an empty input produces an empty output.
"""

import argparse

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import length

from shelfcast.llm import queries
from shelfcast.llm.exact_dedup import drop_exact_duplicates
from shelfcast.llm.execution import materialize_with_cleanup
from shelfcast.llm.jaccard_join import drop_near_duplicates
from shelfcast.session import get_spark


def toxicity(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop toxic rows, scoring each independently with a model trained on ``data_dir``'s labels."""
    return docs.filter(
        queries.train_toxicity_model(spark, data_dir).score()
        < queries.TOXICITY_THRESHOLD
    )


def exact_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Deduplicate by text, ignoring whitespace. Fully identical rows are also deduplicated."""
    return drop_exact_duplicates(docs)


def near_dedup(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster, plus rows with no words or no id."""
    return drop_near_duplicates(docs)


def mixing(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Drop, repeat or truncate documents so that each source meets its target word count."""
    mixed_df = queries.build_default_mixture(docs).documents()
    return mixed_df.withColumn("n_chars", length("text").cast("long"))


def bpe(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """Tokenize each row, returning its token ids and digests of the ids and the decoded text."""
    return queries.tokenize_documents(docs, queries.load_default_tokenizer(spark))


STAGES = [
    ("toxicity", toxicity),
    ("exact_dedup", exact_dedup),
    ("near_dedup", near_dedup),
    ("mixing", mixing),
    ("bpe", bpe),
]


def run(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run all stages on the documents in ``data_dir``.

    Each stage's output is materialized as Parquet and deleted once the next one is written.
    """

    def run_stages(stages: list) -> DataFrame:
        if not stages:
            return queries.read_table(spark, data_dir, "documents")
        *upstream, (_, stage) = stages
        return materialize_with_cleanup(
            spark, lambda: stage(spark, run_stages(upstream), data_dir)
        )

    return run_stages(STAGES)


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("data_dir")
    parser.add_argument("output", help="a folder that does not exist yet")
    arguments = parser.parse_args()
    run(get_spark(), arguments.data_dir).write.parquet(arguments.output)
