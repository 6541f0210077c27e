"""Incremental exact deduplication of Parquet files, using only built-in Spark functions.

A streaming aggregation keeps one entry per content digest in RocksDB: the id of the best document
so far, its locator (file and row index) and the occurrence count. There is no watermark, so state
never expires, and no text is stored in it. Rows whose digest occurs more than once are *duplicate
candidates*. Only their texts are fetched by locator and compared byte for byte, so even a hash
collision never drops a document.
"""

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    length,
    lit,
    nullif,
    replace,
    sha2,
    struct,
    unhex,
)

from shelfcast.llm.execution import temporary_sql_conf, materialize
from shelfcast.llm.hot_keys import HotKeys, with_group_aggregates
from shelfcast.llm.words import WHITESPACE
from shelfcast.sources.filesystem import FileSystem
from shelfcast.sources.scratch import create_scratch_dir

_STATE_STORE_PREFIX = "spark.sql.streaming.stateStore"
_STATE_STORE_CONF = {
    f"{_STATE_STORE_PREFIX}.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    # An executor may host hundreds of state stores, so cap total memory and skip disk preallocation.
    f"{_STATE_STORE_PREFIX}.rocksdb.boundedMemoryUsage": "true",
    f"{_STATE_STORE_PREFIX}.rocksdb.maxMemoryUsageMB": "256",
    f"{_STATE_STORE_PREFIX}.rocksdb.allowFAllocate": "false",
    f"{_STATE_STORE_PREFIX}.unloadOnCommit": "true",
}
_INDEX_ENTRY_SCHEMA = "digest binary, keep_id long, locator struct<file: string, row: long>, arrivals long"


def sha256(content: Column) -> Column:
    return unhex(sha2(content, 256))


def remove_whitespace(text: Column) -> Column:
    """Normalize text for comparison by removing whitespace. Null becomes an empty string."""
    text = coalesce(text, lit(""))
    for character in WHITESPACE.decode():
        text = replace(text, lit(character))
    return text


class ExactDedupIndex:
    """Deduplication index over the documents in ``source``, a Parquet directory or glob pattern.

    The source must be append-only: files may be added but never modified. The state in
    ``state_dir`` persists across applications, so an update reads only new files and an interrupted
    update resumes from its checkpoint.
    """

    def __init__(
        self,
        spark: SparkSession,
        source: str,
        state_dir: str,
        digest_fn: Callable[[Column], Column] = sha256,
    ):
        self.spark = spark
        self.source = source
        self.state_dir = state_dir
        self._digest = digest_fn

    def update(self, files_per_batch: int | None = None) -> None:
        """Ingest all new files into the state store."""
        reader = self.spark.readStream
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        digests_df = self._arrivals(self._read(reader))
        state_df = digests_df.groupBy("digest").agg(F.min("rank"), count("*"))
        # Only the state store is needed, so discard each micro-batch's output with the noop sink.
        writer = (
            state_df.writeStream.outputMode("update")
            .format("noop")
            .trigger(availableNow=True)
        )
        with temporary_sql_conf(self.spark, _STATE_STORE_CONF):
            writer.option(
                "checkpointLocation", self.state_dir
            ).start().awaitTermination()

    def entries(self) -> DataFrame:
        """Read the state as ``digest``, ``keep_id``, its ``locator`` and the ``arrivals`` count."""
        if not FileSystem(self.spark, self.state_dir).names(
            f"{self.state_dir}/commits"
        ):
            return self.spark.createDataFrame([], _INDEX_ENTRY_SCHEMA).limit(0)
        with temporary_sql_conf(self.spark, _STATE_STORE_CONF):
            state_df = self.spark.read.format("statestore").load(self.state_dir)
            return materialize(
                state_df.selectExpr(
                    "key.digest",
                    "value.min.doc_id AS keep_id",
                    "value.min.locator",
                    "value.count AS arrivals",
                )
            )

    def decisions(self) -> DataFrame:
        """Update the state and return a keep/drop decision for every row currently in the source.

        Returns ``doc_id``, ``keep_id``, ``group_size``, ``kept``, ``digest`` and ``locator``.
        Texts are compared ignoring whitespace, so null, empty and blank texts are all duplicates.
        Each group keeps the text with the most code points, breaking ties by lowest id (nulls last)
        and then by row position, so exactly one of several identical rows is kept. A source with no
        files or rows produces an empty result.
        """
        docs = self._read(self.spark.read)
        self.update()
        duplicate_keys_df = (
            self.entries()
            .filter("arrivals > 1")
            .selectExpr("digest", "locator AS keeper")
        )
        digests_df = materialize(self._arrivals(docs))
        hot_keys = HotKeys(digests_df, ["digest"])
        joined_df = hot_keys.join(digests_df, duplicate_keys_df, by="rank", how="left")
        unique_df = joined_df.filter("keeper IS NULL").selectExpr(
            "digest", "rank", "rank AS best", "1L AS group_size"
        )
        groups_df = self._verified_groups(
            joined_df.filter("keeper IS NOT NULL"), docs, hot_keys
        )
        return unique_df.unionByName(groups_df).select(
            "rank.doc_id",
            col("best.doc_id").alias("keep_id"),
            "group_size",
            (col("rank.locator") == col("best.locator")).alias("kept"),
            "digest",
            "rank.locator",
        )

    def _read(self, reader) -> DataFrame:
        df = reader.schema("doc_id long, text string").parquet(self.source)
        return df.select("doc_id", "text", _row_locator())

    def _arrivals(self, docs: DataFrame) -> DataFrame:
        """Compute each row's ``digest`` and a ``rank`` sort key that orders the row to keep first."""
        rank = struct(
            (-coalesce(length("text"), lit(0))).alias("shortness"),
            col("doc_id").isNull().alias("lacks_id"),
            "doc_id",
            "locator",
        )
        digest = self._digest(remove_whitespace(col("text")))
        return docs.select(digest.alias("digest"), rank.alias("rank"))

    @staticmethod
    def _verified_groups(
        candidates_df: DataFrame, docs: DataFrame, hot_keys: HotKeys
    ) -> DataFrame:
        """Group duplicate candidates by their exact content.

        Content that matches the digest's canonical row is nulled out, so only hash collisions
        carry their text into the aggregation.
        """
        fetched_df = candidates_df.withColumn("locator", col("rank.locator")).join(
            docs, "locator"
        )
        content = remove_whitespace(col("text")).alias("content")
        is_canonical = (col("locator") == col("keeper")).alias("is_keeper")
        contents_df = materialize(
            fetched_df.select("digest", "rank", is_canonical, content)
        )
        canonical_df = contents_df.filter("is_keeper").selectExpr(
            "digest", "content AS kept_content"
        )
        joined_df = hot_keys.join(contents_df, canonical_df, by="rank", how="left")
        collision = nullif("content", "kept_content").alias("collision")
        verified_df = materialize(joined_df.select("digest", "rank", collision))
        aggregates = {"best": F.min("rank"), "group_size": count("*")}
        return with_group_aggregates(
            verified_df, ["digest", "collision"], aggregates, "rank"
        ).drop("collision")


def drop_exact_duplicates(docs: DataFrame) -> DataFrame:
    """Deduplicate ``docs`` according to ``ExactDedupIndex.decisions``, preserving all columns.

    The streaming query needs files and row locators, so the input is first staged in the checkpoint
    directory.
    """
    spark = docs.sparkSession
    scratch_dir = create_scratch_dir(spark, "copies")
    payload = struct("*").withField("text", lit("")).alias("others")
    doc_id = col("doc_id").cast("long")
    text = col("text").cast("string")
    docs.select(doc_id, text, payload).write.parquet(f"{scratch_dir}/documents")
    decisions_df = ExactDedupIndex(
        spark, f"{scratch_dir}/documents", f"{scratch_dir}/state"
    ).decisions()
    staged_df = spark.read.parquet(f"{scratch_dir}/documents").select(
        "text", "others", _row_locator()
    )
    deduped_df = staged_df.join(
        materialize(decisions_df.filter("NOT kept").select("locator")),
        "locator",
        "anti",
    )
    original_row = col("others").withField("text", col("text"))
    return deduped_df.select(original_row.alias("row")).select("row.*")


def _row_locator() -> Column:
    """Return a struct of the row's file path and row index.

    The path is normalized because streaming and batch reads format an empty URI authority
    differently.
    """
    file_path = replace(col("_metadata.file_path"), lit(":///"), lit(":/"))
    return struct(
        file_path.alias("file"), col("_metadata.row_index").alias("row")
    ).alias("locator")
