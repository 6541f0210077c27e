"""Tests for the table store, CSV sources and exports."""

import csv
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.errors import PySparkException
from shelfcast.sources.csv_files import read_csv
from shelfcast.sources.filesystem import FileSystem
from shelfcast.sources.scratch import (
    checkpoint_root,
    materialize,
    materialize_and_cleanup,
)
from shelfcast.sources.store import TableStore, partition_by_hash, partition_by_month
from tests.support import month, make_df, collect_tuples

EDGE_CASE_STRINGS = ["a,b", '"', '""', 'a\\"', "\\", " x ", "\t"]
EDGE_CASE_STRINGS += ["a\nb", "a\r\nb", "x\r", "#c", "麺", "\0"]


@pytest.fixture
def store(spark, tmp_path):
    return TableStore(spark, str(tmp_path))


def test_table_can_be_overwritten_while_reading_from_it(spark, store):
    store.replace("t", spark.range(3))
    original_df = store.read("t")
    for _ in range(4):
        store.replace("t", store.read("t").selectExpr("id + 1 AS id"))
    assert store.version("t") == 5 and len(store.unused_folders("t")) == 4
    assert (collect_tuples(original_df), collect_tuples(store.read("t"))) == (
        [(0,), (1,), (2,)],
        [(4,), (5,), (6,)],
    )


def test_failed_write_preserves_previous_table(spark, store):
    df = spark.range(9, numPartitions=3)
    failing_df = df.selectExpr("if(id < 8, id, raise_error('stop')) AS id")
    store.replace("t", spark.range(1))
    for name in ("t", "new"):
        with pytest.raises(PySparkException, match="stop"):
            store.replace(name, failing_df)
    assert collect_tuples(store.read("t")) == [(0,)] and not store.exists("new")
    with pytest.raises(FileNotFoundError, match="no table new"):
        store.read("new")


@pytest.mark.parametrize(
    "partitioning", [partition_by_month("month"), partition_by_hash("month", 64)]
)
def test_upsert_rewrites_only_affected_partitions_and_matches_null_keys(
    spark, store, partitioning
):
    def upsert(*rows):
        changes_df = make_df(spark, "key int, month date, value int", rows)
        store.upsert("t", changes_df, ["key", "month"], partitioning)
        return set(store.locations("t"))

    paths_before = upsert(
        (1, month(0), 1), (1, month(1), 1), (2, month(1), 1), (None, None, 1)
    )
    paths_after = upsert((2, month(1), 2), (None, None, 2), (3, month(2), 2))
    assert [row[2] for row in collect_tuples(store.read("t"))] == [1, 1, 2, 2, 2]
    assert len(paths_before & paths_after) == 1 and upsert() == paths_after
    assert set(store.unused_folders("t")) == paths_before - paths_after


def test_csv_columns_are_resolved_by_header_name(spark, tmp_path):
    path = tmp_path / "source.csv"
    path.write_bytes(
        '\ufeffname,extra,id\r\n" a,""b""\\",x,7\r\nNA,x,\r\nna,x,null\r\n'.encode()
    )
    df = read_csv(spark, str(path), "id bigint, name string")
    assert collect_tuples(df) == [(7, ' a,"b"\\'), (None, "na"), (None, None)]
    with pytest.raises(ValueError, match="lacks the columns price"):
        read_csv(spark, str(path), "price string")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
@pytest.mark.parametrize("breaks", [[], ["a\r\nb", "a\nb", "x\r"]])
def test_csv_is_split_across_partitions_unless_it_has_multiline_records(
    spark, tmp_path, line_end, breaks
):
    texts = [
        text for text in EDGE_CASE_STRINGS if len(f"{text}.".splitlines()) == 1
    ] * 100 + breaks
    rows = [(row_id, text, f"{text}.") for row_id, text in enumerate(texts)]
    with open(tmp_path / "source.csv", "w", encoding="utf-8", newline="") as file:
        csv.writer(file, lineterminator=line_end).writerows(
            [("id", "a", "b"), *rows, ()]
        )
    spark.conf.set("spark.sql.files.maxPartitionBytes", "2k")
    try:
        df = read_csv(
            spark, str(tmp_path / "source.csv"), "id bigint, a string, b string"
        )
        assert collect_tuples(df) == rows
        num_partitions = df.selectExpr("spark_partition_id()").distinct().count()
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert num_partitions == 1 if breaks else num_partitions > 4


def test_materialize_writes_to_checkpoint_dir(spark):
    root = checkpoint_root(spark).removeprefix("file:")
    assert all(root in path for path in materialize(spark.range(3)).inputFiles())


def test_materialize_and_cleanup_removes_only_its_own_intermediate_files(
    spark, tmp_path
):
    existing_df = materialize(spark.range(3))
    intermediate_dfs = []

    def build():
        intermediate_dfs.append(materialize(existing_df.filter("id > 0")))
        return intermediate_dfs[0]

    assert (
        collect_tuples(materialize_and_cleanup(spark, build)) == [(1,), (2,)]
        and existing_df.count() == 3
    )
    fs = FileSystem(spark, str(tmp_path))
    assert not any(map(fs.exists, intermediate_dfs[0].inputFiles()))
    fs.remove_temporary(str(tmp_path))
    assert tmp_path.exists()


def test_checkpoint_dir_is_required_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        checkpoint_root(SimpleNamespace(sparkContext=spark_context, conf={}))
