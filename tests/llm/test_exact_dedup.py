"""Test streaming exact deduplication: state, byte-level comparison and which row is retained."""

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import substring

from shelfcast.llm import queries
from shelfcast.llm.exact_dedup import ExactDedupIndex, drop_exact_duplicates, sha256
from tests.llm.corpora import TEXTS_SCHEMA, make_corpus
from tests.support import make_arrow_table, assert_same_rows, collect_tuples

LONG_TEXT = "long " * 400_000
ROWS = [(1, "a b"), (2, "ab"), (3, " a\tb"), (4, "a  b"), (5, "a\u00a0b"), (6, "A b")]
ROWS += [
    (7, None),
    (8, ""),
    (9, "c"),
    (9, "c"),
    (None, "c"),
    (10, f"{LONG_TEXT}x"),
    (11, f"{LONG_TEXT}y"),
]
EXPECTED_DECISIONS = [
    (1, 3, 4, False),
    (2, 3, 4, False),
    (3, 3, 4, True),
    (4, 3, 4, False),
]
EXPECTED_DECISIONS += [
    (5, 5, 1, True),
    (6, 6, 1, True),
    (7, 7, 2, True),
    (8, 7, 2, False),
]
EXPECTED_DECISIONS += [
    (9, 9, 3, False),
    (9, 9, 3, True),
    (10, 10, 1, True),
    (11, 11, 1, True),
]
EXPECTED_DECISIONS += [(None, 9, 3, False)]


def write_batch(input_dir, name, rows):
    input_dir.mkdir(exist_ok=True)
    pq.write_table(make_arrow_table(TEXTS_SCHEMA, rows), input_dir / f"{name}.parquet")


def collect_decisions(index):
    return collect_tuples(index.decisions(), "doc_id", "keep_id", "group_size", "kept")


def colliding_hash(content):
    return substring(sha256(substring(content, 1, 0)), 1, 1)


@pytest.mark.parametrize("digest", [sha256, colliding_hash])
def test_byte_comparison_resolves_hash_collisions(scattered, tmp_path, digest):
    write_batch(tmp_path / "in", "with space", ROWS[::2])
    write_batch(tmp_path / "in", "other", ROWS[1::2])
    index = ExactDedupIndex(
        scattered, str(tmp_path / "in"), str(tmp_path / "state"), digest
    )
    assert collect_decisions(index) == EXPECTED_DECISIONS


def test_state_persists_across_runs_and_longest_duplicate_is_retained(spark, tmp_path):
    dirs = str(tmp_path / "in"), str(tmp_path / "state")
    (tmp_path / "in").mkdir()
    assert collect_decisions(ExactDedupIndex(spark, *dirs)) == []
    write_batch(tmp_path / "in", "first", [(1, "a b"), (2, "c")])
    ExactDedupIndex(spark, *dirs).update()
    write_batch(tmp_path / "in", "second", [(3, "c"), (4, "a   b")])
    write_batch(tmp_path / "in", "third", [(doc_id, "ab") for doc_id in range(10, 310)])
    index = ExactDedupIndex(spark, *dirs)
    index.update(files_per_batch=1)

    entries_df = index.entries().selectExpr(
        "keep_id", "substring_index(locator.file, '/', -1)", "locator.row", "arrivals"
    )
    assert collect_tuples(entries_df) == [
        (2, "first.parquet", 1, 2),
        (4, "second.parquet", 1, 302),
    ]
    assert {".sst", ".changelog"} & {
        path.suffix for path in (tmp_path / "state").rglob("*")
    }
    retained_df = index.decisions().filter("kept")
    state_rows = collect_tuples(index.entries().drop("digest"))
    assert collect_tuples(retained_df, "keep_id", "locator", "group_size") == state_rows


def test_deduplication_preserves_all_columns(spark):
    docs_df = make_corpus(spark, ROWS)
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    assert collect_tuples(deduped_df) == collect_tuples(
        docs_df.filter("doc_id IN (3, 5, 6, 7, 9, 10, 11)").distinct()
    )


def test_empty_input_returns_no_rows(spark):
    assert drop_exact_duplicates(make_corpus(spark, [])).collect() == []


def test_sample_documents_match_reference_sql_without_python_udfs(spark, medium_dir):
    with duckdb.connect() as connection:
        connection.register(
            "documents", pq.read_table(f"{medium_dir}/documents.parquet")
        )
        expected = pa.table(connection.sql(queries.EXACT_DEDUP_SQL))
    decisions_df = queries.exact_dedup(spark, medium_dir)
    assert_same_rows(decisions_df, expected)
    plan = decisions_df._jdf.queryExecution().executedPlan().toString()
    assert "Python" not in plan and "Arrow" not in plan
