"""End-to-end tests of the corpus pipeline on sample documents, edge cases and empty tables."""

from collections import Counter

import pytest

import corpus_pipeline
from shelfcast.llm import queries
from shelfcast.llm.execution import materialize
from tests.llm.corpora import (
    DOCUMENTS_SCHEMA,
    EDGE_CASE_TEXTS,
    make_corpus,
    split_words,
)
from tests.support import make_df, collect_tuples


def collect_outputs(spark, docs_df, data_dir):
    outputs = {}
    for name, stage in corpus_pipeline.STAGES:
        outputs[name] = docs_df = materialize(stage(spark, docs_df, data_dir))
    return outputs


def ids(docs_df):
    return [doc_id for (doc_id,) in collect_tuples(docs_df, "doc_id")]


def test_each_stage_transforms_previous_stage_output(spark, medium_dir):
    docs_df = queries.read_table(spark, medium_dir, "documents")
    outputs = collect_outputs(spark, docs_df, medium_dir)
    *stage_dfs, tokens_df = outputs.values()
    assert all(df.dtypes == docs_df.dtypes for df in stage_dfs)
    input_ids, non_toxic_ids, exact_dedup_ids, near_dedup_ids, mixed = (
        set(ids(df)) for df in (docs_df, *stage_dfs)
    )
    assert input_ids > non_toxic_ids > exact_dedup_ids > near_dedup_ids >= mixed

    labels = dict(
        collect_tuples(
            queries.read_table(spark, medium_dir, "labels"), "doc_id", "toxic"
        )
    )
    retained_counts = Counter(map(labels.get, ids(stage_dfs[0])))
    total_counts = Counter(labels.values())
    assert (
        retained_counts[0] > 0.97 * total_counts[0]
        and retained_counts[1] < 0.3 * total_counts[1]
    )

    normalized_texts = [
        ["".join(split_words(text)) for (text,) in collect_tuples(df, "text")]
        for df in stage_dfs[:2]
    ]
    assert sorted(set(normalized_texts[0])) == sorted(normalized_texts[1])
    words_before_mixing, mixed = (
        sum(len(split_words(text)) for (text,) in collect_tuples(df, "text"))
        for df in stage_dfs[2:]
    )
    assert mixed == pytest.approx(1.5 * words_before_mixing, abs=20)
    assert outputs["mixing"].filter("n_chars != length(text)").isEmpty()
    assert ids(tokens_df) == ids(outputs["mixing"])
    assert collect_tuples(tokens_df, "decoded_sha256") == collect_tuples(
        outputs["mixing"].selectExpr("sha2(text, 256)")
    )


def test_handles_edge_case_rows_and_preserves_extra_columns(spark, small_dir):
    rows = [
        (doc_id, text, None, None, None) for doc_id, text in enumerate(EDGE_CASE_TEXTS)
    ]
    docs_df = make_corpus(
        spark, [*rows, *rows, (None, "no id", "en", "a", 5)], DOCUMENTS_SCHEMA
    )
    outputs = collect_outputs(spark, docs_df, small_dir)
    assert outputs["mixing"].columns == docs_df.columns
    assert ids(outputs["near_dedup"]) == [2, 3, 4, 5, None]
    assert set(ids(outputs["bpe"])) == {3, 4, 5, None}


def test_empty_input_produces_no_tokens(spark, tmp_path):
    make_df(spark, DOCUMENTS_SCHEMA, []).write.parquet(f"{tmp_path}/documents.parquet")
    make_df(spark, "doc_id long, toxic int", []).write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
