"""Tests for substring deduplication against a brute-force index of all n-grams."""

import hashlib
import random

import pytest

from shelfcast.llm import queries, shared_hashes
from shelfcast.llm.execution import temporary_sql_conf
from shelfcast.llm.substring_dedup import remove_repeated_passages
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_words, split_words
from tests.support import collect_tuples


def expected_retained_words(rows, width):
    """Yield each row's ID, original word count and the words retained after deduplication."""

    def get_ngrams(words):
        return [
            tuple(words[start : start + width])
            for start in range(len(words) - width + 1)
        ]

    min_doc_ids = {}
    for doc_id, text in sorted(rows, key=lambda row: row[0], reverse=True):
        min_doc_ids.update(dict.fromkeys(get_ngrams(split_words(text)), doc_id))
    for doc_id, text in rows:
        words = split_words(text)
        starts = [
            start
            for start, ngram in enumerate(get_ngrams(words))
            if min_doc_ids[ngram] < doc_id
        ]
        removed_positions = {
            start + offset for start in starts for offset in range(width)
        }
        yield doc_id, len(words), [
            word for pos, word in enumerate(words) if pos not in removed_positions
        ]


@pytest.mark.parametrize("width", [1, 4, 13])
def test_retained_words_match_brute_force(scattered, monkeypatch, width):
    rng = random.Random(width)
    passages = [random_words(rng, size) for size in (3, 12, 13, 14, 60)] + [
        ["again"] * 40
    ]
    texts = [
        " ".join(
            word
            for _ in range(3)
            for word in rng.choice(passages) + random_words(rng, index % 3)
        )
        for index in range(60)
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        *EDGE_CASE_TEXTS,
        "\n".join(random_words(rng, 200_000) + passages[4]),
    ]
    rows = list(zip(rng.sample(range(-50, 50), len(texts)), texts))
    rows += [rows[0], (2**63 - 1, texts[1])]
    # Use tiny Arrow batches and merge chunks to exercise every stage that resolves duplicates.
    monkeypatch.setattr(shared_hashes, "_MERGE_BYTES", 1)
    with temporary_sql_conf(
        scattered, {"spark.sql.execution.arrow.maxRecordsPerBatch": "7"}
    ):
        deduplicated_rows = remove_repeated_passages(
            make_corpus(scattered, rows), width, 100_000
        ).collect()
    actual = [
        (row.doc_id, row.n_words, split_words(row.text)) for row in deduplicated_rows
    ]
    assert sorted(actual) == sorted(expected_retained_words(rows, width))
    for row in deduplicated_rows:
        bounds = [bound for interval in row.removed for bound in interval]
        assert bounds == sorted(set(bounds))
        assert sum(end - start for start, end in row.removed) == row.n_removed
        assert row.n_words - row.n_removed == len(split_words(row.text))


def test_preserves_whitespace_and_skips_rows_with_null_id(spark):
    rows = [
        (None, "a b c x y"),
        (1, "a b c"),
        (2, " p\ta  b\nc q\n\nx y b c\n"),
        (3, None),
    ]
    deduplicated_df = remove_repeated_passages(make_corpus(spark, rows), 2)
    assert collect_tuples(deduplicated_df, "doc_id", "text", "removed") == [
        (1, "a b c", []),
        (2, " p\tq\n\nx y ", [(1, 4), (7, 9)]),
        (3, "", []),
        (None, "a b c x y", []),
    ]


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(make_corpus(spark, [])).collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, medium_dir):
    rows = collect_tuples(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    expected = [
        (
            doc_id,
            n_words,
            n_words - len(retained),
            hashlib.sha256(" ".join(retained).encode()).hexdigest(),
        )
        for doc_id, n_words, retained in expected_retained_words(rows, 13)
    ]
    assert (
        collect_tuples(queries.substring_dedup(spark, medium_dir).drop("removed"))
        == expected
    )
