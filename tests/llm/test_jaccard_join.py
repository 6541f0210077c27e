"""Tests for the Jaccard similarity join against a brute-force all-pairs comparison."""

import random
from fractions import Fraction
from itertools import combinations

import pytest

from shelfcast.llm import queries
from shelfcast.llm.jaccard_join import JaccardJoin, drop_near_duplicates
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus, random_words, split_words
from tests.support import collect_tuples


def get_shingles(text, width):
    words = split_words((text or "").encode().lower().decode())
    starts = range(max(len(words) - width, 0) + 1) if words else ()
    return frozenset(tuple(words[start : start + width]) for start in starts)


def brute_force_similar_pairs(shingle_sets, threshold):
    for (a, left), (b, right) in combinations(sorted(shingle_sets.items()), 2):
        if left and min(len(left), len(right)) >= threshold * max(
            len(left), len(right)
        ):
            intersection_size = len(left & right)
            union_size = len(left) + len(right) - intersection_size
            if intersection_size >= threshold * union_size:
                yield a, b, intersection_size / union_size


def expected_components(shingle_sets, pairs):
    components = {doc_id: {doc_id} for doc_id in shingle_sets}
    for a, b, _ in pairs:
        merged = components[a] | components[b]
        components.update(dict.fromkeys(merged, merged))
    return [
        (doc_id, len(shingle_sets[doc_id]), min(components[doc_id]))
        for doc_id in sorted(shingle_sets)
    ]


def make_near_duplicates(rng):
    """Generate texts through successive small edits, so that many pairs lie near the threshold."""
    versions = [random_words(rng, size) for size in (3, 9, 20, 40, 80, 150)]
    for _ in range(250):
        words = list(rng.choice(versions))
        pos = rng.randrange(len(words) + 1)
        words[pos : pos + rng.randrange(2)] = rng.choices("xyZz", k=rng.randrange(3))
        versions.append(words)
    return [" ".join(words) for words in versions]


@pytest.mark.parametrize(("width", "threshold"), [(5, "0.8"), (2, "0.6")])
def test_pairs_and_components_match_brute_force(scattered, width, threshold):
    rng = random.Random(width)
    long_doc = random_words(rng, 30_000)
    texts = [*make_near_duplicates(rng), *EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "É", "é"]
    texts += [
        " ".join(long_doc),
        "\n".join(long_doc[2000:]),
        " ".join(long_doc[:9000] + random_words(rng, 21_000)),
    ]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    shingle_sets = {doc_id: get_shingles(text, width) for doc_id, text in rows}
    pairs = list(brute_force_similar_pairs(shingle_sets, Fraction(threshold)))

    join = JaccardJoin(make_corpus(scattered, rows), width, float(threshold))
    assert collect_tuples(join.components().drop("class_id")) == expected_components(
        shingle_sets, pairs
    )
    duplicate_ids = {b for _, b, jaccard in pairs if jaccard == 1}
    assert collect_tuples(join.pairs()) == [
        pair for pair in pairs if duplicate_ids.isdisjoint(pair[:2])
    ]


def test_large_near_duplicate_cluster_needs_linear_number_of_comparisons(
    spark, monkeypatch
):
    rng = random.Random(0)
    base = random_words(rng, 200)
    positions = (rng.randrange(200) for _ in range(600))
    texts = [
        " ".join(base[:pos] + random_words(rng, 1) + base[pos + 1 :])
        for pos in positions
    ]
    join = JaccardJoin(make_corpus(spark, enumerate(texts)))
    candidate_counts = []
    original_verified = join._verified

    def count_and_verify(candidates):
        candidate_counts.append(candidates.count())
        return original_verified(candidates)

    monkeypatch.setattr(join, "_verified", count_and_verify)
    assert collect_tuples(join.components(), "component_id") == [(0,)] * 600
    assert sum(candidate_counts) < 5 * 600


def test_keeps_one_row_per_component_with_all_columns(spark):
    base_text = "a b c d e f g h"
    rows = [
        (3, base_text),
        (3, base_text),
        (4, f"{base_text} exactly"),
        (5, f"two more {base_text}"),
    ]
    rows += [(None, base_text), (6, None), (7, None)]
    docs_df = make_corpus(spark, rows)
    deduplicated_df = drop_near_duplicates(docs_df)
    assert deduplicated_df.columns == docs_df.columns
    assert collect_tuples(deduplicated_df, "doc_id") == [
        (3,),
        (5,),
        (6,),
        (7,),
        (None,),
    ]


def test_empty_input_returns_no_rows(spark):
    assert JaccardJoin(make_corpus(spark, [])).components().collect() == []


def test_query_matches_brute_force_on_sample_documents(spark, medium_dir):
    rows = collect_tuples(
        queries.read_table(spark, medium_dir, "documents"), "doc_id", "text"
    )
    shingle_sets = {doc_id: get_shingles(text, 5) for doc_id, text in rows}
    expected = expected_components(
        shingle_sets, brute_force_similar_pairs(shingle_sets, Fraction("0.8"))
    )
    assert (
        collect_tuples(queries.jaccard_components(spark, medium_dir).drop("class_id"))
        == expected
    )
