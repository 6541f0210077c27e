"""Test word hashing, hot-key salting and connected components against plain Python."""

import random
from collections import Counter

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from shelfcast.llm.components import connected_components
from shelfcast.llm.execution import temporary_sql_conf, slice_by_size
from shelfcast.llm.hot_keys import SALT_COL, HotKeys, with_group_aggregates
from shelfcast.llm.words import WordIndex
from tests.llm.corpora import split_words
from tests.support import make_df, collect_tuples


@settings(database=None, deadline=None)
@given(
    st.lists(st.text("ab\x00é \n\u00a0", max_size=40), min_size=1), st.integers(1, 3)
)
def test_ngram_hashes_match_only_for_equal_ngrams(texts, width):
    word_index = WordIndex(pa.array(["sliced off", *texts])[1:])
    assert word_index.counts.tolist() == [len(split_words(text)) for text in texts]
    ngrams = [
        tuple(words[start : start + width])
        for words in map(split_words, texts)
        for start in range(len(words) - width + 1)
    ]
    hashes = word_index.hash_windows(word_index.windows(width)[1], width).tolist()
    assert (
        len(set(ngrams))
        == len(set(hashes))
        == len(set(zip(ngrams, hashes, strict=True)))
    )


def test_hash_covers_every_byte_of_long_words():
    variants = [
        "a" * position + "b" + "a" * (200 - position) for position in range(201)
    ]
    assert len(set(WordIndex(pa.array(variants)).hashes.tolist())) == 201


def test_slices_cover_all_rows_and_split_after_oversized_row():
    slices = list(slice_by_size(pa.array([4, 4, 4, None, 50, 1, 1]), limit=10))
    assert slices == [slice(0, 3), slice(3, 5), slice(5, 7)]
    assert not list(slice_by_size(pa.array([], pa.int32())))


def test_sql_conf_is_restored_after_exception(spark):
    key = "spark.sql.shuffle.partitions"
    original_value = spark.conf.get(key)
    with pytest.raises(RuntimeError), temporary_sql_conf(spark, {key: "3"}):
        raise RuntimeError
    assert spark.conf.get(key) == original_value


def test_salting_distributes_hot_keys_without_changing_results(scattered):
    pairs = [([7, None, number % 100][number % 3], number) for number in range(3000)]
    skewed_df = make_df(scattered, "key long, number long", pairs)
    aggregates = {"size": count("*"), "least": F.min("number")}
    count_by_key = Counter(key for key, _ in pairs)
    min_by_key = dict(reversed(pairs))
    expected = [(number, count_by_key[key], min_by_key[key]) for key, number in pairs]
    assert (
        collect_tuples(
            with_group_aggregates(skewed_df, ["key"], aggregates, "number"),
            "number",
            *aggregates
        )
        == expected
    )

    hot_keys = HotKeys(skewed_df, ["key"])
    assert (
        max(
            row["count"]
            for row in hot_keys.spread(skewed_df, "number")
            .groupBy("key", SALT_COL)
            .count()
            .collect()
        )
        < 200
    )
    joined_df = hot_keys.join(
        skewed_df,
        make_df(scattered, "key long, name string", [(7, "a"), (8, "b")]),
        "number",
    )
    assert collect_tuples(joined_df, "key", "number") == sorted(
        pair for pair in pairs if pair[0] in (7, 8)
    )


def test_connected_components_handles_long_chain_star_and_degenerate_edges(scattered):
    chain = random.Random(0).sample(range(100, 140), 40)
    edges = [*zip(chain, chain[1:]), *((900, leaf) for leaf in range(200, 500))]
    edges += [(1, 2), (2, 1), (1, 2), (3, 3), (None, 4), (None, None)]
    expected = [(2, 1), *((node, 100) for node in range(101, 140))]
    expected += [(node, 200) for node in [*range(201, 500), 900]]
    assert (
        collect_tuples(
            connected_components(make_df(scattered, "a long, b long", edges))
        )
        == expected
    )
