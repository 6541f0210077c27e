"""Test the backtracking BPE encoder and the decoder against the tokenizers library."""

import hashlib
import json
import os
import random
import sys
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shelfcast.llm import bpe, queries
from tests.llm.corpora import EDGE_CASE_TEXTS, make_corpus
from tests.support import make_df, collect_tuples

FRAGMENTS = [
    *"'sdtmlrev 1a!\n\t\r\x0b\x1c\x85\u00a0\u2003é東½😀\u0301",
    "  ",
    "'re",
    "'ll",
    " the",
]
FRAGMENTS += ["<|endoftext|>", "<|", "ing", "000", "..."]


@pytest.fixture(scope="module")
def model_json():
    return Path(os.environ["TOKENIZER_DIR"], queries.TOKENIZER_FILE).read_text(
        encoding="utf-8"
    )


@pytest.fixture(scope="module")
def library(model_json):
    return Tokenizer.from_str(model_json)


@pytest.fixture(scope="module")
def tables(model_json):
    return bpe._build_tables(json.loads(model_json))


def assert_same_tokens(tables, reference_tokenizer, texts):
    ids = bpe._encode(tables, pa.array(texts))
    expected = reference_tokenizer.encode_batch(texts, add_special_tokens=False)
    assert ids.to_pylist() == [encoding.ids for encoding in expected]
    assert bpe._decode(tables, ids).to_pylist() == texts


@settings(database=None, deadline=None, max_examples=500)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS)).map("".join) | st.text(), min_size=1)
)
def test_arbitrary_text_matches_reference_tokenizer(tables, library, texts):
    assert_same_tokens(tables, library, texts)


def test_character_classes_match_reference_pre_tokenizer(tables, library):
    """The reference groups same-class characters, so each class must yield a single pre-token."""
    for char_class in range(4):
        code_points = (
            code for code in range(sys.maxunicode + 1) if not 0xD800 <= code < 0xE000
        )
        text = "".join(
            chr(code) for code in code_points if tables.kinds[code] == char_class
        )
        assert len(library.pre_tokenizer.pre_tokenize_str(text)) == 1


def test_encodes_very_long_pre_tokens(tables, library):
    letters = "".join(random.Random(0).choices("etaoinsh", k=100_000))
    assert_same_tokens(
        tables,
        library,
        [letters, "a" * 100_001, " " * 50_000, "-" * 9_999, "ab" * 9_999],
    )


@pytest.mark.parametrize("seed", range(4))
def test_random_merge_lists_with_unreachable_tokens(model_json, seed):
    rng = random.Random(seed)
    config = json.loads(model_json)
    vocabulary = {
        token: token_id
        for token, token_id in config["model"]["vocab"].items()
        if token_id < 256
    }
    subwords, merges = ["a", "b"], []
    while len(merges) < 40:
        pair = rng.choices(subwords, k=2)
        if "".join(pair) not in vocabulary and len("".join(pair)) < 8:
            vocabulary["".join(pair)] = len(vocabulary)
            subwords.append("".join(pair))
            merges.append(pair)
    config["model"].update(vocab=vocabulary, merges=merges)
    config["added_tokens"] = []
    texts = ["".join(rng.choices("ab", k=40)) for _ in range(300)]
    assert_same_tokens(
        bpe._build_tables(config), Tokenizer.from_str(json.dumps(config)), texts
    )


def test_rejects_unsupported_tokenizer_config(model_json):
    with pytest.raises(ValueError, match="byte-level"):
        bpe._build_tables({**json.loads(model_json), "normalizer": {"type": "NFC"}})


def test_handles_edge_case_rows_and_invalid_ids_in_spark(spark, library):
    tokenizer = queries.load_default_tokenizer(spark)
    texts = [*EDGE_CASE_TEXTS, "one", "word " * 300_000]
    docs_df = make_corpus(spark, [(None, text) for text in texts])
    round_trip_df = docs_df.select(tokenizer.decode(tokenizer.encode("text")))
    assert collect_tuples(round_trip_df) == sorted((text or "",) for text in texts)
    assert queries.tokenize_documents(make_corpus(spark, []), tokenizer).collect() == []

    # Deliberately malformed ID lists: truncated characters, unknown IDs and nulls.
    id_lists = [[8582], [64, 127, 65, 222, 50256], [64, 99_999], []]
    ids_df = make_df(
        spark, "ids array<int>", [[ids] for ids in [*id_lists, None, [None, -1, 64]]]
    )
    expected = [library.decode(ids, skip_special_tokens=False) for ids in id_lists] + [
        "",
        "a",
    ]
    assert [
        text for (text,) in ids_df.select(tokenizer.decode("ids")).collect()
    ] == expected


def test_sample_documents_match_reference_tokenizer(spark, small_dir, library):
    expected = []
    for doc_id, text in collect_tuples(
        queries.read_table(spark, small_dir, "documents"), "doc_id", "text"
    ):
        ids = library.encode(text or "", add_special_tokens=False).ids
        hash_inputs = ",".join(map(str, ids)), library.decode(
            ids, skip_special_tokens=False
        )
        digests = (hashlib.sha256(value.encode()).hexdigest() for value in hash_inputs)
        expected.append((doc_id, len(ids), *digests))
    assert collect_tuples(queries.bpe_round_trip(spark, small_dir)) == expected
