"""Byte-level BPE without a merge queue: the backtracking encoder (van Antwerpen and Neubeck, 2024).

A token sequence is the BPE encoding of its bytes if and only if every adjacent pair is
*compatible*, meaning that the pair is the encoding of its own bytes. The encoder greedily takes the
longest token at each position, found in a single Aho-Corasick pass, and falls back to shorter ones
when a pair is incompatible. A position it has backtracked from is never revisited, so encoding
runs in linear time.
"""

import json
import re
from array import array
from collections.abc import Iterator
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from shelfcast.llm.arrays import (
    to_binary_array,
    from_binary_array,
    to_list_array,
    lengths_to_offsets,
    ranges,
    row_sums,
)
from shelfcast.llm.execution import SLICE_BYTES, slice_by_size, apply_text_udf
from shelfcast.llm.pieces import build_char_class_table, pretokenize

# A worker clears its piece cache or pair cache once it exceeds this many entries.
_MAX_CACHE_SIZE = 130_000
_NO_TOKEN = -1

# Vocabulary files store these bytes unchanged and map all others to code points starting at 256.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]


class BytePairTokenizer:
    """Column functions for a byte-level BPE model in the ``tokenizers`` library's JSON format.

    Text matching an added token is encoded as that token. No special tokens are inserted, and no
    truncation or padding is applied regardless of length. Null or empty text encodes to an empty
    array, and a null or empty array decodes to an empty string.
    """

    def __init__(self, spark: SparkSession, path: str):
        config = json.loads(Path(path).read_text(encoding="utf-8"))
        self._tables = spark.sparkContext.broadcast(_build_tables(config))

    def encode(self, text: Column | str) -> Column:
        """Encode text as an array of token ids."""
        tables = self._tables
        return apply_text_udf(
            lambda texts: _encode(tables.value, texts), "array<int>", text
        )

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to text. Unknown ids are skipped, and invalid UTF-8 becomes U+FFFD."""
        tables = self._tables

        @arrow_udf("string")
        def decode_ids(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            for batch in batches:
                for row_slice in slice_by_size(batch.value_lengths(), SLICE_BYTES // 4):
                    yield _decode(tables.value, batch[row_slice])

        return decode_ids(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Encode and decode in one Python pass, returning a struct of ``ids`` and ``decoded``."""
        tables = self._tables

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = _encode(tables.value, texts)
            return pa.StructArray.from_arrays(
                [ids, _decode(tables.value, ids)], ["ids", "decoded"]
            )

        return apply_text_udf(
            encode_and_decode, "struct<ids: array<int>, decoded: string>", text
        )


def _build_tables(config: dict) -> SimpleNamespace:
    """Build the lookup tables, using only types that workers can unpickle without this package.

    ``ranks`` maps a token pair to its merge rank, ``made`` maps a token to its rank and its left
    and right children, and ``shorter`` maps a token to its longest proper prefix token. Workers
    populate the ``compatible`` (token pair) and ``encoded`` (piece) caches.
    """
    _validate_config(config)
    vocab = config["model"]["vocab"]
    non_printable = sorted(set(range(256)) - set(_PRINTABLE_BYTES))
    byte_decoder = {256 + i: byte for i, byte in enumerate(non_printable)}
    id_to_text = {token: text.translate(byte_decoder) for text, token in vocab.items()}
    added_tokens = {
        entry["content"].encode(): entry["id"] for entry in config["added_tokens"]
    }
    token_bytes = [b""] * (max([*id_to_text, *added_tokens.values()]) + 1)
    for token in id_to_text.keys() - added_tokens.values():
        token_bytes[token] = id_to_text[token].encode("latin-1")
    for content, token in added_tokens.items():
        token_bytes[token] = content

    tables = SimpleNamespace(
        lengths=list(map(len, token_bytes)),
        ranks={},
        made={
            token: (-1, token, token)
            for token, text in id_to_text.items()
            if len(text) == 1
        },
        automaton=ahocorasick.Automaton(ahocorasick.STORE_INTS),
        shorter=[_NO_TOKEN] * len(token_bytes),
        added=added_tokens,
        added_pattern=re.compile(
            b"|".join(map(re.escape, sorted(added_tokens, reverse=True))) or b"(?!)"
        ),
        kinds=build_char_class_table(),
        bytes=np.frombuffer(b"".join(token_bytes), np.uint8),
        offsets=lengths_to_offsets([*map(len, token_bytes), 0]),
        compatible={},
        encoded={},
    )
    if len(tables.made) < 256:
        raise ValueError("the vocabulary lacks a token for some byte")
    for rank, merge in enumerate(config["model"]["merges"]):
        pair = merge.split(" ") if isinstance(merge, str) else merge
        left, right, token = (vocab[text] for text in (*pair, "".join(pair)))
        # A merge whose two tokens can never be adjacent is unreachable and produces no token.
        if (
            left in tables.made
            and right in tables.made
            and _is_valid_token_pair(tables, left, right)
        ):
            tables.made[token] = rank, left, right
        tables.ranks.setdefault((left, right), rank)

    text_to_id = {id_to_text[token]: token for token in tables.made}
    for text, token in text_to_id.items():
        tables.automaton.add_word(text, token)
        prefixes = (text[:length] for length in range(len(text) - 1, 0, -1))
        prefix_tokens = (
            text_to_id[prefix] for prefix in prefixes if prefix in text_to_id
        )
        tables.shorter[token] = next(prefix_tokens, _NO_TOKEN)
    tables.automaton.make_automaton()
    return tables


def _validate_config(config: dict) -> None:
    model = config["model"]
    pre_tokenizer = config["pre_tokenizer"] or {}
    unsupported_options = (
        "dropout",
        "continuing_subword_prefix",
        "end_of_word_suffix",
        "ignore_merges",
    )
    unsupported_flags = ("lstrip", "rstrip", "single_word")
    if (
        (model["type"], pre_tokenizer.get("type")) != ("BPE", "ByteLevel")
        or pre_tokenizer["add_prefix_space"]
        or not pre_tokenizer.get("use_regex", True)
        or config["normalizer"]
        or any(map(model.get, unsupported_options))
        or any(
            entry.get(flag)
            for entry in config["added_tokens"]
            for flag in unsupported_flags
        )
    ):
        raise ValueError("only plain byte-level BPE without a normalizer is supported")


def _is_valid_token_pair(tables: SimpleNamespace, left: int, right: int) -> bool:
    """Check whether BPE would produce these adjacent tokens without merging across their boundary.

    Merges are undone in reverse rank order. At each step, the two subtokens at the boundary must
    not have a merge that precedes the one just undone. On equal rank, the leftmost merge wins.
    """
    rank_limit = len(tables.lengths) + len(tables.ranks)
    while tables.ranks.get((left, right), rank_limit) >= rank_limit:
        left_rank, _, left_suffix = tables.made[left]
        right_rank, right_prefix, _ = tables.made[right]
        if left_rank > right_rank:
            rank_limit, left = left_rank, left_suffix
        elif right_rank >= 0:
            rank_limit, right = right_rank + 1, right_prefix
        else:
            return True
    return False


def _encode_with_backtracking(tables: SimpleNamespace, piece: bytes) -> list[int]:
    """Encode one pre-tokenized piece as token ids."""
    lengths = tables.lengths
    prefix_tokens = tables.shorter
    pair_cache = tables.compatible
    size = len(piece)
    longest_match = [_NO_TOKEN] * (size + 1)
    for match_end, token in tables.automaton.iter(piece.decode("latin-1")):
        longest_match[match_end + 1 - lengths[token]] = token
    tokens = []
    pos = 0
    token = longest_match[0]
    dead_end = bytearray(size + 1)
    while pos < size:
        if token == _NO_TOKEN:
            dead_end[pos] = True
            token = tokens.pop()
            pos -= lengths[token]
        end = pos + lengths[token]
        is_valid = not dead_end[end]
        if is_valid and tokens:
            pair_key = tokens[-1] << 32 | token
            is_valid = pair_cache.get(pair_key)
            if is_valid is None:
                is_valid = pair_cache[pair_key] = _is_valid_token_pair(
                    tables, tokens[-1], token
                )
        if is_valid:
            tokens.append(token)
            pos, token = end, longest_match[end]
        else:
            token = prefix_tokens[token]
    return tokens


def _encode_uncached_piece(tables: SimpleNamespace, piece: bytes) -> bytes:
    tokens = (
        [tables.added[piece]]
        if piece in tables.added
        else _encode_with_backtracking(tables, piece)
    )
    packed = array("i", tokens).tobytes()
    if len(piece) <= 32:
        tables.encoded[piece] = packed
    return packed


def _encode(tables: SimpleNamespace, texts: pa.Array) -> pa.ListArray:
    for cache in (tables.encoded, tables.compatible):
        if len(cache) > _MAX_CACHE_SIZE:
            cache.clear()
    pieces, pieces_per_text = pretokenize(texts, tables.kinds, tables.added_pattern)
    pieces = pieces.dictionary_encode()
    get_cached = tables.encoded.get
    encode_piece = partial(_encode_uncached_piece, tables)
    packed = [
        get_cached(piece) or encode_piece(piece)
        for piece in pieces.dictionary.to_numpy(False)
    ]
    ids, ids_per_piece = from_binary_array(
        pa.array(packed, pa.binary()).take(pieces.indices), np.int32
    )
    return to_list_array(ids, row_sums(ids_per_piece, pieces_per_text))


def _decode(tables: SimpleNamespace, id_lists: pa.ListArray) -> pa.Array:
    """Decode lists of token ids by gathering each token's bytes through the offset table."""
    ids = id_lists.flatten().fill_null(-1).to_numpy()
    unknown_id = len(tables.lengths)
    ids = np.where((ids >= 0) & (ids < unknown_id), ids, unknown_id)
    starts = tables.offsets[ids]
    lengths = tables.offsets[ids + 1] - starts
    bytes_per_row = row_sums(lengths, id_lists.value_lengths().fill_null(0).to_numpy())
    raw_texts = to_binary_array(
        tables.bytes[ranges(starts, lengths)], bytes_per_row
    ).to_pylist()
    return pa.array(
        [raw_text.decode(errors="replace") for raw_text in raw_texts], pa.string()
    )
