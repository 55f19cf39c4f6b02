"""Test pre-tokenisation and BPE merging against the reference regex and tiktoken."""

import sys
from base64 import b64decode
from collections import Counter
from functools import cache
from itertools import accumulate, pairwise
from pathlib import Path

import pyarrow as pa
import pytest
import regex
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import bpe
from tallyhouse.llm.batches import flatten_bytes
from tallyhouse.llm.piece_cache import PieceCache
from tallyhouse.llm.pretokenizer import find_piece_starts
from tallyhouse.llm.queries import MERGE_RANKS_FILE, tokenizer_file
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

PRETOKENIZER_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
EDGE_CASE_TEXTS = st.lists(
    st.text("''  \n\tstrevmldSé7²!.,\x1c\x85 　́中\U0001f600", max_size=25), max_size=5
)


@cache
def library():
    lines = map(
        bytes.split, Path(tokenizer_file(MERGE_RANKS_FILE)).read_bytes().splitlines()
    )
    ranks = {b64decode(token): int(rank) for token, rank in lines}
    return tiktoken.Encoding(
        "test", pat_str=PRETOKENIZER_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )


@pytest.fixture(scope="module")
def vocabulary():
    return bpe.Vocabulary(Path(tokenizer_file(MERGE_RANKS_FILE)).read_bytes())


@settings(max_examples=1_000)
@given(EDGE_CASE_TEXTS)
def test_pretokenizer_matches_reference_regex(texts):
    data, offsets = flatten_bytes(pa.array(texts, pa.string()))
    pieces = [
        data[start:end].tobytes().decode()
        for start, end in pairwise([*find_piece_starts(data, offsets), len(data)])
    ]
    assert pieces == [
        piece for text in texts for piece in regex.findall(PRETOKENIZER_PATTERN, text)
    ]


@given(EDGE_CASE_TEXTS | st.lists(st.text(), max_size=3))
def test_token_ids_match_tiktoken_and_round_trip(vocabulary, texts):
    ids = vocabulary.encode(pa.array(texts, pa.string())).field("ids")
    assert ids.to_pylist() == [library().encode_ordinary(text) for text in texts]
    assert vocabulary.decode(ids).to_pylist() == [text.encode() for text in texts]


def test_code_point_classification_matches_tiktoken_across_planes(vocabulary):
    code_points = [
        *range(0x3100),
        *range(0x3100, 0xD800, 7),
        *range(0xE000, 0x32000, 7),
        sys.maxunicode,
    ]
    text = "".join(f"{chr(code_point)}'s" for code_point in code_points)
    assert vocabulary.encode(pa.array([text])).field("ids").to_pylist() == [
        library().encode_ordinary(text)
    ]


def test_cache_eviction_does_not_change_results():
    cache_misses = []
    cache = PieceCache(
        lambda pieces: cache_misses.extend(pieces)
        or [piece.ljust(4, b"\0") for piece in pieces],
        capacity=6,
    )
    for text in ("aab", "abcdef", "aghaf"):
        data, offsets = flatten_bytes(pa.array(list(text)))
        assert cache.encode(data, offsets, offsets[:-1])[0].tolist() == list(
            text.encode()
        )
    assert b"".join(cache_misses) == b"abcdefgh"
    assert len(cache._known) <= 6


def test_decode_rejects_unknown_token_id(vocabulary):
    with pytest.raises(IndexError):
        vocabulary.decode(pa.array([[1, 60_000]], pa.list_(pa.int32())))


def test_documents_round_trip_with_token_offsets(spark):
    rows = [
        (1, generate_text(1, 2_000) * 200),
        (2, "ab" * 10_000),
        (3, "it's  <|endoftext|> \n"),
        *EDGE_CASE_ROWS,
    ]
    ranks_path = tokenizer_file(MERGE_RANKS_FILE)
    docs = documents(spark, rows).selectExpr("*", "'old' AS token_ids")

    actual = bpe.decode_ids(bpe.encode_texts(docs, ranks_path), ranks_path).collect()

    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        lengths = map(len, library().decode_tokens_bytes(row.token_ids))
        assert row.token_ids == library().encode_ordinary(row.text or "")
        assert row.token_offsets == list(accumulate(lengths, initial=0))[:-1]
        assert row.decoded == (row.text or "").encode()
    assert_extra_columns_preserved(actual)


def test_handles_nulls_invalid_utf8_and_empty_input(spark):
    ranks_path = tokenizer_file(MERGE_RANKS_FILE)
    ids_df = spark.sql(
        "SELECT * FROM VALUES (NULL), (array(64, NULL, 65)) AS t(token_ids)"
    )
    assert [row.decoded for row in bpe.decode_ids(ids_df, ranks_path).collect()] == [
        b"",
        b"ab",
    ]
    # The input is deliberately invalid UTF-8.
    invalid_utf8_df = bpe.encode_texts(
        spark.sql("SELECT string(X'61FF') AS text"), ranks_path
    )
    assert invalid_utf8_df.select("token_ids").first()[0] == library().encode_ordinary(
        "a�"
    )
    assert (
        bpe.decode_ids(
            bpe.encode_texts(documents(spark, []), ranks_path), ranks_path
        ).collect()
        == []
    )
