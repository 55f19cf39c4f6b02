"""Test bit packing at every width, random access and token file round trips."""

import io
from functools import cache

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from tallyhouse.llm import token_files
from tallyhouse.llm.bit_packing import (
    TokenFileReader,
    min_bit_width,
    pack,
    unpack,
    write_token_file,
)
from tallyhouse.llm.queries import TOKENIZER_FILE, tokenizer_file
from tests.llm.corpora import EDGE_CASE_ROWS, documents, generate_text

TEXT_FRAGMENTS = [
    *"''  \n\tsaSé7!.,\x1c\x85  　́中\U0001f600Ᲊ",
    "'re",
    " the",
    "<|endoftext|>",
]


@cache
def library(name=TOKENIZER_FILE):
    return Tokenizer.from_file(tokenizer_file(name))


def reference_token_ids(text, name=TOKENIZER_FILE):
    return [*library(name).encode(text or "", add_special_tokens=False).ids, 0]


@cache
def encoder(name):
    return token_files._Encoder(library(name).to_str(), specials_as_text=False)


def test_min_bit_width_for_vocabulary_size():
    assert [min_bit_width(size) for size in (1, 2, 3, 32_000, 65_536, 65_537)] == [
        1,
        1,
        2,
        15,
        16,
        17,
    ]


def test_packs_ids_contiguously_at_every_bit_width():
    for bits in range(1, 33):
        ids = [
            2**bits - 1,
            *np.random.default_rng(bits).integers(2**bits, size=20).tolist(),
        ]
        packed = pack(np.array(ids), bits)
        assert packed == sum(
            value << bits * index for index, value in enumerate(ids)
        ).to_bytes(3 * bits, "little")
        assert unpack(packed, bits).tolist() == [*ids, 0, 0, 0]
    with pytest.raises(ValueError, match="does not fit"):
        pack(np.array([8]), 3)


@given(st.integers(0, 100), st.integers(0, 100))
def test_reads_arbitrary_token_range(bound_a, bound_b):
    file, ids, (start, stop) = (
        io.BytesIO(),
        np.arange(100) * 81,
        sorted([bound_a, bound_b]),
    )
    write_token_file(
        file, pa.array([7, None]), ids, np.array([0, 30, 100]), bits=13, block_ids=16
    )
    reader = TokenFileReader(io.BytesIO(file.getvalue()))
    assert reader.ids(start, stop).tolist() == ids[start:stop].tolist()
    assert (reader.doc_ids.to_pylist(), reader.document(1).tolist()) == (
        [7, None],
        ids[30:].tolist(),
    )
    # Simulate a truncated file by dropping the last byte.
    with pytest.raises(ValueError, match="cut short"):
        TokenFileReader(io.BytesIO(file.getvalue()[:-1])).document(1)


@pytest.mark.parametrize("name", [TOKENIZER_FILE, "word_bpe_49k.json"])
@settings(max_examples=400)
@given(
    texts=st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=20).map("".join),
        min_size=1,
        max_size=4,
    )
)
def test_word_cache_preserves_token_ids(name, texts):
    _, ids, lengths = encoder(name).encode(
        pa.record_batch({"doc_id": range(len(texts)), "text": texts}), 0
    )
    assert [part.tolist() for part in np.split(ids, np.cumsum(lengths)[:-1])] == [
        reference_token_ids(text, name) for text in texts
    ]


def test_documents_round_trip_in_id_order_across_files(spark, tmp_path):
    rows = [
        *((n, generate_text(n, 20)) for n in range(200, 0, -1)),
        (0, generate_text(0, 1_000) * 320),
        *EDGE_CASE_ROWS,
    ]
    output_dir = str(tmp_path / "token files%20")

    token_files.write_token_files(
        documents(spark, rows),
        output_dir,
        tokenizer_file(TOKENIZER_FILE),
        ids_per_file=1_000,
    )
    actual = sorted(
        token_files.read_token_files(spark, output_dir).collect(),
        key=lambda row: row.start,
    )

    def sort_by_doc_id(pairs):
        return sorted(pairs, key=lambda pair: (pair[0] is None, pair[0] or 0, pair[1]))

    expected = sort_by_doc_id(
        (doc_id, reference_token_ids(text)) for doc_id, text in rows
    )
    token_stream = [token for row in actual for token in row.token_ids]
    assert sort_by_doc_id((row.doc_id, row.token_ids) for row in actual) == expected
    assert [row.doc_id for row in actual] == [doc_id for doc_id, _ in expected]
    assert [row.start for row in actual] == [
        0,
        *np.cumsum([len(row.token_ids) for row in actual])[:-1],
    ]

    boundary = (
        spark.read.parquet(f"{output_dir}/manifest").where("start > 0").first().start
    )
    assert (
        token_files.read_token_range(
            spark, output_dir, boundary - 3, boundary + 9
        ).tolist()
        == token_stream[boundary - 3 : boundary + 9]
    )
    with pytest.raises(FileExistsError):
        token_files.write_token_files(
            documents(spark, []), output_dir, tokenizer_file(TOKENIZER_FILE)
        )


def test_empty_input_writes_no_token_files(spark, tmp_path):
    token_files.write_token_files(
        documents(spark, []), str(tmp_path), tokenizer_file(TOKENIZER_FILE)
    )
    assert token_files.read_token_files(spark, str(tmp_path)).collect() == []
