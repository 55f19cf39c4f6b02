"""Byte-level BPE encoding and decoding using a merge ranks file. Neither requires a shuffle."""

from __future__ import annotations

from array import array
from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import lru_cache
from heapq import heapify, heappop, heappush
from pathlib import Path

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    to_binary_array,
    flatten_bytes,
    flatten_lists,
    to_list_array,
    map_values,
    lengths_to_offsets,
)
from tallyhouse.llm.corpus import text_or_empty
from tallyhouse.llm.piece_cache import PieceCache
from tallyhouse.llm.pretokenizer import find_piece_starts


def encode_texts(
    docs: DataFrame, ranks_file: str, with_offsets: bool = True
) -> DataFrame:
    """Add `token_ids` and, optionally, `token_offsets` with each token's starting byte offset in the text.

    Tokens i to j decode to the bytes from offset i up to offset j + 1. There are no special tokens.
    Null or empty text produces empty arrays, and invalid UTF-8 is replaced with U+FFFD. Each row is
    encoded in full and independently, so duplicate rows get identical results. Other columns pass
    through, unless an output column of the same name replaces them.

    Args:
        ranks_file: path on the submitting machine to a file with one base64 token and its rank per line.
    """
    get_vocabulary = shared_vocabulary(docs.sparkSession, ranks_file)
    text = F.make_valid_utf8(text_or_empty())
    if not with_offsets:
        ids = map_values(
            text,
            lambda texts: get_vocabulary().encode(texts).field("ids"),
            "array<int>",
        )
        return docs.withColumn("token_ids", ids)
    encoded = map_values(
        text,
        lambda texts: get_vocabulary().encode(texts),
        "ids array<int>, offsets array<int>",
    )
    return docs.withColumns(
        {"token_ids": encoded["ids"], "token_offsets": encoded["offsets"]}
    )


def decode_ids(encoded_df: DataFrame, ranks_file: str) -> DataFrame:
    """Decode `token_ids` into a binary `decoded` column. Nulls produce no bytes; an unknown id fails the job."""
    get_vocabulary = shared_vocabulary(encoded_df.sparkSession, ranks_file)
    ids = F.coalesce(
        F.col("token_ids").cast("array<int>"), F.array().cast("array<int>")
    )
    return encoded_df.withColumn(
        "decoded", map_values(ids, lambda ids: get_vocabulary().decode(ids), "binary")
    )


def shared_vocabulary(spark: SparkSession, ranks_file: str) -> Callable[[], Vocabulary]:
    """Broadcast the ranks file and return a function that loads its vocabulary in any task."""
    ranks_broadcast = spark.sparkContext.broadcast(Path(ranks_file).read_bytes())
    return lambda: _load_vocabulary(ranks_broadcast.value)


def merge_pairs(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Encode a piece as token ids: starting from bytes, repeatedly merge the lowest-ranked adjacent pair.

    Ties go to the leftmost pair. A heap of candidate pairs keeps this O(n log n) in the piece length.
    """
    if piece in ranks:
        return [ranks[piece]]
    size, get_rank = len(piece), ranks.get
    # Doubly linked list indexed by token start offset: the token's end and the previous token's start.
    ends = [*range(1, size + 1), -1]
    prev_starts = list(range(-1, size))
    heap = [
        (rank, pos, pos + 2)
        for pos in range(size - 1)
        if (rank := get_rank(piece[pos : pos + 2])) is not None
    ]
    heapify(heap)
    while heap:
        _, start, end = heappop(heap)
        middle = ends[start]
        if ends[middle] != end:
            continue
        ends[start], ends[middle], prev_starts[end] = end, size, start
        if start and (rank := get_rank(piece[prev_starts[start] : end])) is not None:
            heappush(heap, (rank, prev_starts[start], end))
        if end < size and (rank := get_rank(piece[start : ends[end]])) is not None:
            heappush(heap, (rank, start, ends[end]))

    ids, start = [], 0
    while start < size:
        ids.append(ranks[piece[start : ends[start]]])
        start = ends[start]
    return ids


class Vocabulary:
    """A BPE vocabulary parsed from a ranks file, for encoding and decoding Arrow arrays."""

    def __init__(self, listing: bytes):
        ranks = {
            b64decode(token): int(rank)
            for token, rank in map(bytes.split, listing.splitlines())
        }
        tokens = {rank: token for token, rank in ranks.items()}
        self._tokens = pa.array(
            map(tokens.get, range(max(tokens) + 1)), pa.large_binary()
        )
        self._lengths = np.diff(flatten_bytes(self._tokens)[1])
        self._cache = PieceCache(
            lambda pieces: [
                array("i", merge_pairs(piece, ranks)).tobytes() for piece in pieces
            ]
        )

    def encode(self, texts: pa.Array) -> pa.StructArray:
        data, offsets = flatten_bytes(texts)
        ids, id_offsets = self._cache.encode(
            data, offsets, find_piece_starts(data, offsets)
        )
        starts = lengths_to_offsets(self._lengths.take(ids))[:-1] - np.repeat(
            offsets[:-1], np.diff(id_offsets)
        )
        list_arrays = [
            to_list_array(ids, id_offsets),
            to_list_array(starts.astype(np.int32), id_offsets),
        ]
        return pa.StructArray.from_arrays(list_arrays, ["ids", "offsets"])

    def decode(
        self, id_lists: pa.Array, offset_lists: pa.Array | None = None
    ) -> pa.Array:
        """Decode each list of ids to bytes, validating token start offsets against `offset_lists` if given."""
        ids = id_lists.flatten()
        tokens = self._tokens.take(ids)
        if tokens.null_count > ids.null_count:
            raise IndexError("a token id is not in the vocabulary")
        data, token_offsets = flatten_bytes(tokens)
        id_offsets = lengths_to_offsets(id_lists.value_lengths().to_numpy())
        text_offsets = token_offsets[id_offsets]
        if offset_lists is not None:
            expected_starts, list_offsets = flatten_lists(offset_lists)
            actual_starts = token_offsets[:-1] - np.repeat(
                text_offsets[:-1], np.diff(id_offsets)
            )
            if not (
                np.array_equal(list_offsets, id_offsets)
                and np.array_equal(expected_starts, actual_starts)
            ):
                raise ValueError("a token does not begin at its offset")
        return to_binary_array(data, text_offsets)


# Cached per worker so that the vocabulary and its piece cache are reused across tasks.
@lru_cache(maxsize=1)
def _load_vocabulary(listing: bytes) -> Vocabulary:
    return Vocabulary(listing)
