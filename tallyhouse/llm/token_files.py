"""Write a corpus as bit-packed token files ordered by `doc_id`, and read it back.

The target directory holds the token files (see `bit_packing`) and a Parquet `manifest` that lists them
in order. Each file is renamed into place once fully written, and the manifest is written last, so a
retried task or an aborted job never leaves a partial corpus that appears complete.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched
from pathlib import Path
from urllib.parse import quote
from uuid import uuid4

import numpy as np
import pyarrow as pa
from pyarrow.fs import FileSystem
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer

from tallyhouse.llm.batches import (
    MAX_SLICE_SIZE,
    to_binary_array,
    flatten_bytes,
    to_list_array,
    map_batches,
    lengths_to_offsets,
    iter_slices,
)
from tallyhouse.llm.bit_packing import TokenFileReader, min_bit_width, write_token_file
from tallyhouse.llm.corpus import (
    DOC_KEY,
    key_columns,
    stored,
    text_or_empty,
    with_duplicate_index,
)
from tallyhouse.llm.piece_cache import PieceCache
from tallyhouse.sources.files import Folder

_MANIFEST_SCHEMA = (
    "file string, first_doc_id long, last_doc_id long, documents long, n_tokens long"
)

# Limit the batch size because `tokenizers` uses about 1 KB per encoded piece.
_PIECES_PER_BATCH = 1_000

# Byte lookup tables: UTF-8 lead bytes that never start a whitespace character, and ASCII letters.
_IS_WORD_START = np.isin(
    np.arange(256), [*range(0x21, 0x7F), *range(0xC3, 0xE1), *range(0xE4, 0xF5)]
)
_IS_LETTER = np.array([bytes([byte]).isalpha() for byte in range(256)])

_EncodedBatch = tuple[pa.Array, np.ndarray, np.ndarray]


def write_token_files(
    docs_df: DataFrame,
    target: str,
    tokenizer_file: str,
    end_id: int = 0,
    ids_per_file: int = 8_000_000,
    specials_as_text: bool = False,
) -> None:
    """Tokenize each document without truncation, append `end_id`, and write the ids in ascending `doc_id` order.

    Null or empty text produces only `end_id`. Null `doc_id` values sort last, ties are broken by text
    hash, and duplicate rows are preserved. Other columns are ignored. Empty input produces an empty
    manifest.

    Args:
        target: New output directory, accessible to both Spark and PyArrow on every executor.
        tokenizer_file: Path to a `tokenizers` JSON file on the machine that submits the job.
        ids_per_file: Token count after which a file rolls over at the next batch. Documents are never split.
        specials_as_text: Whether to encode special-token strings in the input as ordinary text.
    """
    spark = docs_df.sparkSession
    folder = Folder(spark.sparkContext, target)
    if folder.contains("manifest"):
        raise FileExistsError(f"{target} already holds token files")
    location = folder.location()
    definition_broadcast = spark.sparkContext.broadcast(
        Path(tokenizer_file).read_text("utf-8")
    )

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = _load_encoder(definition_broadcast.value, specials_as_text)
        bits = min_bit_width(max(encoder.vocabulary_size, end_id + 1))
        encoded_batches = (
            encoder.encode(batch[row_slice], end_id)
            for batch in batches
            for row_slice in iter_slices(batch["text"])
        )
        for file_index, documents in enumerate(
            _group_batches_by_file(encoded_batches, ids_per_file)
        ):
            file_name = (
                f"part-{TaskContext.get().partitionId():08}-{file_index:06}.tokens"
            )
            yield _write_file(location, file_name, documents, bits)

    texts_df = docs_df.select(
        *key_columns(),
        F.col("doc_id").cast("long"),
        F.make_valid_utf8(text_or_empty()).alias("text"),
    )
    sort_columns = [*DOC_KEY, "copy"]
    sorted_df = (
        with_duplicate_index(texts_df, DOC_KEY)
        .repartitionByRange(*sort_columns)
        .sortWithinPartitions(sort_columns)
    )
    manifest_df = stored(
        map_batches(
            sorted_df.select("doc_id", "text"), write_partition, _MANIFEST_SCHEMA
        ),
        "token-files",
    )
    # The unpartitioned window is cheap: it has one row per file, each covering millions of tokens.
    start_offset = F.sum("n_tokens").over(Window.orderBy("file")) - F.col("n_tokens")
    manifest_df.withColumn("start", start_offset).write.parquet(f"{target}/manifest")


def read_token_files(
    spark: SparkSession, target: str, as_bytes: bool = False
) -> DataFrame:
    """Read each document's `doc_id`, `token_ids` (including the end id) and `start` (its global token offset).

    With `as_bytes`, `token_ids` is a binary value of little-endian uint32 ids instead of an array.
    """
    location = Folder(spark.sparkContext, target).location()

    def read_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for entry in batch.to_pylist():
                yield from _read_file(location, entry["file"], entry["start"], as_bytes)

    manifest_df = spark.read.parquet(f"{target}/manifest").select("file", "start")
    num_partitions = max(
        1, min(manifest_df.count(), 4 * spark.sparkContext.defaultParallelism)
    )
    schema = (
        f"doc_id long, start long, token_ids {'binary' if as_bytes else 'array<int>'}"
    )
    return map_batches(manifest_df.repartition(num_partitions), read_partition, schema)


def read_token_range(
    spark: SparkSession, target: str, start: int, stop: int
) -> np.ndarray:
    """Return the ids at global offsets [start, stop), e.g. one training sequence, reading only the blocks needed."""
    fs, root = _resolve_file_system(Folder(spark.sparkContext, target).location())
    manifest_df = spark.read.parquet(f"{target}/manifest")
    overlapping_df = manifest_df.where(
        (F.col("start") < stop) & (F.col("start") + F.col("n_tokens") > start)
    ).orderBy("start")
    chunks = [np.zeros(0, np.uint32)]
    for entry in overlapping_df.collect():
        with fs.open_input_file(f"{root}/{entry.file}") as source:
            chunks.append(
                TokenFileReader(source).ids(
                    max(0, start - entry.start), min(entry.n_tokens, stop - entry.start)
                )
            )
    return np.concatenate(chunks)


class _Encoder:
    """Tokenizer wrapper that caches encodings per word when they do not depend on neighbouring words."""

    def __init__(self, definition: str, specials_as_text: bool):
        # Disable tokenizer parallelism by default, since Spark already runs a task on every core.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(definition)
        self._tokenizer.encode_special_tokens = specials_as_text
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self.vocabulary_size = max(self._tokenizer.get_vocab().values()) + 1
        self._cache = PieceCache(self._encode_pieces)
        self._by_word = _encodes_words_independently(json.loads(definition))

    def encode(self, batch: pa.RecordBatch, end_id: int) -> _EncodedBatch:
        data, offsets = flatten_bytes(batch["text"])
        split_mask = np.zeros(len(data) + 1, bool)
        split_mask[offsets] = True
        if self._by_word:
            space_positions = np.flatnonzero(data[:-1] == ord(" "))
            split_mask[space_positions[_IS_WORD_START[data[space_positions + 1]]]] = (
                True
            )
            before_punctuation = np.flatnonzero(
                (data[1:] == ord(".")) | (data[1:] == ord(","))
            )
            split_mask[before_punctuation[_IS_LETTER[data[before_punctuation]]] + 1] = (
                True
            )
        token_ids, id_offsets = self._cache.encode(
            data, offsets, np.flatnonzero(split_mask[:-1])
        )
        downcast_ids = token_ids.astype(
            np.min_scalar_type(max(self.vocabulary_size - 1, end_id))
        )
        return (
            batch["doc_id"],
            np.insert(downcast_ids, id_offsets[1:], end_id),
            np.diff(id_offsets) + 1,
        )

    def _encode_pieces(self, pieces: list[bytes]) -> list[bytes]:
        return [
            array("i", encoding.ids).tobytes()
            for batch in batched(map(bytes.decode, pieces), _PIECES_PER_BATCH)
            for encoding in self._tokenizer.encode_batch_fast(
                batch, add_special_tokens=False
            )
        ]


def _encodes_words_independently(definition: dict) -> bool:
    """Return whether encoding word by word gives the same ids as encoding the whole text.

    The ByteLevel pre-tokenizer always splits before a word's leading space, and between a letter and
    a period or comma.
    """
    pre_tokenizer = definition["pre_tokenizer"] or {}
    is_plain_byte_level = (
        pre_tokenizer.get("type"),
        pre_tokenizer.get("use_regex"),
        pre_tokenizer.get("add_prefix_space"),
    ) == ("ByteLevel", True, False)
    has_cross_boundary_tokens = any(
        token["lstrip"]
        or token["rstrip"]
        or token["single_word"]
        or re.search("[ .,]", token["content"])
        for token in definition["added_tokens"]
    )
    return (
        is_plain_byte_level
        and not has_cross_boundary_tokens
        and definition["normalizer"] is None
        and not definition["model"].get("dropout")
    )


@lru_cache(maxsize=1)
def _load_encoder(definition: str, specials_as_text: bool) -> _Encoder:
    return _Encoder(definition, specials_as_text)


def _group_batches_by_file(
    encoded_batches: Iterable[_EncodedBatch], ids_per_file: int
) -> Iterator[list[_EncodedBatch]]:
    buffer: list[_EncodedBatch] = []
    for batch in encoded_batches:
        buffer.append(batch)
        if sum(len(token_ids) for _, token_ids, _ in buffer) >= ids_per_file:
            yield buffer
            buffer = []
    if buffer:
        yield buffer


def _resolve_file_system(location: str) -> tuple[FileSystem, str]:
    return FileSystem.from_uri(quote(location, safe=":/@"))


def _write_file(
    location: str, name: str, documents: list[_EncodedBatch], bits: int
) -> pa.RecordBatch:
    doc_ids, token_ids, lengths = zip(*documents)
    doc_ids = pa.concat_arrays(doc_ids)
    offsets = lengths_to_offsets(np.concatenate(lengths))
    fs, root = _resolve_file_system(location)
    fs.create_dir(root)
    temp_path = f"{root}/pending-{uuid4().hex}"
    with fs.open_output_stream(temp_path) as sink:
        write_token_file(sink, doc_ids, np.concatenate(token_ids), offsets, bits)
    fs.move(temp_path, f"{root}/{name}")
    manifest_entry = [[name], doc_ids[:1], doc_ids[-1:], [len(doc_ids)], offsets[-1:]]
    return pa.record_batch(
        manifest_entry, ["file", "first_doc_id", "last_doc_id", "documents", "n_tokens"]
    )


def _read_file(
    location: str, name: str, start: int, as_bytes: bool
) -> Iterator[pa.RecordBatch]:
    fs, root = _resolve_file_system(location)
    with fs.open_input_file(f"{root}/{name}") as source:
        reader, start_row = TokenFileReader(source), 0
        while start_row < len(reader.doc_ids):
            offsets = reader.offsets[
                start_row : np.searchsorted(
                    reader.offsets, reader.offsets[start_row] + MAX_SLICE_SIZE
                )
                + 1
            ]
            end_row = start_row + len(offsets) - 1
            token_ids, relative_offsets = (
                reader.ids(offsets[0], offsets[-1]).astype("<i4"),
                offsets - offsets[0],
            )
            token_ids = (
                to_binary_array(token_ids, 4 * relative_offsets)
                if as_bytes
                else to_list_array(token_ids, relative_offsets)
            )
            columns = {
                "doc_id": reader.doc_ids[start_row:end_row],
                "start": start + offsets[:-1],
                "token_ids": token_ids,
            }
            yield pa.record_batch(columns)
            start_row = end_row
