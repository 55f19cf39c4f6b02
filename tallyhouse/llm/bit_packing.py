"""A bit-packed file format for document token ids, using the minimum bit width for the vocabulary.

All numbers are little-endian. The sections are contiguous:

    header          "TOKPACK1", uint32 bits per id, uint32 ids per block, uint64 id count, uint64 document count
    block offsets   uint64 byte offset of each block in the file, plus a final end offset
    text offsets    uint64 index of each document's first token id, plus a final end offset
    document ids    int64 per document, then a null mask of one byte per document (1 if the id is null)
    blocks          the ids, least significant bit first; the last block is zero-padded to a multiple of eight ids
"""

from __future__ import annotations

import struct
from typing import BinaryIO

import numpy as np
import pyarrow as pa

_MAGIC = b"TOKPACK1"
_HEADER = struct.Struct("<8sIIQQ")

# Eight ids of any bit width end on a byte boundary, so a given slot has the same alignment in every group.
_IDS_PER_GROUP = 8


def min_bit_width(vocabulary_size: int) -> int:
    """Return the minimum number of bits needed to represent every id below `vocabulary_size`."""
    return max(1, (vocabulary_size - 1).bit_length())


def pack(ids: np.ndarray, bits: int) -> bytes:
    if len(ids) and (ids.min() < 0 or int(ids.max()) >> bits):
        raise ValueError(f"a token id does not fit in {bits} bits")
    groups = np.pad(ids, (0, -len(ids) % _IDS_PER_GROUP)).reshape(-1, _IDS_PER_GROUP)
    packed = np.zeros((len(groups), bits), np.uint8)
    for slot in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(slot * bits, 8)
        shifted = groups[:, slot].astype(np.int64) << shift
        for byte_idx in range((shift + bits + 7) // 8):
            packed[:, byte_offset + byte_idx] |= (shifted >> 8 * byte_idx).astype(
                np.uint8
            )
    return packed.tobytes()


def unpack(packed: bytes, bits: int) -> np.ndarray:
    """Unpack the ids written by `pack`, including any trailing padding."""
    padded = packed + bytes(bits + 8)
    groups = np.empty((len(packed) // bits, _IDS_PER_GROUP), np.uint32)
    for slot in range(_IDS_PER_GROUP):
        byte_offset, shift = divmod(slot * bits, 8)
        words = np.ndarray(len(groups), "<u8", padded, offset=byte_offset, strides=bits)
        groups[:, slot] = words >> shift & (1 << bits) - 1
    return groups.ravel()


def write_token_file(
    sink: BinaryIO,
    doc_ids: pa.Array,
    token_ids: np.ndarray,
    offsets: np.ndarray,
    bits: int,
    block_ids: int = 4096,
) -> None:
    """Write a token file for the documents whose token ids are delimited by `offsets`.

    `block_ids` is the number of ids per block and must be a multiple of eight.
    """
    if block_ids % _IDS_PER_GROUP:
        raise ValueError("a block must hold a multiple of eight ids")
    packed = pack(token_ids, bits)
    block_bytes = block_ids * bits // 8
    block_offsets = np.append(np.arange(0, len(packed), block_bytes), len(packed))
    doc_tables = [
        offsets.astype("<u8"),
        doc_ids.fill_null(0).to_numpy().astype("<i8"),
        doc_ids.is_null().to_numpy(zero_copy_only=False),
    ]
    block_offsets += (
        _HEADER.size
        + 8 * len(block_offsets)
        + sum(table.nbytes for table in doc_tables)
    )

    sink.write(_HEADER.pack(_MAGIC, bits, block_ids, len(token_ids), len(doc_ids)))
    for table in (block_offsets.astype("<u8"), *doc_tables):
        sink.write(table.tobytes())
    sink.write(packed)


class TokenFileReader:
    """Random-access reader for an open token file. Loads the index tables eagerly and blocks on demand."""

    def __init__(self, source: BinaryIO):
        self._source = source
        magic, self.bits, self._block_ids, self.n_ids, n_docs = _HEADER.unpack(
            self._read(_HEADER.size)
        )
        if magic != _MAGIC:
            raise ValueError("this is not a token file")
        self._block_offsets = self._read_numbers(-(-self.n_ids // self._block_ids) + 1)
        self.offsets = self._read_numbers(n_docs + 1)
        self.doc_ids = pa.array(
            self._read_numbers(n_docs), mask=np.frombuffer(self._read(n_docs), bool)
        )

    def ids(self, start: int, stop: int) -> np.ndarray:
        """Return the token ids at positions [start, stop) of the file. The range may span documents."""
        if not 0 <= start <= stop <= self.n_ids:
            raise IndexError(f"the file has no ids from {start} to {stop}")
        start_block = start // self._block_ids
        stop_block = -(-stop // self._block_ids)
        self._source.seek(int(self._block_offsets[start_block]))
        blocks = unpack(
            self._read(
                int(self._block_offsets[stop_block] - self._block_offsets[start_block])
            ),
            self.bits,
        )
        return blocks[start - start_block * self._block_ids :][: stop - start]

    def document(self, index: int) -> np.ndarray:
        """Return the token ids of the document at the zero-based `index`."""
        return self.ids(self.offsets[index], self.offsets[index + 1])

    def _read_numbers(self, count: int) -> np.ndarray:
        return np.frombuffer(self._read(8 * count), "<i8")

    def _read(self, size: int) -> bytes:
        data = self._source.read(size)
        if len(data) < size:
            raise ValueError("the token file is cut short")
        return data
