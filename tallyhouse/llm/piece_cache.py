"""Cache token ids to avoid re-encoding repeated pieces of text."""

from __future__ import annotations

from collections.abc import Callable
from itertools import islice

import numpy as np
import pyarrow as pa

from tallyhouse.llm.batches import to_binary_array, flatten_bytes

_MAX_CACHED_PIECE_LENGTH = 48


class PieceCache:
    """Caches the token ids of up to `capacity` pieces, at about 140 bytes per entry.

    Args:
        encode_fn: returns the token ids of each piece as packed 32-bit integers.
    """

    def __init__(
        self, encode_fn: Callable[[list[bytes]], list[bytes]], capacity: int = 600_000
    ):
        self._encode = encode_fn
        self._capacity = capacity
        self._known: dict[bytes, bytes] = {}

    def encode(
        self, data: np.ndarray, text_offsets: np.ndarray, piece_starts: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Encode the texts delimited by `text_offsets`, splitting them into pieces at `piece_starts`.

        Returns a flat array of token ids and each text's offset into it.
        """
        pieces = to_binary_array(
            data, np.append(piece_starts, len(data))
        ).dictionary_encode()
        packed_ids = pa.array(
            self._look_up(pieces.dictionary.to_numpy(zero_copy_only=False).tolist()),
            pa.large_binary(),
        )
        id_bytes, piece_offsets = flatten_bytes(packed_ids.take(pieces.indices))
        return (
            id_bytes.view(np.int32),
            piece_offsets[np.searchsorted(piece_starts, text_offsets)] // 4,
        )

    def _look_up(self, pieces: list[bytes]) -> list[bytes]:
        packed_ids = list(map(self._known.get, pieces))
        cache_misses = [index for index, ids in enumerate(packed_ids) if ids is None]
        if len(self._known) + len(cache_misses) > self._capacity:
            # Evict the newest entries, since the pieces seen first tend to be the most frequent.
            self._known = dict(islice(self._known.items(), self._capacity * 2 // 3))
        for index, ids in zip(
            cache_misses,
            self._encode([pieces[index] for index in cache_misses]),
            strict=True,
        ):
            packed_ids[index] = ids
            if len(pieces[index]) <= _MAX_CACHED_PIECE_LENGTH:
                self._known[pieces[index]] = ids
        return packed_ids
