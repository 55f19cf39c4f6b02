"""Union helpers, and joins optimized for skewed keys or low match rates."""

from __future__ import annotations

from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tallyhouse.functions.rows import null_safe_join_condition
from tallyhouse.operators.sizing import can_broadcast
from tallyhouse.sources.scratch import materialize

# A key is hot if it holds more than 1/N of the rows, so there are fewer than N hot keys.
_HOT_KEY_SHARE_DIVISOR = 1_000
_MIN_HOT_KEY_ROWS = 2_000

# Maximum Bloom filter size in 64-bit words (one per row), so it can be broadcast regardless of key count.
_FILTER_WORDS = 2**18


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def join_lookup(
    df: DataFrame,
    lookup: DataFrame,
    join_keys: Sequence[str],
    how: str = "inner",
    row_counts: str | None = None,
) -> DataFrame:
    """Join `df` to a lookup table with one row per key, avoiding skew from hot keys.

    The lookup is broadcast if it is within the session's threshold, based on either the planner's
    estimate or its materialized size. Otherwise, only the lookup rows for hot keys are broadcast.
    Rows with those keys are joined without a shuffle, and the rest use a shuffle join.

    Args:
        how: `inner`, `left`, `left_semi` or `left_anti`.
        row_counts: Lookup column with the precomputed row count per key, which avoids counting `df`.
    """
    join_keys = list(join_keys)
    if not can_broadcast(lookup):
        lookup = materialize(lookup, "lookup")
    if can_broadcast(lookup):
        return df.join(F.broadcast(lookup), join_keys, how)

    hot_key_hashes = _find_hot_key_hashes(
        lookup if row_counts else df, join_keys, row_counts or "1"
    )
    if not hot_key_hashes:
        return df.join(lookup, join_keys, how)
    is_hot_key = F.xxhash64(*join_keys).isin(hot_key_hashes)
    broadcast_joined = df.where(is_hot_key).join(
        F.broadcast(lookup.where(is_hot_key)), join_keys, how
    )
    return (
        df.where(~is_hot_key).join(lookup, join_keys, how).unionByName(broadcast_joined)
    )


def semi_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Semi-join on the columns of `keys`, shuffling only the rows that are likely to match."""
    candidates = (
        df if can_broadcast(keys) else _apply_bloom_filter(df, keys, "left_semi")
    )
    return candidates.join(keys, keys.columns, "left_semi")


def anti_join(df: DataFrame, keys: DataFrame) -> DataFrame:
    """Run a null-safe anti-join on the columns of `keys`, shuffling only the rows that are likely to match.

    `df` is scanned twice if the keys cannot be broadcast.
    """
    condition = null_safe_join_condition(df, keys, keys.columns)
    if can_broadcast(keys):
        return df.join(keys, condition, "left_anti")
    return _apply_bloom_filter(df, keys, "left_anti").union(
        _apply_bloom_filter(df, keys, "left_semi").join(keys, condition, "left_anti")
    )


def _apply_bloom_filter(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Use a Bloom filter to keep rows whose key may be in `keys` (`left_semi`) or definitely is not (`left_anti`)."""
    hash_expr = f"xxhash64({', '.join(f'TRY_CAST(`{name}` AS {dtype})' for name, dtype in keys.dtypes)})"
    word_index = f"pmod({hash_expr}, {_FILTER_WORDS})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({hash_expr}, {offset}) & 63))"
        for offset in (46, 52, 58)
    )
    bloom_filter = keys.groupBy(F.expr(f"{word_index} AS _word")).agg(
        F.expr(f"bit_or({bitmask}) AS _bits")
    )
    return df.join(
        F.broadcast(bloom_filter),
        F.expr(f"{word_index} = _word AND (({bitmask}) & ~_bits) = 0"),
        how,
    )


def _find_hot_key_hashes(
    df: DataFrame, join_keys: Sequence[str], weight_expr: str
) -> list[int]:
    """Return the hashes of hot keys. Hashing handles nulls and any key type or length; collisions only affect join strategy."""
    weighted = df.select(
        F.xxhash64(*join_keys).alias("hash"), F.expr(f"{weight_expr} AS weight")
    )
    counts = weighted.rollup("hash").agg(F.sum("weight").alias("count"))
    top_counts = dict(
        counts.where(F.col("count") >= _MIN_HOT_KEY_ROWS)
        .orderBy(F.desc("count"))
        .take(_HOT_KEY_SHARE_DIVISOR)
    )
    total_rows = top_counts.pop(None, 0)
    return [
        key_hash
        for key_hash, count in top_counts.items()
        if count * _HOT_KEY_SHARE_DIVISOR > total_rows
    ]
