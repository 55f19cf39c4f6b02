"""Near-duplicate detection with SimHash and deletion-variant signatures.

To find fingerprints within Hamming distance k, split them into k // 2 + 1 segments. At least one
segment then differs in at most one bit. Each segment is indexed unchanged and with each of its bits
as a wildcard. An equi-join on those signatures generates candidate pairs and verifies their distance.
Segments are longer than in the usual k + 1 split, so there are far fewer false-positive candidates.

Identical fingerprints are treated as a single node. A skewed signature, shared by many distinct
fingerprints, is not joined: its members match on that segment, so their remaining bits are split recursively.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice, repeat, starmap

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from tallyhouse.llm.batches import map_values
from tallyhouse.llm.corpus import (
    DOC_KEY,
    nest_rows,
    key_columns,
    disable_broadcast,
    row_hash,
    stored,
    unnest_rows,
    text_or_empty,
)
from tallyhouse.operators.combining import join_lookup, union_all
from tallyhouse.operators.identity import connected_components

_SEED = 42
_SHINGLES_PER_BATCH = 60_000

# Two fingerprints that differ in every wildcard bit go to opposite sides of the join.
# With no wildcard bits, each fingerprint is on both sides.
_LEFT_SIDE_FILTER = "(fingerprint & wild) <= (~fingerprint & wild)"
_RIGHT_SIDE_FILTER = "(fingerprint & wild) >= (~fingerprint & wild)"
_SMALLER_SIDE_COUNT = (
    f"least(count_if({_LEFT_SIDE_FILTER}), count_if({_RIGHT_SIDE_FILTER}))"
)


def find_near_duplicate_groups(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    skew_threshold: int = 2_000,
) -> DataFrame:
    """Return `doc_id`, the 64-bit `fingerprint` and `component_id` for every input row.

    Fingerprints are connected if their Hamming distance is at most `max_distance`, and `component_id`
    is the smallest id in the connected component. A text shorter than a shingle counts as one shingle.
    Null and blank texts have fingerprint zero and are matched like any other. `component_id` is null
    only if every id in the group is null. Duplicate rows are all returned, and other columns are ignored.

    Args:
        skew_threshold: number of fingerprints sharing a signature at which it is split further instead
            of joined. Affects performance only, not the result.
    """
    fingerprints, representatives = _find_group_representatives(
        docs, shingle_words, max_distance, skew_threshold
    )
    grouped = join_lookup(fingerprints, representatives, ["fingerprint"])
    return grouped.select(
        "doc_id", "fingerprint", F.col("keeper.doc_id").alias("component_id")
    )


def drop_near_duplicates(
    docs: DataFrame,
    shingle_words: int = 3,
    max_distance: int = 2,
    skew_threshold: int = 2_000,
) -> DataFrame:
    """Exactly one row, that with the smallest id, of each of the `near_duplicate_groups`. Columns are unchanged."""
    _, representatives = _find_group_representatives(
        docs, shingle_words, max_distance, skew_threshold
    )
    retained_keys = representatives.where("fingerprint = keeper.fingerprint").select(
        "keeper.*"
    )
    rows = nest_rows(docs, row_hash(docs).alias("row_key"))
    join_keys = [*DOC_KEY, "row_key"]
    deduplicated = rows.join(
        disable_broadcast(retained_keys.where("copies = 1")), join_keys, "left_semi"
    )
    duplicates = retained_keys.where("copies > 1")
    if not duplicates.isEmpty():
        deduplicated = deduplicated.unionByName(
            join_lookup(rows, duplicates, join_keys, "left_semi").dropDuplicates(
                join_keys
            )
        )
    return unnest_rows(deduplicated)


def fingerprint(text: bytes, shingle_words: int) -> int:
    """Compute a signed 64-bit SimHash. A bit is set if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, and only A to Z are lowercased.
    """
    words = text.lower().split()
    shingles = map(
        b" ".join,
        zip(
            *(
                islice(words, offset, None)
                for offset in range(min(shingle_words, len(words)))
            )
        ),
    )
    hashes = map(xxh64_intdigest, shingles, repeat(_SEED))
    bit_counts = np.zeros(64, np.int64)
    num_shingles = 0
    while len(batch := np.fromiter(islice(hashes, _SHINGLES_PER_BATCH), "<u8")):
        bit_counts += (
            np.unpackbits(batch.view(np.uint8))
            .reshape(-1, 64)
            .sum(axis=0, dtype=np.uint16)
        )
        num_shingles += len(batch)
    return int.from_bytes(
        np.packbits(2 * bit_counts > num_shingles).tobytes(), "little", signed=True
    )


def find_near_duplicate_pairs(
    fingerprints: DataFrame, max_distance: int, skew_threshold: int
) -> DataFrame:
    """Return pairs (`high` > `low`) of distinct `fingerprint` values within Hamming distance `max_distance`.

    The result may contain duplicate pairs. The number of neighbours per fingerprint is bounded.
    """
    # Members of a `bucket` match on all bits outside the `free` and `wild` masks. A pair must differ in the `wild` bits.
    members = fingerprints.selectExpr(
        "fingerprint", "0L AS bucket", "-1L AS free", "0L AS wild"
    )
    pairs, free_masks = [], {-1}
    while True:
        variants = {
            free_mask: list(_signature_masks(free_mask, max_distance))
            for free_mask in free_masks
        }
        signatures = _generate_signatures(members, variants).where(
            F.bit_count("wild") <= max_distance
        )
        bucket_sizes = (
            signatures.where("free != 0")
            .groupBy("bucket")
            .agg(F.expr(f"{_SMALLER_SIDE_COUNT} AS size"))
        )
        skewed_buckets = stored(
            bucket_sizes.where(F.col("size") >= skew_threshold).select("bucket"),
            "crowded-signatures",
        )
        if skewed_buckets.isEmpty():
            return union_all([*pairs, _verified_pairs(signatures, max_distance)])
        pairs.append(
            _verified_pairs(
                join_lookup(signatures, skewed_buckets, ["bucket"], "left_anti"),
                max_distance,
            )
        )
        members = stored(
            join_lookup(signatures, skewed_buckets, ["bucket"], "left_semi"),
            "crowded-members",
        )
        free_masks = {
            remaining_mask
            for masks in variants.values()
            for _, _, remaining_mask in masks
        } - {0}


def _signature_masks(
    free_mask: int, max_distance: int
) -> Iterator[tuple[int, int, int]]:
    """Yield the (compared, wildcard, remaining) bitmasks for each signature over the bits in `free_mask`."""
    bits = [
        1 << position if position < 63 else -(1 << 63)
        for position in range(64)
        if free_mask >> position & 1
    ]
    num_segments = max_distance // 2 + 1
    if len(bits) < num_segments:
        yield 0, 0, 0
        return
    for index in range(num_segments):
        segment = bits[
            index * len(bits) // num_segments : (index + 1) * len(bits) // num_segments
        ]
        for wildcard in (0, *segment):
            yield sum(segment) - wildcard, wildcard, free_mask - sum(segment)


def _generate_signatures(
    members: DataFrame, variants: dict[int, list[tuple[int, int, int]]]
) -> DataFrame:
    to_sql = "struct({}L AS compared, {}L AS wildcard, {}L AS rest)".format
    cases = " ".join(
        f"WHEN {free}L THEN array({', '.join(starmap(to_sql, masks))})"
        for free, masks in variants.items()
    )
    # An eight-byte fingerprint expands to dozens of signatures, so partitioning by file size would create too few tasks.
    repartitioned = members.repartition(
        int(members.sparkSession.conf.get("spark.sql.shuffle.partitions")),
        "fingerprint",
    )
    return repartitioned.selectExpr("*", f"inline(CASE free {cases} END)").selectExpr(
        "fingerprint",
        "xxhash64(bucket, compared, wildcard, fingerprint & compared) AS bucket",
        "rest AS free",
        "wild | wildcard AS wild",
    )


def _verified_pairs(signatures: DataFrame, max_distance: int) -> DataFrame:
    """Self-join on signature and filter the candidate pairs by Hamming distance.

    A pair joins only on a signature whose wildcard bits it differs in, not on every shared signature.
    """
    left = signatures.where(_LEFT_SIDE_FILTER).selectExpr(
        "fingerprint AS one", "bucket ^ (fingerprint & wild) AS signature"
    )
    right = signatures.where(_RIGHT_SIDE_FILTER).selectExpr(
        "fingerprint AS other", "bucket ^ (~fingerprint & wild) AS signature"
    )
    candidates = left.join(disable_broadcast(right), "signature")
    matches = candidates.where(f"bit_count(one ^ other) BETWEEN 1 AND {max_distance}")
    return matches.selectExpr(
        "greatest(one, other) AS high", "least(one, other) AS low"
    )


def _compute_fingerprints(shingle_words: int) -> Column:
    def fingerprint_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [fingerprint(text, shingle_words) for text in texts.to_pylist()], pa.int64()
        )

    return map_values(text_or_empty().cast("binary"), fingerprint_batch, "long")


def _find_group_representatives(
    docs: DataFrame, shingle_words: int, max_distance: int, skew_threshold: int
) -> tuple[DataFrame, DataFrame]:
    """Return the per-row fingerprints and a lookup from each fingerprint to the first row of its group."""
    id_columns = [
        *key_columns(),
        row_hash(docs).alias("row_key"),
        F.col("doc_id").cast("long"),
    ]
    fingerprints = stored(
        docs.select(
            *id_columns, _compute_fingerprints(shingle_words).alias("fingerprint")
        ),
        "fingerprints",
    )
    distinct_rows = fingerprints.groupBy(fingerprints.columns).agg(
        F.count("*").alias("copies")
    )
    nodes = stored(
        distinct_rows.groupBy("fingerprint").agg(F.min(F.struct("*")).alias("first")),
        "distinct-fingerprints",
    )

    roots = connected_components(
        find_near_duplicate_pairs(nodes, max_distance, skew_threshold)
    ).toDF("fingerprint", "root")
    components = nodes.join(roots, "fingerprint", "left").withColumn(
        "root", F.coalesce("root", "fingerprint")
    )
    components = stored(components, "components")
    representatives = components.groupBy("root").agg(F.min("first").alias("keeper"))
    return fingerprints, stored(
        join_lookup(components, representatives, ["root"]).select(
            "fingerprint", "keeper"
        ),
        "keepers",
    )
