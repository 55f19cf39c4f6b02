"""Approximate nearest neighbour search by inner product, using learned partitions.

A router trained on a bounded sample assigns each vector to its most probable partition. Each query
probes its top few partitions, where candidates are scored exactly. The number of probes needed
depends on how clustered the data is, so it is calibrated against a brute-force search.

Inputs must have `vec_id` and `embedding` columns. Rows are skipped if the id is null, or if the vector is
null, all zeros or contains a null or non-finite component. Duplicate ids are deduplicated by keeping the
lexicographically largest vector. Shorter vectors are zero-padded. Other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.batches import (
    flatten_lists,
    to_list_array,
    map_batches,
    map_values,
    prepare_workers,
    concat_ranges,
)
from tallyhouse.llm.corpus import bounded_sample, stored
from tallyhouse.llm.learned_partitions import PartitionRouter, train_router

_MATCH_SCHEMA = "query_id long, vec_id long, score double, partition int"
_SCORES_PER_BATCH = 1 << 20


@dataclass(frozen=True)
class VectorIndex:
    """The valid vectors with their `partition`, the router that assigned them, and per-partition row counts."""

    rows: DataFrame
    router: PartitionRouter
    sizes: list[int]


def build_index(
    embeddings: DataFrame, partitions: int = 64, sample_size: int = 8_192, seed: int = 0
) -> VectorIndex:
    """Train the router on at most `sample_size` vectors, then assign every vector to a partition."""
    vectors = stored(_clean_embeddings(embeddings), "vectors")
    dim = vectors.agg(F.max(F.size("embedding"))).first()[0] or 1
    sample = bounded_sample(
        vectors, sample_size, F.xxhash64(F.lit(seed), "vec_id")
    ).toArrow()
    router = train_router(
        _to_matrix(sample["embedding"].combine_chunks(), dim), partitions, seed
    )
    rows = stored(
        vectors.withColumn("partition", _partitions_to_probe(router, 1)[0]),
        "vector-index",
    )
    return VectorIndex(rows, router, _count_rows_per_partition(rows, router))


def recall_by_probes(
    index: VectorIndex, queries: DataFrame, k: int, sample_size: int = 500
) -> list[float]:
    """Return recall@k for 1, 2, 3... probes, measured against brute force on up to `sample_size` queries."""
    router = index.router
    sample = bounded_sample(
        _clean_embeddings(queries), sample_size, F.xxhash64("vec_id")
    ).toArrow()

    def brute_force_search(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield from _find_nearest_neighbours(
                sample, pa.table(batch), k, len(router.weights)
            ).to_batches()

    matches = map_batches(
        _prune_duplicate_vectors(index.rows, k), brute_force_search, _MATCH_SCHEMA
    )
    ground_truth = _top_k_matches(matches, k).select("query_id", "partition").collect()
    if not ground_truth:
        return [1.0] * router.partitions
    ranked_partitions = router.ranked(
        _to_matrix(sample["embedding"].combine_chunks(), len(router.weights))
    )
    probe_ranks = dict(
        zip(
            sample["vec_id"].to_pylist(),
            np.argsort(ranked_partitions, axis=1),
            strict=True,
        )
    )
    hits_per_probe = np.bincount(
        [probe_ranks[query_id][partition] for query_id, partition in ground_truth],
        minlength=router.partitions,
    )
    return (np.cumsum(hits_per_probe) / len(ground_truth)).tolist()


def probes_for_recall(
    index: VectorIndex, queries: DataFrame, k: int, target_recall: float = 0.95
) -> int:
    """Return the smallest number of probes whose measured recall reaches `target_recall`."""
    return 1 + sum(
        recall < target_recall for recall in recall_by_probes(index, queries, k)[:-1]
    )


def search(
    index: VectorIndex, queries: DataFrame, k: int, probes: int, block_rows: int = 8_192
) -> DataFrame:
    """Find each query's `k` nearest neighbours in its `probes` most probable partitions.

    Returns `query_id`, `rank`, `vec_id` and `score`. The score is the double-precision inner product,
    summed in component order. Ranks start at 1, and ties are broken by the smaller id. A query never
    matches the row with its own id. Additional partitions are probed until they cover at least `k`
    other rows, so each query returns `k` rows whenever possible.

    Args:
        block_rows: approximate number of vectors, and likewise of queries, that a task holds at a time.
            A partition with more of either is split into blocks and scored across several tasks.
    """
    router = index.router
    routed_queries = _clean_embeddings(queries).withColumn(
        "partitions", _partitions_to_probe(router, probes, index.sizes, k + 1)
    )
    routed_queries = stored(routed_queries, "routed-queries").select(
        "vec_id", "embedding", F.explode("partitions").alias("partition")
    )
    candidates = stored(_prune_duplicate_vectors(index.rows, k), "contenders")
    n_row_blocks, n_query_blocks = (
        F.lit(
            [ceil(size / block_rows) for size in _count_rows_per_partition(df, router)]
        )[F.col("partition")]
        for df in (candidates, routed_queries)
    )

    def group_by_block_pair(
        df: DataFrame,
        block_column: str,
        n_blocks: Column,
        other_block_column: str,
        n_other_blocks: Column,
    ):
        df = df.where(n_other_blocks > 0).withColumn(
            block_column, F.pmod(F.xxhash64("vec_id"), n_blocks).cast("int")
        )
        df = df.withColumn(
            other_block_column, F.explode(F.sequence(F.lit(0), n_other_blocks - 1))
        )
        return df.groupBy("partition", "row_block", "query_block")

    prepare_workers(queries.sparkSession)
    query_groups = group_by_block_pair(
        routed_queries, "query_block", n_query_blocks, "row_block", n_row_blocks
    )
    candidate_groups = group_by_block_pair(
        candidates, "row_block", n_row_blocks, "query_block", n_query_blocks
    )
    dim = len(router.weights)
    matches = query_groups.cogroup(candidate_groups).applyInArrow(
        lambda query_block, row_block: _find_nearest_neighbours(
            query_block, row_block, k, dim
        ),
        _MATCH_SCHEMA,
    )
    return _top_k_matches(matches, k).select("query_id", "rank", "vec_id", "score")


def _clean_embeddings(embeddings: DataFrame) -> DataFrame:
    vectors = embeddings.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    is_finite = F.forall("embedding", lambda value: F.abs(value) < float("inf"))
    valid_vectors = vectors.where(
        F.isnotnull("vec_id")
        & is_finite
        & F.exists("embedding", lambda value: value != 0)
    )
    return valid_vectors.groupBy("vec_id").agg(F.max("embedding").alias("embedding"))


def _prune_duplicate_vectors(rows: DataFrame, k: int) -> DataFrame:
    """Keep at most `k + 1` copies of each vector, which leaves search results unchanged.

    Duplicates have equal scores, ties are broken by the smaller id, and a query excludes at most one row,
    so only the first `k + 1` copies can be returned. Spark applies this limit in each task before the shuffle.
    """
    duplicate_window = Window.partitionBy("partition", "embedding").orderBy("vec_id")
    return (
        rows.withColumn("copy", F.row_number().over(duplicate_window))
        .where(F.col("copy") <= k + 1)
        .drop("copy")
    )


def _count_rows_per_partition(rows: DataFrame, router: PartitionRouter) -> list[int]:
    counts = dict(rows.groupBy("partition").count().collect())
    return [counts.get(partition, 0) for partition in range(router.partitions)]


def _partitions_to_probe(
    router: PartitionRouter,
    probes: int,
    partition_sizes: list[int] | None = None,
    min_rows: int = 0,
) -> Column:
    """Return the top `probes` partitions for `embedding`, adding more until they cover `min_rows` rows."""

    def select_partitions(embeddings: pa.Array) -> pa.Array:
        ranked_partitions = router.ranked(_to_matrix(embeddings, len(router.weights)))
        row_counts = np.take(
            partition_sizes or [0] * router.partitions, ranked_partitions
        )
        probe_mask = (np.arange(router.partitions) < probes) | (
            np.cumsum(row_counts, axis=1) - row_counts < min_rows
        )
        return to_list_array(
            ranked_partitions[probe_mask].astype(np.int32),
            np.append(0, np.cumsum(probe_mask.sum(axis=1))),
        )

    return map_values(F.col("embedding"), select_partitions, "array<int>")


def _to_matrix(embeddings: pa.Array, dim: int) -> np.ndarray:
    values, offsets = flatten_lists(embeddings)
    lengths = np.minimum(np.diff(offsets), dim)
    matrix = np.zeros((len(embeddings), dim))
    matrix[np.arange(dim) < lengths[:, None]] = values[
        concat_ranges(offsets[:-1], lengths)
    ]
    return matrix


def _find_nearest_neighbours(
    queries: pa.Table, rows: pa.Table, k: int, dim: int
) -> pa.Table:
    """Return each query's top `k` matches in `rows`, excluding self-matches."""
    query_ids = queries["vec_id"].to_numpy()
    row_ids = rows["vec_id"].to_numpy()
    query_vectors, row_vectors = (
        _to_matrix(table["embedding"].combine_chunks(), dim)
        for table in (queries, rows)
    )
    batch_results = [(np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0))]
    batch_size = max(1, _SCORES_PER_BATCH // max(1, len(row_vectors)))
    for start in range(0, len(query_vectors) if len(row_vectors) else 0, batch_size):
        query_idx, row_idx = _find_candidate_pairs(
            query_vectors[start : start + batch_size], row_vectors, k + 1
        )
        query_idx += start
        query_idx, row_idx = (
            indices[query_ids[query_idx] != row_ids[row_idx]]
            for indices in (query_idx, row_idx)
        )
        scores = np.zeros(len(query_idx))
        for component in range(dim):
            scores += (
                query_vectors[query_idx, component] * row_vectors[row_idx, component]
            )
        order = np.lexsort((row_ids[row_idx], -scores, query_idx))
        top_k = order[
            np.arange(len(query_idx)) - np.searchsorted(query_idx, query_idx) < k
        ]
        batch_results.append((query_idx[top_k], row_idx[top_k], scores[top_k]))
    query_idx, row_idx, scores = map(np.concatenate, zip(*batch_results))
    columns = [
        query_ids[query_idx],
        row_ids[row_idx],
        scores,
        rows["partition"].to_numpy()[row_idx],
    ]
    return pa.table(columns, ["query_id", "vec_id", "score", "partition"])


def _find_candidate_pairs(
    query_vectors: np.ndarray, row_vectors: np.ndarray, k: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query and row indices of pairs that may be in a query's top `k`.

    Matrix multiplication is fast but can round identical rows differently, so the cutoff includes a tolerance.
    """
    approx_scores = query_vectors @ row_vectors.T
    k = min(k, len(row_vectors))
    tolerance = (
        4
        * query_vectors.shape[1]
        * np.finfo(float).eps
        * (np.abs(query_vectors) @ np.abs(row_vectors).max(axis=0))
    )
    return np.nonzero(
        ~(
            approx_scores
            < (np.partition(approx_scores, -k, axis=1)[:, -k] - tolerance)[:, None]
        )
    )


def _top_k_matches(matches: DataFrame, k: int) -> DataFrame:
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return matches.withColumn("rank", F.row_number().over(rank_window)).where(
        F.col("rank") <= k
    )
