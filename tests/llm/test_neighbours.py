"""Test index partitioning, and check search recall and exact scores against brute force."""

from functools import reduce
from math import inf, nan
from operator import add, mul

import numpy as np
import pyarrow as pa
import pytest

from tallyhouse.llm import neighbours
from tallyhouse.llm.learned_partitions import (
    partition_graph,
    normalize_vectors,
    build_knn_graph,
)
from tests.builders import collect_rows


def embeddings(spark, rows):
    schema = pa.schema({"vec_id": pa.int64(), "embedding": pa.list_(pa.float64())})
    table = pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)
    return spark.createDataFrame(table).selectExpr(
        "*", "'mine' AS partition", "'mine' AS score", "'mine' AS query_id"
    )


def clustered(num_vectors, num_clusters, noise):
    rng = np.random.default_rng(0)
    return rng.normal(size=(num_clusters, 16))[
        rng.permutation(num_vectors) % num_clusters
    ] + noise * rng.normal(size=(num_vectors, 16))


def brute_force_neighbours(rows, query_ids, k):
    results = []
    for query_id, query in (row for row in rows if row[0] in query_ids):
        scores = sorted(
            (-reduce(add, map(mul, query, vector)), vec_id)
            for vec_id, vector in rows
            if vec_id != query_id
        )
        results += [
            (query_id, rank, vec_id, -score)
            for rank, (score, vec_id) in enumerate(scores[:k], 1)
        ]
    return results


def test_graph_partitions_are_balanced_and_follow_clusters():
    graph = build_knn_graph(normalize_vectors(clustered(1_200, 12, 0.3)), 10)
    partition_ids = partition_graph(graph, 6, np.random.default_rng(0))
    assert np.bincount(partition_ids).tolist() == [200] * 6
    assert (partition_ids[graph] == partition_ids[:, None]).mean() > 0.9


@pytest.mark.parametrize(
    ("noise", "most_probes"), [(0.3, 4), (30, 14)], ids=["clustered", "shapeless"]
)
def test_calibrated_probe_count_meets_target_recall(spark, noise, most_probes):
    rows = list(enumerate(clustered(2_000, 32, noise).tolist()))
    df = embeddings(spark, rows)
    index = neighbours.build_index(df, partitions=16, sample_size=1_000)
    queries_df = df.where("vec_id % 20 = 0")

    probes = neighbours.probes_for_recall(index, df.where("vec_id % 20 = 1"), k=10)
    result_df = neighbours.search(index, queries_df, 10, probes, block_rows=64)

    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in brute_force_neighbours(
            rows, range(0, 2_000, 20), 10
        )
    }
    assert sum(index.sizes) == 2_000
    assert probes <= most_probes
    assert len(
        expected & set(collect_rows(result_df, "query_id", "vec_id", "score"))
    ) >= 0.9 * len(expected)


def test_search_skips_invalid_vectors_and_breaks_ties_by_lowest_id(spark):
    valid_rows = list(
        enumerate([[0.1, 0.7]] * 30 + [[-1.0, 0.0], [5.0], [1e-200, 0.0], [2.0, 2.0]])
    )
    invalid_rows = [
        (40, None),
        (41, []),
        (42, [0.0, -0.0]),
        (43, [1.0, None]),
        (44, [nan, 1.0]),
        (45, [-inf, 1.0]),
    ]
    df = embeddings(
        spark,
        [
            *valid_rows,
            valid_rows[0],
            (33, [1.0, 9.0]),
            (None, [9.0, 9.0]),
            *invalid_rows,
        ],
    )
    index = neighbours.build_index(df)

    all_neighbours_df = neighbours.search(index, df, k=50, probes=1)
    top_k_df = neighbours.search(index, df, k=3, probes=64, block_rows=8)

    assert sorted(collect_rows(all_neighbours_df)) == brute_force_neighbours(
        valid_rows, range(34), 50
    )
    assert sorted(collect_rows(top_k_df)) == brute_force_neighbours(
        valid_rows, range(34), 3
    )


@pytest.mark.parametrize("rows", [[], [(0, [1.0])]], ids=["empty", "alone"])
def test_search_without_candidates_returns_no_rows(spark, rows):
    df = embeddings(spark, rows)
    index = neighbours.build_index(df)
    assert (
        neighbours.search(
            index, df, 5, neighbours.probes_for_recall(index, df, 5)
        ).collect()
        == []
    )


def test_search_caps_duplicate_vectors_without_changing_results(spark, written_plans):
    vectors = clustered(900, 8, 1.0)
    vectors[::3] = 3 * vectors[0]
    rows = list(enumerate(vectors.tolist()))
    df = embeddings(spark, rows)
    index = neighbours.build_index(df, partitions=4)

    result_df = neighbours.search(
        index, df.where("vec_id % 20 = 0"), k=5, probes=4, block_rows=64
    )

    assert sum(index.sizes) == 900
    assert sorted(collect_rows(result_df)) == brute_force_neighbours(
        rows, range(0, 900, 20), 5
    )
    assert any("row_number(), 6, Partial" in plan for plan in written_plans)
