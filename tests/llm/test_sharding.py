"""Test that shards contain every row exactly once, in an order determined only by the seed."""

from collections import Counter

import numpy as np
import pyarrow.parquet as pq
from pyspark.sql import functions as F

from tallyhouse.llm.sharding import (
    fisher_yates,
    read_shards,
    assign_shard,
    write_shards,
)
from tests.builders import collect_row_counts, collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)

ROWS = [
    *((n, generate_text(n, 5)) for n in range(600)),
    (700, generate_text(1, 20_000)),
    *[(701, "hot")] * 300,
    *EDGE_CASE_ROWS,
]


def write_and_read_shards(spark, docs, output_dir, **options):
    write_shards(docs, str(output_dir), shards=3, bucket_bytes=20_000, **options)
    return read_shards(spark, str(output_dir))


def test_fisher_yates_permutations_are_uniform():
    rng = np.random.default_rng(0)
    permutation_counts = Counter(tuple(fisher_yates(4, rng)) for _ in range(12_000))
    assert len(permutation_counts) == 24
    assert (
        400 < min(permutation_counts.values()) <= max(permutation_counts.values()) < 600
    )
    assert fisher_yates(0, rng) == []


def test_shards_are_balanced_and_resharding_moves_rows_only_to_new_shard(spark):
    assignment_counts = collect_row_counts(
        spark.range(34_000).select(
            assign_shard(F.col("id"), 16), assign_shard(F.col("id"), 17)
        )
    )
    assert all(after in (before, 16) for before, after in assignment_counts)
    assert all(
        1_800 < assignment_counts[shard, shard] < 2_200
        and 80 < assignment_counts[shard, 16] < 170
        for shard in range(16)
    )


def test_rows_round_trip_with_contiguous_slots_and_hot_key_spread_across_buckets(
    spark, tmp_path
):
    shards_df = write_and_read_shards(
        spark,
        documents(spark, ROWS).selectExpr("*", "'old' AS Shard", "0 AS slot"),
        tmp_path / "a b",
    )
    rows = shards_df.collect()

    assert Counter((row.doc_id, row.text) for row in rows) == Counter(ROWS)
    assert_extra_columns_preserved(rows)
    for shard in range(3):
        slots = sorted(row.slot for row in rows if row.shard == shard)
        assert slots == list(range(len(slots)))
    assert shards_df.where(F.col("shard") != assign_shard(F.col("doc_id"), 3)).isEmpty()
    assert max(Counter(row.bucket for row in rows if row.doc_id == 701).values()) < 100
    for file in (tmp_path / "a b" / "rows").rglob("*.parquet"):
        file_slots = pq.ParquetFile(file).read(["slot"])["slot"].to_pylist()
        assert file_slots == list(range(len(file_slots)))


def test_shuffle_order_depends_on_seed_not_input_order(spark, tmp_path):
    baseline, same_seed, different_seed = (
        collect_rows(
            write_and_read_shards(
                spark, documents(spark, rows), tmp_path / name, seed=seed
            ).orderBy("shard", "slot"),
            "doc_id",
        )
        for name, rows, seed in [
            ("first", ROWS[:600], 1),
            ("again", ROWS[599::-1], 1),
            ("other", ROWS[:600], -2),
        ]
    )
    assert baseline == same_seed != different_seed
    assert abs(np.corrcoef(np.ravel(baseline), np.arange(600))[0, 1]) < 0.15


def test_column_types_round_trip_in_non_utc_time_zone(spark, tmp_path, configure):
    configure("spark.sql.session.timeZone", "Asia/Tokyo")
    literals = [
        "TIMESTAMP'2020-01-02 03:04:05'",
        "1.50BD",
        "X'FF'",
        "array(named_struct('day', DATE'1999-01-01'))",
    ]
    docs = spark.range(1).selectExpr(
        "id AS doc_id",
        "'a' AS text",
        *(f"{sql} AS c{n}" for n, sql in enumerate(literals)),
    )
    assert collect_rows(
        write_and_read_shards(spark, docs, tmp_path / "typed"), *docs.columns
    ) == collect_rows(docs)


def test_empty_input_produces_empty_shards(spark, tmp_path):
    assert (
        write_and_read_shards(spark, documents(spark, []), tmp_path / "none").collect()
        == []
    )
