"""Test SimHash fingerprints, near-duplicate pairs and groups against brute-force references."""

import random
from collections import Counter
from itertools import combinations

import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyhouse.llm import simhash
from tests.builders import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_words,
)


def to_signed_int64(value):
    return (value + 2**63) % 2**64 - 2**63


def hamming_distance(left, right):
    return ((left ^ right) % 2**64).bit_count()


def reference_fingerprint(text):
    words = [
        "".join(char.lower() if char.isascii() else char for char in word)
        for word in split_words(text)
    ]
    shingles = [
        " ".join(words[i : i + 3]) for i in range(max(len(words) - 2, bool(words)))
    ]
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return to_signed_int64(
        sum(
            1 << bit
            for bit in range(64)
            if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes)
        )
    )


def reference_groups(rows):
    """Return each row's ID, its fingerprint and the minimum ID in its connected component."""
    fingerprints = [(doc_id, reference_fingerprint(text)) for doc_id, text in rows]
    groups = []
    for value in {value for _, value in fingerprints}:
        matching_groups = [
            group
            for group in groups
            if any(hamming_distance(value, other) <= 2 for other in group)
        ]
        groups = [group for group in groups if group not in matching_groups] + [
            {value}.union(*matching_groups)
        ]
    group_ids = {
        value: min(
            (
                doc_id
                for doc_id, other in fingerprints
                if other in group and doc_id is not None
            ),
            default=None,
        )
        for group in groups
        for value in group
    }
    return [(doc_id, value, group_ids[value]) for doc_id, value in fingerprints]


@pytest.fixture(scope="module")
def rows():
    """Return a corpus with incremental edits of one text, whose first and last versions match only transitively."""
    words = generate_text(1, 1_500).split()
    revisions = [
        (100 - step, " ".join(["NEW"] * step + words[5 * step :])) for step in range(14)
    ]
    return [
        *revisions,
        (3, generate_text(2, 60)),
        (2, generate_text(2, 60).replace("a", "A")),
        (4, generate_text(3, 60)),
        *EDGE_CASE_ROWS,
    ]


@given(st.text("abAÉé \t\n\x0b\x1c ", max_size=30))
def test_fingerprint_is_bitwise_majority_of_shingle_hashes(text):
    assert simhash.fingerprint(text.encode(), 3) == reference_fingerprint(text)


def test_fingerprint_counts_all_shingles_in_long_text():
    assert simhash.fingerprint(
        b"a " * 70_000 + b"b " * 80_000, 3
    ) == reference_fingerprint("b b b")


@pytest.mark.parametrize(
    ("max_distance", "crowded_from"), [(2, 1_000), (2, 8), (5, 1_000)]
)
def test_finds_all_pairs_regardless_of_skew_threshold(
    spark, max_distance, crowded_from
):
    rng = random.Random(max_distance)
    centres = [0, 2**64 - 1, rng.getrandbits(64)]
    bit_positions = [*range(4), 15, 16, 31, 32, 33, 47, 62, 63]
    flip_masks = (
        sum(1 << bit for bit in rng.sample(bit_positions, rng.randint(0, 4)))
        for _ in range(150)
    )
    values = sorted(
        {to_signed_int64(rng.choice(centres) ^ mask) for mask in flip_masks}
    )

    fingerprints_df = spark.createDataFrame(
        [(value,) for value in values], "fingerprint long"
    )
    pairs_df = simhash.find_near_duplicate_pairs(
        fingerprints_df, max_distance, crowded_from
    )

    expected = {
        pair
        for pair in combinations(values, 2)
        if hamming_distance(*pair) <= max_distance
    }
    assert set(collect_rows(pairs_df, "low", "high")) == expected


def test_groups_include_transitive_matches(spark, rows):
    expected = reference_groups(rows)
    fingerprints_by_id = {doc_id: value for doc_id, value, _ in expected}
    assert any(
        hamming_distance(value, fingerprints_by_id[group_id]) > 2
        for doc_id, value, group_id in expected[:14]
    )
    assert Counter(
        collect_rows(simhash.find_near_duplicate_groups(documents(spark, rows)))
    ) == Counter(expected)


def test_deduplication_keeps_one_row_per_group(spark):
    rows = [(2, generate_text(2, 60)), (1, generate_text(2, 60) + " "), *EDGE_CASE_ROWS]
    docs_df = documents(spark, rows)
    deduplicated = simhash.drop_near_duplicates(docs_df)
    assert deduplicated.dtypes == docs_df.dtypes
    deduplicated = deduplicated.collect()
    duplicates = {rows[0], (901, ""), (902, " \t\r\n\x0b\x0c"), (None, None)}
    assert Counter((row.doc_id, row.text) for row in deduplicated) == Counter(
        set(rows) - duplicates
    )
    assert_extra_columns_preserved(deduplicated)


def test_empty_input_returns_no_groups(spark):
    assert simhash.find_near_duplicate_groups(documents(spark, [])).collect() == []
