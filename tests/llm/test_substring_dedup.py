"""Test suffix arrays, anchors and substring deduplication against brute-force references."""

from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given
from hypothesis import strategies as st
from xxhash import xxh64_intdigest

from tallyhouse.llm.anchors import MAX_WINDOWS_PER_RUN, iter_anchored_runs
from tallyhouse.llm.batches import flatten_bytes
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.llm.suffix_array import build_suffix_array
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


def brute_force_dedup(rows, window):
    """Return a mapping from (doc_id, text) to (removed spans, remaining bytes)."""

    def corpus_sort_key(row):
        return (
            row[0] is None,
            row[0] or 0,
            xxh64_intdigest((row[1] or "").encode(), 42) ^ 1 << 63,
        )

    seen, results = set(), {}
    for doc_id, text in sorted(set(rows), key=corpus_sort_key):
        data, spans = (text or "").encode(), []
        for start in range(len(data) - window + 1):
            if data[start : start + window] in seen:
                spans.append(
                    (
                        spans.pop()[0] if spans and spans[-1][1] >= start else start,
                        start + window,
                    )
                )
            seen.add(data[start : start + window])
        boundaries = [0, *(offset for span in spans for offset in span), len(data)]
        results[doc_id, text] = spans, b"".join(
            data[a:b] for a, b in zip(boundaries[::2], boundaries[1::2])
        )
    return results


def assert_matches_brute_force(spark, rows, window, **options):
    actual = remove_repeated_passages(
        documents(spark, rows), window, **options
    ).collect()
    expected = brute_force_dedup(rows, window)
    assert Counter((row.doc_id, row.text) for row in actual) == Counter(rows)
    for row in actual:
        assert (list(map(tuple, row.removed_spans)), row.kept_bytes) == expected[
            row.doc_id, row.text
        ], row.doc_id
    assert_extra_columns_preserved(actual)
    return {row.doc_id: list(map(tuple, row.removed_spans)) for row in actual}


@given(
    st.lists(st.integers(1, 2), max_size=80)
    | st.lists(st.integers(1, 256), max_size=30)
)
def test_suffixes_are_sorted(text):
    assert build_suffix_array(np.array(text, np.int64)).tolist() == sorted(
        range(len(text)), key=lambda i: text[i:]
    )


@given(
    st.lists(st.text("ab\0", max_size=40), max_size=5),
    st.integers(1, 4),
    st.integers(0, 6),
)
def test_each_window_has_one_content_defined_anchor(texts, anchor_length, extra_length):
    window = anchor_length + extra_length
    anchors = {}
    seen = []
    for runs in iter_anchored_runs(
        *flatten_bytes(pa.array(texts, pa.string())), window, anchor_length
    ):
        for text_index, start, window_count, anchor, may_repeat in zip(*runs):
            run_windows = [
                texts[text_index][i : i + window]
                for i in range(start, start + window_count)
            ]
            assert all(
                anchors.setdefault(content, anchor) == anchor for content in run_windows
            )
            assert may_repeat or len(set(run_windows)) == len(run_windows)
            seen += [(text_index, i) for i in range(start, start + window_count)]
    assert seen == [
        (text_index, i)
        for text_index, text in enumerate(texts)
        for i in range(len(text) - window + 1)
    ]


def test_periodic_text_produces_few_runs_of_bounded_length():
    window_counts = np.concatenate(
        [
            runs.windows
            for runs in iter_anchored_runs(
                *flatten_bytes(pa.array(["ab" * 100_000])), 100, 33
            )
        ]
    )
    assert (window_counts.sum(), window_counts.max()) == (199_901, MAX_WINDOWS_PER_RUN)
    assert len(window_counts) < 800


def test_removes_only_later_occurrences_of_at_least_100_bytes(spark):
    base_text = generate_text(1, 200).replace("é", "e")
    long_text = generate_text(2, 30_000)
    rows = [
        (1, base_text),
        (2, f"<{base_text[:99]}>"),
        (3, f"[{base_text[:100]}]"),
        (4, base_text),
        (5, "x" * 1_000),
        (6, generate_text(3, 12)[:60]),
        (7, generate_text(4, 12)[:60]),
        (8, generate_text(3, 12)[:60] + generate_text(4, 12)[:60]),
        (9, "é" + base_text[300:420] + "è"),
        (10, "ũ" + base_text[300:420] + "ê"),
        (11, long_text + long_text[70_000:90_000] + "\0" * 150),
        (0, long_text[65_000:66_000]),
        *[(12, generate_text(5, 40))] * 2,
        (12, generate_text(5, 50)),
        (None, base_text),
        *EDGE_CASE_ROWS,
    ]
    spans = assert_matches_brute_force(spark, rows, 100)
    assert [spans[doc_id] for doc_id in (1, 2, 3, 4, 5, 8)] == [
        [],
        [],
        [(1, 101)],
        [(0, len(base_text))],
        [(1, 1_000)],
        [],
    ]


def test_splitting_skewed_anchors_preserves_results(spark):
    boilerplate = "accept all cookies"
    rows = [
        (
            n,
            f"{generate_text(n % 25, 3)} {boilerplate[: 8 + n % 11]} {generate_text(n % 7, 3)}{'a' * (n % 30)}",
        )
        for n in range(80)
    ]
    assert_matches_brute_force(spark, rows, 20, crowded_from=3)


def test_empty_input_returns_no_rows(spark):
    assert remove_repeated_passages(documents(spark, [])).collect() == []


def test_rejects_zero_length_window(spark):
    with pytest.raises(ValueError, match="window"):
        remove_repeated_passages(documents(spark, []), window=0)


def test_skewed_anchors_use_broadcast_join(spark, configure, written_plans):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    rows = [
        (n, f"{generate_text(n, 3)} {generate_text(0 if n % 10 else -(n // 20), 25)}")
        for n in range(20, 2_500)
    ]

    actual = remove_repeated_passages(documents(spark, rows)).collect()

    expected = {
        key: kept_bytes for key, (_, kept_bytes) in brute_force_dedup(rows, 100).items()
    }
    assert {(row.doc_id, row.text): row.kept_bytes for row in actual} == expected
    assert any("BroadcastHashJoin [anchor" in plan for plan in written_plans)
