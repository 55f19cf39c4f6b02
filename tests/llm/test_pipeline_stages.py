"""Test each stage in isolation on edge-case rows that upstream stages would drop. All texts are synthetic."""

from collections import Counter
from itertools import pairwise

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from tests.llm import test_bpe
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_words,
)

BODIES = [(n, generate_text(n, 30_000 if n == 1 else 60)) for n in range(1, 13)]
PAGES = [(n, f"{body}\nPage {n} of many") for n, body in BODIES]
ROWS = [*PAGES, PAGES[4], *EDGE_CASE_ROWS]

# Output columns of the operators that the stages call.
RESULT_COLUMN_NAMES = (
    "original",
    "kept",
    "n_dropped_lines",
    "fingerprint",
    "domain",
    "epoch",
    "n_tokens",
    "token_ids",
)


@pytest.fixture(scope="module")
def source(tmp_path_factory):
    source_dir = tmp_path_factory.mktemp("labels")
    pq.write_table(
        pa.table({"doc_id": [1, 2, 2, None], "quality": [1, None, 1, 0]}),
        source_dir / "labels.parquet",
    )
    return str(source_dir)


@pytest.fixture(scope="module")
def docs(spark):
    rows_with_metadata = [
        (n, text, *(("en", "src1") if n and n % 2 else (None, None)))
        for n, text in ROWS
    ]
    colliding_exprs = (f"'mine' AS {name}" for name in RESULT_COLUMN_NAMES)
    return documents(spark, rows_with_metadata, "lang", "source").selectExpr(
        "*", "bigint(NULL) AS n_chars", *colliding_exprs
    )


@pytest.fixture
def left_by(spark, docs, source):
    """Return a function that runs a stage, checks its pass-through columns and counts its (doc_id, text) rows."""

    def run_stage(stage):
        result_df = stage(spark, docs, source)
        rows = result_df.collect()
        assert result_df.dtypes == docs.dtypes
        assert_extra_columns_preserved(rows)
        assert {row[name] for row in rows for name in RESULT_COLUMN_NAMES} == {"mine"}
        return Counter((row.doc_id, row.text) for row in rows)

    return run_stage


def test_quality_filter_keeps_all_copies_of_passing_texts(left_by):
    assert left_by(corpus_pipeline.filter_by_quality) == Counter([*PAGES, PAGES[4]])


def test_line_removal_changes_only_texts_with_boilerplate(left_by):
    assert left_by(corpus_pipeline.drop_boilerplate_lines) == Counter(
        [PAGES[0], *BODIES[1:], BODIES[4], *EDGE_CASE_ROWS]
    )


def test_deduplication_keeps_one_blank_text_and_one_copy_of_each_duplicate(left_by):
    non_blank_rows = {row for row in ROWS if split_words(row[1])}
    assert left_by(corpus_pipeline.drop_near_duplicates) == Counter(
        [*non_blank_rows, (900, None)]
    )


def test_mixing_samples_duplicates_together_and_drops_blank_texts(left_by):
    input_counts = Counter(ROWS)
    output_counts = left_by(corpus_pipeline.mix_sources)
    assert all(
        split_words(row[1]) and count in (input_counts[row], 2 * input_counts[row])
        for row, count in output_counts.items()
    )
    assert output_counts[906, "the same row three times"] == 6


def test_every_row_is_encoded(spark, docs, source):
    encoded = corpus_pipeline.encode_tokens(spark, docs, source).collect()
    expected = [
        (n, *test_bpe.library().encode_ordinary(text or "")) for n, text in ROWS
    ]
    assert Counter((row.doc_id, *row.token_ids) for row in encoded) == Counter(expected)
    assert all(row.n_tokens == len(row.token_ids) for row in encoded)


def test_encoded_rows_include_token_offsets(spark, docs, source):
    for row in corpus_pipeline.encode_tokens(spark, docs, source).collect():
        tokens = test_bpe.library().decode_tokens_bytes(row.token_ids)
        text = b"".join(tokens)
        assert [
            text[start:end] for start, end in pairwise([*row.token_offsets, len(text)])
        ] == tokens


@pytest.mark.parametrize("name", dict(corpus_pipeline.STAGES))
def test_empty_input_returns_no_rows(spark, docs, source, name):
    assert (
        dict(corpus_pipeline.STAGES)[name](spark, docs.limit(0), source).collect() == []
    )
