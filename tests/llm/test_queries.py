"""Test the queries and pipeline on the sample tables against the other test modules' reference implementations."""

from hashlib import sha256
from itertools import accumulate
from pathlib import Path
from zlib import crc32

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PythonException

import corpus_pipeline
from tallyhouse.llm import bpe, queries
from tallyhouse.llm.corpus import read_table, stored
from tests.builders import collect_rows
from tests.llm import (
    test_bpe,
    test_neighbours,
    test_pii,
    test_quality,
    test_simhash,
    test_substring_dedup,
)
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)
from tests.llm.test_token_files import reference_token_ids


@pytest.fixture(scope="module")
def source(sample_data):
    return str(sample_data / "sf0.001")


@pytest.fixture(scope="module")
def texts(source):
    return sorted(
        (row["doc_id"], row["text"])
        for row in pq.read_table(f"{source}/documents.parquet").to_pylist()
    )


def token_ids_to_bytes(ids):
    return np.array(ids, "<u4").tobytes()


def test_repeated_passages(spark, source, texts):
    assert sorted(collect_rows(queries.repeated_passages(spark, source))) == [
        (
            doc_id,
            len(text.encode()),
            len(text.encode()) - len(deduplicated),
            len(spans),
            sha256(deduplicated).hexdigest(),
        )
        for (doc_id, text), (
            spans,
            deduplicated,
        ) in test_substring_dedup.brute_force_dedup(texts, 100).items()
    ]


def test_pii_report(spark, source, texts):
    for (doc_id, text), row in zip(
        texts, sorted(queries.pii_report(spark, source).collect()), strict=True
    ):
        spans = test_pii.reference_pii_spans(text)
        formatted_spans = ["{}:{}:{}".format(*span) for span in spans]
        counts = [
            sum(span[0] == kind for span in spans)
            for kind in test_pii.REFERENCE_PII_PATTERNS
        ]
        assert row[:6] == (
            doc_id,
            *counts,
            sha256(",".join(formatted_spans).encode()).hexdigest(),
        )
        assert set(formatted_spans) <= set(row.spans.split(","))
        assert any(map(str.isdigit, text)) or not row.spans


def test_near_duplicates(spark, source, texts):
    assert sorted(collect_rows(queries.near_duplicates(spark, source))) == [
        (doc_id, f"{fingerprint % 2**64:016x}", canonical_id)
        for doc_id, fingerprint, canonical_id in test_simhash.reference_groups(texts)
    ]


def test_quality_predictions_match_held_out_labels(spark, sample_data, tmp_path):
    docs, labels = (
        pq.read_table(sample_data / "sf0.01" / f"{name}.parquet")
        for name in ("documents", "labels")
    )
    pq.write_table(docs, tmp_path / "documents.parquet")
    pq.write_table(labels[:250], tmp_path / "labels.parquet")

    predictions = {
        row.doc_id: row
        for row in queries.quality_report(spark, str(tmp_path)).collect()
    }

    assert all(
        predictions[doc["doc_id"]][1:7]
        == test_quality.reference_quality_metrics(doc["text"])
        for doc in docs.to_pylist()
    )
    held_out = [
        (predictions[label["doc_id"]], label["quality"])
        for label in labels[250:].to_pylist()
    ]
    accuracy = np.mean([prediction.kept == is_good for prediction, is_good in held_out])
    assert (
        accuracy
        >= 0.95
        > np.mean(
            [prediction.base_failed != is_good for prediction, is_good in held_out]
        )
    )


def test_bpe_round_trip(spark, source, texts, capsys):
    result_df = queries.bpe_round_trip(spark, source)
    result_df.explain()
    assert capsys.readouterr().out.count("ArrowEvalPython") == 1
    encoded = [
        (doc_id, text, test_bpe.library().encode_ordinary(text))
        for doc_id, text in texts
    ]
    assert sorted(collect_rows(result_df)) == [
        (
            doc_id,
            len(ids),
            sha256(token_ids_to_bytes(ids)).hexdigest(),
            sha256(text.encode()).hexdigest(),
        )
        for doc_id, text, ids in encoded
    ]


def test_bpe_round_trip_fails_on_wrong_offsets(spark, source, monkeypatch):
    # Deliberately faulty encoder that returns the token IDs in place of the offsets.
    class FaultyVocabulary(bpe.Vocabulary):
        def encode(self, texts):
            ids = super().encode(texts).field("ids")
            return pa.StructArray.from_arrays([ids, ids], ["ids", "offsets"])

    ranks_bytes = Path(queries.tokenizer_file(queries.MERGE_RANKS_FILE)).read_bytes()
    monkeypatch.setattr(
        bpe, "shared_vocabulary", lambda *_: lambda: FaultyVocabulary(ranks_bytes)
    )
    with pytest.raises(PythonException, match="does not begin at its offset"):
        queries.bpe_round_trip(spark, source).collect()


def test_training_mixture_matches_domain_weights(spark, sample_data):
    mixture_df = queries.training_mixture(spark, str(sample_data / "sf0.1"))
    token_counts = dict(collect_rows(mixture_df.groupBy("domain").sum("n_tokens")))
    shares = {
        domain: count / sum(token_counts.values())
        for domain, count in token_counts.items()
    }
    assert shares == pytest.approx(queries.MIXTURE.domains.named, abs=0.01)


def test_shuffled_shards(spark, source, texts):
    rows = sorted(queries.shuffled_shards(spark, source).collect())
    assert [row[:4] for row in rows] == [
        (n, len(text.encode()) + 1, crc32(text.encode()), "key") for n, text in texts
    ]
    assert {row.shard for row in rows} == set(range(16))
    assert all(row.grown_shard in (row.shard, 16) for row in rows)


@pytest.mark.parametrize("as_stage", [False, True])
def test_low_frequency_boilerplate_is_kept_only_in_first_text(
    spark, tmp_path, as_stage
):
    # The notices are synthetic.
    notices = [
        *["Shared under the Example Licence."] * 3,
        "Printed on day 4",
        "Printed on day 19",
        "Said only once.",
    ]
    pages = {n: f"{generate_text(n, 30)}\n{notice}" for n, notice in enumerate(notices)}
    pages |= {10: pages[0], 11: pages[1]}
    table = pa.table(
        {
            "doc_id": list(pages),
            "text": list(pages.values()),
            "n_chars": list(map(len, pages.values())),
        }
    )
    pq.write_table(table, tmp_path / "documents.parquet")
    source_dir = str(tmp_path)

    if as_stage:
        cleaned_df = corpus_pipeline.drop_boilerplate_lines(
            spark, read_table(spark, source_dir, "documents"), source_dir
        )
    else:
        cleaned_df = queries.boilerplate_removal(spark, source_dir)

    # Exact duplicates remain identical so that document deduplication still detects them.
    expected = (
        pages
        | {n: generate_text(n, 30) for n in (1, 2, 4)}
        | {11: generate_text(1, 30)}
    )
    assert sorted(collect_rows(cleaned_df, "doc_id", "text")) == sorted(
        expected.items()
    )


def test_nearest_neighbours(spark, source):
    rows = [
        (row["vec_id"], row["embedding"])
        for row in pq.read_table(f"{source}/embeddings.parquet").to_pylist()
    ]
    expected = {
        (query_id, vec_id, score)
        for query_id, _, vec_id, score in test_neighbours.brute_force_neighbours(
            rows, range(0, len(rows), 20), 20
        )
    }
    actual = collect_rows(
        queries.nearest_neighbours(spark, source), "query_id", "vec_id", "score"
    )
    assert len(actual) == len(expected)
    assert len(expected.intersection(actual)) >= 0.9 * len(expected)


def test_packed_tokens(spark, source, texts):
    encoded = [reference_token_ids(text) for _, text in texts]
    assert sorted(collect_rows(queries.packed_tokens(spark, source))) == [
        (doc_id, start, len(ids), crc32(token_ids_to_bytes(ids)))
        for (doc_id, _), start, ids in zip(
            texts, accumulate(map(len, encoded), initial=0), encoded
        )
    ]


def test_pipeline_stages_end_to_end(spark, tmp_path):
    clean_texts = {n: generate_text(n, 20_000 if n == 1 else 80) for n in range(1, 31)}
    low_quality_rows = [
        (n, generate_text(n, 80).replace(" ", "### ")) for n in range(40, 60)
    ]
    pages = [(n, f"{text}\nSeen {n} times today") for n, text in clean_texts.items()]
    rows = [
        *pages,
        pages[3],
        (70, clean_texts[2]),
        (None, clean_texts[3] + " "),
        *low_quality_rows,
        *EDGE_CASE_ROWS,
    ]
    labelled_ids = [*range(1, 21), *range(40, 52)]
    labels = pa.table(
        {"doc_id": labelled_ids, "quality": [int(n < 40) for n in labelled_ids]}
    )
    pq.write_table(labels, tmp_path / "labels.parquet")
    rows_with_metadata = [
        (*row, "en" if i % 4 else None, "src15" if i % 5 == 0 else None)
        for i, row in enumerate(rows)
    ]
    docs = documents(spark, rows_with_metadata, "lang", "source").selectExpr(
        "*", "bigint(length(text)) AS n_chars", "'x' AS epoch"
    )

    outputs, current_df = [], docs
    for name, stage in corpus_pipeline.STAGES:
        assert current_df.dtypes == docs.dtypes
        current_df = stored(stage(spark, current_df, str(tmp_path)), name)
        outputs.append(current_df.collect())

    filtered, cleaned, deduplicated, mixed, encoded = outputs
    assert len(filtered) == len(cleaned) == 33
    # The first page keeps the shared line. Both near-duplicates lose every line, and one empty text remains until mixing.
    assert sorted((row.doc_id, row.text, row.n_chars) for row in deduplicated) == [
        (n, text, len(text))
        for n, text in (clean_texts | dict([pages[0], (70, "")])).items()
    ]
    assert all(row in deduplicated and row.doc_id in clean_texts for row in mixed)
    assert len(mixed) > len({row.doc_id for row in mixed})
    assert_extra_columns_preserved(mixed)
    assert sorted((row.doc_id, row.token_ids) for row in encoded) == sorted(
        (row.doc_id, test_bpe.library().encode_ordinary(row.text)) for row in mixed
    )


def test_pipeline_handles_empty_input(spark, source, tmp_path):
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{source}/{name}.parquet")[:0], tmp_path / f"{name}.parquet"
        )
    assert corpus_pipeline.run(spark, str(tmp_path)).collect() == []
