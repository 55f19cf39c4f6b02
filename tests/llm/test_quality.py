"""Test text statistics against a Python reference and learned rules on held-out rows. Low-quality texts are synthetic."""

import random
from collections import Counter

from pyspark.sql import functions as F

from tallyhouse.llm import quality
from tallyhouse.llm.decision_list import first_matching_rule, learn_rules
from tests.builders import collect_row_counts
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_words,
)

METRIC_COLUMNS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "base_failed",
)


def reference_quality_metrics(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeat_words = len(
        {
            i + offset
            for i, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for offset in range(3)
        }
    )
    n_symbols = sum(char in "#*$%&|<>" for char in text or "")
    failed = len(words) < 50 or 2 * n_repeat_words > len(words)
    return (
        len(words),
        sum(map(len, words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeat_words,
        failed,
    )


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id long, quality int")


def test_statistics_and_base_rules_match_reference(spark):
    rng = random.Random(1)
    fragments = ["a", "b", "a b", "#", "<\U0001f600>", " ", " ", "\n", "\n", "\r", " "]
    rows = [
        *((n, "".join(rng.choices(fragments, k=n))) for n in range(150)),
        (200, generate_text(1, 49)),
        (201, generate_text(1, 50)),
        (202, f"{generate_text(1, 15)} {generate_text(2, 30)} {generate_text(1, 15)}"),
        (203, f"{generate_text(1, 15)} {generate_text(2, 29)} {generate_text(1, 15)}"),
        (204, "a a a a"),
        (205, f"{generate_text(3, 100_000)}\n{generate_text(3, 600)}"),
        *EDGE_CASE_ROWS,
    ]
    result_df = quality.apply_quality_rules(
        quality.text_statistics(documents(spark, rows)), []
    )
    assert collect_row_counts(result_df, "doc_id", *METRIC_COLUMNS) == Counter(
        (doc_id, *reference_quality_metrics(text)) for doc_id, text in rows
    )
    assert set(
        collect_row_counts(result_df.where("kept AND doc_id >= 200"), "doc_id")
    ) == {(201,), (202,), (205,)}


def test_conjunctions_are_recovered_from_noisy_labels(spark):
    features = ["a", "b", "c", "unrelated"]
    features_df = spark.range(6_000).select(
        "id",
        *(F.expr(f"pmod(xxhash64(id, '{name}'), 100) AS {name}") for name in features),
    )
    true_label = F.expr("a >= 70 AND b < 40 OR c >= 90")
    noisy_label = true_label != F.expr("pmod(xxhash64(id), 40) = 0")

    rules = learn_rules(features_df.where("id < 4000"), features, noisy_label)

    assert {frozenset(map(str, rule.conditions)) for rule in rules} == {
        frozenset(["c >= 90"]),
        frozenset(["a >= 70", "b < 40"]),
    }
    assert (
        features_df.where("id >= 4000")
        .where(first_matching_rule(rules).isNotNull() != true_label)
        .isEmpty()
    )


def test_drops_unlabelled_low_quality_documents_and_keeps_clean_ones(spark):
    transforms = [str, str, str.upper, lambda text: text.replace(" ", " | ")]
    rows = [(n, transforms[n % 4](generate_text(n, 60 + n))) for n in range(120)]
    rows += [
        rows[0],
        (None, generate_text(500, 80)),
        (2, generate_text(501, 80)),
        *EDGE_CASE_ROWS,
    ]
    label_rows = [(n, int(n % 4 < 2)) for n in range(4, 80)] + [
        (4, 0),
        (5, None),
        (None, 0),
        (7_000, 0),
    ]
    docs = documents(spark, rows)

    filtered = quality.drop_low_quality(docs, labels(spark, label_rows))

    assert filtered.dtypes == docs.dtypes
    filtered = filtered.collect()
    assert Counter(row.doc_id for row in filtered) == Counter(
        [*(n for n in range(120) if n % 4 < 2), 0, None, 2]
    )
    assert_extra_columns_preserved(filtered)


def test_only_base_rules_apply_without_low_quality_labels(spark):
    docs = documents(
        spark,
        [(1, generate_text(1, 60).upper()), (2, generate_text(2, 70)), (3, "short")],
    )
    assert set(
        collect_row_counts(
            quality.drop_low_quality(docs, labels(spark, [(1, 1), (2, 1)])), "doc_id"
        )
    ) == {(1,), (2,)}
    assert (
        quality.drop_low_quality(documents(spark, []), labels(spark, [])).collect()
        == []
    )
