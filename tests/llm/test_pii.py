"""Test PII patterns, the CRF tagger and redaction. All addresses, numbers, names and keys are synthetic."""

import re
from collections import Counter
from itertools import product

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from tallyhouse.llm import crf, pii
from tallyhouse.llm.pii_examples import generate_training_examples
from tallyhouse.llm.pii_patterns import find_pattern_spans
from tallyhouse.llm.word_shapes import CUE_WORDS
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
)


def passes_luhn(digits):
    doubled = "".join(
        str(int(digit) * (1 + position % 2))
        for position, digit in enumerate(reversed(digits))
    )
    return sum(map(int, doubled)) % 10 == 0


REFERENCE_PII_PATTERNS = {
    "email": (
        r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
        lambda text, digits: True,
    ),
    "ip": (
        r"[0-9]+(\.[0-9]+){3}",
        lambda text, digits: max(map(int, text.split("."))) <= 255,
    ),
    "card": (
        r"[0-9]([ -]?[0-9])+",
        lambda text, digits: 14 <= len(digits) <= 19 and passes_luhn(digits),
    ),
    "phone": (r"\+[0-9][ ().0-9-]+[0-9]", lambda text, digits: 10 <= len(digits) <= 15),
}


def reference_pii_spans(text):
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in REFERENCE_PII_PATTERNS.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0], re.findall("[0-9]", match[0]))
    ]
    return sorted(spans, key=lambda span: span[1])


@pytest.fixture(scope="module")
def background(spark):
    return documents(
        spark,
        [
            (n, generate_text(n, 10).capitalize() + ". " + generate_text(-n, 6).title())
            for n in range(1, 200)
        ],
    )


@pytest.fixture(scope="module")
def tagger(background):
    return pii.train_tagger(generate_training_examples(background))


@settings(max_examples=1_500)
@given(
    st.lists(
        st.sampled_from(
            [
                *"a@@..- +(é",
                "1",
                "25",
                "256",
                "007",
                "b.c",
                "1.2.",
                "4111 1111 ",
                "11111111",
            ]
        )
    )
)
def test_pattern_spans_match_reference_regexes(fragments):
    assert find_pattern_spans("".join(fragments)) == reference_pii_spans(
        "".join(fragments)
    )


def test_pattern_search_takes_linear_time_on_long_runs():
    assert (
        find_pattern_spans(
            "a" * 500_000
            + "@ "
            + "7" * 500_000
            + " "
            + "@a" * 200_000
            + " 1.1.1."
            + "9" * 9_000
        )
        == []
    )


def test_viterbi_and_forward_backward_match_brute_force():
    rng = np.random.default_rng(0)
    lengths = np.array([2, 4, 1, 4, 3])
    scores = rng.normal(size=(lengths.sum(), 3))
    transitions = rng.normal(size=(4, 3))
    best_labels = []
    marginals = np.zeros_like(scores)
    transition_counts = np.zeros_like(transitions)
    for tokens in np.split(np.arange(len(scores)), np.cumsum(lengths)[:-1]):
        weights = {
            path: np.exp(
                scores[tokens, path].sum() + transitions[(-1, *path[:-1]), path].sum()
            )
            for path in product(range(3), repeat=len(tokens))
        }
        best_labels += max(weights, key=weights.get)
        for path, weight in weights.items():
            marginals[tokens, path] += weight / sum(weights.values())
            np.add.at(
                transition_counts,
                ((-1, *path[:-1]), path),
                weight / sum(weights.values()),
            )

    assert crf.viterbi(scores, transitions, lengths).tolist() == best_labels
    order, time_steps = crf._pack_sequences(lengths)
    actual_marginals, actual_transition_counts = crf._forward_backward(
        scores[order], transitions, time_steps
    )
    assert np.allclose(actual_marginals, marginals[order]) and np.allclose(
        actual_transition_counts, transition_counts
    )


def test_detects_held_out_spans(background, tagger):
    held_out_df = generate_training_examples(
        background, phrases=600, seed=1
    ).withColumnRenamed("spans", "truth")
    rows = pii.detect_pii(held_out_df, tagger).collect()
    expected, predicted = (
        {(row.text, *span[:3]) for row in rows for span in row[name]}
        for name in ("truth", "spans")
    )
    assert len(expected & predicted) >= 0.95 * max(len(expected), len(predicted))


def test_redacts_pattern_and_model_spans_and_preserves_clean_text(spark, tagger):
    pii_text = (
        "Zoë \U0001f600 wrote from zoe.b@mail.example.org at 10.0.0.17.\n"
        "Please call (555) 010-4477 or ask Dr. Maren Holtz about card 4111 1111 1111 1112 and 4111111111111111,\n"
        'with token = "9f2c4e7a1b3d5f608192a3b4c5d6e7f801234abc" since version 2.0 of 2019.'
    )
    long_text = generate_text(7, 40_000, line_words=5_000)
    capitalised = [
        word.title()
        for word in generate_text(8, 3_000).split()
        if word not in " ".join(CUE_WORDS).split()
    ]
    clean_rows = [
        (4, " ".join(capitalised)),
        (5, ". ".join(capitalised)),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        (1, pii_text),
        (2, f"{long_text} +1 (555) 010-9921"),
        (3, "+4111111111111111@x.io"),
        *clean_rows,
    ]

    tagged_df = pii.detect_pii(
        documents(spark, rows).selectExpr("*", "text AS original", "0 AS spans"), tagger
    )
    result = pii.redact(tagged_df).collect()

    by_id = {row.doc_id: row for row in result}
    assert by_id[1].text == (
        "Zoë \U0001f600 wrote from [EMAIL] at [IP].\n"
        "Please call [PHONE] or ask Dr. [NAME] about card [CARD] and [CARD],\n"
        'with token = "[SECRET]" since version 2.0 of 2019.'
    )
    assert (by_id[2].text, by_id[3].text) == (f"{long_text} [PHONE]", "[EMAIL]")
    assert Counter(
        (row.doc_id, row.text) for row in result if not row.spans
    ) == Counter(clean_rows)
    assert all(
        [span[:3] for span in row.spans if span.by_pattern]
        == reference_pii_spans(row.original)
        for row in result
    )
    assert_extra_columns_preserved(result)


def test_training_and_detection_handle_empty_input(spark):
    untrained = pii.train_tagger(
        generate_training_examples(documents(spark, []), phrases=0)
    )
    assert pii.detect_pii(documents(spark, []), untrained).collect() == []
    assert (
        pii.detect_pii(documents(spark, [(1, "call 555-010-4477")]), untrained)
        .first()
        .spans
        == []
    )


def test_training_ignores_rows_with_incomplete_spans(spark):
    # The phone numbers are synthetic.
    schema = "text string, spans array<struct<kind: string, start: int, end: int>>"
    valid_rows = [
        ("call 555-0100 now", [("phone", 5, 13)]),
        ("page 12 of 30", None),
        (None, []),
    ]
    incomplete_rows = [
        ("call 555-0199", [span])
        for span in (None, (None, 5, 13), ("phone", None, 13), ("phone", 5, None))
    ]

    expected, tagger = (
        pii.train_tagger(spark.createDataFrame(rows, schema))
        for rows in (valid_rows, valid_rows + incomplete_rows)
    )

    assert (tagger.emissions == expected.emissions).all()
    assert (tagger.transitions == expected.transitions).all()
