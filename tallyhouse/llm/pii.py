"""Detect and redact PII using regex patterns and a conditional random field (CRF) over word shapes.

The CRF adds values that have no fixed format or fail validation: local phone numbers, mistyped card numbers,
IPv6 addresses, keys and passwords, social security numbers, and names that follow a cue word.
Neither detection nor redaction requires a shuffle.
"""

from __future__ import annotations

from bisect import bisect_left
from functools import partial
from itertools import accumulate

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.batches import flatten_bytes, map_values
from tallyhouse.llm.corpus import bounded_sample, let, text_or_empty
from tallyhouse.llm.crf import LinearChainCRF, fit_crf, viterbi
from tallyhouse.llm.pii_patterns import PATTERN_KINDS, Span, find_pattern_spans
from tallyhouse.llm.word_shapes import (
    FEATURE_COUNT,
    features_without_cues,
    features_without_char_class,
    find_tokens,
)

PII_KINDS = (*PATTERN_KINDS, "secret", "ssn", "name")

# Every token in a span must contain this, regardless of context: "@" for emails, an uppercase letter for names, otherwise a digit.
_REQUIRED_CHAR_CLASS = dict.fromkeys(PII_KINDS, "0") | {"email": "@", "name": "A"}

# BIO encoding: label 0 is outside any span. Kind k uses 2k + 1 for its first token and 2k + 2 for the rest.
_NUM_LABELS = 1 + 2 * len(PII_KINDS)
_SPANS_SCHEMA = "array<struct<kind: string, start: int, end: int, by_pattern: boolean>>"
_ARROW_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int32(),
        "end": pa.int32(),
        "by_pattern": pa.bool_(),
    }
)


def train_tagger(labelled: DataFrame, max_examples: int = 5_000) -> LinearChainCRF:
    """Train the CRF on at most `max_examples` short texts. A model trained on no examples detects nothing.

    Args:
        labelled: rows of `text` and `spans`. Each span has a `kind` from `PII_KINDS` and `start` and `end`
            offsets in code points. A null list means no spans. Rows with a null or partly null span are
            skipped, since their PII would be learned as plain text. See `pii_examples` for a starter dataset.
    """
    has_incomplete_span = F.exists(
        "spans",
        lambda span: F.isnull(span.kind) | F.isnull(span.start) | F.isnull(span.end),
    )
    examples = labelled.where(F.isnull("spans") | ~has_incomplete_span).select(
        text_or_empty().alias("text"), "spans"
    )
    rows = bounded_sample(examples, max_examples, F.xxhash64("text", "spans")).collect()
    data, offsets = flatten_bytes(pa.array([row.text for row in rows], pa.string()))
    tokens = find_tokens(data, offsets)

    labels = np.zeros(len(tokens.starts), np.intp)
    for row, offset in zip(rows, offsets):
        for span in row.spans or ():
            start, end = (
                offset + len(row.text[:char_offset].encode())
                for char_offset in (span.start, span.end)
            )
            span_labels = labels[
                np.searchsorted(tokens.ends, start, "right") : np.searchsorted(
                    tokens.starts, end
                )
            ]
            span_labels[:] = 2 * PII_KINDS.index(span.kind) + 2
            span_labels[:1] -= 1
    return _apply_constraints(
        fit_crf(tokens.features(), labels, tokens.lengths, (FEATURE_COUNT, _NUM_LABELS))
    )


def detect_pii(docs: DataFrame, tagger: LinearChainCRF | None) -> DataFrame:
    """Add a `spans` column with each detection's `kind`, `start` and `end` in code points, and `by_pattern`.

    Spans are sorted by start, then in `PII_KINDS` order. Pattern spans are always kept and may
    overlap each other. A tagger adds spans only for tokens outside the pattern spans.
    Null and empty texts have no spans, and invalid UTF-8 bytes are treated as U+FFFD. Each row is
    scanned independently and in full. An existing `spans` column is replaced; other columns pass through.
    """
    return docs.withColumn(
        "spans",
        map_values(
            F.make_valid_utf8(text_or_empty()),
            partial(_detect_spans, tagger=tagger),
            _SPANS_SCHEMA,
        ),
    )


def redact(docs: DataFrame) -> DataFrame:
    """Replace the `spans` in `text` with placeholders for their kind, such as `[EMAIL]`. A null text stays null.

    Overlapping spans are merged and use the kind of the first span.
    """

    def redact_text(chars: Column) -> Column:
        def render_segment(span: Column, previous_end: Column) -> Column:
            gap = F.coalesce(span.start, F.size(chars)) - previous_end
            preceding_text = F.array_join(F.slice(chars, previous_end + 1, gap), "")
            return F.when(
                gap >= 0,
                F.concat_ws(
                    "",
                    preceding_text,
                    F.concat(F.lit("["), F.upper(span.kind), F.lit("]")),
                ),
            )

        return F.array_join(
            F.zip_with(
                "spans", F.array_prepend(F.sort_array("spans.end"), 0), render_segment
            ),
            "",
        )

    chars = F.regexp_extract_all(F.make_valid_utf8("text"), F.lit("(?s)."), 0)
    return docs.withColumn(
        "text",
        F.when(F.size("spans") > 0, let(chars, redact_text)).otherwise(F.col("text")),
    )


def _apply_constraints(tagger: LinearChainCRF) -> LinearChainCRF:
    """Apply hard label constraints that a small training set cannot teach reliably.

    Over billions of words, even a low false positive rate would flag many clean texts.
    """
    for kind_idx, kind in enumerate(PII_KINDS):
        begin_label = 2 * kind_idx + 1
        inside_label = 2 * kind_idx + 2
        tagger.emissions[
            features_without_char_class(_REQUIRED_CHAR_CLASS[kind]),
            begin_label : inside_label + 1,
        ] = -np.inf
        tagger.transitions[:begin_label, inside_label] = tagger.transitions[
            inside_label + 1 :, inside_label
        ] = -np.inf
    tagger.emissions[
        features_without_cues("mr", "dear"), 2 * PII_KINDS.index("name") + 1
    ] = -np.inf
    return tagger


def _detect_spans(texts: pa.Array, tagger: LinearChainCRF | None) -> pa.Array:
    data, offsets = flatten_bytes(texts)
    # Every pattern requires a digit or "@", so only run the regexes on texts that contain one.
    trigger_offsets = np.flatnonzero(
        (data - np.uint8(ord("0")) < 10) | (data == ord("@"))
    )
    candidate_indices = np.flatnonzero(
        np.diff(np.searchsorted(trigger_offsets, offsets))
    ).tolist()
    pattern_spans = {
        text_idx: find_pattern_spans(texts[text_idx].as_py())
        for text_idx in candidate_indices
    }
    tagged_tokens = _tag_tokens(data, offsets, tagger) if tagger else {}
    spans = [
        _merge_spans(pattern_spans.get(text_idx, []), tagged_tokens.get(text_idx, []))
        for text_idx in range(len(texts))
    ]
    return pa.array(spans, pa.list_(_ARROW_SPAN_TYPE))


def _tag_tokens(
    data: np.ndarray, offsets: np.ndarray, tagger: LinearChainCRF
) -> dict[int, list[list[int]]]:
    """Return the label, start and end (in code points) of each token tagged as PII, keyed by text index."""
    tokens = find_tokens(data, offsets)
    labels = viterbi(
        tokens.scores(tagger.emissions), tagger.transitions, tokens.lengths
    )
    pii_indices = np.flatnonzero(labels)

    text_indices = np.searchsorted(offsets, tokens.starts[pii_indices], "right") - 1
    byte_offsets = np.stack(
        [offsets[text_indices], tokens.starts[pii_indices], tokens.ends[pii_indices]]
    )
    text_starts, starts, ends = byte_offsets - np.searchsorted(
        np.flatnonzero((data & 0xC0) == 0x80), byte_offsets
    )

    tagged_tokens: dict[int, list[list[int]]] = {}
    for text_idx, *token in np.column_stack(
        [text_indices, labels[pii_indices], starts - text_starts, ends - text_starts]
    ).tolist():
        tagged_tokens.setdefault(text_idx, []).append(token)
    return tagged_tokens


def _merge_spans(
    pattern_spans: list[Span], tagged_tokens: list[list[int]]
) -> list[tuple[str, int, int, bool]]:
    """Combine the pattern spans with spans built from the tagged tokens that do not overlap them."""
    starts = [span.start for span in pattern_spans]
    running_max_end = list(
        accumulate((span.end for span in pattern_spans), max, initial=0)
    )
    tagger_spans: list[Span] = []
    previous_is_disjoint = False
    for label, start, end in tagged_tokens:
        is_disjoint = running_max_end[bisect_left(starts, end)] <= start
        if is_disjoint:
            continues_span = previous_is_disjoint and label % 2 == 0
            tagger_spans.append(
                Span(
                    PII_KINDS[(label - 1) // 2],
                    tagger_spans.pop().start if continues_span else start,
                    end,
                )
            )
        previous_is_disjoint = is_disjoint
    return sorted(
        [(*span, True) for span in pattern_spans]
        + [(*span, False) for span in tagger_spans],
        key=lambda span: span[1],
    )
