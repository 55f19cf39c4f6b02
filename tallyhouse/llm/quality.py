"""Quality filtering with two fixed rules and a decision list learned from labelled documents.

Implemented entirely with Spark expressions and aggregates. Statistics are computed per row, so
neither computing them nor applying the rules shuffles any text.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import WORD_PATTERN, let, stored, unnest_rows, text_or_empty
from tallyhouse.llm.decision_list import Rule, first_matching_rule, learn_rules

# Integer-valued features available to the learned rules.
FEATURES = {
    "words": "n_words",
    "chars_per_100_words": "100 * word_chars DIV greatest(n_words, 1)",
    "symbols_per_1000_chars": "1000 * n_symbols DIV greatest(word_chars, 1)",
    "capitals_per_1000_chars": "1000 * n_capitals DIV greatest(word_chars, 1)",
    "non_letters_per_1000_chars": "1000 * n_non_letters DIV greatest(word_chars, 1)",
    "repeats_per_1000_words": "1000 * n_repeat_words DIV greatest(n_words, 1)",
    "duplicates_per_1000_lines": "1000 * n_dup_lines DIV greatest(n_lines, 1)",
    "words_per_10_lines": "10 * n_words DIV greatest(n_lines, 1)",
}

_NGRAM_SIZE = 3


def text_statistics(docs: DataFrame, *extra_columns: Column) -> DataFrame:
    """Compute and materialize one row per input row, with `doc_id`, any `extra_columns` and these full-text counts.

    - `n_words`: words delimited by ASCII whitespace, and `word_chars`: their total length in code points.
    - `n_symbols` (any of `#*$%&|<>`), `n_capitals` and `n_non_letters`: counted over those code points.
    - `n_lines`: lines containing a word, and `n_dup_lines`: those that duplicate an earlier line.
    - `n_repeat_words`: words covered by a repeated word trigram, including its first occurrence.

    All counts are 0 for null or empty text. Null and duplicate ids are kept, and other columns are ignored.
    """
    words = F.regexp_extract_all(text_or_empty(), F.lit(WORD_PATTERN), 0)
    lines = F.filter(
        F.split(text_or_empty(), "\n"), lambda line: line.rlike(WORD_PATTERN)
    )
    counts = docs.select(
        F.struct(F.col("doc_id").cast("long").alias("doc_id"), *extra_columns).alias(
            "given"
        ),
        let(words, _word_counts).alias("of_words"),
        let(lines, _line_counts).alias("of_lines"),
    )
    return stored(
        counts.select("given.*", "of_words.*", "of_lines.*"), "text-statistics"
    )


def learn_quality_rules(statistics: DataFrame, labels: DataFrame) -> list[Rule]:
    """Learn rejection rules from all labelled documents that pass the fixed rules.

    Args:
        labels: `doc_id` and `quality`, where 0 marks a low-quality document. Null labels and ids are
            ignored, and the highest label per id is used. Without labels, no rules are learned.
    """
    doc_labels = labels.groupBy("doc_id").agg(F.max("quality").alias("quality"))
    examples = (
        _with_features(statistics)
        .where(~_fails_fixed_rules())
        .join(doc_labels, "doc_id")
    )
    return learn_rules(examples, list(FEATURES), F.col("quality") == 0)


def apply_quality_rules(statistics: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Add the columns `base_failed`, `kept` and `rule` (the first learned rule that rejects the document).

    `base_failed` is true if there are fewer than 50 words, or over half of them are in repeated trigrams.
    """
    base_failed = _fails_fixed_rules()
    rule = first_matching_rule(rules)
    result_columns = {
        "base_failed": base_failed,
        "kept": ~base_failed & rule.isNull(),
        "rule": rule,
    }
    return _with_features(statistics).withColumns(result_columns).drop(*FEATURES)


def drop_low_quality(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Return the original rows that pass the fixed rules and those learned from `labels`. Null texts are dropped."""
    statistics = text_statistics(docs, F.struct("*").alias("row"))
    return unnest_rows(
        apply_quality_rules(statistics, learn_quality_rules(statistics, labels)).where(
            "kept"
        )
    )


def _fails_fixed_rules() -> Column:
    return F.expr("n_words < 50 OR 100 * n_repeat_words > 50 * n_words")


def _with_features(statistics: DataFrame) -> DataFrame:
    return statistics.withColumns({name: F.expr(sql) for name, sql in FEATURES.items()})


def _word_counts(words: Column) -> Column:
    def build_counts(chars: Column) -> Column:
        return _counts_struct(
            n_words=F.size(words),
            word_chars=F.length(chars),
            n_symbols=F.regexp_count(chars, F.lit("[#*$%&|<>]")),
            n_capitals=F.regexp_count(chars, F.lit(r"\p{Lu}")),
            n_non_letters=F.regexp_count(chars, F.lit(r"\P{L}")),
            n_repeat_words=F.when(
                F.size(words) > _NGRAM_SIZE, _count_repeated_words(words)
            ).otherwise(0),
        )

    return let(F.array_join(words, ""), build_counts)


def _line_counts(lines: Column) -> Column:
    return _counts_struct(
        n_lines=F.size(lines),
        n_dup_lines=F.size(lines) - F.size(F.array_distinct(lines)),
    )


def _counts_struct(**counts: Column) -> Column:
    return F.struct(*(count.cast("long").alias(name) for name, count in counts.items()))


def _count_repeated_words(words: Column) -> Column:
    """Count the words covered by repeated n-grams. Sorting makes duplicates adjacent in O(n log n) time."""

    def build_ngram(start: Column) -> Column:
        text = F.concat_ws(
            " ", *(words[start + offset] for offset in range(_NGRAM_SIZE))
        )
        return F.struct(text.alias("text"), start.alias("at"))

    def count_covered(ngrams: Column) -> Column:
        def is_repeated(ngram: Column, index: Column) -> Column:
            return (ngram.text == F.get(ngrams, index - 1).text) | (
                ngram.text == F.get(ngrams, index + 1).text
            )

        spans = F.transform(
            F.filter(ngrams, is_repeated),
            lambda ngram: F.sequence(ngram.at, ngram.at + (_NGRAM_SIZE - 1)),
        )
        return F.size(F.array_distinct(F.flatten(spans)))

    return let(
        F.sort_array(
            F.transform(F.sequence(F.lit(0), F.size(words) - _NGRAM_SIZE), build_ngram)
        ),
        count_covered,
    )
