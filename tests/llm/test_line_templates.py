"""Test that boilerplate lines are removed and prose is preserved. All lines and names are synthetic."""

import random
import re
from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.line_templates import (
    TemplateConfig,
    drop_template_lines,
    find_template_lines,
)
from tests.builders import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_extra_columns_preserved,
    documents,
    generate_text,
    split_words,
)


def reference_template_lines(rows, config):
    """Return (doc_id, line number, template) for each boilerplate line, computed in memory."""

    def mask_tokens(line):
        masked = tuple(
            "<*>" if re.search("[0-9]", word) else word for word in split_words(line)
        )
        return (
            masked
            if any(map(str.isalpha, "".join(masked)))
            else tuple(split_words(line))
        )

    def get_fields(tokens):
        leaf = len(tokens), tokens[: config.leading_tokens]
        return [(leaf, *field) for field in enumerate(tokens[config.leading_tokens :])]

    lines = [
        (doc_id, text, n, mask_tokens(line))
        for doc_id, text in rows
        for n, line in enumerate(text.split("\n"))
    ]
    support = Counter(
        field for tokens in {line[-1] for line in lines} for field in get_fields(tokens)
    )
    occurrences_by_template = defaultdict(list)
    for doc_id, text, n, tokens in lines:
        counts = sorted(support[field] for field in get_fields(tokens))
        stable_support = (
            counts and counts[len(counts) * (100 - config.stable_percent) // 100]
        )
        suffix = [
            "<*>" if 2 * support[field] <= stable_support else field[-1]
            for field in get_fields(tokens)
        ]
        occurrences_by_template[
            " ".join([*tokens[: config.leading_tokens], *suffix])
        ].append((doc_id, text, n))
    return {
        (doc_id, n, template)
        for template, occurrences in occurrences_by_template.items()
        if template
        and len({text for _, text, _ in occurrences}) >= config.min_documents
        for doc_id, _, n in occurrences
    }


def test_templates_match_reference(spark):
    rng = random.Random(3)
    config = TemplateConfig(min_documents=3, leading_tokens=1)

    def generate_line():
        words = rng.choice(
            [
                "sent from my old red phone",
                "sent from the top desk today",
                "see more",
                "7",
                "",
            ]
        ).split()
        mutated = [
            (
                rng.choice([generate_text(rng.random(), 1), "v2", "|"])
                if rng.random() < 0.2
                else word
            )
            for word in words
        ]
        return rng.choice([" ", " ", "  ", "\t"]).join(mutated) + rng.choice(["", "\r"])

    rows = [(n, "\n".join(generate_line() for _ in range(6))) for n in range(120)]
    expected = reference_template_lines(rows, config)
    assert len({template for *_, template in expected}) > 10
    assert (
        set(
            collect_rows(
                find_template_lines(documents(spark, rows), config),
                "id_key",
                "line_no",
                "template",
            )
        )
        == expected
    )


def test_drops_recurring_lines_with_variable_fields(spark):
    def make_page(n):
        return (
            f"Posted by {generate_text(-n, 1)} in the community forum\n{make_body(n)}\n"
            f"  Page {n} of {n + 7}, updated 2021-03-{n:02}\r\nAll rights reserved."
        )

    def make_body(n):
        return f"{generate_text(n, 30_000 if n == 1 else 30)}\n\n {n} | {n * n} \nPosted by {generate_text(100 + n, 5)}"

    repetitive_text = "\n".join(["la la la"] * 20)
    unchanged = [
        *((n, "copied in full\nmany times") for n in range(50, 60)),
        (60, repetitive_text),
        *EDGE_CASE_ROWS,
    ]
    rows = [
        *((n, make_page(n)) for n in range(1, 6)),
        (5, make_page(5)),
        (None, make_page(6)),
        (7, "All rights reserved."),
    ]

    docs = documents(spark, rows + unchanged).selectExpr("*", "'old' AS n_lines")
    actual = drop_template_lines(docs, TemplateConfig(min_documents=4)).collect()

    cleaned = [
        *((n, make_body(n), 3) for n in (1, 2, 3, 4, 5, 5)),
        (None, make_body(6), 3),
        (7, "", 1),
    ]
    assert Counter(
        (row.doc_id, row.text, row.n_dropped_lines) for row in actual
    ) == Counter(cleaned + [(*row, 0) for row in unchanged])
    assert {row.doc_id: row.n_lines for row in actual}.items() >= {
        (2, 9),
        (60, 20),
        (900, 0),
        (901, 1),
    }
    assert_extra_columns_preserved(actual)


def test_frequent_template_fields_use_broadcast_join_to_avoid_skew(
    spark, configure, written_plans
):
    configure("spark.sql.autoBroadcastJoinThreshold", "-1")
    bodies = [(n, generate_text(n, 8)) for n in range(1, 2_500)]
    pages = [
        (n, f"Posted by {generate_text(-n, 1)}_user in the community forum\n{body}")
        for n, body in bodies
    ]

    cleaned_df = drop_template_lines(documents(spark, pages))

    assert sorted(collect_rows(cleaned_df, "doc_id", "text")) == bodies
    assert any("BroadcastHashJoin [field" in plan for plan in written_plans)


def test_empty_input_returns_no_rows(spark):
    assert drop_template_lines(documents(spark, [])).collect() == []


def test_keep_first_preserves_first_near_duplicate(spark):
    article = generate_text(0, 120)
    unique_lines = {n: generate_text(n or -1, 6) for n in (*range(1, 13), None)}
    rows = [(n, f"{article}\n{line}") for n, line in unique_lines.items()]
    docs = documents(spark, [*rows, rows[0]])

    def count_cleaned_rows(config):
        return Counter(
            collect_rows(drop_template_lines(docs, config), "doc_id", "text")
        )

    assert count_cleaned_rows(TemplateConfig()) == Counter(
        [*unique_lines.items(), (1, unique_lines[1])]
    )
    assert count_cleaned_rows(TemplateConfig(keep_first=True)) == Counter(
        [rows[0], rows[0], *list(unique_lines.items())[1:]]
    )


@pytest.mark.parametrize(
    "setting", [{"min_documents": 1}, {"leading_tokens": -1}, {"stable_percent": 0}]
)
def test_rejects_invalid_config(setting):
    with pytest.raises(ValueError, match="must be"):
        TemplateConfig(**setting)
