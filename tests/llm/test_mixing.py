"""Test token budgets against hand-computed values and sampling against a sequential scan of each stratum."""

from collections import Counter, defaultdict

import pytest

from tallyhouse.llm.mixing import (
    MixtureConfig,
    MixtureWeights,
    mix_sources,
    plan_mixture,
)
from tests.builders import collect_rows
from tests.llm.corpora import (
    EDGE_CASE_ROWS,
    assert_no_python_udfs,
    assert_extra_columns_preserved,
    documents,
    split_words,
)


def leaves(spark, token_counts):
    rows = [
        (n, "w " * count, *stratum)
        for n, (stratum, count) in enumerate(token_counts.items())
    ]
    return documents(spark, rows, "lang", "source")


def budgets(docs, config):
    return {
        (lang, source): n
        for lang, source, n in collect_rows(
            plan_mixture(docs, config), "lang", "source", "budget"
        )
    }


def test_shortfall_is_reallocated_to_siblings_before_other_branches(spark):
    token_counts = {
        ("en", "blog"): 10,
        ("en", "news"): 1_000,
        ("de", "news"): 1_000,
        ("en", "novels"): 1_000,
        ("de", "novels"): 20,
        ("en", "papers"): 50,
        ("en", "spam"): 1_000,
    }
    config = MixtureConfig(
        source_domains={"novels": "books", "papers": "science"},
        domains=MixtureWeights({"web": 2}),
        languages=MixtureWeights({"en": 3}),
        sources=MixtureWeights({"spam": 0}),
        tokens=1_300,
        max_epochs=2,
    )
    # Science can supply only 100 of its 325-token budget, so web gets 800 and books 400.
    assert list(
        map(budgets(leaves(spark, token_counts), config).get, token_counts)
    ) == [20, 580, 200, 360, 40, 100, 0]


def test_budget_is_capped_by_max_epochs(spark):
    token_counts = {("en", "a"): 10, (None, None): 30}
    assert budgets(
        leaves(spark, token_counts), MixtureConfig(tokens=10**12, max_epochs=2.5)
    ) == {("en", "a"): 25, (None, None): 75}


def test_each_stratum_samples_shortest_seeded_prefix_that_meets_budget(spark, capsys):
    rows = [
        (
            n,
            "w " * (1 + n % 17),
            "de" if n % 5 == 0 else "en",
            "rare" if n % 9 == 0 else "big",
        )
        for n in range(400)
    ]
    rows += [
        (500, "w " * 20_000, "en", "big"),
        *((*row, None, None) for row in EDGE_CASE_ROWS),
    ]
    docs = documents(spark, rows, "lang", "source")
    config = MixtureConfig(tokens=2_000, max_epochs=3.5, seed=7)
    key_expr = f"nvl(doc_id, {2**63 - 1}), xxhash64(nvl(text, ''))"
    rows_by_stratum = defaultdict(list)
    for row in docs.selectExpr(
        "*", f"transform(sequence(0, 3), e -> xxhash64(7, e, {key_expr})) AS draws"
    ).collect():
        if split_words(row.text):
            rows_by_stratum[row.lang, row.source].append(row)

    expected = Counter()
    for stratum, budget in budgets(docs, config).items():
        candidates = sorted(
            (epoch, row.draws[epoch], n)
            for epoch in range(4)
            for n, row in enumerate(rows_by_stratum[stratum])
        )
        last_key = None
        for epoch, draw, n in candidates:
            if budget > 0 or (epoch, draw) == last_key:
                n_tokens = len(split_words(rows_by_stratum[stratum][n].text))
                expected[rows_by_stratum[stratum][n].doc_id, epoch, n_tokens] += 1
                budget = budget - n_tokens
                last_key = (epoch, draw)

    mixed_df = mix_sources(docs.selectExpr("*", "'old' AS epoch"), config)
    actual = mixed_df.collect()
    assert Counter((row.doc_id, row.epoch, row.n_tokens) for row in actual) == expected
    assert {row.epoch for row in actual} == {0, 1, 2, 3}
    assert_extra_columns_preserved(actual)
    mixed_df.explain()
    assert_no_python_udfs(capsys.readouterr().out)


def test_empty_input_returns_no_rows(spark):
    assert mix_sources(leaves(spark, {}), MixtureConfig(tokens=100)).collect() == []


def test_rejects_negative_weights():
    with pytest.raises(ValueError, match="not negative"):
        MixtureWeights({"web": -1})


def test_budget_uses_precomputed_token_counts(spark):
    token_counts = {"long": "50", "short": "10", "unknown": None, "negative": "-3"}
    rows = [
        (n, f"{source} text", "en", source, count)
        for source, count in token_counts.items()
        for n in range(40)
    ]
    docs = documents(spark, rows, "lang", "source", "n_tokens")

    actual = mix_sources(
        docs, MixtureConfig(tokens=600, token_column="n_tokens")
    ).collect()

    assert (
        sorted((row.source, row.n_tokens) for row in actual)
        == [("long", 50)] * 6 + [("short", 10)] * 30
    )
    assert_extra_columns_preserved(actual)


@pytest.mark.parametrize(
    "setting",
    [{"tokens": -1}, {"corpus_share": float("nan")}, {"max_epochs": float("inf")}],
)
def test_rejects_negative_or_non_finite_budget(setting):
    with pytest.raises(ValueError, match="finite and not negative"):
        MixtureConfig(**setting)
