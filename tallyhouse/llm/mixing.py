"""Sample a training mixture with target token shares per domain, language and source.

The token budget is allocated top-down over the hierarchy domain > language > source. Each node splits
its budget by weight, and a child's shortfall is redistributed to its siblings. A node's supply is the
sum of its children's, so a shortfall affects other branches only once all siblings are exhausted.

Each leaf samples its documents epoch by epoch, in a seeded order, until it reaches its budget. Only
the last epoch is partial, so a leaf's selection is defined by a number of full epochs and one cutoff
in that order. Computing the cutoff requires no full sort of the corpus or of any leaf.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from math import isfinite

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import DOC_KEY, WORD_PATTERN, nest_rows, stored, unnest_rows
from tallyhouse.operators.combining import join_lookup

LEVELS = ("domain", "lang", "source")


@dataclass(frozen=True)
class MixtureWeights:
    """Relative weights of sibling nodes. `others` is the default for each unlisted name, including null."""

    named: Mapping[str, float] = field(default_factory=dict)
    others: float = 1.0

    def __post_init__(self) -> None:
        if not all(
            isfinite(weight) and weight >= 0
            for weight in (*self.named.values(), self.others)
        ):
            raise ValueError("weights must be finite and not negative")

    def of(self, name: Column) -> Column:
        return _map_with_default(
            name,
            {key: float(weight) for key, weight in self.named.items()},
            float(self.others),
        )


@dataclass(frozen=True)
class MixtureConfig:
    """Weights, token budget and sampling settings for a training mixture.

    Attributes:
        source_domains: mapping from source to domain. Unlisted sources belong to `default_domain`.
        tokens: total token budget. If None, the budget is `corpus_share` of all tokens.
        max_epochs: maximum number of passes over the documents. May be fractional.
        token_column: column holding each document's token count from the model's tokenizer. Null and
            negative counts are treated as zero. If unset, words separated by ASCII whitespace are counted.
    """

    source_domains: Mapping[str, str] = field(default_factory=dict)
    default_domain: str = "web"
    domains: MixtureWeights = MixtureWeights()
    languages: MixtureWeights = MixtureWeights()
    sources: MixtureWeights = MixtureWeights()
    tokens: int | None = None
    corpus_share: float = 1.0
    max_epochs: float = 2.0
    seed: int = 0
    token_column: str | None = None

    def __post_init__(self) -> None:
        if not all(
            isfinite(value) and value >= 0
            for value in (self.tokens or 0, self.corpus_share, self.max_epochs)
        ):
            raise ValueError(
                "the budget and the epochs must be finite and not negative"
            )


def mix_sources(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each sampled row once per zero-based `epoch` that uses it, with its `domain` and `n_tokens`.

    Each leaf takes the shortest prefix that reaches its budget, so it overshoots by less than one
    document. Rows with the same id and text all count toward the budget and are selected together. A null
    language or source forms its own node. Rows without tokens, such as null or blank texts, are
    never selected. Other columns pass through unless an output column replaces them.
    """
    doc_sizes = _compute_document_sizes(docs, config)
    cutoffs = stored(
        _compute_sampling_cutoffs(
            doc_sizes,
            stored(_compute_leaf_budgets(doc_sizes, config), "budgets"),
            config.seed,
        ),
        "cut-offs",
    )

    has_tokens = (
        _tokens(config) > 0
        if config.token_column
        else F.col("row.text").rlike(WORD_PATTERN)
    )
    rows = (
        nest_rows(docs, *_path(config))
        .where(has_tokens)
        .withColumn("leaf", _leaf_key())
    )
    in_last_epoch = F.coalesce(
        _sampling_hash(config.seed) <= F.col("cut_off"), F.lit(False)
    )
    sampled = (
        join_lookup(rows, cutoffs, ["leaf"])
        .withColumn("uses", F.col("whole_epochs") + in_last_epoch.cast("int"))
        .where("uses > 0")
        .withColumn("n_tokens", _tokens(config))
        .withColumn("epoch", F.expr("explode(sequence(0, uses - 1))"))
    )
    return unnest_rows(
        sampled, **{name: F.col(name) for name in ("domain", "epoch", "n_tokens")}
    )


def plan_mixture(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    """Return each leaf's `domain`, `lang`, `source`, available `documents` and `tokens`, and `budget`.

    Up to rounding, the leaf budgets sum to the total budget, capped by the supply that `max_epochs` allows.
    """
    return _compute_leaf_budgets(_compute_document_sizes(docs, config), config)


def _compute_document_sizes(docs: DataFrame, config: MixtureConfig) -> DataFrame:
    doc_sizes = nest_rows(docs, *_path(config)).select(
        *DOC_KEY, *LEVELS, _tokens(config).alias("n_tokens")
    )
    return stored(doc_sizes, "document-sizes").where("n_tokens > 0")


def _compute_leaf_budgets(doc_sizes: DataFrame, config: MixtureConfig) -> DataFrame:
    weights = dict(
        zip(LEVELS, (config.domains, config.languages, config.sources), strict=True)
    )
    leaves = doc_sizes.groupBy(*LEVELS).agg(
        F.count("*").alias("documents"), F.sum("n_tokens").alias("tokens")
    )
    has_positive_weights = (
        F.least(*(weights[level].of(F.col(level)) for level in LEVELS)) > 0
    )
    supply = F.when(
        has_positive_weights, F.floor(F.col("tokens") * config.max_epochs)
    ).otherwise(0)
    leaves = stored(leaves.withColumn("supply", supply), "leaves")

    total_budget = (
        F.lit(config.tokens)
        if config.tokens is not None
        else F.sum("tokens") * config.corpus_share
    )
    budgets = leaves.groupBy(_node_key(0).alias("node")).agg(
        total_budget.cast("double").alias("budget")
    )
    for depth, level in enumerate(LEVELS):
        group_keys = [
            _node_key(depth).alias("parent"),
            _node_key(depth + 1).alias("node"),
        ]
        children = leaves.groupBy(
            *group_keys, weights[level].of(F.col(level)).alias("weight")
        )
        children = children.agg(F.sum("supply").alias("supply")).where("supply > 0")
        budgets = _allocate_budget(
            children.join(budgets.withColumnRenamed("node", "parent"), "parent")
        )

    leaf_budgets = leaves.withColumn("node", _leaf_key()).join(budgets, "node", "left")
    return leaf_budgets.selectExpr(
        *LEVELS, "documents", "tokens", "bigint(round(nvl(budget, 0))) AS budget"
    )


def _allocate_budget(children: DataFrame) -> DataFrame:
    """Split each parent's budget by weighted water-filling: each child gets min(supply, level * weight).

    Children saturate in order of supply / weight. Each child yields a candidate level by assuming that
    exactly the preceding children are saturated. No candidate is too high and one is exact, so the maximum is used.
    """
    sibling_window = Window.partitionBy("parent")
    ascending_window = sibling_window.orderBy(F.col("supply") / F.col("weight"), "node")
    preceding_supply = F.sum("supply").over(
        ascending_window.rowsBetween(Window.unboundedPreceding, 0)
    ) - F.col("supply")
    descending_window = sibling_window.orderBy(
        F.desc(F.col("supply") / F.col("weight")), F.desc("node")
    )
    remaining_weight = F.sum("weight").over(
        descending_window.rowsBetween(Window.unboundedPreceding, 0)
    )
    candidate_levels = children.withColumn(
        "level", (F.col("budget") - preceding_supply) / remaining_weight
    )
    return candidate_levels.select(
        "node",
        F.least("supply", F.max("level").over(sibling_window) * F.col("weight")).alias(
            "budget"
        ),
    )


def _compute_sampling_cutoffs(
    doc_sizes: DataFrame, budgets: DataFrame, seed: int
) -> DataFrame:
    """Return each leaf's `whole_epochs` and the largest sampling hash included in its partial epoch.

    A leaf with n documents is bucketed into sqrt(n) hash ranges. A running total over the ranges finds the
    one where the budget is reached, and a running total within that range finds the cutoff document.
    """
    leaves = budgets.withColumn("leaf", _leaf_key()).selectExpr(
        "leaf",
        "int(budget DIV tokens) AS whole_epochs",
        "budget % tokens AS wanted",
        "ceil(sqrt(documents)) AS ranges",
    )
    hashed_docs = (
        join_lookup(doc_sizes.withColumn("leaf", _leaf_key()), leaves, ["leaf"])
        .withColumn("draw", _sampling_hash(seed))
        .selectExpr(
            "leaf",
            "wanted",
            "n_tokens",
            "draw",
            "floor(draw / pow(2, 64) * ranges) AS range",
        )
    )
    cutoff_ranges = stored(_find_budget_boundary(hashed_docs, "range"), "last-ranges")
    cutoff_hashes = _find_budget_boundary(
        hashed_docs.drop("wanted").join(cutoff_ranges, ["leaf", "range"]), "draw"
    )
    return leaves.join(cutoff_hashes, "leaf", "left").selectExpr(
        "leaf", "whole_epochs", "draw AS cut_off"
    )


def _find_budget_boundary(hashed_docs: DataFrame, order_column: str) -> DataFrame:
    """Return, per leaf, the `order_column` value at which the running token total reaches `wanted`.

    In the output, `wanted` is the budget remaining just before that value.
    """
    token_counts = hashed_docs.groupBy("leaf", "wanted", order_column).agg(
        F.sum("n_tokens").alias("n_tokens")
    )
    preceding_tokens = F.sum("n_tokens").over(
        Window.partitionBy("leaf").orderBy(order_column)
    ) - F.col("n_tokens")
    remaining_budgets = token_counts.withColumn(
        "wanted", F.col("wanted") - preceding_tokens
    )
    return remaining_budgets.where("wanted > 0 AND wanted <= n_tokens").select(
        "leaf", order_column, "wanted"
    )


def _path(config: MixtureConfig) -> list[Column]:
    lang = F.col("lang").cast("string")
    source = F.col("source").cast("string")
    return [
        _map_with_default(source, config.source_domains, config.default_domain).alias(
            "domain"
        ),
        lang,
        source,
    ]


def _node_key(depth: int) -> Column:
    """Encode the first `depth` hierarchy levels as a single null-safe join key."""
    return F.to_json(F.slice(F.array(*LEVELS), 1, depth))


def _leaf_key() -> Column:
    return _node_key(len(LEVELS))


def _sampling_hash(seed: int) -> Column:
    """Return the seeded hash that orders documents within a leaf's partial epoch."""
    return F.xxhash64(F.lit(seed), "whole_epochs", *DOC_KEY)


def _tokens(config: MixtureConfig) -> Column:
    """Return the token count of the document nested in the `row` struct."""
    if config.token_column:
        return F.col("row")[config.token_column].cast("long")
    return F.regexp_count("row.text", F.lit(WORD_PATTERN)).cast("long")


def _map_with_default(
    key: Column, mapping: Mapping[str, str | float], default: str | float
) -> Column:
    if not mapping:
        return F.lit(default)
    lookup = F.create_map(*(F.lit(part) for entry in mapping.items() for part in entry))
    return F.coalesce(F.try_element_at(lookup, key), F.lit(default))
