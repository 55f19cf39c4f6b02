"""Remove boilerplate lines, including those that differ only in a date, number or name.

Lines are parsed with a fixed-depth tree, as in the Drain log parser (He et al., 2017). Tokens that
contain a digit become wildcards, and each line is assigned to a leaf by its token count and leading
tokens. Drain then compares the lines in a leaf sequentially. This module counts token frequencies by
position instead: a token with at most half the support of the line's stable tokens is treated as a
variable field. The result is independent of line order, and a leaf of any size can be distributed
across many tasks.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.corpus import (
    DOC_KEY,
    nest_rows,
    key_columns,
    let,
    disable_broadcast,
    stored,
    materialize_with_cleanup,
    unnest_rows,
    text_or_empty,
)
from tallyhouse.operators.combining import join_lookup

WILDCARD = "<*>"

_TOKEN_WITH_DIGIT = r"(?<!\S)[^\s0-9]*+[0-9]\S*+"


@dataclass(frozen=True)
class TemplateConfig:
    """Settings for line parsing and boilerplate detection.

    Attributes:
        min_documents: minimum number of distinct texts a template must occur in. Exact duplicates
            count once, which leaves them to document deduplication so that one copy is kept.
        leading_tokens: number of leading tokens that, along with the token count, determine the leaf.
        stable_percent: minimum percentage of a line's remaining tokens preserved in its template.
        keep_first: whether to keep each template's lines in the document with the smallest id. This keeps
            the first of a large group of near-duplicates intact; otherwise all would lose their text.
        keep_copies: with `keep_first`, whether exact duplicates of that document also keep those lines.
            Identical texts then stay identical, so document deduplication still detects them.
    """

    min_documents: int = 10
    leading_tokens: int = 2
    stable_percent: int = 60
    keep_first: bool = False
    keep_copies: bool = False

    def __post_init__(self) -> None:
        if (
            self.min_documents < 2
            or self.leading_tokens < 0
            or not 0 < self.stable_percent <= 100
        ):
            raise ValueError(
                "min_documents must be 2 or more, leading_tokens 0 or more, and stable_percent 1 to 100"
            )


def drop_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Remove every line with a recurring template from `text`, and add `n_lines` and `n_dropped_lines`.

    Text is split on line feeds. Blank lines are never dropped, and retained lines are preserved byte for
    byte. Every row is returned, even if its text ends up empty. A null text stays null and has no lines.
    Null and duplicate ids are allowed. Other columns pass through unless an output column replaces them.
    """

    def collect_dropped_lines() -> DataFrame:
        return (
            find_template_lines(docs, config)
            .groupBy(DOC_KEY)
            .agg(F.collect_set("line_no").alias("dropped"))
        )

    dropped_lines = materialize_with_cleanup(
        docs.sparkSession, collect_dropped_lines, "dropped-lines"
    )
    rows = nest_rows(docs).join(disable_broadcast(dropped_lines), DOC_KEY, "left")
    text = F.col("row.text").cast("string")
    lines = F.split(text, "\n")

    def join_remaining_lines(lines: Column) -> Column:
        remaining_line_numbers = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), "dropped"
        )
        return F.array_join(
            F.transform(remaining_line_numbers, lambda line_no: lines[line_no]), "\n"
        )

    return unnest_rows(
        rows,
        text=F.when(F.isnull("dropped"), text).otherwise(
            let(lines, join_remaining_lines)
        ),
        n_lines=F.zeroifnull(F.array_size(lines)).cast("long"),
        n_dropped_lines=F.zeroifnull(F.array_size("dropped")).cast("long"),
    )


def find_template_lines(
    docs: DataFrame, config: TemplateConfig = TemplateConfig()
) -> DataFrame:
    """Return the document key, zero-based `line_no` and `template` of each boilerplate line.

    Lines and templates are identified by 64-bit hashes.
    """
    lines = materialize_with_cleanup(
        docs.sparkSession, lambda: _candidate_lines(docs, config), "candidate-lines"
    )

    shapes = stored(
        lines.select("leaf", "shape_key", "shape").distinct(), "line-shapes"
    )
    templates = materialize_with_cleanup(
        docs.sparkSession, lambda: _extract_templates(shapes, config), "templates"
    )
    template_keys = templates.select(
        "shape_key", F.xxhash64("template").alias("template_key")
    )
    occurrences = stored(
        join_lookup(
            lines.select(*DOC_KEY, "line_no", "shape_key"), template_keys, ["shape_key"]
        ),
        "template-uses",
    )

    text_counts = occurrences.groupBy("template_key").agg(
        F.count_distinct("text_key").alias("texts")
    )
    recurring = stored(
        text_counts.where(F.col("texts") >= config.min_documents), "recurring-templates"
    )
    template_lookup = templates.select(
        F.xxhash64("template").alias("template_key"), "template"
    )
    template_lookup = template_lookup.join(
        recurring, "template_key", "left_semi"
    ).distinct()
    boilerplate = join_lookup(occurrences, template_lookup, ["template_key"])
    if config.keep_first:
        first_docs = boilerplate.groupBy("template_key").agg(
            F.min(F.struct(*DOC_KEY)).alias("first")
        )
        should_drop = (
            F.col("text_key") != F.col("first.text_key")
            if config.keep_copies
            else F.struct(*DOC_KEY) != F.col("first")
        )
        boilerplate = join_lookup(boilerplate, first_docs, ["template_key"]).where(
            should_drop
        )
    return boilerplate.select(*DOC_KEY, "line_no", "template")


def _candidate_lines(docs: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the lines in leaves large enough to hold a recurring template. This prunes most prose."""
    lines = stored(_parse_lines(docs, config.leading_tokens), "lines")
    leaves = (
        lines.groupBy("leaf")
        .count()
        .where(F.col("count") >= config.min_documents)
        .select("leaf")
    )
    return join_lookup(lines, stored(leaves, "leaves"), ["leaf"], "left_semi")


def _parse_lines(docs: DataFrame, leading_tokens: int) -> DataFrame:
    """Return one row per non-blank line, with its normalized text (`shape`) and its `leaf`."""
    lines = docs.select(*key_columns(), F.split(text_or_empty(), "\n").alias("lines"))
    shapes = lines.select(
        *DOC_KEY,
        F.posexplode(F.transform("lines", _normalize_line)).alias("line_no", "shape"),
    )
    space_count = F.octet_length("shape") - F.octet_length(
        F.replace("shape", F.lit(" "))
    )
    leaf = F.xxhash64(space_count, F.substring_index("shape", " ", leading_tokens))
    return shapes.where("shape != ''").withColumns(
        {"leaf": leaf, "shape_key": F.xxhash64("shape")}
    )


def _normalize_line(line: Column) -> Column:
    """Collapse whitespace and replace tokens that contain a digit with wildcards.

    Masking is skipped if it would leave no letters, as in a numeric table row.
    """

    def mask_numeric_tokens(normalized: Column) -> Column:
        masked = F.regexp_replace(normalized, _TOKEN_WITH_DIGIT, WILDCARD)
        return F.when(
            normalized.rlike("[0-9]") & masked.rlike(r"\p{L}"), masked
        ).otherwise(normalized)

    has_irregular_whitespace = line.contains("  ") | line.rlike(r"[\t-\r]")
    return let(
        F.trim(
            F.when(
                has_irregular_whitespace, F.regexp_replace(line, r"\s+", " ")
            ).otherwise(line)
        ),
        mask_numeric_tokens,
    )


def _extract_templates(shapes: DataFrame, config: TemplateConfig) -> DataFrame:
    """Return the `template` of each distinct shape.

    A field is a token at a given position. Its support is the number of shapes in the leaf that contain it.
    """
    tokens = F.split("shape", " ")
    fields = (
        shapes.select("leaf", "shape_key", F.posexplode(tokens).alias("place", "token"))
        .where(F.col("place") >= config.leading_tokens)
        .select(
            "shape_key", "place", F.xxhash64("leaf", "place", "token").alias("field")
        )
    )
    shared_fields = stored(
        fields.groupBy("field").agg(F.count("*").alias("support")).where("support > 1"),
        "shared-fields",
    )
    support_by_position = F.sort_array(
        F.collect_list(F.struct("place", F.nvl("support", F.lit(1)).alias("support")))
    )
    fields_with_support = join_lookup(
        fields, shared_fields, ["field"], "left", row_counts="support"
    )
    # Materialize here to release the token-level shuffle data before the shapes are shuffled.
    shape_supports = stored(
        fields_with_support.groupBy("shape_key").agg(
            support_by_position["support"].alias("supports")
        ),
        "votes",
    )

    def build_template(stable_support: Column) -> Column:
        def mask_variable_token(token: Column, position: Column) -> Column:
            support = F.get("supports", position - config.leading_tokens)
            return F.when(2 * support <= stable_support, WILDCARD).otherwise(token)

        return F.array_join(F.transform(tokens, mask_variable_token), " ")

    max_variable_tokens = F.expr(
        f"int(size(supports) * {100 - config.stable_percent} DIV 100)"
    )
    template = let(F.get(F.sort_array("supports"), max_variable_tokens), build_template)
    return shapes.join(disable_broadcast(shape_supports), "shape_key", "left").select(
        "shape_key", template.alias("template")
    )
