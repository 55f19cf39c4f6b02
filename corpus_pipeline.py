"""Pipeline that turns raw documents into a tokenised training mixture.

Each stage takes the Spark session, the previous stage's output, and the input table directory.
Its output is materialized as Parquet in the shared checkpoint directory before the next stage
reads it, so losing an executor only requires recomputing part of one stage.

Stages can also be called independently. Each processes full texts of any length, accepts nulls in
any column, and returns an empty DataFrame for empty input. All but the last preserve their input
columns exactly, regardless of column names.
"""

from __future__ import annotations

import argparse
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import bpe, line_templates, mixing, quality, simhash
from tallyhouse.llm.corpus import read_table, materialize_with_cleanup
from tallyhouse.llm.queries import (
    LINE_TEMPLATE_CONFIG,
    MERGE_RANKS_FILE,
    MIXTURE,
    tokenizer_file,
)
from tallyhouse.session import start_session


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that fail the static quality rules or the rules learned from `labels`.

    Null and empty texts are dropped. Only the text is evaluated, so duplicate rows are all kept or all dropped.
    """
    return quality.drop_low_quality(docs, read_table(spark, sf_dir, "labels"))


def drop_boilerplate_lines(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove lines that match a boilerplate template and update `n_chars` for the modified texts.

    A template is boilerplate if it appears in two distinct texts; only the text with the smallest id keeps it.
    No rows are dropped, and null and empty texts are unchanged. Identical texts count once and remain identical.
    """
    metadata = F.struct("*").withField("text", F.lit("")).alias("original")
    cleaned = line_templates.drop_template_lines(
        docs.select("doc_id", "text", metadata), LINE_TEMPLATE_CONFIG
    )
    n_chars = F.when(F.col("n_dropped_lines") > 0, F.length("text")).otherwise(
        F.col("original.n_chars")
    )
    updated = (
        F.col("original").withField("text", F.col("text")).withField("n_chars", n_chars)
    )
    return cleaned.select(updated.alias("updated")).select("updated.*")


def drop_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep one row per cluster of exact or near duplicates. Null texts and texts with no words form one cluster.

    Keeps the smallest id (nulls last), breaking ties by row hash. Fully identical rows are also deduplicated.
    """
    return simhash.drop_near_duplicates(docs, shingle_words=3, max_distance=2)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample the training mixture, emitting a document once per epoch that uses it and skipping those with no words.

    A null language or source is its own group. Rows with the same id and text are all sampled or all skipped.
    """
    inputs = docs.select(
        "doc_id", "text", "lang", "source", F.struct("*").alias("original")
    )
    return mixing.mix_sources(inputs, MIXTURE).select("original.*")


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Tokenise each row, returning only `doc_id`, `lang`, `source`, `token_ids`, `n_tokens` and `token_offsets`.

    Offsets are the starting byte positions of the tokens in this stage's input text.
    Null and empty texts produce no tokens, and duplicate rows are all encoded.
    """
    encoded = bpe.encode_texts(docs, tokenizer_file(MERGE_RANKS_FILE))
    n_tokens = F.size("token_ids").cast("long").alias("n_tokens")
    return encoded.select(
        "doc_id", "lang", "source", "token_ids", n_tokens, "token_offsets"
    )


STAGES = [
    ("quality_rules", filter_by_quality),
    ("line_dedup", drop_boilerplate_lines),
    ("simhash_near_dedup", drop_near_duplicates),
    ("source_mixing", mix_sources),
    ("bpe_encoding", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on `documents`, cleaning up each stage's intermediate tables once its output is materialized."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize_with_cleanup(
            spark, partial(stage, spark, docs, sf_dir), name
        )
    return docs


def main() -> None:
    parser = argparse.ArgumentParser(
        description="Filter, deduplicate, mix and tokenise a corpus."
    )
    parser.add_argument(
        "source", help="folder with documents.parquet and labels.parquet"
    )
    parser.add_argument("target", help="new folder for the tokenised mixture")
    args = parser.parse_args()
    run(start_session(), args.source).write.parquet(args.target)


if __name__ == "__main__":
    main()
