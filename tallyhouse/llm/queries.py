"""Queries that run each corpus operator with production settings on a folder of `documents`, `labels` and `embeddings`.

Texts and token ids are reported as digests, so that two runs can be compared cheaply row by row.
"""

from __future__ import annotations

import os
from hashlib import sha256
from itertools import pairwise

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from tallyhouse.llm import (
    bpe,
    line_templates,
    neighbours,
    pii,
    quality,
    sharding,
    simhash,
    token_files,
)
from tallyhouse.llm.batches import flatten_bytes, flatten_lists, map_values
from tallyhouse.llm.corpus import read_table, text_or_empty
from tallyhouse.llm.mixing import MixtureConfig, MixtureWeights, mix_sources
from tallyhouse.llm.pii_examples import generate_training_examples
from tallyhouse.llm.pii_patterns import PATTERN_KINDS
from tallyhouse.llm.substring_dedup import remove_repeated_passages
from tallyhouse.sources.scratch import new_scratch_path

MERGE_RANKS_FILE = "byte_bpe_50k.tiktoken"
TOKENIZER_FILE = "byte_bpe_50k.json"

LINE_TEMPLATE_CONFIG = line_templates.TemplateConfig(
    min_documents=2, keep_first=True, keep_copies=True
)

MIXTURE = MixtureConfig(
    source_domains={
        f"src{number}": "reference" if number < 15 else "books"
        for number in range(10, 20)
    },
    domains=MixtureWeights({"web": 0.5, "reference": 0.3, "books": 0.2}),
    languages=MixtureWeights({"en": 0.55}, others=0.15),
    corpus_share=0.8,
    max_epochs=2,
)


def tokenizer_file(name: str, folder: str | None = None) -> str:
    """Return the path of a file in `folder`, which defaults to the TOKENIZER_DIR environment variable."""
    folder = folder or os.environ.get("TOKENIZER_DIR")
    if not folder:
        raise ValueError("name the folder of the tokenizer files, or set TOKENIZER_DIR")
    return os.path.join(folder, name)


def repeated_passages(spark: SparkSession, source: str) -> DataFrame:
    """Deduplicate 100-byte substrings, and report removal counts and a digest of the remaining text per document."""
    deduplicated = remove_repeated_passages(_read_texts(spark, source), window=100)
    removed_bytes = F.expr(
        "aggregate(removed_spans, 0L, (bytes, span) -> bytes + span.end - span.start)"
    )
    return deduplicated.select(
        "doc_id",
        F.octet_length(text_or_empty()).cast("long").alias("n_bytes"),
        removed_bytes.alias("n_removed"),
        F.size("removed_spans").cast("long").alias("n_spans"),
        F.sha2("kept_bytes", 256).alias("kept_sha256"),
    )


def pii_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's pattern match counts by kind, a digest of those matches, and all `spans` as `kind:start:end`."""
    docs = _read_texts(spark, source)
    detections = pii.detect_pii(
        docs, pii.train_tagger(generate_training_examples(docs))
    )
    pattern_spans = F.filter("spans", lambda span: span.by_pattern)

    def count_matches(kind: str) -> Column:
        return (
            F.size(F.filter(pattern_spans, lambda span: span.kind == kind))
            .cast("long")
            .alias(f"n_{kind}")
        )

    def format_spans(spans: Column) -> Column:
        return F.array_join(
            F.transform(
                spans, lambda span: F.concat_ws(":", span.kind, span.start, span.end)
            ),
            ",",
        )

    digest = F.sha2(format_spans(pattern_spans), 256).alias("base_sha256")
    return detections.select(
        "doc_id",
        *map(count_matches, PATTERN_KINDS),
        digest,
        format_spans(F.col("spans")).alias("spans"),
    )


def near_duplicates(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's SimHash of three-word shingles and its connected component at Hamming distance <= 2."""
    groups = simhash.find_near_duplicate_groups(
        _read_texts(spark, source), shingle_words=3, max_distance=2
    )
    return groups.withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def quality_report(spark: SparkSession, source: str) -> DataFrame:
    """Report each document's statistics, whether it is kept, and the learned rule that rejects it, if any."""
    statistics = quality.text_statistics(_read_texts(spark, source))
    rules = quality.learn_quality_rules(statistics, read_table(spark, source, "labels"))
    count_columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
    ]
    return quality.apply_quality_rules(statistics, rules).select(
        "doc_id", *count_columns, "base_failed", "kept", "rule"
    )


def bpe_round_trip(
    spark: SparkSession, source: str, tokenizer_folder: str | None = None
) -> DataFrame:
    """Report each document's token count, with digests of its token ids and of the bytes decoded from ids and offsets."""
    get_vocabulary = bpe.shared_vocabulary(
        spark, tokenizer_file(MERGE_RANKS_FILE, tokenizer_folder)
    )

    def compute_digests(texts: pa.Array) -> pa.Array:
        id_lists, offset_lists = get_vocabulary().encode(texts).flatten()
        ids, offsets = flatten_lists(id_lists)
        decoded = flatten_bytes(get_vocabulary().decode(id_lists, offset_lists))
        columns = [
            np.diff(offsets),
            _sha256(ids.astype("<u4"), offsets),
            _sha256(*decoded),
        ]
        return pa.StructArray.from_arrays(
            columns, ["n_tokens", "ids_sha256", "decoded_sha256"]
        )

    # Encode and decode in the same worker to avoid transferring token ids and offsets.
    text = F.make_valid_utf8(text_or_empty())
    summary = map_values(
        text, compute_digests, "n_tokens long, ids_sha256 string, decoded_sha256 string"
    )
    return (
        _read_texts(spark, source)
        .select("doc_id", summary.alias("summary"))
        .select("doc_id", "summary.*")
    )


def training_mixture(spark: SparkSession, source: str) -> DataFrame:
    """Return the training mixture, with one row per document for each epoch that uses it."""
    mixture = mix_sources(read_table(spark, source, "documents"), MIXTURE)
    return mixture.select("doc_id", "domain", "lang", "source", "epoch", "n_tokens")


def shuffled_shards(
    spark: SparkSession, source: str, target: str | None = None, shards: int = 16
) -> DataFrame:
    """Write the shards, then report each document's location and its assignment if one more shard were added.

    `law` is always `key`: shard assignment depends only on the id and the number of shards.
    """
    target = target or new_scratch_path(spark, "shards")
    sharding.write_shards(read_table(spark, source, "documents"), target, shards)
    return sharding.read_shards(spark, target).select(
        "doc_id",
        (F.octet_length(text_or_empty()).cast("long") + 1).alias("size"),
        F.crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        F.lit("key").alias("law"),
        "shard",
        "slot",
        sharding.assign_shard(F.col("doc_id"), shards + 1).alias("grown_shard"),
    )


def boilerplate_removal(spark: SparkSession, source: str) -> DataFrame:
    """Remove lines whose template occurs in an earlier text, and report total and removed line counts per document."""
    return line_templates.drop_template_lines(
        _read_texts(spark, source), LINE_TEMPLATE_CONFIG
    )


def nearest_neighbours(
    spark: SparkSession, source: str, k: int = 20, query_stride: int = 20
) -> DataFrame:
    """Find the top `k` neighbours by inner product for each vector whose id is a multiple of `query_stride`."""
    embeddings = read_table(spark, source, "embeddings")
    index = neighbours.build_index(embeddings)
    queries = embeddings.where(F.col("vec_id") % query_stride == 0)
    return neighbours.search(
        index, queries, k, neighbours.probes_for_recall(index, queries, k)
    )


def packed_tokens(
    spark: SparkSession,
    source: str,
    target: str | None = None,
    tokenizer_folder: str | None = None,
) -> DataFrame:
    """Write the token files, and read back each document's position, length and checksum."""
    target = target or new_scratch_path(spark, "tokens")
    token_files.write_token_files(
        _read_texts(spark, source),
        target,
        tokenizer_file(TOKENIZER_FILE, tokenizer_folder),
        end_id=0,
    )
    return token_files.read_token_files(spark, target, as_bytes=True).select(
        "doc_id",
        "start",
        F.expr("length(token_ids) DIV 4").alias("n_tokens"),
        F.crc32("token_ids").alias("ids_crc32"),
    )


def _read_texts(spark: SparkSession, source: str) -> DataFrame:
    return read_table(spark, source, "documents").select("doc_id", "text")


def _sha256(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.array(
        [sha256(values[start:end]).hexdigest() for start, end in pairwise(offsets)],
        pa.string(),
    )
