"""Exact substring deduplication with a sharded suffix array.

Only suffixes that share a full window of bytes need to be sorted together. These have the same
anchor (see `anchors`), so suffixes are partitioned by anchor, each with its leading window of text:

1. Count the anchors. A suffix with a unique anchor has no duplicate and is excluded from the shuffle.
2. Extract the text segments for the remaining anchors. Identical segments are deduplicated before the
   shuffle, and anchors that are still skewed are split using longer anchors to keep shards small.
3. Sort each shard's suffixes with the difference-cover algorithm, and compare adjacent prefixes. In a
   group of identical windows, all but the first occurrence are duplicates.
4. Merge each document's duplicate windows into spans, and remove them.

Hashes are used only for partitioning. Equality is always checked on the bytes.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tallyhouse.llm.anchors import MAX_WINDOWS_PER_RUN, AnchoredRuns, iter_anchored_runs
from tallyhouse.llm.batches import (
    run_start_mask,
    flatten_bytes,
    to_list_array,
    map_batches,
    map_values,
    concat_ranges,
    iter_slices,
)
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
from tallyhouse.llm.suffix_array import (
    MAX_LENGTH,
    same_prefix_as_previous,
    build_suffix_array,
)
from tallyhouse.operators.combining import join_lookup, union_all

_RUNS_SCHEMA = "array<struct<anchor: long, start: int, windows: int, recurs: boolean>>"
_SHARD_BYTES = 1 << 16
_MAX_WINDOW_BYTES = 1_000


def remove_repeated_passages(
    docs: DataFrame, window: int = 100, crowded_from: int = 1_000
) -> DataFrame:
    """Remove every byte covered by a `window`-byte substring that also starts earlier in the corpus.

    Corpus order is by document id, then byte offset. Texts are compared as UTF-8 bytes. Matches may
    overlap but never cross documents, and all are evaluated against the original input.

    Adds `removed_spans`, the maximal removed ranges with their `start` and exclusive `end`, and
    `kept_bytes`, which may contain partial characters. Null text is treated as empty. Null ids sort
    last, different texts with the same id are ordered by hash, and rows with the same id and text
    get the same result. Other columns pass through, unless they share a name with an output column.

    Args:
        window: minimum match length, up to 1,000 bytes.
        crowded_from: skew threshold, the number of distinct segments at which an anchor is split.
            Affects performance only, not the result.
    """
    if (
        not 0 < window <= _MAX_WINDOW_BYTES
        or crowded_from * (window + MAX_WINDOWS_PER_RUN) + 2 * _SHARD_BYTES > MAX_LENGTH
    ):
        raise ValueError(
            "the window must be 1 to 1,000 bytes, and an anchor's stretches must fit in one shard"
        )
    initial_length, *longer_lengths = sorted(
        {max(1, window * thirds // 3) for thirds in (1, 2, 3)}
    )

    spark = docs.sparkSession
    texts = docs.select(*key_columns(), text_or_empty().cast("binary").alias("bytes"))
    candidates = materialize_with_cleanup(
        spark,
        lambda: _runs_with_shared_anchors(texts, window, initial_length),
        "suspect-runs",
    )
    segments = _deduplicate_segments(
        texts.join(candidates, DOC_KEY).withColumn("start", F.lit(0)), window
    )

    unskewed = []
    for anchor_length in longer_lengths:
        skewed_anchors = (
            segments.groupBy("anchor")
            .count()
            .where(F.col("count") >= crowded_from)
            .select("anchor")
        )
        skewed_anchors = stored(skewed_anchors, "crowded-anchors")
        if skewed_anchors.isEmpty():
            break
        unskewed.append(join_lookup(segments, skewed_anchors, ["anchor"], "left_anti"))
        skewed_segments = join_lookup(segments, skewed_anchors, ["anchor"], "left_semi")
        segments = _deduplicate_segments(
            skewed_segments.withColumn(
                "runs", _anchored_runs_column(window, anchor_length)
            ),
            window,
        )

    # Sorting costs far more per byte than reading, so set the partition count explicitly instead of relying on data size.
    num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    shards = (
        union_all([*unskewed, segments])
        .repartition(num_partitions, "anchor")
        .sortWithinPartitions("anchor", *DOC_KEY, "start")
    )
    first_occurrences = map_batches(
        shards,
        partial(_find_first_occurrences, window=window),
        "id_key long, text_key long, edges array<int>",
    )

    edges = F.flatten(
        F.transform("runs", lambda run: F.array(run.start, run.start + run.windows))
    )
    all_edges = first_occurrences.unionByName(
        candidates.select(*DOC_KEY, edges.alias("edges"))
    )
    edges_by_doc = all_edges.groupBy(DOC_KEY).agg(
        F.sort_array(F.flatten(F.collect_list("edges"))).alias("edges")
    )
    spans = edges_by_doc.select(
        *DOC_KEY,
        let(F.col("edges"), partial(_spans_to_remove, window=window)).alias("spans"),
    )

    rows = nest_rows(docs).join(
        disable_broadcast(stored(spans, "removed-spans").where("size(spans) > 0")),
        DOC_KEY,
        "left",
    )
    text = F.coalesce(F.col("row.text").cast("string"), F.lit("")).cast("binary")
    kept_bytes = F.when(F.isnull("spans"), text).otherwise(
        let(text, partial(_text_outside_spans, spans=F.col("spans")))
    )
    return unnest_rows(
        rows, removed_spans=F.coalesce("spans", F.array()), kept_bytes=kept_bytes
    )


def _anchored_runs_column(window: int, anchor_length: int) -> Column:
    """Compute the anchored runs of the `bytes` column."""

    def compute_runs(texts: pa.Array) -> pa.Array:
        empty = AnchoredRuns(*np.zeros((4, 0), np.int64), np.zeros(0, bool))
        runs = AnchoredRuns(
            *map(
                np.concatenate,
                zip(
                    empty,
                    *iter_anchored_runs(*flatten_bytes(texts), window, anchor_length),
                ),
            )
        )
        fields = [
            runs.anchor,
            runs.start.astype(np.int32),
            runs.windows.astype(np.int32),
            runs.recurs,
        ]
        structs = pa.StructArray.from_arrays(
            fields, ["anchor", "start", "windows", "recurs"]
        )
        return to_list_array(
            structs, np.searchsorted(runs.text, np.arange(len(texts) + 1))
        )

    return map_values(F.col("bytes"), compute_runs, _RUNS_SCHEMA)


def _runs_with_shared_anchors(
    texts: DataFrame, window: int, anchor_length: int
) -> DataFrame:
    """Return each document's candidate `runs`: those whose anchor occurs more than once in the corpus."""
    runs = stored(
        texts.select(*DOC_KEY, F.inline(_anchored_runs_column(window, anchor_length))),
        "anchors",
    )
    shared_anchors = (
        runs.groupBy("anchor")
        .agg(F.expr("sum(1 + int(recurs)) AS uses"))
        .where("uses > 1")
    )
    candidates = join_lookup(
        runs,
        stored(shared_anchors, "shared-anchors"),
        ["anchor"],
        "left_semi",
        row_counts="uses",
    )
    return candidates.groupBy(DOC_KEY).agg(
        F.collect_set(F.struct("anchor", "start", "windows")).alias("runs")
    )


def _deduplicate_segments(texts: DataFrame, window: int) -> DataFrame:
    """Return the distinct `bytes` segments covered by `runs`, each with its anchor and earliest position."""

    def extract_segments(text: Column) -> Column:
        def build_segment(run: Column) -> Column:
            content = F.substring(text, run.start + 1, run.windows + (window - 1))
            position = F.struct(*DOC_KEY, (F.col("start") + run.start).alias("start"))
            return F.struct(
                run.anchor.alias("anchor"),
                content.alias("bytes"),
                position.alias("place"),
            )

        return F.transform("runs", build_segment)

    segments = texts.select(F.inline(let(F.col("bytes"), extract_segments)))
    first_occurrences = segments.groupBy("anchor", "bytes").agg(
        F.min("place").alias("place")
    )
    return stored(first_occurrences.select("anchor", "bytes", "place.*"), "stretches")


def _rebatch_by_anchor(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Regroup sorted segments into small batches without splitting an anchor across batches."""
    pending = []
    for batch in batches:
        for row_slice in iter_slices(batch["bytes"], _SHARD_BYTES):
            combined = pa.concat_batches([*pending, batch[row_slice]])
            last_anchor_start = int(
                np.flatnonzero(run_start_mask(combined["anchor"].to_numpy()))[-1]
            )
            if last_anchor_start:
                yield combined[:last_anchor_start]
            pending = [combined[last_anchor_start:]]
    yield from pending


def _find_first_occurrences(
    batches: Iterator[pa.RecordBatch], window: int
) -> Iterator[pa.RecordBatch]:
    """Yield, for each segment, the range boundaries (`edges`) of windows with no earlier occurrence."""
    for shard in _rebatch_by_anchor(batches):
        data, offsets = flatten_bytes(shard["bytes"])
        has_full_window = np.zeros(len(data), bool)
        has_full_window[concat_ranges(offsets[:-1], np.diff(offsets) - window + 1)] = (
            True
        )

        suffixes = build_suffix_array(data.astype(np.int64) + 1)
        suffixes = suffixes[has_full_window[suffixes]]
        group_starts = np.flatnonzero(~same_prefix_as_previous(data, suffixes, window))
        # An anchor's segments are sorted in corpus order, so a group's minimum position is its first occurrence.
        first_positions = np.sort(np.minimum.reduceat(suffixes, group_starts))

        segment_ids = np.searchsorted(offsets, first_positions, "right") - 1
        run_starts = np.flatnonzero(
            run_start_mask(first_positions - np.arange(len(first_positions)))
            | run_start_mask(segment_ids)
        )
        segment_ids = segment_ids[run_starts]
        starts = (
            first_positions[run_starts]
            - offsets[segment_ids]
            + shard["start"].to_numpy()[segment_ids]
        )
        edges = np.column_stack(
            [starts, starts + np.diff(run_starts, append=len(first_positions))]
        ).astype(np.int32)
        edge_lists = to_list_array(
            edges.ravel(), 2 * np.searchsorted(segment_ids, np.arange(len(shard) + 1))
        )
        yield shard.select(DOC_KEY).append_column("edges", edge_lists)


def _spans_to_remove(edges: Column, window: int) -> Column:
    """Return the merged byte spans covered by duplicate windows.

    `edges` holds the sorted boundaries of candidate ranges and first-occurrence ranges. First occurrences
    are contained in candidate ranges, so pairing consecutive boundaries gives the duplicate ranges.
    """

    def merge_spans(spans: Column) -> Column:
        def has_gap_before(index: Column) -> Column:
            return F.coalesce(
                F.get(spans, index).start > F.get(spans, index - 1).end, F.lit(True)
            )

        first_spans = F.filter(spans, lambda _, index: has_gap_before(index))
        last_spans = F.filter(spans, lambda _, index: has_gap_before(index + 1))
        return F.zip_with(
            first_spans,
            last_spans,
            lambda first, last: _span_struct(first.start, last.end),
        )

    pair_indices = F.filter(
        F.sequence(F.lit(0), F.size(edges) - 2, F.lit(2)),
        lambda i: edges[i] < edges[i + 1],
    )
    return let(
        F.transform(
            pair_indices, lambda i: _span_struct(edges[i], edges[i + 1] + (window - 1))
        ),
        merge_spans,
    )


def _span_struct(start: Column, end: Column) -> Column:
    return F.struct(start.alias("start"), end.alias("end"))


def _text_outside_spans(text: Column, spans: Column) -> Column:
    def slice_text(start: Column, end: Column) -> Column:
        return F.substring(text, start + 1, end - start).cast("string")

    gaps = F.zip_with(
        F.array_prepend(spans.end, 0),
        F.array_append(spans.start, F.length(text)),
        slice_text,
    )
    return F.concat_ws("", gaps).cast("binary")
