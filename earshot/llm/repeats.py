"""Exact substring deduplication, using run-length indexes over blocks of the corpus.

A *window* is a substring of the minimum match length. Its *anchor* is its minimizer, the smallest hash among
its short substrings, so equal windows have equal anchors. Consecutive windows with the same anchor form a
*fragment*. Fragments whose anchor occurs more than once are hash-partitioned into blocks by anchor, which
co-locates all copies of a window. Each block's index then identifies the first occurrence of every window.
"""

import math
from collections.abc import Callable, Iterator
from functools import partial

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    collect_set,
    count,
    count_distinct,
    length,
    lit,
    struct,
    when,
    xxhash64,
)

from earshot.functions.batches import find_runs
from earshot.llm.frames import id_column, text_column
from earshot.llm.run_length_index import Matches, RunLengthIndex
from earshot.llm.texts import (
    chunk_slices,
    expand_counts,
    encode_texts,
    concat_texts,
    merge_spans,
    mixed,
    uint64_windows,
    parts_between,
    find_true_runs,
)
from earshot.operators.skew import hash_block_column, lookup_join, apply_per_block
from earshot.session import group_limit
from earshot.sources.scratch import release, settled

MIN_WINDOW, MAX_ANCHOR_BYTES = 8, 32
MAX_FRAGMENT_WINDOWS = 128
SEGMENT_WINDOWS = 1 << 15
BLOCK_BYTES = 300_000
FRAGMENTS_PER_BATCH = 100_000

# An anchor with more distinct fragments than this is a hot key: its windows are partitioned individually.
MAX_ANCHOR_FRAGMENTS = 8_000

DOC_SCHEMA = "doc struct<doc_id: long, digest: long>"
SPANS_TYPE = pa.list_(pa.struct({"start": pa.int64(), "end": pa.int64()}))


def remove_repeats(docs: DataFrame, window: int = 100) -> DataFrame:
    """Remove every byte covered by a ``window``-byte substring that also occurs earlier in the corpus.

    Returns ``doc_id, n_bytes, removed, kept`` per row. ``removed`` holds the maximal removed spans as
    ``start, end`` byte offsets into the UTF-8 text. ``kept`` holds the remaining bytes, which may begin or
    end mid-character. "Earlier" means in a document with a smaller ``doc_id``, or at a smaller offset in the
    same text. Matches may overlap, never cross documents, and are evaluated against the original input.

    Null ids sort first, and different texts with the same id are ordered by hash. Duplicate rows are
    treated as one document, and each gets that document's result.
    """
    if window < MIN_WINDOW:
        raise ValueError(f"window must be at least {MIN_WINDOW} bytes, not {window}")
    doc_key = struct(id_column(), xxhash64(text_column()).alias("digest")).alias("doc")
    corpus = docs.select(doc_key, text_column().cast("binary").alias("bytes"))
    candidates = settled(_find_candidate_fragments(corpus, window))
    fragments = _deduplicate_fragments(corpus, candidates, window)
    n_blocks = math.ceil((fragments.agg(F.sum("size")).first()[0] or 1) / BLOCK_BYTES)
    blocks = fragments.select(
        "doc", "start", "bytes", hash_block_column(n_blocks, "route")
    )
    first_occurrences = apply_per_block(
        blocks,
        n_blocks,
        partial(_find_first_occurrences, window),
        f"{DOC_SCHEMA}, start int, end int",
    )
    ranges = candidates.select("doc", "start", "end", lit(False).alias("is_first"))
    ranges = ranges.unionByName(first_occurrences.withColumn("is_first", lit(True)))
    ranges_by_doc = settled(
        ranges.groupBy("doc").agg(
            collect_set(struct("start", "end", "is_first")).alias("ranges")
        )
    )
    release(candidates, fragments)
    schema = "doc_id long, n_bytes long, removed array<struct<start: long, end: long>>, kept binary"
    return corpus.join(ranges_by_doc, "doc", "left").mapInArrow(
        partial(_remove_repeats_in_batches, window), schema
    )


def _find_candidate_fragments(corpus: DataFrame, window: int) -> DataFrame:
    """Return fragments whose anchor occurs more than once, as ranges of window starts, without shuffling text."""
    schema = f"{DOC_SCHEMA}, start int, end int, anchor long, content int, salt int, may_repeat boolean"
    fragments = corpus.mapInArrow(partial(_emit_fragments, window), schema)
    is_shared = count("*").over(Window.partitionBy("anchor", "salt")) > 1
    flagged = fragments.withColumn("may_repeat", col("may_repeat") | is_shared)
    return flagged.where("may_repeat").drop("salt", "may_repeat")


def _deduplicate_fragments(
    corpus: DataFrame, candidates: DataFrame, window: int
) -> DataFrame:
    """Return ``route, bytes, size, doc, start`` for the earliest copy of each candidate fragment.

    Later copies can be dropped because they cannot contain the first occurrence of a window.
    """
    hot_threshold = min(MAX_ANCHOR_FRAGMENTS, group_limit(corpus.sparkSession))
    anchor_flags = candidates.groupBy("anchor").agg(
        (count_distinct("content") > hot_threshold).alias("is_hot")
    )
    flagged = lookup_join(
        candidates, settled(anchor_flags.where("is_hot")), "anchor", "left"
    )
    partition_key = when(col("is_hot").isNull(), col("anchor")).alias("route")
    ranges_by_doc = flagged.groupBy("doc").agg(
        collect_set(struct("start", "end", partition_key)).alias("wanted")
    )
    extracted = corpus.join(ranges_by_doc, "doc").mapInArrow(
        partial(_extract_fragment_bytes, window),
        f"{DOC_SCHEMA}, start int, route long, bytes binary",
    )
    # Adjacent fragments overlap, so they compress well. Once they are materialized, the shuffled texts can be freed.
    extracted = settled(extracted)
    grouped = extracted.groupBy(
        coalesce("route", xxhash64("bytes")).alias("route"), "bytes"
    )
    earliest = grouped.agg(F.min(struct("doc", "start")).alias("place"))
    fragments = settled(
        earliest.select("route", "bytes", length("bytes").alias("size"), "place.*")
    )
    release(extracted)
    return fragments


def _emit_fragments(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the location of every fragment. Within a batch, all but the first fragment per anchor are salted."""
    for batch in batches:
        texts = encode_texts(batch["bytes"])
        n_windows = np.maximum(
            pc.binary_length(batch["bytes"]).to_numpy() - window + 1, 0
        )
        rows, index_in_doc = expand_counts(-(-n_windows // SEGMENT_WINDOWS))
        offsets = index_in_doc * SEGMENT_WINDOWS
        sizes = np.minimum(n_windows[rows] - offsets, SEGMENT_WINDOWS) + window - 1
        results = []
        for first, n in zip(*find_runs(np.cumsum(sizes) // SEGMENT_WINDOWS)):
            segments = [
                texts[rows[i]][offsets[i] : offsets[i] + sizes[i]]
                for i in range(first, first + n)
            ]
            segment_idx, starts, ends, *attributes = _split_into_fragments(
                segments, window
            )
            doc_offsets = (
                np.int32(offsets[first + segment_idx] + endpoint)
                for endpoint in (starts, ends)
            )
            results.append(
                (np.int32(rows[first + segment_idx]), *doc_offsets, *attributes)
            )
        if not results:
            continue
        doc_idx, starts, ends, anchors, content_hashes, is_periodic = map(
            np.concatenate, zip(*results)
        )
        anchor_series = pd.Series(anchors)
        salts = np.where(
            anchor_series.duplicated(),
            np.arange(1, len(anchors) + 1, dtype=np.int32),
            0,
        )
        may_repeat = anchor_series.duplicated(keep=False).to_numpy() | is_periodic
        columns = {
            "start": starts,
            "end": ends,
            "anchor": anchors,
            "content": content_hashes,
            "salt": salts,
        }
        table = pa.table(
            {"doc": batch["doc"].take(doc_idx), **columns, "may_repeat": may_repeat}
        )
        yield from table.to_batches(FRAGMENTS_PER_BATCH)


def _split_into_fragments(segments: list[bytes], window: int) -> tuple[np.ndarray, ...]:
    """Split text segments into fragments.

    Returns parallel arrays with each fragment's segment index, range of window starts, anchor, content hash,
    and whether the anchor recurs within the fragment.
    """
    data, bounds = concat_texts(segments)
    anchor_bytes = min(MAX_ANCHOR_BYTES, max(MIN_WINDOW, window // 3))
    max_anchor_offset = window - anchor_bytes
    hashes = _widen_windows(mixed(uint64_windows(data)), 8, anchor_bytes, mixed)
    anchors = _widen_windows(hashes, 1, max_anchor_offset + 1, np.minimum)
    window_ends = bounds[1:] - window
    anchor_changes = np.flatnonzero(anchors[1:] != anchors[:-1]) + 1
    run_bounds = np.sort(np.concatenate([anchor_changes, bounds[:-1], window_ends]))
    run_idx, index_in_run = expand_counts(
        -(-np.diff(run_bounds) // MAX_FRAGMENT_WINDOWS)
    )
    starts = run_bounds[run_idx] + index_in_run * MAX_FRAGMENT_WINDOWS
    ends = np.minimum(starts + MAX_FRAGMENT_WINDOWS, run_bounds[run_idx + 1])
    segment_idx = np.searchsorted(bounds, starts, "right") - 1
    in_segment = starts < window_ends[segment_idx]
    starts = starts[in_segment]
    ends = ends[in_segment]
    segment_idx = segment_idx[in_segment]
    prefix_sums = np.concatenate([np.zeros(1, np.uint64), np.cumsum(hashes)])
    content_hashes = (
        prefix_sums[ends + max_anchor_offset] - prefix_sums[starts]
    ).astype(np.int32)
    recurrences = np.flatnonzero(hashes[max_anchor_offset + 1 :] == anchors[:-1]) + 1
    is_periodic = np.searchsorted(recurrences, ends) > np.searchsorted(
        recurrences, starts
    )
    segment_starts = bounds[segment_idx]
    return (
        segment_idx,
        starts - segment_starts,
        ends - segment_starts,
        anchors[starts].view(np.int64),
        content_hashes,
        is_periodic,
    )


def _widen_windows(
    values: np.ndarray,
    width: int,
    target_width: int,
    combine: Callable[..., np.ndarray],
) -> np.ndarray:
    """Extend sliding-window aggregates from ``width`` to ``target_width`` positions by repeated doubling."""
    while width < target_width:
        step = min(width, target_width - width)
        values = combine(values[:-step], values[step:])
        width = width + step
    return values


def _extract_fragment_bytes(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the bytes of the requested fragments, splitting hot ones (null ``route``) into single windows."""
    for docs in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["bytes"])
    ):
        texts, ranges = encode_texts(docs["bytes"]), docs["wanted"].flatten()
        starts, ends = (ranges.field(name).to_numpy() for name in ("start", "end"))
        is_hot = ranges.field("route").is_null().to_numpy(zero_copy_only=False)
        fragment_idx, window_offsets = expand_counts(np.where(is_hot, ends - starts, 1))
        doc_idx = pc.list_parent_indices(docs["wanted"]).to_numpy()[fragment_idx]
        starts = np.int32(starts[fragment_idx] + window_offsets)
        ends = (
            np.where(is_hot[fragment_idx], starts + 1, ends[fragment_idx]) + window - 1
        )
        substrings = [
            texts[row][start:end]
            for row, start, end in zip(doc_idx.tolist(), starts.tolist(), ends.tolist())
        ]
        columns = [
            docs["doc"].take(doc_idx),
            starts,
            ranges.field("route").take(fragment_idx),
            pa.array(substrings, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc", "start", "route", "bytes"])


def _find_first_occurrences(window: int, fragments: pa.Table) -> pa.Table:
    """Return the ranges of windows in a block that have no earlier occurrence."""
    docs = fragments["doc"].combine_chunks()
    sort_keys = pa.table(
        {
            "doc_id": docs.field("doc_id"),
            "digest": docs.field("digest"),
            "start": fragments["start"],
        }
    )
    order = pc.sort_indices(
        sort_keys,
        [(name, "ascending") for name in sort_keys.column_names],
        null_placement="at_start",
    )
    fragments = fragments.take(order)
    data, bounds = concat_texts(encode_texts(fragments["bytes"].combine_chunks()))
    is_first = np.zeros(len(data), bool)
    match_arrays = []
    for matches in RunLengthIndex(data, bounds, window).matching_statistics():
        is_first[matches.positions] = True
        match_arrays.append(np.stack(matches)[:, matches.lengths == window])
    full_matches = Matches(*np.concatenate(match_arrays, axis=1))
    positions, rows, predecessors, _ = np.stack(full_matches)[
        :, np.argsort(full_matches.rows)
    ]
    # Copies of a window occupy consecutive suffix array rows. The block is sorted in corpus order, so the
    # smallest position in each group is the first occurrence.
    group_starts, group_sizes = find_runs(rows - np.arange(len(rows)))
    earliest = np.repeat(
        np.minimum.reduceat(np.minimum(positions, predecessors), group_starts),
        group_sizes,
    )
    is_first[positions[positions != earliest]] = is_first[
        predecessors[predecessors != earliest]
    ] = False
    starts, ends = find_true_runs(is_first)
    fragment_idx = np.searchsorted(bounds, starts, "right") - 1
    shifts = fragments["start"].to_numpy()[fragment_idx] - bounds[fragment_idx]
    range_columns = {"start": np.int32(starts + shifts), "end": np.int32(ends + shifts)}
    return pa.table({"doc": fragments["doc"].take(fragment_idx), **range_columns})


def _remove_repeats_in_batches(
    window: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for docs in (
        batch[chunk] for batch in batches for chunk in chunk_slices(batch["bytes"])
    ):
        ranges = docs["ranges"].flatten()
        endpoints = np.column_stack(
            [ranges.field(name).to_numpy() for name in ("start", "end")]
        )
        bounds = np.cumsum(docs["ranges"].value_lengths().fill_null(0).to_numpy())
        removed = [
            _compute_removed_spans(doc_endpoints, window)
            for doc_endpoints in np.split(endpoints, bounds[:-1])
        ]
        kept = [
            b"".join(parts_between(text, spans))
            for text, spans in zip(encode_texts(docs["bytes"]), removed)
        ]
        sizes = pc.binary_length(docs["bytes"]).cast(pa.int64())
        columns = [
            docs["doc"].field("doc_id"),
            sizes,
            pa.array(removed, SPANS_TYPE),
            pa.array(kept, pa.binary()),
        ]
        yield pa.record_batch(columns, names=["doc_id", "n_bytes", "removed", "kept"])


def _compute_removed_spans(endpoints: np.ndarray, window: int) -> list[tuple[int, int]]:
    """Return the byte spans covered by a document's candidate windows that are not first occurrences.

    These windows fall in exactly one range, whereas first occurrences fall in two.
    """
    starts, ends = np.sort(endpoints, axis=None).reshape(-1, 2).T
    return merge_spans(
        zip(starts[starts < ends].tolist(), (ends[starts < ends] + window - 1).tolist())
    )
