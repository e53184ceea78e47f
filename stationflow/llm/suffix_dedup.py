"""Exact byte-level substring deduplication using suffix arrays over content-defined buckets.

A corpus-wide index cannot be built in one task, and indexing arbitrary partitions would miss duplicates across
them. The data is therefore partitioned by content, so that no match is lost:

1. A *window* is a substring of the minimum match length. Its *anchor* (minimizer) is its substring of a fixed shorter
   length with the smallest hash. Identical windows have the same anchor, and adjacent windows usually share one.
2. Spark counts the anchors. A window whose anchor occurs once is unique. Every other anchor is assigned a *bucket*
   (the ``home`` column) based on one of its positions, so the anchors of a duplicated passage usually share a bucket.
3. Runs of windows in the same bucket are extracted as *regions*. Identical regions are shuffled once, with a count.
4. Each bucket's regions are indexed together, and ``burrows_wheeler`` finds the duplicate windows.

A skewed anchor, one with too many occurrences, gets no bucket. Its distinct regions are processed recursively with
longer, more selective anchors. At the last level the anchor is the whole window, and identical windows in a periodic
region are also shuffled only once. Hashes are used only for partitioning; all matches are found on the actual bytes.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.llm.arrays import (
    flatten_bytes,
    merge_windows,
    group_indices,
    concat_ranges,
    run_starts,
    batch_slices,
)
from stationflow.llm.burrows_wheeler import find_repeated_positions
from stationflow.llm.frames import (
    KEY_BYTES,
    digest,
    row_key,
    text_or_empty,
    with_lookup,
)
from stationflow.llm.rolling import RollingHash
from stationflow.llm.runtime import Store, settle, workspace
from stationflow.session import ship_package, get_target_parallelism

# Hashing uses about 40x its input size in memory, so long texts are scanned in chunks.
_CHUNK_BYTES = 1 << 16
# A bucket corresponds to this many bytes of one text, so it receives at most about ``crowd`` times as many.
_BUCKET_BYTES = 1 << 14
# Scanning and indexing are fastest on arrays that fit in the CPU cache.
_SCAN_BYTES = 1 << 15
_INDEX_BYTES = 1 << 18
_BOUNDS = ("start", "end")


def remove_repeated_bytes(
    docs: DataFrame, min_length: int = 400, crowd: int = 64
) -> DataFrame:
    """Remove every substring of ``min_length`` UTF-8 bytes that occurs more than once in the corpus.

    All occurrences are removed, including overlapping ones in the same text. Matches are detected on the original
    input and never cross document boundaries. ``crowd`` is the occurrence count above which an anchor is treated
    as skewed; it does not affect the result. Adds these columns:

    - ``removed_spans``: the maximal removed spans, as zero-based, half-open byte offsets;
    - ``kept_bytes``: the remaining bytes;
    - ``kept_text``: the remaining bytes decoded as text, with U+FFFD where a removal split a character.

    Null text is treated as empty, and text shorter than ``min_length`` is left intact. Duplicate rows match each
    other, so their bytes are removed. IDs may be null or duplicated, and empty input gives an empty result.
    """
    if min(min_length, crowd) < 1:
        raise ValueError("min_length and crowd must be positive")
    ship_package(docs.sparkSession)
    text_bytes = text_or_empty().cast("binary")
    anchor_lengths = sorted(
        {max(min_length // 4, 1), min_length - min_length // 16, min_length}
    )
    with workspace(docs.sparkSession) as materialize:
        spans_df = _covered_spans(
            _split_into_chunks(docs, min_length),
            min_length,
            anchor_lengths,
            crowd,
            materialize,
        )
        doc_spans_df = settle(_spans_per_document(spans_df))
    annotated_df = with_lookup(
        docs,
        row_key(),
        doc_spans_df,
        lambda entry: {"removed_spans": F.coalesce(entry.spans, F.array())},
    )
    deduped_df = annotated_df.withColumn("kept_bytes", text_bytes).withColumn(
        "kept_bytes", _remove_spans("kept_bytes", "removed_spans")
    )
    return deduped_df.withColumn(
        "kept_text", F.make_valid_utf8(F.col("kept_bytes").cast("string"))
    )


def _split_into_chunks(docs: DataFrame, length: int) -> DataFrame:
    """Split texts into bounded, overlapping chunks keyed by row key and offset. Each window is in exactly one chunk."""
    texts_df = docs.select(
        row_key().alias("key"), text_or_empty().cast("binary").alias("data")
    )

    def build_chunk(offset: Column) -> Column:
        chunk_id = F.concat("key", offset.cast("string").cast("binary"))
        data = F.col("data").substr(offset + 1, F.lit(_CHUNK_BYTES + length - 1))
        return F.struct(
            chunk_id.alias("piece"),
            data.alias("data"),
            F.lit(1).cast("long").alias("copies"),
        )

    return texts_df.select(
        F.inline(
            F.transform(
                F.sequence(F.lit(0), F.length("data"), F.lit(_CHUNK_BYTES)), build_chunk
            )
        )
    )


def _spans_per_document(spans_df: DataFrame) -> DataFrame:
    chunk_offset = F.substr("piece", F.lit(KEY_BYTES + 1)).cast("string").cast("int")
    span = F.struct(
        *((chunk_offset + F.col(name)).alias(name) for name in ("start", "end"))
    )
    doc_spans = spans_df.groupBy(F.substring("piece", 1, KEY_BYTES).alias("key"))
    doc_spans = doc_spans.agg(F.sort_array(F.collect_set(span)).alias("spans"))
    return doc_spans.withColumn("spans", _merge_spans(F.col("spans"), _have_gap))


def _spans_per_chunk(spans_df: DataFrame) -> DataFrame:
    """Merge each chunk's spans. Sorting starts and ends independently preserves coverage and avoids nested spans."""
    bounds_df = spans_df.groupBy("piece").agg(
        *(F.sort_array(F.collect_list(name)).alias(name) for name in _BOUNDS)
    )
    return bounds_df.select(
        "piece", _merge_spans(F.arrays_zip(*_BOUNDS), _have_gap).alias("spans")
    )


def _have_gap(span: Column, after: Column) -> Column:
    return after.start > span.end


def _covered_spans(
    chunks_df: DataFrame,
    length: int,
    anchor_lengths: Sequence[int],
    crowd: int,
    materialize: Store,
) -> DataFrame:
    """Return ``(piece, start, end)`` spans that together cover the duplicate windows in ``chunks_df``."""
    anchor_length, *remaining_lengths = anchor_lengths
    scan_anchors = partial(_anchor_runs, length=length, anchor_length=anchor_length)
    eligible_df = chunks_df.filter(F.length("data") >= length).select(
        "piece", "data", "copies"
    )
    scanned_df = materialize(
        eligible_df.mapInArrow(
            scan_anchors,
            "piece binary, start int, end int, anchor long, recurs boolean",
        )
    )
    runs_df = scanned_df.filter(F.col("anchor").isNotNull())

    bucket_id = F.min(F.xxhash64("piece", F.floor(F.col("start") / _BUCKET_BYTES)))
    # No skew limit once the anchor is the whole window: a bucket's regions are parts of one text, so few are distinct.
    bucket_id = (
        F.when(F.count("*") <= crowd, bucket_id) if remaining_lengths else bucket_id
    )
    is_repeated = (F.count("*") > 1) | F.bool_or("recurs")
    buckets_df = materialize(
        runs_df.groupBy("anchor")
        .agg(bucket_id.alias("home"), is_repeated.alias("shared"))
        .filter("shared")
        .drop("shared")
    )
    regions_df = materialize(
        _extract_regions(chunks_df, runs_df.join(buckets_df, "anchor"), length)
    )

    distinct_df = regions_df.groupBy("piece", "home").agg(
        F.first("data").alias("data"), F.sum("copies").alias("copies")
    )
    bucketed_df = distinct_df.filter(F.col("home").isNotNull()).repartition(
        get_target_parallelism(chunks_df.sparkSession), "home"
    )
    index_partition = partial(_index_buckets, length=length)
    region_spans_df = bucketed_df.sortWithinPartitions("home").mapInArrow(
        index_partition, "piece binary, start int, end int"
    )
    if remaining_lengths and not buckets_df.filter(F.col("home").isNull()).isEmpty():
        skewed_df = materialize(distinct_df.filter(F.col("home").isNull()))
        region_spans_df = region_spans_df.unionByName(
            _covered_spans(skewed_df, length, remaining_lengths, crowd, materialize)
        )
    shifted_bounds = [
        (F.col("offset") + F.col(name)).alias(name) for name in ("start", "end")
    ]
    # Merge spans before the join, or every overlapping span from deeper levels fans out to each occurrence of a region.
    joined_df = regions_df.join(_spans_per_chunk(region_spans_df), "piece").select(
        "parent", "offset", F.inline("spans")
    )
    spans_df = joined_df.select(F.col("parent").alias("piece"), *shifted_bounds)
    return (
        spans_df
        if remaining_lengths
        else spans_df.unionByName(
            scanned_df.filter(F.col("anchor").isNull()).select("piece", *_BOUNDS)
        )
    )


def _extract_regions(
    chunks_df: DataFrame, runs_df: DataFrame, length: int
) -> DataFrame:
    """Extract the bytes of each maximal range of consecutive windows in the same bucket.

    Runs without a bucket are not merged, so those within a common passage stay identical regardless of its context.
    """

    def is_boundary(run: Column, after: Column) -> Column:
        return ~F.coalesce(
            (after.home == run.home) & (after.start == run.end - length + 1),
            F.lit(False),
        )

    run = F.struct("start", "end", "home")
    chunk_runs_df = runs_df.groupBy("piece").agg(
        F.sort_array(F.collect_set(run)).alias("runs")
    )
    joined_df = chunks_df.select("piece", "data", "copies").join(chunk_runs_df, "piece")

    def build_region(merged_run: Column) -> Column:
        data = F.col("data").substr(
            merged_run.start + 1, merged_run.end - merged_run.start
        )
        return F.struct(
            merged_run.start.alias("offset"),
            merged_run.home.alias("home"),
            data.alias("data"),
        )

    exploded_regions = F.inline(
        F.transform(_merge_spans(F.col("runs"), is_boundary), build_region)
    )
    regions_df = joined_df.select(
        F.col("piece").alias("parent"), "copies", exploded_regions
    )
    bucket_id = F.coalesce(F.col("home").cast("string"), F.lit(""))
    return regions_df.withColumn(
        "piece", digest(bucket_id, F.col("data").cast("string"))
    )


def _merge_spans(
    spans: Column, is_boundary: Callable[[Column, Column], Column]
) -> Column:
    """Merge consecutive spans in a sorted array, except where ``is_boundary`` is true for a span and the next."""
    first_spans = F.filter(
        spans, lambda span, i: (i == 0) | is_boundary(F.get(spans, i - 1), span)
    )
    last_spans = F.filter(
        spans,
        lambda span, i: (i == F.size(spans) - 1)
        | is_boundary(span, F.get(spans, i + 1)),
    )
    return F.zip_with(
        first_spans, last_spans, lambda first, last: first.withField("end", last.end)
    )


def _remove_spans(data_col: str, spans_col: str) -> Column:
    """Return the bytes of ``data_col`` outside the spans in ``spans_col``, which must be sorted and disjoint."""
    starts = F.array_prepend(F.col(spans_col).end, 0)
    ends = F.array_append(F.col(spans_col).start, F.length(data_col))
    gaps = F.zip_with(
        starts,
        ends,
        lambda start, end: F.col(data_col)
        .substr(start + 1, end - start)
        .cast("string"),
    )
    return F.array_join(gaps, "").cast("binary")


def _anchor_runs(
    batches: Iterator[pa.RecordBatch], length: int, anchor_length: int
) -> Iterator[pa.RecordBatch]:
    """Emit one row per run of consecutive windows with the same anchor, along with the run's byte range.

    ``recurs`` flags a run that must be indexed even if no other run shares its anchor: it contains the anchor twice,
    or its chunk represents multiple copies. A row with a null anchor covers windows duplicated within their chunk.
    """
    for batch in batches:
        run_batches = [
            _scan_anchor_runs(batch[row_slice], length, anchor_length)
            for row_slice in batch_slices(batch["data"], _SCAN_BYTES)
        ]
        if run_batches:
            yield pa.concat_batches(run_batches)


def _scan_anchor_runs(
    chunks: pa.RecordBatch, length: int, anchor_length: int
) -> pa.RecordBatch:
    data, offsets = flatten_bytes(chunks["data"])
    hashes = RollingHash(data).windows(anchor_length).view(np.int64)
    anchors = _sliding_minimum(hashes, length - anchor_length + 1)
    start_limits = offsets[1:] - length + 1
    split_points = [
        run_starts(anchors),
        offsets[:-1],
        start_limits,
        np.arange(0, start_limits[-1], _BUCKET_BYTES),
    ]
    bounds = np.unique(np.concatenate(split_points))
    chunk_indices = np.searchsorted(offsets, bounds[:-1], "right") - 1
    is_in_bounds = bounds[:-1] < start_limits[chunk_indices]
    starts = bounds[:-1][is_in_bounds]
    stops = bounds[1:][is_in_bounds]
    chunk_indices = chunk_indices[is_in_bounds]
    # Positions where the anchor slides out but the next window has the same anchor, so it must occur again.
    repeat_positions = np.flatnonzero(
        (hashes[: len(anchors) - 1] == anchors[1:]) & (anchors[:-1] == anchors[1:])
    )
    has_repeated_anchor = np.searchsorted(
        repeat_positions, stops - 1
    ) > np.searchsorted(repeat_positions, starts)
    runs = pa.record_batch(
        {
            "piece": chunks["piece"].take(chunk_indices),
            "start": (starts - offsets[chunk_indices]).astype(np.int32),
            "end": (stops - offsets[chunk_indices] + length - 1).astype(np.int32),
            "anchor": anchors[starts],
            "recurs": has_repeated_anchor
            | (chunks["copies"].to_numpy()[chunk_indices] > 1),
        }
    )
    return (
        _deduplicate_runs(runs, data, starts, chunk_indices, length)
        if anchor_length == length
        else runs
    )


def _deduplicate_runs(
    runs: pa.RecordBatch,
    data: np.ndarray,
    starts: np.ndarray,
    chunk_indices: np.ndarray,
    length: int,
) -> pa.RecordBatch:
    """Deduplicate each chunk's single-window runs, keeping the first, and add null-anchor spans for all occurrences."""
    offsets, ends, anchors = (runs[name].to_numpy() for name in (*_BOUNDS, "anchor"))
    single_window_runs = np.flatnonzero(ends - offsets == length)
    sorted_indices = single_window_runs[
        np.lexsort((anchors[single_window_runs], chunk_indices[single_window_runs]))
    ]
    pairs = np.stack([sorted_indices[:-1], sorted_indices[1:]])
    pairs = pairs[:, np.equal(*chunk_indices[pairs]) & np.equal(*anchors[pairs])]
    # Compare the windows one slice at a time to keep memory usage close to that of hashing.
    for window_slice in np.array_split(
        sliding_window_view(data, length), length // 32 + 1, axis=1
    ):
        pairs = pairs[:, np.equal(*window_slice[starts[pairs]]).all(axis=1)]
    if not pairs.size:
        return runs
    duplicate_indices = np.unique(pairs)
    breaks = np.flatnonzero(
        (np.diff(starts[duplicate_indices]) > 1)
        | (np.diff(chunk_indices[duplicate_indices]) > 0)
    )
    first_indices = duplicate_indices[np.append(0, breaks + 1)]
    last_indices = duplicate_indices[np.append(breaks, -1)]
    spans = runs.take(first_indices)
    columns = [
        spans["piece"],
        spans["start"],
        pa.array(ends[last_indices]),
        pa.nulls(len(spans), pa.int64()),
        spans["recurs"],
    ]
    deduped_runs = runs.take(np.delete(np.arange(len(runs)), pairs[1]))
    return pa.concat_batches(
        [deduped_runs, pa.record_batch(columns, schema=runs.schema)]
    )


def _sliding_minimum(values: np.ndarray, window_size: int) -> np.ndarray:
    current_size = 1
    while current_size < window_size:
        step = min(current_size, window_size - current_size)
        values = np.minimum(values[:-step], values[step:])
        current_size += step
    return values


def _index_buckets(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    """Index regions in blocks of complete buckets and yield duplicate spans. Input must be sorted by ``home``."""
    block, block_bytes = [], 0
    for batch in batches:
        for row_slice in batch_slices(batch["data"]):
            for region in batch[row_slice].to_pylist():
                if block_bytes >= _INDEX_BYTES and region["home"] != block[-1]["home"]:
                    yield _index(pa.RecordBatch.from_pylist(block), length)
                    block, block_bytes = [], 0
                block.append(region)
                block_bytes += len(region["data"])
    if block:
        yield _index(pa.RecordBatch.from_pylist(block), length)


def _index(regions: pa.RecordBatch, length: int) -> pa.RecordBatch:
    data, offsets = flatten_bytes(regions["data"])
    window_counts = np.diff(offsets) - length + 1
    window_starts = concat_ranges(offsets[:-1], window_counts)
    region_indices = group_indices(window_counts)
    is_duplicate = (
        find_repeated_positions(data, offsets, length)[window_starts]
        | (regions["copies"].to_numpy() > 1)[region_indices]
    )
    starts, ends, region_indices = merge_windows(
        window_starts[is_duplicate], length, region_indices[is_duplicate]
    )
    bounds = {
        "start": starts - offsets[region_indices],
        "end": ends - offsets[region_indices],
    }
    columns = {name: values.astype(np.int32) for name, values in bounds.items()}
    return pa.record_batch({"piece": regions["piece"].take(region_indices), **columns})
