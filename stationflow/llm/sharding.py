"""Byte-balanced sharding with histogram sort: find splitters from key histograms, then shuffle each row once.

Based on Kale and Krishnan, "A comparison based parallel sorting algorithm", 1993.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.llm.arrays import lengths_to_offsets
from stationflow.llm.frames import text_or_empty, unused_name, with_computed_columns
from stationflow.llm.runtime import workspace
from stationflow.session import checkpoint_dataframe, get_target_parallelism

# A sort key is the text hash followed by this many bits of the ID hash, a salt that lets duplicates be split.
_ID_BITS = 16
_KEY_LIMIT = 1 << 62
_PROBES_PER_SPLITTER = 32


@dataclass(frozen=True)
class Splitters:
    """Ascending partition boundaries, from 0 to above the maximum key, with exact byte and row counts below each.

    ``tied_texts`` holds the hashes of texts that could not be split at a boundary because their rows there share a key.
    """

    keys: np.ndarray
    bytes_below: np.ndarray
    rows_below: np.ndarray
    tied_texts: np.ndarray
    rounds: int


def assign_shards(
    docs: DataFrame, n_shards: int, tolerance: float = 0.001, whole_groups: float = 0.1
) -> DataFrame:
    """Sort documents by text hash, which mixes sources, and range-partition them into shards.

    Each boundary is within ``tolerance`` of its target, or else at the nearest valid position. Duplicate texts
    are adjacent and stay in one shard unless their total size exceeds ``whole_groups``. Both parameters are fractions
    of the target shard size. A shard can span several tasks, and the output rows are sorted. Adds these columns:

    - ``size``: the text's length in UTF-8 bytes plus 1 for a separator, so 1 for null or empty text;
    - ``shard`` and ``slot``: the zero-based shard index and the contiguous, zero-based row index within the shard.

    Duplicate rows each get a slot, and IDs may be null. A group that cannot be split by ID is split by row
    number. Shards can be empty if there are few documents or a very large one, and empty input gives an empty
    result. ``docs`` is scanned more than once and must not change between scans.
    """
    if n_shards < 1:
        raise ValueError("n_shards must be positive")
    parts_per_shard = math.ceil(get_target_parallelism(docs.sparkSession) / n_shards)
    n_partitions = n_shards * parts_per_shard
    row_bytes = F.octet_length(text_or_empty()).cast("long") + 1
    # Boundaries within a shard only balance the load, so they may be off by a quarter of a partition.
    tolerances = np.where(
        np.arange(1, n_partitions) % parts_per_shard,
        0.25 / n_partitions,
        tolerance / n_shards,
    )
    key_col, partition_col, first_slot_col = (
        unused_name(docs, name) for name in ("key", "part", "first_slot")
    )

    def compute_splitters(df: DataFrame) -> Splitters:
        with workspace(docs.sparkSession) as materialize:
            keys_df = materialize(
                df.select(F.col(key_col).alias("key"), row_bytes.alias("size"))
            )
            return find_splitters(keys_df, tolerances, whole_groups / n_shards)

    keyed_df = docs.withColumn(key_col, _sort_key(F.col("doc_id")))
    splitters = compute_splitters(keyed_df)
    if len(splitters.tied_texts):
        keyed_df = _break_key_ties(keyed_df, key_col, splitters.tied_texts)
        splitters = compute_splitters(keyed_df)

    def assign_partitions(keys: pa.Array) -> list[np.ndarray]:
        part_ids = np.searchsorted(splitters.keys[1:], keys.to_numpy(), "right").astype(
            np.int32
        )
        return [
            part_ids,
            splitters.rows_below[part_ids]
            - splitters.rows_below[part_ids - part_ids % parts_per_shard],
        ]

    assigned_df = with_computed_columns(
        keyed_df,
        F.col(key_col),
        f"{partition_col} int, {first_slot_col} long",
        assign_partitions,
    )
    row_number = F.row_number().over(
        Window.partitionBy(partition_col).orderBy(key_col, "doc_id", "text")
    )
    shard_id = F.floor(F.col(partition_col) / parts_per_shard).cast("int")
    columns = {
        "size": row_bytes,
        "shard": shard_id,
        "slot": F.col(first_slot_col) + row_number - 1,
    }
    return (
        assigned_df.repartitionById(n_partitions, F.col(partition_col))
        .withColumns(columns)
        .drop(key_col, partition_col, first_slot_col)
    )


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write a new Parquet dataset partitioned by ``shard``. Reading a shard's files in name order gives slot order."""
    sharded_df.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(
        path
    )


def find_splitters(
    keys_df: DataFrame, tolerances: np.ndarray, whole_groups: float
) -> Splitters:
    """Find one splitter per tolerance to divide ``(key, size)`` rows into partitions of equal total size.

    ``tolerances`` and ``whole_groups`` are fractions of the total size. Each round builds a global histogram of
    the bytes between probes. If no probe is close enough to a target boundary, the bin containing that target
    is refined with new probes. Only per-bin aggregates are collected to the driver, never the full set of keys.
    """
    quantiles = np.arange(1, len(tolerances) + 1) / (len(tolerances) + 1)
    probes = _evenly_spaced_probes(
        0, _KEY_LIMIT - 1, _PROBES_PER_SPLITTER * (len(tolerances) + 1)
    )
    skewed_hashes = np.empty(0, np.int64)
    for n_rounds in count(1):
        bin_bytes, bin_rows, min_keys, max_keys = _histogram(keys_df, probes)
        bounds = np.append(min_keys, _KEY_LIMIT)
        bytes_below = lengths_to_offsets(bin_bytes)
        if not len(bin_bytes):
            return Splitters(
                *np.zeros((3, len(tolerances) + 2), np.int64), skewed_hashes, n_rounds
            )
        total_bytes = bytes_below[-1]
        targets = quantiles * bytes_below[-1]
        target_bins = np.searchsorted(bytes_below, targets, "right") - 1
        nearest_edges = target_bins + (
            bytes_below[target_bins + 1] - targets < targets - bytes_below[target_bins]
        )
        text_hashes = min_keys >> _ID_BITS
        has_one_text = text_hashes == max_keys >> _ID_BITS
        skewed_hashes = np.union1d(
            skewed_hashes,
            text_hashes[has_one_text & (bin_bytes > whole_groups * total_bytes)],
        )
        is_skewed = np.isin(text_hashes, skewed_hashes)
        is_splittable = ~has_one_text | ((min_keys < max_keys) & is_skewed)
        unresolved_bins = np.unique(
            target_bins[
                np.abs(bytes_below[nearest_edges] - targets) > tolerances * total_bytes
            ]
        )
        bins_to_refine = unresolved_bins[is_splittable[unresolved_bins]]
        if not len(bins_to_refine):
            split_indices = np.concatenate([[0], nearest_edges, [len(bin_bytes)]])
            tied_hashes = np.unique(
                text_hashes[
                    unresolved_bins[
                        is_skewed[unresolved_bins] & (bin_rows[unresolved_bins] > 1)
                    ]
                ]
            )
            return Splitters(
                np.append(0, bounds[split_indices[1:]]),
                bytes_below[split_indices],
                lengths_to_offsets(bin_rows)[split_indices],
                tied_hashes,
                n_rounds,
            )
        new_probes = [
            _evenly_spaced_probes(
                int(min_keys[i]), int(max_keys[i]), _PROBES_PER_SPLITTER
            )
            for i in bins_to_refine
        ]
        probes = np.unique(
            np.concatenate([bounds[target_bins], bounds[target_bins + 1], *new_probes])
        )


def _sort_key(row_id: Column) -> Column:
    text_hash_bits = F.shiftleft(
        F.shiftrightunsigned(F.xxhash64(text_or_empty()), _ID_BITS + 2), _ID_BITS
    )
    return text_hash_bits + F.pmod(F.xxhash64(row_id), 1 << _ID_BITS)


def _break_key_ties(
    keyed_df: DataFrame, key_col: str, text_hashes: np.ndarray
) -> DataFrame:
    """Salt the given texts' keys by row number, and checkpoint those rows because a task retry may renumber them."""
    is_tied = F.shiftright(key_col, _ID_BITS).isin(text_hashes.tolist())
    salted_df = keyed_df.filter(is_tied).withColumn(
        key_col, _sort_key(F.monotonically_increasing_id())
    )
    return keyed_df.filter(~is_tied).union(checkpoint_dataframe(salted_df))


def _evenly_spaced_probes(low: int, high: int, n_probes: int) -> np.ndarray:
    """Return evenly spaced probes in ``(low, high]``, aligned to text hash boundaries unless both keys share a hash."""
    shift = _ID_BITS if low >> _ID_BITS < high >> _ID_BITS else 0
    low, high = low >> shift, high >> shift
    return np.unique(
        [high - (high - low) * step // n_probes << shift for step in range(n_probes)]
    )


def _histogram(keys_df: DataFrame, probes: np.ndarray) -> list[np.ndarray]:
    """Return the byte count, row count, minimum key and maximum key of each non-empty bin between probes, in order."""
    binned_df = with_computed_columns(
        keys_df,
        F.col("key"),
        "cell long",
        lambda batch: [np.searchsorted(probes, batch, "right")],
    )
    bin_stats = (
        binned_df.groupBy("cell")
        .agg(F.sum("size"), F.count("*"), F.min("key"), F.max("key"))
        .toArrow()
    )
    return [column.to_numpy() for column in bin_stats.sort_by("cell").columns[1:]]
