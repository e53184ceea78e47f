"""Count fingerprints across a corpus and map the counts back to the documents that contain them.

A corpus has about as many word windows as words. With one Spark row per window, aggregating and joining back
would shuffle many times the size of the text. Instead, documents are partitioned into blocks and fingerprints
into buckets:

1. Each block emits one packed row per bucket, containing its distinct fingerprints and their partial counts.
2. Each bucket sums the partial counts and returns only the totals for each packed row, in the same order.
3. Each block is cogrouped with its totals and recomputes its fingerprints to look up their global counts.

This shuffles about nine bytes per fingerprint, with no document IDs or positions. A fingerprint that occurs in
every document is sent to its bucket once per block. Duplicate texts are distributed by document ID, or by
checkpointed row IDs when more than a block's worth also share a document ID. Every step depends only on the
contents of its group, so task retries are deterministic.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from typing import Protocol

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.llm.arrays import (
    group_sums,
    group_indices,
    pack_arrays,
    run_starts,
    unpack_arrays,
)
from stationflow.session import (
    checkpoint_dataframe,
    hint_join_by_size,
    ship_package,
    get_target_parallelism,
)

BLOCKS_PER_TASK = 16

# Processing a block requires about twenty times its size in worker memory.
_SMALLEST_BLOCK = 4 << 20
_LARGEST_BLOCK = 32 << 20
_TEXT_BYTES_PER_SHUFFLE_ROW = 256


class Block(Protocol):
    """Interface that an operator implements to process one block of documents."""

    fingerprints: tuple[np.ndarray, np.ndarray]
    """Two independent hashes per item: one for comparison and one for bucket assignment.

    Items are only compared within a bucket, so the per-item collision probability stays near 2**-44
    regardless of corpus size.
    """

    def finish(self, counts: np.ndarray) -> pa.Table:
        """Return the block's result, given the global count of each fingerprint."""


def count_fingerprints(
    docs: DataFrame,
    block_factory: Callable[[pa.Table], Block],
    schema: StructType | str,
    block_bytes: int | None = None,
    hash_type: type = np.uint64,
) -> DataFrame:
    """Return the union of ``block_factory(rows).finish(counts)`` over blocks of ``docs``; ``text`` must be non-null.

    Partial counts saturate at 255 per block and totals at 65,535. Small counts are therefore exact, and all
    blocks see the same count for a fingerprint. A narrower ``hash_type`` reduces shuffle size; with 32 bits,
    collisions inflate about one count in 10,000 and never cause an undercount.

    Each packed row covers ``block_bytes`` squared divided by the corpus size, so the default block size grows with
    the square root of the corpus size, up to 32 MB at 4 TB. Beyond that, increase ``block_bytes`` if worker memory
    allows; otherwise packed rows shrink towards one fingerprint each, and the shuffle grows to about four times
    its minimum size.
    """
    spark = docs.sparkSession
    ship_package(spark)
    assigned_df, n_blocks = assign_blocks(docs, block_bytes)
    n_tasks = max(get_target_parallelism(spark), math.ceil(n_blocks / BLOCKS_PER_TASK))

    def count_block(block: Block) -> _BlockFingerprints:
        hashes, bucket_hashes = block.fingerprints
        return _BlockFingerprints(
            (hashes >> 64 - np.iinfo(hash_type).bits).astype(hash_type),
            bucket_hashes,
            n_blocks,
        )

    def map_counts(rows: pa.Table) -> pa.Table:
        return count_block(block_factory(rows)).parcels(rows["block"][0])

    def reduce_counts(partials: pa.Table) -> pa.Table:
        return _sum_fingerprint_counts(partials, hash_type)

    def finalize_block(rows: pa.Table, bucket_totals: pa.Table) -> pa.Table:
        block = block_factory(rows)
        totals, _ = unpack_arrays(bucket_totals.sort_by("bucket")["totals"], np.uint16)
        return block.finish(totals[count_block(block).index])

    # Both uses of ``blocks`` read the same shuffle files.
    blocks = assigned_df.repartition(n_tasks, "block")
    partials = blocks.groupBy("block").applyInArrow(
        map_counts, "block long, bucket long, hashes binary, counts binary"
    )
    buckets = partials.repartition(n_tasks, "bucket").groupBy("bucket")
    counts = buckets.applyInArrow(
        reduce_counts, "block long, bucket long, totals binary"
    ).repartition(n_tasks, "block")
    return (
        blocks.groupBy("block")
        .cogroup(counts.groupBy("block"))
        .applyInArrow(finalize_block, schema)
    )


def assign_blocks(
    docs: DataFrame, block_bytes: int | None = None
) -> tuple[DataFrame, int]:
    """Add a deterministic ``block`` ID, with about ``block_bytes`` per block; also return the number of blocks."""
    df = docs.withColumn("ticket", F.xxhash64("doc_id", "text"))
    stats = df.groupBy("ticket").agg(
        F.sum(F.octet_length("text") + 32).alias("bytes"), F.count("*").alias("copies")
    )
    duplicate_bytes = F.when(F.col("copies") > 1, F.col("bytes"))
    size, max_duplicate_bytes = (
        value or 0
        for value in stats.agg(F.sum("bytes"), F.max(duplicate_bytes)).first()
    )
    block_bytes = block_bytes or min(
        max(math.isqrt(size * _TEXT_BYTES_PER_SHUFFLE_ROW), _SMALLEST_BLOCK),
        _LARGEST_BLOCK,
    )
    n_blocks = max(
        docs.sparkSession.sparkContext.defaultParallelism, math.ceil(size / block_bytes)
    )
    if max_duplicate_bytes > block_bytes:
        skewed_keys = hint_join_by_size(
            stats.filter(duplicate_bytes > block_bytes).select("ticket")
        )
        # These rows differ only by position, which can change on task retry, so checkpoint the salted keys.
        salt = F.xxhash64(F.monotonically_increasing_id())
        salted_df = checkpoint_dataframe(
            df.join(skewed_keys, "ticket", "left_semi").withColumn("ticket", salt)
        )
        df = df.join(skewed_keys, "ticket", "left_anti").union(salted_df)
    return (
        df.withColumn("block", F.pmod("ticket", F.lit(n_blocks))).drop("ticket"),
        n_blocks,
    )


class _BlockFingerprints:
    """A block's distinct fingerprints, sorted by bucket and hash; ``index`` maps each item to its entry."""

    def __init__(
        self, hashes: np.ndarray, bucket_hashes: np.ndarray, n_buckets: int
    ) -> None:
        buckets = ((bucket_hashes >> 32) * np.uint64(n_buckets) >> 32).astype(
            np.min_scalar_type(n_buckets)
        )
        order = np.argsort(hashes)
        order = order[np.argsort(buckets[order], kind="stable")]
        hashes, buckets = hashes[order], buckets[order]
        group_starts = run_starts(hashes, buckets)
        self.hashes = hashes[group_starts]
        self.buckets = buckets[group_starts]
        self.counts = np.diff(group_starts, append=len(order))
        self.index = np.empty_like(order)
        self.index[order] = group_indices(self.counts)

    def parcels(self, block_id: pa.Scalar) -> pa.Table:
        bucket_starts = run_starts(self.buckets)
        offsets = np.append(bucket_starts, len(self.buckets))
        return pa.table(
            {
                "block": pa.repeat(block_id, len(bucket_starts)),
                "bucket": self.buckets[bucket_starts].astype(np.int64),
                "hashes": pack_arrays(self.hashes, offsets),
                "counts": pack_arrays(
                    np.minimum(self.counts, 255).astype(np.uint8), offsets
                ),
            }
        )


def _sum_fingerprint_counts(partials: pa.Table, hash_type: type) -> pa.Table:
    hashes, offsets = unpack_arrays(partials["hashes"], hash_type)
    counts, _ = unpack_arrays(partials["counts"], np.uint8)
    order = np.argsort(hashes)
    bounds = np.append(run_starts(hashes[order]), len(order))
    totals = np.empty(len(order), np.uint16)
    totals[order] = np.repeat(
        np.minimum(group_sums(counts[order], bounds), 65_535), np.diff(bounds)
    )
    return partials.select(["block", "bucket"]).append_column(
        "totals", pack_arrays(totals, offsets)
    )
