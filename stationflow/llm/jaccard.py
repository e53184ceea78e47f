"""Exact Jaccard similarity self-join on word shingles, using prefix filtering under multiple global orderings.

Two sufficiently similar sets must share a prefix shingle under any global ordering. The first ordering sorts
shingles by ascending document frequency across the corpus and generates the candidate pairs. The others are
hash permutations, and a candidate pair must pass every prefix filter before it is verified (Rong et al.,
"Efficient and Scalable Processing of String Similarity Join", 2013).

No step materializes all pairs of a group. Identical sets are deduplicated before the join. Each prefix shingle
maps to a bucket (the ``home`` column), keyed by the ID of one set that contains it. A set is replicated once
per bucket of its prefix, and near duplicates share buckets. Each bucket is searched in tiles of bounded size,
and a tile emits only the edges that merge two connected components.
"""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from xxhash import xxh3_128_digest

from stationflow.llm.arrays import (
    group_sums,
    splitmix64,
    lengths_to_offsets,
    group_indices,
    concat_ranges,
    run_starts,
    unpack_arrays,
)
from stationflow.llm.components import connected_components, relabel
from stationflow.llm.counting import count_fingerprints
from stationflow.llm.frames import row_key, text_or_empty, unused_name, with_lookup
from stationflow.llm.runtime import Store, settle, workspace
from stationflow.llm.words import Words

# Each side of a tile holds about ``tile_sets`` sets, or fewer if they have more than this many shingles each.
_SHINGLES_PER_SET = 1000

_SETS_SCHEMA = "key binary, set_id binary, size long, skipped long, prefix array<long>, shingles binary"


@dataclass(frozen=True)
class JaccardConfig:
    """Similarity and performance settings. Only ``shingle_words`` and ``threshold`` affect the result."""

    shingle_words: int = 5
    threshold: float = 0.8
    orders: int = 3
    tile_sets: int = 512
    block_bytes: int | None = None

    def __post_init__(self) -> None:
        if (
            not 0 < self.threshold <= 1
            or min(self.shingle_words, self.orders, self.tile_sets) < 1
        ):
            raise ValueError("threshold must be in (0, 1], and counts must be positive")

    @property
    def ratio(self) -> tuple[int, int]:
        """The threshold as an integer ratio, which avoids rounding errors for pairs exactly at the threshold."""
        return Fraction(self.threshold).limit_denominator(1_000_000).as_integer_ratio()

    def prefix_lengths(self, sizes: np.ndarray) -> np.ndarray:
        """Return each set's prefix length: one more than the number of its shingles a similar set may lack."""
        numerator, denominator = self.ratio
        return np.minimum(sizes * (denominator - numerator) // denominator + 1, sizes)


def similarity_classes(
    docs: DataFrame, rules: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Cluster documents into connected components, linking pairs whose Jaccard similarity meets the threshold.

    Each document is represented by its set of distinct word shingles, after ASCII lowercasing. A text shorter
    than one shingle yields a single shingle of all its words. Shingles are compared by 64-bit hash. Adds:

    - ``n_shingles``: the size of the shingle set;
    - ``component_id``: the smallest ``doc_id`` in the cluster;
    - ``is_representative``: true for the document with that ID. If several texts share it, one is chosen.

    A text that is null or has no words has an empty set, matches nothing and is its own representative.
    Duplicate rows get the same result. Null IDs sort last. Empty input returns an empty result.
    """
    columns = ("n_shingles", "component_id", "is_representative")
    return with_lookup(
        docs,
        row_key(),
        _compute_similarity_classes(docs, rules),
        lambda matched: {name: matched[name] for name in columns},
    )


def drop_near_duplicates(
    docs: DataFrame, rules: JaccardConfig = JaccardConfig()
) -> DataFrame:
    """Keep the representative row of each ``similarity_classes`` cluster, or any one copy if it is duplicated."""
    key_col = unused_name(docs, "key")
    representatives = (
        _compute_similarity_classes(docs, rules)
        .filter("is_representative")
        .select(F.col("key").alias(key_col))
    )
    return (
        docs.withColumn(key_col, row_key())
        .join(representatives, key_col, "left_semi")
        .dropDuplicates([key_col])
        .drop(key_col)
    )


def _compute_similarity_classes(docs: DataFrame, rules: JaccardConfig) -> DataFrame:
    """Return the cluster assignment for each distinct row key."""
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.select("doc_id", row_key().alias("key"), text_or_empty().alias("text"))
    block_factory = partial(_ShingleBlock, rules=rules)
    with workspace(docs.sparkSession) as store:
        # Frequencies only order the shingles, so an overcount can add a candidate but never drop a match.
        sets = store(
            count_fingerprints(
                texts,
                block_factory,
                f"doc_id {id_type}, {_SETS_SCHEMA}",
                rules.block_bytes,
                np.uint32,
            )
        )
        components = _cluster_sets(
            sets.filter(F.col("skipped").isNotNull()).dropDuplicates(["set_id"]),
            rules,
            store,
        )
        members = sets.select(
            "key", "doc_id", "size", F.coalesce("set_id", "key").alias("component")
        )
        members = store(relabel(members, "component", components))
        sort_key = F.struct(F.col("doc_id").isNull().alias("unnamed"), "doc_id", "key")
        representatives = store(
            members.groupBy("component").agg(F.min(sort_key).alias("leader"))
        )
        clusters = members.join(representatives, "component").select(
            "key",
            F.col("size").alias("n_shingles"),
            F.col("leader.doc_id").alias("component_id"),
            (F.col("leader.key") == F.col("key")).alias("is_representative"),
        )
        return settle(clusters.distinct())


def _cluster_sets(sets: DataFrame, rules: JaccardConfig, store: Store) -> DataFrame:
    """Return the connected component of each distinct set that has at least one match."""
    members = store(_assign_prefix_buckets(sets, rules, store))
    buckets = members.groupBy("home").agg(
        F.count("*").alias("n_sets"), _chunk_count(rules).alias("chunks")
    )
    buckets = store(buckets.filter("n_sets > 1").drop("n_sets"))

    def find_components(tiled_members: DataFrame) -> DataFrame:
        rows = (
            tiled_members.join(sets.select("set_id", "shingles"), "set_id")
            .select("*", F.inline("tiles"))
            .drop("tiles")
        )
        edges = rows.groupBy("home", "i", "j").applyInArrow(
            lambda tile: _link_tile(tile, rules), "a binary, b binary"
        )
        return connected_components(edges, store)

    # A bucket that fits in one tile is searched exhaustively. A larger one is hash-partitioned with two
    # independent seeds, which merges a group of near duplicates into one component at linear cost.
    seeds = F.sequence(F.lit(0), (F.col("chunks") > 1).cast("int"))
    tiles = F.transform(
        seeds,
        lambda seed: _tile_struct(
            seed, _chunk_id("chunks", seed), probes=True, target=True
        ),
    )
    first_pass = find_components(
        members.join(buckets, "home").withColumns(
            {"component": F.col("set_id"), "tiles": tiles}
        )
    )
    large_buckets = buckets.filter("chunks > 1")
    if large_buckets.isEmpty():
        return first_pass
    first_pass = store(first_pass)
    large_bucket_members = relabel(
        members.join(large_buckets, "home").withColumn("component", F.col("set_id")),
        "component",
        first_pass,
    )
    second_pass = find_components(
        _remaining_tiles(store(large_bucket_members), rules, store)
    )
    return relabel(first_pass, "component", second_pass).unionByName(
        second_pass.join(first_pass, "node", "left_anti")
    )


def _assign_prefix_buckets(
    sets: DataFrame, rules: JaccardConfig, store: Store
) -> DataFrame:
    """Return one row per set and bucket, with the set's prefix shingles that map to that bucket.

    ``rest`` counts the set's shingles from the first of these onward. A pair only has to be found in the
    bucket of its first shared shingle, where ``rest`` is an upper bound on its overlap.
    """
    numerator, denominator = rules.ratio
    postings = sets.select(
        "set_id", "size", "skipped", F.posexplode("prefix").alias("place", "token")
    )
    postings = postings.select(
        "set_id", "size", "token", (F.col("skipped") + F.col("place")).alias("position")
    )
    # The set where a token ranks earliest is the most central in its group, so most tokens pick the same bucket.
    bucket_id = F.min(F.struct("position", "set_id"))["set_id"]
    token_stats = postings.groupBy("token").agg(
        F.count("*").alias("n"), F.min("size").alias("least"), bucket_id.alias("home")
    )
    suffix_length = F.col("size") - F.col("position")
    return (
        postings.join(store(token_stats.filter("n > 1").drop("n")), "token")
        .filter(
            suffix_length * (numerator + denominator)
            >= numerator * (F.col("size") + F.col("least"))
        )
        .groupBy("home", "set_id", "size")
        .agg(
            F.max(suffix_length).alias("rest"), F.collect_list("token").alias("tokens")
        )
    )


def _remaining_tiles(
    members: DataFrame, rules: JaccardConfig, store: Store
) -> DataFrame:
    """Assign tiles that pair each set outside its bucket's largest component with every other set in the bucket."""
    component_loads = members.groupBy("home", "component").agg(
        F.sum(_load()).alias("load")
    )
    probe_load = F.sum("load") - F.max("load")
    buckets = component_loads.groupBy("home").agg(
        F.max(F.struct("load", "component"))["component"].alias("largest"),
        F.ceil(probe_load / (rules.tile_sets * _SHINGLES_PER_SET)).alias(
            "stray_chunks"
        ),
    )

    def chunk_range(count_col: str) -> Column:
        return F.sequence(F.lit(0), F.col(count_col) - 1)

    probe_chunk = _chunk_id("stray_chunks", F.lit(2))
    target_chunk = _chunk_id("chunks", F.lit(3))
    target_tiles = F.transform(
        chunk_range("stray_chunks"),
        lambda i: _tile_struct(i, target_chunk, probes=False, target=True),
    )
    probe_tiles = F.transform(
        chunk_range("chunks"),
        lambda j: _tile_struct(probe_chunk, j, probes=True, target=False),
    )
    tiles = F.when(F.col("component") == F.col("largest"), target_tiles).otherwise(
        F.concat(target_tiles, probe_tiles)
    )
    return members.join(store(buckets.filter("stray_chunks > 0")), "home").withColumn(
        "tiles", tiles
    )


def _load() -> Column:
    return F.greatest("size", F.lit(_SHINGLES_PER_SET))


def _chunk_count(rules: JaccardConfig) -> Column:
    return F.ceil(F.sum(_load()) / (rules.tile_sets * _SHINGLES_PER_SET))


def _chunk_id(count_col: str, seed: Column) -> Column:
    return F.pmod(F.xxhash64("set_id", "home", seed), F.col(count_col))


def _tile_struct(i: Column, j: Column, probes: bool, target: bool) -> Column:
    coordinates = [i.cast("long").alias("i"), j.cast("long").alias("j")]
    return F.struct(
        *coordinates, F.lit(probes).alias("probes"), F.lit(target).alias("target")
    )


class _ShingleBlock:
    """Shingle sets for one block of documents, each sorted by ascending hash."""

    def __init__(self, rows: pa.Table, rules: JaccardConfig) -> None:
        self.rows, self.rules = rows, rules
        words = Words(pc.ascii_lower(rows["text"].combine_chunks()))
        widths = np.minimum(words.counts, rules.shingle_words)
        shingle_counts = np.where(widths > 0, words.counts - widths + 1, 0)
        starts = concat_ranges(words.offsets[:-1], shingle_counts)
        doc_indices = group_indices(shingle_counts)
        hashes, routing_keys = words.fingerprints(starts, starts + widths[doc_indices])
        order = np.argsort(hashes)
        order = order[
            np.argsort(
                doc_indices[order].astype(np.min_scalar_type(len(rows))), kind="stable"
            )
        ]
        unique_indices = order[run_starts(hashes[order], doc_indices)]
        self.sizes = np.bincount(doc_indices[unique_indices], minlength=len(rows))
        self.fingerprints = hashes[unique_indices], routing_keys[unique_indices]

    def finish(self, frequencies: np.ndarray) -> pa.Table:
        """Return one row per document. The last three columns are filled only for sets that can match, once per block."""
        offsets = lengths_to_offsets(self.sizes)
        prefix_lengths = self.rules.prefix_lengths(self.sizes)
        # Shingles unique to one document sort first and cannot produce a candidate pair.
        singleton_counts = group_sums(frequencies == 1, offsets)
        set_ids, prefixes, payloads = ([None] * len(self.sizes) for _ in range(3))
        seen_ids = set()
        for doc_idx in np.flatnonzero(self.sizes):
            span = slice(offsets[doc_idx], offsets[doc_idx + 1])
            shingles = self.fingerprints[0][span]
            set_ids[doc_idx] = xxh3_128_digest(shingles)
            if (
                singleton_counts[doc_idx] < prefix_lengths[doc_idx]
                and set_ids[doc_idx] not in seen_ids
            ):
                seen_ids.add(set_ids[doc_idx])
                frequency_order = np.argsort(frequencies[span], kind="stable")
                prefixes[doc_idx] = shingles[
                    frequency_order[singleton_counts[doc_idx] : prefix_lengths[doc_idx]]
                ].view(np.int64)
                payloads[doc_idx] = shingles.tobytes()
        return pa.table(
            {
                "doc_id": self.rows["doc_id"],
                "key": self.rows["key"],
                "set_id": pa.array(set_ids, pa.binary()),
                "size": self.sizes,
                "skipped": pa.array(
                    singleton_counts,
                    mask=np.array([payload is None for payload in payloads]),
                ),
                "prefix": pa.array(prefixes, pa.list_(pa.int64())),
                "shingles": pa.array(payloads, pa.binary()),
            }
        )


class _TokenSets:
    """Dictionary-encoded sets of 64-bit tokens, for computing one-to-many intersection sizes."""

    def __init__(self, tokens: np.ndarray, sizes: np.ndarray) -> None:
        unique_tokens, self.codes = np.unique(tokens, return_inverse=True)
        self.sizes = sizes
        self.offsets = lengths_to_offsets(sizes)
        self.marked = np.zeros(len(unique_tokens), bool)

    def overlaps(self, probe: int, candidates: np.ndarray) -> np.ndarray:
        probe_codes = self.codes[self.offsets[probe] : self.offsets[probe + 1]]
        sizes = self.sizes[candidates]
        self.marked[probe_codes] = True
        is_shared = self.marked[
            self.codes[concat_ranges(self.offsets[candidates], sizes)]
        ]
        self.marked[probe_codes] = False
        return group_sums(is_shared, lengths_to_offsets(sizes))


def _link_tile(tile: pa.Table, rules: JaccardConfig) -> pa.Table:
    """Filter and verify a tile's candidate pairs, skipping connected ones, and emit one edge per merged component."""
    tile = tile.sort_by(
        [("probes", "descending"), ("rest", "descending"), ("set_id", "ascending")]
    )
    numerator, denominator = rules.ratio
    sizes, suffix_lengths, is_target = (
        tile[name].to_numpy() for name in ("size", "rest", "target")
    )
    shingles, offsets = unpack_arrays(tile["shingles"], np.uint64)
    tokens = tile["tokens"].combine_chunks()
    prefix_lengths = rules.prefix_lengths(sizes)
    prefix_filters = [
        _TokenSets(tokens.flatten().to_numpy(), tokens.value_lengths().to_numpy())
    ]
    for seed in range(1, rules.orders):
        permuted = np.split(splitmix64(shingles, seed), offsets[1:-1])
        prefixes = [
            np.sort(values)[:length]
            for values, length in zip(permuted, prefix_lengths, strict=True)
        ]
        prefix_filters.append(_TokenSets(np.concatenate(prefixes), prefix_lengths))
    full_sets = _TokenSets(shingles, sizes)

    components = tile["component"].combine_chunks().dictionary_encode()
    labels = components.indices.to_numpy()
    roots = np.arange(len(components.dictionary))
    for probe in range(pc.sum(tile["probes"]).as_py()):
        min_overlap = -(
            -numerator * (sizes + sizes[probe]) // (numerator + denominator)
        )
        is_candidate = (
            is_target
            & (roots[labels] != roots[labels[probe]])
            & (np.minimum(suffix_lengths, suffix_lengths[probe]) >= min_overlap)
        )
        candidates = probe + np.flatnonzero(is_candidate[probe:])
        if len(candidates):
            for prefix_filter in prefix_filters:
                candidates = candidates[prefix_filter.overlaps(probe, candidates) > 0]
            matches = candidates[
                full_sets.overlaps(probe, candidates) >= min_overlap[candidates]
            ]
            roots[np.isin(roots, roots[labels[matches]])] = roots[labels[probe]]
    merged = np.flatnonzero(roots != np.arange(len(roots)))
    return pa.table(
        {
            "a": components.dictionary.take(merged),
            "b": components.dictionary.take(roots[merged]),
        }
    )
