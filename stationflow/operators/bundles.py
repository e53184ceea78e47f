"""Aggregation over nearly unique keys, optimised for shuffle compression.

Map-side partial aggregation does not reduce such data. It only widens each row into a buffer and scatters similar
rows across partitions. This module shuffles raw rows in related groups (*bundles*), such as one station-day of polls.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.instants import DAY, micros

_BUNDLE_COLUMN = "_bundle"
SKEW_THRESHOLD_ROWS = 100_000


def station_day() -> Column:
    """Return a poll's bundle key, a non-null hash of its station and day."""
    return F.expr(f"xxhash64(station_id, unix_micros(fetched_at) DIV {micros(DAY)})")


def aggregate(
    df: DataFrame,
    keys: Sequence[str],
    agg_exprs: Sequence[Column],
    bundle: Column | None,
    skew_threshold: int = SKEW_THRESHOLD_ROWS,
) -> DataFrame:
    """Compute ``df.groupBy(*keys).agg(*agg_exprs)``. ``bundle`` must be determined by the keys and never affects results.

    Skewed bundles (over ``skew_threshold`` rows) use map-side aggregation, with their keys spread across all tasks.
    """
    if bundle is None:
        return df.groupBy(*keys).agg(*agg_exprs)
    bundled_df = df.withColumn(_BUNDLE_COLUMN, bundle)
    # Safe to broadcast: at most one row per ``skew_threshold`` input rows.
    skewed_bundles_df = F.broadcast(
        bundled_df.groupBy(_BUNDLE_COLUMN)
        .count()
        .filter(F.col("count") > skew_threshold)
        .select(_BUNDLE_COLUMN)
    )
    unskewed_agg_df = (
        _shuffle_by_bundle(
            bundled_df.join(skewed_bundles_df, _BUNDLE_COLUMN, "left_anti")
        )
        .groupBy(_BUNDLE_COLUMN, *keys)
        .agg(*agg_exprs)
    )
    return unskewed_agg_df.drop(_BUNDLE_COLUMN).union(
        bundled_df.join(skewed_bundles_df, _BUNDLE_COLUMN, "left_semi")
        .groupBy(*keys)
        .agg(*agg_exprs)
    )


def _shuffle_by_bundle(df: DataFrame) -> DataFrame:
    """Repartition by bundle, keeping each bundle's rows contiguous. Compression degrades as more bundles interleave."""
    sorted_df = df.sortWithinPartitions(_BUNDLE_COLUMN)
    # Catalyst eliminates a sort that only feeds an aggregate, unless a generator (explode) separates them.
    return sorted_df.withColumn(
        _BUNDLE_COLUMN, F.explode(F.array(_BUNDLE_COLUMN))
    ).repartition(_BUNDLE_COLUMN)
