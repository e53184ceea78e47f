"""Table comparison: row-level diffs, row count reconciliation and fingerprints."""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.operators.bundles import aggregate
from stationflow.operators.checks import require_same_schema


def table_diff(
    saved: DataFrame, rebuilt: DataFrame, bundle: Column | None = None
) -> DataFrame:
    """Return rows that occur more often on one ``side``, with the count difference as ``surplus``.

    The comparison is null-safe. A single signed count covers both directions, so each table is shuffled once.
    ``bundle`` is passed to ``bundles.aggregate``.
    """
    require_same_schema(saved.schema, rebuilt.schema)
    signed_df = saved.withColumn("_sign", F.lit(1)).union(
        rebuilt.withColumn("_sign", F.lit(-1))
    )
    diff_df = aggregate(
        signed_df, saved.columns, [F.sum("_sign").alias("_balance")], bundle
    ).filter("_balance <> 0")
    side = F.when(F.col("_balance") > 0, "saved").otherwise("rebuilt")
    return diff_df.select(
        side.alias("side"), *saved.columns, F.abs("_balance").alias("surplus")
    )


def reconcile_counts(
    source: DataFrame, export: DataFrame, group_column: str
) -> DataFrame:
    """Compare source and export row counts per group. ``is_match`` is null if either side lacks the group."""
    export_counts = export.groupBy(group_column).agg(
        F.count("*").alias("exported_rows")
    )
    source_counts = source.groupBy(group_column).agg(F.count("*").alias("source_rows"))
    return export_counts.join(source_counts, group_column, "full").withColumn(
        "is_match", F.expr("exported_rows = source_rows")
    )


def fingerprint(df: DataFrame) -> str:
    """Compute a content hash that is independent of row order and file layout."""
    # xxhash64 skips nulls, so also hash a null indicator for each column.
    row_hash = "xxhash64({})".format(
        ", ".join(f"`{name}`, `{name}` IS NULL" for name in sorted(df.columns))
    )
    row_count, hash_sum = df.selectExpr(
        "count(*)", f"sum(CAST({row_hash} AS DECIMAL(38, 0)))"
    ).first()
    return hashlib.sha256(
        f"{sorted(df.columns)} {row_count} {hash_sum}".encode()
    ).hexdigest()
