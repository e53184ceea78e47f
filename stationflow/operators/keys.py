"""Deduplication, key validation and skew-aware joins.

Deduplication here always uses aggregates instead of window functions: with map-side partial aggregation,
a key with billions of duplicates shuffles only one row per task.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import ColumnOrName, any_null, to_aliased_columns
from stationflow.operators.bundles import aggregate
from stationflow.session import get_target_parallelism

CONFLICT_COLUMN = "is_conflicting"
_FLAGS_PER_MASK = 62


def first_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the first row per key by ``order_by`` (ascending, nulls first), breaking ties on the remaining columns."""
    return _select_row_per_key(df, keys, order_by, F.min)


def last_by(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[ColumnOrName] = ()
) -> DataFrame:
    """Return the last row per key by ``order_by`` (ascending, nulls first), breaking ties on the remaining columns."""
    return _select_row_per_key(df, keys, order_by, F.max)


def _select_row_per_key(
    df: DataFrame,
    keys: Sequence[str],
    order_by: Sequence[ColumnOrName],
    agg_func: Callable[[Column], Column],
) -> DataFrame:
    sort_cols = [
        col if isinstance(col, str) else col.alias(f"_order_{i}")
        for i, col in enumerate(order_by)
    ]
    used_cols = {*keys, *(col for col in order_by if isinstance(col, str))}
    row_struct = F.struct(
        *sort_cols, *[name for name in df.columns if name not in used_cols]
    )
    deduplicated = df.groupBy(*keys).agg(agg_func(row_struct).alias("_row"))
    return deduplicated.selectExpr(
        *[f"`{name}`" if name in keys else f"_row.`{name}`" for name in df.columns]
    )


def deduplicate_and_flag_conflicts(
    df: DataFrame,
    keys: Sequence[str],
    counted: bool = False,
    bundle: Column | None = None,
) -> DataFrame:
    """Deduplicate to one row per key, setting ``is_conflicting`` where the key's rows differ (null-safe).

    The non-key values of a conflicting key are not meaningful. Rows match if and only if each column's min
    and max are equal and all rows have nulls in the same columns. ``counted`` adds a ``row_count`` column.
    ``bundle`` is passed to ``bundles.aggregate``.
    """
    value_cols = [name for name in df.columns if name not in keys]
    null_masks = [
        " + ".join(
            f"if(`{name}` IS NULL, {1 << bit}L, 0)"
            for bit, name in enumerate(value_cols[i:][:_FLAGS_PER_MASK])
        )
        for i in range(0, len(value_cols), _FLAGS_PER_MASK)
    ]
    compare_exprs = [*(f"`{name}`" for name in value_cols), *null_masks]
    conflict_sql = " OR ".join(
        f"NOT min({expr}) <=> max({expr})" for expr in compare_exprs
    )
    # The conflict flag comes first and uses every aggregate, so plans reading different columns still share one shuffle.
    agg_exprs = to_aliased_columns(
        **{CONFLICT_COLUMN: conflict_sql},
        **{name: f"max(`{name}`)" for name in value_cols},
    )
    return aggregate(
        df,
        keys,
        [*agg_exprs, *(to_aliased_columns(row_count="count(*)") if counted else [])],
        bundle,
    )


def drop_conflicts(deduplicated: DataFrame) -> DataFrame:
    """Drop the conflicting keys and the conflict flag from the output of ``deduplicate_and_flag_conflicts``."""
    return deduplicated.filter(~F.col(CONFLICT_COLUMN)).drop(CONFLICT_COLUMN)


def key_violations(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return the keys that contain a null (``missing_key``) or are duplicated (``repeated_key``)."""
    return key_violations_from_counts(
        df.groupBy(*keys).agg(F.count("*").alias("row_count")), keys
    )


def key_violations_from_counts(counted: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compute ``key_violations`` from a pre-aggregated DataFrame with one ``row_count`` per key."""
    violation_type = F.when(any_null(keys), "missing_key").when(
        F.col("row_count") > 1, "repeated_key"
    )
    return counted.select(*keys, violation_type.alias("problem"), "row_count").filter(
        "problem IS NOT NULL"
    )


def summarize_join_keys(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row counting the join keys that are matched, on one side only, or duplicated on either side."""
    tagged_keys = left.select(*keys, F.lit(True).alias("is_left")).union(
        right.select(*keys, F.lit(False))
    )
    key_counts = tagged_keys.groupBy(*keys).agg(
        *to_aliased_columns(lefts="count_if(is_left)", rights="count_if(NOT is_left)")
    )
    return key_counts.agg(
        *to_aliased_columns(
            matched="count_if(lefts > 0 AND rights > 0)",
            left_only="count_if(rights = 0)",
            right_only="count_if(lefts = 0)",
            left_repeated="count_if(lefts > 1)",
            right_repeated="count_if(rights > 1)",
        )
    )


def salted_join(
    entities: DataFrame,
    facts: DataFrame,
    keys: Sequence[str],
    entity_id_col: str,
    slice_size: int = 64,
) -> DataFrame:
    """Inner join ``entities`` to ``facts`` on ``keys``, salting the keys to handle skew in ``entities``.

    Each key's entities are hashed into salt buckets of about ``slice_size`` rows and its facts are replicated once
    per bucket. This spreads a hot key's output over many tasks, and the replicas are small relative to that output.
    """
    keys, num_partitions = list(keys), get_target_parallelism(facts.sparkSession)
    bucket_counts = entities.groupBy(*keys).agg(
        F.ceil(F.count("*") / slice_size).alias("_slices")
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        return (
            df.join(bucket_counts, keys)
            .withColumn("_slice", salt)
            .drop("_slices")
            .repartition(num_partitions, *keys, "_slice")
        )

    salted_entities = salt_and_repartition(
        entities, F.pmod(F.xxhash64(entity_id_col), "_slices")
    )
    replicated_facts = salt_and_repartition(
        facts, F.expr("explode(sequence(0L, _slices - 1))")
    )
    return replicated_facts.join(
        salted_entities.hint("shuffle_hash"), [*keys, "_slice"]
    ).drop("_slice")
