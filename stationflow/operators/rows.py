"""Generic DataFrame helpers for filtering, projection and reshaping."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime, timedelta
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.instants import from_micros


def with_columns_evaluated_once(df: DataFrame, **columns: Column) -> DataFrame:
    """Add expensive columns through a single-row generator so they are evaluated only once.

    Catalyst inlines an ordinary column's expression into every filter that it pushes down, which would
    parse the same document several times. It cannot inline a generator's output.
    """
    return df.select("*", F.inline(F.array(F.struct(*to_aliased_columns(**columns)))))


def filter_without_pushdown(df: DataFrame, condition: Column) -> DataFrame:
    """Filter without predicate pushdown, so expensive derived columns are not recomputed at the scan."""
    return df.withColumn(
        "_kept", F.explode(F.when(condition, F.array(F.lit(True))))
    ).drop("_kept")


def filter_time_range(
    df: DataFrame,
    time_col: str,
    start: datetime | None = None,
    end: datetime | None = None,
    warmup: timedelta = timedelta(0),
) -> DataFrame:
    """Filter rows to ``[start - warmup, end)``; the warm-up provides history for downstream window functions."""
    if start is not None:
        df = df.where(F.col(time_col) >= start - warmup)
    return df if end is None else df.where(F.col(time_col) < end)


def compute_time_bounds(
    df: DataFrame, time_col: str
) -> tuple[datetime, datetime] | None:
    """Compute a column's minimum and maximum timestamps, or return ``None`` if it has no non-null values."""
    min_micros, max_micros = df.agg(
        F.unix_micros(F.min(time_col)), F.unix_micros(F.max(time_col))
    ).first()
    return (
        None
        if min_micros is None
        else (from_micros(min_micros), from_micros(max_micros))
    )


def get_latest_batch(
    df: DataFrame, time_col: str, as_of: datetime | None = None
) -> DataFrame:
    """Return all rows with the latest timestamp (at or before ``as_of``, if given)."""
    if as_of is not None:
        df = df.where(F.col(time_col) <= as_of)
    bounds = compute_time_bounds(df, time_col)
    # A literal timestamp can be pushed down to the scan, unlike a subquery result.
    return df.where(F.col(time_col) == bounds[1]) if bounds else df.limit(0)


def literal_rows(
    spark: SparkSession, rows: Sequence[Sequence[object]], schema: str
) -> DataFrame:
    """Create a DataFrame from driver-side values, using Arrow so that no Python worker has to read them."""
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union all DataFrames by column name."""
    return reduce(DataFrame.unionByName, dfs)


def unpivot_variants(
    df: DataFrame,
    id_cols: Sequence[str],
    variant_col: str,
    variants: Mapping[str, Mapping[str, Column | str]],
) -> DataFrame:
    """Unpivot wide columns into one row per variant in a single pass.

    ``variants`` maps each value of the new ``variant_col`` column to its output columns, as Columns or SQL expressions.
    """
    structs = [
        F.struct(F.lit(name).alias(variant_col), *to_aliased_columns(**columns))
        for name, columns in variants.items()
    ]
    return df.select(*id_cols, F.inline(F.array(*structs)))


def pivot_variants(
    df: DataFrame,
    keys: Sequence[str],
    variant_col: str,
    variants: Sequence[str],
    value_cols: Sequence[str],
) -> DataFrame:
    """Pivot to one row per key with a ``<value>_<variant>`` column for each pair; the inverse of ``unpivot_variants``."""
    aggs = [
        F.max(F.when(F.col(variant_col) == variant, F.col(value_col))).alias(
            f"{value_col}_{variant}"
        )
        for value_col in value_cols
        for variant in variants
    ]
    return df.groupBy(*keys).agg(*aggs)


def with_overall_group(df: DataFrame, output_col: str, group: Column) -> DataFrame:
    """Emit each row once for the ``all`` group and again for its own group if ``group`` is not null."""
    return df.withColumn(output_col, F.explode(F.array(F.lit("all"), group))).where(
        F.col(output_col).isNotNull()
    )


def with_provenance(
    df: DataFrame, build_id: str, **tags: str | int | float
) -> DataFrame:
    """Add the build ID and tags as literal columns, preserving any existing build ID as ``source_dataset_build_id``."""
    if "dataset_build_id" in df.columns:
        df = df.withColumn("source_dataset_build_id", F.col("dataset_build_id"))
    return df.withColumns(
        {
            name: F.lit(value)
            for name, value in {"dataset_build_id": build_id, **tags}.items()
        }
    )
