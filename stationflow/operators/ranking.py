"""Running totals, ranks and exact quantiles over groups too large for one task."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.columns import ColumnOrName
from stationflow.session import materialize


def with_running_totals(
    df: DataFrame,
    by: Sequence[str],
    order_by: Sequence[ColumnOrName],
    measures: Sequence[str],
) -> DataFrame:
    """Add ``running_<measure>`` (including the current row) and ``total_<measure>`` within each group.

    Rows are range-partitioned into evenly sized partitions regardless of skew. Running sums are computed
    per partition, then offset by the totals of preceding partitions. The partitions are materialized,
    which eagerly evaluates ``df``, because both steps must see the same sampled range boundaries.
    """
    repartitioned = df.repartitionByRange(*by, *order_by)
    materialized = materialize(
        repartitioned.withColumn(
            "_slice", F.struct(*by, F.spark_partition_id().alias("_index"))
        )
    )

    group_window = Window.partitionBy(*[f"_slice.{name}" for name in by])
    preceding_window = group_window.orderBy("_slice._index").rowsBetween(
        Window.unboundedPreceding, -1
    )
    subtotals = materialized.groupBy("_slice").agg(
        *[F.sum(name).alias(name) for name in measures]
    )
    offsets = subtotals.select(
        "_slice",
        *[
            F.coalesce(F.sum(name).over(preceding_window), F.lit(0)).alias(
                f"running_{name}"
            )
            for name in measures
        ],
        *[F.sum(name).over(group_window).alias(f"total_{name}") for name in measures],
    )

    running_window = (
        Window.partitionBy("_slice")
        .orderBy(*order_by)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running_totals = {
        f"running_{name}": F.col(f"running_{name}") + F.sum(name).over(running_window)
        for name in measures
    }
    return (
        materialized.join(offsets, "_slice").withColumns(running_totals).drop("_slice")
    )


def with_rank(
    df: DataFrame, by: Sequence[str], order_by: Sequence[ColumnOrName], rank_col: str
) -> DataFrame:
    """Add a 1-based row number within each group; ``order_by`` must not produce ties."""
    running_counts = with_running_totals(
        df.withColumn("rows", F.lit(1)), by, order_by, ["rows"]
    )
    return running_counts.withColumn(rank_col, F.col("running_rows").cast("int")).drop(
        "rows", "running_rows", "total_rows"
    )


def top_k(
    df: DataFrame,
    k: int,
    order_by: Sequence[ColumnOrName],
    rank_col: str,
    by: Sequence[str] = (),
) -> DataFrame:
    """Return the top ``k`` rows per group, ranked from 1. Each task shuffles only its local top ``k``."""
    if not by:
        df = df.orderBy(*order_by).limit(k)
    return df.withColumn(
        rank_col, F.row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    ).filter(F.col(rank_col) <= k)


def value_distribution(df: DataFrame, by: Sequence[str], value_col: str) -> DataFrame:
    """Return each group's distinct non-null values with ``rows``, ``running_rows`` and ``total_rows`` counts."""
    counts = (
        df.filter(F.col(value_col).isNotNull())
        .groupBy(*by, value_col)
        .agg(F.count("*").alias("rows"))
    )
    return with_running_totals(counts, by, [value_col], ["rows"])


def quantile_of_distribution(value_col: str, q: float) -> Column:
    """Return an aggregate over ``value_distribution`` that interpolates the quantile at position ``q * (n - 1)``.

    The position uses decimal arithmetic, so whole-number quantiles of integer data have no rounding error.
    """
    position = f"({q}BD * (total_rows - 1))"
    lower = f"min(`{value_col}`) FILTER (WHERE running_rows > floor({position}))"
    upper = f"min(`{value_col}`) FILTER (WHERE running_rows > ceil({position}))"
    return F.expr(
        f"CAST({lower} + max({position} % 1) * ({upper} - {lower}) AS DOUBLE)"
    )


def exact_quantiles(
    df: DataFrame, by: Sequence[str], value_col: str, quantiles: Mapping[str, float]
) -> DataFrame:
    """Compute the named exact quantiles of a column per group, ignoring nulls."""
    columns = [
        quantile_of_distribution(value_col, q).alias(name)
        for name, q in quantiles.items()
    ]
    return value_distribution(df, by, value_col).groupBy(*by).agg(*columns)
