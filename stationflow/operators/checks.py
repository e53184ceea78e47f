"""Schema and data quality checks. ``audit`` counts violations; the ``require_`` functions raise on failure."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.errors import DataQualityError, SchemaError
from stationflow.functions.columns import any_null, to_column_map
from stationflow.operators.bundles import aggregate

Rules = Mapping[str, Column | str]
_MAX_ERROR_EXAMPLES = 5


def require_columns(
    df: DataFrame, required_cols: Iterable[str], dataset_name: str
) -> None:
    """Raise ``SchemaError`` if any required columns are missing, listing all of them."""
    actual_cols = set(df.columns)
    missing_cols = [name for name in required_cols if name not in actual_cols]
    if missing_cols:
        raise SchemaError(
            f"{dataset_name} lacks required columns: {', '.join(missing_cols)}"
        )


def require_same_schema(expected: StructType, actual: StructType) -> None:
    """Raise ``SchemaError`` unless column names, order and types match. Nullability and comments are ignored."""
    if expected.simpleString() != actual.simpleString():
        raise SchemaError(
            f"expected {expected.simpleString()} but found {actual.simpleString()}"
        )


def require_empty(violations_df: DataFrame, message: str) -> None:
    """Raise ``DataQualityError`` with a few sample rows if ``violations_df`` is not empty."""
    sample_rows = violations_df.take(_MAX_ERROR_EXAMPLES)
    if sample_rows:
        raise DataQualityError(
            f"{message}, for example: {[row.asDict() for row in sample_rows]}"
        )


def audit(
    df: DataFrame,
    keys: Sequence[str] = (),
    violation_rules: Rules | None = None,
    bundle: Column | None = None,
) -> DataFrame:
    """Return a one-row summary, computed in one pass, of total ``rows`` and the violation count for each rule.

    If ``keys`` is given, also count keys containing a null (``missing_keys``) and duplicate keys (``repeated_keys``).
    ``bundle`` is passed to ``bundles.aggregate``.
    """
    rules = to_column_map(violation_rules or {})
    count_exprs = [
        F.count("*").alias("rows"),
        *[F.count_if(rule).alias(name) for name, rule in rules.items()],
    ]
    if not keys:
        return df.agg(*count_exprs)
    key_counts_df = aggregate(df, keys, count_exprs, bundle)
    return key_counts_df.agg(
        *[F.coalesce(F.sum(name), F.lit(0)).alias(name) for name in ("rows", *rules)],
        F.count_if(any_null(keys)).alias("missing_keys"),
        F.count_if(key_counts_df["rows"] > 1).alias("repeated_keys"),
    )


def require_valid(
    df: DataFrame,
    dataset_name: str,
    keys: Sequence[str] = (),
    violation_rules: Rules | None = None,
    rows: int | None = None,
    bundle: Column | None = None,
) -> None:
    """Raise ``DataQualityError`` if ``audit`` finds violations or the row count differs from ``rows``, when given."""
    counts = audit(df, keys, violation_rules, bundle).first().asDict()
    row_count = counts.pop("rows")
    failures = [f"{name}: {count}" for name, count in counts.items() if count]
    if rows is not None and row_count != rows:
        failures.append(f"{row_count} rows instead of {rows}")
    if failures:
        raise DataQualityError(
            f"{dataset_name} failed its checks ({'; '.join(failures)})"
        )
