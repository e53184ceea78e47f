"""Add result columns to a document DataFrame without temporary columns colliding with existing ones."""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.llm.arrays import batch_slices
from stationflow.session import ship_package

Fields = Callable[[Column], dict[str, Column]]

KEY_BYTES = 16


def text_or_empty() -> Column:
    """Return the ``text`` column with nulls replaced by empty strings."""
    return F.coalesce(F.col("text").cast("string"), F.lit(""))


def digest(*parts: Column) -> Column:
    """Return a 128-bit hash of the non-null strings ``parts``. Only the last part may contain spaces."""
    return F.unhex(F.substring(F.sha2(F.concat_ws(" ", *parts), 256), 1, 2 * KEY_BYTES))


def row_key() -> Column:
    """Build a join key from document ID and text, since an ID may be null or shared by several texts."""
    return digest(F.hex(F.xxhash64("doc_id")), text_or_empty())


def unused_name(df: DataFrame, name: str) -> str:
    """Return a temporary column name that does not collide with any column in ``df``."""
    existing_names = {column.lower() for column in df.columns}
    name = f"_{name}"
    while name in existing_names:
        name = f"_{name}"
    return name


def with_fields(df: DataFrame, value: Column, fields: Fields) -> DataFrame:
    """Add the columns that ``fields`` derives from ``value``, using a temporary column."""
    temp_col = unused_name(df, "value")
    return (
        df.withColumn(temp_col, value)
        .withColumns(fields(F.col(temp_col)))
        .drop(temp_col)
    )


def with_lookup(
    df: DataFrame, key: Column, results: DataFrame, fields: Fields
) -> DataFrame:
    """Left join ``results`` on ``key`` and add the columns that ``fields`` derives from the match (null if none).

    ``results`` must have a unique ``key`` column. Adaptive execution handles skewed join keys.
    """
    key_col = unused_name(df, "key")
    match = unused_name(df, "found")
    lookup = results.select(
        F.col("key").alias(key_col), F.struct(*results.drop("key").columns).alias(match)
    )
    return (
        df.withColumn(key_col, key)
        .join(lookup, key_col, "left")
        .withColumns(fields(F.col(match)))
        .drop(key_col, match)
    )


def with_computed_columns(
    df: DataFrame,
    source: Column,
    schema: str,
    compute: Callable[[pa.Array], list[pa.Array]],
) -> DataFrame:
    """Add the columns in ``schema`` by applying ``compute`` to size-bounded slices of ``source``.

    Only ``source`` is sent to the Python worker; it must not be null.
    """
    ship_package(df.sparkSession)
    return_type = StructType.fromDDL(schema)

    def compute_batches(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in batch_slices(batch):
                yield pa.StructArray.from_arrays(
                    compute(batch[batch_slice]), return_type.names
                )

    # Mark the UDF nondeterministic so Catalyst does not inline it into a later filter and evaluate it twice.
    compute_udf = F.arrow_udf(compute_batches, return_type).asNondeterministic()
    return with_fields(
        df,
        compute_udf(source),
        lambda value: {name: value[name] for name in return_type.names},
    )
