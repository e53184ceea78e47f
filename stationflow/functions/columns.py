"""Column helpers shared by the other expression modules."""

from __future__ import annotations

import operator
from collections.abc import Iterable, Mapping
from functools import reduce

from pyspark.sql import Column
from pyspark.sql import functions as F

ColumnOrName = Column | str


def column(value: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``, or return an existing ``Column`` unchanged."""
    return F.col(value) if isinstance(value, str) else value


def to_column_map(expressions: Mapping[str, Column | str]) -> dict[str, Column]:
    """Convert named columns or SQL expressions to a mapping for ``withColumns``."""
    return {
        name: F.expr(value) if isinstance(value, str) else value
        for name, value in expressions.items()
    }


def to_aliased_columns(**expressions: Column | str) -> list[Column]:
    """Convert named columns or SQL expressions to aliased columns for ``select`` and ``agg``."""
    return [value.alias(name) for name, value in to_column_map(expressions).items()]


def literal_columns(**values: object) -> list[Column]:
    """Return an aliased literal column for each keyword argument."""
    return [F.lit(value).alias(name) for name, value in values.items()]


def lookup(key: ColumnOrName, mapping: Mapping[str, object]) -> Column:
    """Look up the key in a small static mapping, returning null if it is missing."""
    return F.try_element_at(
        F.create_map(*[F.lit(part) for pair in mapping.items() for part in pair]),
        column(key),
    )


def is_true(condition: ColumnOrName) -> Column:
    """Return whether the condition is true, treating null as false."""
    return column(condition).eqNullSafe(True)


def any_true(conditions: Iterable[ColumnOrName]) -> Column:
    """Return whether any condition is true. The result is never null, and is false for empty input."""
    return is_true(reduce(operator.or_, map(column, conditions), F.lit(False)))


def any_null(col_names: Iterable[str]) -> Column:
    """Return whether any of the named columns is null."""
    return F.expr(" OR ".join(f"`{name}` IS NULL" for name in col_names) or "false")


def is_blank(text: ColumnOrName) -> Column:
    """Return whether the string is null, empty or all spaces."""
    return F.coalesce(F.trim(text) == "", F.lit(True))


def nan_to_null(number: ColumnOrName) -> Column:
    """Replace NaN with null, preserving the data type."""
    return F.when(~F.isnan(number), column(number))


def ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Return ``numerator / denominator``, or null if the denominator is not positive."""
    return F.when(column(denominator) > 0, column(numerator) / column(denominator))


def is_sampled(keys: Iterable[str], fraction: float, seed: int) -> Column:
    """Return a Bernoulli sampling flag based on a hash of the keys, independent of row order and partitioning."""
    num_buckets = 2**40
    return F.pmod(F.xxhash64(F.lit(seed), *keys), F.lit(num_buckets)) < round(
        fraction * num_buckets
    )


def fraction_sort_key(numerator: str, denominator: str) -> Column:
    """Build an exact sort key for a ratio of counts. Both arguments are SQL expressions.

    Doubles lack the precision to distinguish close fractions once counts exceed about 10^8. The key stores
    the first 36 decimal places, enough for any positive denominator below 10^18 and any value below 9.
    """
    scale = f"{10**18}BD"
    scaled = f"CAST({numerator} AS DECIMAL(18, 0)) * {scale}"
    divisor = f"CAST({denominator} AS DECIMAL(18, 0))"
    return F.expr(
        f"struct({scaled} DIV {divisor} AS high, {scaled} % {divisor} * {scale} DIV {divisor} AS low)"
    )
