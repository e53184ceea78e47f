"""Strict parsers for raw feed strings. Malformed values are parsed as null.

Each parser takes the name of a string column. Spark's casts are too permissive for feed data (they accept
``1d`` as a number and ``2025`` as a timestamp), so each parser validates the format before casting.
Regex matching is slow, so it is skipped when the string's length and value already guarantee a valid format.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DataType, NumericType, StringType

# Epoch values above this are treated as milliseconds; as seconds they would be beyond the year 2286.
MAX_EPOCH_SECONDS = 10**10

_DECIMAL_PATTERN = r"(?i)[+-]?((\d+\.?\d*|\.\d+)(e[+-]?\d+)?|inf|infinity)|nan"
_ISO_MINUTE_PATTERN = r"\d{4}-\d\d-\d\d[T ]\d\d:\d\d"
_ISO_TIMESTAMP_PATTERN = rf"{_ISO_MINUTE_PATTERN}(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?"


def _full_match_sql(col_name: str, pattern: str, padded: bool = True) -> str:
    spaces = " *" if padded else ""
    return rf"{col_name} RLIKE r'\A{spaces}(?:{pattern}){spaces}\z'"


def parse_int(col_name: str, padded: bool = True) -> Column:
    """Parse a 32-bit integer with an optional sign. ``padded`` allows leading and trailing spaces."""
    number = f"try_cast({col_name} AS INT)"
    is_integer = _full_match_sql(col_name, r"[+-]?\d+", padded)
    is_short = f"octet_length({col_name}) = 1 OR (octet_length({col_name}) = 2 AND {number} >= 10)"
    return F.expr(f"if({is_short} OR {is_integer}, {number}, NULL)")


def parse_double(col_name: str) -> Column:
    """Parse a double. Accepts exponents, NaN and Infinity, but not decimal commas."""
    return F.expr(
        f"if({_full_match_sql(col_name, _DECIMAL_PATTERN)}, try_cast({col_name} AS DOUBLE), NULL)"
    )


def parse_bool(col_name: str) -> Column:
    """Parse 1/t/true/y/yes or 0/f/false/n/no as a boolean, ignoring case and surrounding spaces."""
    is_word = _full_match_sql(col_name, r"\w+")
    return F.expr(
        f"CASE WHEN {col_name} IN ('1', 'true') THEN true WHEN {is_word} THEN try_cast({col_name} AS BOOLEAN) END"
    )


def parse_count_or_flag(col_name: str) -> Column:
    """Parse a JSON integer or boolean as an integer, since feeds publish flags as either 0/1 or false/true."""
    return F.coalesce(
        F.expr(f"CASE {col_name} WHEN 'true' THEN 1 WHEN 'false' THEN 0 END"),
        parse_int(col_name, padded=False),
    )


def parse_epoch_seconds(col_name: str, padded: bool = True) -> Column:
    """Parse epoch seconds as a timestamp. Accepts only one to ten digits, to reject epoch milliseconds."""
    number = f"try_cast({col_name} AS BIGINT)"
    is_seconds = _full_match_sql(col_name, r"\d{1,10}", padded)
    is_ten_digits = f"octet_length({col_name}) = 10 AND {number} >= {10**9}"
    return F.expr(
        f"timestamp_seconds(if(({is_ten_digits}) OR {is_seconds}, {number}, NULL))"
    )


def parse_timestamp(col_name: str) -> Column:
    """Parse an ISO 8601 timestamp. Seconds are optional, and the offset defaults to UTC."""
    # Spark's cast only accepts an offset when seconds are present.
    with_seconds = (
        f"regexp_replace({col_name}, r'({_ISO_MINUTE_PATTERN})(?!:)', '$1:00')"
    )
    timestamp = f"coalesce(try_cast({col_name} AS TIMESTAMP), try_cast({with_seconds} AS TIMESTAMP))"
    return F.expr(
        f"if({_full_match_sql(col_name, _ISO_TIMESTAMP_PATTERN)}, {timestamp}, NULL)"
    )


def coerce_timestamp(col_name: str, data_type: DataType) -> Column:
    """Coerce an external column of timestamps, strings, epoch seconds or epoch milliseconds to a timestamp."""
    value = F.col(col_name)
    if not isinstance(data_type, NumericType | StringType):
        return value.cast("timestamp")
    number = value.try_cast("decimal(21, 6)")
    seconds = F.floor(
        F.when(number > MAX_EPOCH_SECONDS, number / 1000).otherwise(number)
    )
    from_epoch = F.timestamp_seconds(F.when(seconds >= -MAX_EPOCH_SECONDS, seconds))
    if isinstance(data_type, NumericType):
        return from_epoch
    return F.coalesce(from_epoch, value.try_cast("timestamp"))
