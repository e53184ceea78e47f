"""Parse bronze strings into typed silver rows, and clean them into the histories used downstream."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import any_null, any_true, is_blank, is_true
from stationflow.functions.geo import has_invalid_coordinates, has_valid_coordinates
from stationflow.functions.instants import DAY, EPOCH, HOUR, from_micros
from stationflow.functions.parsing import (
    parse_bool,
    parse_double,
    parse_epoch_seconds,
    parse_int,
)
from stationflow.operators.bundles import station_day
from stationflow.operators.keys import (
    CONFLICT_COLUMN,
    deduplicate_and_flag_conflicts,
    drop_conflicts,
)
from stationflow.operators.rows import filter_without_pushdown, compute_time_bounds
from stationflow.operators.timeline import Timeline
from stationflow.schemas import (
    INFO_FLAGS,
    INVENTORY_COUNTS,
    OPERATING_FLAGS,
    POLL_COLUMNS,
    POLL_KEY,
    STATUS_COUNTS,
    STATUS_FLAGS,
)
from stationflow.session import hint_join_by_size

# Sentinel value (86400 epoch seconds) that a station sends when it has no report time.
PLACEHOLDER_REPORT_TIME = EPOCH + DAY
STATUS_QUALITY_FLAGS = (
    "_has_parse_error",
    "_required_value_missing",
    "_has_negative_count",
    "_ebikes_exceed_total",
)

_LOOKBACK_WINDOWS = (HOUR, DAY, 30 * DAY)


def _with_parsed_columns(
    bronze: DataFrame, parsed_columns: Mapping[str, Column]
) -> DataFrame:
    """Replace string columns with parsed values, setting ``_has_parse_error`` if a non-null value parses to null."""
    raw_df = bronze.withColumns(
        {f"_had_{name}": F.isnotnull(name) for name in parsed_columns}
    )
    parse_error_sql = " OR ".join(
        f"(_had_{name} AND {name} IS NULL)" for name in parsed_columns
    )
    typed_df = raw_df.withColumns(dict(parsed_columns)).withColumn(
        "_has_parse_error", F.expr(parse_error_sql)
    )
    return typed_df.drop(*[f"_had_{name}" for name in parsed_columns])


def parse_and_flag_status(bronze: DataFrame) -> DataFrame:
    """Parse status rows and add data quality flags without dropping any rows. Supports batch and streaming."""
    timestamp_columns = {
        "feed_updated_at": F.col("feed_ts"),
        "station_reported_at": F.col("last_reported"),
    }
    typed_df = _with_parsed_columns(
        bronze.withColumns(timestamp_columns),
        {
            **{name: parse_epoch_seconds(name) for name in timestamp_columns},
            **{name: parse_int(name) for name in STATUS_COUNTS},
            **{name: parse_bool(name) for name in STATUS_FLAGS},
        },
    )
    is_placeholder = is_true(F.col("station_reported_at") == PLACEHOLDER_REPORT_TIME)
    required_columns = (
        "fetched_at",
        "feed_updated_at",
        *INVENTORY_COUNTS,
        *OPERATING_FLAGS,
    )
    return typed_df.withColumns(
        {
            "station_reported_at": F.when(
                ~is_placeholder, F.col("station_reported_at")
            ),
            "_last_reported_placeholder": is_placeholder,
            "_required_value_missing": is_blank("station_id")
            | any_null(required_columns),
            "_has_negative_count": is_true(F.least(*STATUS_COUNTS) < 0),
            "_ebikes_exceed_total": is_true(
                F.expr("num_ebikes_available > num_bikes_available")
            ),
        }
    )


def parse_and_flag_info(bronze: DataFrame) -> DataFrame:
    """Parse station information and add data quality flags, leaving flagged values unchanged."""
    typed_df = _with_parsed_columns(
        bronze.withColumn("feed_updated_at", F.col("feed_ts")),
        {
            "feed_updated_at": parse_epoch_seconds("feed_updated_at"),
            "capacity": parse_int("capacity"),
            **{name: parse_double(name) for name in ("lat", "lon")},
            **{name: parse_bool(name) for name in INFO_FLAGS},
        },
    )
    return typed_df.withColumns(
        {
            "_required_value_missing": any_null(
                (*POLL_KEY, "name", "lat", "lon", "feed_updated_at")
            ),
            "_has_negative_capacity": is_true(F.col("capacity") < 0),
            "_has_invalid_coordinates": has_invalid_coordinates("lat", "lon"),
        }
    )


def drop_flagged(
    silver: DataFrame, flags: Iterable[str] = STATUS_QUALITY_FLAGS
) -> DataFrame:
    """Drop rows where any of the flags is true. Flags missing from the schema are ignored."""
    existing_columns = set(silver.columns)
    return filter_without_pushdown(
        silver, ~any_true(flag for flag in flags if flag in existing_columns)
    )


def is_missing_poll_key() -> Column:
    """Return a predicate matching rows with a blank or null station id, or a null fetch time."""
    return is_blank("station_id") | F.isnull("station_id") | F.isnull("fetched_at")


def deduplicate_polls(silver: DataFrame) -> DataFrame:
    """Return one typed row per station and poll, setting ``is_conflicting`` where duplicates differ."""
    return deduplicate_and_flag_conflicts(
        silver.filter(~is_missing_poll_key()).select(*POLL_COLUMNS),
        POLL_KEY,
        bundle=station_day(),
    )


def valid_polls(silver: DataFrame) -> DataFrame:
    """Return deduplicated polls that have a complete key and no conflicting duplicates."""
    return drop_conflicts(deduplicate_polls(silver))


def get_latest_poll_times(silver: DataFrame, count: int) -> list[datetime]:
    """Return up to ``count`` of the latest timestamps that have a valid poll, newest first.

    A poll's validity depends only on rows with the same timestamp, so only the last hour is parsed and
    deduplicated at first. If that yields too few timestamps, the lookback window widens, up to the full table.
    """
    bounds = compute_time_bounds(silver, "fetched_at")
    if bounds is None:
        return []
    min_time, max_time = bounds
    for start in [
        *(
            max_time - lookback
            for lookback in _LOOKBACK_WINDOWS
            if max_time - min_time > lookback
        ),
        min_time,
    ]:
        poll_times = valid_polls(silver.filter(F.col("fetched_at") >= start)).select(
            F.unix_micros("fetched_at").alias("at")
        )
        latest_rows = poll_times.distinct().orderBy(F.desc("at")).take(count)
        if len(latest_rows) == count:
            break
    return [from_micros(row["at"]) for row in latest_rows]


def deduplicate_info(silver: DataFrame) -> DataFrame:
    """Deduplicate by station and fetch time, like ``deduplicate_polls``. Coordinates are null unless both are valid."""
    valid_coordinates = has_valid_coordinates("lat", "lon")
    details = silver.filter(~is_missing_poll_key()).select(
        *POLL_KEY,
        F.col("name").alias("station_name"),
        "capacity",
        *[
            F.when(valid_coordinates, F.col(name)).alias(name)
            for name in ("lat", "lon")
        ],
    )
    return deduplicate_and_flag_conflicts(details, POLL_KEY)


def station_versions(deduplicated_info: DataFrame) -> DataFrame:
    """Return the station dimension history, with each version effective from ``info_at``."""
    return drop_conflicts(deduplicated_info).withColumnRenamed("fetched_at", "info_at")


def with_validity_end(versions: DataFrame) -> DataFrame:
    """Add ``next_info_at``, the exclusive end of each version's validity interval (null for the current version)."""
    timeline = Timeline(["station_id"], "info_at", block=DAY)
    intervals = timeline.merge(
        timeline.with_next_time(timeline.split(versions), "next_info_at")
    )
    leading_columns = ["station_id", "info_at", "next_info_at"]
    return intervals.select(
        *leading_columns,
        *[name for name in versions.columns if name not in leading_columns],
    )


def get_quarantined_rows(df: DataFrame, deduplicated_df: DataFrame) -> DataFrame:
    """Return the rows rejected during deduplication, with a ``reason`` of ``missing_key`` or ``conflicting_key``."""
    # Spark cannot estimate how few keys conflict, so without a join hint it would shuffle every full-width row.
    conflicts = hint_join_by_size(
        deduplicated_df.filter(CONFLICT_COLUMN).select(*POLL_KEY, CONFLICT_COLUMN)
    )
    reason = F.when(is_missing_poll_key(), "missing_key").when(
        F.col(CONFLICT_COLUMN), "conflicting_key"
    )
    flagged_df = df.join(conflicts, list(POLL_KEY), "left").withColumn("reason", reason)
    return flagged_df.filter("reason IS NOT NULL").drop(CONFLICT_COLUMN)
