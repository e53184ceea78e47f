"""Map any bike-share operator's history to the standard status and station schemas."""

from __future__ import annotations

from collections.abc import Iterable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import any_null, to_aliased_columns
from stationflow.functions.geo import has_invalid_coordinates
from stationflow.functions.parsing import coerce_timestamp
from stationflow.operators.checks import require_columns
from stationflow.operators.cleaning import drop_flagged
from stationflow.operators.keys import first_by
from stationflow.operators.live import SNAPSHOT_KEY
from stationflow.operators.rows import filter_time_range
from stationflow.schemas import (
    INVENTORY_COUNTS,
    OPERATING_FLAGS,
    ColumnTypes,
    columns_of_type,
)

ColumnMap = Mapping[str, str]

STATUS_COLUMNS = {
    "station_id": "string",
    **columns_of_type("timestamp", "snapshot_ts", "fetched_at", "last_reported"),
    **columns_of_type("int", *INVENTORY_COUNTS, *OPERATING_FLAGS),
}
REQUIRED_STATUS_COLUMNS = (*SNAPSHOT_KEY, "num_bikes_available", "num_docks_available")
STATION_COLUMNS = {
    "station_id": "string",
    "name": "string",
    "capacity": "int",
    "lat": "double",
    "lon": "double",
}
REQUIRED_STATION_COLUMNS = ("station_id", "capacity")

# Maps standard column names to silver status column names where they differ.
SILVER_STATUS_MAP: ColumnMap = {
    "snapshot_ts": "feed_updated_at",
    "last_reported": "station_reported_at",
}


def _apply_column_map(
    source: DataFrame,
    schema: ColumnTypes,
    column_map: ColumnMap,
    required: Iterable[str],
) -> DataFrame:
    """Rename and cast columns to ``schema``. Missing operating flags default to 1, other missing columns to null."""
    require_columns(
        source, [column_map.get(name, name) for name in required], "the source table"
    )
    source_types = {field.name: field.dataType for field in source.schema}

    def map_column(name: str, data_type: str) -> Column:
        source_name = column_map.get(name, name)
        if source_name not in source_types:
            return (
                F.lit(1 if name in OPERATING_FLAGS else None)
                .cast(data_type)
                .alias(name)
            )
        if data_type == "timestamp":
            return coerce_timestamp(source_name, source_types[source_name]).alias(name)
        # Avoid no-op aliases: they are kept only in a union's first branch, which prevents reuse across branches.
        is_standard = (
            source_name == name
            and source_types[source_name].simpleString() == data_type
        )
        return (
            F.col(name)
            if is_standard
            else F.col(source_name).try_cast(data_type).alias(name)
        )

    return source.select(*(map_column(*column) for column in schema.items()))


def standardize_readings(
    source: DataFrame,
    column_map: ColumnMap = SILVER_STATUS_MAP,
    start: datetime | None = None,
    end: datetime | None = None,
) -> DataFrame:
    """Map unflagged rows within ``[start, end)`` to the standard schema, without deduplicating feed versions.

    ``column_map`` maps standard column names to source column names where they differ.
    """
    readings = _apply_column_map(
        drop_flagged(source), STATUS_COLUMNS, column_map, REQUIRED_STATUS_COLUMNS
    )
    return filter_time_range(
        readings.filter(~any_null(SNAPSHOT_KEY)), "snapshot_ts", start, end
    )


def standard_status(readings: DataFrame) -> DataFrame:
    """Deduplicate readings by station and feed version, keeping the earliest fetch."""
    return first_by(readings, SNAPSHOT_KEY, ["fetched_at"]).drop("fetched_at")


def standardize_stations(
    source: DataFrame, column_map: ColumnMap | None = None
) -> DataFrame:
    """Aggregate each station's full history to one row: maximum name and capacity, and mean valid coordinates.

    The capacity is therefore not a point-in-time value; use ``timeline.asof_join`` for that.
    """
    stations = _apply_column_map(
        source, STATION_COLUMNS, column_map or {}, REQUIRED_STATION_COLUMNS
    )
    has_valid_coordinates = ~has_invalid_coordinates("lat", "lon")
    return (
        stations.filter("station_id IS NOT NULL")
        .groupBy("station_id")
        .agg(
            *to_aliased_columns(name="max(name)", capacity="max(capacity)"),
            *[
                F.avg(F.when(has_valid_coordinates, F.col(name))).alias(name)
                for name in ("lat", "lon")
            ],
        )
    )
