"""The current station dimension, used to match stations to forecast sites and subway stops."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.geo import has_valid_coordinates
from stationflow.operators.cleaning import is_missing_poll_key

# A station counts as relocated if its coordinates differ when rounded to this many decimals (about a metre).
RELOCATION_DECIMALS = 5


def audit_stations(silver_info: DataFrame, as_of: datetime | None = None) -> DataFrame:
    """Return the latest record per trimmed station id, flagging conflicts, invalid coordinates and relocations.

    Never falls back to an older record when the latest one is invalid.
    """
    info_df = silver_info.filter(~is_missing_poll_key())
    if as_of is not None:
        info_df = info_df.filter(F.col("fetched_at") <= as_of)
    valid_coordinates = has_valid_coordinates("lat", "lon")
    rounded_location = F.struct(
        *[F.round(name, RELOCATION_DECIMALS).alias(name) for name in ("lat", "lon")]
    )
    records = info_df.select(
        *to_aliased_columns(
            station_id="trim(station_id)",
            at="unix_micros(fetched_at)",
            details="struct(name, lat, lon)",
        ),
        *to_aliased_columns(
            unplaced=~valid_coordinates,
            place=F.when(valid_coordinates, rounded_location),
        ),
    )
    # Rows tied for the latest timestamp conflict if and only if their max and min details differ.
    latest_df = records.groupBy("station_id").agg(
        *to_aliased_columns(
            latest_at="timestamp_micros(max(at))",
            details="max(struct(at, details)).details",
            has_conflict="max(struct(at, details)).details <> min(struct(-at, details)).details",
            invalid_coordinates="max(if(unplaced, at, NULL)) <=> max(at)",
            location_versions="count(DISTINCT place)",
        )
    )
    return latest_df.selectExpr(
        "station_id",
        "latest_at",
        "if(has_conflict, NULL, details.name) AS station_name",
        *[
            f"if(has_conflict OR invalid_coordinates, NULL, details.{name}) AS {name}"
            for name in ("lat", "lon")
        ],
        "has_conflict",
        "invalid_coordinates",
        "location_versions",
        "location_versions > 1 AS is_relocated",
    )


def stations_with_valid_position(audited_stations: DataFrame) -> DataFrame:
    """Return the stations whose latest record has valid coordinates and no conflict."""
    return audited_stations.filter(
        "NOT has_conflict AND NOT invalid_coordinates"
    ).select("station_id", "lat", "lon")
