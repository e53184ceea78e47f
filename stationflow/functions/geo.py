"""Geospatial expressions for coordinates, distances and grid cell IDs."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.columns import ColumnOrName, column, is_true

EARTH_RADIUS_KM = 6371.0088

# Origin of the 1 km grid used by the models, and kilometres per degree at that latitude.
GRID_ORIGIN_LAT, GRID_ORIGIN_LON = 40.7, -74.0
KM_PER_DEGREE_LAT, KM_PER_DEGREE_LON = 111.2, 84.3


def _in_range(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    # Spark treats NaN as greater than any number, so NaN also fails the range check.
    return (F.abs(lat) <= 90) & (F.abs(lon) <= 180)


def has_valid_coordinates(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return whether both coordinates are non-null and in range. The result is never null."""
    return is_true(_in_range(lat, lon))


def has_invalid_coordinates(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return whether either coordinate is NaN or out of range. Nulls count as missing, not invalid."""
    return is_true(~_in_range(lat, lon))


def haversine_km(
    lat1: ColumnOrName, lon1: ColumnOrName, lat2: ColumnOrName, lon2: ColumnOrName
) -> Column:
    """Return the great-circle distance in kilometres, or null if any coordinate is null."""
    lat_term = F.sin(F.radians(column(lat2) - column(lat1)) / 2)
    lon_term = F.sin(F.radians(column(lon2) - column(lon1)) / 2)
    haversine = F.pow(lat_term, 2) + F.cos(F.radians(lat1)) * F.cos(
        F.radians(lat2)
    ) * F.pow(lon_term, 2)
    return F.asin(F.sqrt(F.when(haversine > 1, 1.0).otherwise(F.abs(haversine)))) * (
        2 * EARTH_RADIUS_KM
    )


def earth_centred_km(lat: ColumnOrName, lon: ColumnOrName) -> dict[str, Column]:
    """Convert to Earth-centred Cartesian ``x``, ``y`` and ``z``, avoiding antimeridian and polar edge cases."""
    phi, theta = F.radians(lat), F.radians(lon)
    axis_distance = F.cos(phi) * EARTH_RADIUS_KM
    return {
        "x": axis_distance * F.cos(theta),
        "y": axis_distance * F.sin(theta),
        "z": F.sin(phi) * EARTH_RADIUS_KM,
    }


def geographic_cell(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return the 1 km grid cell ID as ``east:north``, or ``unknown`` if either coordinate is null."""
    east = F.floor((column(lon) - GRID_ORIGIN_LON) * KM_PER_DEGREE_LON).cast("string")
    north = F.floor((column(lat) - GRID_ORIGIN_LAT) * KM_PER_DEGREE_LAT).cast("string")
    return F.coalesce(F.concat(east, F.lit(":"), north), F.lit("unknown"))


def weather_cell_id(lat: ColumnOrName, lon: ColumnOrName) -> Column:
    """Return the cell ID used in the forecast archive, or null if either coordinate is null."""
    has_coordinates = column(lat).isNotNull() & column(lon).isNotNull()
    return F.when(has_coordinates, F.format_string("hrrr_%.6f_%.6f", lat, lon))
