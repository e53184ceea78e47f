"""Exact geospatial nearest-neighbour search using equi-joins.

Sites are indexed in a hierarchical grid of cubes. At each level, a cube's edge is twice the search
radius (the ``reach`` column), so the eight cubes around a point contain every site within that radius.

1. Compare each point with one site from each surrounding non-empty cube at every level. This gives an
   upper bound on the nearest-site distance. Keep only the finest level whose radius covers the bound.
2. Repeatedly split dense cubes into their children. Each iteration tightens the bound and prunes the
   cubes that lie entirely beyond it.
3. Compare the point with the few sites in the remaining cubes.

As a result, even a point far from a dense city is compared only with sites on the city's near edge.
"""

from __future__ import annotations

import math
from itertools import product

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.geo import (
    EARTH_RADIUS_KM,
    earth_centred_km,
    haversine_km,
    has_valid_coordinates,
)
from stationflow.operators.keys import first_by
from stationflow.session import checkpoint_dataframe, hint_join_by_size

_MAX_DISTANCE_KM = math.ceil(math.pi * EARTH_RADIUS_KM)
_MIN_SEARCH_RADIUS_KM = 0.001
_SCALE_STEP = 4
# Pad cube edges slightly, and distance bounds by 1 mm, so floating-point rounding cannot exclude a site.
_CUBE_EDGE_SQL = "(reach * 2.000001D)"
_TOLERANCE_KM = 1e-6
_COORDINATE_COLUMNS = ["lat", "lon"]
_CUBE_KEY = ["reach", "box"]


def with_nearest_site(
    points: DataFrame,
    sites: DataFrame,
    site_id_col: str,
    max_distance_km: float | None = None,
    max_sites_per_cube: int = 256,
) -> DataFrame:
    """Add the nearest site's ID and ``distance_km`` to each point, breaking ties by smallest ID.

    Both inputs need ``lat`` and ``lon``. Points with invalid coordinates or no site within ``max_distance_km``
    (inclusive) are kept with nulls. Sites with invalid coordinates are ignored. Cubes with more than
    ``max_sites_per_cube`` sites are subdivided before being searched, which does not affect the result.
    """
    radii = _search_radii(
        float(_MAX_DISTANCE_KM if max_distance_km is None else max_distance_km)
    )
    site_index = hint_join_by_size(_index(sites, site_id_col, radii))
    cubes = site_index.groupBy(*_CUBE_KEY).agg(
        *to_aliased_columns(site="min(site)", sites="count(*)")
    )

    # Deduplicate coordinates first so that each location is searched only once.
    locations = (
        points.filter(has_valid_coordinates(*_COORDINATE_COLUMNS))
        .select(*_COORDINATE_COLUMNS)
        .distinct()
    )
    candidate_cubes = checkpoint_dataframe(
        _find_candidate_cubes(locations, cubes, radii)
    )
    needs_split = (F.col("sites") > max_sites_per_cube) & (F.col("reach") > min(radii))
    while not candidate_cubes.filter(needs_split).isEmpty():
        child_cubes = _parts(candidate_cubes.filter(needs_split), cubes)
        candidate_cubes = checkpoint_dataframe(
            _prune_cubes(
                candidate_cubes.filter(~needs_split)
                .drop("bound")
                .unionByName(child_cubes)
            )
        )

    candidate_sites = candidate_cubes.select(*_COORDINATE_COLUMNS, *_CUBE_KEY).join(
        site_index, _CUBE_KEY
    )
    distances = candidate_sites.select(
        *_COORDINATE_COLUMNS,
        f"site.{site_id_col}",
        _distance_to_site().alias("distance_km"),
    )
    nearest = first_by(
        distances, _COORDINATE_COLUMNS, ["distance_km", site_id_col]
    ).filter(F.col("distance_km") <= max(radii))
    return points.join(nearest, _COORDINATE_COLUMNS, "left").select(
        *points.columns, site_id_col, "distance_km"
    )


def _search_radii(max_distance_km: float) -> list[float]:
    radii = [max_distance_km]
    while radii[-1] / _SCALE_STEP >= _MIN_SEARCH_RADIUS_KM:
        radii.append(radii[-1] / _SCALE_STEP)
    return radii


def _explode_search_radii(locations: DataFrame, radii: list[float]) -> DataFrame:
    return locations.withColumns(earth_centred_km(*_COORDINATE_COLUMNS)).withColumn(
        "reach", F.explode(F.lit(radii))
    )


def _cube_index(offset: tuple[float, ...]) -> Column:
    """Return the index of the cube containing the position shifted by ``offset`` edge lengths along each axis."""
    axes = ", ".join(
        f"floor({axis} / {_CUBE_EDGE_SQL} + {step}D) AS {axis}"
        for axis, step in zip("xyz", offset, strict=True)
    )
    return F.expr(f"struct({axes})")


def _distance_to_site() -> Column:
    return haversine_km("lat", "lon", "site.lat", "site.lon")


def _index(sites: DataFrame, site_id_col: str, radii: list[float]) -> DataFrame:
    """Build a spatial index that assigns each distinct site location to a cube at every level."""
    distinct_sites = (
        sites.filter(has_valid_coordinates(*_COORDINATE_COLUMNS))
        .groupBy(*_COORDINATE_COLUMNS)
        .agg(F.min(site_id_col).alias(site_id_col))
    )
    index_cols = to_aliased_columns(
        box=_cube_index((0, 0, 0)), site=F.struct(*_COORDINATE_COLUMNS, site_id_col)
    )
    return _explode_search_radii(distinct_sites, radii).select("reach", *index_cols)


def _find_candidate_cubes(
    locations: DataFrame, cubes: DataFrame, radii: list[float]
) -> DataFrame:
    """Find the non-empty cubes around each location at the finest level guaranteed to contain its nearest site."""
    neighbour_cube = F.explode(
        F.array(*[_cube_index(corner) for corner in product((-0.5, 0.5), repeat=3)])
    )
    occupied_cubes = (
        _explode_search_radii(locations, radii)
        .withColumn("box", neighbour_cube)
        .join(cubes, _CUBE_KEY)
    )
    covering_radii = F.filter(
        F.lit(radii), lambda radius: radius >= F.least("bound", F.lit(max(radii)))
    )
    return _prune_cubes(occupied_cubes).filter(
        F.col("reach") == F.array_min(covering_radii)
    )


def _parts(candidate_cubes: DataFrame, cubes: DataFrame) -> DataFrame:
    """Replace each location's candidate cubes with their non-empty children at the next finer level."""
    parent_index = F.struct(
        *[F.floor(F.col(f"box.{axis}") / _SCALE_STEP).alias(axis) for axis in "xyz"]
    )
    child_cubes = cubes.withColumn(
        "parent",
        F.struct(
            (F.col("reach") * _SCALE_STEP).alias("reach"), parent_index.alias("box")
        ),
    )
    return (
        candidate_cubes.select(
            *_COORDINATE_COLUMNS, *"xyz", F.struct(*_CUBE_KEY).alias("parent")
        )
        .join(child_cubes, "parent")
        .drop("parent")
    )


def _prune_cubes(candidate_cubes: DataFrame) -> DataFrame:
    """Add ``bound``, each location's distance to its nearest site so far, and drop cubes entirely beyond it."""
    upper_bound = F.min(_distance_to_site()).over(
        Window.partitionBy(*_COORDINATE_COLUMNS)
    )
    # The Euclidean distance to a cube is a lower bound on the great-circle distance to any site in it.
    squared_gaps = [
        f"pow(greatest(abs({axis} - (box.{axis} + 0.5D) * {_CUBE_EDGE_SQL}) - {_CUBE_EDGE_SQL} / 2, 0D), 2)"
        for axis in "xyz"
    ]
    return candidate_cubes.withColumn("bound", upper_bound).filter(
        f"sqrt({' + '.join(squared_gaps)}) <= bound + {_TOLERANCE_KM}"
    )
