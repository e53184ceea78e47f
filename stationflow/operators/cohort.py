"""Select a fixed-size cohort of stations with high data coverage for detailed analysis."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.errors import NotEnoughDataError
from stationflow.functions.columns import fraction_sort_key
from stationflow.session import checkpoint_dataframe

HIGH_EVENT_RATE = "high_event_rate"
SEEDED_RANDOM = "seeded_random"
UNSELECTED = "unselected"

# Midtown Manhattan, used as the centre when the cohort has no coordinates.
FALLBACK_CENTRE = (40.7549, -73.984)


@dataclass(frozen=True)
class CohortConfig:
    """Cohort size, minimum station coverage, and the seed for the randomly sampled half."""

    size: int = 100
    min_coverage: float = 0.9
    seed: int = 622


DEFAULT_COHORT_CONFIG = CohortConfig()


def restrict_to_stations(df: DataFrame, stations: DataFrame) -> DataFrame:
    """Filter ``df`` to rows whose station id appears in ``stations``."""
    return df.join(stations.select("station_id").distinct(), "station_id", "left_semi")


def require_shared_stations(history: DataFrame, live: DataFrame) -> None:
    """Raise if the tables share no station id, which means the two sources use different id schemes."""
    if restrict_to_stations(history, live).isEmpty():
        raise NotEnoughDataError("the history and the live feed share no station id")


def select_cohort(
    quality: DataFrame, live: DataFrame, rules: CohortConfig = DEFAULT_COHORT_CONFIG
) -> DataFrame:
    """Select live stations with enough coverage: half by highest shortage rate, the rest by seeded sampling.

    The sample is deterministic. To avoid leaking test data into the selection, pass ``quality`` for training weeks only.
    """
    candidates = checkpoint_dataframe(
        restrict_to_stations(
            quality.filter(F.col("coverage") >= rules.min_coverage), live
        )
    )
    event_rate_desc = fraction_sort_key("events", "nullif(eligible_points, 0)").desc()
    top_stations = candidates.orderBy(event_rate_desc, "station_id").limit(
        rules.size // 2
    )
    sampling_hash = F.md5(F.concat("station_id", F.lit(f":{rules.seed}")))
    remaining_stations = candidates.join(top_stations, "station_id", "left_anti")
    sampled_stations = remaining_stations.orderBy(sampling_hash, "station_id").limit(
        rules.size - rules.size // 2
    )
    selected = top_stations.withColumn(
        "selection_stratum", F.lit(HIGH_EVENT_RATE)
    ).unionByName(
        sampled_stations.withColumn("selection_stratum", F.lit(SEEDED_RANDOM))
    )
    return selected.selectExpr(
        "station_id",
        "selection_stratum",
        "coverage",
        "empty_rate",
        "full_rate",
        "empty_rate + full_rate AS event_rate",
    )


def with_stratum(df: DataFrame, cohort: DataFrame) -> DataFrame:
    """Add each station's ``stratum``, which is ``unselected`` outside the cohort."""
    strata = cohort.select("station_id", F.col("selection_stratum").alias("stratum"))
    # Safe to broadcast: a cohort has at most ``CohortConfig.size`` rows.
    return df.join(F.broadcast(strata), "station_id", "left").fillna(
        {"stratum": UNSELECTED}
    )


def cohort_centre(
    cohort: DataFrame,
    stations: DataFrame,
    fallback: tuple[float, float] = FALLBACK_CENTRE,
) -> DataFrame:
    """Return one row with the cohort's mean ``lat`` and ``lon`` to four decimals, or ``fallback`` if either is null."""
    centroid = restrict_to_stations(stations, cohort).agg(
        *[F.round(F.avg(name), 4).alias(name) for name in ("lat", "lon")]
    )
    has_coordinates = F.expr("lat IS NOT NULL AND lon IS NOT NULL")
    return centroid.select(
        F.when(has_coordinates, F.col("lat")).otherwise(fallback[0]).alias("lat"),
        F.when(has_coordinates, F.col("lon")).otherwise(fallback[1]).alias("lon"),
    )
