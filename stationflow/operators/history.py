"""Reports over the full poll history."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import NEW_YORK, is_weekend, local_hour
from stationflow.functions.columns import to_aliased_columns
from stationflow.operators.onset import OUTCOMES, with_stockout_states
from stationflow.operators.ranking import top_k
from stationflow.operators.timeline import (
    BROADCAST_THRESHOLD_BYTES,
    asof_join,
    drop_unchanged_versions,
)

# These counts cover every slot at a station; e-bikes are already included in the available bikes.
SLOT_COUNTS = (
    "num_bikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
)
REPORTED_TOTAL_SQL = " + ".join(f"CAST({name} AS BIGINT)" for name in SLOT_COUNTS)


def select_changed_details(
    versions: DataFrame, detail_cols: Sequence[str]
) -> DataFrame:
    """Drop the versions not needed for as-of lookups of ``detail_cols``. Stations are listed daily but rarely change.

    After an as-of join, a poll's ``info_at`` refers to a listing since which these columns have not changed,
    which is not necessarily the latest listing.
    """
    return drop_unchanged_versions(
        versions.select("station_id", "info_at", *detail_cols),
        ["station_id"],
        "info_at",
    )


def enrich_polls(polls: DataFrame, versions: DataFrame) -> DataFrame:
    """Add stockout states, station metadata as of each poll, and the ``excess`` of reported slots over capacity."""
    poll_states = with_stockout_states(polls).withColumn(
        "reported_total", F.expr(REPORTED_TOTAL_SQL)
    )
    enriched_polls = asof_join(
        poll_states,
        versions,
        ["station_id"],
        "fetched_at",
        "info_at",
        broadcast_bytes=BROADCAST_THRESHOLD_BYTES,
    )
    return enriched_polls.withColumn(
        "excess", F.expr("if(capacity > 0, reported_total - capacity, NULL)")
    )


def profile_observations(enriched_polls: DataFrame) -> DataFrame:
    """Summarize the time range, missing metadata, stockout shares and inventory above capacity in one row."""
    return enriched_polls.agg(
        *to_aliased_columns(
            first_poll="min(fetched_at)",
            last_poll="max(fetched_at)",
            polls="count(*)",
            stations="count(DISTINCT station_id)",
            polls_without_info="count_if(info_at IS NULL)",
            **{
                f"known_{outcome}_polls": f"count({outcome}_stockout)"
                for outcome in OUTCOMES
            },
            **{
                f"{outcome}_stockout_share": f"avg(int({outcome}_stockout))"
                for outcome in OUTCOMES
            },
            comparable_polls="count(excess)",
            percent_over_capacity="100 * avg(int(excess > 0))",
            largest_excess="max(excess)",
        )
    )


def find_capacity_excess_outliers(enriched_polls: DataFrame, k: int = 10) -> DataFrame:
    """Return the ``k`` polls whose reported slots exceed station capacity by the most."""
    output_cols = [
        "station_id",
        "station_name",
        "fetched_at",
        "capacity",
        "reported_total",
        "excess",
    ]
    over_capacity = enriched_polls.filter("excess > 0").select(*output_cols)
    return top_k(
        over_capacity, k, [F.desc("excess"), "station_id", "fetched_at"], "excess_rank"
    ).select("excess_rank", *output_cols)


def compute_hourly_shortage_rates(
    targets: DataFrame, time_zone: str = NEW_YORK
) -> DataFrame:
    """Compute the shares of polls with a current or upcoming stockout, by local hour and weekend flag."""
    group_cols = to_aliased_columns(
        hour=local_hour("fetched_at", time_zone),
        is_weekend=is_weekend("fetched_at", time_zone),
    )
    return targets.groupBy(*group_cols).agg(
        *to_aliased_columns(
            polls="count(*)",
            **{
                f"{outcome}_known_polls": f"count({outcome}_stockout)"
                for outcome in OUTCOMES
            },
            **{
                f"{outcome}_labelled_polls": f"count({outcome}_target)"
                for outcome in OUTCOMES
            },
            **{
                f"{outcome}_stockout_share": f"avg(int({outcome}_stockout))"
                for outcome in OUTCOMES
            },
            **{
                f"{outcome}_onset_share": f"avg({outcome}_target)"
                for outcome in OUTCOMES
            },
        )
    )


def profile_station_periods(
    enriched_polls: DataFrame, time_zone: str = NEW_YORK, period_hours: int = 6
) -> DataFrame:
    """Compute stockout rates and mean fill ratio per station, location and period of the local day."""
    period = (
        F.floor(local_hour("fetched_at", time_zone) / period_hours)
        .cast("int")
        .alias("period")
    )
    fill_ratio_sql = "if(capacity > 0 AND bike_stockout IS NOT NULL, least(num_bikes_available / capacity, 1D), NULL)"
    return (
        enriched_polls.filter("lat IS NOT NULL")
        .groupBy("station_id", "lat", "lon", period)
        .agg(
            *to_aliased_columns(
                **{
                    f"{outcome}_polls": f"count({outcome}_stockout)"
                    for outcome in OUTCOMES
                },
                **{
                    f"{outcome}_percent": f"100 * avg(int({outcome}_stockout))"
                    for outcome in OUTCOMES
                },
                mean_fullness=f"avg({fill_ratio_sql})",
            )
        )
    )
