"""Subway disruption measures per station and hour. Zero means none was observed; null means unknown."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import NEW_YORK
from stationflow.functions.columns import (
    any_null,
    any_true,
    to_column_map,
    to_aliased_columns,
)
from stationflow.functions.instants import HOUR, Period, floor_time
from stationflow.functions.transit import canonical_route
from stationflow.operators.checks import Rules
from stationflow.operators.keys import (
    salted_join,
    deduplicate_and_flag_conflicts,
    drop_conflicts,
)
from stationflow.operators.panels import for_every_hour, hour_calendar, touched_hours
from stationflow.operators.subway import COMPLEX

PANEL_KEY = ("station_id", "hour_utc")
BIN_MINUTES = 15
BINS_PER_HOUR = 60 // BIN_MINUTES

# Maps each measure to the SQL predicate that selects its bins.
EXPOSURE_MEASURES = {
    "lost_minutes": "kind = 'attributed' AND lost",
    "partial_lost_minutes": "kind = 'attributed' AND partial_lost",
    "access_lost_minutes": "kind = 'attributed' AND access_lost",
    "diverted_minutes": "kind = 'attributed' AND diverted",
    "background_loss_minutes": "kind = 'background'",
}
COVERAGE_FLAGS = ("alert_gap", "alert_coverage_missing", "train_data_missing")
FEED_FLAGS = (
    "feed_problem",
    "feed_unjudged",
    "feed_status_missing",
    "feed_clock_ambiguous",
)
EPISODE_FLAGS = ("unmeasured_episode", "censored_alert_state")
QUALITY_FLAGS = (*COVERAGE_FLAGS, *FEED_FLAGS, *EPISODE_FLAGS)


def compute_exposure_minutes(
    bins: DataFrame, links: DataFrame, period: Period
) -> DataFrame:
    """Compute the minutes of each type of service loss for station-hours with at least one bin.

    Each hour's 15-minute bins are encoded as a bitmask. Bitwise OR avoids double-counting duplicate bins and
    overlapping complexes, and pre-aggregates each complex to one row per hour before the join.
    """
    bin_bit = f"shiftleft(1, int(minute(bin_utc) DIV {BIN_MINUTES}))"
    bitmasks = {
        name: f"bit_or(if({predicate}, {bin_bit}, 0))"
        for name, predicate in EXPOSURE_MEASURES.items()
    }
    measured_bins = bins.filter(
        F.col("kind").isin("attributed", "background") & period.contains("bin_utc")
    )
    per_complex = measured_bins.groupBy(
        COMPLEX, floor_time("bin_utc", HOUR).alias("hour_utc")
    ).agg(*to_aliased_columns(**bitmasks))
    minutes = {
        name: f"{BIN_MINUTES}L * bit_count(bit_or({name}))"
        for name in EXPOSURE_MEASURES
    }
    return (
        per_complex.join(links.select(COMPLEX, "station_id"), COMPLEX)
        .groupBy(*PANEL_KEY)
        .agg(*to_aliased_columns(**minutes))
    )


def exposure_violation_rules() -> Rules:
    """Return the data quality rules for exposure minutes, as predicates that match invalid rows."""
    return {"hours_over_60_minutes": F.greatest(*EXPOSURE_MEASURES) > 60}


def build_coverage_calendar(
    coverage: DataFrame, intervals: DataFrame, period: Period, zone: str = NEW_YORK
) -> DataFrame:
    """Build an hourly calendar for the period, flagging hours without confirmed alert archive or train data coverage."""

    def get_daily_coverage(kind: str, *columns: str) -> DataFrame:
        daily_df = coverage.filter(F.col("kind") == kind).select("day_ny", *columns)
        return drop_conflicts(deduplicate_and_flag_conflicts(daily_df, ["day_ny"]))

    gaps = intervals.filter("kind = 'alert_gap'").select(
        "start_at", "end_at", F.lit(True).alias("in_gap")
    )
    hours = (
        hour_calendar(coverage.sparkSession, period, zone)
        .join(
            get_daily_coverage("alert_day", "alerts_covered", "partial_gap"),
            "day_ny",
            "left",
        )
        .join(get_daily_coverage("train_day", "status"), "day_ny", "left")
        .join(
            touched_hours(gaps, "start_at", "end_at", period).distinct(),
            "hour_utc",
            "left",
        )
    )
    return hours.select(
        "hour_utc",
        "day_ny",
        *to_aliased_columns(
            alert_gap="alerts_covered IS NOT TRUE OR partial_gap IS TRUE OR in_gap IS TRUE",
            alert_coverage_missing="alerts_covered IS NULL OR partial_gap IS NULL",
            train_data_missing="status IS NULL OR status = 'missing'",
        ),
    )


def _hourly_feed_health(coverage: DataFrame, calendar: DataFrame) -> DataFrame:
    """Aggregate each feed's bins into health flags per UTC hour.

    Bins are logged in local time, so the two UTC hours that map to the same local hour when DST ends share their bins.
    """
    bins = coverage.filter("kind = 'feed_bin'").withColumn(
        "clock_hour", F.substring("clock", 1, 2)
    )
    health = bins.groupBy("feed_group", "day_ny", "clock_hour").agg(
        *to_aliased_columns(
            has_problem="bool_or(NOT feed_ok)",
            is_unjudged="bool_or(status = 'unjudged')",
            is_complete=(F.count_distinct("clock") == BINS_PER_HOUR)
            & ~F.bool_or(any_null(["feed_ok", "status"])),
        )
    )
    hour_lookup = calendar.select(
        "hour_utc", "day_ny", F.format_string("%02d", "hour_local").alias("clock_hour")
    )
    return health.join(hour_lookup, ["day_ny", "clock_hour"])


def compute_feed_quality(
    coverage: DataFrame, feeds: DataFrame, period: Period, zone: str = NEW_YORK
) -> DataFrame:
    """Compute quality flags for every station-hour. A flag is set if it applies to any of the station's ``feeds``."""
    calendar = hour_calendar(coverage.sparkSession, period, zone)
    health = _hourly_feed_health(coverage, calendar)
    feed_hours = for_every_hour(feeds, "station_id", period).join(
        health, ["feed_group", "hour_utc"], "left"
    )
    station_flags = feed_hours.groupBy(*PANEL_KEY).agg(
        *to_aliased_columns(
            feed_problem="bool_or(has_problem IS TRUE)",
            feed_unjudged="bool_or(is_unjudged IS TRUE)",
            feed_status_missing="bool_or(is_complete IS NOT TRUE)",
        )
    )
    ambiguity_flags = calendar.select(
        "hour_utc", F.col("is_ambiguous_hour").alias("feed_clock_ambiguous")
    )
    return station_flags.join(ambiguity_flags, "hour_utc", "left").select(
        *PANEL_KEY, *FEED_FLAGS
    )


def flag_uncertain_episodes(
    intervals: DataFrame, routes: DataFrame, period: Period
) -> DataFrame:
    """Flag station-hours that overlap an unmeasured disruption or an alert with no observed end.

    Intervals are aggregated to one row per route and hour before being joined to stations through ``routes``.
    """
    uncertain_intervals = intervals.filter(
        "(kind = 'episode' AND measure_status <> 'measured') OR (kind = 'alert_state' AND NOT end_observed)"
    )
    per_route = uncertain_intervals.withColumn(
        "symbol", F.explode("disrupted_routes")
    ).select("kind", "start_at", "end_at", canonical_route("symbol").alias("route_id"))
    flags = to_aliased_columns(
        unmeasured_episode="bool_or(kind = 'episode')",
        censored_alert_state="bool_or(kind = 'alert_state')",
    )
    route_hours = (
        touched_hours(per_route, "start_at", "end_at", period)
        .groupBy("route_id", "hour_utc")
        .agg(*flags)
    )
    station_route_hours = salted_join(routes, route_hours, ["route_id"], "station_id")
    return station_route_hours.groupBy(*PANEL_KEY).agg(
        *[F.bool_or(flag).alias(flag) for flag in EPISODE_FLAGS]
    )


def mask_flagged_measures(
    panel: DataFrame, flags: Sequence[str], measures: Iterable[str]
) -> DataFrame:
    """Add ``exposure_usable`` and each measure: null if any flag is set, otherwise its ``recorded_`` value or 0."""
    is_usable = F.when(
        any_null(flags), F.raise_error("a quality flag is null")
    ).otherwise(~any_true(flags))
    masked_measures = {
        name: f"if(exposure_usable, coalesce(recorded_{name}, 0), NULL)"
        for name in measures
    }
    return panel.withColumn("exposure_usable", is_usable).withColumns(
        to_column_map(masked_measures)
    )


def disruption_panel(
    feed_quality: DataFrame,
    calendar: DataFrame,
    episode_flags: DataFrame,
    exposure: DataFrame,
) -> DataFrame:
    """Build the dense station-hour panel by adding the other flags and masked minutes to ``compute_feed_quality`` output."""
    recorded_names = {name: f"recorded_{name}" for name in EXPOSURE_MEASURES}
    measurements = exposure.withColumnsRenamed(recorded_names).withColumn(
        "has_recorded_exposure", F.lit(True)
    )
    panel = (
        feed_quality.join(calendar, "hour_utc", "left")
        .join(episode_flags, list(PANEL_KEY), "left")
        .join(measurements, list(PANEL_KEY), "left")
        .fillna(False, [*EPISODE_FLAGS, "has_recorded_exposure"])
    )
    flags = [*QUALITY_FLAGS, "exposure_usable", "has_recorded_exposure"]
    masked_panel = mask_flagged_measures(panel, QUALITY_FLAGS, EXPOSURE_MEASURES)
    return masked_panel.select(
        *PANEL_KEY, "day_ny", *flags, *recorded_names.values(), *EXPOSURE_MEASURES
    )


def summarize_panel_usability(panel: DataFrame) -> DataFrame:
    """Return one row with the percentage of usable station-hours and the number excluded by each flag."""
    return panel.agg(
        *to_aliased_columns(
            station_hours="count(*)",
            usable_hours="count_if(exposure_usable)",
            usable_percent="100 * avg(int(exposure_usable))",
            **{f"{flag}_hours": f"count_if({flag})" for flag in QUALITY_FLAGS},
        )
    )
