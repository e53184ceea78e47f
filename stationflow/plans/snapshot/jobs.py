"""Jobs on the network's latest polls. Except for ``network_summary``, they parse only the most recent records."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from stationflow.operators import snapshot, weather_joins
from stationflow.operators.checks import require_empty
from stationflow.operators.cleaning import get_latest_poll_times
from stationflow.operators.keys import summarize_join_keys
from stationflow.plans import datasets
from stationflow.plans.run import RunContext
from stationflow.schemas import INVENTORY_COUNTS
from stationflow.settings import DEFAULTS, Settings


def _load_latest_polls(run: RunContext) -> DataFrame:
    silver_df = datasets.silver_status(run)
    return snapshot.get_polls_at(silver_df, get_latest_poll_times(silver_df, 1))


def _load_latest_polls_and_changes(run: RunContext) -> tuple[DataFrame, DataFrame]:
    silver_df = datasets.silver_status(run)
    poll_times = get_latest_poll_times(silver_df, 2)
    return snapshot.get_polls_at(silver_df, poll_times[:1]), snapshot.snapshot_changes(
        silver_df, poll_times
    )


def _load_latest_listing(run: RunContext) -> DataFrame:
    return datasets.get_latest_listing(datasets.versions(run))


def latest_snapshot(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join the latest poll one-to-one with the latest listing, and add service state, report age and capacity gap."""
    run = RunContext(spark, data_dir, settings)
    polls = _load_latest_polls(run)
    listing = _load_latest_listing(run)
    join_key_stats = run.publish(
        "snapshot_matches", summarize_join_keys(polls, listing, ["station_id"])
    )
    require_empty(
        join_key_stats.filter("left_repeated + right_repeated > 0"),
        "stations and listing do not match one to one",
    )
    return snapshot.enrich_snapshot(polls, listing).select(
        "station_id",
        "fetched_at",
        "has_info",
        "station_name",
        "capacity",
        "lat",
        "lon",
        *INVENTORY_COUNTS,
        "is_active",
        "report_age_min",
        "capacity_gap",
        "available_slots",
        "bike_share",
    )


def snapshot_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count missing values, stale reports and capacity gaps in the latest poll, by service state."""
    run = RunContext(spark, data_dir, settings)
    return snapshot.summarize_snapshot_quality(
        snapshot.enrich_snapshot(_load_latest_polls(run), _load_latest_listing(run))
    )


def network_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute network-wide totals of bikes, docks and constrained stations for each poll."""
    return snapshot.summarize_network(
        datasets.polls(RunContext(spark, data_dir, settings))
    )


def snapshot_changes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the two latest polls for each station, and publish a summary of the changes."""
    run = RunContext(spark, data_dir, settings)
    _, changes = _load_latest_polls_and_changes(run)
    run.publish("snapshot_change_summary", snapshot.summarize_changes(changes))
    return changes


def snapshot_change_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single-row summary of network changes between the two latest polls."""
    _, changes = _load_latest_polls_and_changes(RunContext(spark, data_dir, settings))
    return snapshot.summarize_changes(changes)


def availability_histograms(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count stations by availability bucket, by bike share and by their latest change in bike count."""
    return snapshot.build_availability_histograms(
        *_load_latest_polls_and_changes(RunContext(spark, data_dir, settings))
    )


def snapshot_watch_lists(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the top ten stations for each of the four watch list criteria."""
    run = RunContext(spark, data_dir, settings)
    polls, changes = _load_latest_polls_and_changes(run)
    return snapshot.build_watch_lists(
        snapshot.enrich_snapshot(polls, _load_latest_listing(run)), changes
    )


def _cells(run: RunContext) -> DataFrame:
    listing = _load_latest_listing(run)
    lookup = datasets.build_cell_lookup(run, weather_joins.station_places(listing))
    return snapshot.cell_availability(
        snapshot.enrich_snapshot(_load_latest_polls(run), listing), lookup
    )


def cell_availability(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish current bike and dock counts per weather cell, along with ``weather_mapping_coverage``."""
    run = RunContext(spark, data_dir, settings)
    cells = run.publish("cell_availability", _cells(run))
    run.publish("weather_mapping_coverage", snapshot.summarize_mapping_coverage(cells))
    return cells


def weather_mapping_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single-row summary of weather cell coverage for current stations and of variation across cells."""
    return snapshot.summarize_mapping_coverage(
        _cells(RunContext(spark, data_dir, settings))
    )
