"""Derived datasets shared by jobs across subject areas."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.instants import EPOCH
from stationflow.operators import (
    cleaning,
    cohort,
    dimension,
    grid,
    live,
    onset,
    standard,
    weather,
    weather_joins,
)
from stationflow.operators.keys import drop_conflicts
from stationflow.operators.rows import get_latest_batch, compute_time_bounds
from stationflow.plans.run import RunContext
from stationflow.session import materialize
from stationflow.streaming.collector import LIVE_STATUS, RUN_LOG

GRID_EXAMPLES = "grid_examples"
ONSET_PREDICTIONS = "onset_predictions"
GRID_PREDICTIONS = "grid_predictions"
REPLAYED_PREDICTIONS = "replayed_predictions"


def silver_status(run: RunContext) -> DataFrame:
    """Return all status rows with typed columns and quality flags."""
    return run.stored_or(
        "silver_status",
        lambda: cleaning.parse_and_flag_status(run.table("bronze_status")),
    )


def silver_info(run: RunContext) -> DataFrame:
    """Return all station information rows with typed columns and quality flags."""
    return run.stored_or(
        "silver_info", lambda: cleaning.parse_and_flag_info(run.table("bronze_info"))
    )


def polls(
    run: RunContext, time_filter: Callable[[DataFrame], DataFrame] = lambda df: df
) -> DataFrame:
    """Return one valid row per station and poll. ``time_filter`` may drop entire fetch times before any shuffle."""
    if run.can_reuse("settled_polls"):
        return time_filter(drop_conflicts(run.stored("settled_polls")))
    return cleaning.valid_polls(time_filter(silver_status(run)))


def versions(run: RunContext) -> DataFrame:
    """Return each station's version history with effective-from timestamps."""
    if run.can_reuse("station_versions"):
        return run.stored("station_versions").drop("next_info_at")
    return cleaning.station_versions(cleaning.deduplicate_info(silver_info(run)))


def get_latest_listing(station_versions: DataFrame) -> DataFrame:
    """Return the stations from the latest station information fetch."""
    return get_latest_batch(station_versions, "info_at")


def load_targets(run: RunContext) -> DataFrame:
    """Return the onset targets for each poll."""
    return run.stored_or(
        "gold_onset_targets",
        lambda: onset.compute_onset_targets(polls(run), run.settings.onset),
    )


def load_labelled_predictors(run: RunContext) -> DataFrame:
    """Return each poll's predictors and targets, either joined from the gold tables or computed in one pass."""
    if run.can_reuse("gold_predictors", "gold_onset_targets"):
        return onset.join_targets(
            run.stored("gold_predictors"), load_targets(run), run.settings.onset
        )
    return onset.build_predictors(
        polls(run),
        versions(run),
        run.settings.onset,
        run.settings.zone,
        with_targets=True,
    )


def load_readings(run: RunContext) -> DataFrame:
    """Return the unflagged status rows in the standard schema."""
    return standard.standardize_readings(
        silver_status(run), run.settings.status_columns
    )


def load_grid_readings(run: RunContext) -> DataFrame:
    """Return the published standard status (already deduplicated by feed version) or fall back to ``load_readings``."""
    if run.can_reuse("standard_status"):
        return run.stored("standard_status").withColumn(
            "fetched_at", F.col("snapshot_ts")
        )
    return load_readings(run)


def stations(run: RunContext) -> DataFrame:
    """Return one row per station, aggregated over its full history."""
    return run.stored_or(
        "standard_station_info", lambda: standard.standardize_stations(silver_info(run))
    )


def load_geolocated_stations(run: RunContext) -> DataFrame:
    """Return the stations whose latest record has a single valid position."""
    return dimension.stations_with_valid_position(
        dimension.audit_stations(silver_info(run), run.settings.stations_as_of)
    )


def load_grid_labels(run: RunContext) -> DataFrame:
    """Return each station's state, changes and labels at every grid time within the run's bounds."""
    settings = run.settings
    if run.can_reuse(GRID_EXAMPLES):
        return run.published(GRID_EXAMPLES).between(
            grid.TIME, settings.grid_start, settings.grid_end
        )
    return grid.grid_examples(
        load_grid_readings(run), settings.grid, settings.grid_start, settings.grid_end
    )


def materialize_grid_labels(run: RunContext) -> DataFrame:
    """Materialize the grid labels, without the count columns, for jobs that read them several times."""
    state_columns = [f"is_{outcome}_now" for outcome in grid.OUTCOMES]
    labels = [f"{outcome}_label" for outcome in grid.OUTCOMES]
    return materialize(
        load_grid_labels(run).select(
            *grid.GRID_KEY, "state_age_min", *state_columns, *labels, "eligible"
        )
    )


def with_grid_features(run: RunContext, examples: DataFrame) -> DataFrame:
    """Add all model features to the grid rows, unless already present (as in a published grid)."""
    if "capacity" in examples.columns:
        return examples
    return grid.with_features(
        grid.with_capacity(examples, stations(run)), run.settings.zone
    )


def _parsed_runs(run: RunContext, files: DataFrame | None = None) -> DataFrame:
    return live.collector_runs(
        run.table("archive_files") if files is None else files,
        run.settings.station_floor,
    )


def collector_runs(run: RunContext) -> DataFrame:
    """Return the run time, ``status`` and ``snapshot_ts`` of each collector run."""
    columns = ["run_id", "run_at", "status", live.snapshot_time().alias("snapshot_ts")]
    if run.can_reuse(RUN_LOG):
        return run.stored(RUN_LOG).select(*columns)
    return materialize(_parsed_runs(run).select(*columns))


def load_latest_live_status(run: RunContext, run_log: DataFrame) -> DataFrame:
    """Load the latest live snapshot as of now, according to ``collector_runs``, without reading older snapshots."""
    latest_runs = get_latest_batch(run_log, "snapshot_ts", run.settings.now)
    snapshot_ts, _ = compute_time_bounds(latest_runs, "snapshot_ts") or (EPOCH, EPOCH)
    if run.can_reuse(LIVE_STATUS):
        return run.published(LIVE_STATUS).between(
            "snapshot_ts", snapshot_ts, snapshot_ts
        )
    in_run_range = F.col("modified_at").between(
        *compute_time_bounds(latest_runs, "run_at") or (EPOCH, EPOCH)
    )
    status = live.build_live_status_rows(
        _parsed_runs(run, run.table("archive_files").filter(in_run_range))
    )
    return status.filter(F.col("snapshot_ts") == snapshot_ts)


def live_status(run: RunContext) -> DataFrame:
    """Return the live feed with one row per station and feed version."""
    return run.stored_or(
        LIVE_STATUS, lambda: live.build_live_status_rows(_parsed_runs(run))
    )


def selected_stations(run: RunContext, labels: DataFrame) -> DataFrame:
    """Return the stored station cohort, or select it from the given grid labels."""
    quality = grid.station_quality(labels)
    rules = run.settings.cohort
    return run.stored_or(
        "selected_stations",
        lambda: cohort.select_cohort(quality, live_status(run), rules),
    )


def build_cell_lookup(run: RunContext, positions: DataFrame) -> DataFrame:
    """Assign each station position to its weather cell."""
    return weather_joins.assign_cells(
        positions, weather.weather_cells(run.table("archive_files"))
    )
