"""Jobs that build the 15-minute grid and its reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.calendar import is_weekend, local_date, local_hour
from stationflow.functions.columns import to_aliased_columns
from stationflow.operators import cohort, grid, grid_reports, standard
from stationflow.operators.checks import require_valid
from stationflow.plans import datasets
from stationflow.plans.run import RunContext
from stationflow.session import materialize
from stationflow.settings import DEFAULTS, Settings
from stationflow.sources.warehouse import TableLayout

DAILY_GRID_LAYOUT = TableLayout(
    day_of=grid.TIME,
    comment="State, features and labels of every station at every grid time.",
)


def standard_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the unflagged status history in the standard schema, one row per station and feed version."""
    run = RunContext(spark, data_dir, settings)
    return run.publish(
        "standard_status", standard.standard_status(datasets.load_readings(run))
    )


def standard_station_info(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish one row per station, summarizing its full station information history."""
    run = RunContext(spark, data_dir, settings)
    return run.publish(
        "standard_station_info",
        standard.standardize_stations(datasets.silver_info(run)),
    )


def cadence_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check that the median snapshot interval is within the grid tolerance; in strict mode, fail if it is not."""
    run = RunContext(spark, data_dir, settings)
    audit = grid_reports.summarize_snapshot_cadence(
        datasets.load_readings(run), settings.grid.tolerance
    )
    run.enforce(
        audit.filter("NOT cadence_ok"),
        "the median gap between snapshots exceeds the tolerance",
    )
    return audit


def grid_states(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Resample the history to 15-minute intervals, using each station's latest non-stale state."""
    return grid.select_state_columns(
        datasets.load_grid_labels(RunContext(spark, data_dir, settings))
    )


def grid_features(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute model features for each station and grid timestamp."""
    run = RunContext(spark, data_dir, settings)
    features = datasets.with_grid_features(run, datasets.load_grid_labels(run))
    return features.select(*grid.GRID_KEY, *grid.feature_columns(settings.grid))


def grid_labels(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each grid row with the station's state at the horizon, with an exclusion reason for ineligible rows."""
    labels = datasets.load_grid_labels(RunContext(spark, data_dir, settings))
    state_columns = ("is_empty_now", "is_full_now")
    return labels.select(
        *grid.GRID_KEY,
        *state_columns,
        *grid.LABEL_COLUMNS,
        "exclusion_reason",
        "eligible",
    )


def build_grid_range(run: RunContext, silver: DataFrame) -> DataFrame:
    """Overwrite the published examples in the run's time range with those built from ``silver``, and return the table."""
    settings = run.settings
    bounds = settings.grid_start, settings.grid_end
    examples = grid.grid_examples(
        standard.standardize_readings(silver, settings.status_columns),
        settings.grid,
        *bounds,
    )
    updates = datasets.with_grid_features(run, examples).withColumn(
        "build_run", F.lit(settings.build_run)
    )

    def validate(df: DataFrame) -> None:
        require_valid(
            df,
            datasets.GRID_EXAMPLES,
            grid.GRID_KEY,
            grid.example_violation_rules(settings.grid),
        )

    return (
        run.warehouse.table(datasets.GRID_EXAMPLES)
        .replace_between(updates, *bounds, DAILY_GRID_LAYOUT, validate)
        .select(
            *grid.GRID_KEY,
            "build_run",
            "snapshot_ts",
            "state_age_min",
            "num_bikes_available",
            "num_docks_available",
            "capacity",
            *settings.grid.changes,
            "empty_label",
            "full_label",
            "label_snapshot_ts",
            "exclusion_reason",
            "eligible",
        )
    )


def grid_examples_incremental(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the published grid from ``grid_start`` to ``grid_end``, leaving rows outside that range unchanged.

    The new rows match the same range of a full build and are tagged with ``build_run``. With ``reuse``, the other
    grid jobs read this table instead of the status history.
    """
    run = RunContext(spark, data_dir, settings)
    return build_grid_range(run, datasets.silver_status(run))


def station_quality(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each station's grid coverage and shortage rates."""
    run = RunContext(spark, data_dir, settings)
    return run.publish(
        "station_quality", grid.station_quality(datasets.load_grid_labels(run))
    ).drop("events")


def _publish_cohort(run: RunContext, labels: DataFrame) -> DataFrame:
    quality, live_stations = run.publish_all(
        station_quality=grid.station_quality(labels),
        live_stations=datasets.live_status(run).select("station_id").distinct(),
    )
    cohort.require_shared_stations(quality, live_stations)
    return run.publish(
        "selected_stations",
        cohort.select_cohort(quality, live_stations, run.settings.cohort),
    )


def cohort_selection(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the cohort: the high-coverage live stations with the most shortages, plus a random sample of equal size."""
    run = RunContext(spark, data_dir, settings)
    return _publish_cohort(run, datasets.load_grid_labels(run))


def cohort_examples(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Select the cohort and publish its features and labels if they pass the leakage checks."""
    run = RunContext(spark, data_dir, settings)
    labels = materialize(datasets.load_grid_labels(run))
    cohort_labels = labels.join(
        _publish_cohort(run, labels).select("station_id", "selection_stratum"),
        "station_id",
    )
    examples = datasets.with_grid_features(run, cohort_labels).select(
        *grid.GRID_KEY,
        "snapshot_ts",
        "state_age_min",
        *grid.feature_columns(settings.grid),
        *grid.LABEL_COLUMNS,
        "eligible",
        "exclusion_reason",
        "selection_stratum",
    )
    return run.publish(
        "cohort_examples",
        examples,
        TableLayout(
            comment="Features and labels of the selected stations at every grid time, usable or not."
        ),
        lambda df: require_valid(
            df,
            "cohort_examples",
            grid.GRID_KEY,
            grid.example_violation_rules(settings.grid),
        ),
    )


def exclusion_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count grid rows by eligibility and exclusion reason."""
    return grid_reports.summarize_exclusions(
        datasets.load_grid_labels(RunContext(spark, data_dir, settings))
    )


def transition_matrix(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Count state transitions (empty, neither, full) over one horizon to gauge the strength of the persistence baseline."""
    return grid_reports.compute_transition_matrix(
        datasets.load_grid_labels(RunContext(spark, data_dir, settings))
    )


def stockout_episodes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stockout episodes: contiguous periods in which a station stayed empty or stayed full."""
    return grid_reports.stockout_episodes(
        datasets.load_grid_labels(RunContext(spark, data_dir, settings)), settings.grid
    )


def episode_length_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize stockout episode durations."""
    return grid_reports.summarize_episode_lengths(
        stockout_episodes(spark, data_dir, settings), settings.grid
    )


def _labels_by_stratum(run: RunContext) -> DataFrame:
    labels = datasets.materialize_grid_labels(run)
    return cohort.with_stratum(labels, datasets.selected_stations(run, labels))


def _hourly_rates(labels: DataFrame, timezone: str) -> DataFrame:
    group_columns = to_aliased_columns(
        is_weekend=is_weekend(grid.TIME, timezone),
        hour_local=local_hour(grid.TIME, timezone),
    )
    return grid_reports.compute_shortage_rates(labels, group_columns)


def stratum_hourly_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute station empty and full rates by cohort stratum, weekend flag and local hour."""
    return _hourly_rates(
        _labels_by_stratum(RunContext(spark, data_dir, settings)), settings.zone
    )


def daily_shortage_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute station empty and full rates by cohort stratum and local date, and publish the hourly rates."""
    run = RunContext(spark, data_dir, settings)
    labels = _labels_by_stratum(run)
    run.publish("stratum_hourly_rates", _hourly_rates(labels, settings.zone))
    return grid_reports.compute_shortage_rates(
        labels, [local_date(grid.TIME, settings.zone).alias("date_local")]
    )
