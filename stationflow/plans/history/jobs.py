"""Jobs that process the full poll history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.columns import is_true
from stationflow.operators import cleaning, history, keys, onset
from stationflow.operators.bundles import station_day
from stationflow.operators.compare import table_diff
from stationflow.operators.rows import union_all
from stationflow.plans import datasets
from stationflow.plans.ingest.jobs import RECENT_KEY_WINDOW
from stationflow.plans.run import RunContext
from stationflow.schemas import POLL_COLUMNS, POLL_KEY
from stationflow.session import materialize
from stationflow.settings import DEFAULTS, Settings
from stationflow.sources.warehouse import TableLayout

_INVALID_KEYS_MESSAGE = "station-poll keys are missing or repeated"


def _key_findings(run: RunContext, status_violations: DataFrame) -> DataFrame:
    info_violations = keys.key_violations(run.table("bronze_info"), POLL_KEY)
    violations_by_table = {
        "bronze_status": status_violations,
        "bronze_info": info_violations,
    }
    violations = union_all(
        df.select(F.lit(name).alias("table_name"), "*")
        for name, df in violations_by_table.items()
    )
    return violations.withColumn(
        "is_recent",
        is_true(F.col("fetched_at") >= run.settings.now - RECENT_KEY_WINDOW),
    )


def key_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List missing and duplicate station-poll keys in both bronze tables; in strict mode, fail if there are any."""
    run = RunContext(spark, data_dir, settings)
    return run.enforce(
        _key_findings(run, keys.key_violations(run.table("bronze_status"), POLL_KEY)),
        _INVALID_KEYS_MESSAGE,
    )


def valid_polls(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return one typed row per station and poll, quarantining conflicting duplicates and rows with missing keys."""
    run = RunContext(spark, data_dir, settings)
    deduplicated = run.publish(
        "settled_polls", cleaning.deduplicate_polls(datasets.silver_status(run))
    )
    # Quarantine rows in their stored form to avoid casting them all a second time.
    stored_rows = run.stored_or("silver_status", lambda: run.table("bronze_status"))
    run.publish(
        "quarantined_polls", cleaning.get_quarantined_rows(stored_rows, deduplicated)
    )
    return keys.drop_conflicts(deduplicated)


def station_versions(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the station dimension with validity intervals, and quarantine the rejected rows."""
    run = RunContext(spark, data_dir, settings)
    silver = datasets.silver_info(run)
    deduplicated = cleaning.deduplicate_info(silver)
    versions, _ = run.publish_all(
        station_versions=cleaning.with_validity_end(
            cleaning.station_versions(deduplicated)
        ),
        quarantined_station_info=cleaning.get_quarantined_rows(silver, deduplicated),
    )
    return versions


def poll_change_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each poll's stockout states and the rates of change of its bike and dock counts."""
    return onset.compute_poll_rates(
        datasets.polls(RunContext(spark, data_dir, settings)), settings.onset
    )


def gold_predictors(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Validate the input keys, then fully rebuild the predictor table so that it includes late-arriving rows."""
    run = RunContext(spark, data_dir, settings)
    # A single aggregation both deduplicates the rows and counts duplicates for the key check.
    status = datasets.silver_status(run).select(*POLL_COLUMNS)
    deduplicated = materialize(
        keys.deduplicate_and_flag_conflicts(
            status, POLL_KEY, counted=True, bundle=station_day()
        )
    )
    run.report(
        "key_violations",
        _key_findings(run, keys.key_violations_from_counts(deduplicated, POLL_KEY)),
        _INVALID_KEYS_MESSAGE,
    )
    polls = keys.drop_conflicts(deduplicated).filter(~cleaning.is_missing_poll_key())
    versions = datasets.versions(run)
    predictors = onset.build_predictors(
        polls, versions, settings.onset, settings.zone, chronological=True
    )
    layout = TableLayout(
        day_of="fetched_at", comment="Point-in-time features of every valid poll."
    )
    return run.publish("gold_predictors", predictors, layout, chronological=True)


def gold_onset_targets(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rebuild the target table and its summary. Targets use future data, so they are stored separately from predictors."""
    run = RunContext(spark, data_dir, settings)
    layout = TableLayout(
        day_of="fetched_at",
        comment="Whether a station with bikes, or docks, runs out within the horizon.",
    )
    rebuilt_targets = onset.build_target_table(
        datasets.polls(run), settings.onset, chronological=True
    )
    targets = run.publish(
        "gold_onset_targets", rebuilt_targets, layout, chronological=True
    )
    run.publish("onset_label_summary", onset.summarize_labels(targets))
    return targets


def onset_label_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize the number of labeled polls and the onset rate for each outcome."""
    return onset.summarize_labels(
        datasets.load_targets(RunContext(spark, data_dir, settings))
    )


def diff_against_saved_targets(run: RunContext, polls: DataFrame) -> DataFrame:
    """Return the rows that differ between the saved target table and a rebuild from ``polls``, without writing anything."""
    saved_targets = run.stored("gold_onset_targets")
    return table_diff(
        saved_targets,
        onset.build_target_table(polls, run.settings.onset),
        station_day(),
    ).drop("horizon_minutes")


def target_rebuild_diff(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the rows that a rebuild would add to or remove from the warehouse's target table."""
    run = RunContext(spark, data_dir, settings)
    return diff_against_saved_targets(run, datasets.polls(run))


def _load_enriched_polls(run: RunContext, *attribute_columns: str) -> DataFrame:
    """Load valid polls enriched with station capacity and ``attribute_columns`` as of the poll time."""
    changes = history.select_changed_details(
        datasets.versions(run), ["capacity", *attribute_columns]
    )
    return history.enrich_polls(datasets.polls(run), changes)


def observation_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return a single-row profile of the history: time range, missing metadata, stockouts and inventory above capacity."""
    return history.profile_observations(
        _load_enriched_polls(RunContext(spark, data_dir, settings))
    )


def capacity_excess_outliers(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the ten polls whose bike and dock counts most exceed the station's capacity as of the poll time."""
    return history.find_capacity_excess_outliers(
        _load_enriched_polls(RunContext(spark, data_dir, settings), "station_name")
    )


def station_period_profile(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute each station's shortage rates and fill level per quarter of the local day, with coordinates for mapping."""
    enriched_polls = _load_enriched_polls(
        RunContext(spark, data_dir, settings), "lat", "lon"
    )
    return history.profile_station_periods(enriched_polls, settings.zone)


def hourly_shortage_rates(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute stockout and onset rates for bikes and docks by local hour and weekend flag."""
    targets = onset.compute_onset_targets(
        datasets.polls(RunContext(spark, data_dir, settings)), settings.onset
    )
    return history.compute_hourly_shortage_rates(targets, settings.zone)
