"""Monitoring jobs for the live system. Outcomes are always recomputed with the labeling logic used in training.

The jobs read the ``prediction_log`` input, or the predictions stored in this warehouse if ``own_predictions`` is set.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.calendar import local_hour
from stationflow.functions.instants import DAY, EPOCH, HOUR
from stationflow.models.grid import PREDICTION_SCHEMA
from stationflow.operators import (
    cleaning,
    cohort,
    curves,
    grid,
    health,
    metrics,
    onset,
    predictions,
    priors,
    splits,
)
from stationflow.operators.ranking import top_k
from stationflow.operators.rows import (
    literal_rows,
    compute_time_bounds,
    filter_time_range,
    with_overall_group,
)
from stationflow.operators.timeline import asof_join
from stationflow.plans import datasets
from stationflow.plans.grid_models.jobs import (
    CALIBRATION_BINS,
    live_champions,
    score_and_store,
    split_examples,
)
from stationflow.plans.onset_models.jobs import ONSET_CALIBRATION_BINS
from stationflow.plans.run import RunContext
from stationflow.session import materialize
from stationflow.settings import DEFAULTS, Settings
from stationflow.sources.warehouse import TableLayout
from stationflow.streaming import collector

MONITORING_LOG = "monitoring_log"
NUM_WORST_STATIONS = 10


def _load_onset_predictions(run: RunContext) -> DataFrame:
    use_own = run.settings.own_predictions
    log_df = (
        predictions.to_onset_log(run.stored(datasets.ONSET_PREDICTIONS))
        if use_own
        else run.table("prediction_log")
    )
    return predictions.filter_by_horizon(log_df, run.settings.onset.horizon)


def _load_stored_grid_predictions(run: RunContext) -> DataFrame:
    table = run.published(datasets.GRID_PREDICTIONS)
    schema = f"{PREDICTION_SCHEMA}, capacity int, scored_at timestamp"
    return table.read() if table.exists() else literal_rows(run.spark, [], schema)


def _load_grid_predictions(run: RunContext) -> DataFrame:
    use_own = run.settings.own_predictions
    log_df = (
        predictions.to_grid_log(_load_stored_grid_predictions(run))
        if use_own
        else run.table("prediction_log")
    )
    return predictions.filter_by_horizon(log_df, run.settings.grid.horizon)


def _filter_to_monitoring_window(run: RunContext, log_df: DataFrame) -> DataFrame:
    """Keep predictions made at or after ``monitor_since``, rounded down to the hour."""
    since = run.settings.monitor_since
    return filter_time_range(
        log_df, "prediction_time", since and since - (since - EPOCH) % HOUR
    )


def _build_onset_outcomes(run: RunContext) -> DataFrame:
    log_df, rules, min_poll_time = (
        _filter_to_monitoring_window(run, _load_onset_predictions(run)),
        run.settings.onset,
        None,
    )
    if since := run.settings.monitor_since:
        # Targets are forward-looking, so earlier polls can be skipped at read time.
        min_poll_time = min(compute_time_bounds(log_df, "fetched_at") or [since])

    def filter_polls(df: DataFrame) -> DataFrame:
        return onset.filter_polls_for_targets(
            filter_time_range(df, "fetched_at", min_poll_time), log_df, rules
        )

    # The polls needed to label this warehouse's own predictions are in the silver table populated by the refresh.
    use_silver = (
        run.settings.own_predictions and run.published("silver_status").exists()
    )
    polls = (
        cleaning.valid_polls(filter_polls(run.stored("silver_status")))
        if use_silver
        else datasets.polls(run, filter_polls)
    )
    return predictions.join_onset_outcomes(
        log_df, onset.compute_onset_targets(polls, rules)
    )


def _build_grid_outcomes(run: RunContext) -> DataFrame:
    """Join grid predictions to their outcomes, using only readings near the prediction times.

    Outcomes come from the live feed if ``own_predictions`` is set, and from historical data otherwise.
    """
    log_df = _filter_to_monitoring_window(run, _load_grid_predictions(run))
    rules = run.settings.grid
    if run.can_reuse(datasets.GRID_EXAMPLES) and not run.settings.own_predictions:
        return predictions.grid_outcomes(log_df, datasets.load_grid_labels(run))
    readings = (
        datasets.live_status(run)
        if run.settings.own_predictions
        else datasets.load_grid_readings(run)
    )
    relevant_readings = grid.filter_readings_for_grid_times(
        readings, log_df.select("prediction_time"), rules
    )
    return predictions.grid_outcomes(
        log_df, grid.grid_examples(relevant_readings, rules, fill_outages=False)
    )


def _load_live_outcomes(run: RunContext) -> DataFrame:
    return run.stored_or("live_outcomes", lambda: _build_grid_outcomes(run))


def onset_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Label each stored onset prediction with whether a stockout followed."""
    return _build_onset_outcomes(RunContext(spark, data_dir, settings))


def hourly_log_loss(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly losses and rates for the onset models; ``monitor_since`` limits the lookback window."""
    return metrics.compute_hourly_performance(
        onset_outcomes(spark, data_dir, settings), settings.zone
    )


def onset_skill_summary(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Summarize each onset model's log loss, skill against a constant baseline, and ROC AUC."""
    return metrics.summarize_skill(
        onset_outcomes(spark, data_dir, settings), ["outcome"]
    )


def onset_roc_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the exact ROC curve for each onset model."""
    return curves.roc_curve(
        curves.score_cuts(onset_outcomes(spark, data_dir, settings), ["outcome"]),
        ["outcome"],
    )


def calibration_bins(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare predicted probabilities with observed event rates per calibration bin, for both model families."""
    run = RunContext(spark, data_dir, settings)
    onset_bins = metrics.calibration(
        _build_onset_outcomes(run), ["outcome"], ONSET_CALIBRATION_BINS
    )
    return onset_bins.union(
        metrics.calibration(_load_live_outcomes(run), ["outcome"], CALIBRATION_BINS)
    )


def _residuals_by_hour(outcomes: DataFrame, zone: str) -> DataFrame:
    return metrics.residuals(
        outcomes.withColumn("hour", local_hour("fetched_at", zone)), ["hour"]
    )


def hourly_residuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute onset model residuals by local hour of day."""
    return _residuals_by_hour(onset_outcomes(spark, data_dir, settings), settings.zone)


def station_residuals(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute onset model residuals by station, and publish hourly residuals and the ten highest-loss stations."""
    run = RunContext(spark, data_dir, settings)
    enriched_df = asof_join(
        _build_onset_outcomes(run),
        datasets.versions(run),
        ["station_id"],
        "fetched_at",
        "info_at",
    )
    geolocated_df = materialize(enriched_df.filter("lat IS NOT NULL"))
    stations = metrics.with_loss_share(
        metrics.residuals(geolocated_df, ["station_id", "lat", "lon"])
    )
    loss_order = [F.desc("total_log_loss"), "station_id", "lat", "lon"]
    run.publish_all(
        hourly_residuals=_residuals_by_hour(geolocated_df, settings.zone),
        largest_station_losses=top_k(
            stations, NUM_WORST_STATIONS, loss_order, "loss_rank", by=["outcome"]
        ),
    )
    return stations


def onset_risk_as_of(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank stations by risk in the latest onset batch as of ``risk_as_of``, for maps and top-N lists."""
    run = RunContext(spark, data_dir, settings)
    return predictions.rank_onset_risk(
        _load_onset_predictions(run), datasets.versions(run), settings.risk_as_of
    )


def grid_outcomes(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each stored 15-minute grid prediction with its observed outcome."""
    run = RunContext(spark, data_dir, settings)
    return run.publish("live_outcomes", _build_grid_outcomes(run))


def risk_board(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Rank and label stations by risk using the latest grid predictions."""
    run = RunContext(spark, data_dir, settings)
    return predictions.build_risk_board(
        _load_grid_predictions(run),
        datasets.versions(run),
        settings.grid.horizon,
        settings.zone,
    )


def grid_hourly_performance(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute hourly losses and rates for the grid models."""
    return metrics.compute_hourly_performance(
        _load_live_outcomes(RunContext(spark, data_dir, settings)), settings.zone
    )


def grid_classification_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute classification metrics for the grid models, overall and for the last 24 hours."""
    period_label = F.when(F.col("prediction_time") >= settings.now - DAY, "last_24h")
    outcomes = with_overall_group(
        _load_live_outcomes(RunContext(spark, data_dir, settings)),
        "period",
        period_label,
    )
    return metrics.compute_classification_metrics(outcomes, ["outcome", "period"])


def precision_recall_curve(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute exact precision-recall curves for all rows and for the harder subset not already in a stockout."""
    subset_label = F.when(F.col("state_now") == 0, "onset")
    outcomes = with_overall_group(
        _load_live_outcomes(RunContext(spark, data_dir, settings)),
        "subset",
        subset_label,
    )
    group_cols = ["outcome", "subset"]
    return curves.precision_recall_curve(
        curves.score_cuts(outcomes, group_cols), group_cols
    )


def best_f1_threshold(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find the threshold that maximizes F1 on observed outcomes for each live model version."""
    group_cols = ["outcome", "model_version"]
    thresholds = curves.score_cuts(
        _load_live_outcomes(RunContext(spark, data_dir, settings)), group_cols
    )
    return curves.best_f1_cut(thresholds, group_cols).join(
        curves.ranking_metrics(thresholds, group_cols).drop("roc_auc"), group_cols
    )


def transition_metrics(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Evaluate the grid models on state transitions, which a persistence baseline never predicts."""
    return metrics.compute_transition_metrics(
        _load_live_outcomes(RunContext(spark, data_dir, settings))
    )


def stratum_skill(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compare the test period's stored predictions with two baselines, per cohort stratum and overall."""
    run = RunContext(spark, data_dir, settings)
    labels = datasets.materialize_grid_labels(run)
    examples = split_examples(run, labels)
    rates = priors.training_rates(splits.training_rows(examples))
    outcomes = predictions.grid_outcomes(
        _load_grid_predictions(run), examples.filter(F.col("split") == splits.TEST)
    )
    stratified_df = cohort.with_stratum(
        priors.with_yardsticks(outcomes, rates), datasets.selected_stations(run, labels)
    )
    groups = with_overall_group(stratified_df, "stratum", F.col("stratum"))
    return metrics.compare_to_baselines(groups, ["outcome", "stratum"])


def _log_health(run: RunContext) -> DataFrame:
    runs = datasets.collector_runs(run)
    station_count = (
        datasets.load_latest_live_status(run, runs).agg(F.count("*")).scalar()
    )
    health_metrics = health.compute_health_metrics(
        runs, _load_grid_predictions(run), run.settings.now
    )
    outcomes, health_metrics = run.publish_all(
        live_outcomes=_build_grid_outcomes(run),
        vital_signs=health_metrics.withColumn(
            "stations_in_latest_snapshot", station_count
        ),
    )
    checks = health.evaluate_health_checks(
        health_metrics, outcomes, run.settings.now, run.settings.health
    )
    run.warehouse.table(MONITORING_LOG).append(checks, TableLayout(day_of="checked_at"))
    return checks


def _enforce_health_checks(run: RunContext, checks: DataFrame) -> None:
    run.enforce(checks.filter("fatal AND NOT ok"), "the live system is unhealthy")


def health_checks(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Check freshness, volume, failures and calibration, and log every check.

    In strict mode, a failed fatal check raises an error after the results are logged.
    """
    run = RunContext(spark, data_dir, settings)
    checks = _log_health(run)
    _enforce_health_checks(run, checks)
    return checks.select("check_name", "value", "ok", "fatal")


def live_grid_monitoring(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the 15-minute grid pipeline end to end: ingest, score every grid time, and evaluate against the live feed.

    Health checks are logged even if scoring fails. Publishes the risk board and hourly losses, and returns
    every stored prediction with its observed state, where available.
    """
    run = RunContext(spark, data_dir, settings)
    collector.collect_status(
        run.table("archive_files"), run.warehouse, settings.station_floor
    )
    collector.collect_info(run.table("archive_files"), run.warehouse)
    live_run = run.with_settings(reuse=True, own_predictions=True)
    examples = materialize(
        grid.grid_examples(
            datasets.live_status(live_run), settings.grid, fill_outages=False
        )
    )
    try:
        if champions := live_champions(run):
            eligible_examples = examples.filter(grid.state_exclusion_reason().isNull())
            score_and_store(
                live_run,
                grid.with_features(eligible_examples, settings.zone),
                champions,
            )
    finally:
        checks = _log_health(live_run)
    log_df = _load_grid_predictions(live_run)
    versions = datasets.versions(run)
    board = predictions.build_risk_board(
        log_df, versions, settings.grid.horizon, settings.zone
    )
    losses = metrics.compute_hourly_performance(
        run.stored("live_outcomes"), settings.zone
    )
    run.publish_all(live_risk_board=board, live_hourly_losses=losses)
    _enforce_health_checks(run, checks)
    return predictions.with_observed_states(
        _load_stored_grid_predictions(run), examples
    )


def health_dashboard(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the dashboard's summary metrics, and publish the last 24 hours of the monitoring log, newest first."""
    run = RunContext(spark, data_dir, settings)
    log_table = run.warehouse.table(MONITORING_LOG)
    if log_table.exists():
        recent_checks = log_table.between(
            "checked_at", settings.now - DAY, settings.now
        )
        run.publish(
            "recent_health_checks",
            recent_checks.orderBy(F.desc("checked_at"), "check_name"),
        )
    return health.compute_health_metrics(
        datasets.collector_runs(run), _load_grid_predictions(run), settings.now
    )
