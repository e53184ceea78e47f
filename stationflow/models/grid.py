"""Training and scoring for models that predict whether a station is empty or full one horizon after a grid time."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import datetime, timedelta
from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.errors import NotEnoughDataError
from stationflow.functions.calendar import NEW_YORK
from stationflow.functions.columns import is_sampled, to_aliased_columns
from stationflow.functions.instants import MINUTE, shift
from stationflow.models.boosting import HOLDOUT_COLUMN, BoostingConfig
from stationflow.models.features import Preprocessor, fit_feature_stats
from stationflow.models.learners import (
    DEFAULT_BOOSTING,
    Model,
    fit_ensembles,
    fit_logistics,
)
from stationflow.models.store import StoredModel
from stationflow.operators import grid, priors
from stationflow.operators.grid import (
    DEFAULT_RULES,
    GRID_KEY,
    OUTCOMES,
    TIME,
    GridRules,
)
from stationflow.operators.rows import literal_rows, get_latest_batch, unpivot_variants
from stationflow.operators.splits import VAL, held_out_rows, training_rows
from stationflow.schemas import INVENTORY_COUNTS
from stationflow.session import (
    map_concurrently,
    materialize,
    releasing_shuffles,
    get_target_parallelism,
)

# Model store names of the models used for live scoring.
MODEL_NAMES = {outcome: f"grid_{outcome}" for outcome in OUTCOMES}
LOGISTIC = "logistic"
LEARNERS = (LOGISTIC, "boosted_trees")
LOGISTIC_C = 1.0
CALIBRATED_PERSISTENCE = "persistence_calibrated"
# Baseline name -> score column prefix.
BASELINES = {
    "persistence": "p_persistence",
    CALIBRATED_PERSISTENCE: "p_calibrated",
    "station_hour_prior": "p_prior",
}
# Lookback window for live scoring.
SCORING_WINDOW = 115 * MINUTE

PREDICTION_SCHEMA = f"""
    station_id string, {TIME} timestamp, target_time_utc timestamp, snapshot_ts timestamp, state_age_min double,
    num_bikes_available int, num_docks_available int, p_empty double, p_full double,
    threshold_empty double, threshold_full double, pred_empty int, pred_full int,
    model_version_empty string, model_version_full string
"""
_SCORE_SCHEMA = f"""
    outcome string, model string, station_id string, {TIME} timestamp, split string, observed int, probability double
"""


class Trial(NamedTuple):
    """Specification of one model to train."""

    outcome: str
    learner: str
    features: tuple[str, ...]


def feature_groups(rules: GridRules = DEFAULT_RULES) -> dict[str, tuple[str, ...]]:
    """Return the model's feature names, grouped by type of signal."""
    return {
        "current_state": (
            *INVENTORY_COUNTS,
            "capacity",
            "fill_ratio",
            "is_empty_now",
            "is_full_now",
            "ebike_share",
        ),
        "momentum": tuple(rules.changes),
        "time": ("is_weekend", "tod_sin", "tod_cos", "dow_sin", "dow_cos"),
        "station_habits": priors.PRIOR_COLUMNS,
        "freshness": ("report_age_min",),
    }


class Experiment:
    """Training and held-out datasets prepared for model fitting. They are materialized on construction.

    Attributes:
        rates: Label rates in the training set.
        priors: Station priors fitted on the full training set.
        train: Training rows with out-of-fold priors, to prevent target leakage.
        held_out: Validation and test rows with baseline scores and the same priors used in live scoring.
    """

    def __init__(
        self,
        examples: DataFrame,
        rules: GridRules = DEFAULT_RULES,
        boosting_config: BoostingConfig = DEFAULT_BOOSTING,
    ) -> None:
        self.spark = examples.sparkSession
        self.groups = feature_groups(rules)
        self.features = tuple(name for group in self.groups.values() for name in group)
        self._boosting = boosting_config
        self._examples = examples

        train_df = training_rows(examples)
        self.rates = priors.training_rates(train_df)
        self.priors = materialize(priors.fit_priors(train_df, self.rates))
        # Tree split points are sampled by row position, so fix the partitioning and sort order for reproducibility.
        partitioned_df = priors.with_out_of_fold_priors(train_df).repartition(
            get_target_parallelism(self.spark), *GRID_KEY
        )
        held_out_df = priors.with_baselines(
            held_out_rows(examples), self.priors, self.rates
        )
        dfs = [partitioned_df.sortWithinPartitions(*GRID_KEY), held_out_df]
        with releasing_shuffles(self.spark):
            self.train, self.held_out = map_concurrently(self.spark, materialize, dfs)

    @property
    def validation(self) -> DataFrame:
        """The held-out rows in the validation split."""
        return self.held_out.filter(F.col("split") == VAL)

    def learnable_outcomes(self, *splits: str) -> list[str]:
        """Return the outcomes that have both classes in every given split."""
        class_checks = to_aliased_columns(
            **{
                outcome: f"min({outcome}_label) < max({outcome}_label)"
                for outcome in OUTCOMES
            }
        )
        split_results = (
            self._examples.filter(F.col("split").isin(*splits))
            .groupBy("split")
            .agg(*class_checks)
            .collect()
        )
        if len(split_results) < len(splits):
            return []
        return [
            outcome
            for outcome in OUTCOMES
            if all(row[outcome] for row in split_results)
        ]

    def fit(self, trials: Sequence[Trial]) -> dict[Trial, Model]:
        """Fit each trial on the full training set. Trials with the same learner share a cache and data passes."""
        if not trials:
            return {}
        feature_stats = fit_feature_stats(
            self.train,
            list(dict.fromkeys(name for trial in trials for name in trial.features)),
        )

        def build_fit_spec(trial: Trial) -> tuple[Preprocessor, str]:
            trial_stats = [
                stats for stats in feature_stats if stats.feature in trial.features
            ]
            return (
                Preprocessor(trial_stats, mark_missing=True),
                f"{trial.outcome}_label",
            )

        logistic_trials = [trial for trial in trials if trial.learner == LOGISTIC]
        tree_trials = [trial for trial in trials if trial.learner != LOGISTIC]
        preprocessor = Preprocessor(feature_stats, mark_missing=True)
        train_df = self.train.withColumn(
            HOLDOUT_COLUMN,
            is_sampled(GRID_KEY, self._boosting.holdout, self._boosting.seed),
        )
        features_df = preprocessor.vectors(
            train_df, [*[f"{outcome}_label" for outcome in OUTCOMES], HOLDOUT_COLUMN]
        )
        fitted = fit_logistics(
            preprocessor,
            features_df,
            [build_fit_spec(trial) for trial in logistic_trials],
            LOGISTIC_C,
        )
        fitted += fit_ensembles(
            preprocessor,
            features_df,
            [build_fit_spec(trial) for trial in tree_trials],
            self._boosting,
        )
        models = dict(zip([*logistic_trials, *tree_trials], fitted, strict=True))
        return {trial: models[trial] for trial in trials}

    def fit_candidates(self, outcomes: Sequence[str]) -> dict[tuple[str, str], Model]:
        """Fit both learners on all features and return the models keyed by (outcome, learner)."""
        models = self.fit(
            [
                Trial(outcome, learner, self.features)
                for outcome in outcomes
                for learner in LEARNERS
            ]
        )
        return {
            (trial.outcome, trial.learner): model for trial, model in models.items()
        }

    def held_out_scores(
        self, models: Mapping[tuple[str, str], Model], with_baselines: bool = False
    ) -> DataFrame:
        """Return one score per outcome, model and held-out example. Baselines cover the same outcomes as the models."""
        if not models:
            return literal_rows(self.spark, [], _SCORE_SCHEMA)
        scored_df, score_cols = self.held_out, {}
        for (outcome, learner), model in models.items():
            score_cols[outcome, learner] = f"p_{learner}_{outcome}"
            scored_df = model.score(scored_df, score_cols[outcome, learner])
            if with_baselines:
                score_cols |= {
                    (outcome, name): f"{prefix}_{outcome}"
                    for name, prefix in BASELINES.items()
                }
        variants = {
            score_col: {
                "outcome": F.lit(y),
                "model": F.lit(name),
                "observed": f"{y}_label",
                "probability": score_col,
            }
            for (y, name), score_col in score_cols.items()
        }
        unpivoted_df = unpivot_variants(
            scored_df, [*GRID_KEY, "split"], "_score", variants
        )
        return unpivoted_df.select(
            "outcome", "model", *GRID_KEY, "split", "observed", "probability"
        )


def live_features(
    status_df: DataFrame,
    now: datetime,
    rules: GridRules = DEFAULT_RULES,
    timezone: str = NEW_YORK,
    window: timedelta = SCORING_WINDOW,
) -> DataFrame:
    """Build all features except capacity for stations operating at the latest grid time. Raise if there are none."""
    examples = grid.grid_examples(
        status_df.filter(F.col("snapshot_ts").between(now - window, now)), rules
    )
    features_df = grid.with_features(examples, timezone).withColumn(
        "problem", grid.state_exclusion_reason()
    )
    latest_df = get_latest_batch(materialize(features_df), TIME)
    # Safe to collect: one row per exclusion reason, plus a null group for scorable stations.
    counts_by_reason = dict(latest_df.groupBy("problem").count().collect())
    if None not in counts_by_reason:
        raise NotEnoughDataError(
            f"no station can be scored as of {now}; exclusions: {counts_by_reason or 'no recent snapshots'}"
        )
    return latest_df.filter("problem IS NULL").drop("problem")


def score_live(
    features_df: DataFrame,
    priors_df: DataFrame,
    champions: Mapping[str, StoredModel],
    rules: GridRules = DEFAULT_RULES,
) -> DataFrame:
    """Return the champion models' empty and full probabilities and predictions for each station at the horizon."""
    scored_df = priors.with_priors(features_df, priors_df)
    for outcome in OUTCOMES:
        scored_df = champions[outcome].model.score(scored_df, f"p_{outcome}")
    return scored_df.select(
        *GRID_KEY,
        shift(TIME, rules.horizon).alias("target_time_utc"),
        "snapshot_ts",
        "state_age_min",
        "num_bikes_available",
        "num_docks_available",
        *[f"p_{y}" for y in OUTCOMES],
        *[F.lit(champions[y].threshold).alias(f"threshold_{y}") for y in OUTCOMES],
        *[
            (F.col(f"p_{y}") >= champions[y].threshold).cast("int").alias(f"pred_{y}")
            for y in OUTCOMES
        ],
        *[F.lit(champions[y].version).alias(f"model_version_{y}") for y in OUTCOMES],
        "capacity",
    )
