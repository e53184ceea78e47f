"""Logistic regression and boosted trees, trained on Spark aggregates of all rows. Models score raw feature columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from itertools import accumulate, batched

from pyspark.ml.regression import GBTRegressionModel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.errors import NotEnoughDataError
from stationflow.models.blocks import Goal
from stationflow.models.boosting import HOLDOUT_COLUMN, BoostingConfig, grow_ensembles
from stationflow.models.calibration import Calibration, fit_calibration
from stationflow.models.ensembles import as_mllib_model
from stationflow.models.features import LABEL, VECTOR, Preprocessor, as_vector
from stationflow.models.newton import Weights, optimal_weights
from stationflow.operators.rows import literal_rows
from stationflow.session import map_concurrently

# Limit concurrency because each logistic fit caches its training data.
MAX_CONCURRENT_FITS = 2
DEFAULT_BOOSTING = BoostingConfig()


@dataclass(frozen=True)
class LogisticModel:
    """Logistic regression with inverse regularisation strength ``c``. Scoring uses native SQL, with no UDF."""

    preparation: Preprocessor
    intercept: float
    coefficients: Sequence[float]
    c: float | None = None

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Append only the positive-class probability, as ``output_col``."""
        shared_terms = self.preparation.shared_terms.values()
        level_terms = self.preparation.level_terms
        weighted_terms = [
            f"({weight!r}D) * ({term})"
            for term, weight in zip(shared_terms, self.coefficients, strict=False)
        ]
        weighted_terms += [
            f"coalesce(_weights[{i}], 0D) * {term}"
            for i, term in enumerate(level_terms)
        ]
        probability = F.expr(
            f"1 / (1 + exp(-({self.intercept!r}D + {' + '.join(weighted_terms)})))"
        )
        return self._with_level_weights(df).select(
            *df.columns, probability.alias(output_col)
        )

    def _with_level_weights(self, df: DataFrame) -> DataFrame:
        category = self.preparation.category
        if category is None:
            return df
        weights = batched(
            self.coefficients[len(self.preparation.shared_terms) :],
            len(self.preparation.level_terms),
        )
        level_weights = list(zip(self.preparation.levels, weights, strict=True))
        lookup_df = literal_rows(
            df.sparkSession, level_weights, f"{category} string, _weights array<double>"
        )
        # Safe to broadcast: the lookup table has at most ``MAX_LEVELS`` rows.
        return df.join(F.broadcast(lookup_df), category, "left")


@dataclass(frozen=True)
class TreeModel:
    """A fitted boosted tree ensemble and the calibration that converts its raw score to a probability."""

    preparation: Preprocessor
    trees: GBTRegressionModel
    calibration: Calibration = Calibration()

    def score(self, df: DataFrame, output_col: str = "probability") -> DataFrame:
        """Append only the positive-class probability, as ``output_col``."""
        scored_df = self.trees.transform(self.preparation.with_vector(df))
        return scored_df.select(
            *df.columns,
            self.calibration.apply(F.col(self.trees.getPredictionCol())).alias(
                output_col
            ),
        )


Model = LogisticModel | TreeModel


def has_both_classes(df: DataFrame, label_col: str = LABEL) -> bool:
    """Return whether the label column contains both 0 and 1."""
    return bool(df.agg(F.min(label_col) != F.max(label_col)).first()[0])


def fit_logistic(
    preprocessor: Preprocessor, features_df: DataFrame, c: float, label_col: str = LABEL
) -> LogisticModel:
    """Minimise ``c`` times the total log loss plus half the squared coefficients. The intercept is not regularised."""
    return fit_penalties(preprocessor, features_df, [c], label_col)[0]


def fit_penalties(
    preprocessor: Preprocessor,
    features_df: DataFrame,
    c_values: Sequence[float],
    label_col: str = LABEL,
) -> list[LogisticModel]:
    """Fit one logistic regression per value of C, reading the data only once."""
    (weights_by_c,) = optimal_weights(
        preprocessor,
        features_df,
        _build_goals(preprocessor, [(preprocessor, label_col)]),
        c_values,
    )
    return [_logistic_model(preprocessor, weights_by_c[c], c) for c in c_values]


def fit_logistics(
    preprocessor: Preprocessor,
    features_df: DataFrame,
    fit_specs: Sequence[tuple[Preprocessor, str]],
    c: float,
) -> list[LogisticModel]:
    """Fit one logistic regression per (feature subset, label) pair, sharing passes over the data."""
    if not fit_specs:
        return []
    solutions = optimal_weights(
        preprocessor, features_df, _build_goals(preprocessor, fit_specs), [c]
    )
    return [
        _logistic_model(subset, weights_by_c[c], c)
        for (subset, _), weights_by_c in zip(fit_specs, solutions, strict=True)
    ]


def _build_goals(
    preprocessor: Preprocessor, fit_specs: Sequence[tuple[Preprocessor, str]]
) -> list[Goal]:
    terms = list(preprocessor.shared_terms)
    return [
        Goal(label_col, [terms.index(name) for name in subset.shared_terms])
        for subset, label_col in fit_specs
    ]


def _logistic_model(
    preprocessor: Preprocessor, weights: Weights, c: float
) -> LogisticModel:
    intercept, *shared_weights = weights.shared.tolist()
    return LogisticModel(
        preprocessor,
        intercept,
        [*shared_weights, *weights.by_level.ravel().tolist()],
        float(c),
    )


def fit_boosted_trees(
    preprocessor: Preprocessor,
    features_df: DataFrame,
    config: BoostingConfig = DEFAULT_BOOSTING,
    label_col: str = LABEL,
) -> TreeModel:
    """Fit boosted trees on the Brier score. ``is_held_out`` rows are used only for early stopping and calibration.

    The trees take first-order gradient steps, so with log loss the margins need hundreds of trees to reach
    the scale of log odds. Squared loss needs only a few dozen.
    """
    return fit_ensembles(
        preprocessor, features_df, [(preprocessor, label_col)], config
    )[0]


def fit_ensembles(
    preprocessor: Preprocessor,
    features_df: DataFrame,
    fit_specs: Sequence[tuple[Preprocessor, str]],
    config: BoostingConfig = DEFAULT_BOOSTING,
) -> list[TreeModel]:
    """Fit one boosted tree ensemble per (feature subset, label) pair, sharing passes over the data."""
    if not fit_specs:
        return []
    if not has_both_classes(features_df, HOLDOUT_COLUMN):
        raise NotEnoughDataError(
            f"{preprocessor.examples} training rows are too few to hold some out for boosting"
        )
    spark = features_df.sparkSession
    goals = _build_goals(preprocessor, fit_specs)
    ensembles = grow_ensembles(
        preprocessor,
        features_df,
        goals,
        config,
        lambda losses: stopping_round(losses, config),
    )

    def build_calibrated_model(i: int) -> TreeModel:
        (subset, label_col), input_indices = fit_specs[i], goals[i].inputs
        trees = as_mllib_model(spark, ensembles[i], input_indices)
        holdout_df = features_df.filter(HOLDOUT_COLUMN).withColumn(
            VECTOR, as_vector(preprocessor.inputs[index] for index in input_indices)
        )
        return TreeModel(
            subset,
            trees,
            fit_calibration(
                trees.transform(holdout_df), trees.getPredictionCol(), label_col
            ),
        )

    return map_concurrently(spark, build_calibrated_model, range(len(fit_specs)))


def stopping_round(losses: Sequence[float], config: BoostingConfig) -> int | None:
    """Return the first round at which the last ``patience`` trees improved the loss too little, or ``None``."""
    best_losses = list(accumulate(losses, min))
    loss_pairs = enumerate(
        zip(best_losses, best_losses[config.patience :], strict=False),
        config.patience + 1,
    )
    return next(
        (
            num_trees
            for num_trees, (before, after) in loss_pairs
            if after >= before * (1 - config.min_gain)
        ),
        None,
    )


def truncate_ensemble(model: GBTRegressionModel, num_trees: int) -> GBTRegressionModel:
    """Return a model with the first ``num_trees`` trees. MLlib exposes the required constructor only on the JVM."""
    java_model = model._java_obj
    java_class = getattr(
        SparkSession.active()._jvm, "org.apache.spark.ml.regression.GBTRegressionModel"
    )
    return GBTRegressionModel(
        java_class(
            java_model.uid(),
            java_model.trees()[:num_trees],
            java_model.treeWeights()[:num_trees],
        )
    )
