"""Probability calibration: map raw probability estimates, which may be out of range, into (0, 1)."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.scores import clip

# Within about this distance of 0 and 1, the log odds are smoothed so that they do not diverge.
_LOG_ODDS_SMOOTHING = 0.005
_MAX_LOG_ODDS = 25.0
_MIN_SLOPE = 0.1


@dataclass(frozen=True)
class Calibration:
    """Platt scaling on a score's smoothed log odds. It is strictly increasing, so it preserves rankings."""

    slope: float = 1.0
    intercept: float = 0.0

    def apply(self, score: Column) -> Column:
        """Return the calibrated probability, which is never exactly 0 or 1."""
        log_odds = clip(
            self.slope * _soft_log_odds(score) + self.intercept,
            -_MAX_LOG_ODDS,
            _MAX_LOG_ODDS,
        )
        return 1 / (1 + F.exp(-log_odds))


def fit_calibration(
    scored_df: DataFrame, score_col: str, label_col: str
) -> Calibration:
    """Fit a calibration by minimising log loss over all rows, pre-aggregated in Spark into a few thousand narrow bins.

    Weak L2 regularisation towards the default calibration keeps the fit finite on small or single-class data.
    """
    bin_ = F.round(
        clip(_soft_log_odds(F.col(score_col)), -_MAX_LOG_ODDS, _MAX_LOG_ODDS), 2
    )
    log_odds, counts, positives = np.array(
        sorted(scored_df.groupBy(bin_).agg(F.count("*"), F.sum(label_col)).collect()),
        float,
    ).T
    inputs = np.column_stack([log_odds, np.ones_like(log_odds)])
    prior = np.array([1.0, 0.0])

    def compute_loss(weights: np.ndarray) -> float:
        margins = inputs @ weights
        return (
            counts @ np.logaddexp(0, margins)
            - positives @ margins
            + np.square(weights - prior).sum() / 2
        )

    weights = prior
    for _ in range(25):
        probs = (1 + np.tanh(inputs @ weights / 2)) / 2
        gradient = inputs.T @ (counts * probs - positives) + weights - prior
        step = np.linalg.solve(
            inputs.T * (counts * probs * (1 - probs)) @ inputs + np.eye(2), gradient
        )
        candidates = (
            weights - step * step_size for step_size in (0, 1, 0.5, 0.1, 0.01)
        )
        weights = min(
            (candidate for candidate in candidates if candidate[0] >= _MIN_SLOPE),
            key=compute_loss,
        )
    return Calibration(*weights.tolist())


def _soft_log_odds(score: Column) -> Column:
    return F.asinh(score / _LOG_ODDS_SMOOTHING) - F.asinh(
        (1 - score) / _LOG_ODDS_SMOOTHING
    )
