"""Per-row losses and other expressions on predicted probabilities."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from stationflow.functions.columns import ColumnOrName, column, nan_to_null

# Keeps log loss finite for incorrect predictions of exactly 0 or 1.
LOG_LOSS_EPSILON = 1e-12
DEFAULT_THRESHOLD = 0.5


def clip(value: ColumnOrName, low: float | Column, high: float | Column) -> Column:
    """Clip the value to ``[low, high]``. Unlike ``least`` and ``greatest``, this preserves nulls."""
    value = column(value)
    return F.when(value < low, low).when(value > high, high).otherwise(value)


def clip_probability(probability: ColumnOrName) -> Column:
    """Clip the probability to ``[LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON]``."""
    return clip(probability, LOG_LOSS_EPSILON, 1 - LOG_LOSS_EPSILON)


def log_loss(
    probability: ColumnOrName = "probability", observed: ColumnOrName = "observed"
) -> Column:
    """Return the negative natural log of the probability assigned to the observed outcome."""
    clipped = clip_probability(probability)
    return -F.log(
        F.when(column(observed) == 1, clipped).when(column(observed) == 0, 1 - clipped)
    )


def constant_log_loss(forecast: ColumnOrName, event_rate: ColumnOrName) -> Column:
    """Return the mean log loss of a constant forecast, or null if the forecast is 0 or 1."""
    forecast = column(forecast)
    event_rate = column(event_rate)
    return -(event_rate * F.log(forecast) + (1 - event_rate) * F.log(1 - forecast))


def squared_error(
    probability: ColumnOrName = "probability", observed: ColumnOrName = "observed"
) -> Column:
    """Return the per-row squared error used in the Brier score."""
    return F.pow(column(probability) - column(observed), 2)


def skill(loss: ColumnOrName, baseline_loss: ColumnOrName) -> Column:
    """Return the skill score ``1 - loss / baseline_loss``, or null if the baseline loss is zero."""
    return 1 - F.try_divide(loss, baseline_loss)


def threshold_or_default(threshold: ColumnOrName) -> Column:
    """Return the decision threshold, falling back to ``DEFAULT_THRESHOLD`` if it is null or NaN."""
    return F.coalesce(nan_to_null(threshold), F.lit(DEFAULT_THRESHOLD))
