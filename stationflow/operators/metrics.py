"""Evaluation metrics for scored rows with a ``probability`` and a binary ``observed`` label."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import NEW_YORK, local_label
from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.instants import HOUR, floor_time
from stationflow.functions.scores import (
    clip,
    constant_log_loss,
    log_loss,
    clip_probability,
    skill,
    squared_error,
)
from stationflow.operators.curves import AVERAGE_PRECISION, ROC_AUC, score_cuts
from stationflow.operators.rows import unpivot_variants, pivot_variants

MIN_REPORTABLE_ROWS = 30


def _mean_over_cuts(if_positive: Column, if_negative: Column) -> Column:
    total = F.sum(F.col("positives") * if_positive + F.col("negatives") * if_negative)
    return total / F.expr("sum(positives + negatives)")


def summarize_scores(
    threshold_counts: DataFrame, by: Sequence[str], **extra_aggs: str
) -> DataFrame:
    """Compute threshold-independent metrics per group from the output of ``curves.score_cuts``.

    Means are weighted by the counts at each score, which avoids a second pass over the scored rows.
    ``extra_aggs`` are additional SQL aggregate expressions over ``threshold_counts``.
    """
    score = F.col("threshold")
    one = F.lit(1)
    zero = F.lit(0)
    return threshold_counts.groupBy(*by).agg(
        *to_aliased_columns(
            predictions="sum(positives + negatives)",
            events="sum(positives)",
            event_rate=_mean_over_cuts(one, zero),
            mean_prediction=_mean_over_cuts(score, score),
            log_loss=_mean_over_cuts(log_loss(score, one), log_loss(score, zero)),
            brier=_mean_over_cuts(
                squared_error(score, one), squared_error(score, zero)
            ),
            average_precision=AVERAGE_PRECISION,
            roc_auc=ROC_AUC,
            **extra_aggs,
        )
    )


def evaluate(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute the ``summarize_scores`` metrics directly from scored rows."""
    return summarize_scores(score_cuts(scored, by), by)


def summarize_skill(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute log loss, its skill score against always predicting the group's event rate, and ROC AUC."""
    baseline = constant_log_loss("event_rate", "event_rate")
    return evaluate(scored, by).select(
        *by,
        "predictions",
        "event_rate",
        "mean_prediction",
        "log_loss",
        *to_aliased_columns(
            baseline_log_loss=baseline, skill=skill("log_loss", baseline)
        ),
        "roc_auc",
    )


def compute_classification_metrics(
    predictions: DataFrame, by: Sequence[str]
) -> DataFrame:
    """Compute the confusion matrix and metrics from a binary ``predicted`` column; division by zero gives 0."""
    confusion_cells = {"tp": (1, 1), "fp": (1, 0), "fn": (0, 1), "tn": (0, 0)}
    counts = predictions.groupBy(*by).agg(
        *to_aliased_columns(
            predictions="count(*)",
            **{
                name: f"count_if(predicted = {p} AND observed = {o})"
                for name, (p, o) in confusion_cells.items()
            },
            prevalence="avg(observed)",
            brier=F.avg(squared_error()),
        )
    )
    ratios = {
        "precision": "tp, tp + fp",
        "recall": "tp, tp + fn",
        "f1": "2 * tp, 2 * tp + fp + fn",
    }
    return counts.withColumns(
        {
            name: F.expr(f"coalesce(try_divide({terms}), 0)")
            for name, terms in ratios.items()
        }
    )


def calibration(
    scored: DataFrame,
    by: Sequence[str],
    num_bins: int,
    min_rows: int = MIN_REPORTABLE_ROWS,
) -> DataFrame:
    """Compare mean prediction with observed rate in equal-width, left-closed bins; the last bin includes 1."""
    bin_index = F.least(
        F.floor(clip("probability", 0.0, 1.0) * num_bins), F.lit(num_bins - 1)
    ).cast("int")
    binned = scored.withColumn("bin", bin_index)
    bin_edges = to_aliased_columns(
        bin_lo=f"bin / {num_bins}", bin_hi=f"(bin + 1) / {num_bins}"
    )
    return binned.groupBy(*by, "bin", *bin_edges).agg(
        *to_aliased_columns(
            predictions="count(*)",
            mean_prediction="avg(probability)",
            observed_rate="avg(observed)",
            is_reportable=f"count(*) >= {min_rows}",
        )
    )


def compute_hourly_performance(
    outcomes: DataFrame, zone: str = NEW_YORK, by: Sequence[str] = ("outcome",)
) -> DataFrame:
    """Aggregate losses and rates by group and UTC prediction hour, and add a local time label."""
    hourly = outcomes.groupBy(
        *by, floor_time("prediction_time", HOUR).alias("hour_utc")
    ).agg(
        *to_aliased_columns(
            predictions="count(*)",
            log_loss=F.avg(log_loss()),
            brier=F.avg(squared_error()),
            observed_rate="avg(observed)",
            predicted_rate="avg(probability)",
        )
    )
    metric_cols = hourly.drop(*by, "hour_utc").columns
    return hourly.select(
        *by, "hour_utc", local_label("hour_utc", zone).alias("hour_local"), *metric_cols
    )


def residuals(outcomes: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compute observed and predicted rates, mean residual and log loss per outcome and group."""
    observed = F.avg("observed")
    predicted = F.avg(clip_probability("probability"))
    return outcomes.groupBy("outcome", *by).agg(
        *to_aliased_columns(
            polls="count(*)",
            observed_rate=observed,
            predicted_rate=predicted,
            mean_residual=observed - predicted,
            mean_log_loss=F.avg(log_loss()),
            total_log_loss=F.sum(log_loss()),
        )
    )


def with_loss_share(group_residuals: DataFrame) -> DataFrame:
    """Add each group's percentage of its outcome's total log loss to the output of ``residuals``."""
    totals = group_residuals.groupBy("outcome").agg(
        F.sum("total_log_loss").alias("_all_loss")
    )
    # Safe to broadcast: there is only one row per outcome.
    joined = group_residuals.join(F.broadcast(totals), "outcome")
    return joined.withColumn(
        "loss_share_percent", F.expr("100 * total_log_loss / _all_loss")
    ).drop("_all_loss")


def compute_transition_metrics(outcomes: DataFrame) -> DataFrame:
    """Compute metrics for onsets and recoveries, inverting the label, probability and threshold for recoveries."""
    invert_if_recovery = "if(state_now = 1, 1 - {0}, {0})"
    transitions = outcomes.select(
        "outcome",
        *to_aliased_columns(
            subset="if(state_now = 1, 'recovery', 'onset')",
            observed=invert_if_recovery.format("observed"),
            probability=invert_if_recovery.format("probability"),
            is_flagged=f"{invert_if_recovery.format('probability')} >= {invert_if_recovery.format('threshold')}",
        ),
    )
    by = ["outcome", "subset"]
    threshold_counts = score_cuts(
        transitions,
        by,
        flagged="count_if(is_flagged)",
        caught="count_if(is_flagged AND observed = 1)",
    )
    summary = summarize_scores(
        threshold_counts,
        by,
        precision="try_divide(sum(caught), sum(flagged))",
        recall="try_divide(sum(caught), sum(positives))",
    )
    return summary.select(
        *by,
        "predictions",
        "events",
        "event_rate",
        "precision",
        "recall",
        "brier",
        "average_precision",
    )


def compare_to_baselines(scored: DataFrame, by: Sequence[str]) -> DataFrame:
    """Compare a model's ``probability`` with the ``persistence`` and ``climatology`` baselines on the same rows."""
    forecasts = {
        "model": "probability",
        "persistence": "persistence",
        "climatology": "climatology",
    }
    unpivoted = unpivot_variants(
        scored,
        [*by, "observed"],
        "forecast",
        {k: {"probability": v} for k, v in forecasts.items()},
    )
    summary = evaluate(unpivoted, [*by, "forecast"])
    pivot_keys = [*by, "predictions", "event_rate"]
    pivoted = pivot_variants(
        summary, pivot_keys, "forecast", list(forecasts), ["average_precision", "brier"]
    )
    skill_scores = {
        f"skill_vs_{name}": skill("brier_model", f"brier_{name}")
        for name in ("persistence", "climatology")
    }
    return pivoted.withColumns(skill_scores).drop("average_precision_climatology")
