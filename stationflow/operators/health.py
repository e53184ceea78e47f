"""Health checks for the live system as of a given timestamp; later data is ignored."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import is_true, to_aliased_columns
from stationflow.functions.instants import DAY, elapsed
from stationflow.functions.scores import squared_error
from stationflow.operators.live import FAILED, OK
from stationflow.operators.rows import unpivot_variants


@dataclass(frozen=True)
class HealthThresholds:
    """Thresholds for the live system's health checks."""

    max_snapshot_age_min: float = 25
    min_stations: int = 1000
    max_fail_rate: float = 0.1
    max_prediction_age_min: float = 30
    max_rate_gap: float = 0.05


DEFAULT_THRESHOLDS = HealthThresholds()


def filter_last_24_hours(df: DataFrame, time_col: str, now: datetime) -> DataFrame:
    """Return the rows in the 24 hours up to and including ``now``."""
    return df.filter(F.col(time_col).between(now - DAY, now))


def compute_health_metrics(
    runs: DataFrame, predictions: DataFrame, now: datetime
) -> DataFrame:
    """Return one row with the ages of the latest collected snapshot and latest prediction, and 24-hour run counts."""
    is_recent = F.col("run_at").between(now - DAY, now)
    latest_scored_at = (
        predictions.filter(F.col("scored_at") <= now).agg(F.max("scored_at")).scalar()
    )
    run_stats = runs.agg(
        F.max(F.when(F.col("snapshot_ts") <= now, F.col("snapshot_ts"))).alias(
            "_newest"
        ),
        F.count_if(is_recent & (F.col("status") == OK)).alias("collector_runs_ok_24h"),
        F.count_if(is_recent & (F.col("status") == FAILED)).alias(
            "collector_runs_failed_24h"
        ),
    )
    return run_stats.select(
        elapsed("_newest", F.lit(now)).alias("snapshot_age_min"),
        elapsed(latest_scored_at, F.lit(now)).alias("prediction_age_min"),
        *run_stats.columns[1:],
    )


def _build_check(metric_sql: str, condition: str) -> dict[str, Column | str]:
    return {
        "value": f"double({metric_sql})",
        "ok": is_true(F.expr(f"{metric_sql} {condition}")),
        "detail": F.lit(f"healthy if {condition}"),
    }


def evaluate_health_checks(
    metrics: DataFrame,
    outcomes: DataFrame,
    now: datetime,
    thresholds: HealthThresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Return one row per health check.

    Freshness, volume and failure rate checks are fatal and also fail on missing input. Calibration checks are advisory.
    """
    fail_rate_sql = "try_divide(collector_runs_failed_24h, collector_runs_ok_24h + collector_runs_failed_24h)"
    fatal_checks = {
        "snapshot_age_min": _build_check(
            "snapshot_age_min", f"<= {thresholds.max_snapshot_age_min}"
        ),
        "stations_in_latest_snapshot": _build_check(
            "stations_in_latest_snapshot", f">= {thresholds.min_stations}"
        ),
        "collector_fail_rate_24h": _build_check(
            fail_rate_sql, f"<= {thresholds.max_fail_rate}"
        ),
        "prediction_age_min": _build_check(
            "prediction_age_min", f"<= {thresholds.max_prediction_age_min}"
        ),
    }
    advisory_checks = {
        "live_brier_%s_24h": _build_check("brier", "IS NOT NULL"),
        "live_%s_rate_gap_24h": _build_check(
            "rate_gap", f"< {thresholds.max_rate_gap}"
        ),
    }
    recent_by_outcome = filter_last_24_hours(outcomes, "prediction_time", now).groupBy(
        "outcome"
    )
    calibration = recent_by_outcome.agg(
        *to_aliased_columns(
            brier=F.avg(squared_error()),
            rate_gap="abs(avg(probability) - avg(observed))",
        )
    )
    advisory_results = unpivot_variants(
        calibration, ["outcome"], "check_name", advisory_checks
    ).withColumns(
        {
            "check_name": F.expr("format_string(check_name, outcome)"),
            "fatal": F.lit(False),
        }
    )
    fatal_results = unpivot_variants(
        metrics, [], "check_name", fatal_checks
    ).withColumn("fatal", F.lit(True))
    results = fatal_results.unionByName(advisory_results.drop("outcome"))
    return results.select(
        F.lit(now).alias("checked_at"), "check_name", "value", "ok", "fatal", "detail"
    )
