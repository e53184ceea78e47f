"""Tests for evaluation curves, metrics and monitoring, using worked examples."""

from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stationflow.errors import DataQualityError
from stationflow.functions.instants import DAY, HOUR, MINUTE
from stationflow.operators import metrics
from stationflow.plans.monitoring import jobs
from stationflow.settings import Settings
from tests.builders import write_input_tables, records, collect_sorted_tuples, values

SCORED_SCHEMA = "g string, observed int, probability double"


def test_skill_is_undefined_with_one_class(frame):
    (row,) = records(
        metrics.summarize_skill(frame([("a", 1, 0.9)], SCORED_SCHEMA), ["g"])
    )
    assert (row["baseline_log_loss"], row["skill"]) == (None, None)


def test_calibration_bins_are_left_closed_and_include_probability_one(frame):
    scored_df = frame([("a", 0, p) for p in (-0.1, 0.0, 0.3, 0.99, 1.0)], SCORED_SCHEMA)
    assert collect_sorted_tuples(
        metrics.calibration(scored_df, ["g"], 10), "bin", "predictions"
    ) == [(0, 2), (3, 1), (9, 2)]


def test_precision_is_zero_without_positive_predictions(frame):
    predictions_df = frame([("a", 1, 0.1), ("a", 0, 0.1)], SCORED_SCHEMA).withColumn(
        "predicted", F.lit(0)
    )
    assert collect_sorted_tuples(
        metrics.compute_classification_metrics(predictions_df, ["g"]),
        "fn",
        "tn",
        "precision",
        "f1",
    ) == [(1, 1, 0.0, 0.0)]


def test_shorter_lookback_preserves_hourly_metrics(spark, data_root):
    data_dir = str(data_root / "sf0.001")
    sort_keys = ("hour_utc", "outcome")
    all_rows = records(jobs.hourly_log_loss(spark, data_dir), *sort_keys)
    first_hour = all_rows[len(all_rows) // 2]["hour_utc"]
    recent_rows = records(
        jobs.hourly_log_loss(
            spark, data_dir, Settings(monitor_since=first_hour + 20 * MINUTE)
        ),
        *sort_keys
    )
    expected = [row for row in all_rows if row["hour_utc"] >= first_hour]
    assert [(row["hour_utc"], row["predictions"]) for row in recent_rows] == [
        (row["hour_utc"], row["predictions"]) for row in expected
    ]
    assert [row["log_loss"] for row in recent_rows] == pytest.approx(
        [row["log_loss"] for row in expected]
    )


def test_health_checks_fail_on_empty_inputs_and_are_logged_before_strict_mode_raises(
    spark, tmp_path, settings, warehouse
):
    data_dir = write_input_tables(
        tmp_path, archive_files=[], prediction_log=[], bronze_status=[]
    )
    checks_df = jobs.health_checks(
        spark, data_dir, replace(settings, now=settings.now - DAY - HOUR)
    )
    assert collect_sorted_tuples(checks_df, "value", "ok", "fatal") == [
        (0.0, False, True),
        *[(None, False, True)] * 3,
    ]

    with pytest.raises(DataQualityError, match="unhealthy"):
        jobs.health_checks(spark, data_dir, replace(settings, strict=True))
    assert warehouse.table("monitoring_log").read().count() == 8

    assert [
        tuple(row) for row in jobs.health_dashboard(spark, data_dir, settings).collect()
    ] == [(None, None, 0, 0)]
    assert (
        values(warehouse.table("recent_health_checks").read(), "checked_at")
        == [settings.now] * 4
    )
