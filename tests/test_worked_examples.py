"""Tests on small synthetic datasets, with expected results calculated by hand from each job's rules."""

import hashlib
import json
import math
from datetime import date
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from stationflow.functions.instants import Period, utc
from stationflow.operators import (
    cohort,
    costs,
    disruptions,
    metrics,
    predictions,
    snapshot,
)
from stationflow.plans.grid import jobs as grid_jobs
from stationflow.plans.history import jobs as history_jobs
from stationflow.plans.snapshot import jobs as snapshot_jobs
from tests.builders import (
    POLL_SCHEMA,
    archived,
    at,
    write_input_tables,
    info_row,
    poll_row,
    records,
    status_row,
    collect_sorted_tuples,
    values,
)


def assert_single_row(df, **expected):
    (row,) = records(df)
    assert {name: row[name] for name in expected} == pytest.approx(expected)


def test_cohort_compares_exact_fractions_and_breaks_ties_by_station_id(frame):
    # As doubles, 0.1 + 0.2 exceeds 0.3, which would put "b" ahead of "B".
    rows = [
        ("b", 1.0, 0.1, 0.2, 3, 10),
        ("B", 0.9, 0.3, 0.0, 6, 20),
        ("c", 1.0, 0.0, 0.0, 0, 5),
    ]
    rows += [("patchy", 0.89, 1.0, 0.0, 9, 9), ("retired", 1.0, 1.0, 0.0, 9, 9)]
    schema = """station_id string, coverage double, empty_rate double, full_rate double,
                 events long, eligible_points long"""
    live_stations = frame(
        [(name,) for name in ("b", "B", "c", "patchy")], "station_id string"
    )
    cohort_df = cohort.select_cohort(
        frame(rows, schema), live_stations, cohort.CohortConfig(size=2)
    )
    sampled_id = min(
        "bc", key=lambda name: hashlib.md5(f"{name}:622".encode()).hexdigest()
    )
    assert collect_sorted_tuples(cohort_df, "selection_stratum", "station_id") == [
        ("high_event_rate", "B"),
        ("seeded_random", sampled_id),
    ]


def test_both_occurrences_of_dst_fall_back_hour_share_feed_bins(frame, table):
    def build_bins(hour, minutes, **overrides):
        defaults = {
            "kind": "feed_bin",
            "feed_group": "f",
            "status": "normal",
            "feed_ok": True,
        }
        return [
            defaults
            | {"day_ny": date(2025, 11, 2), "clock": f"{hour:02}:{m:02}"}
            | overrides
            for m in minutes
        ]

    rows = [
        *build_bins(0, [0, 15, 30, 45, 45]),
        *build_bins(1, [0, 15, 30]),
        *build_bins(1, [45], feed_ok=False),
    ]
    rows += build_bins(2, [0, 15, 15, 30], status="unjudged")
    feeds = frame([("s", "f")], "station_id string, feed_group string")
    period = Period(utc("2025-11-02T04:00"), utc("2025-11-02T08:00"))
    quality = disruptions.compute_feed_quality(
        table("subway_coverage", rows), feeds, period
    )
    hourly_flags = collect_sorted_tuples(quality, "hour_utc", *disruptions.FEED_FLAGS)
    assert [row[1:] for row in hourly_flags] == [
        (0, 0, 0, 0),
        (1, 0, 0, 1),
        (1, 0, 0, 1),
        (0, 1, 1, 0),
    ]


def test_alert_gap_flags_overlapping_but_not_adjacent_hours(table):
    day = {"day_ny": date(2025, 10, 1)}
    coverage = [
        day | {"kind": "alert_day", "alerts_covered": True, "partial_gap": False}
    ] * 2
    coverage += [
        day | {"kind": "train_day", "status": status}
        for status in ("counted", "missing")
    ]
    gaps = [
        {"kind": "alert_gap", "start_at": at(start), "end_at": at(end)}
        for start, end in [(60, 120), (150, 150), (239, 241)]
    ]
    calendar = disruptions.build_coverage_calendar(
        table("subway_coverage", coverage),
        table("subway_intervals", gaps),
        Period(at(0), at(300)),
    )
    assert values(calendar, "alert_gap", "hour_utc") == [False, True, False, True, True]
    assert set(
        collect_sorted_tuples(calendar, "alert_coverage_missing", "train_data_missing")
    ) == {(False, True)}


def get_max_output_rows(df):
    """Return the largest output row count of any plan node in the last execution of ``df``."""
    stack = [df._jdf.queryExecution().executedPlan().executedPlan()]
    max_rows = 0
    while stack:
        node = stack.pop()
        metric = node.metrics().get("numOutputRows")
        children = node.children()
        max_rows = max(max_rows, metric.get().value() if metric.isDefined() else 0)
        stack += (
            [node.plan()]
            if "QueryStage" in node.nodeName()
            else map(children.apply, range(children.size()))
        )
    return max_rows


def test_recovery_metrics_invert_labels_probabilities_and_threshold(frame):
    rows = [
        (0, 1, 0.75),
        (0, 0, 0.5),
        (0, 1, 0.125),
        (1, 0, 0.25),
        (1, 0, 0.5),
        (1, 1, 1.0),
    ]
    schema = "outcome string, threshold double, state_now int, observed int, probability double"
    outcomes = frame([("empty", 0.25, *row) for row in rows], schema)
    metrics_df = metrics.compute_transition_metrics(outcomes)
    onset_brier = (0.25**2 + 0.5**2 + 0.875**2) / 3
    assert_single_row(
        metrics_df.filter("subset = 'onset'"),
        precision=0.5,
        recall=0.5,
        brier=onset_brier,
        average_precision=5 / 6,
    )
    assert_single_row(
        metrics_df.filter("subset = 'recovery'"),
        precision=1,
        recall=0.5,
        brier=0.3125 / 3,
        average_precision=1,
    )
    log_loss = -math.log(0.75 * 0.5 * 0.125)
    assert_single_row(
        metrics.residuals(outcomes.filter("state_now = 0"), []),
        mean_residual=(2 - 1.375) / 3,
        total_log_loss=log_loss,
    )
    baselines_df = outcomes.filter("state_now = 0").withColumns(
        {"persistence": F.lit(0.0), "climatology": F.lit(0.5)}
    )
    skill_scores = {
        "skill_vs_persistence": 1 - onset_brier * 1.5,
        "skill_vs_climatology": 1 - onset_brier * 4,
    }
    assert_single_row(
        metrics.compare_to_baselines(baselines_df, ["outcome"]), **skill_scores
    )


def test_risk_board_ranks_latest_batch_by_max_risk(frame, table):
    def prediction_row(station, p_empty, p_full, minute=15, **extra_fields):
        return {
            "station_id": station,
            "prediction_time": at(minute),
            "p_empty": p_empty,
            "p_full": p_full,
            **extra_fields,
        }

    rows = [
        prediction_row("old", 1.0, 1.0, minute=0),
        prediction_row("none", math.nan, None),
        *[prediction_row("a", None, 0.9)] * 2,
    ]
    rows += [
        prediction_row("b", 0.3, 0.9, threshold_empty=0.3),
        prediction_row("calm", 0.49, 0.1, threshold_empty=math.nan),
    ]
    versions = frame(
        [("a", at(0), "Then", 1, 0.0, 0.0), ("a", at(99), "Now", 2, 0.0, 0.0)],
        "station_id string, info_at timestamp, station_name string, capacity int, lat double, lon double",
    )
    board = predictions.build_risk_board(table("prediction_log", rows), versions, top=3)
    assert collect_sorted_tuples(
        board, "risk_rank", "station_id", "risk", "max_risk", "is_top", "station_name"
    ) == [
        (1, "a", "likely_full", 0.9, True, "Now"),
        (2, "b", "likely_empty", 0.9, True, None),
        (3, "calm", "ok", 0.49, True, None),
        (4, "none", "ok", None, False, None),
    ]
    assert set(
        collect_sorted_tuples(board, "predicted_at_local", "for_time_local")
    ) == {("2025-10-01 06:15", "2025-10-01 06:30")}
    risks = predictions.rank_onset_risk(
        table("prediction_log", rows), versions, top=1
    ).filter("is_top")
    assert collect_sorted_tuples(risks, "outcome", "station_id", "station_name") == [
        ("bike", "calm", None),
        ("dock", "a", "Then"),
    ]


def test_budgets_use_unrounded_sums_and_preserve_price_precision(frame, table):
    def usage_row(day, units):
        start = utc(f"2025-{day}")
        quantity = Decimal(units)
        return {
            "sku_name": "s",
            "usage_date": start.date(),
            "usage_start_time": start,
            "usage_quantity": quantity,
        }

    schema = """sku_name string, price_start_time timestamp, price_end_time timestamp,
                 pricing struct<default: decimal(12, 8)>"""
    prices = frame(
        [("s", utc("2025-01-01"), None, {"default": Decimal("0.00004")})], schema
    )
    usage = [
        usage_row("10-31", 10**9),
        usage_row("11-01", 25_000_000),
        usage_row("11-02", -5_000_001),
        usage_row("11-06", 2_500_001),
    ]
    priced_usage = costs.price_usage(table("billing_usage", usage), prices)
    status = costs.budget_status(priced_usage, date(2025, 11, 6))
    assert collect_sorted_tuples(status, *status.columns) == [
        (Decimal(900), Decimal(100), False, True, True)
    ]
    assert values(
        costs.daily_cost(priced_usage, date(2025, 11, 6), days=5),
        "cost_usd",
        "usage_date",
    ) == [1000, -200, 100]


def test_network_totals_cover_active_stations_only(frame):
    counts = {"a": (1, 9), "b": (9, 1), "c": (0, 0), "d": (0, 4), "e": (3, 1)}
    polls = [poll_row(0, *pair, station) for station, pair in counts.items()] + [
        poll_row(0, 50, 0, "shut", renting=None)
    ]
    summary = snapshot.summarize_network(frame(polls, POLL_SCHEMA))
    assert_single_row(
        summary,
        stations_reporting=6,
        active_stations=5,
        bikes_available=13,
        docks_available=15,
        ebike_share=0,
    )
    assert_single_row(
        summary,
        no_bikes=2,
        no_docks=1,
        near_empty=2,
        near_full=1,
        median_bike_share=(0.1 + 0.75) / 2,
    )


def test_snapshot_reports_use_latest_poll(spark, tmp_path):
    def to_epoch_string(minutes):
        return str(int(at(minutes).timestamp()))

    rows = [
        status_row("a", at(-5), 8),
        status_row("b", at(-5), 9),
        status_row("new", at(0), last_reported="86400"),
    ]
    rows += [status_row("a", at(0), 1, 9, last_reported=to_epoch_string(-10))]
    rows += [status_row("b", at(0), 13, 0, last_reported=to_epoch_string(-70))]
    cells_json = json.dumps(
        {"locations": [{"location_id": "c", "latitude": 40.75, "longitude": -73.99}]}
    )
    files = [archived("weather/reference/x/locations.json", cells_json)]
    info_rows = [info_row(name, at(-60)) for name in "ab"]
    data_dir = write_input_tables(
        tmp_path, bronze_status=rows, bronze_info=info_rows, archive_files=files
    )

    counts = {
        "stations": 3,
        "without_info": 1,
        "invalid_reports": 1,
        "over_10_min": 1,
        "capacity_differs_over_2": 1,
    }
    assert_single_row(
        snapshot_jobs.snapshot_quality(spark, data_dir),
        **counts,
        median_age_min=40,
        p95_age_min=67,
        max_age_min=70,
    )
    watch_lists = snapshot_jobs.snapshot_watch_lists(spark, data_dir)
    assert collect_sorted_tuples(
        watch_lists, "list_name", "list_rank", "station_id", "measure"
    ) == [
        ("bike_change", 1, "a", 7),
        ("bike_change", 2, "b", 4),
        ("capacity_gap", 1, "b", 3),
        ("near_empty", 1, "a", 10),
        ("near_full", 1, "b", 13),
    ]
    by_cell = snapshot_jobs.cell_availability(spark, data_dir)
    assert collect_sorted_tuples(by_cell, *by_cell.columns) == [
        ("c", 2, 2, 14, 9, 14 / 23),
        ("unmapped", 1, 1, 5, 5, 0.5),
    ]
    assert_single_row(
        snapshot.summarize_mapping_coverage(by_cell),
        mapped_stations=2,
        unmapped_stations=1,
    )


def test_history_profiles_do_not_count_null_as_false(spark, tmp_path):
    rows = [
        status_row("a", at(-5), 0, 10),
        status_row("a", at(0), 12, 1),
        status_row("a", at(5), 0, 10),
    ]
    rows += [
        status_row("a", at(10), 0, 0, is_renting="0"),
        status_row("a", at(15), 5, None),
    ]
    data_dir = write_input_tables(
        tmp_path, bronze_status=rows, bronze_info=[info_row("a", at(0))]
    )
    shares = {
        "bike_stockout_share": 2 / 4,
        "dock_stockout_share": 1 / 4,
        "percent_over_capacity": 100 / 3,
    }
    assert_single_row(
        history_jobs.observation_profile(spark, data_dir),
        polls_without_info=1,
        largest_excess=3,
        **shares,
    )
    columns = ["hour", "polls", "bike_known_polls", "bike_stockout_share"]
    assert collect_sorted_tuples(
        history_jobs.hourly_shortage_rates(spark, data_dir), *columns
    ) == [(5, 1, 1, 1), (6, 4, 3, 1 / 3)]
    assert_single_row(
        history_jobs.station_period_profile(spark, data_dir),
        period=1,
        bike_percent=100 / 3,
        mean_fullness=0.5,
    )


def test_grid_reports_on_short_time_series(spark, tmp_path):
    counts = [(0, 5), (0, 0), (0, 5), (2, 3), (0, 5), (5, 0), (5, 0)]
    rows = [status_row("a", at(15 * step), *pair) for step, pair in enumerate(counts)]
    info_rows = [
        info_row("a", at(0), lat="40.0"),
        info_row("a", at(9), name="A", capacity="12", lat="41.0"),
    ]
    data_dir = write_input_tables(tmp_path, bronze_status=rows, bronze_info=info_rows)

    assert_single_row(
        grid_jobs.standard_station_info(spark, data_dir),
        name="Station a",
        capacity=12,
        lat=40.5,
    )
    assert_single_row(
        grid_jobs.station_quality(spark, data_dir),
        grid_points=7,
        coverage=6 / 7,
        empty_rate=3 / 6,
        full_rate=3 / 6,
    )
    transitions = collect_sorted_tuples(
        grid_jobs.transition_matrix(spark, data_dir),
        "state_now",
        "to_empty",
        "to_neither",
        "to_full",
    )
    assert transitions == [("empty", 2, 1, 1), ("full", 0, 0, 1), ("neither", 1, 0, 0)]
    assert collect_sorted_tuples(
        grid_jobs.exclusion_summary(spark, data_dir),
        "reason",
        "grid_rows",
        "last_time",
        "empty_rate",
    ) == [
        ("eligible", 6, at(75), 0.5),
        ("no_fresh_snapshot_at_t_plus_h", 1, at(90), None),
    ]
    episode_lengths = grid_jobs.episode_length_summary(spark, data_dir).filter(
        "outcome = 'empty' AND minutes = 45"
    )
    assert_single_row(
        episode_lengths,
        share_at_least=0.5,
        median_min=30,
        p90_min=42,
        share_single_step=0.5,
        share_over_2h=0,
    )
