"""Test that full-history reports shuffle each poll once and join station info without reshuffling the polls."""

import pytest

from stationflow.functions.instants import DAY
from stationflow.operators import timeline
from stationflow.plans.history import jobs
from tests.builders import (
    at,
    write_input_tables,
    info_row,
    status_row,
    collect_sorted_tuples,
)

POLL_COUNT = 1440
VERSION_SCHEMA = "k string, since timestamp, size int"


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write five days for a station with capacity 10: no info, listed, unchanged, moved, then renamed and downsized."""
    daily_overrides = [
        {},
        {},
        {"lat": "40.8"},
        {"lat": "40.8", "name": "Renamed", "capacity": "8"},
    ]
    return write_input_tables(
        tmp_path_factory.mktemp("history"),
        bronze_status=[status_row("a", at(5 * i)) for i in range(POLL_COUNT)],
        bronze_info=[
            info_row("a", at(1440 * day), **overrides)
            for day, overrides in enumerate(daily_overrides, 1)
        ],
    )


def count_shuffled_rows(node):
    node_type = node.getClass().getSimpleName()
    if node_type == "AdaptiveSparkPlanExec":
        return count_shuffled_rows(node.executedPlan())
    if node_type.endswith("QueryStageExec"):
        return count_shuffled_rows(node.plan())
    rows_written = (
        node.metrics().apply("shuffleRecordsWritten").value()
        if node_type == "ShuffleExchangeExec"
        else 0
    )
    return rows_written + sum(
        count_shuffled_rows(node.children().apply(i))
        for i in range(node.children().size())
    )


def assert_polls_were_shuffled_once(report):
    assert (
        POLL_COUNT
        <= count_shuffled_rows(report._jdf.queryExecution().executedPlan())
        < 1.1 * POLL_COUNT
    )


def test_observation_profile_shuffles_each_poll_once(spark, data_dir):
    report = jobs.observation_profile(spark, data_dir)
    (row,) = report.collect()
    assert (
        row.polls,
        row.polls_without_info,
        row.percent_over_capacity,
        row.largest_excess,
    ) == (POLL_COUNT, 288, 25, 2)
    assert_polls_were_shuffled_once(report)


@pytest.mark.parametrize(
    ("limit", "others", "is_broadcast"),
    [(10**6, 1, True), (10, 1, False), (10**6, 300, False)],
)
def test_asof_join_broadcasts_only_small_unskewed_versions_with_same_result(
    frame, limit, others, is_broadcast
):
    versions = [
        ("a", at(10), 1),
        ("a", at(20), None),
        ("a", at(5000), 3),
        *[("c", at(i), i) for i in range(others)],
    ]
    sizes = {0: None, 10: 1, 19: 1, 20: None, 4999: None, 5000: 3, 9000: 3}
    expected = [
        *[("a", at(minute), size) for minute, size in sizes.items()],
        ("b", at(10), None),
    ]
    left_df = frame([row[:2] for row in expected], "k string, t timestamp")
    joined_df = timeline.asof_join(
        left_df,
        frame(versions, VERSION_SCHEMA),
        ["k"],
        "t",
        "since",
        broadcast_bytes=limit,
    )
    assert joined_df.columns == ["k", "t", "since", "size"]
    assert collect_sorted_tuples(joined_df, "k", "t", "size") == expected
    assert (
        "BroadcastHashJoin" in joined_df._jdf.queryExecution().executedPlan().toString()
    ) == is_broadcast


def test_drop_unchanged_versions_keeps_null_transitions(frame):
    sizes = {0: None, 1: None, 2: 5, 3: 5, 4: None, 5: 5, 6: 5, 1440: 5, 1441: 5}
    versions = frame(
        [("a", at(minute), size) for minute, size in sizes.items()], VERSION_SCHEMA
    )
    changes = timeline.drop_unchanged_versions(versions, ["k"], "since", DAY)
    assert collect_sorted_tuples(changes, "since", "size") == [
        (at(minute), sizes[minute]) for minute in (0, 2, 4, 5, 1440)
    ]


def test_period_profile_tracks_relocation_and_shuffles_each_poll_once(spark, data_dir):
    report = jobs.station_period_profile(spark, data_dir)
    actual = sorted(
        (row.lat, row.period, row.bike_polls, row.mean_fullness)
        for row in report.collect()
    )
    fullness_by_lat = {40.75: 5 / 10, 40.8: (5 / 10 + 5 / 8) / 2}
    assert actual == [
        (lat, period, 144, fullness)
        for lat, fullness in fullness_by_lat.items()
        for period in range(4)
    ]
    assert_polls_were_shuffled_once(report)


def test_outliers_use_point_in_time_station_info_and_shuffle_each_poll_once(
    spark, data_dir
):
    report = jobs.capacity_excess_outliers(spark, data_dir)
    assert [
        (row.station_name, row.capacity, row.excess) for row in report.collect()
    ] == [("Renamed", 8, 2)] * 10
    assert_polls_were_shuffled_once(report)
    assert collect_sorted_tuples(report, "excess_rank", "fetched_at") == [
        (i + 1, at(4 * 1440 + 5 * i)) for i in range(10)
    ]
