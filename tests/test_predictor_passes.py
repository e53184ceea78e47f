"""Test that predictor lookbacks span any number of time blocks using only the window shuffle."""

from stationflow.operators.onset import build_predictors
from tests.builders import at

POLL_SCHEMA = """station_id string, fetched_at timestamp, num_bikes_available int, num_docks_available int,
           is_installed boolean, is_renting boolean, is_returning boolean"""
VERSION_SCHEMA = "station_id string, info_at timestamp, station_name string, capacity int, lat double, lon double"


def test_poll_gaps_and_station_versions_span_empty_blocks_without_join(frame):
    polls = frame(
        [("a", at(minute), 1, 1, True, True, True) for minute in (0, 2000, 2005, 6000)],
        POLL_SCHEMA,
    )
    predictors = build_predictors(
        polls, frame([("a", at(4000), "A", 9, 40.7, -74.0)], VERSION_SCHEMA)
    )
    actual = [
        (row.gap_minutes, row.capacity)
        for row in predictors.orderBy("fetched_at").collect()
    ]
    assert actual == [(None, None), (2000, None), (5, None), (3995, 9)]
    assert "Join" not in predictors._jdf.queryExecution().optimizedPlan().toString()
