"""Test rates, targets and predictors against worked examples and a row-by-row reference implementation."""

import random
from dataclasses import replace
from itertools import pairwise

import pytest

from stationflow.functions.instants import DAY, MINUTE
from stationflow.operators import onset
from tests.builders import POLL_SCHEMA, at, poll_row, records, values

VERSION_SCHEMA = "station_id string, info_at timestamp, station_name string, capacity int, lat double, lon double"
DRAINING_POLLS = [
    poll_row(5 * i, bikes) for i, bikes in enumerate([6, 5, 4, 3, 2, 1, 1, 0, 2, 3])
]


def test_rates_for_declining_bike_count(frame):
    rates = records(
        onset.compute_poll_rates(frame(DRAINING_POLLS, POLL_SCHEMA)), "fetched_at"
    )
    assert [row["bike_change_per_minute"] for row in rates[:2]] == [None, -0.2]
    assert [row["bike_change_30min_per_minute"] for row in rates[:5]] == [
        None,
        None,
        None,
        None,
        -0.2,
    ]
    assert rates[7]["bike_change_30min_per_minute"] == pytest.approx(-1 / 6)


def test_targets_require_coverage_even_when_stockout_is_observed(frame):
    covered_polls = [
        poll_row(m, bikes, station="b")
        for m, bikes in zip(range(0, 33, 8), [3, 3, 3, 3, 0], strict=True)
    ]
    polls_with_gap = [
        poll_row(m, bikes, station="c")
        for m, bikes in zip([0, 5, 16, 21, 26, 31], [3, 0, 3, 3, 3, 3], strict=True)
    ]
    targets = onset.compute_onset_targets(
        frame(DRAINING_POLLS + covered_polls + polls_with_gap, POLL_SCHEMA)
    )
    expected = [0, 1, 1, 1, *[None] * 6] + [0, *[None] * 4] + [None] * 6
    assert values(targets, "bike_target", "station_id", "fetched_at") == expected


def irregular_history(seed):
    """Generate (minute, bikes) pairs with gaps at and around every threshold; ``None`` marks an unknown state."""
    rng, minute, history = random.Random(seed), 0, []
    for _ in range(700):
        minute += rng.choices(
            [0.5, 2, 5, 10, 10.5, 35, 3000], [15, 15, 50, 14, 3, 2, 1]
        )[0]
        history.append(
            (minute, rng.choices([None, 0, rng.randrange(1, 9)], [2, 8, 90])[0])
        )
    return history


def expected_rates(history, i):
    now, bikes = history[i]
    gap = now - history[i - 1][0] if i else None
    poll_rate = (
        (bikes - history[i - 1][1]) / gap
        if i and gap <= 10 and None not in (bikes, history[i - 1][1])
        else None
    )
    lookback = [
        (minute, count) for minute, count in history if now - 30 <= minute <= now
    ]
    span = now - lookback[0][0]
    has_coverage = all(count is not None for _, count in lookback) and all(
        b[0] - a[0] <= 10 for a, b in pairwise(lookback)
    )
    return (
        gap,
        poll_rate,
        (bikes - lookback[0][1]) / span if has_coverage and span >= 20 else None,
    )


def expected_target(history, i):
    now, bikes = history[i]
    lookahead = [row for row in history if now < row[0] <= now + 30]
    end_poll = next((row for row in history if now + 30 <= row[0] <= now + 40), None)
    if not (bikes and lookahead and end_poll):
        return None
    window = [history[i], *lookahead, end_poll]
    if any(count is None for _, count in window) or any(
        b[0] - a[0] > 10 for a, b in pairwise(window)
    ):
        return None
    return float(any(count == 0 for _, count in lookahead))


@pytest.fixture(scope="module")
def history():
    return irregular_history(11)


@pytest.fixture(scope="module")
def polls(frame, history):
    unknown_states = [
        {"bikes": None},
        {"bikes": -1},
        {"bikes": 4, "renting": False},
        {"bikes": 4, "renting": None},
    ]
    rows = [
        poll_row(m, **unknown_states[i % 4]) if bikes is None else poll_row(m, bikes)
        for i, (m, bikes) in enumerate(history)
    ]
    return frame(rows, POLL_SCHEMA)


@pytest.mark.parametrize("block", [13 * MINUTE, 365 * DAY])
def test_rates_and_targets_do_not_depend_on_block_size(frame, history, polls, block):
    rules = replace(onset.DEFAULT_RULES, block=block)
    rows = records(
        onset.build_predictors(
            polls, frame([], VERSION_SCHEMA), rules, with_targets=True
        ),
        "fetched_at",
    )
    assert [row["bike_target"] for row in rows] == [
        expected_target(history, i) for i in range(len(history))
    ]
    assert {row["bike_target"] for row in rows} == {None, 0, 1}
    for i, row in enumerate(rows):
        actual = (
            row["gap_minutes"],
            row["bike_change_per_minute"],
            row["bike_change_30min_per_minute"],
        )
        assert actual == pytest.approx(expected_rates(history, i))


def test_single_pass_matches_joined_gold_tables(frame, polls):
    versions = frame([("a", at(500), "A", 20, 40.75, -73.99)], VERSION_SCHEMA)
    joined_df = onset.join_targets(
        onset.build_predictors(polls, versions), onset.build_target_table(polls)
    )
    assert records(
        onset.build_predictors(polls, versions, with_targets=True), "fetched_at"
    ) == records(joined_df, "fetched_at")


def test_filtering_polls_preserves_targets_for_scored_polls(frame, history, polls):
    scored_indices = range(0, len(history), 37)
    scored_df = frame(
        [(at(history[i][0]),) for i in scored_indices], "fetched_at timestamp"
    )
    filtered_df = onset.filter_polls_for_targets(polls, scored_df)
    assert filtered_df.count() < len(history)
    targets = onset.compute_onset_targets(filtered_df).join(scored_df, "fetched_at")
    assert values(targets, "bike_target", "fetched_at") == [
        expected_target(history, i) for i in scored_indices
    ]


def test_predictors_do_not_leak_future_data(frame):
    versions = [
        ("a", at(1), "A", 20, 40.75, -73.99),
        ("a", at(25), "A", 0, None, None),
        ("a", at(26), "B", 5, 1.0, 1.0),
    ]
    partial_df = onset.build_predictors(
        frame(DRAINING_POLLS[:6], POLL_SCHEMA), frame(versions[:2], VERSION_SCHEMA)
    )
    all_rows = records(
        onset.build_predictors(
            frame(DRAINING_POLLS, POLL_SCHEMA), frame(versions, VERSION_SCHEMA)
        ),
        "fetched_at",
    )
    assert records(partial_df, "fetched_at") == all_rows[:6]
    assert [row["capacity"] for row in all_rows[:7]] == [None, 20, 20, 20, 20, 0, 5]
    assert [row["bike_available_fraction"] for row in all_rows[4:7]] == [0.1, None, 0.2]
