"""Tests comparing stockout (empty or full) episodes with brute-force results across time block sizes."""

import random
from datetime import UTC, datetime, timedelta
from itertools import groupby

import pytest

from stationflow.operators.grid import OUTCOMES, TIME
from stationflow.operators.grid_reports import stockout_episodes

LABEL_SCHEMA = f"station_id string, {TIME} timestamp, eligible int, is_empty_now int, is_full_now int"
STEP_SECONDS = 900


def history(rng):
    """Generate (epoch seconds, eligible, empty, full) grid steps in runs of equal state, starting before the epoch."""
    states = [(1, 1, 0), (1, 0, 1), (1, 1, 1), (1, 0, 0), (0, 1, 1), (1, None, None)]
    steps = [
        state
        for _ in range(40)
        for state in [rng.choice(states)] * rng.choice([1, 1, 2, 4, 19])
    ]
    return [(step * STEP_SECONDS, *state) for step, state in enumerate(steps, -50)]


def expected_episodes(steps, flag_index):
    for is_stockout, group in groupby(
        steps, lambda step: step[1] == step[flag_index] == 1
    ):
        times = [step[0] for step in group]
        if is_stockout:
            yield times[0], times[-1], len(times), 15 * len(times)


@pytest.mark.parametrize("block_minutes", [15, 60, 100, 1_000_000])
def test_episodes_are_merged_across_block_boundaries(frame, block_minutes):
    histories = {station: history(random.Random(station)) for station in "abc"}
    rows = [
        (station, datetime.fromtimestamp(epoch_seconds, UTC), *state)
        for station, steps in histories.items()
        for epoch_seconds, *state in steps
    ]
    expected = [
        (outcome, station, *episode)
        for station, steps in histories.items()
        for flag_index, outcome in enumerate(OUTCOMES, 2)
        for episode in expected_episodes(steps, flag_index)
    ]
    episodes_df = stockout_episodes(
        frame(rows, LABEL_SCHEMA), block=timedelta(minutes=block_minutes)
    )
    episodes_df = episodes_df.withColumns(
        {name: episodes_df[name].cast("long") for name in ("start_time", "last_time")}
    )
    assert sorted(map(tuple, episodes_df.collect())) == sorted(expected)
