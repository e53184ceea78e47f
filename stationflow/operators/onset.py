"""Point-in-time predictors and onset targets for irregularly spaced polls.

An *onset* occurs when a station with available bikes (or docks) runs out of them within the horizon.
"""

from __future__ import annotations

from dataclasses import replace
from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.calendar import NEW_YORK, daily_harmonics
from stationflow.functions.columns import to_column_map, to_aliased_columns
from stationflow.functions.geo import geographic_cell
from stationflow.functions.instants import HOUR, MINUTE, floor_time, shift, time_steps
from stationflow.operators import poll_windows
from stationflow.operators.poll_windows import BEFORE_BLOCK, OUTCOMES, OnsetRules
from stationflow.operators.rows import unpivot_variants
from stationflow.schemas import POLL_KEY

DEFAULT_RULES = OnsetRules()
# Maps each outcome to the flag indicating whether the station offers that service.
SERVICE_FLAGS = {"bike": "is_renting", "dock": "is_returning"}


def per_outcome_columns(*patterns: str) -> list[str]:
    """Expand column name patterns for both outcomes, replacing ``{}`` with the outcome."""
    return [pattern.format(outcome) for pattern in patterns for outcome in OUTCOMES]


_CHANGE_RATE_COLUMNS = per_outcome_columns(
    "{}_change_per_minute", "{}_change_30min_per_minute"
)
RATE_COLUMNS = (
    *POLL_KEY,
    *per_outcome_columns("num_{}s_available", "{}_stockout"),
    "gap_minutes",
    *_CHANGE_RATE_COLUMNS,
)
TARGET_COLUMNS = (
    *per_outcome_columns("{}_target"),
    "label_end_microseconds",
    "horizon_minutes",
)


def with_stockout_states(polls: DataFrame) -> DataFrame:
    """Add ``bike_stockout`` and ``dock_stockout``; null (unknown) if out of service or the count is missing or negative."""
    states = {
        f"{x}_stockout": f"if(is_installed AND {flag} AND num_{x}s_available >= 0, num_{x}s_available = 0, NULL)"
        for x, flag in SERVICE_FLAGS.items()
    }
    return polls.withColumns(to_column_map(states))


def state_name(stockout_col: str) -> Column:
    """Map a stockout flag to its state name; only an ``eligible`` station can have an onset."""
    return F.expr(
        f"CASE {stockout_col} WHEN false THEN 'eligible' WHEN true THEN 'stocked_out' ELSE 'unknown' END"
    )


def _select_readings(polls: DataFrame) -> DataFrame:
    return with_stockout_states(polls).select(
        *POLL_KEY, *per_outcome_columns("num_{}s_available", "{}_stockout")
    )


def compute_poll_rates(
    polls: DataFrame, rules: OnsetRules = DEFAULT_RULES
) -> DataFrame:
    """Compute each poll's stockout states, gap since the previous poll, and poll-to-poll and trailing rates of change."""
    blocks = rules.timeline.split(_select_readings(polls), before=rules.history)
    blocks = poll_windows.with_rates(poll_windows.with_neighbours(blocks, rules), rules)
    blocks = rules.timeline.with_time_before_block(blocks, BEFORE_BLOCK)
    return rules.timeline.merge(poll_windows.with_gap(blocks, rules)).select(
        *RATE_COLUMNS
    )


def compute_onset_targets(
    polls: DataFrame, rules: OnsetRules = DEFAULT_RULES, chronological: bool = False
) -> DataFrame:
    """Compute each poll's stockout states and targets: 1 for an onset, 0 for no onset, null if unknown.

    A target requires continuous polls with known state through the first poll at or after the horizon,
    whose timestamp is ``label_end_microseconds``. This also applies to positives; otherwise outages
    would bias the onset rate. ``chronological`` is passed to ``Timeline``.
    """
    timeline = replace(rules.timeline, chronological=chronological)
    blocks = timeline.gather(
        timeline.split(_select_readings(polls), after=rules.lookahead)
    )
    blocks = poll_windows.with_targets(
        poll_windows.with_neighbours(blocks, rules), rules
    )
    return timeline.merge(blocks).select(
        *POLL_KEY, *per_outcome_columns("{}_stockout"), *TARGET_COLUMNS
    )


def build_target_table(
    polls: DataFrame, rules: OnsetRules = DEFAULT_RULES, chronological: bool = False
) -> DataFrame:
    """Compute onset targets and select only the key and target columns for storage."""
    return compute_onset_targets(polls, rules, chronological).select(
        *POLL_KEY, *TARGET_COLUMNS
    )


def build_predictors(
    polls: DataFrame,
    station_versions: DataFrame,
    rules: OnsetRules = DEFAULT_RULES,
    zone: str = NEW_YORK,
    with_targets: bool = False,
    chronological: bool = False,
) -> DataFrame:
    """Build point-in-time features for each poll, using only data available when it was fetched.

    ``with_targets`` adds the target columns in the same shuffle and sort, which avoids a join during training.
    ``chronological`` is passed to ``Timeline``.
    """
    timeline = replace(rules.timeline, chronological=chronological)
    blocks = timeline.split(
        _select_readings(polls),
        rules.history,
        rules.lookahead if with_targets else timedelta(0),
    )
    blocks = timeline.with_version(
        blocks, station_versions, "info_at", time_before=BEFORE_BLOCK
    )
    blocks = poll_windows.with_rates(poll_windows.with_neighbours(blocks, rules), rules)
    if with_targets:
        blocks = poll_windows.with_targets(blocks, rules)
    rows = timeline.merge(poll_windows.with_gap(blocks, rules))

    capacity = "if(capacity > 0, capacity, NULL)"
    return rows.select(
        *RATE_COLUMNS,
        "info_at",
        "station_name",
        "capacity",
        "lat",
        "lon",
        *to_aliased_columns(
            **daily_harmonics("fetched_at", zone),
            geographic_cell=geographic_cell("lat", "lon"),
            log_capacity=f"ln({capacity})",
            **{
                f"{outcome}_available_fraction": f"{outcome}s / {capacity}"
                for outcome in OUTCOMES
            },
            **{
                f"{rate}_fraction": f"{rate} / {capacity}"
                for rate in _CHANGE_RATE_COLUMNS
            },
        ),
        *(TARGET_COLUMNS if with_targets else ()),
    )


def join_targets(
    predictors: DataFrame, targets: DataFrame, rules: OnsetRules = DEFAULT_RULES
) -> DataFrame:
    """Left-join stored predictors to the stored targets for ``rules.horizon``."""
    return predictors.join(
        targets.filter(F.col("horizon_minutes") == rules.horizon // MINUTE),
        list(POLL_KEY),
        "left",
    )


def filter_polls_for_targets(
    polls: DataFrame, scored: DataFrame, rules: OnsetRules = DEFAULT_RULES
) -> DataFrame:
    """Filter ``polls`` to the lookahead hours needed to compute exact targets for the ``scored`` polls."""
    lookahead_hours = time_steps(
        floor_time("fetched_at", HOUR), shift("fetched_at", rules.lookahead), HOUR
    )
    hours = scored.select(F.explode(lookahead_hours).alias("_hour")).distinct()
    # Safe to broadcast: there is at most one row per calendar hour.
    return polls.join(
        F.broadcast(hours),
        floor_time("fetched_at", HOUR) == F.col("_hour"),
        "left_semi",
    )


def labelled_outcomes(targets: DataFrame) -> DataFrame:
    """Unpivot targets to one row per poll and ``outcome``, dropping rows with a null ``target``."""
    variants = {outcome: {"target": f"{outcome}_target"} for outcome in OUTCOMES}
    return unpivot_variants(
        targets, [*POLL_KEY, "label_end_microseconds"], "outcome", variants
    ).filter("target IS NOT NULL")


def summarize_labels(targets: DataFrame) -> DataFrame:
    """Return the poll count, labelled poll count and onset rate among labelled polls for each outcome."""
    variants = {outcome: {"target": f"{outcome}_target"} for outcome in OUTCOMES}
    aggs = to_aliased_columns(
        polls="count(*)", labelled_polls="count(target)", onset_share="avg(target)"
    )
    return (
        unpivot_variants(targets, [], "outcome", variants).groupBy("outcome").agg(*aggs)
    )
