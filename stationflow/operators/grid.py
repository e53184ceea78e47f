"""Resample irregular snapshots onto a regular time grid, with features and state-at-horizon labels.

Snapshots are first aggregated to one per station and grid step, which removes skew from frequently
polled stations: later row counts depend on the time range, not the number of polls. Gap filling and
all window functions are partitioned by station and time block, with a few steps of overlap. This keeps
the work distributed even if a bad feed timestamp stretches a station's history over decades.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.calendar import NEW_YORK, calendar_cycles
from stationflow.functions.columns import to_column_map, to_aliased_columns, ratio
from stationflow.functions.instants import (
    MINUTE,
    WEEK,
    ceil_time,
    elapsed,
    floor_time,
    micros,
    shift,
    time_steps,
)
from stationflow.operators.checks import Rules
from stationflow.operators.keys import first_by
from stationflow.operators.timeline import asof_join
from stationflow.schemas import INVENTORY_COUNTS, OPERATING_FLAGS
from stationflow.session import get_target_parallelism

TIME = "prediction_time_utc"
GRID_KEY = ("station_id", TIME)
STATE_COLUMNS = ("snapshot_ts", "last_reported", *INVENTORY_COUNTS, *OPERATING_FLAGS)

# Maps each outcome to the resource that is out of stock.
SHORTAGES = {"empty": "bikes", "full": "docks"}
OUTCOMES = tuple(SHORTAGES)
LABEL_COLUMNS = ("empty_label", "full_label", "label_snapshot_ts", "horizon_offset_min")

_BLOCK_KEY = ("station_id", "_block")


@dataclass(frozen=True)
class GridRules:
    """Grid configuration: step size, snapshot staleness tolerance, label horizon and feature lags.

    ``block_steps`` is the length of the time blocks used for partitioning and does not affect results.
    """

    step: timedelta = 15 * MINUTE
    tolerance: timedelta = 10 * MINUTE
    horizon: timedelta = 15 * MINUTE
    lag_steps: Sequence[int] = (1, 2, 4)
    block_steps: int = 2048

    def __post_init__(self) -> None:
        if self.horizon % self.step:
            raise ValueError("the horizon must be a whole number of grid steps")

    @property
    def lookback(self) -> timedelta:
        """History required before a grid time: the longest lag plus the tolerance, rounded up to whole steps."""
        return (
            max(self.lag_steps, default=0) - self.tolerance // -self.step
        ) * self.step

    @property
    def changes(self) -> dict[str, tuple[str, int]]:
        """Mapping from each change feature's name to its source column and lag in steps."""
        return {
            f"d_{resource}_{steps * self.step // MINUTE}": (
                f"num_{resource}_available",
                steps,
            )
            for steps in self.lag_steps
            for resource in SHORTAGES.values()
        }


DEFAULT_RULES = GridRules()


def grid_examples(
    readings: DataFrame,
    rules: GridRules = DEFAULT_RULES,
    start: datetime | None = None,
    end: datetime | None = None,
    fill_outages: bool = True,
) -> DataFrame:
    """Build state, change features and labels for each grid time between a station's first and last snapshot.

    All state columns come from the latest snapshot in ``(t - tolerance, t]``, or are null if there is none.
    ``readings`` must use the standard schema; duplicate feed versions resolve to the earliest fetch.
    ``start`` and ``end`` are inclusive and only filter the output, so features and labels still use data
    outside them. If ``fill_outages`` is false, rows without a state are dropped.
    """
    latest = _latest_per_step(readings, rules, start, end)
    examples = _with_labels(
        _with_changes(_build_block_states(latest, rules, fill_outages), rules), rules
    )
    row_filter = floor_time(TIME, rules.block_steps * rules.step) == F.col("_block")
    if not fill_outages:
        row_filter &= F.isnotnull("snapshot_ts")
    grid_time = F.col(TIME)
    return examples.filter(
        row_filter & grid_time.between(start or grid_time, end or grid_time)
    ).drop("_block")


def build_grid_states(
    readings: DataFrame, rules: GridRules = DEFAULT_RULES
) -> DataFrame:
    """Return only the key and state columns of ``grid_examples``."""
    return select_state_columns(grid_examples(readings, rules))


def select_state_columns(examples: DataFrame) -> DataFrame:
    """Select the key and state columns."""
    return examples.select(*GRID_KEY, *STATE_COLUMNS, "state_age_min")


def filter_readings_for_grid_times(
    readings: DataFrame, grid_times: DataFrame, rules: GridRules = DEFAULT_RULES
) -> DataFrame:
    """Filter ``readings`` to those needed for exact states and labels at ``grid_times``, a one-column DataFrame.

    Keeps the snapshots around those times, plus each station's last snapshot, which determines where its grid ends.
    """
    (time_col,) = grid_times.columns
    step_range = time_steps(
        ceil_time(shift(time_col, -rules.tolerance), rules.step),
        shift(time_col, rules.horizon),
        rules.step,
    )
    required_steps = (
        grid_times.distinct().select(F.explode(step_range).alias("_needed")).distinct()
    )
    # Small enough to broadcast: at most one row per grid step.
    joined = readings.join(
        F.broadcast(required_steps),
        ceil_time("snapshot_ts", rules.step) == F.col("_needed"),
        "left",
    )
    return first_by(joined, ["station_id", "_needed"], _latest_first()).drop("_needed")


def _latest_first() -> list[Column | str]:
    return [-F.unix_micros("snapshot_ts"), "fetched_at"]


def _latest_per_step(
    readings: DataFrame, rules: GridRules, start: datetime | None, end: datetime | None
) -> DataFrame:
    """Return the latest snapshot per station and grid step, clamping grid times to the padded bounds."""
    grid_time = ceil_time("snapshot_ts", rules.step)
    if start:
        grid_time = F.greatest(
            grid_time, floor_time(F.lit(start - rules.lookback), rules.step)
        )
    if end:
        grid_time = F.least(
            grid_time, ceil_time(F.lit(end + rules.horizon + rules.step), rules.step)
        )
    aligned = readings.select(
        "station_id", grid_time.alias(TIME), "fetched_at", *STATE_COLUMNS
    )
    return first_by(aligned, GRID_KEY, _latest_first()).drop("fetched_at")


def _build_block_states(
    latest: DataFrame, rules: GridRules, fill_outages: bool
) -> DataFrame:
    """Build the states for each station and time block, including the overlap needed for lags and labels."""
    block_duration = rules.block_steps * rules.step
    lookback = rules.lookback
    lookahead = rules.horizon

    def explode_blocks(start: Column | str, end: Column | str) -> Column:
        return F.explode(
            time_steps(floor_time(start, block_duration), end, block_duration)
        )

    snapshots = latest.withColumn(
        "_block", explode_blocks(shift(TIME, -lookahead), shift(TIME, lookback))
    )
    station_bounds = latest.groupBy("station_id").agg(
        *to_aliased_columns(first=F.min(TIME), last=F.max(F.least(TIME, "snapshot_ts")))
    )
    # Start every block in a station's time range with a null-state sentinel row, even blocks with no snapshots.
    sentinels = station_bounds.withColumn(
        "_block", explode_blocks("first", "last")
    ).select(
        *_BLOCK_KEY,
        F.greatest("first", shift("_block", -lookback)).alias(TIME),
        F.least("last", shift("_block", block_duration - rules.step + lookahead)).alias(
            "_closes"
        ),
    )
    # Forward-fill by exploding each snapshot over the grid times before the next one, which avoids a join.
    window = Window.partitionBy(*_BLOCK_KEY).orderBy(TIME, "snapshot_ts")
    fill_limits = [
        shift(F.lead(TIME).over(window), -rules.step),
        F.first("_closes").over(window),
    ]
    if not fill_outages:
        fill_limits.append(shift(TIME, lookback + lookahead))
    sparse = snapshots.unionByName(sentinels, allowMissingColumns=True)
    sparse = sparse.repartition(
        get_target_parallelism(sparse.sparkSession), *_BLOCK_KEY
    ).withColumn("_until", F.least(*fill_limits))
    dense = sparse.withColumn(TIME, F.explode(time_steps(TIME, "_until", rules.step)))

    is_fresh = (
        f"unix_micros({TIME}) - unix_micros(snapshot_ts) < {micros(rules.tolerance)}"
    )
    states = dense.selectExpr(
        *_BLOCK_KEY,
        TIME,
        *[f"if({is_fresh}, {name}, NULL) AS {name}" for name in STATE_COLUMNS],
    )
    return states.withColumn("state_age_min", elapsed("snapshot_ts", TIME))


def _with_changes(states: DataFrame, rules: GridRules) -> DataFrame:
    window = Window.partitionBy(*_BLOCK_KEY).orderBy(TIME)
    lag_pairs = {
        name: (count_col, F.lag(count_col, steps).over(window))
        for name, (count_col, steps) in rules.changes.items()
    }
    return states.withColumns(
        {name: F.try_subtract(*pair) for name, pair in lag_pairs.items()}
    )


def _current_shortage_flags() -> dict[str, Column]:
    return to_column_map(
        {
            f"is_{outcome}_now": f"int(num_{resource}_available = 0)"
            for outcome, resource in SHORTAGES.items()
        }
    )


def state_exclusion_reason() -> Column:
    """Return the exclusion reason for a row's current state, or null if usable. Null flags count as operating."""
    not_operating = " OR ".join(f"{flag} <> 1" for flag in OPERATING_FLAGS)
    return F.expr(f"""CASE WHEN snapshot_ts IS NULL THEN 'no_fresh_snapshot_at_t'
                 WHEN {not_operating} THEN 'station_not_operating_at_t' END""")


def _with_labels(states: DataFrame, rules: GridRules) -> DataFrame:
    """Add current empty/full flags, labels at the horizon, the ``eligible`` flag and the exclusion reason."""
    horizon_steps = rules.horizon // rules.step
    window = Window.partitionBy(*_BLOCK_KEY).orderBy(TIME)
    flagged = states.withColumns(
        {**_current_shortage_flags(), "_problem": state_exclusion_reason()}
    )
    labelled = flagged.withColumns(
        {
            **{
                f"{outcome}_label": F.lead(f"is_{outcome}_now", horizon_steps).over(
                    window
                )
                for outcome in OUTCOMES
            },
            "label_snapshot_ts": F.lead("snapshot_ts", horizon_steps).over(window),
            "_later_problem": F.lead(
                "_problem", horizon_steps, "no_fresh_snapshot_at_t"
            ).over(window),
        }
    )
    reason = F.expr("coalesce(_problem, concat(_later_problem, '_plus_h'))")
    examples = labelled.withColumns(
        {
            "horizon_offset_min": elapsed(TIME, "label_snapshot_ts"),
            "exclusion_reason": reason,
            "eligible": reason.isNull().cast("int"),
        }
    )
    return examples.drop("_problem", "_later_problem")


def with_features(examples: DataFrame, time_zone: str = NEW_YORK) -> DataFrame:
    """Add the row-level model features shared by training and live scoring."""
    total_slots = F.col("num_bikes_available").cast("bigint") + F.col(
        "num_docks_available"
    )
    return examples.withColumns(
        {
            **calendar_cycles(TIME, time_zone),
            "fill_ratio": ratio("num_bikes_available", total_slots),
            "ebike_share": ratio("num_ebikes_available", "num_bikes_available"),
            "report_age_min": elapsed("last_reported", TIME),
        }
    )


def with_capacity(examples: DataFrame, stations: DataFrame) -> DataFrame:
    """Add each station's static ``capacity``."""
    return examples.join(
        stations.select("station_id", "capacity"), "station_id", "left"
    )


def with_capacity_as_of(examples: DataFrame, listings: DataFrame) -> DataFrame:
    """Add ``capacity`` from the station's latest listing fetched at or before the grid time."""
    versions = listings.select(
        "station_id", F.col("fetched_at").alias("_listed_at"), "capacity"
    )
    return asof_join(examples, versions, ["station_id"], TIME, "_listed_at", WEEK).drop(
        "_listed_at"
    )


def feature_columns(rules: GridRules = DEFAULT_RULES) -> list[str]:
    """Return the non-key column names of the feature table."""
    return [
        *INVENTORY_COUNTS,
        "capacity",
        "is_empty_now",
        "is_full_now",
        *rules.changes,
        "hour_local",
        "dow_local",
        "is_weekend",
        "fill_ratio",
        "ebike_share",
        "report_age_min",
        "tod_sin",
        "tod_cos",
        "dow_sin",
        "dow_cos",
    ]


def eligible(labels: DataFrame) -> DataFrame:
    """Return the rows with a usable state at both the grid time and the horizon."""
    return labels.filter("eligible = 1")


def example_violation_rules(rules: GridRules = DEFAULT_RULES) -> Rules:
    """Return the data quality rules for published examples; each condition matches invalid rows."""
    max_offset = rules.horizon / MINUTE
    min_offset = (rules.horizon - rules.tolerance) / MINUTE
    in_range = (
        f"horizon_offset_min > {min_offset} AND horizon_offset_min <= {max_offset}"
    )
    return {
        "snapshots_after_grid_time": f"snapshot_ts > {TIME}",
        "label_offsets_out_of_range": f"eligible = 1 AND ({in_range}) IS NOT TRUE",
        "negative_counts": F.least(*INVENTORY_COUNTS) < 0,
    }


def station_quality(labels: DataFrame) -> DataFrame:
    """Compute each station's grid coverage, shortage rates and number of shortage ``events``."""
    return labels.groupBy("station_id").agg(
        *to_aliased_columns(
            grid_points="count(*)",
            eligible_points="sum(eligible)",
            coverage="avg(eligible)",
            **{
                f"{outcome}_rate": f"avg({outcome}_label) FILTER (WHERE eligible = 1)"
                for outcome in OUTCOMES
            },
            mean_state_age_min="avg(state_age_min)",
            events="sum(empty_label + full_label) FILTER (WHERE eligible = 1)",
        )
    )
