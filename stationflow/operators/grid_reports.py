"""Reports on the labelled grid: exclusions, cadence, transitions, stockout episodes and shortage rates."""

from __future__ import annotations

from collections.abc import Sequence
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.instants import MINUTE, elapsed, micros
from stationflow.operators.grid import (
    DEFAULT_RULES,
    GRID_KEY,
    OUTCOMES,
    TIME,
    GridRules,
    eligible,
)
from stationflow.operators.ranking import quantile_of_distribution, value_distribution
from stationflow.operators.rows import unpivot_variants
from stationflow.operators.timeline import Timeline

STATES = ("empty", "neither", "full")
LONG_EPISODE_MINUTES = 120
_EPISODE_BLOCK = timedelta(days=28)
# Twice the accuracy stated in the audit, to allow for the error from merging quantile sketches.
_GAP_SKETCH_ACCURACY = 20_000


def summarize_exclusions(labels: DataFrame) -> DataFrame:
    """Summarize all grid rows by exclusion reason: rows, stations and time range, plus eligible rows' label rates."""
    summary = labels.groupBy(
        F.coalesce("exclusion_reason", F.lit("eligible")).alias("reason")
    ).agg(
        *to_aliased_columns(
            grid_rows="count(*)",
            stations="count(DISTINCT station_id)",
            first_time=f"min({TIME})",
            last_time=f"max({TIME})",
            **{
                f"{outcome}_rate": f"avg(if(eligible = 1, {outcome}_label, NULL))"
                for outcome in OUTCOMES
            },
        )
    )
    # A single-partition window is safe here because there are at most five reasons.
    share = F.col("grid_rows") / F.sum("grid_rows").over(Window.partitionBy())
    return summary.select(
        *summary.columns[:3], share.alias("share"), *summary.columns[3:]
    )


def summarize_snapshot_cadence(
    snapshots: DataFrame, tolerance: timedelta = DEFAULT_RULES.tolerance
) -> DataFrame:
    """Summarize the gaps between each station's feed versions in one row. Quantile rank error is at most 0.01%."""
    timeline = Timeline(["station_id"], "snapshot_ts")
    versions = timeline.split(snapshots.select("station_id", "snapshot_ts").distinct())
    gaps = timeline.with_previous_time(versions, "previous").withColumn(
        "gap", elapsed("previous", "snapshot_ts")
    )
    tolerance_minutes = tolerance / MINUTE
    summary = gaps.agg(
        *to_aliased_columns(
            first_snapshot="min(snapshot_ts)",
            last_snapshot="max(snapshot_ts)",
            stations="count_if(previous IS NULL)",
            snapshots="count(*)",
            quantiles=F.percentile_approx(
                "gap", [0.5, 0.9, 0.99], _GAP_SKETCH_ACCURACY
            ),
            share_gaps_over_tolerance=f"try_divide(count_if(gap > {tolerance_minutes}), count(*))",
        )
    )
    return summary.select(
        "first_snapshot",
        "last_snapshot",
        "stations",
        "snapshots",
        *to_aliased_columns(
            median_gap_min="quantiles[0]",
            p90_gap_min="quantiles[1]",
            p99_gap_min="quantiles[2]",
        ),
        "share_gaps_over_tolerance",
        F.expr(f"(quantiles[0] > {tolerance_minutes}) IS NOT TRUE").alias("cadence_ok"),
    )


def compute_transition_matrix(labels: DataFrame) -> DataFrame:
    """Compute transition counts and shares between empty, neither and full; empty takes precedence over full."""
    state_sql = (
        "CASE WHEN {} = 1 THEN 'empty' WHEN {} = 1 THEN 'full' ELSE 'neither' END"
    )
    transitions = eligible(labels).select(
        *to_aliased_columns(
            origin=state_sql.format("is_empty_now", "is_full_now"),
            target=state_sql.format("empty_label", "full_label"),
        )
    )
    counts = transitions.agg(
        *to_aliased_columns(
            **{
                f"{src}_{dst}": f"count_if(origin = '{src}' AND target = '{dst}')"
                for src in STATES
                for dst in STATES
            }
        )
    )
    matrix = unpivot_variants(
        counts,
        [],
        "state_now",
        {src: {f"to_{dst}": f"{src}_{dst}" for dst in STATES} for src in STATES},
    )
    row_total = F.expr(" + ".join(f"to_{state}" for state in STATES))
    return matrix.withColumns(
        {f"share_{state}": F.try_divide(f"to_{state}", row_total) for state in STATES}
    )


def stockout_episodes(
    labels: DataFrame,
    rules: GridRules = DEFAULT_RULES,
    block: timedelta = _EPISODE_BLOCK,
) -> DataFrame:
    """Find every maximal run of consecutive eligible grid times at which a station was empty, or full.

    Runs are first computed per station and time ``block``, whose length does not affect the result. Only runs
    that touch a block boundary are then merged across blocks, so no task holds a station's entire history.
    """

    def get_block_index(time_col: str, offset_steps: int = 0) -> Column:
        return F.expr(
            f"(unix_micros({time_col}) + {offset_steps * micros(rules.step)}) DIV {micros(block)}"
        )

    variants = {outcome: {"is_out": f"is_{outcome}_now = 1"} for outcome in OUTCOMES}
    stockouts = unpivot_variants(
        eligible(labels), GRID_KEY, "outcome", variants
    ).filter("is_out")
    step_episodes = stockouts.select(
        "outcome",
        "station_id",
        *to_aliased_columns(start_time=TIME, last_time=TIME, steps="1L"),
    )
    block_episodes = _merge_adjacent_episodes(
        step_episodes, get_block_index("start_time"), rules.step
    )
    prev_step_block = get_block_index("start_time", -1)
    next_step_block = get_block_index("last_time", 1)
    episodes = _merge_adjacent_episodes(
        block_episodes,
        F.when(prev_step_block == next_step_block, prev_step_block),
        rules.step,
    )
    return episodes.withColumn("minutes", F.col("steps") * (rules.step // MINUTE))


def _merge_adjacent_episodes(
    episodes: DataFrame, group: Column, step: timedelta
) -> DataFrame:
    """Merge contiguous, non-overlapping episodes with the same outcome, station and ``group``."""
    keys = ["outcome", "station_id", "_group"]
    cumulative_window = (
        Window.partitionBy(*keys)
        .orderBy("last_time")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    # Gaps and islands: time minus cumulative duration is constant within a run, so it identifies the run.
    run_id = F.unix_micros("last_time") - F.sum("steps").over(
        cumulative_window
    ) * micros(step)
    runs = (
        episodes.withColumn("_group", group)
        .withColumn("_run", run_id)
        .groupBy(*keys, "_run")
    )
    agg_exprs = to_aliased_columns(
        start_time="min(start_time)", last_time="max(last_time)", steps="sum(steps)"
    )
    return runs.agg(*agg_exprs).drop("_group", "_run")


def summarize_episode_lengths(
    episodes: DataFrame, rules: GridRules = DEFAULT_RULES
) -> DataFrame:
    """Compute the survival curve of episode durations per outcome, with quantiles and tail shares on every row."""
    durations = value_distribution(episodes, ["outcome"], "minutes")
    outcome_stats = durations.groupBy("outcome").agg(
        *to_aliased_columns(
            median_min=quantile_of_distribution("minutes", 0.5),
            p75_min=quantile_of_distribution("minutes", 0.75),
            p90_min=quantile_of_distribution("minutes", 0.9),
            share_single_step=f"sum(if(minutes = {rules.step // MINUTE}, rows, 0)) / sum(rows)",
            share_over_2h=f"sum(if(minutes > {LONG_EPISODE_MINUTES}, rows, 0)) / sum(rows)",
        )
    )
    survival_cols = to_aliased_columns(
        episodes="rows",
        share_at_least="(total_rows - running_rows + rows) / total_rows",
    )
    return durations.select("outcome", "minutes", *survival_cols).join(
        outcome_stats, "outcome"
    )


def compute_shortage_rates(
    labels: DataFrame, group_cols: Sequence[Column]
) -> DataFrame:
    """Compute empty and full rates by ``group_cols``, per ``stratum`` and for ``all`` stations combined."""
    eligible_rows = eligible(labels).select(
        "stratum", "is_empty_now", "is_full_now", *group_cols
    )
    keys = eligible_rows.columns[3:]
    rates = eligible_rows.groupingSets(
        [["stratum", *keys], keys], "stratum", *keys
    ).agg(
        *to_aliased_columns(
            grid_rows="count(*)",
            **{f"{outcome}_rate": f"avg(is_{outcome}_now)" for outcome in OUTCOMES},
        )
    )
    return rates.fillna({"stratum": "all"})
