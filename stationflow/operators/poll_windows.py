"""Window expressions for rates of change and onset targets.

Spark recomputes a sliding window frame for every row, which is quadratic for a station that is polled
many times a minute. Every frame here is therefore an expanding frame from the start of its block:
"is there a stockout in the next 30 minutes" becomes "is the latest stockout up to 30 minutes from
now later than now". Expanding frames are updated incrementally, and they all share one sort.

The functions operate on the blocks of ``OnsetRules.timeline`` and do not drop intermediate columns.
SQL templates are shared by both outcomes: ``{x}`` is ``bike`` or ``dock``, ``_at`` is the poll
timestamp, and the other placeholders are the rules' durations. All times are in microseconds.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import asdict, dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationflow.functions.instants import MICROSECOND, MINUTE, micros
from stationflow.operators.timeline import DEFAULT_BLOCK, Timeline

OUTCOMES = ("bike", "dock")
# Column holding the timestamp of the station's last poll in any earlier block.
BEFORE_BLOCK = "before_block"


@dataclass(frozen=True)
class OnsetRules:
    """Durations that define rates and targets; training, scoring and monitoring must use the same values.

    Attributes:
        horizon: Prediction horizon within which a stockout counts as an onset.
        history: Lookback window for the trailing rate.
        min_history: Minimum span of the lookback window that polls must cover.
        max_gap: Maximum gap between polls across which rates and targets are computed.
        min_gap: Minimum gap between polls; a shorter gap makes the trailing rate null.
        block: Time span that one task processes per station. Does not affect results.
    """

    horizon: timedelta = 30 * MINUTE
    history: timedelta = 30 * MINUTE
    min_history: timedelta = 20 * MINUTE
    max_gap: timedelta = 10 * MINUTE
    min_gap: timedelta = 60 * MICROSECOND
    block: timedelta = DEFAULT_BLOCK

    @property
    def lookahead(self) -> timedelta:
        """Maximum time after a poll that its label can depend on."""
        return self.horizon + self.max_gap

    @property
    def timeline(self) -> Timeline:
        """Timeline of polls, keyed by station and ordered by fetch time."""
        return Timeline(["station_id"], "fetched_at", self.block)


def _render_column_templates(
    rules: OnsetRules, templates: Mapping[str, str], window: WindowSpec | None = None
) -> dict[str, Column]:
    durations = {
        name: f"{micros(value)}L"
        for name, value in {**asdict(rules), "minute": MINUTE}.items()
    }
    sql_exprs = {
        name.format(x=x): sql.format(x=x, **durations)
        for name, sql in templates.items()
        for x in OUTCOMES
    }
    return {
        name: F.expr(sql) if window is None else F.expr(sql).over(window)
        for name, sql in sql_exprs.items()
    }


def _window_up_to(offset: timedelta, rules: OnsetRules) -> WindowSpec:
    """Return an expanding window that ends ``offset`` after the current poll."""
    return rules.timeline.window.rangeBetween(Window.unboundedPreceding, micros(offset))


def with_neighbours(blocks: DataFrame, rules: OnsetRules) -> DataFrame:
    """Add ``bikes`` and ``docks`` (null if the state is unknown), plus the adjacent polls' counts and timestamps."""
    count_exprs = {"{x}s": "if({x}_stockout IS NULL, NULL, num_{x}s_available)"}
    lag_lead_exprs = {
        "previous_at": "lag(_at)",
        "previous_{x}s": "lag({x}s)",
        "next_at": "lead(_at)",
        "next_{x}s": "lead({x}s)",
    }
    return blocks.withColumns(_render_column_templates(rules, count_exprs)).withColumns(
        _render_column_templates(rules, lag_lead_exprs, rules.timeline.window)
    )


def with_rates(blocks: DataFrame, rules: OnsetRules) -> DataFrame:
    """Add the change per minute since the previous poll and since the earliest poll in the lookback window."""
    pre_lookback_aggs = {
        "successor_at": "last(next_at)",
        "successor_{x}s": "last(next_{x}s)",
    }
    running_aggs = {
        "first_at": "first(_at)",
        "first_{x}s": "first({x}s)",
        "{x}s_unbroken_since": """
            max(if(previous_{x}s IS NOT NULL AND _at - previous_at BETWEEN {min_gap} AND {max_gap}, NULL, _at))""",
    }
    # The lookback window starts at the successor of the last poll before it, or else at the block's first poll.
    lookback_start_exprs = {
        "earliest_at": "coalesce(successor_at, first_at)",
        "earliest_{x}s": "if(successor_at IS NULL, first_{x}s, successor_{x}s)",
    }
    rate_exprs = {
        "{x}_change_per_minute": """
            CASE WHEN _at - previous_at <= {max_gap}
                 THEN try_divide({x}s - previous_{x}s, (_at - previous_at) / {minute}) END""",
        "{x}_change_30min_per_minute": """
            CASE WHEN _at - earliest_at >= {min_history} AND {x}s_unbroken_since <= earliest_at
                 THEN try_divide({x}s - earliest_{x}s, (_at - earliest_at) / {minute}) END""",
    }
    window_cols = _render_column_templates(
        rules, pre_lookback_aggs, _window_up_to(-rules.history - MICROSECOND, rules)
    )
    window_cols |= _render_column_templates(
        rules, running_aggs, _window_up_to(timedelta(0), rules)
    )
    return (
        blocks.withColumns(window_cols)
        .withColumns(_render_column_templates(rules, lookback_start_exprs))
        .withColumns(_render_column_templates(rules, rate_exprs))
    )


def with_targets(blocks: DataFrame, rules: OnsetRules) -> DataFrame:
    """Add both targets and the label end time, which is the time of the first poll at or after the horizon."""
    horizon_aggs = {
        "last_at": "max(_at)",
        "beyond_at": "last(next_at)",
        "beyond_{x}s": "last(next_{x}s)",
        "{x}s_last_break": "max(if({x}s IS NOT NULL AND _at - previous_at <= {max_gap}, NULL, _at))",
        "{x}s_last_stockout": "max(if({x}s = 0, _at, NULL))",
    }
    target_exprs = {
        "{x}_target": """
            CASE WHEN {x}s > 0 AND last_at > _at AND {x}s_last_break <= _at
                  AND (last_at = _at + {horizon} OR (beyond_at - last_at <= {max_gap} AND beyond_{x}s IS NOT NULL))
                 THEN if({x}s_last_stockout > _at, 1D, 0D) END""",
        "label_end_microseconds": """
            CASE WHEN last_at = _at + {horizon} THEN last_at
                 WHEN beyond_at <= _at + {horizon} + {max_gap} THEN beyond_at END""",
        "horizon_minutes": "int({horizon} DIV {minute})",
    }
    window_cols = _render_column_templates(
        rules, horizon_aggs, _window_up_to(rules.horizon, rules)
    )
    return blocks.withColumns(window_cols).withColumns(
        _render_column_templates(rules, target_exprs)
    )


def with_gap(blocks: DataFrame, rules: OnsetRules) -> DataFrame:
    """Add ``gap_minutes`` since the previous poll, falling back to ``BEFORE_BLOCK`` for a block's first poll."""
    gap = {
        "gap_minutes": f"(_at - coalesce(previous_at, unix_micros({BEFORE_BLOCK}))) / {{minute}}"
    }
    return blocks.withColumns(_render_column_templates(rules, gap))
