"""Skew-resistant window operations and as-of joins that avoid processing a key's full history in one task.

A window partitioned only by station would turn the busiest station into a straggler task. A ``Timeline``
partitions by key *and* time block instead. Data from outside a row's block is supplied in one of two
ways: nearby rows are replicated into the block as overlap, and unbounded lookups (the previous row, the
effective dimension version) use a summary with one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from dataclasses import dataclass
from datetime import timedelta

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from stationflow.functions.instants import HOUR, WEEK, micros
from stationflow.session import checkpoint_dataframe

BLOCK_COLUMN = "_block"
TIME_MICROS_COLUMN = "_at"
DEFAULT_BLOCK = 6 * HOUR
BROADCAST_THRESHOLD_BYTES = 64 << 20
_NO_MARGIN = timedelta(0)
# Capped because a broadcast join compares each row with every version of its key.
_MAX_BROADCAST_VERSIONS_PER_KEY = 256


@dataclass(frozen=True)
class Timeline:
    """Time-block partitioning for rows grouped by non-null ``keys`` and ordered by a non-null ``time``.

    Call ``split``, then any number of the ``with_`` methods and expressions over ``window``, then
    ``merge``. All steps in between share one shuffle and one sort. ``chronological`` makes ``gather``
    range-partition by time. Neither ``block`` nor ``chronological`` affects the results.
    """

    keys: Sequence[str]
    time: str
    block: timedelta = DEFAULT_BLOCK
    chronological: bool = False

    @property
    def window(self) -> WindowSpec:
        """The window partitioned by key and block and ordered by time; range frames are in microseconds."""
        return Window.partitionBy(*self.keys, BLOCK_COLUMN).orderBy(TIME_MICROS_COLUMN)

    def split(
        self,
        df: DataFrame,
        before: timedelta = _NO_MARGIN,
        after: timedelta = _NO_MARGIN,
    ) -> DataFrame:
        """Assign rows to time blocks, replicating rows to cover a lookback of ``before`` and lookahead of ``after``."""
        with_micros = df.withColumn(TIME_MICROS_COLUMN, _time_micros(self.time))
        first = self._block_of(f"{TIME_MICROS_COLUMN} - {micros(after)}")
        last = self._block_of(f"{TIME_MICROS_COLUMN} + {micros(before)}")
        return with_micros.withColumn(BLOCK_COLUMN, F.explode(F.sequence(first, last)))

    def gather(self, blocks: DataFrame) -> DataFrame:
        """Range-partition the blocks if ``chronological`` is set; ``with_version`` calls this automatically.

        Subsequent windows reuse this shuffle. Sampling the range bounds costs an extra pass, but the results
        can then be written partitioned by day without another shuffle.
        """
        return (
            blocks.repartitionByRange(BLOCK_COLUMN, *self.keys)
            if self.chronological
            else blocks
        )

    def merge(self, blocks: DataFrame) -> DataFrame:
        """Undo ``split`` by dropping the replicated overlap rows and helper columns."""
        return self._own_rows(blocks).drop(BLOCK_COLUMN, TIME_MICROS_COLUMN)

    def with_time_before_block(self, blocks: DataFrame, output_col: str) -> DataFrame:
        """Add the timestamp of the key's last row in any earlier block."""
        return self._with_edge(blocks, output_col, F.lag, F.max)

    def with_previous_time(self, blocks: DataFrame, output_col: str) -> DataFrame:
        """Add the timestamp of the key's previous row across all blocks; null for its first row."""
        previous_time = F.coalesce(F.lag(self.time).over(self.window), output_col)
        return self.with_time_before_block(blocks, output_col).withColumn(
            output_col, previous_time
        )

    def with_next_time(self, blocks: DataFrame, output_col: str) -> DataFrame:
        """Add the timestamp of the key's next row across all blocks; null for its last row."""
        next_time = F.coalesce(F.lead(self.time).over(self.window), output_col)
        return self._with_edge(blocks, output_col, F.lead, F.min).withColumn(
            output_col, next_time
        )

    def with_version(
        self,
        blocks: DataFrame,
        versions: DataFrame,
        version_time_col: str,
        time_before: str | None = None,
    ) -> DataFrame:
        """Add the columns of the key's latest version at or before each row; null before the first version.

        ``versions`` must have one row per key and timestamp. Both sides are sorted together and versions are
        forward-filled, so the work is linear even if a key is skewed on both sides. ``time_before`` optionally
        names an output column for the value of ``with_time_before_block``, computed here without a join.
        """
        value_columns = [name for name in versions.columns if name not in self.keys]
        changes = versions.select(
            *self.keys,
            _time_micros(version_time_col).alias(TIME_MICROS_COLUMN),
            F.struct(*value_columns).alias("_version"),
        ).withColumn(BLOCK_COLUMN, self._block_of(TIME_MICROS_COLUMN))
        initial_states = self._openings(blocks, changes)
        states = changes.unionByName(
            initial_states, allowMissingColumns=True
        ).withColumn("_is_row", F.lit(False))
        events = blocks.withColumn("_is_row", F.lit(True)).unionByName(
            states, allowMissingColumns=True
        )
        fill_window = self.window.orderBy(TIME_MICROS_COLUMN, "_is_row").rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        sources = {
            "_version": "_version",
            **({time_before: "_edge"} if time_before else {}),
        }
        latest_values = {
            name: F.last(source, ignorenulls=True).over(fill_window)
            for name, source in sources.items()
        }
        filled = self.gather(events).withColumns(latest_values)
        return (
            filled.filter("_is_row")
            .select("*", "_version.*")
            .drop("_version", "_edge", "_is_row")
        )

    def _openings(self, blocks: DataFrame, changes: DataFrame) -> DataFrame:
        """Return each non-empty block's initial state: the effective version and the preceding row's timestamp."""
        block_changes = changes.select(
            *self.keys,
            BLOCK_COLUMN,
            F.struct(TIME_MICROS_COLUMN, "_version").alias("_change"),
        )
        last_times = self._edges(blocks, F.max).filter("_edge IS NOT NULL")
        grouped = last_times.unionByName(
            block_changes, allowMissingColumns=True
        ).groupBy(*self.keys, BLOCK_COLUMN)
        preceding = self._block_order.rowsBetween(Window.unboundedPreceding, -1)
        state_columns = ("_change", "_edge")
        initial_states = grouped.agg(
            *[F.max(name).alias(name) for name in state_columns]
        ).withColumns(
            {
                name: F.last(name, ignorenulls=True).over(preceding)
                for name in state_columns
            }
        )
        event_time = F.coalesce(
            f"_change.{TIME_MICROS_COLUMN}", _time_micros("_edge")
        ).alias(TIME_MICROS_COLUMN)
        return initial_states.select(
            *self.keys, BLOCK_COLUMN, event_time, "_change._version", "_edge"
        )

    def _with_edge(
        self,
        blocks: DataFrame,
        output_col: str,
        offset_fn: Callable[[str], Column],
        agg_fn: Callable[[str], Column],
    ) -> DataFrame:
        """Add the first or last timestamp of the key's adjacent non-empty block."""
        adjacent_bounds = self._edges(blocks, agg_fn).withColumn(
            output_col, offset_fn("_edge").over(self._block_order)
        )
        return blocks.join(
            adjacent_bounds.drop("_edge"), [*self.keys, BLOCK_COLUMN], "left"
        )

    def _edges(self, blocks: DataFrame, agg_fn: Callable[[str], Column]) -> DataFrame:
        """Return the first or last timestamp of each non-empty block."""
        return (
            self._own_rows(blocks)
            .groupBy(*self.keys, BLOCK_COLUMN)
            .agg(agg_fn(self.time).alias("_edge"))
        )

    @property
    def _block_order(self) -> WindowSpec:
        """The window over a key's block summaries; its size depends on the time range, not the row count."""
        return Window.partitionBy(*self.keys).orderBy(BLOCK_COLUMN)

    def _own_rows(self, blocks: DataFrame) -> DataFrame:
        return blocks.filter(self._block_of(TIME_MICROS_COLUMN) == F.col(BLOCK_COLUMN))

    def _block_of(self, micros_sql: str) -> Column:
        return F.expr(f"coalesce(({micros_sql}) DIV {micros(self.block)}, 0L)")


def _time_micros(time_col: str) -> Column:
    """Convert a timestamp to epoch microseconds, replacing null with a sentinel that sorts first.

    The microsecond and block columns are made non-nullable. Otherwise Catalyst adds a different null filter to
    each branch that reads the rows, which prevents the branches from reusing their upstream work.
    """
    return F.expr(f"coalesce(unix_micros(`{time_col}`), {-(2**62)}L)")


def drop_unchanged_versions(
    versions: DataFrame,
    keys: Sequence[str],
    version_time_col: str,
    block: timedelta = 13 * WEEK,
) -> DataFrame:
    """Drop consecutive duplicate versions within each block, leaving the effective values unchanged."""
    timeline = Timeline(keys, version_time_col, block)
    values = F.struct(*[name for name in versions.columns if name != version_time_col])
    flagged = timeline.split(versions).withColumn(
        "_repeats", values.eqNullSafe(F.lag(values).over(timeline.window))
    )
    return timeline.merge(flagged).filter("NOT _repeats").drop("_repeats")


def asof_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_time_col: str,
    block: timedelta = DEFAULT_BLOCK,
    broadcast_bytes: int = 0,
) -> DataFrame:
    """Left-join each row to its key's latest version at or before the row's timestamp.

    If ``broadcast_bytes`` is set, ``versions`` is eagerly checkpointed and measured. If its size as text is within
    that limit and no key has too many versions, it is broadcast to avoid shuffling ``df``. The result is the same.
    """
    if broadcast_bytes:
        versions = checkpoint_dataframe(versions)
        if _can_broadcast(versions, keys, broadcast_bytes):
            return _broadcast_asof_join(df, versions, keys, time_col, version_time_col)
    timeline = Timeline(keys, time_col, block)
    return timeline.merge(
        timeline.with_version(timeline.split(df), versions, version_time_col)
    )


def _can_broadcast(versions: DataFrame, keys: Sequence[str], max_bytes: int) -> bool:
    row_bytes = F.octet_length(F.struct("*").cast("string"))
    per_key = versions.groupBy(*keys).agg(
        F.sum(row_bytes).alias("_bytes"), F.count("*").alias("_versions")
    )
    total_bytes, max_versions = per_key.agg(F.sum("_bytes"), F.max("_versions")).first()
    return (total_bytes or 0) <= max_bytes and (
        max_versions or 0
    ) <= _MAX_BROADCAST_VERSIONS_PER_KEY


def _broadcast_asof_join(
    df: DataFrame,
    versions: DataFrame,
    keys: Sequence[str],
    time_col: str,
    version_time_col: str,
) -> DataFrame:
    key_aliases = {name: f"_key_{i}" for i, name in enumerate(keys)}
    valid_until = F.lead("_since", default=2**63 - 1).over(
        Window.partitionBy(*keys).orderBy("_since")
    )
    intervals = versions.withColumn(
        "_since", _time_micros(version_time_col)
    ).withColumn("_until", valid_until)
    key_conditions = [
        F.col(name).eqNullSafe(F.col(alias)) for name, alias in key_aliases.items()
    ]
    time_conditions = [
        F.col("_since") <= _time_micros(time_col),
        _time_micros(time_col) < F.col("_until"),
    ]
    joined = df.join(
        F.broadcast(intervals.withColumnsRenamed(key_aliases)),
        [*key_conditions, *time_conditions],
        "left",
    )
    return joined.drop(*key_aliases.values(), "_since", "_until")
