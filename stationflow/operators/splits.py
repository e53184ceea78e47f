"""Chronological splits that prevent future data from leaking into training."""

from __future__ import annotations

from dataclasses import dataclass
from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.instants import (
    DAY,
    EPOCH,
    HOUR,
    MINUTE,
    WEEK,
    Period,
    elapsed,
    micros,
    shift,
    time_steps,
)
from stationflow.operators.grid import TIME
from stationflow.operators.rows import compute_time_bounds
from stationflow.session import materialize

TRAIN = "train"
VAL = "val"
TEST = "test"
EMBARGO = "embargo"


@dataclass(frozen=True)
class SplitRules:
    """Durations of the held-out periods and the embargo before each; explicit start times take precedence."""

    validation: timedelta = WEEK
    test: timedelta = WEEK
    embargo: timedelta = HOUR
    val_start: datetime | None = None
    test_start: datetime | None = None


@dataclass(frozen=True)
class SplitBounds:
    """Start times of the validation and test periods."""

    val_start: datetime
    test_start: datetime
    embargo: timedelta

    def split_of(self, time_col: str) -> Column:
        """Return the split name for each timestamp in ``time_col``."""
        val_embargo, test_embargo = (
            Period(start - self.embargo, start)
            for start in (self.val_start, self.test_start)
        )
        return (
            F.when(
                val_embargo.contains(time_col) | test_embargo.contains(time_col),
                EMBARGO,
            )
            .when(F.col(time_col) >= self.test_start, TEST)
            .when(F.col(time_col) >= self.val_start, VAL)
            .otherwise(TRAIN)
        )


@dataclass(frozen=True)
class FoldRules:
    """Expanding-window fold durations: the initial training period, each validation period, and the gap between."""

    first_training: timedelta = 30 * DAY
    validation: timedelta = WEEK
    gap: timedelta = 40 * MINUTE


DEFAULT_SPLIT = SplitRules()
DEFAULT_FOLDS = FoldRules()


def find_split_bounds(
    examples: DataFrame, rules: SplitRules = DEFAULT_SPLIT
) -> SplitBounds | None:
    """Compute split bounds backwards from the last example, aligned to UTC days; return ``None`` if they do not fit."""
    time_bounds = compute_time_bounds(examples, TIME)
    if time_bounds is None:
        return None
    min_time, max_time = time_bounds
    test_start = (
        rules.test_start or EPOCH + (max_time - rules.test - EPOCH) // DAY * DAY
    )
    val_start = rules.val_start or test_start - rules.validation
    return (
        SplitBounds(val_start, test_start, rules.embargo)
        if min_time < val_start < test_start <= max_time
        else None
    )


def chronological_split(examples: DataFrame, bounds: SplitBounds | None) -> DataFrame:
    """Add ``split`` and the split start times to each example; return no rows if ``bounds`` is ``None``."""
    if bounds is None:
        return chronological_split(
            examples.limit(0), SplitBounds(EPOCH, EPOCH, timedelta(0))
        )
    start_columns = {
        "val_start_utc": F.lit(bounds.val_start),
        "test_start_utc": F.lit(bounds.test_start),
    }
    return examples.withColumns({"split": bounds.split_of(TIME), **start_columns})


def describe_split(examples: DataFrame) -> DataFrame:
    """Return one row with the split bounds and whether the history was long enough to split."""
    return examples.agg(
        *to_aliased_columns(
            val_start_utc="max(val_start_utc)",
            test_start_utc="max(test_start_utc)",
            is_long_enough="count(*) > 0",
        )
    )


def training_rows(examples: DataFrame) -> DataFrame:
    """Return the training examples used to fit models and priors."""
    return examples.filter(F.col("split") == TRAIN)


def held_out_rows(examples: DataFrame) -> DataFrame:
    """Return the validation and test examples."""
    return examples.filter(F.col("split").isin(VAL, TEST))


def purged_split(examples: DataFrame, cutoff: datetime) -> DataFrame:
    """Add ``split``: ``validation`` from the cutoff on, ``training`` if the label ends before it, else ``purged``."""
    split = (
        F.when(F.col("label_end_microseconds") < micros(cutoff), "training")
        .when(F.col("fetched_at") >= cutoff, "validation")
        .otherwise("purged")
    )
    return examples.withColumn("split", split)


def summarize_splits(examples: DataFrame) -> DataFrame:
    """Summarize the size, onset share and time range of each split per outcome."""
    return examples.groupBy("outcome", "split").agg(
        *to_aliased_columns(
            examples="count(*)",
            positives="count_if(target = 1)",
            onset_share="avg(target)",
            first_poll="min(fetched_at)",
            last_poll="max(fetched_at)",
            has_both_classes="min(target) <> max(target)",
        )
    )


def build_expanding_folds(
    examples: DataFrame, rules: FoldRules = DEFAULT_FOLDS
) -> DataFrame:
    """Build each outcome's complete folds, with bounds and training and validation counts of examples and positives.

    Each example is counted in the first fold that trains on it, and a cumulative sum includes it in later
    folds. That window stays small because it has one row per fold (one per week by default).
    """
    aggregations = to_aliased_columns(
        examples="count(*)", positives="count_if(target = 1)"
    )
    per_poll = materialize(examples.groupBy("outcome", "fetched_at").agg(*aggregations))
    bounds = per_poll.groupBy("outcome").agg(
        shift(F.min("fetched_at"), rules.first_training).alias("first_end"),
        shift(F.max("fetched_at"), -rules.gap - rules.validation).alias("last_end"),
    )
    train_ends = F.posexplode(
        time_steps("first_end", "last_end", rules.validation)
    ).alias("fold", "train_end")
    folds = (
        bounds.select("outcome", train_ends)
        .withColumn("validation_start", shift("train_end", rules.gap))
        .withColumn("validation_end", shift("validation_start", rules.validation))
    )

    def periods_since(start: Column) -> Column:
        return F.floor(elapsed(start, "fetched_at", rules.validation))

    def count_by_fold(split: str, fold: Column) -> DataFrame:
        sums = [
            F.sum(name).alias(f"{split}_{name}") for name in ("examples", "positives")
        ]
        return (
            per_poll.join(bounds, "outcome")
            .groupBy("outcome", fold.cast("int").alias("fold"))
            .agg(*sums)
        )

    train_counts = count_by_fold(
        "train", F.greatest(periods_since(F.col("first_end")) + 1, F.lit(0))
    )
    val_counts = count_by_fold(
        "validation", periods_since(shift("first_end", rules.gap))
    )
    counts = (
        folds.join(train_counts, ["outcome", "fold"], "left")
        .join(val_counts, ["outcome", "fold"], "left")
        .fillna(0)
    )
    window = Window.partitionBy("outcome").orderBy("fold")
    return counts.withColumns(
        {
            name: F.sum(name).over(window)
            for name in ("train_examples", "train_positives")
        }
    )
