"""Transform raw feed files into typed live-table rows and the collector's audit log."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import to_aliased_columns
from stationflow.functions.instants import DAY, SECOND, elapsed, floor_time
from stationflow.functions.parsing import (
    parse_count_or_flag,
    parse_double,
    parse_epoch_seconds,
    parse_int,
)
from stationflow.operators.feeds import parse_feed_polls
from stationflow.operators.keys import first_by
from stationflow.operators.rows import with_columns_evaluated_once
from stationflow.schemas import (
    INFO_FEED,
    INVENTORY_COUNTS,
    OPERATING_FLAGS,
    POLL_KEY,
    STATUS_FEED,
    to_ddl,
    columns_of_type,
)

OK, FAILED = "OK", "FAILED"
SNAPSHOT_KEY = ("station_id", "snapshot_ts")
_READING_COLUMNS = (*INVENTORY_COUNTS, *OPERATING_FLAGS)


def _stations_with_id(fields: Sequence[str]) -> Column:
    """Parse a poll's stations into structs of string fields, dropping those without a station ID."""
    schema = to_ddl(columns_of_type("string", "station_id", *fields))
    parsed = F.transform(
        "stations",
        lambda element: F.when(element.startswith("{"), F.from_json(element, schema)),
    )
    return F.filter(parsed, lambda station: station["station_id"].isNotNull())


def collector_runs(files: DataFrame, min_stations: int = 1000) -> DataFrame:
    """Return one row per status file, with its parsed ``stations`` and validation status.

    A payload with fewer than ``min_stations`` stations is treated as a bad response and rejected entirely.
    """
    polls = parse_feed_polls(files, STATUS_FEED)
    runs = with_columns_evaluated_once(
        polls, identified=_stations_with_id(["last_reported", *_READING_COLUMNS])
    ).select(
        *to_aliased_columns(
            run_id="file_path",
            run_at="modified_at",
            fetched_at="fetched_at",
            stations="identified",
        ),
        parse_epoch_seconds("payload_ts", padded=False).alias("feed_last_updated"),
        F.expr("coalesce(array_size(identified), 0)").alias("stations_in_payload"),
        "is_readable",
    )
    error = (
        F.when(~F.col("is_readable"), "the file is not valid JSON")
        .when(F.col("fetched_at").isNull(), "the fetch time is missing or unreadable")
        .when(
            F.col("stations_in_payload") < min_stations,
            f"the payload has fewer than {min_stations} stations",
        )
    )
    validated_runs = runs.withColumn("error", error).drop("is_readable")
    return validated_runs.withColumn(
        "status", F.when(F.col("error").isNull(), OK).otherwise(FAILED)
    )


def snapshot_time() -> Column:
    """Return a run's snapshot timestamp (feed update time, else fetch time), or null if the run failed."""
    return F.when(F.col("status") == OK, F.coalesce("feed_last_updated", "fetched_at"))


def build_live_status_rows(runs: DataFrame) -> DataFrame:
    """Return status rows deduplicated by station and snapshot, keeping the earliest successful run's row."""
    successful_runs = runs.filter(F.col("status") == OK)
    rows = successful_runs.select(
        "*", F.posexplode("stations").alias("position", "station")
    ).select(
        "station.station_id",
        snapshot_time().alias("snapshot_ts"),
        parse_epoch_seconds("station.last_reported", padded=False).alias(
            "last_reported"
        ),
        *[
            parse_count_or_flag(f"station.{name}").alias(name)
            for name in _READING_COLUMNS
        ],
        "fetched_at",
        "run_id",
        "run_at",
        "position",
    )
    return first_by(rows, SNAPSHOT_KEY, ["run_at", "run_id", "position"]).drop(
        "run_at", "position"
    )


def run_log(runs: DataFrame, live_status: DataFrame) -> DataFrame:
    """Build one audit row per run. Insert counts come from the live table, so retries log the same values."""
    insert_counts = live_status.groupBy("run_id").agg(F.count("*").alias("inserted"))
    return runs.join(insert_counts, "run_id", "left").select(
        "run_id",
        "run_at",
        "fetched_at",
        "feed_last_updated",
        "status",
        "stations_in_payload",
        F.when(F.col("status") == OK, F.coalesce("inserted", F.lit(0))).alias(
            "rows_inserted"
        ),
        elapsed("feed_last_updated", "fetched_at", SECOND).alias("feed_age_sec"),
        "error",
    )


def build_daily_info_rows(files: DataFrame) -> DataFrame:
    """Return the stations from each UTC day's first information fetch, with the day's start as ``fetch_day``."""
    stations_col = _stations_with_id(["name", "capacity", "lat", "lon"])
    polls = with_columns_evaluated_once(
        parse_feed_polls(files, INFO_FEED), identified=stations_col
    ).filter("fetched_at IS NOT NULL")
    rows = polls.select(
        "*", F.posexplode("identified").alias("position", "station")
    ).select(
        "station.station_id",
        "fetched_at",
        "station.name",
        parse_int("station.capacity").alias("capacity"),
        *[parse_double(f"station.{name}").alias(name) for name in ("lat", "lon")],
        "file_path",
        "position",
    )
    deduplicated = first_by(rows, POLL_KEY, ["file_path", "position"]).drop(
        "file_path", "position"
    )
    rows_with_day = deduplicated.withColumn("fetch_day", floor_time("fetched_at", DAY))
    first_fetch_per_day = rows_with_day.groupBy("fetch_day").agg(
        F.min("fetched_at").alias("fetched_at")
    )
    return rows_with_day.join(first_fetch_per_day, "fetched_at", "left_semi").select(
        *rows_with_day.columns
    )
