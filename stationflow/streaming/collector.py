"""Load archived polls into the live tables using idempotent, insert-only merges."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from stationflow.operators.documents import filter_files_by_prefix
from stationflow.operators.live import (
    SNAPSHOT_KEY,
    collector_runs,
    build_daily_info_rows,
    build_live_status_rows,
    run_log,
)
from stationflow.operators.rows import compute_time_bounds
from stationflow.schemas import (
    INFO_FEED,
    LIVE_STATUS_COLUMNS,
    STATUS_FEED,
    Feed,
    to_ddl,
)
from stationflow.session import materialize
from stationflow.sources.warehouse import TableLayout, Table, Warehouse

LIVE_STATUS = "live_status"
RUN_LOG = "collector_runs"
LIVE_INFO = "live_info"
INFO_LOG = "collected_info_files"
_LOG_KEY = ("run_id", "run_at")


def collect_status(
    files: DataFrame, warehouse: Warehouse, min_stations: int = 1000
) -> None:
    """Merge unprocessed status files into the live table and add one run log row per file.

    The run log acts as the checkpoint and is written last. If the job fails between the two writes, the next
    call reprocesses the same files, inserts nothing, and logs what the failed call inserted.
    """
    live_table = warehouse.table(LIVE_STATUS)
    log_table = warehouse.table(RUN_LOG)
    live_table.declare(
        StructType.fromDDL(to_ddl(LIVE_STATUS_COLUMNS)),
        TableLayout(day_of="snapshot_ts"),
    )
    runs = materialize(
        collector_runs(
            _filter_unprocessed_files(files, STATUS_FEED, log_table), min_stations
        )
    )
    merge_result = live_table.append_once(
        build_live_status_rows(runs), SNAPSHOT_KEY, time="snapshot_ts"
    )
    log_table.insert_absent(run_log(runs, merge_result.rows), _LOG_KEY, time="run_at")


def collect_info(files: DataFrame, warehouse: Warehouse) -> DataFrame:
    """Load unprocessed station information files and return the live table.

    Only the first fetch of each UTC date is appended, and dates already in the table are skipped.
    """
    live_table = warehouse.table(LIVE_INFO)
    log_table = warehouse.table(INFO_LOG)
    new_files = _filter_unprocessed_files(files, INFO_FEED, log_table)
    live_table.append_once(
        build_daily_info_rows(new_files), ["fetch_day"], time="fetch_day"
    )
    log_table.insert_absent(
        new_files.selectExpr("file_path AS run_id", "modified_at AS run_at"),
        _LOG_KEY,
        time="run_at",
    )
    return live_table.read().drop("fetch_day")


def _filter_unprocessed_files(
    files: DataFrame, feed: Feed, log_table: Table
) -> DataFrame:
    """Return the feed's files with no log entry. Paths are compared first to avoid reading old file contents."""
    files = filter_files_by_prefix(files, feed.name)
    if not log_table.exists():
        return files
    new_files = files.join(log_table.read(), F.expr("file_path = run_id"), "left_anti")
    time_bounds = compute_time_bounds(new_files, "modified_at")
    return (
        new_files.filter(F.col("modified_at") >= time_bounds[0])
        if time_bounds
        else files.limit(0)
    )
