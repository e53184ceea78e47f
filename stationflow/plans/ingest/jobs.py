"""Incremental feed ingestion jobs. Each processes only data that arrived since its last run, so reruns are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.instants import HOUR
from stationflow.operators import feeds
from stationflow.operators.documents import filter_files_by_prefix
from stationflow.operators.keys import key_violations
from stationflow.operators.rows import union_all
from stationflow.plans.run import RunContext
from stationflow.schemas import (
    FEEDS,
    INFO_FEED,
    INFO_FLAGS,
    POLL_KEY,
    STATUS_COUNTS,
    STATUS_FEED,
    STATUS_FLAGS,
    Feed,
)
from stationflow.session import map_concurrently
from stationflow.settings import DEFAULTS, Settings
from stationflow.sources.archive import list_empty_files
from stationflow.streaming import bronze, collector
from stationflow.streaming.silver import fetched_since, refine_feed

RECENT_KEY_WINDOW = 2 * HOUR


def _ingest(run: RunContext, feed: Feed) -> DataFrame:
    bronze_df = bronze.ingest_feed(run.stream("archive_files"), feed, run.warehouse)
    if archive_dir := run.settings.archive_folder:
        empty_files = filter_files_by_prefix(
            list_empty_files(run.spark, archive_dir), feed.name
        )
        run.report(
            f"empty_{feed.name}_files", empty_files, "archived files have no bytes"
        )
    return bronze_df.select(*feeds.content_columns(feed))


def bronze_status_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new status files to the bronze table, with one row of raw strings per station and poll."""
    return _ingest(RunContext(spark, data_dir, settings), STATUS_FEED)


def bronze_info_ingest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new station information files to their bronze table, preserving nested fields."""
    return _ingest(RunContext(spark, data_dir, settings), INFO_FEED)


def feed_schema_drift(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect schema drift in the feeds by counting new fields, malformed values and unreadable files.

    The offending values and raw text are stored in the ``feed_findings`` table.
    """
    run = RunContext(spark, data_dir, settings)
    return feeds.summarize_drift(
        bronze.record_drift(run.stream("archive_files"), run.warehouse)
    )


def bronze_schema_evolution(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add a column to the bronze tables for each new feed field, then resume ingestion.

    New files are first scanned for new fields. Each ingestion stream then restarts from its checkpoint
    with the evolved schema. The result contains the non-null and null row counts for each
    added column.
    """
    run = RunContext(spark, data_dir, settings)
    findings = bronze.record_drift(run.stream("archive_files"), run.warehouse)

    def evolve_schema_and_ingest(feed: Feed) -> DataFrame:
        new_fields = bronze.fields_to_adopt(findings, feed, run.warehouse)
        bronze_df = bronze.ingest_feed(
            run.stream("archive_files"), feed, run.warehouse, new_fields
        )
        column_usage = feeds.summarize_column_usage(
            bronze_df,
            [*map(feeds.column_for, bronze.added_fields(run.warehouse, feed))],
        )
        return column_usage.select(F.lit(feed.name).alias("feed"), "*")

    return union_all(map_concurrently(spark, evolve_schema_and_ingest, FEEDS))


def silver_status(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new bronze status rows to silver with typed columns and quality flags, then report recent duplicate keys."""
    run = RunContext(spark, data_dir, settings)
    silver = refine_feed(run.stream("bronze_status"), STATUS_FEED, run.warehouse)
    recent_polls = fetched_since(silver, settings.now - RECENT_KEY_WINDOW)
    run.report(
        "recent_repeated_polls",
        key_violations(recent_polls, POLL_KEY).filter("row_count > 1"),
        "recent polls repeat",
    )
    return silver.select(
        "station_id",
        "legacy_id",
        "fetched_at",
        "feed_updated_at",
        "station_reported_at",
        *STATUS_COUNTS,
        *STATUS_FLAGS,
        "_has_parse_error",
        "_last_reported_placeholder",
        "_required_value_missing",
        "_has_negative_count",
        "_ebikes_exceed_total",
        "_source_file",
    )


def silver_info(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append new bronze station information to silver with typed columns and quality flags."""
    run = RunContext(spark, data_dir, settings)
    return refine_feed(run.stream("bronze_info"), INFO_FEED, run.warehouse).select(
        "station_id",
        "name",
        "region_id",
        "fetched_at",
        "feed_updated_at",
        "lat",
        "lon",
        "capacity",
        *INFO_FLAGS,
        "_has_parse_error",
        "_required_value_missing",
        "_has_negative_capacity",
        "_has_invalid_coordinates",
        "_source_file",
    )


def _run_collector(run: RunContext, table_name: str) -> DataFrame:
    collector.collect_status(
        run.table("archive_files"), run.warehouse, run.settings.station_floor
    )
    return run.warehouse.table(table_name).read()


def live_status_merge(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Merge new status files into the live table, deduplicating by station and feed version."""
    return _run_collector(RunContext(spark, data_dir, settings), collector.LIVE_STATUS)


def collector_run_log(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Run the collector as in ``live_status_merge`` and return its audit log, with one row per accepted or rejected file.

    The stored log also includes the rejection reason for each failed run.
    """
    return _run_collector(
        RunContext(spark, data_dir, settings), collector.RUN_LOG
    ).drop("error")


def live_info_daily_append(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Append one station information snapshot per UTC day to the live table; later fetches that day are skipped entirely."""
    run = RunContext(spark, data_dir, settings)
    return collector.collect_info(run.table("archive_files"), run.warehouse)
