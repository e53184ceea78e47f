"""Jobs that transfer tables between workspaces, verify transfers, and apply retention to live tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.functions.instants import DAY
from stationflow.operators import (
    alerts,
    disruptions,
    forecast_archive,
    grid,
    manifests,
    subway,
)
from stationflow.operators.rows import literal_rows, union_all
from stationflow.operators.weather import FORECAST_FOLDER
from stationflow.plans import datasets
from stationflow.plans.forecasts import jobs as forecasts
from stationflow.plans.run import RunContext
from stationflow.plans.subway import jobs as subway_context
from stationflow.session import map_concurrently
from stationflow.settings import DEFAULTS, Settings
from stationflow.sources.package import Dataset, verify_package, write_package
from stationflow.sources.retention import (
    REPORT_SCHEMA,
    RetentionPolicy,
    apply_retention,
)
from stationflow.sources.warehouse import Table
from stationflow.streaming.collector import INFO_LOG, LIVE_INFO, LIVE_STATUS, RUN_LOG

STATUS_RETENTION = RetentionPolicy(
    "fetched_at", 14 * DAY, cluster_by=("fetched_at", "station_id")
)
INFO_RETENTION = RetentionPolicy("fetched_at", 14 * DAY)
PREDICTION_RETENTION = RetentionPolicy("prediction_time", 90 * DAY)
# The logs track collector progress, so they are compacted but never expired.
LOG_RETENTION = RetentionPolicy("run_at", None, cluster_by=("run_at",))
LIVE_RETENTION = {
    LIVE_STATUS: STATUS_RETENTION,
    LIVE_INFO: INFO_RETENTION,
    datasets.ONSET_PREDICTIONS: PREDICTION_RETENTION,
    datasets.REPLAYED_PREDICTIONS: PREDICTION_RETENTION,
    datasets.GRID_PREDICTIONS: replace(PREDICTION_RETENTION, time=grid.TIME),
    RUN_LOG: LOG_RETENTION,
    INFO_LOG: LOG_RETENTION,
}


def weekly_status_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Incrementally export completed local days and reconcile the export with its source.

    Exported days are never rewritten, so a mismatch indicates late-arriving rows.
    """
    run = RunContext(spark, data_dir, settings)
    run.export.export_status(datasets.silver_status(run), settings.now, settings.strict)
    return run.export.reconcile_status(datasets.polls(run))


def station_info_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Overwrite the exported station history, flattened so that any Parquet reader can use it."""
    run = RunContext(spark, data_dir, settings)
    return run.export.export_stations(datasets.silver_info(run)).select(
        "station_id",
        "fetched_at",
        "name",
        "capacity",
        "lat",
        "lon",
        "rental_methods",
        "eightd_station_services",
        "rental_uris",
    )


def import_exported_days(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Import missing days from the shared export into this warehouse and return an inventory report."""
    run = RunContext(spark, data_dir, settings)
    return run.export.import_into(run.warehouse)


def apply_retention_policies(
    run: RunContext, policies: Mapping[str, RetentionPolicy]
) -> DataFrame:
    """Apply each table's retention policy and report row counts, skipping tables that do not exist."""
    settings = run.settings
    tables = [run.published(name) for name in policies]

    def apply_policy(table: Table) -> DataFrame:
        return apply_retention(
            table, policies[table.name], settings.now, settings.dry_run
        )

    reports = map_concurrently(run.spark, apply_policy, filter(Table.exists, tables))
    return union_all(reports or [literal_rows(run.spark, [], REPORT_SCHEMA)])


def retention_cleanup(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Expire old polls, listings and predictions, and compact the polls and logs; a dry run only reports counts."""
    return apply_retention_policies(
        RunContext(spark, data_dir, settings), LIVE_RETENTION
    )


def handoff_export(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Package the five weather and subway tables with keys, counts and checksums, and verify the package."""
    run = RunContext(spark, data_dir, settings)
    links = subway_context.links(run)
    package_dir = run.warehouse.root / "packages" / settings.build_id
    tables = [
        Dataset(
            "class_forecast_publish",
            forecasts.class_forecasts(run),
            forecast_archive.FORECAST_KEY,
        ),
        Dataset(
            "station_class_mapping", forecasts.build_class_mapping(run), ["station_id"]
        ),
        Dataset("subway_station_links", links, [subway.COMPLEX, "station_id"]),
        Dataset(
            "station_alert_features",
            subway_context.alert_features(run, links),
            alerts.FEATURE_KEY,
        ),
        Dataset(
            "disruption_panel", subway_context.panel(run, links), disruptions.PANEL_KEY
        ),
    ]
    write_package(tables, package_dir)
    return verify_package(package_dir)


def verify_transfer_manifest(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Verify each delivered forecast file against its manifest; in strict mode, fail unless all are ``ok``."""
    run = RunContext(spark, data_dir, settings)
    results = manifests.verify_archived_packages(
        run.table("archive_files"), FORECAST_FOLDER
    )
    run.enforce(
        results.filter(F.col("verdict") != manifests.VERIFIED),
        "delivered files do not match their manifest",
    )
    return results
