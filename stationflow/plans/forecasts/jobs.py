"""Jobs for the delivered forecast archive. Its tables are immutable builds, versioned by ``build_id``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stationflow.errors import AlreadyExistsError
from stationflow.functions.instants import HOUR
from stationflow.operators import dimension
from stationflow.operators import forecast_archive as archive
from stationflow.operators.checks import require_empty, require_valid
from stationflow.operators.cleaning import is_missing_poll_key
from stationflow.operators.compare import fingerprint
from stationflow.operators.rows import union_all, with_provenance
from stationflow.plans import datasets
from stationflow.plans.run import RunContext
from stationflow.schemas import FORECAST_VALUES
from stationflow.session import map_concurrently, materialize, scale_shuffle_partitions
from stationflow.settings import DEFAULTS, Settings
from stationflow.sources.tables import read_table
from stationflow.sources.warehouse import TableLayout, Warehouse

MONTHLY_LAYOUT = TableLayout(
    partition_by=archive.MONTH_COLUMNS,
    comment="Forecasts per site, origin and horizon, as known at the origin.",
)
MAPPING_POLICY = (
    "nearest site to the station's latest position, by great-circle distance"
)
STATION_VIEW = "station_forecasts"
_EXTENSION_COLUMNS = ("source_dataset_build_id", "is_added")


def forecast_table_name(build_id: str) -> str:
    """Return the forecast table name for a build."""
    return f"class_forecasts_{build_id}"


def mapping_table_name(build_id: str) -> str:
    """Return the station mapping table name for a build."""
    return f"station_classes_{build_id}"


def _load_delivered_forecasts(run: RunContext) -> DataFrame:
    raw_delivery = read_table(
        run.spark, run.data_dir, "class_forecasts", pattern="*.parquet"
    )
    # Scale by row count: a row takes under two bytes in Parquet but hundreds in memory. The count only reads Parquet footers.
    scale_shuffle_partitions(run.spark, rows=raw_delivery.count())
    return archive.cast_delivery(raw_delivery)


def _load_accepted_forecasts(run: RunContext) -> DataFrame:
    return archive.accepted_forecasts(
        archive.validate_forecasts(_load_delivered_forecasts(run))
    )


def class_forecasts(run: RunContext) -> DataFrame:
    """Return the valid forecasts for the current build."""
    build_id = run.settings.build_id
    return run.stored_or(
        forecast_table_name(build_id),
        lambda: with_provenance(_load_accepted_forecasts(run), build_id),
    )


def _map_stations(run: RunContext, sites: DataFrame) -> DataFrame:
    mapping = archive.map_to_classes(datasets.load_geolocated_stations(run), sites)
    return with_provenance(
        mapping, run.settings.build_id, mapping_policy=MAPPING_POLICY
    )


def build_class_mapping(run: RunContext) -> DataFrame:
    """Return the mapping of stations to forecast classes for the current build."""
    table_name = mapping_table_name(run.settings.build_id)
    return run.stored_or(
        table_name,
        lambda: _map_stations(
            run, archive.forecast_sites(_load_delivered_forecasts(run))
        ),
    )


def class_forecast_violations(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List all validation rule violations in the delivered forecasts; in strict mode, fail if there are any."""
    run = RunContext(spark, data_dir, settings)
    violations = archive.forecast_violations(
        archive.validate_forecasts(_load_delivered_forecasts(run))
    )
    return run.enforce(violations, "forecast rows break rules")


def validate_delivery(run: RunContext) -> DataFrame:
    """Quarantine invalid rows in the delivery and return the valid rows with build provenance."""
    validated = materialize(archive.validate_forecasts(_load_delivered_forecasts(run)))
    run.report(
        "quarantined_forecasts",
        archive.rejected_forecasts(validated),
        "forecast rows break rules",
    )
    return _with_build_provenance(
        run, archive.accepted_forecasts(validated), source=validated
    )


def _with_build_provenance(
    run: RunContext, forecasts: DataFrame, source: DataFrame
) -> DataFrame:
    return with_provenance(
        forecasts,
        run.settings.build_id,
        source_hash=fingerprint(source.select(*archive.DELIVERED_COLUMNS)),
        assumed_delay_hours=archive.RUN_DELAY // HOUR,
    )


def class_forecast_publish(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish the valid delivered forecasts as a new build, partitioned by month."""
    run = RunContext(spark, data_dir, settings)
    published = run.warehouse.table(forecast_table_name(settings.build_id)).create(
        validate_delivery(run), MONTHLY_LAYOUT
    )
    return published.select(
        *archive.FORECAST_KEY,
        "target_hour_utc",
        "selected_model_run_utc",
        "selected_run_available_utc",
        "is_fallback_weather_run",
        *FORECAST_VALUES,
        *archive.MONTH_COLUMNS,
        "weather_forecast_has_missing",
        archive.BUILD_ID_COLUMN,
    )


def build_extension(run: RunContext, base: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return ``base`` with the delivered months replaced, as the current build; fail if an existing row would be lost or changed."""
    delivery = archive.conform_to_base_schema(delivery, base.drop(*_EXTENSION_COLUMNS))
    # The comparison shuffles both inputs, and the base may be far larger than the delivery.
    scale_shuffle_partitions(run.spark, rows=base.count() + delivery.count())
    require_empty(
        archive.find_rows_lost_by_extension(base, delivery),
        "the delivery drops or changes published forecasts",
    )
    return with_provenance(
        archive.replace_delivered_months(base.select(*delivery.columns), delivery),
        run.settings.build_id,
    )


def publish_extension(
    run: RunContext, base: DataFrame, delivery: DataFrame
) -> DataFrame:
    """Write the result of ``build_extension`` and report its missing forecast origins."""
    extended = build_extension(run, base, delivery)
    table = run.warehouse.table(forecast_table_name(run.settings.build_id))
    stored = table.create(
        extended,
        MONTHLY_LAYOUT,
        lambda df: require_valid(df, table.name, archive.FORECAST_KEY),
    )
    run.publish("missing_forecast_origins", archive.find_missing_origins(stored))
    return stored.select(
        *archive.FORECAST_KEY,
        *archive.MONTH_COLUMNS,
        *FORECAST_VALUES,
        archive.BUILD_ID_COLUMN,
        *_EXTENSION_COLUMNS,
    )


def class_forecast_extension(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Create build ``build_id`` from ``base_build_id`` and the delivered months, leaving the base unchanged."""
    run = RunContext(spark, data_dir, settings)
    return publish_extension(
        run,
        run.stored(forecast_table_name(settings.base_build_id)),
        validate_delivery(run),
    )


def review_delivery(
    run: RunContext, base: DataFrame, raw_delivery: DataFrame
) -> DataFrame:
    """Cast a delivery to the expected types and diff it against ``base``; publish the current build if it is append-only."""
    delivery = materialize(
        archive.with_derived_columns(archive.cast_delivery(raw_delivery))
    )
    changes = archive.diff_delivery(base, delivery).select(
        *archive.FORECAST_KEY,
        "change",
        "new.target_hour_utc",
        "new.is_fallback_weather_run",
        "new.forecast_temperature_f",
        F.col("old.forecast_temperature_f").alias("base_temperature_f"),
    )
    changes = materialize(changes)
    is_accepted = changes.filter(F.col("change").isin("missing", "changed")).isEmpty()
    if is_accepted:
        publish_extension(
            run, base, _with_build_provenance(run, delivery, source=delivery)
        )
    return changes.select(
        F.lit(run.settings.build_id).alias("delivery"),
        "*",
        F.lit(is_accepted).alias("is_accepted"),
    )


def forecast_delivery_review(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Diff the valid delivered forecasts against build ``base_build_id``, showing added, missing and changed rows.

    Build ``build_id`` is written only if no rows are missing or changed.
    """
    run = RunContext(spark, data_dir, settings)
    return review_delivery(
        run,
        run.stored(forecast_table_name(settings.base_build_id)),
        validate_delivery(run),
    )


def class_forecast_coverage(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Report monthly coverage of the valid forecasts relative to a complete panel."""
    return archive.compute_monthly_coverage(
        materialize(_load_accepted_forecasts(RunContext(spark, data_dir, settings)))
    )


def station_dimension_audit(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each station's latest record with its conflicts and location changes, and report rows with missing keys."""
    run = RunContext(spark, data_dir, settings)
    silver = datasets.silver_info(run)
    run.report(
        "unkeyed_station_info",
        silver.filter(is_missing_poll_key()),
        "station information lacks an id or a time",
    )
    return dimension.audit_stations(silver, settings.stations_as_of)


def station_class_mapping(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish each station's nearest forecast site; in strict mode, fail on ambiguous or invalid sites and distant stations."""
    run = RunContext(spark, data_dir, settings)
    sites = materialize(archive.forecast_sites(_load_delivered_forecasts(run)))
    run.report(
        "unclear_forecast_sites",
        archive.find_classes_without_unique_site(sites),
        "classes lack a single valid site",
    )

    def report_distant_stations(mapping: DataFrame) -> None:
        run.report(
            "distant_stations",
            mapping.filter("NOT within_limit"),
            "stations are far from any site",
        )

    table = run.warehouse.table(mapping_table_name(settings.build_id))
    return table.create(_map_stations(run, sites), check=report_distant_stations).drop(
        archive.BUILD_ID_COLUMN, "mapping_policy"
    )


def _publish_view(
    run: RunContext, view_name: str, table_names: Sequence[str]
) -> DataFrame:
    """Publish a view joining the stored mapping and forecast tables, without executing the join.

    If both tables have unique keys, so does the view. Its row count is derived from the station and row counts per class.
    """
    mapping, forecasts = (
        run.warehouse.table(table_name).read() for table_name in table_names
    )
    tasks = [
        lambda: archive.expected_station_forecast_count(mapping, forecasts),
        lambda: require_valid(mapping, table_names[0], ["station_id"]),
        lambda: require_valid(forecasts, table_names[1], archive.FORECAST_KEY),
    ]
    row_count, *_ = map_concurrently(run.spark, lambda task: task(), tasks)
    return run.warehouse.view(view_name).publish(STATION_VIEW, table_names, row_count)


def station_forecasts(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Publish per-station forecasts as the ``station_forecasts`` view; only its two compact source tables are stored."""
    run = RunContext(spark, data_dir, settings)
    source_tables = {
        f"{STATION_VIEW}_mapping": build_class_mapping(run),
        f"{STATION_VIEW}_by_class": class_forecasts(run),
    }
    run.publish_all(**source_tables)
    return _publish_view(run, STATION_VIEW, list(source_tables))


def _require_unused_release_names(run: RunContext) -> tuple[str, list[str]]:
    """Return the names of the build's view and two tables; raise ``AlreadyExistsError`` if any of them exists."""
    build_id = run.settings.build_id
    warehouse = run.warehouse
    view_name = f"{STATION_VIEW}_{build_id}"
    table_names = [mapping_table_name(build_id), forecast_table_name(build_id)]
    if existing := [
        relation.name
        for relation in (warehouse.view(view_name), *map(warehouse.table, table_names))
        if relation.exists()
    ]:
        raise AlreadyExistsError(
            f"build {build_id} cannot be released over {', '.join(existing)}"
        )
    return view_name, table_names


def release_build(run: RunContext, delivery: DataFrame) -> None:
    """Write the build's forecasts and mapping, publish their view, and report stations with missing horizons.

    If ``base_build_id`` differs from ``build_id``, extend the base forecasts with the validated ``delivery`` and reuse the base mapping.
    """
    view_name, table_names = _require_unused_release_names(run)
    build_id = run.settings.build_id
    base_id = run.settings.base_build_id
    if base_id == build_id:
        mapping = build_class_mapping(run)
        forecasts = delivery
    else:
        mapping = with_provenance(run.stored(mapping_table_name(base_id)), build_id)
        forecasts = build_extension(
            run, run.stored(forecast_table_name(base_id)), delivery
        )
    mapping = run.warehouse.table(table_names[0]).create(mapping)
    forecasts = run.warehouse.table(table_names[1]).create(forecasts, MONTHLY_LAYOUT)
    _publish_view(run, view_name, table_names)
    incomplete_stations = archive.find_stations_missing_horizons(mapping, forecasts)
    run.report(
        f"stations_lacking_horizons_{build_id}",
        incomplete_stations,
        "stations lack horizons at the last origin",
    )


def summarize_released_builds(warehouse: Warehouse) -> DataFrame:
    """Summarize each released build's view by station, using only stored tables."""
    views = (
        warehouse.view(name)
        for name in warehouse.view_names()
        if name.startswith(f"{STATION_VIEW}_")
    )
    return union_all(
        archive.summarize_station_forecasts(*view.tables()) for view in views
    )


def station_forecast_release(
    spark: SparkSession, data_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Release build ``build_id`` with its own mapping and persistent station view, then summarize all releases."""
    run = RunContext(spark, data_dir, settings)
    _require_unused_release_names(run)
    release_build(run, validate_delivery(run))
    return summarize_released_builds(run.warehouse)
