"""Schema definitions for the station feeds and input tables."""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass

ColumnTypes = Mapping[str, str]


def columns_of_type(data_type: str, *names: str) -> dict[str, str]:
    """Map each column name to ``data_type``."""
    return dict.fromkeys(names, data_type)


def to_ddl(columns: ColumnTypes) -> str:
    """Format the columns as a DDL schema string."""
    return ", ".join(f"`{name}` {data_type}" for name, data_type in columns.items())


@dataclass(frozen=True)
class Feed:
    """A station feed's archive file prefix and per-station record schema.

    ``added`` lists fields introduced by schema evolution. They have no declared type and are kept as strings.
    """

    name: str
    fields: ColumnTypes
    added: tuple[str, ...] = ()


# Field names of the station status and station information feeds.
INVENTORY_COUNTS = (
    "num_bikes_available",
    "num_ebikes_available",
    "num_bikes_disabled",
    "num_docks_available",
    "num_docks_disabled",
)
STATUS_COUNTS = (
    *INVENTORY_COUNTS,
    "num_scooters_available",
    "num_scooters_unavailable",
)
OPERATING_FLAGS = ("is_installed", "is_renting", "is_returning")
STATUS_FLAGS = (*OPERATING_FLAGS, "eightd_has_available_keys")
INFO_FLAGS = ("has_kiosk", "electric_bike_surcharge_waiver", "eightd_has_key_dispenser")
INFO_NESTED = {
    "rental_methods": "array<string>",
    "eightd_station_services": "array<struct<id: string, service_type: string, description: string>>",
    "rental_uris": "struct<android: string, ios: string>",
}

STATUS_FEED = Feed(
    "status",
    columns_of_type(
        "string",
        "station_id",
        "legacy_id",
        "last_reported",
        *STATUS_COUNTS,
        *STATUS_FLAGS,
    ),
)
INFO_FEED = Feed(
    "info",
    {
        **columns_of_type(
            "string",
            "station_id",
            "external_id",
            "short_name",
            "name",
            "region_id",
            "station_type",
        ),
        **columns_of_type("string", "lat", "lon", "capacity", *INFO_FLAGS),
        **INFO_NESTED,
    },
)
FEEDS = (STATUS_FEED, INFO_FEED)

POLL_KEY = ("station_id", "fetched_at")
POLL_COLUMNS = {
    "station_id": "string",
    **columns_of_type("timestamp", "fetched_at", "station_reported_at"),
    **columns_of_type("int", *INVENTORY_COUNTS),
    **columns_of_type("boolean", *OPERATING_FLAGS),
}
POLL_METADATA = {
    **columns_of_type(
        "string", "fetched_at_raw", "feed_ts", "poller_version", "git_sha"
    ),
    "fetched_at": "timestamp",
    "snapshot_date": "date",
}
BRONZE_LINEAGE = {
    "_source_file": "string",
    "_rescued_data": "string",
    "_ingested_at": "timestamp",
}

LIVE_STATUS_COLUMNS = {
    "station_id": "string",
    **columns_of_type("timestamp", "snapshot_ts", "last_reported"),
    **columns_of_type("int", *INVENTORY_COUNTS, *OPERATING_FLAGS),
    "fetched_at": "timestamp",
    "run_id": "string",
}

# Weather value columns in the source forecast archive.
FORECAST_VALUES = (
    "forecast_temperature_f",
    "forecast_precipitation_in",
    "forecast_rain_in",
    "forecast_snowfall_in",
    "forecast_wind_speed_mph",
)

INPUT_TABLES: dict[str, ColumnTypes] = {
    "bronze_status": {**STATUS_FEED.fields, **POLL_METADATA, **BRONZE_LINEAGE},
    "bronze_info": {**INFO_FEED.fields, **POLL_METADATA, **BRONZE_LINEAGE},
    "archive_files": {
        "file_path": "string",
        "modified_at": "timestamp",
        "body": "string",
    },
    "prediction_log": {
        **columns_of_type("string", "station_id", "model_version"),
        **columns_of_type("timestamp", "prediction_time", "fetched_at", "scored_at"),
        **columns_of_type(
            "double", "p_empty", "p_full", "threshold_empty", "threshold_full"
        ),
        "horizon_minutes": "int",
    },
    "class_forecasts": {
        **columns_of_type(
            "bigint", "weather_request_class", "representative_location_id"
        ),
        **columns_of_type(
            "timestamp", "forecast_origin_utc", "target_hour_utc", "valid_time_utc"
        ),
        **columns_of_type(
            "timestamp", "selected_model_run_utc", "selected_run_available_utc"
        ),
        **columns_of_type("int", "forecast_horizon", "weather_lead_hours"),
        **columns_of_type("int", "selected_run_age_hours", "selected_forecast_hours"),
        "is_fallback_weather_run": "boolean",
        **columns_of_type("float", *FORECAST_VALUES),
        **columns_of_type("double", "request_latitude", "request_longitude"),
        **columns_of_type("double", "model_grid_latitude", "model_grid_longitude"),
        **columns_of_type(
            "string", "selected_weather_source", "selected_raw_json_relative_path"
        ),
    },
    "subway_stops": {
        **columns_of_type("string", "stop_id", "stop_name", "shuttle_route"),
        "station_complex_id": "bigint",
        **columns_of_type("double", "lat", "lon"),
        **columns_of_type("array<string>", "daytime_routes", "feed_groups"),
    },
    "subway_alerts": {
        **columns_of_type("bigint", "alert_id", "event_id"),
        "update_number": "int",
        "published_at": "timestamp",
        **columns_of_type("string", "status_label", "affected"),
    },
    "exposure_bins": {
        "station_complex_id": "bigint",
        "bin_utc": "timestamp",
        "kind": "string",
        **columns_of_type("boolean", "lost", "partial_lost", "access_lost", "diverted"),
    },
    "subway_intervals": {
        **columns_of_type("string", "kind", "measure_status"),
        **columns_of_type("timestamp", "start_at", "end_at"),
        "disrupted_routes": "array<string>",
        "end_observed": "boolean",
    },
    "subway_coverage": {
        **columns_of_type("string", "kind", "clock", "feed_group", "status"),
        "day_ny": "date",
        **columns_of_type("boolean", "feed_ok", "alerts_covered", "partial_gap"),
    },
    "billing_usage": {
        "record_id": "bigint",
        **columns_of_type("string", "sku_name", "billing_origin_product"),
        "usage_date": "date",
        **columns_of_type("timestamp", "usage_start_time", "usage_end_time"),
        "usage_quantity": "decimal(18, 6)",
        "usage_metadata": "struct<notebook_path: string, job_id: string>",
    },
    "list_prices": {
        "sku_name": "string",
        **columns_of_type("timestamp", "price_start_time", "price_end_time"),
        "pricing": "struct<default: decimal(10, 4)>",
    },
}
