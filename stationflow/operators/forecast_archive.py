"""Validation and transforms for the forecast archive: one row per site (class), hourly origin and horizon.

The station-to-class mapping is stored separately from the forecasts, because the joined table is
hundreds of times larger than either input.
"""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stationflow.functions.columns import (
    any_null,
    to_column_map,
    to_aliased_columns,
    nan_to_null,
)
from stationflow.functions.geo import has_valid_coordinates
from stationflow.functions.instants import HOUR, micros, time_steps
from stationflow.operators.checks import require_columns
from stationflow.operators.compare import table_diff
from stationflow.operators.keys import salted_join
from stationflow.operators.nearest import with_nearest_site
from stationflow.operators.rows import get_latest_batch
from stationflow.operators.weather_joins import CELL_LIMIT_KM, SAME_PLACE_DECIMALS
from stationflow.schemas import FORECAST_VALUES, INPUT_TABLES

CLASS, ORIGIN, HORIZON = FORECAST_KEY = (
    "weather_request_class",
    "forecast_origin_utc",
    "forecast_horizon",
)
MONTH_COLUMNS = ("origin_year", "origin_month")
BUILD_ID_COLUMN = "dataset_build_id"
NUM_HORIZONS = 6
# Assumed delay between the start of a model run and its output becoming available.
RUN_DELAY = 7 * HOUR

DELIVERED_COLUMNS = tuple(INPUT_TABLES["class_forecasts"])
# Columns describing the model run selected for an origin and horizon; identical across classes.
SCHEDULE_COLUMNS = (
    "target_hour_utc",
    "weather_lead_hours",
    "is_fallback_weather_run",
    *(name for name in DELIVERED_COLUMNS if name.startswith("selected_")),
)


def _offset_mismatch_sql(start_col: str, end_col: str, hours_col: str) -> str:
    return f"unix_micros({end_col}) - unix_micros({start_col}) <> {hours_col} * {micros(HOUR)}"


def validate_forecasts(
    raw_forecasts: DataFrame, run_delay: timedelta = RUN_DELAY
) -> DataFrame:
    """Convert NaN to null, drop exact duplicates and list each row's failed validation rules in ``broken_rules``."""
    run_col = "selected_model_run_utc"
    available_col = "selected_run_available_utc"
    target_col = "target_hour_utc"
    rules = {
        "missing_metadata": any_null(
            name for name in DELIVERED_COLUMNS if name not in FORECAST_VALUES
        ),
        "conflicting_key": "_variants IS NOT NULL",
        "bad_horizon": f"{HORIZON} NOT BETWEEN 1 AND {NUM_HORIZONS}",
        "origin_off_hour": f"unix_micros({ORIGIN}) % {micros(HOUR)} <> 0",
        "target_mismatch": f"""{target_col} <> valid_time_utc OR {_offset_mismatch_sql(ORIGIN, target_col, HORIZON)}
                               OR {_offset_mismatch_sql(run_col, target_col, "weather_lead_hours")}""",
        "age_mismatch": _offset_mismatch_sql(run_col, ORIGIN, "selected_run_age_hours"),
        "delay_mismatch": f"unix_micros({available_col}) - unix_micros({run_col}) <> {micros(run_delay)}",
        "available_after_origin": f"{available_col} > {ORIGIN}",
        "lead_out_of_range": "weather_lead_hours < 0 OR weather_lead_hours >= selected_forecast_hours",
    }
    cleaned = raw_forecasts.select(*DELIVERED_COLUMNS).withColumns(
        {name: nan_to_null(name) for name in FORECAST_VALUES}
    )
    # Wrap the join key in a struct to make the join null-safe.
    keyed = cleaned.distinct().withColumn("_key", F.struct(*FORECAST_KEY))
    conflicts = (
        keyed.groupBy("_key")
        .agg(F.count("*").alias("_variants"))
        .filter("_variants > 1")
    )
    failed_rules = F.array_compact(
        F.array(
            *[
                F.when(condition, name)
                for name, condition in to_column_map(rules).items()
            ]
        )
    )
    return keyed.join(conflicts, "_key", "left").select(
        *DELIVERED_COLUMNS, failed_rules.alias("broken_rules")
    )


def rejected_forecasts(validated: DataFrame) -> DataFrame:
    """Return the rows that fail at least one validation rule."""
    return validated.filter("size(broken_rules) > 0")


def forecast_violations(validated: DataFrame) -> DataFrame:
    """Return one row per forecast row and failed ``rule``."""
    return validated.select(*FORECAST_KEY, F.explode("broken_rules").alias("rule"))


def _with_month(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {"origin_year": F.year(ORIGIN), "origin_month": F.month(ORIGIN)}
    )


def accepted_forecasts(validated: DataFrame) -> DataFrame:
    """Return the rows that pass validation, in the published schema."""
    return with_derived_columns(
        validated.filter("size(broken_rules) = 0").drop("broken_rules")
    )


def with_derived_columns(forecasts: DataFrame) -> DataFrame:
    """Add the origin's year and month, and a flag for missing weather values."""
    return _with_month(forecasts).withColumn(
        "weather_forecast_has_missing", any_null(FORECAST_VALUES)
    )


def find_missing_origins(forecasts: DataFrame) -> DataFrame:
    """Return the hours between the first and last origin that have no forecasts."""
    origins = forecasts.select(ORIGIN).distinct()
    return _hourly_span(origins).join(origins, ORIGIN, "left_anti")


def _hourly_span(origins: DataFrame) -> DataFrame:
    bounds = origins.agg(
        *to_aliased_columns(first=f"min({ORIGIN})", last=f"max({ORIGIN})")
    )
    return bounds.select(F.explode(time_steps("first", "last", HOUR)).alias(ORIGIN))


def compute_monthly_coverage(forecasts: DataFrame) -> DataFrame:
    """Compute monthly completeness of accepted forecasts against a full panel of origins, horizons and classes."""
    schedule_counts = forecasts.groupBy(ORIGIN, HORIZON, *SCHEDULE_COLUMNS).agg(
        *to_aliased_columns(
            n="count(*)", incomplete="count_if(weather_forecast_has_missing)"
        )
    )
    slot_counts = schedule_counts.groupBy(ORIGIN, HORIZON).agg(
        *to_aliased_columns(
            n="sum(n)",
            incomplete="sum(incomplete)",
            fallback="sum(if(is_fallback_weather_run, n, 0))",
            schedules="count(*)",
        )
    )
    class_count = forecasts.agg(F.count_distinct(CLASS)).scalar()
    count_exprs = {
        "class_rows": "sum(n)",
        "origins_lacking_horizons": f"int(count(n) BETWEEN 1 AND {NUM_HORIZONS - 1})",
        "slots_lacking_classes": "count_if(n < classes)",
        "slots_with_mixed_schedules": "count_if(schedules > 1)",
        "incomplete_rows": "sum(incomplete)",
        "fallback_rows": "sum(fallback)",
    }
    expected = (
        _hourly_span(forecasts)
        .join(slot_counts, ORIGIN, "left")
        .withColumn("classes", class_count)
    )
    origin_counts = _with_month(
        expected.groupBy(ORIGIN, "classes").agg(*to_aliased_columns(**count_exprs))
    )
    return origin_counts.groupBy(*MONTH_COLUMNS).agg(
        *to_aliased_columns(
            expected_origins="count(*)",
            missing_origins="count_if(class_rows IS NULL)",
            expected_rows=f"sum({NUM_HORIZONS} * classes)",
            **{name: f"coalesce(sum({name}), 0)" for name in count_exprs},
        )
    )


def cast_delivery(delivery: DataFrame) -> DataFrame:
    """Cast the delivered columns to the archive schema. Values that fail to cast become null."""
    require_columns(delivery, DELIVERED_COLUMNS, "the delivery")
    return delivery.select(
        *[
            F.col(name).try_cast(dtype)
            for name, dtype in INPUT_TABLES["class_forecasts"].items()
        ]
    )


def conform_to_base_schema(delivery: DataFrame, base: DataFrame) -> DataFrame:
    """Select, reorder and cast the columns of ``delivery`` to match the schema of ``base``."""
    require_columns(delivery, base.columns, "the delivery")
    return delivery.select(
        *[F.col(field.name).cast(field.dataType) for field in base.schema]
    )


def _filter_to_delivered_months(base: DataFrame, delivery: DataFrame) -> DataFrame:
    return base.join(
        delivery.select(*MONTH_COLUMNS).distinct(), list(MONTH_COLUMNS), "left_semi"
    )


def find_rows_lost_by_extension(base: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the ``base`` rows in the delivered months that are missing or changed in ``delivery``."""
    replaced = _filter_to_delivered_months(base, delivery)
    return table_diff(
        replaced.select(*DELIVERED_COLUMNS), delivery.select(*DELIVERED_COLUMNS)
    ).filter("side = 'saved'")


def diff_delivery(base: DataFrame, delivery: DataFrame) -> DataFrame:
    """Return the ``old`` row, ``new`` row and ``change`` type for each key in the delivered months."""
    row_struct = F.struct(*DELIVERED_COLUMNS)
    keys = list(FORECAST_KEY)
    existing = _filter_to_delivered_months(base, delivery).select(
        *keys, row_struct.alias("old")
    )
    change_sql = """CASE WHEN old IS NULL THEN 'added' WHEN new IS NULL THEN 'missing'
                     WHEN old <=> new THEN 'kept' ELSE 'changed' END"""
    return existing.join(
        delivery.select(*keys, row_struct.alias("new")), keys, "full"
    ).withColumn("change", F.expr(change_sql))


def replace_delivered_months(base: DataFrame, delivery: DataFrame) -> DataFrame:
    """Replace the delivered months of ``base`` with ``delivery``, keeping the rest; ``is_added`` flags new keys."""
    retained = base.join(
        delivery.select(*MONTH_COLUMNS).distinct(), list(MONTH_COLUMNS), "left_anti"
    )
    existing_keys = base.select(*FORECAST_KEY, F.lit(False).alias("is_added"))
    incoming = delivery.join(existing_keys, list(FORECAST_KEY), "left").fillna(
        {"is_added": True}
    )
    return incoming.unionByName(retained.withColumn("is_added", F.lit(False)))


def forecast_sites(raw_forecasts: DataFrame) -> DataFrame:
    """Return each class's distinct request coordinates as ``lat`` and ``lon``; some may be invalid."""
    coordinate_cols = {"lat": "request_latitude", "lon": "request_longitude"}
    rounded_cols = [
        F.round(source, SAME_PLACE_DECIMALS).alias(name)
        for name, source in coordinate_cols.items()
    ]
    requests = (
        raw_forecasts.select(CLASS, *coordinate_cols.values())
        .dropna(subset=CLASS)
        .distinct()
    )
    return requests.select(CLASS, *rounded_cols).distinct()


def find_classes_without_unique_site(sites: DataFrame) -> DataFrame:
    """Return the classes that do not have exactly one valid coordinate pair."""
    site_counts = sites.groupBy(CLASS).agg(
        F.count_if(has_valid_coordinates("lat", "lon")).alias("valid_sites")
    )
    return site_counts.filter("valid_sites <> 1")


def map_to_classes(
    stations: DataFrame, sites: DataFrame, limit_km: float = CELL_LIMIT_KM
) -> DataFrame:
    """Map each station to its nearest class at any distance; ``within_limit`` flags matches within ``limit_km``."""
    mapped = with_nearest_site(stations, sites, CLASS).filter(F.isnotnull(CLASS))
    return mapped.withColumn("within_limit", F.col("distance_km") <= limit_km)


def station_forecasts(mapping: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Join each station within the distance limit to all forecasts for its class and build."""
    stations = mapping.filter("within_limit").select(
        "station_id", CLASS, BUILD_ID_COLUMN, "distance_km"
    )
    value_cols = ("target_hour_utc", *FORECAST_VALUES, "weather_forecast_has_missing")
    joined = salted_join(
        stations,
        forecasts.select(*FORECAST_KEY, BUILD_ID_COLUMN, *value_cols),
        [CLASS, BUILD_ID_COLUMN],
        "station_id",
    )
    return joined.select(
        "station_id", ORIGIN, HORIZON, CLASS, "distance_km", *value_cols
    )


def expected_station_forecast_count(mapping: DataFrame, forecasts: DataFrame) -> int:
    """Compute the expected row count of ``station_forecasts`` using only per-class counts."""
    station_counts = (
        mapping.filter("within_limit")
        .groupBy(CLASS, BUILD_ID_COLUMN)
        .agg(F.count("*").alias("stations"))
    )
    forecast_counts = forecasts.groupBy(CLASS, BUILD_ID_COLUMN).agg(
        F.count("*").alias("n")
    )
    return (
        station_counts.join(forecast_counts, [CLASS, BUILD_ID_COLUMN])
        .selectExpr("sum(stations * n)")
        .first()[0]
        or 0
    )


def summarize_station_forecasts(mapping: DataFrame, forecasts: DataFrame) -> DataFrame:
    """Summarize ``station_forecasts`` per station, pre-aggregating by class to avoid the join fan-out."""
    by_class = forecasts.withColumn(
        "_last", forecasts.agg(F.max(ORIGIN)).scalar()
    ).groupBy(CLASS, BUILD_ID_COLUMN)
    count_exprs = {
        "forecast_rows": "count(*)",
        "incomplete_rows": "count_if(weather_forecast_has_missing)",
        "last_origin_rows": f"count_if({ORIGIN} = _last)",
    }
    range_exprs = {
        "first_origin_utc": f"min({ORIGIN})",
        "last_origin_utc": f"max({ORIGIN})",
    }
    summary = mapping.filter("within_limit").join(
        by_class.agg(*to_aliased_columns(**count_exprs, **range_exprs)),
        [CLASS, BUILD_ID_COLUMN],
        "left",
    )
    return summary.select(
        BUILD_ID_COLUMN, "station_id", CLASS, *count_exprs, *range_exprs
    ).fillna(0, list(count_exprs))


def find_stations_missing_horizons(
    mapping: DataFrame, forecasts: DataFrame
) -> DataFrame:
    """Return the stations with too few ``horizons`` at the latest origin, joining only that origin's forecasts."""
    by_station = station_forecasts(
        mapping, get_latest_batch(forecasts, ORIGIN)
    ).groupBy("station_id")
    horizon_counts = mapping.filter("within_limit").join(
        by_station.agg(F.count("*").alias("horizons")), "station_id", "left"
    )
    return (
        horizon_counts.select("station_id", CLASS, "horizons")
        .fillna({"horizons": 0})
        .filter(F.col("horizons") < NUM_HORIZONS)
    )
