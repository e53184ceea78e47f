"""Builders for small test inputs. All stations, files and readings are synthetic."""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Mapping
from datetime import datetime
from pathlib import Path
from typing import Any

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from stationflow.functions.instants import HOUR, MINUTE, utc
from stationflow.schemas import FORECAST_VALUES, INPUT_TABLES, POLL_COLUMNS, to_ddl

START = utc("2025-10-01T10:00")
POLL_SCHEMA = to_ddl(POLL_COLUMNS)


def at(minutes: float) -> datetime:
    """Return the timestamp ``minutes`` minutes after ``START``."""
    return START + minutes * MINUTE


def records(df: DataFrame, *sort_columns: str) -> list[dict[str, Any]]:
    """Collect rows as dictionaries with UTC timestamps, sorted by the given columns."""
    table = df.toArrow()
    return (
        table.sort_by([(name, "ascending") for name in sort_columns])
        if sort_columns
        else table
    ).to_pylist()


def values(df: DataFrame, column: str, *sort_columns: str) -> list[Any]:
    """Collect one column's values, sorted by ``sort_columns`` or by the column itself if none are given."""
    return [row[column] for row in records(df, *(sort_columns or [column]))]


def collect_sorted_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns as sorted tuples."""
    return [tuple(row.values()) for row in records(df.select(*columns), *columns)]


def interrupt(*_: object) -> None:
    """Raise ``InterruptedError`` to simulate a job stopping at the patched step."""
    raise InterruptedError


def poll_row(
    minutes: float,
    bikes: int | None,
    docks: int | None = 10,
    station: str = "a",
    renting: bool | None = True,
):
    """Build a typed poll row in ``POLL_SCHEMA`` column order."""
    return (
        station,
        at(minutes),
        at(minutes),
        bikes,
        0,
        0,
        docks,
        0,
        True,
        renting,
        True,
    )


def _bronze_base_row(station: str | None, time: datetime | None) -> dict[str, Any]:
    return {
        "station_id": station,
        "fetched_at": time,
        "feed_ts": time and str(int(time.timestamp())),
        "snapshot_date": time and time.date(),
        "_source_file": "test",
        "_ingested_at": time or START,
    }


def status_row(
    station: str | None,
    time: datetime | None,
    bikes: object = 5,
    docks: object = 5,
    **overrides: Any,
):
    """Build a valid bronze station status row, with optional column overrides."""
    counts = {"num_bikes_available": bikes, "num_docks_available": docks}
    counts |= dict.fromkeys(
        ("num_ebikes_available", "num_bikes_disabled", "num_docks_disabled"), 0
    )
    counts |= dict.fromkeys(("is_installed", "is_renting", "is_returning"), 1)
    row = _bronze_base_row(station, time)
    string_values = {
        name: None if value is None else str(value) for name, value in counts.items()
    }
    return {**row, "last_reported": row["feed_ts"], **string_values, **overrides}


def info_row(station: str | None, time: datetime | None, **overrides: Any):
    """Build a valid bronze station information row, with optional column overrides."""
    details = {
        "name": f"Station {station}",
        "lat": "40.75",
        "lon": "-73.99",
        "capacity": "10",
    }
    return {**_bronze_base_row(station, time), **details, **overrides}


def build_feed_json(
    time: datetime, stations: object, last_updated: datetime | None = None
) -> str:
    """Build the JSON content of an archived feed file."""
    updated_epoch = int((last_updated or time).timestamp())
    payload = {"last_updated": updated_epoch, "data": {"stations": stations}}
    return json.dumps(
        {
            "fetched_at": time.isoformat(),
            "feed_last_updated": updated_epoch,
            "payload": payload,
        },
        indent=1,
    )


def archived(path: str, body: str, minutes: float = 0) -> dict[str, Any]:
    """Build an ``archive_files`` row."""
    return {"file_path": path, "modified_at": at(minutes), "body": body}


def arrow_table(name: str, rows: Iterable[Mapping[str, Any]]) -> pa.Table:
    """Build an Arrow table with the named input table's schema, filling missing columns with nulls."""
    return pa.Table.from_pylist(
        list(rows), to_arrow_schema(StructType.fromDDL(to_ddl(INPUT_TABLES[name])))
    )


def write_input_tables(base_dir: Path, **tables: Iterable[Mapping[str, Any]]) -> str:
    """Append one Parquet file to each named input table and return the data directory."""
    for name, rows in tables.items():
        table_dir = base_dir / "data" / f"{name}.parquet"
        table_dir.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            arrow_table(name, rows), table_dir / f"{uuid.uuid4().hex}.parquet"
        )
    return str(base_dir / "data")


def class_forecast_row(origin, **overrides):
    """Build a valid source forecast row, with optional column overrides."""
    origin = utc(origin)
    run_time = origin - 7 * HOUR
    target_time = origin + HOUR
    row = {
        "weather_request_class": 1,
        "forecast_origin_utc": origin,
        "forecast_horizon": 1,
        "representative_location_id": 1,
    }
    row |= {
        "target_hour_utc": target_time,
        "valid_time_utc": target_time,
        "is_fallback_weather_run": False,
    }
    row |= {
        "selected_model_run_utc": run_time,
        "selected_run_available_utc": origin,
        "selected_run_age_hours": 7,
    }
    row |= {"weather_lead_hours": 8, "selected_forecast_hours": 48}
    row |= dict.fromkeys(
        ("selected_weather_source", "selected_raw_json_relative_path"), "test"
    )
    row |= dict.fromkeys(
        (
            "request_latitude",
            "request_longitude",
            "model_grid_latitude",
            "model_grid_longitude",
        ),
        1.0,
    )
    return {**row, **dict.fromkeys(FORECAST_VALUES, 1.0), **overrides}
