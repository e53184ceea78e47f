"""Tests for forecast delivery validation, type casting, review and released views."""

import math
from dataclasses import replace

import pytest
from pyspark.sql import functions as F

from stationflow import cli
from stationflow.errors import AlreadyExistsError, SchemaError
from stationflow.functions.instants import HOUR, utc
from stationflow.operators import forecast_archive
from stationflow.plans.forecasts import jobs
from tests.builders import (
    at,
    class_forecast_row,
    write_input_tables,
    info_row,
    records,
    collect_sorted_tuples,
    values,
)

ORIGIN = "2025-11-01T00:00"
STATIONS = [
    info_row(name, at(0), lat="1.0", lon=lon)
    for name, lon in {"a": "1.0", "b": "1.01", "far": "9.0"}.items()
]


def test_each_invalid_forecast_violates_only_its_expected_rule(table):
    origin = utc(ORIGIN)
    run_one_hour_later = {
        "selected_model_run_utc": origin - 6 * HOUR,
        "selected_run_available_utc": origin + HOUR,
    }
    seven_hours_ahead = dict.fromkeys(
        ("target_hour_utc", "valid_time_utc"), origin + 7 * HOUR
    )
    cases = [
        ("missing_metadata", {"selected_run_age_hours": None}),
        (
            "bad_horizon",
            {"forecast_horizon": 7, "weather_lead_hours": 14, **seven_hours_ahead},
        ),
        ("origin_off_hour", {"origin": "2025-11-01T00:30"}),
        ("target_mismatch", {"valid_time_utc": origin}),
        ("target_mismatch", {"forecast_horizon": 2}),
        ("target_mismatch", {"weather_lead_hours": 9}),
        ("age_mismatch", {"selected_run_age_hours": 8}),
        ("delay_mismatch", {"selected_run_available_utc": origin - HOUR}),
        (
            "available_after_origin",
            {
                **run_one_hour_later,
                "selected_run_age_hours": 6,
                "weather_lead_hours": 7,
            },
        ),
        ("lead_out_of_range", {"selected_forecast_hours": 8}),
    ]
    row_kwargs = (
        {"origin": ORIGIN, "weather_request_class": i} | overrides
        for i, (_, overrides) in enumerate(cases)
    )
    rows = [class_forecast_row(**kwargs) for kwargs in row_kwargs]
    rows += [
        class_forecast_row(ORIGIN, weather_request_class=20, forecast_rain_in=rain)
        for rain in (1.0, 2.0)
    ]
    rows += [
        class_forecast_row(ORIGIN, weather_request_class=21, forecast_rain_in=rain)
        for rain in (None, math.nan)
    ]
    violations = forecast_archive.forecast_violations(
        forecast_archive.validate_forecasts(table("class_forecasts", rows))
    )
    expected = [
        *((i, rule) for i, (rule, _) in enumerate(cases)),
        *[(20, "conflicting_key")] * 2,
    ]
    assert (
        collect_sorted_tuples(violations, "weather_request_class", "rule") == expected
    )


def test_publish_casts_delivery_to_archive_schema(spark, table, tmp_path):
    df = table("class_forecasts", [class_forecast_row(ORIGIN, forecast_rain_in=0.1)])
    string_df = df.select(*(F.col(name).cast("string") for name in df.columns))
    string_df.write.parquet(f"{tmp_path}/class_forecasts.parquet")
    typed_dir = write_input_tables(tmp_path, class_forecasts=records(df))
    from_strings, from_typed = (
        jobs.class_forecast_publish(spark, folder)
        for folder in (str(tmp_path), typed_dir)
    )
    assert (from_strings.dtypes, records(from_strings)) == (
        from_typed.dtypes,
        records(from_typed),
    )
    with pytest.raises(SchemaError, match="valid_time_utc"):
        forecast_archive.cast_delivery(df.drop("valid_time_utc"))


def test_review_saves_only_deliveries_without_missing_or_changed_rows(
    spark, tmp_path, settings, warehouse
):
    october = class_forecast_row("2025-10-31T23:00")
    first, second, third = (
        class_forecast_row(f"2025-11-01T0{hour}:00") for hour in range(3)
    )
    jobs.class_forecast_publish(
        spark,
        write_input_tables(tmp_path / "v1", class_forecasts=[october, first, second]),
        settings,
    )

    def review_delivery(build_id, rows):
        data_dir = write_input_tables(tmp_path / build_id, class_forecasts=rows)
        changes = jobs.forecast_delivery_review(
            spark, data_dir, replace(settings, build_id=build_id)
        )
        (is_accepted,) = set(values(changes, "is_accepted"))
        assert (
            warehouse.table(jobs.forecast_table_name(build_id)).exists() == is_accepted
        )
        return values(changes, "change", "forecast_origin_utc"), is_accepted

    assert review_delivery("bad", [second | {"forecast_rain_in": None}, third]) == (
        ["missing", "changed", "added"],
        False,
    )
    assert review_delivery("good", [first, second, third]) == (
        ["kept", "kept", "added"],
        True,
    )


def test_released_views_are_isolated_by_build_and_persist_across_runs(
    spark, tmp_path, settings, warehouse, capsys
):
    data_dir = write_input_tables(
        tmp_path, class_forecasts=[class_forecast_row(ORIGIN)], bronze_info=STATIONS
    )
    jobs.station_forecast_release(spark, data_dir, settings)
    write_input_tables(
        tmp_path,
        class_forecasts=[class_forecast_row("2025-11-02", forecast_rain_in=None)],
    )
    inventory = jobs.station_forecast_release(
        spark, data_dir, replace(settings, build_id="v2")
    ).filter("station_id = 'b'")
    counts = collect_sorted_tuples(
        inventory,
        "dataset_build_id",
        "forecast_rows",
        "incomplete_rows",
        "last_origin_rows",
    )
    assert counts == [("v1", 1, 0, 1), ("v2", 2, 1, 1)]
    assert set(
        values(warehouse.table("station_classes_v2").read(), "source_dataset_build_id")
    ) == {"v1"}
    incomplete_stations = warehouse.table("stations_lacking_horizons_v2").read()
    assert collect_sorted_tuples(incomplete_stations, "station_id", "horizons") == [
        ("a", 1),
        ("b", 1),
    ]
    with pytest.raises(AlreadyExistsError, match="station_forecasts_v1"):
        jobs.station_forecast_release(spark, data_dir, settings)

    jobs.station_forecasts(spark, data_dir, settings)
    view_row_counts = {
        name: warehouse.view(name).definition["rows"] for name in warehouse.view_names()
    }
    assert view_row_counts == {
        "station_forecasts": 4,
        "station_forecasts_v1": 2,
        "station_forecasts_v2": 4,
    }
    counts_expr = " || '/' || ".join(
        f"(SELECT count(*) FROM {name})" for name in view_row_counts
    )
    assert (
        cli.main(
            ["sql", f"SELECT {counts_expr} AS sizes", "--warehouse", settings.warehouse]
        )
        == 0
    )
    assert "4/2/4" in capsys.readouterr().out
