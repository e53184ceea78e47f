"""Targeted tests for weather, forecast builds, subway context, snapshots and costs."""

import hashlib
import json
import random
from dataclasses import replace
from datetime import date
from decimal import Decimal

import pytest

from stationflow.errors import AlreadyExistsError, DataQualityError
from stationflow.functions.instants import Period, utc
from stationflow.operators import cleaning, costs, disruptions, snapshot
from stationflow.operators.dimension import audit_stations
from stationflow.operators.grid import TIME
from stationflow.plans.forecasts import jobs as forecast_jobs
from tests.builders import (
    POLL_SCHEMA,
    archived,
    at,
    class_forecast_row,
    write_input_tables,
    info_row,
    poll_row,
    status_row,
    collect_sorted_tuples,
    values,
)


def forecast_file(name, fetched_minute, temperatures):
    hourly = {
        "time": ["2025-10-01T10:00", "2025-10-01T11:00", "soon"],
        "temperature_2m": temperatures,
    }
    body = {
        "fetched_at": at(fetched_minute).isoformat(),
        "location_id": "c",
        "model": "gfs_hrrr",
        "payload": {"hourly": hourly},
    }
    return archived(f"weather/forecast/c/hrrr_{name}.json", json.dumps(body))


def test_extension_must_preserve_all_rows_in_overwritten_months(
    spark, tmp_path, settings, warehouse
):
    october_row, november_row, new_row = (
        class_forecast_row(f"2025-{day}:00")
        for day in ("10-31T23", "11-01T00", "11-01T02")
    )
    base_dir = write_input_tables(
        tmp_path / "base",
        class_forecasts=[
            october_row,
            november_row,
            class_forecast_row("2025-10-01", forecast_horizon=9),
        ],
    )
    forecast_jobs.class_forecast_publish(spark, base_dir, settings)
    assert values(
        warehouse.table("quarantined_forecasts").read(), "forecast_horizon"
    ) == [9]
    with pytest.raises(AlreadyExistsError):
        forecast_jobs.class_forecast_publish(spark, base_dir, settings)

    def run_extension(name, rows):
        data_dir = write_input_tables(tmp_path / name, class_forecasts=rows)
        return forecast_jobs.class_forecast_extension(
            spark, data_dir, replace(settings, build_id="v2")
        )

    with pytest.raises(DataQualityError, match="drops or changes"):
        run_extension("changed", [{**november_row, "forecast_rain_in": 2.0}, new_row])
    extended_df = run_extension("whole", [november_row, new_row])
    provenance = collect_sorted_tuples(
        extended_df,
        "forecast_origin_utc",
        "dataset_build_id",
        "source_dataset_build_id",
        "is_added",
    )
    assert [row[1:] for row in provenance] == [
        ("v2", "v1", False),
        ("v2", "v2", False),
        ("v2", "v2", True),
    ]
    assert values(
        warehouse.table("missing_forecast_origins").read(), "forecast_origin_utc"
    ) == [utc("2025-11-01T01:00")]
    assert warehouse.table("class_forecasts_v1").read().count() == 2


def test_strict_mapping_rejects_distant_stations(spark, tmp_path, settings, warehouse):
    data_dir = write_input_tables(
        tmp_path,
        class_forecasts=[class_forecast_row("2025-10-01")],
        bronze_info=[info_row("a", at(0))],
    )
    with pytest.raises(DataQualityError, match="far from any site"):
        forecast_jobs.station_class_mapping(
            spark, data_dir, replace(settings, strict=True)
        )
    assert values(warehouse.table("distant_stations").read(), "station_id") == ["a"]
    assert not warehouse.table("station_classes_v1").exists()


def test_station_audit_uses_older_record_only_with_as_of_cutoff(table):
    rows = [
        info_row("a", at(0), lat="40.000004"),
        info_row("a", at(1), lat="40.000005"),
        info_row(" a ", at(2), lat="NaN"),
    ]
    silver_df = cleaning.parse_and_flag_info(table("bronze_info", rows))
    columns = ("station_id", "lat", "invalid_coordinates", "location_versions")
    assert collect_sorted_tuples(audit_stations(silver_df), *columns) == [
        ("a", None, True, 2)
    ]
    assert collect_sorted_tuples(audit_stations(silver_df, as_of=at(0)), *columns) == [
        ("a", 40.000004, False, 1)
    ]


def test_exposure_bins_are_counted_once_across_overlapping_complexes(frame, table):
    outages = [(1, 0), (2, 0), (2, 7), (2, 45)]
    bins = [
        {
            "station_complex_id": complex_id,
            "bin_utc": at(minute),
            "kind": "attributed",
            "lost": True,
        }
        for complex_id, minute in outages
    ]
    bins.append(
        {"station_complex_id": 1, "bin_utc": at(15), "kind": "background", "lost": True}
    )
    links_df = frame(
        [(1, "s"), (2, "s")], "station_complex_id bigint, station_id string"
    )
    exposure_df = disruptions.compute_exposure_minutes(
        table("exposure_bins", bins), links_df, Period(at(0), at(60))
    )
    assert collect_sorted_tuples(
        exposure_df, "lost_minutes", "background_loss_minutes", "diverted_minutes"
    ) == [(30, 15, 0)]


def test_masking_distinguishes_zero_from_unknown_and_rejects_null_flags(frame):
    def get_masked_minutes(rows):
        panel_df = frame(rows, "id int, flag boolean, recorded_minutes int")
        return values(
            disruptions.mask_flagged_measures(panel_df, ["flag"], ["minutes"]),
            "minutes",
            "id",
        )

    assert get_masked_minutes([(1, False, 15), (2, False, None), (3, True, 15)]) == [
        15,
        0,
        None,
    ]
    with pytest.raises(Exception, match="a quality flag is null"):
        get_masked_minutes([(1, None, 15)])


def test_latest_poll_times_skip_conflicting_polls_and_long_outages(table):
    rows = [
        status_row("a", at(0), 4),
        status_row("gone", at(0)),
        status_row("a", at(90_000), 1),
        status_row("new", at(90_000)),
    ]
    rows += [status_row("a", at(95_000), bikes) for bikes in (1, 2)] + [
        status_row(None, at(99_000))
    ]
    silver_df = cleaning.parse_and_flag_status(table("bronze_status", rows))
    poll_times = cleaning.get_latest_poll_times(silver_df, 3)
    assert poll_times == [at(90_000), at(0)]
    changes = collect_sorted_tuples(
        snapshot.snapshot_changes(silver_df, poll_times),
        "station_id",
        "presence",
        "bike_change",
    )
    assert changes == [
        ("a", "both", -3),
        ("gone", "removed", None),
        ("new", "added", None),
    ]
    assert snapshot.snapshot_changes(silver_df, poll_times[:1]).isEmpty()


def test_zero_capacity_station_has_band_but_no_share_bucket(frame):
    polls_df = frame(
        [
            poll_row(0, 0, 0),
            poll_row(0, 3, 17),
            poll_row(0, -1, 5),
            poll_row(0, 5, 0),
            poll_row(0, 5, renting=None),
        ],
        POLL_SCHEMA,
    )
    histograms_df = snapshot.build_availability_histograms(
        polls_df, frame([(0,), (None,)], "bike_change bigint")
    )
    assert histograms_df.count() == 26
    expected_buckets = [
        ("band", 0),
        ("band", 2),
        ("band", 4),
        ("band", 5),
        *[("bike_share", i) for i in (0, 3, 19)],
    ]
    assert (
        collect_sorted_tuples(histograms_df.filter("stations = 1"), "chart", "bucket")
        == expected_buckets
    )


def test_usage_is_priced_by_all_effective_periods_but_counted_once(table):
    periods = [
        (0, 10, "1"),
        (10, 20, "2"),
        (15, 18, "0.5"),
        (30, None, "0.005"),
        (0, None, None),
        (9, 3, "100"),
    ]
    prices = [
        {
            "sku_name": "s",
            "price_start_time": at(start),
            "price_end_time": end and at(end),
            "pricing": {"default": price and Decimal(price)},
        }
        for start, end, price in periods
    ]
    base_record = {
        "sku_name": "s",
        "usage_date": date(2025, 10, 1),
        "usage_quantity": Decimal(-1),
    }
    usage = [
        {**base_record, "usage_start_time": at(m), "billing_origin_product": f"{m:02}"}
        for m in (5, 10, 16, 20, 99)
    ]
    report_df = costs.usage_by_source(
        costs.price_usage(table("billing_usage", usage), table("list_prices", prices))
    )
    assert values(report_df, "cost_usd", "source") == [
        Decimal(cost) for cost in ("-1", "-2", "-2.5", "0", "-0.01")
    ]
    assert (
        values(report_df, "units"),
        values(report_df, "unpriced_units", "source"),
    ) == ([-1] * 5, [0, 0, 0, -1, 0])
