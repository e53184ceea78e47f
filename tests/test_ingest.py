"""Test feed ingestion into the bronze, silver and live tables: malformed files, reruns and interrupted runs."""

import gzip
import json
import os
import random
from dataclasses import replace

import pytest

from stationflow.errors import DataQualityError
from stationflow.operators import feeds, live
from stationflow.plans.history.jobs import valid_polls
from stationflow.plans.ingest import jobs
from stationflow.schemas import INFO_FEED, STATUS_FEED
from stationflow.streaming import collector
from tests.builders import (
    archived,
    arrow_table,
    at,
    write_input_tables,
    build_feed_json,
    interrupt,
    records,
    status_row,
    collect_sorted_tuples,
    values,
)


def stations(*ids, **fields):
    return [
        {"station_id": station, "num_bikes_available": 3, **fields} for station in ids
    ]


def status_file(minutes, station_records, suffix="", version=None):
    return archived(
        f"feeds/z/status_{minutes}{suffix}.json",
        build_feed_json(at(minutes), station_records, version),
        minutes,
    )


def test_preserves_raw_values_and_rescues_schema_mismatches(spark):
    # Synthetic feed text with deliberately unusual values.
    station = r"""{"station_id": 7, "name": "[closed] É \"x\": 1.50", "short_name": ": 2.50", "lat": 40.70,
        "lon" : -7.4e1, "capacity": {"total": 3}, "has_kiosk": true, "region_id": null, "rental_methods": "KEY",
        "rental_uris": {"ios": "app://7"}, "eightd_station_services": [{"id": 1}], "Name": null}"""
    body = build_feed_json(at(0), "STATIONS").replace(
        '"STATIONS"', f"[{station}, 5, null]"
    )
    files = spark.createDataFrame(
        arrow_table("archive_files", [archived("info_1.json", body)])
    )

    first, *others = records(feeds.build_bronze_rows(files, INFO_FEED), "station_index")
    expected = {
        "station_id": "7",
        "name": '[closed] É "x": 1.50',
        "short_name": ": 2.50",
        "lat": "40.70",
        "lon": "-7.4e1",
    }
    expected |= {
        "capacity": None,
        "has_kiosk": "true",
        "rental_methods": None,
        "fetched_at": at(0),
    }
    assert {name: first[name] for name in expected} == expected
    assert (first["rental_uris"]["ios"], first["eightd_station_services"][0]["id"]) == (
        "app://7",
        "1",
    )
    assert json.loads(first["_rescued_data"]) == {
        "capacity": '{"total":3}',
        "rental_methods": "KEY",
        "Name": None,
    }
    assert [(row["station_index"], row["station_id"]) for row in others] == [
        (1, None),
        (2, None),
    ]

    findings = collect_sorted_tuples(
        feeds.detect_schema_drift(files, INFO_FEED), "finding", "field_name"
    )
    assert findings == [
        ("new_field", "Name"),
        ("wrong_shape", "capacity"),
        ("wrong_shape", "rental_methods"),
    ]


def test_files_without_stations_produce_one_placeholder_row(spark):
    valid_json = build_feed_json(at(0), stations("a"))
    # Synthetic feed text, deliberately corrupted for the test.
    malformed = [
        valid_json[:-20],
        valid_json[:-1],
        valid_json + "}",
        valid_json + " x",
        valid_json + valid_json,
        "",
        "<html>",
        valid_json.replace('"', "'"),
    ]
    empty = [
        build_feed_json(at(0), station_records)
        for station_records in ([], None, {"station_id": "a"})
    ]
    rows = [
        archived(f"status_{i:02}.json.gz", body)
        for i, body in enumerate([*malformed, *empty, "[]"])
    ]
    files = spark.createDataFrame(
        arrow_table(
            "archive_files", [*rows, archived("status_dir/other.json", valid_json)]
        )
    )

    bronze = records(feeds.build_bronze_rows(files, STATUS_FEED), "_source_file")
    assert [(row["station_index"], row["station_id"]) for row in bronze] == [
        (-1, None)
    ] * len(rows)
    assert [row["fetched_at"] for row in bronze] == [None] * len(malformed) + [
        at(0)
    ] * len(empty) + [None]
    *rescued_texts, non_array, non_object = (
        json.loads(row["_rescued_data"]) for row in bronze if row["_rescued_data"]
    )
    assert rescued_texts == [{"_unreadable_text": text} for text in malformed]
    assert json.loads(non_array["_envelope"]) == {"stations": '{"station_id":"a"}'}
    assert json.loads(non_object["_envelope"]) == {"root": "[]"}


def test_rescues_non_object_elements_and_new_envelope_fields(spark):
    # Synthetic feed text in which a string element looks like a station object.
    station_like_string = '{"station_id": "forged"}'
    station_records = [
        {"station_id": "a", "x": '{"'},
        42,
        "junk",
        [1],
        station_like_string,
        f" {station_like_string}",
    ]
    document = json.loads(build_feed_json(at(0), station_records))
    (
        document["region"],
        document["payload"]["v"],
        document["payload"]["data"]["more"],
    ) = ("ny", 2.5, [None])
    escaped = json.dumps(document).replace('"{', '"\\u007b')
    rows = [
        archived("status_1.json", json.dumps(document)),
        archived("status_2.json", escaped),
    ]
    files = spark.createDataFrame(arrow_table("archive_files", rows))

    bronze = records(
        feeds.build_bronze_rows(files, STATUS_FEED), "_source_file", "station_index"
    )
    assert [row["station_id"] for row in bronze] == [
        "a",
        None,
        None,
        None,
        None,
        None,
    ] * 2
    first, *others = (json.loads(row["_rescued_data"]) for row in bronze[:6])
    expected_envelope = {
        "root": '{"region":"ny"}',
        "payload": '{"v":"2.5"}',
        "data": '{"more":"[null]"}',
    }
    assert (first["x"], json.loads(first["_envelope"])) == ('{"', expected_envelope)
    elements = [
        "42",
        "junk",
        "[1]",
        json.dumps(station_like_string),
        json.dumps(f" {station_like_string}"),
    ]
    assert others == [{"_element": text} for text in elements]
    assert values(live.collector_runs(files), "stations_in_payload") == [1, 1]


def test_preserves_numeric_literals_regardless_of_whitespace(spark):
    padding = " \n\t" * 200
    body = build_feed_json(at(0), "STATIONS").replace(
        '"STATIONS"', f'[{{"lat"{padding}:{padding}40.70, "lon"{padding}:-7.40e1}}]'
    )
    files = spark.createDataFrame(
        arrow_table("archive_files", [archived("info_1.json", body)])
    )
    assert collect_sorted_tuples(
        feeds.build_bronze_rows(files, INFO_FEED), "lat", "lon"
    ) == [("40.70", "-7.40e1")]


def expected_stations(body):
    """Return each station's ID and latitude as parsed by Python's ``json`` module, or ``None`` for invalid JSON."""
    try:
        node = json.loads(body, parse_float=str, parse_int=str)
    except ValueError:
        return None
    for name in ("payload", "data", "stations"):
        node = node.get(name) if isinstance(node, dict) else None
    elements = (
        [item if isinstance(item, dict) else {} for item in node]
        if isinstance(node, list)
        else []
    )
    fields = [
        [element.get(name) for name in ("station_id", "lat")]
        for element in elements or [{}]
    ]
    return [
        tuple(value if isinstance(value, str) else None for value in row)
        for row in fields
    ]


def test_parsing_fuzzed_files_matches_reference_parser(spark):
    # Synthetic feed text, deliberately corrupted for the test.
    rng, bodies = random.Random(9), []
    valid_json = '{"payload": {"data": {"stations": [{"station_id": "a", "lat": 40.70}, {"lat": [1e2], "x": {"y": 2}}]}}}'
    templates = [
        valid_json,
        valid_json.replace('{"data"', '[{"data"').replace("}}}", "}}]}"),
        '{"payload": {"data": 1.50}, "v": 1}',
    ]
    for _ in range(3000):
        text = rng.choice(templates)
        for _ in range(rng.choice([1, 1, 2])):
            i = rng.randrange(len(text) + 1)
            text = (
                text[:i]
                + rng.choice(["", "", *'{}[]",:.0e- \n\\'])
                + text[i + rng.choice([0, 1, 1, 9]) :]
            )
        bodies.append(text)
    rows = [archived(f"info_{i}.json", body) for i, body in enumerate(bodies)]
    bronze = feeds.build_bronze_rows(
        spark.createDataFrame(arrow_table("archive_files", rows)), INFO_FEED
    )

    stations_by_file = {}
    for row in records(bronze, "station_index"):
        if "_unreadable_text" not in (row["_rescued_data"] or ""):
            stations_by_file.setdefault(row["_source_file"], []).append(
                (row["station_id"], row["lat"])
            )
    assert 300 < len(stations_by_file) < 2700
    assert [
        row["body"]
        for row in rows
        if stations_by_file.get(row["file_path"]) != expected_stations(row["body"])
    ] == []


def test_raw_files_are_ingested_exactly_once_including_late_arrivals(
    spark, tmp_path, settings, warehouse
):
    folder = tmp_path / "raw + files" / "year=2025" / "day=01"
    folder.mkdir(parents=True)
    (folder / "status_1.json").write_text(build_feed_json(at(0), stations("a", "b")))
    (folder / "info_1.json.gz").write_bytes(
        gzip.compress(build_feed_json(at(0), [{"station_id": "i"}]).encode())
    )
    settings = replace(settings, archive_folder=str(tmp_path / "raw + files"))

    def ingest(job):
        return collect_sorted_tuples(
            job(spark, str(tmp_path), settings), "_source_file", "station_id"
        )

    initial_rows = [
        ("year=2025/day=01/status_1.json", "a"),
        ("year=2025/day=01/status_1.json", "b"),
    ]
    assert (
        ingest(jobs.bronze_status_ingest)
        == ingest(jobs.bronze_status_ingest)
        == initial_rows
    )
    (folder / "status_2.json.gz").write_bytes(
        gzip.compress(build_feed_json(at(5), stations("c")).encode())
    )
    os.utime(folder / "status_2.json.gz", (10**9, 10**9))
    assert ingest(jobs.bronze_status_ingest) == [
        *initial_rows,
        ("year=2025/day=01/status_2.json.gz", "c"),
    ]
    assert ingest(jobs.bronze_info_ingest) == [("year=2025/day=01/info_1.json.gz", "i")]

    (folder / "status_3.json").touch()
    with pytest.raises(DataQualityError, match="no bytes"):
        jobs.bronze_status_ingest(spark, str(tmp_path), replace(settings, strict=True))
    assert values(warehouse.table("empty_status_files").read(), "file_path") == [
        "year=2025/day=01/status_3.json"
    ]


def test_bronze_schema_evolution_adds_columns_as_null_for_existing_rows(
    spark, tmp_path, settings, warehouse
):
    data_dir = write_input_tables(
        tmp_path, archive_files=[status_file(0, stations("old"))]
    )
    assert jobs.bronze_schema_evolution(spark, data_dir, settings).isEmpty()

    write_input_tables(
        tmp_path,
        archive_files=[status_file(5, stations("new", charging=2, **{"Odd Name": 1}))],
    )
    report = jobs.bronze_schema_evolution(spark, data_dir, settings)
    sanitized_name = feeds.column_for("Odd Name")
    assert collect_sorted_tuples(report, *report.columns) == [
        ("status", "charging", 1, 1, at(5)),
        ("status", sanitized_name, 1, 1, at(5)),
    ]

    write_input_tables(
        tmp_path, archive_files=[status_file(10, stations("newer", charging=[1]))]
    )
    jobs.bronze_status_ingest(spark, data_dir, settings)
    stored = collect_sorted_tuples(
        warehouse.table("bronze_status").read(),
        "station_id",
        "charging",
        sanitized_name,
        "_rescued_data",
    )
    assert stored == [
        ("new", "2", "1", None),
        ("newer", "[1]", None, None),
        ("old", None, None, None),
    ]


def test_each_new_field_maps_to_distinct_column(spark, tmp_path, settings, warehouse):
    edge_case_names = [
        "vehicleTypes",
        "vehicletypes",
        "VEHICLETYPES",
        "num-cargo",
        "num.cargo",
    ]
    edge_case_names += ["Station_ID", "fetched_at", "`", ""]
    new_fields = {
        name: str(i)
        for i, name in enumerate(
            [*edge_case_names, *(f"extra_{i}" for i in range(205))]
        )
    }
    data_dir = write_input_tables(
        tmp_path, archive_files=[status_file(0, stations("a", **new_fields))]
    )
    assert values(
        jobs.bronze_schema_evolution(spark, data_dir, settings), "rows_with_value"
    ) == [1] * len(new_fields)

    write_input_tables(
        tmp_path, archive_files=[status_file(5, stations("b", **new_fields))]
    )
    jobs.bronze_status_ingest(spark, data_dir, settings)
    stored = records(warehouse.table("bronze_status").read(), "station_id")
    assert [
        {name: row[feeds.column_for(name)] for name in new_fields} for row in stored
    ] == [new_fields, new_fields]
    assert [(row["fetched_at"], row["_rescued_data"]) for row in stored] == [
        (at(0), None),
        (at(5), None),
    ]


def test_silver_loads_historical_and_ingested_rows_once_and_reports_recent_duplicates(
    spark, tmp_path, settings, warehouse
):
    settings = replace(settings, now=at(60), files_per_batch=1)
    write_input_tables(
        tmp_path,
        bronze_status=[
            status_row("a", at(0), bikes="n/a"),
            status_row("b", None, bikes=None),
        ],
    )
    data_dir = write_input_tables(
        tmp_path,
        bronze_status=[status_row("c", at(0), bikes=-1, last_reported="86400")],
    )
    columns = (
        "station_id",
        "_has_parse_error",
        "_required_value_missing",
        "_has_negative_count",
        "_last_reported_placeholder",
    )
    expected = [
        ("a", True, True, False, False),
        ("b", False, True, False, False),
        ("c", False, False, True, True),
    ]
    assert (
        collect_sorted_tuples(jobs.silver_status(spark, data_dir, settings), *columns)
        == expected
    )

    write_input_tables(tmp_path, archive_files=[status_file(0, stations("a"))])
    jobs.bronze_status_ingest(spark, data_dir, settings)
    with pytest.raises(DataQualityError, match="repeat"):
        jobs.silver_status(spark, data_dir, replace(settings, strict=True))
    assert values(jobs.silver_status(spark, data_dir, settings), "station_id") == [
        "a",
        "a",
        "b",
        "c",
    ]
    assert collect_sorted_tuples(
        warehouse.table("recent_repeated_polls").read(), "station_id", "row_count"
    ) == [("a", 2)]


def test_conflicting_and_missing_keys_are_quarantined(
    spark, tmp_path, settings, warehouse
):
    rows = [status_row("agree", at(0), bikes) for bikes in ("5", " +5")] + [
        status_row("differ", at(0), b) for b in (5, None)
    ]
    data_dir = write_input_tables(
        tmp_path,
        bronze_status=[*rows, status_row("  ", at(0)), status_row("timeless", None)],
    )
    assert values(valid_polls(spark, data_dir, settings), "station_id") == ["agree"]
    quarantined = collect_sorted_tuples(
        warehouse.table("quarantined_polls").read(), "reason", "station_id"
    )
    assert quarantined == [
        *[("conflicting_key", "differ")] * 2,
        ("missing_key", "  "),
        ("missing_key", "timeless"),
    ]


def test_collector_interrupted_before_logging_does_not_double_count(
    spark, tmp_path, settings, monkeypatch
):
    settings = replace(settings, min_payload_stations=2)
    data_dir = write_input_tables(
        tmp_path,
        archive_files=[
            status_file(0, stations("a", "b", "a")),
            status_file(1, stations("z", None)),
        ],
    )
    jobs.live_status_merge(spark, data_dir, settings)

    write_input_tables(
        tmp_path,
        archive_files=[
            status_file(5, stations("a", "c", num_bikes_available=9), version=at(0))
        ],
    )
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(collector, "run_log", interrupt)
        jobs.live_status_merge(spark, data_dir, settings)

    log = collect_sorted_tuples(
        jobs.collector_run_log(spark, data_dir, settings),
        "run_at",
        "status",
        "stations_in_payload",
        "rows_inserted",
    )
    assert log == [(at(0), "OK", 3, 2), (at(1), "FAILED", 1, None), (at(5), "OK", 2, 1)]
    live = jobs.live_status_merge(spark, data_dir, settings)
    assert collect_sorted_tuples(live, "station_id", "num_bikes_available") == [
        ("a", 3),
        ("b", 3),
        ("c", 9),
    ]


def test_keeps_only_first_info_snapshot_per_utc_day(spark, tmp_path, settings):
    def info_file(minutes, station):
        return archived(
            f"feeds/{station}/info_{minutes}.json",
            build_feed_json(at(minutes), [{"station_id": station}]),
        )

    data_dir = write_input_tables(
        tmp_path,
        archive_files=[
            info_file(-5, None),
            info_file(0, "a"),
            info_file(0, "b"),
            info_file(9, "late"),
        ],
    )
    assert values(
        jobs.live_info_daily_append(spark, data_dir, settings), "station_id"
    ) == ["a", "b"]
    write_input_tables(
        tmp_path,
        archive_files=[info_file(-9, "straggler"), info_file(14 * 60, "tomorrow")],
    )
    assert values(
        jobs.live_info_daily_append(spark, data_dir, settings), "station_id"
    ) == ["a", "b", "tomorrow"]
