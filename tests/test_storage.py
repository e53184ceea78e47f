"""Tests for warehouse write modes, exports, retention, packages and lookup files."""

import json
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from stationflow.errors import (
    AlreadyExistsError,
    DataQualityError,
    NotFoundError,
    SchemaError,
    StationflowError,
)
from stationflow.functions.instants import DAY, MINUTE
from stationflow.operators.checks import require_valid
from stationflow.plans.catalog import statement
from stationflow.plans.exchange import jobs
from stationflow.plans.ingest.jobs import silver_info
from stationflow.sources.lookup import LookupFiles
from stationflow.sources.package import Dataset, verify_package, write_package
from stationflow.sources.retention import RetentionPolicy, apply_retention
from stationflow.sources.storage import StoragePath
from stationflow.sources.tables import read_dataset
from stationflow.sources.warehouse import TableLayout
from tests.builders import (
    at,
    write_input_tables,
    info_row,
    interrupt,
    records,
    status_row,
    collect_sorted_tuples,
    values,
)
from tests.duck import connect

TIMESTAMPED_SCHEMA = "k string, t timestamp"
LAYOUTS = [TableLayout(), TableLayout(day_of="t")]
MINUTES_PER_DAY = DAY // MINUTE


def get_parquet_mtimes(folder):
    return {
        path: path.stat().st_mtime_ns for path in Path(str(folder)).rglob("*.parquet")
    }


def test_replace_commits_only_after_validation_and_allows_schema_changes(
    spark, frame, warehouse
):
    table = warehouse.table("things")
    with pytest.raises(NotFoundError):
        table.read()
    table.replace(frame([("a",)], "k string"))
    with pytest.raises(DataQualityError):
        table.replace(
            frame([("b",), ("b",)], "k string"),
            check=lambda df: require_valid(df, "things", ["k"]),
        )
    assert values(table.read(), "k") == ["a"]

    table.replace(
        frame([("007", 1)], "k string, v int"),
        TableLayout(["k"], comment="Things.", column_comments={"v": "A value."}),
    )
    assert (table.layout.comment, table.read().schema["v"].metadata["comment"]) == (
        "Things.",
        "A value.",
    )
    assert warehouse.register_views() == ["things"]
    assert records(spark.sql("SELECT * FROM things")) == [{"k": "007", "v": 1}]
    assert len(table.superseded_folders()) == 2


def test_existing_build_is_never_overwritten(frame, warehouse):
    table = warehouse.table("build")
    df = frame([("a",), ("a",), (None,)], "k string")
    table.create_or_verify(df)
    mtimes_before = get_parquet_mtimes(warehouse.root)
    assert table.create_or_verify(df.repartition(2)).count() == 3
    with pytest.raises(AlreadyExistsError):
        table.create(df)
    with pytest.raises(DataQualityError):
        table.create_or_verify(df.distinct())
    with pytest.raises(SchemaError):
        table.create_or_verify(df.toDF("other"))
    assert get_parquet_mtimes(warehouse.root) == mtimes_before


def test_empty_partitioned_build_preserves_columns(frame, warehouse):
    stored_df = warehouse.table("empty").create(
        frame([], TIMESTAMPED_SCHEMA).repartition(2), TableLayout(["k"])
    )
    assert (stored_df.columns, stored_df.count()) == (["k", "t"], 0)


@pytest.mark.parametrize("layout", LAYOUTS)
def test_inserts_are_idempotent_by_row_key_and_batch_key(frame, warehouse, layout):
    batches = [
        frame([("a", at(0))], TIMESTAMPED_SCHEMA),
        *[frame([("a", at(0)), ("b", at(0)), ("c", at(5000))], TIMESTAMPED_SCHEMA)] * 2,
    ]
    row_table = warehouse.table("rows")
    batch_table = warehouse.table("batches")
    assert [
        row_table.insert_absent(batch, ["k", "t"], "t", layout).inserted
        for batch in batches
    ] == [1, 2, 0]
    assert [
        batch_table.append_once(batch, ["t"], "t", layout).inserted for batch in batches
    ] == [1, 1, 0]
    assert (values(row_table.read(), "k"), values(batch_table.read(), "k")) == (
        ["a", "b", "c"],
        ["a", "c"],
    )


@pytest.mark.parametrize("layout", LAYOUTS)
def test_merge_deduplicates_keys_including_nulls(frame, warehouse, layout):
    batch = frame(
        [("a", at(0)), ("a", at(0)), (None, at(0)), ("a", None)], TIMESTAMPED_SCHEMA
    )
    table = warehouse.table("rows")
    assert [
        table.insert_absent(batch, ["k", "t"], "t", layout).inserted for _ in range(2)
    ] == [3, 0]
    assert collect_sorted_tuples(table.read(), "k", "t") == [
        ("a", at(0)),
        ("a", None),
        (None, at(0)),
    ]


@pytest.mark.parametrize("layout", LAYOUTS)
def test_append_is_atomic_and_retryable_after_interruption(
    frame, warehouse, monkeypatch, layout
):
    table = warehouse.table("batches")
    batch = frame([("b", at(5)), ("c", at(5))], TIMESTAMPED_SCHEMA).repartition(2)
    table.append(frame([("a", at(0))], TIMESTAMPED_SCHEMA), layout)
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(StoragePath, "move_to", interrupt)
        table.append_once(batch, ["t"], "t")
    assert values(table.read(), "k") == ["a"]
    table.append_once(batch, ["t"], "t")
    assert values(table.read(), "k") == ["a", "b", "c"]


def test_time_range_read_prunes_day_partitions(frame, warehouse):
    table = warehouse.table("days")
    table.replace(
        frame(
            [(str(day), at(day * MINUTES_PER_DAY)) for day in range(5)],
            TIMESTAMPED_SCHEMA,
        ),
        TableLayout(day_of="t"),
    )
    recent_df = table.between("t", at(3 * MINUTES_PER_DAY), None)
    assert (values(recent_df, "k"), len(recent_df.inputFiles()), recent_df.columns) == (
        ["3", "4"],
        2,
        ["k", "t"],
    )
    assert table.between("t", None, at(-MINUTES_PER_DAY)).isEmpty()


def test_read_dataset_matches_glob_recursively(spark, frame, tmp_path):
    frame([(1,)], "v int").write.parquet(str(tmp_path / "a" / "b"), compression="zstd")
    frame([(2,)], "v int").write.parquet(str(tmp_path / "c"), compression="snappy")
    assert values(read_dataset(spark, str(tmp_path), ["v"], "*.zstd.parquet"), "v") == [
        1
    ]
    with pytest.raises(SchemaError, match="x, y"):
        read_dataset(spark, str(tmp_path), ["v", "x", "y"], "*.parquet")


def test_retention_keeps_rows_at_cutoff_and_null_timestamps(
    spark, frame, settings, warehouse
):
    assert jobs.retention_cleanup(spark, "", settings).isEmpty()
    for name in ("live_status", "live_info", "onset_predictions", "grid_predictions"):
        policy = jobs.LIVE_RETENTION[name]
        cutoff = settings.now - policy.keep
        rows = [("a", cutoff - MINUTE), ("a", cutoff), ("a", cutoff), ("a", None)]
        warehouse.table(name).replace(
            frame(rows, f"station_id string, {policy.time} timestamp").repartition(4)
        )

    def run_cleanup(run_settings):
        mtimes_before = get_parquet_mtimes(warehouse.root)
        report = jobs.retention_cleanup(spark, "", run_settings)
        counts = collect_sorted_tuples(
            report, "rows_before", "rows_deleted", "rows_kept", "null_time_rows"
        )
        return counts, get_parquet_mtimes(warehouse.root) != mtimes_before

    assert run_cleanup(replace(settings, dry_run=True)) == ([(4, 1, 3, 1)] * 4, False)
    assert run_cleanup(settings) == ([(4, 1, 3, 1)] * 4, True)
    assert run_cleanup(settings) == ([(3, 0, 3, 1)] * 4, False)
    assert len(get_parquet_mtimes(warehouse.table("live_status").folder)) == 1


def test_run_log_never_expires_and_is_compacted_after_appends(
    spark, frame, settings, warehouse
):
    run_log = warehouse.table("collector_runs")
    for run_count in (2, 4):
        for minute in range(run_count - 2, run_count):
            run_log.append(frame([(at(minute - 10**6),)], "run_at timestamp"))
        assert values(jobs.retention_cleanup(spark, "", settings), "rows_kept") == [
            run_count
        ]
        assert len(get_parquet_mtimes(run_log.folder)) == 1


def test_retention_rejects_streaming_sink_table(spark, tmp_path, settings, warehouse):
    silver_info(
        spark,
        write_input_tables(tmp_path, bronze_info=[info_row("a", at(0))]),
        settings,
    )
    with pytest.raises(StationflowError, match="stream"):
        apply_retention(
            warehouse.table("silver_info"),
            RetentionPolicy("fetched_at", DAY),
            settings.now,
        )


def test_each_day_is_exported_and_imported_once(spark, tmp_path, settings):
    def build_polls(station, *days):
        return [status_row(station, at(day * MINUTES_PER_DAY)) for day in days]

    def run_export(day, **overrides):
        result = jobs.weekly_status_export(
            spark,
            data_dir,
            replace(export_settings, now=at(day * MINUTES_PER_DAY), **overrides),
        )
        return [row[1:] for row in collect_sorted_tuples(result, *result.columns)]

    def run_import():
        return collect_sorted_tuples(
            jobs.import_exported_days(spark, "", import_settings),
            "table_name",
            "row_count",
            "newest_day",
            "days_imported",
        )

    export_settings = replace(settings, export_folder=str(tmp_path / "shared"))
    import_settings = replace(export_settings, mode="production")
    data_dir = write_input_tables(
        tmp_path,
        bronze_status=build_polls("a", 0, 2, 3),
        bronze_info=[info_row("a", at(0))] * 2,
    )
    with pytest.raises(DataQualityError, match="no valid poll since"):
        run_export(9, strict=True)
    assert run_export(9) == [(None, 1, None, None)] * 3
    assert run_export(3) == [(1, 1, 2, True), (1, 1, 2, True), (None, 1, None, None)]
    jobs.station_info_export(spark, data_dir, export_settings)
    assert run_import() == [
        ("station_information", 2, date(2025, 10, 1), None),
        ("station_status", 2, date(2025, 10, 3), 2),
    ]

    mtimes_before = get_parquet_mtimes(tmp_path / "shared")
    write_input_tables(tmp_path, bronze_status=build_polls("late", 0, 1, 4))
    assert run_export(4) == [
        (1, 2, 2, False),
        (1, 1, 3, True),
        (1, 1, 2, True),
        (1, 1, 3, True),
        (None, 1, None, None),
    ]
    assert mtimes_before.items() <= get_parquet_mtimes(tmp_path / "shared").items()
    assert [run_import()[1][1:], run_import()[1][1:]] == [
        (4, date(2025, 10, 4), 2),
        (4, date(2025, 10, 4), 0),
    ]


def test_export_serializes_nested_station_columns_as_json(
    spark, tmp_path, settings, warehouse
):
    nested_fields = {
        "rental_methods": ["CLÉ", None],
        "eightd_station_services": [],
        "rental_uris": {"ios": 'app://"a"'},
    }
    data_dir = write_input_tables(
        tmp_path,
        bronze_info=[info_row("a", at(0), **nested_fields), info_row("b", None)],
    )
    populated_row, minimal_row = records(
        jobs.station_info_export(spark, data_dir, settings), "station_id"
    )
    assert {
        name: json.loads(populated_row[name]) for name in nested_fields
    } == nested_fields
    assert (populated_row["rental_methods"], minimal_row["rental_methods"]) == (
        '["CLÉ",null]',
        None,
    )
    assert len(get_parquet_mtimes(warehouse.root / "export")) == 1


def test_verify_package_detects_file_missing_from_manifest(spark, frame, warehouse):
    root = warehouse.root / "package"
    tables = [
        Dataset(name, spark.range(size, numPartitions=2), ["id"])
        for name, size in (("a", 10), ("b", 4), ("c", 0))
    ]
    write_package(tables, root)
    summary = collect_sorted_tuples(
        verify_package(root), "dataset", "folder", "row_count", "is_verified"
    )
    assert summary == [
        ("a", "tables/a", 10, True),
        ("b", "tables/b", 4, True),
        ("c", "tables/c", 0, True),
    ]
    assert values(spark.read.parquet(str(root / "tables/a")), "id") == list(range(10))
    with pytest.raises(AlreadyExistsError):
        write_package(tables, root)

    frame([(1,)], "id bigint").write.mode("append").parquet(str(root / "tables/b"))
    assert values(verify_package(root), "is_verified", "dataset") == [True, False, True]


def test_lookup_round_trips_ids_and_coordinates_and_is_append_only(frame, warehouse):
    location_schema = "station_id string, lat double, lon double"
    station_ids = ["007", " padded ", 'say "hi", \\', "two\nlines", "null", "É"]
    existing_locations = frame(
        [(station, 0.1 + 0.2, -1e-7) for station in station_ids], location_schema
    )
    cells = frame(
        [("south", 0.3, 0.0), ("north", 1.0, 0.0)],
        "location_id string, lat double, lon double",
    )
    lookup_df = existing_locations.withColumns(
        {"location_id": F.lit("south"), "distance_km": F.lit(None).cast("double")}
    )
    files = LookupFiles(warehouse)
    files.write(lookup_df)
    assert records(files.lookup.read(), "station_id") == records(
        lookup_df, "station_id"
    )
    with pytest.raises(AlreadyExistsError):
        files.write(lookup_df)

    locations = existing_locations.union(
        frame(
            [("007", 1.01, 0.0), ("far", 50.0, 0.0), ("further south", 0.29, 0.0)],
            location_schema,
        )
    )
    with pytest.raises(DataQualityError, match="3 new"):
        files.extend(locations, cells, strict=True, max_new=2)
    added_rows = collect_sorted_tuples(
        files.extend(locations, cells, max_new=2).filter("is_new"),
        "station_id",
        "location_id",
        "is_new_cell",
        "over_limit",
    )
    assert added_rows == [
        ("007", "north", True, True),
        ("far", None, False, True),
        ("further south", "south", False, True),
    ]
    assert collect_sorted_tuples(files.cells.read(), "location_id", "lat") == [
        ("north", 1.01),
        ("south", 0.1 + 0.2),
    ]

    folder_before = str(files.lookup.folder)
    assert values(files.extend(locations, cells), "is_new") == [False] * 9
    assert str(files.lookup.folder) == folder_before
