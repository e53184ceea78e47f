"""Tests for run modes, the CLI, checkpoint storage and physical query plans."""

import re
from dataclasses import replace
from datetime import UTC, datetime
from pathlib import Path
from types import SimpleNamespace

import pytest

from stationflow import cli
from stationflow.errors import StationflowError
from stationflow.functions.instants import DAY, MINUTE, Period, utc
from stationflow.plans import datasets
from stationflow.plans.catalog import all_jobs
from stationflow.plans.history import jobs as history
from stationflow.plans.run import RunContext
from stationflow.session import materialize, get_shared_folder
from stationflow.settings import Settings
from tests.builders import (
    archived,
    at,
    write_input_tables,
    build_feed_json,
    status_row,
    collect_sorted_tuples,
)


@pytest.fixture
def data_dir(spark, tmp_path):
    return write_input_tables(
        tmp_path,
        bronze_status=[status_row("a", at(m)) for m in (0, 0, 10, 30)],
        bronze_info=[],
    )


def test_dry_run_writes_nothing_and_modes_are_isolated(spark, data_dir, settings):
    assert (
        history.gold_onset_targets(
            spark, data_dir, replace(settings, dry_run=True)
        ).count()
        == 3
    )
    assert not Path(settings.warehouse).exists()
    history.gold_onset_targets(spark, data_dir, replace(settings, mode="production"))
    assert [path.name for path in Path(settings.warehouse).iterdir()] == ["production"]
    with pytest.raises(ValueError, match="mode"):
        Settings(mode="prod")


def test_late_arriving_rows_appear_in_rebuild_but_not_in_reused_table(
    spark, tmp_path, data_dir, settings
):
    history.gold_onset_targets(spark, data_dir, settings)
    write_input_tables(tmp_path, bronze_status=[status_row("a", at(20), 0)])
    changes = collect_sorted_tuples(
        history.target_rebuild_diff(spark, data_dir, settings),
        "side",
        "fetched_at",
        "bike_target",
    )
    assert changes == [
        ("rebuilt", at(0), 1),
        ("rebuilt", at(20), None),
        ("saved", at(0), None),
    ]
    for run_settings in (
        replace(settings, reuse=True),
        replace(settings, reuse=True, dry_run=True),
    ):
        assert (
            history.onset_label_summary(spark, data_dir, run_settings).first()["polls"]
            == 3
        )


def test_cli_runs_jobs_and_reports_errors(spark, tmp_path, data_dir, capsys):
    assert (
        cli.main(
            [
                "run",
                "key_violations",
                "--data",
                data_dir,
                "--output",
                str(tmp_path / "out"),
            ]
        )
        == 0
    )
    assert collect_sorted_tuples(
        spark.read.parquet(str(tmp_path / "out" / "key_violations")),
        "problem",
        "row_count",
    ) == [("repeated_key", 2)]
    assert cli.main(["run", "key_violations", "--data", data_dir, "--strict"]) == 1
    assert "missing or repeated" in capsys.readouterr().err


def test_cli_queries_published_tables(spark, data_dir, settings, capsys):
    warehouse_args = ["--warehouse", settings.warehouse, "--mode", "production"]
    assert cli.main(["run", "valid_polls", "--data", data_dir, *warehouse_args]) == 0
    assert (
        cli.main(
            [
                "sql",
                "SELECT concat('polls=', count(*)) FROM settled_polls",
                *warehouse_args,
            ]
        )
        == 0
    )
    assert cli.main(["promote", "onset_bike", *warehouse_args]) == 1
    captured = capsys.readouterr()
    assert "polls=3" in captured.out and "no challenger" in captured.err


def test_cli_options_are_parsed_into_settings():
    options = [
        "--now",
        "2025-10-01T06:00-04:00",
        "--study",
        "2025-10-01T10:00/2025-10-01T11:00",
        "--risk-as-of",
        "newest",
    ]
    args = cli.build_parser().parse_args(
        ["run", "daily_cost", "--data", "d", "--reuse", *options]
    )
    assert cli.settings_from_args(args) == Settings(
        reuse=True, now=at(0), study=Period(at(0), at(60)), risk_as_of=None
    )


def test_every_job_is_listed_and_documented(capsys):
    assert cli.main(["list"]) == 0
    listing = capsys.readouterr().out
    readme = (Path(__file__).parents[1] / "README.md").read_text()
    assert [
        name for name in all_jobs() if name not in listing or f"`{name}`" not in readme
    ] == []


def test_materialize_writes_to_checkpoint_dir(spark):
    assert all(
        spark.conf.get("spark.checkpoint.dir") in path
        for path in materialize(spark.range(3)).inputFiles()
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_requires_checkpoint_dir(master):
    mock_session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(StationflowError, match="spark.checkpoint.dir"):
        get_shared_folder(mock_session)


def get_final_plan(spark, data_root, job_name):
    result = all_jobs()[job_name](
        spark, str(data_root / "sf0.001"), Settings(dry_run=True)
    )
    result.collect()
    return (
        result._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("== Initial Plan ==")[0]
    )


def test_predictors_scan_polls_once_and_partition_windows_by_block(spark, data_root):
    plan = get_final_plan(spark, data_root, "gold_predictors")
    assert len(re.findall(r"FileScan parquet \[[^\]]*num_bikes_available", plan)) == 1
    window_partition_keys = re.findall(
        r"windowspecdefinition\(([^)]*?), _at#\d+L ASC", plan
    )
    assert window_partition_keys and all(
        "_block" in keys for keys in window_partition_keys
    )
    assert set(re.findall(r"RangeFrame, ([^,]+),", plan)) == {"unboundedpreceding$()"}


def test_grid_scans_status_once_and_shuffles_dense_rows_once(spark, data_root):
    plan = get_final_plan(spark, data_root, "stockout_episodes")
    assert plan.count("FileScan parquet") == 1
    assert (
        len(re.findall(r"- Exchange hashpartitioning\(station_id#\d+, _block", plan))
        == 1
    )
    assert all(
        "_block" in keys
        for keys in re.findall(
            r"lead\([^)]*\) windowspecdefinition\(([^)]*?) ASC", plan
        )
    )


def test_monitoring_shuffles_only_snapshots_near_predicted_times(spark, data_root):
    plan = get_final_plan(spark, data_root, "grid_outcomes")
    assert re.search(r"Exchange hashpartitioning\(station_id#\d+, _needed", plan)
    assert re.search(r"BroadcastHashJoin [^\n]*_needed", plan)


def test_health_dashboard_parses_stations_only_from_latest_snapshot_files(
    spark, data_root
):
    run = RunContext(spark, str(data_root / "sf0.001"), Settings())
    latest_status = datasets.load_latest_live_status(run, datasets.collector_runs(run))
    assert len({row.snapshot_ts for row in latest_status.collect()}) == 1
    assert re.search(
        r"Filter [^\n]*modified_at#\d+ >= ",
        latest_status._jdf.queryExecution().optimizedPlan().toString(),
    )
    assert "Generate" not in get_final_plan(spark, data_root, "health_dashboard")


def test_gold_and_live_tables_are_partitioned_by_day(
    spark, tmp_path, data_dir, settings, warehouse
):
    write_input_tables(
        tmp_path,
        archive_files=[
            archived("status_1.json", build_feed_json(at(0), [{"station_id": "a"}]))
        ],
    )
    for job_name, table_name in {
        "gold_onset_targets": "gold_onset_targets",
        "live_status_merge": "live_status",
    }.items():
        all_jobs()[job_name](spark, data_dir, replace(settings, min_payload_stations=1))
        assert warehouse.table(table_name).folder.children() == ["utc_day=2025-10-01"]


def test_production_does_not_default_to_sample_time_or_min_station_count():
    for run_settings in (
        Settings(mode="production"),
        replace(Settings(), mode="production"),
    ):
        assert (
            abs(run_settings.now - datetime.now(UTC)) < MINUTE
            and run_settings.station_floor == 1000
        )
        assert (
            run_settings.now - run_settings.study.end < DAY
            and run_settings.risk_as_of is None
        )
    explicit_settings = Settings(
        mode="production", now=utc("2025-11-07"), min_payload_stations=5
    )
    assert (explicit_settings.now, explicit_settings.station_floor) == (
        Settings().now,
        Settings().station_floor,
    )


def test_latest_snapshot_filter_is_pushed_down(spark, data_root):
    assert re.search(
        r"PushedFilters: \[[^\]]*In\(fetched_at",
        get_final_plan(spark, data_root, "snapshot_changes"),
    )


@pytest.mark.parametrize("name", ["usage_by_source"])
def test_range_and_distance_joins_use_equi_joins_without_python_udfs(
    spark, data_root, name
):
    assert not re.search(
        "CartesianProduct|NestedLoopJoin|EvalPython",
        get_final_plan(spark, data_root, name),
    )
