"""Test schema standardization, the time grid, dataset splits and priors."""

import random
from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from stationflow.errors import DataQualityError, NotEnoughDataError, SchemaError
from stationflow.functions.instants import DAY, MINUTE, WEEK, utc
from stationflow.operators import cohort, grid, grid_reports, splits, standard
from stationflow.operators.checks import require_valid
from stationflow.plans.catalog import with_definitions
from stationflow.plans.grid import jobs
from stationflow.settings import Settings
from tests.builders import (
    at,
    write_input_tables,
    info_row,
    records,
    status_row,
    collect_sorted_tuples,
    values,
)
from tests.duck import connect

EXTERNAL_COLUMN_MAPPING = {
    "station_id": "id",
    "snapshot_ts": "t",
    "num_bikes_available": "bikes",
    "num_docks_available": "docks",
}


@pytest.fixture(scope="module")
def readings(frame):
    """Return a factory that builds standardized readings from (station, minute, bikes) tuples."""

    def build(rows):
        external_df = frame(
            [(s, at(m), bikes, 5) for s, m, bikes in rows],
            "id string, t timestamp, bikes int, docks int",
        )
        return standard.standardize_readings(external_df, EXTERNAL_COLUMN_MAPPING)

    return build


def test_external_table_is_standardized_with_defaults_and_time_bounds(frame):
    millis = [int(at(m).timestamp() * 1000) for m in (0, 5)]
    external_df = frame(
        [(7, millis[0], "3", 4), (7, millis[1], "3", 4), (None, millis[0], "1", 1)],
        "id int, t long, bikes string, docks long",
    )
    (row,) = records(
        standard.standard_status(
            standard.standardize_readings(
                external_df, EXTERNAL_COLUMN_MAPPING, at(0), at(5)
            )
        )
    )
    assert (row["station_id"], row["snapshot_ts"], row["num_bikes_available"]) == (
        "7",
        at(0),
        3,
    )
    assert (row["is_renting"], row["num_ebikes_available"], row["last_reported"]) == (
        1,
        None,
        None,
    )


def test_schema_error_lists_missing_required_columns(frame):
    with pytest.raises(SchemaError, match="t, docks"):
        standard.standardize_readings(
            frame([], "id string, bikes int"), EXTERNAL_COLUMN_MAPPING
        )
    with pytest.raises(SchemaError, match="capacity"):
        standard.standardize_stations(frame([], "station_id string"))


def test_grid_state_requires_snapshot_under_ten_minutes_old(readings):
    offsets = {"a": 5, "b": 5 + 1 / 60, "c": 15, "d": 15 + 1 / 60}
    rows = [
        (station, minute, 1)
        for station, offset in offsets.items()
        for minute in (-60, offset, 60)
    ]
    states = grid.build_grid_states(readings(rows)).filter(F.col(grid.TIME) == at(15))
    assert values(states, "num_bikes_available", "station_id") == [None, 1, 1, None]


def test_grid_is_bounded_by_station_history(readings):
    states = grid.build_grid_states(
        readings([("short", 1, 1), ("short", 14, 1), ("long", 1, 1), ("long", 31, 1)])
    )
    assert collect_sorted_tuples(states, "station_id", grid.TIME) == [
        ("long", at(15)),
        ("long", at(30)),
    ]


def test_state_is_forward_filled_when_tolerance_exceeds_step(readings):
    states = grid.build_grid_states(
        readings([("a", 0, 4), ("a", 60, 2)]), grid.GridRules(tolerance=40 * MINUTE)
    )
    assert values(states, "num_bikes_available", grid.TIME) == [4, 4, 4, None, 2]


def test_missing_states_end_episodes_and_exclude_adjacent_examples(readings):
    bikes = [0, 0, 1, 0, 0, None, 0, 0, 0, 0]
    labels = grid.grid_examples(
        readings([("a", 15 * i, b) for i, b in enumerate(bikes) if b is not None])
    )
    assert values(grid_reports.stockout_episodes(labels), "minutes", "start_time") == [
        30,
        15,
        45,
    ]
    assert values(labels, "exclusion_reason", grid.TIME)[3:6] == [
        None,
        "no_fresh_snapshot_at_t_plus_h",
        "no_fresh_snapshot_at_t",
    ]
    require_valid(labels, "labels", grid.GRID_KEY, grid.example_violation_rules())
    with pytest.raises(DataQualityError, match="snapshots_after_grid_time"):
        require_valid(
            labels.withColumn("snapshot_ts", F.col("label_snapshot_ts")),
            "labels",
            (),
            grid.example_violation_rules(),
        )


def test_delta_features_use_exact_lags(readings):
    bikes = {0: 9, 15: 7, 45: 4, 60: 5, 75: 1}
    examples = grid.grid_examples(
        readings([("a", minute, count) for minute, count in bikes.items()])
    )
    assert values(examples, "d_bikes_15", grid.TIME) == [None, -2, None, None, 1, -4]
    assert values(examples, "d_bikes_30", grid.TIME) == [None, None, None, -3, None, -3]
    assert values(examples, "d_bikes_60", grid.TIME) == [None, None, None, None, -4, -6]


@pytest.mark.parametrize(
    "rules",
    [grid.GridRules(), grid.GridRules(tolerance=40 * MINUTE, horizon=45 * MINUTE)],
)
def test_small_block_bounded_and_sparse_builds_match_full_grid(frame, readings, rules):
    rng = random.Random(2)
    rows = [("silent across", 0, 1), ("silent across", 2000, 2)]
    for station in "abcdefgh":
        minute = rng.randrange(900)
        for _ in range(rng.randint(1, 50)):
            minute += rng.choice([1, 5, 5, 5, 9, 15, 30, 200])
            rows.append((station, minute, rng.randrange(3)))
    source_df = readings(rows)
    full_grid = records(grid.grid_examples(source_df, rules), *grid.GRID_KEY)
    small_block_rules = replace(rules, block_steps=3)
    assert (
        records(grid.grid_examples(source_df, small_block_rules), *grid.GRID_KEY)
        == full_grid
    )

    bounded_df = grid.grid_examples(source_df, small_block_rules, at(592), at(900))
    assert records(bounded_df, *grid.GRID_KEY) == [
        row for row in full_grid if at(592) <= row[grid.TIME] <= at(900)
    ]

    times = [at(15 * step) for step in range(0, 200, 7)]
    filtered_df = grid.filter_readings_for_grid_times(
        source_df, frame([(time,) for time in times], "t timestamp"), rules
    )
    sparse_df = grid.grid_examples(filtered_df, rules, fill_outages=False).filter(
        F.col(grid.TIME).isin(times)
    )
    columns = [name for name in sparse_df.columns if name not in rules.changes]
    expected = [
        {name: row[name] for name in columns}
        for row in full_grid
        if row[grid.TIME] in times and row["snapshot_ts"]
    ]
    assert records(sparse_df.select(*columns), *grid.GRID_KEY) == expected != []


def test_epoch_zero_timestamp_keeps_all_grid_rows_without_partition_skew(readings):
    minutes_since_epoch = int(at(0).timestamp()) // 60
    states = grid.build_grid_states(
        readings([("a", -minutes_since_epoch, 1), ("a", 0, 2)])
    )
    partition_sizes = values(states.groupBy(F.spark_partition_id()).count(), "count")
    assert (
        sum(partition_sizes) == minutes_since_epoch // 15 + 1
        and max(partition_sizes) < sum(partition_sizes) / 4
    )


def test_incremental_build_overwrites_its_range_and_reuses_other_partitions(
    spark, tmp_path, settings, warehouse
):
    def build(**overrides):
        examples = jobs.grid_examples_incremental(
            spark, data_dir, replace(settings, **overrides)
        )
        return collect_sorted_tuples(
            examples.filter("snapshot_ts IS NOT NULL"),
            grid.TIME,
            "build_run",
            "d_bikes_15",
            "empty_label",
        )

    offset = 3 * 24 * 60
    polls = [
        status_row("a", at(minute), bikes)
        for minute, bikes in {0: 5, offset: 4, offset + 15: 0}.items()
    ]
    data_dir = write_input_tables(
        tmp_path, bronze_status=polls, bronze_info=[info_row("a", at(0))]
    )
    initial_rows = build(grid_end=at(offset))
    assert initial_rows == [(at(0), 1, None, None), (at(offset), 1, None, 1)]
    table = warehouse.table("grid_examples")
    initial_files = set(table.read().inputFiles())

    write_input_tables(
        tmp_path,
        bronze_status=[status_row("a", at(15), 0), status_row("a", at(offset + 30), 2)],
    )
    expected = [
        *initial_rows,
        (at(offset + 15), 2, -4, 0),
        (at(offset + 30), 2, 2, None),
    ]
    assert (
        build(grid_start=at(offset + 15), build_run=2)
        == build(grid_start=at(offset + 15), build_run=2)
        == expected
    )
    assert (
        len(initial_files & set(table.read().inputFiles()))
        == len(initial_files) - 1
        == 3
    )
    assert not any(
        folder in file
        for folder in table.superseded_folders()
        for file in table.read().inputFiles()
    )

    reused_df = jobs.grid_features(
        spark, "no inputs", replace(settings, reuse=True, grid_start=at(offset + 15))
    )
    assert (
        collect_sorted_tuples(reused_df, "capacity", "d_bikes_15")
        == [(10, -4), (10, 2)]
        and len(reused_df.inputFiles()) == 1
    )


def test_cadence_quantiles_are_within_rank_error_bound(spark, data_root):
    data_dir = str(data_root / "sf0.01")
    query = """SELECT (epoch(snapshot_ts) - lag(epoch(snapshot_ts)) OVER by_time) / 60
                FROM standard_status WINDOW by_time AS (PARTITION BY station_id ORDER BY snapshot_ts)"""
    with connect(data_dir) as connection:
        all_gaps = [
            gap for (gap,) in connection.execute(with_definitions(query)).fetchall()
        ]
    gaps = np.sort([gap for gap in all_gaps if gap is not None])
    (audit,) = records(jobs.cadence_audit(spark, data_dir))
    assert (audit["snapshots"], audit["stations"], audit["cadence_ok"]) == (
        len(all_gaps),
        len(all_gaps) - len(gaps),
        True,
    )
    assert audit["share_gaps_over_tolerance"] == pytest.approx(
        (gaps > 10).sum() / len(all_gaps)
    )
    for name, q in {
        "median_gap_min": 0.5,
        "p90_gap_min": 0.9,
        "p99_gap_min": 0.99,
    }.items():
        ranks = np.flatnonzero(np.isclose(gaps, audit[name], rtol=0, atol=1e-9)) + 1
        assert np.abs(ranks - q * len(gaps)).min() <= 0.0001 * len(gaps) + 1


def test_strict_audit_rejects_sparse_snapshots(spark, tmp_path):
    data_dir = write_input_tables(
        tmp_path, bronze_status=[status_row("a", at(20 * i)) for i in range(4)]
    )
    with pytest.raises(DataQualityError, match="median gap"):
        jobs.cadence_audit(spark, data_dir, Settings(strict=True))


def test_rejects_sources_without_shared_stations(frame):
    with pytest.raises(NotEnoughDataError):
        cohort.require_shared_stations(
            frame([("007",)], "station_id string"), frame([("7",)], "station_id string")
        )


def test_cohort_without_coordinates_uses_fallback_centre(frame):
    stations = frame([("a", 40.0, None)], "station_id string, lat double, lon double")
    assert (
        tuple(cohort.cohort_centre(stations, stations).first())
        == cohort.FALLBACK_CENTRE
    )


def test_embargo_covers_hour_before_validation_and_test_splits(frame):
    val_start = utc("2025-10-10")
    test_start = utc("2025-10-17")
    expected = {
        val_start - 61 * MINUTE: "train",
        val_start - 60 * MINUTE: "embargo",
        val_start: "val",
        test_start - MINUTE: "embargo",
        test_start: "test",
        test_start + WEEK + DAY - MINUTE: "test",
    }
    examples = frame([(time,) for time in expected], f"{grid.TIME} timestamp")
    assert (
        dict(
            collect_sorted_tuples(
                splits.chronological_split(
                    examples, splits.find_split_bounds(examples)
                ),
                grid.TIME,
                "split",
            )
        )
        == expected
    )

    short_history_df = examples.filter(F.col(grid.TIME) >= val_start)
    assert splits.find_split_bounds(short_history_df) is None
    assert values(
        splits.describe_split(splits.chronological_split(short_history_df, None)),
        "is_long_enough",
    ) == [False]
