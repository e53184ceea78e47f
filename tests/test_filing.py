"""Tests that date-partitioned writes do not add an extra shuffle."""

import pytest
from pyspark.sql import DataFrameWriter

from stationflow.plans import datasets
from stationflow.plans.history import jobs
from stationflow.plans.run import RunContext
from stationflow.sources.exports import STATUS_TABLE
from tests.builders import at, write_input_tables, status_row

DAYS = 3


@pytest.fixture
def history(tmp_path):
    polls = [
        status_row(station_id, at(1440 * day + minute))
        for station_id in "abc"
        for day in range(DAYS)
        for minute in (0, 5)
    ]
    return write_input_tables(tmp_path, bronze_status=polls, bronze_info=[])


@pytest.fixture
def filed(monkeypatch):
    """Capture the physical plan of every partitioned write."""
    plans = []
    original_partition_by = DataFrameWriter.partitionBy

    def capture_plan(writer, *columns):
        if columns:
            plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        return original_partition_by(writer, *columns)

    monkeypatch.setattr(DataFrameWriter, "partitionBy", capture_plan)
    return plans


def get_last_shuffle(plan):
    return plan.partition("Exchange ")[2].partition("#")[0]


def test_predictor_write_reuses_window_partitioning(spark, history, settings, filed):
    assert jobs.gold_predictors(spark, history, settings).count() == 6 * DAYS
    assert [get_last_shuffle(plan) for plan in filed] == ["rangepartitioning(_block"]


def test_target_write_reuses_window_partitioning(spark, history, settings, filed):
    assert jobs.gold_onset_targets(spark, history, settings).count() == 6 * DAYS
    assert [get_last_shuffle(plan) for plan in filed] == ["rangepartitioning(_block"]


def test_exported_days_are_imported_without_a_shuffle(spark, history, settings, filed):
    run = RunContext(spark, history, settings)
    run.export.export_status(datasets.silver_status(run), now=at(0))
    run.export.export_stations(datasets.silver_info(run))
    run.export.import_into(run.warehouse)
    assert run.stored(STATUS_TABLE).count() == 6 * (DAYS - 1)
    assert get_last_shuffle(filed[-1]) == ""
