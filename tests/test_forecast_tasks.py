"""Tests that forecast job parallelism scales with the size of the archive."""

import pytest

from stationflow import session
from stationflow.operators.forecast_archive import CLASS, ORIGIN, with_derived_columns
from stationflow.plans.forecasts import jobs
from stationflow.plans.run import RunContext
from tests.builders import at, write_input_tables

FORECASTS = [{CLASS: site, ORIGIN: at(0)} for site in range(600)]


@pytest.fixture
def run(spark, tmp_path, settings, monkeypatch):
    monkeypatch.setattr(session, "SPLIT_ROWS", 3)
    return RunContext(
        spark.newSession(),
        write_input_tables(tmp_path, class_forecasts=FORECASTS),
        settings,
    )


def test_shuffle_partitions_scale_with_input_row_count(run):
    jobs.class_forecasts(run)
    assert session.get_target_parallelism(run.spark) == 200


def test_shuffle_partitions_scale_with_extended_build_row_count(run, table):
    forecasts_df = with_derived_columns(table("class_forecasts", FORECASTS))
    jobs.build_extension(run, forecasts_df, forecasts_df)
    assert session.get_target_parallelism(run.spark) == 400
