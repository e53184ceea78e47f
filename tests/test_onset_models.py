"""Tests for the onset models against an exact NumPy solution, and for end-to-end live scoring."""

import math
import random
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from stationflow.errors import DataQualityError
from stationflow.models.features import category_levels, fit_feature_stats
from stationflow.plans.catalog import with_definitions
from stationflow.plans.monitoring.jobs import hourly_log_loss
from stationflow.settings import Settings
from tests.builders import (
    archived,
    at,
    write_input_tables,
    build_feed_json,
    info_row,
    status_row,
    values,
)
from tests.duck import connect

POLLS, KEY = 1000, ["station_id", "fetched_at"]
END_MINUTE = 5 * (POLLS - 1)


@pytest.fixture(scope="module")
def folder(tmp_path_factory):
    return tmp_path_factory.mktemp("onset")


@pytest.fixture(scope="module")
def data_dir(spark, folder):
    """Simulate five stations' bike counts as random walks with a daily cycle; the last has no station info."""
    rng, rows = random.Random(3), []
    for station in range(5):
        bikes = 5
        for i in range(POLLS):
            drift = 0.4 * math.sin(i / 288 * math.tau + station)
            bikes = min(max(bikes + round(rng.gauss(drift, 1)), 0), 10 + station)
            rows.append(
                status_row(f"s{station}", at(5 * i), bikes, 10 + station - bikes)
            )
    rows += [
        status_row("stale", at(END_MINUTE - 11)),
        status_row("out", at(END_MINUTE), 0),
        status_row("shut", at(END_MINUTE), is_installed="0"),
    ]
    info_rows = [
        info_row(f"s{i}", at(0), capacity=str(10 + i), lat=str(40.7 + i / 50))
        for i in range(4)
    ]
    return write_input_tables(
        folder,
        bronze_status=[*rows, *rows[:50], status_row(None, None)],
        bronze_info=info_rows,
    )


@pytest.fixture(scope="module")
def examples(data_dir):
    query = "SELECT * FROM gold_predictors JOIN gold_onset_targets USING (station_id, fetched_at)"
    with connect(data_dir) as connection:
        return connection.sql(with_definitions(query)).df()


@pytest.fixture(scope="module")
def shared_settings(folder):
    return Settings(warehouse=str(folder / "warehouse"))


def live_status_file(minute, **bike_counts):
    flags = dict.fromkeys(("is_installed", "is_renting", "is_returning"), 1)
    stations = [
        {"station_id": s, "num_bikes_available": n, "num_docks_available": 5, **flags}
        for s, n in bike_counts.items()
    ]
    return archived(f"z/status_{minute}.json", build_feed_json(at(minute), stations))


def test_category_levels_rejects_cardinality_over_limit(frame):
    with pytest.raises(DataQualityError, match="over 2 values"):
        category_levels(frame([("a",), ("b",), ("c",)], "cell string"), "cell", limit=2)


def test_constant_and_all_null_features_scale_to_zero(frame):
    df = frame(
        [(0.1, None), (0.1, None), (0.1, None), (None, None)],
        "constant double, absent double",
    )
    feature_stats = fit_feature_stats(df, df.columns)
    assert [
        (stats.fill_value, stats.std, stats.standardised) for stats in feature_stats
    ] == [(0.1, 0, "0D"), (0, 0, "0D")]
