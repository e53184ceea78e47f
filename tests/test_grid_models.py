"""Test the 15-minute grid models on a synthetic network whose next state depends only on its current state."""

import random
import shutil
from dataclasses import replace

import numpy as np
import pandas as pd
import pytest

from stationflow.errors import NotEnoughDataError
from stationflow.functions.instants import DAY
from stationflow.models.features import Preprocessor, fit_feature_stats
from stationflow.models.learners import (
    HOLDOUT_COLUMN,
    BoostingConfig,
    TreeModel,
    truncate_ensemble,
    fit_boosted_trees,
    stopping_round,
)
from stationflow.models.store import CHAMPION, ModelStore
from stationflow.operators.splits import SplitRules
from stationflow.settings import Settings
from stationflow.sources.warehouse import Warehouse
from tests.builders import (
    archived,
    at,
    write_input_tables,
    build_feed_json,
    info_row,
    status_row,
    values,
)

END_MINUTE = 14 * 24 * 60


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory):
    rng, rows = random.Random(6), []
    for station in "abcd":
        bikes = 4
        for minute in range(0, END_MINUTE, 15):
            bikes = min(max(bikes + rng.choice([-2, -1, 0, 1, 2]), 0), 8)
            if rng.random() > 0.02:
                rows.append(status_row(station, at(minute), bikes, 8 - bikes))
    live_stations = [
        {"station_id": "a", "num_bikes_available": 0, "num_docks_available": 8},
        {
            "station_id": "never seen",
            "num_bikes_available": 8,
            "num_docks_available": 0,
        },
        {"station_id": "no counts"},
        {"station_id": "shut", "is_renting": 0},
    ]
    files = [
        archived(
            f"z/status_{m}.json", build_feed_json(at(END_MINUTE + m), live_stations)
        )
        for m in (-3, 2)
    ]
    files += [
        archived(
            "z/status_closing.json",
            build_feed_json(at(END_MINUTE + 600), live_stations[3:]),
        )
    ]
    info_rows = [info_row(station, at(0), capacity="8") for station in "abc"]
    return write_input_tables(
        tmp_path_factory.mktemp("grid"),
        bronze_status=rows + rows[:99],
        bronze_info=info_rows,
        archive_files=files,
    )


@pytest.fixture(scope="module")
def options(tmp_path_factory):
    warehouse_dir = str(tmp_path_factory.mktemp("warehouse"))
    return Settings(
        warehouse=warehouse_dir,
        now=at(END_MINUTE + 5),
        min_payload_stations=1,
        split=SplitRules(2 * DAY, 2 * DAY),
    )


@pytest.fixture(scope="module")
def published(spark, options):
    return Warehouse(spark, options.warehouse_root)


def fit_boosted_model(df, config=BoostingConfig()):
    preprocessor = Preprocessor(
        fit_feature_stats(df, df.drop("label", HOLDOUT_COLUMN).columns),
        mark_missing=True,
    )
    return fit_boosted_trees(
        preprocessor, preprocessor.vectors(df, ["label", HOLDOUT_COLUMN]), config
    )


def test_ensemble_outperforms_first_tree_avoids_saturation_and_reloads(
    spark, warehouse
):
    rng = np.random.default_rng(3)
    pdf = pd.DataFrame(rng.normal(size=(12_000, 8)), columns=list("abcdefgh"))
    pdf["label"] = (pdf.sum(axis=1) + rng.logistic(size=len(pdf)) > 2).astype(float)
    pdf[HOLDOUT_COLUMN] = pdf.index % 5 == 0
    model = fit_boosted_model(
        spark.createDataFrame(pdf[:8000]),
        BoostingConfig(max_trees=25, min_leaf_rows=50),
    )
    test_df = spark.createDataFrame(pdf[8000:])

    def brier_score(candidate):
        return (
            candidate.score(test_df)
            .selectExpr("avg(pow(probability - label, 2))")
            .first()[0]
        )

    assert model.trees.treeWeights == [1.0] + [0.06] * 24
    assert brier_score(model) < 0.9 * brier_score(
        TreeModel(model.preparation, truncate_ensemble(model.trees, 1))
    )
    ModelStore(warehouse).save("m", model, CHAMPION)
    scores = values(model.score(test_df), "probability", "a")
    assert scores == values(
        ModelStore(warehouse).load("m").model.score(test_df), "probability", "a"
    )
    assert (
        0 < min(scores)
        and max(scores) < 1
        and np.mean(scores) == pytest.approx(pdf.label.mean(), abs=0.03)
    )


def test_early_stopping_respects_patience():
    config = BoostingConfig(patience=3)
    assert stopping_round([9, 9, 9, 8, 8, 8, 7], config) is None
    assert stopping_round([9, 8, 8.5, 8, 7.999, 1], config) == 5


def test_early_stopping_requires_holdout_rows(frame):
    train_df = frame(
        [(i, float(i > 9), False) for i in range(20)],
        f"x int, label double, {HOLDOUT_COLUMN} boolean",
    )
    with pytest.raises(NotEnoughDataError, match="hold some out"):
        fit_boosted_model(train_df)
