"""Test logistic regression on synthetic data: convergence, checkpoint files and cache cleanup."""

from pathlib import Path

import numpy as np
import pandas as pd
import pytest

from stationflow.models.features import Preprocessor, fit_feature_stats
from stationflow.models.learners import fit_logistic, fit_penalties


@pytest.fixture(scope="module")
def rows(spark):
    rng = np.random.default_rng(1)
    pdf = pd.DataFrame(rng.normal(size=(150_000, 2)), columns=["x", "wave"])
    cell = rng.integers(0, 3, len(pdf))
    pdf["label"] = (
        2 * pdf.x + cell * pdf.wave + rng.logistic(size=len(pdf)) > 3
    ).astype(float)
    return spark.createDataFrame(pdf.assign(cell=cell.astype(str)))


@pytest.fixture(scope="module")
def preparation(rows):
    return Preprocessor(
        fit_feature_stats(rows, ["x"]),
        category="cell",
        levels=["0", "1", "2", "unused"],
        crossed=["wave"],
    )


def test_fit_leaves_no_checkpoint_files_or_cached_rdds(spark, rows, preparation):
    def get_persisted_resources():
        checkpoint_files = Path(spark.conf.get("spark.checkpoint.dir")).rglob(
            "*.parquet"
        )
        return {*checkpoint_files, *spark.sparkContext._jsc.getPersistentRDDs()}

    resources_before = get_persisted_resources()
    fit_logistic(preparation, preparation.vectors(rows, ["label"]), 1.0)
    assert get_persisted_resources() <= resources_before


def test_joint_fit_converges_for_each_penalty(rows, preparation):
    for model in fit_penalties(
        preparation, preparation.vectors(rows, ["label"]), [10.0, 0.001]
    ):
        cell_terms = [
            f"double(cell = '{cell}') * {term}"
            for cell in preparation.levels
            for term in ("1", "wave")
        ]
        terms = ["1", preparation.scales[0].standardised, *cell_terms]
        gradient = (
            model.score(rows)
            .selectExpr(*[f"sum((label - probability) * {term})" for term in terms])
            .first()
        )
        assert list(gradient) == pytest.approx(
            [0, *np.divide(model.coefficients, model.c)], abs=0.05
        )
