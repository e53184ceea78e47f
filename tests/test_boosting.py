"""Tests for histogram-based gradient boosting on synthetic data, using MLlib as the reference."""

import pytest
from pyspark.ml.regression import GBTRegressor

from stationflow.models.boosting import HOLDOUT_COLUMN, BoostingConfig
from stationflow.models.features import Preprocessor, fit_feature_stats
from stationflow.models.learners import fit_ensembles
from tests.builders import values


@pytest.fixture(scope="module")
def rows(spark):
    feature_exprs = [f"pmod(xxhash64(id, '{name}'), 12) AS {name}" for name in "abc"]
    label_expr = "double(a + b + c + pmod(xxhash64(id), 5) > 20) AS label"
    return spark.range(0, 4000, numPartitions=2).selectExpr(
        "id", *feature_exprs, label_expr, f"id % 5 = 0 AS {HOLDOUT_COLUMN}"
    )


def test_jointly_trained_ensembles_match_individual_mllib_models(rows):
    preprocessor = Preprocessor(fit_feature_stats(rows, ["a", "b", "c"]))
    model_specs = [
        (preprocessor, "label"),
        (Preprocessor(preprocessor.scales[1:]), "label"),
    ]
    config = BoostingConfig(max_trees=4, depth=3, min_leaf_rows=100)
    for model in fit_ensembles(
        preprocessor,
        preprocessor.vectors(rows, ["label", HOLDOUT_COLUMN]),
        model_specs,
        config,
    ):
        vectors = model.preparation.with_vector(rows)
        estimator = GBTRegressor(
            maxIter=model.trees.getNumTrees,
            maxDepth=3,
            minInstancesPerNode=100,
            stepSize=0.06,
        )
        expected = values(
            estimator.fit(vectors.filter(f"NOT {HOLDOUT_COLUMN}")).transform(vectors),
            "prediction",
            "id",
        )
        assert values(
            model.trees.transform(vectors), "prediction", "id"
        ) == pytest.approx(expected, abs=1e-5)


def test_ensembles_share_one_pass_per_tree_level(spark, rows):
    preprocessor = Preprocessor(fit_feature_stats(rows, ["a", "b", "c"]))
    sc = spark.sparkContext
    vectors = preprocessor.vectors(rows, ["label", HOLDOUT_COLUMN])
    cached_rdd_ids = set(sc._jsc.getPersistentRDDs())
    sc.setLocalProperty("spark.jobGroup.id", "boosting")
    try:
        models = fit_ensembles(
            preprocessor,
            vectors,
            [(preprocessor, "label")] * 2,
            BoostingConfig(max_trees=45, depth=1),
        )
    finally:
        sc.setLocalProperty("spark.jobGroup.id", None)
    assert [model.trees.getNumTrees for model in models] == [45, 45]
    assert len(sc.statusTracker().getJobIdsForGroup("boosting")) < 2 * 45
    assert set(sc._jsc.getPersistentRDDs()) <= cached_rdd_ids
