"""Test that ``configure_session`` applies defaults and respects caller overrides."""

import pytest
from pyspark.sql import functions as F

from stationflow.session import configure_session

FORCE_SKEW_JOIN_KEY = "spark.sql.adaptive.forceOptimizeSkewedJoin"
# Disable broadcast joins and lower the AQE thresholds so a few kilobytes trigger skew handling.
SMALL_SKEW_JOIN_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
}


@pytest.mark.parametrize(
    ("own_conf", "is_split"), [({}, True), ({FORCE_SKEW_JOIN_KEY: "false"}, False)]
)
def test_skewed_join_partition_is_split_before_aggregation_unless_disabled(
    spark, own_conf, is_split
):
    session = spark.newSession()
    for key, value in (SMALL_SKEW_JOIN_CONF | own_conf).items():
        session.conf.set(key, value)
    skewed_df = (
        configure_session(session)
        .range(0, 60_000, numPartitions=4)
        .selectExpr("if(id % 4 > 0, 0, id) AS key", "id")
    )
    result = (
        skewed_df.join(session.range(60_000).toDF("key"), "key")
        .groupBy("key")
        .agg(F.max("id"))
    )
    assert len(result.collect()) == 15_000
    assert (
        "skew=true" in result._jdf.queryExecution().executedPlan().toString()
    ) == is_split
