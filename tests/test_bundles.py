"""Tests that bundled aggregation matches a plain groupBy and colocates related rows."""

from itertools import groupby

import pytest
from pyspark.sql import functions as F

from stationflow.operators.bundles import aggregate, station_day
from stationflow.operators.cleaning import parse_and_flag_status, valid_polls
from stationflow.schemas import POLL_KEY
from tests.builders import at, status_row


@pytest.mark.parametrize("crowd", [0, 3, 100])
def test_counts_match_group_by_for_hot_and_null_keys(frame, crowd):
    keys = [
        *[("hot", at(0))] * 9,
        ("hot", at(5)),
        *[(None, None)] * 4,
        ("a", None),
        (None, at(0)),
        ("a", at(0)),
    ]
    df = frame(keys, "station_id string, fetched_at timestamp")
    counts_df = aggregate(
        df, POLL_KEY, [F.count("*").alias("count")], station_day(), crowd
    )
    assert sorted(counts_df.collect(), key=str) == sorted(
        df.groupBy(*POLL_KEY).count().collect(), key=str
    )


def test_polls_for_same_station_day_are_deduplicated_in_one_partition(spark, table):
    silver_df = parse_and_flag_status(
        table("bronze_status", [status_row("a", at(minute)) for minute in range(40)])
    )
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        partition_ids = valid_polls(silver_df).select(F.spark_partition_id()).collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert (len(partition_ids), len(set(partition_ids))) == (40, 1)


def test_interleaved_polls_are_clustered_by_station(spark):
    polls_df = spark.range(0, 2000, 1, 1).selectExpr(
        "string(id % 50) AS station_id", "timestamp_seconds(id) AS fetched_at"
    )
    result_rows = aggregate(polls_df, POLL_KEY, [F.count("*")], station_day()).collect()
    assert [
        len(list(group)) for _, group in groupby(row.station_id for row in result_rows)
    ] == [40] * 50
