"""Test that quarantining rows does not shuffle the remaining rows."""

from stationflow.operators.cleaning import get_quarantined_rows
from stationflow.operators.keys import deduplicate_and_flag_conflicts
from stationflow.schemas import POLL_KEY


def test_quarantines_small_conflict_set_without_shuffling_history(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    key_exprs = [
        "if(id = 9, NULL, 'a') AS station_id",
        "timestamp_seconds(greatest(id, 1)) AS fetched_at",
    ]
    df = session.range(10).selectExpr("id", *key_exprs)
    quarantined_df = get_quarantined_rows(
        df, deduplicate_and_flag_conflicts(df, POLL_KEY)
    )
    assert (
        "hashpartitioning"
        not in quarantined_df._jdf.queryExecution().executedPlan().toString()
    )
    reasons = {row.id: row.reason for row in quarantined_df.collect()}
    assert reasons == {0: "conflicting_key", 1: "conflicting_key", 9: "missing_key"}
