"""Tests for the checkpoint storage used by exact rankings."""

from pathlib import Path

from stationflow.operators.ranking import with_running_totals


def test_running_totals_checkpoint_under_20_bytes_per_row(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    row_count = 50_000
    existing_paths = set(checkpoint_dir.rglob("*"))
    df = spark.range(row_count).selectExpr(
        "'a group with a long name' AS name", "id", "1 AS n"
    )
    totals = with_running_totals(df, ["name"], ["id"], ["n"])
    assert (
        totals.filter(f"running_n = id + 1 AND total_n = {row_count}").count()
        == row_count
    )
    assert (
        sum(
            path.stat().st_size
            for path in set(checkpoint_dir.rglob("*")) - existing_paths
        )
        < 20 * row_count
    )
