"""Tests for histogram-sort sharding: balance, slot assignment, hot keys and output files."""

import numpy as np
import pandas as pd
import pytest

from stationflow.llm.sharding import assign_shards, find_splitters, write_shards
from tests.llm.corpora import DOCUMENT_SCHEMA, assert_rows_equal, build_edge_case_corpus


def assert_contiguous_slots(sharded_pdf):
    assert all(
        sorted(slots) == list(range(len(slots)))
        for _, slots in sharded_pdf.groupby("shard").slot
    )


def test_splitters_converge_within_tolerance_on_skewed_keys(spark):
    keys_df = spark.range(20_000).selectExpr(
        "id * id * 65536 AS key", "id % 7 + 1 AS size"
    )
    splitters = find_splitters(keys_df, np.full(4, 1e-4), whole_groups=1)
    keys_pdf = keys_df.toPandas()
    assert splitters.rounds > 1
    assert splitters.bytes_below.tolist() == [
        keys_pdf["size"][keys_pdf.key < key].sum() for key in splitters.keys
    ]
    assert splitters.bytes_below / keys_pdf["size"].sum() == pytest.approx(
        np.arange(6) / 5, abs=1e-4
    )


def test_splits_only_oversized_groups_and_shuffles_once(spark, tmp_path):
    text_expr = "if(id % 3 = 0, repeat('hot ', 9), concat(id DIV 6, repeat('x', id DIV 6 % 50)))"
    sharded_df = assign_shards(
        spark.range(30_000).selectExpr("id AS doc_id", f"{text_expr} AS text"), 5
    )
    sharded_pdf = sharded_df.toPandas()
    assert (
        sharded_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .partition("Initial Plan")[0]
        .count("Exchange")
        == 1
    )
    assert_contiguous_slots(sharded_pdf)
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.tolist() == pytest.approx(
        [sharded_pdf["size"].sum() / 5] * 5, rel=0.002
    )
    assert (sharded_pdf.groupby("text").shard.nunique() > 1).sum() == 1

    write_shards(sharded_df, str(tmp_path / "shards"))
    files = sorted((tmp_path / "shards" / "shard=2").glob("*.parquet"))
    slots = pd.concat(map(pd.read_parquet, files)).slot
    assert len(files) > 1 and slots.tolist() == list(
        range((sharded_pdf.shard == 2).sum())
    )


@pytest.mark.parametrize("hot_id", ["NULL", "id % 2"])
def test_splits_hot_key_with_null_or_duplicate_doc_ids(spark, hot_id):
    columns = (
        f"if(id % 3 = 0, {hot_id}, id) AS doc_id",
        "if(id % 3 = 0, repeat('hot ', 9), string(id)) AS text",
    )
    docs_df = spark.range(30_000).selectExpr(*columns, "map('n', id) AS `_key`")
    sharded_df = assign_shards(docs_df, 5)
    assert_rows_equal(sharded_df.select(*docs_df.columns), docs_df.collect())
    assert_contiguous_slots(sharded_pdf := sharded_df.toPandas())
    shard_sizes = sharded_pdf.groupby("shard")["size"].sum()
    assert shard_sizes.tolist() == pytest.approx(
        [sharded_pdf["size"].sum() / 5] * 5, rel=0.002
    )


@pytest.mark.parametrize(("n_rows", "n_shards"), [(None, 8), (None, 1), (1, 3)])
def test_edge_case_rows_get_unique_slots_independent_of_partitioning(
    frame, n_rows, n_shards
):
    rows = build_edge_case_corpus()[:n_rows]
    sharded_df = assign_shards(frame(rows, DOCUMENT_SCHEMA), n_shards)
    assert_rows_equal(
        sharded_df.drop("shard", "slot"),
        [(*row, len((row[1] or "").encode()) + 1) for row in rows],
    )
    assert_contiguous_slots(sharded_pdf := sharded_df.toPandas())
    assert sharded_pdf.shard.between(0, n_shards - 1).all()
    assert_rows_equal(
        assign_shards(frame(rows[::-1], DOCUMENT_SCHEMA).coalesce(1), n_shards),
        sharded_df.collect(),
    )
