"""Test that task size stays constant as the input grows."""

from stationflow.plans.ingest.jobs import silver_status
from stationflow.plans.run import RunContext
from stationflow.session import SPLIT_BYTES, get_target_parallelism
from stationflow.settings import DEFAULTS
from stationflow.sources.storage import StoragePath
from tests.builders import at, write_input_tables, status_row

MAX_PARTITION_BYTES_KEY = "spark.sql.files.maxPartitionBytes"


def test_run_uses_small_input_splits_unless_overridden(spark):
    default_session = spark.newSession()
    custom_session = spark.newSession()
    custom_session.conf.set(MAX_PARTITION_BYTES_KEY, "64m")
    assert [
        RunContext(s, "", DEFAULTS).spark.conf.get(MAX_PARTITION_BYTES_KEY)
        for s in (default_session, custom_session)
    ] == [str(SPLIT_BYTES), "64m"]


def test_shuffle_partitions_scale_with_input_size(spark, tmp_path, monkeypatch):
    session = spark.newSession()
    monkeypatch.setattr(StoragePath, "size", lambda path: 900 * SPLIT_BYTES)
    RunContext(
        session,
        write_input_tables(tmp_path, bronze_status=[status_row("a", at(0))]),
        DEFAULTS,
    ).table("bronze_status")
    assert get_target_parallelism(session) == 900
    assert (
        session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum")
        == "900"
    )


def test_silver_write_spanning_few_days_does_not_buffer_rows(spark, tmp_path, settings):
    rows = [status_row("a", at(1440 * (minute % 3) + minute)) for minute in range(37)]
    assert silver_status(
        spark.newSession(), write_input_tables(tmp_path, bronze_status=rows), settings
    ).count() == len(rows)
    jvm_context = spark.sparkContext._jsc.sc()
    jvm_context.listenerBus().waitUntilEmpty()
    status_store = jvm_context.statusStore()
    stages = status_store.stageList(
        None, False, False, getattr(status_store, "stageList$default$4")(), None
    )
    write_stage = next(
        stage
        for stage in map(stages.apply, range(stages.size()))
        if stage.outputRecords() == len(rows)
    )
    assert write_stage.peakExecutionMemory() == 0
