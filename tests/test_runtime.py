from types import SimpleNamespace

import pytest

from tallyloom.runtime import (
    broadcast_if_small,
    get_shared_folder,
    run_concurrently,
    new_work_folder,
)
from tallyloom.session import stream_session
from tests.support import get_physical_plan, settings


def test_work_folders_are_unique_and_under_configured_directory(spark):
    base_dir = spark.conf.get("spark.checkpoint.dir", None) or get_shared_folder(spark)
    assert new_work_folder(spark, "job").startswith(base_dir)
    assert new_work_folder(spark, "job") != new_work_folder(spark, "job")


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize(("rows", "is_broadcast"), [(10, True), (1_000, False)])
def test_broadcasts_only_below_size_threshold(spark, rows, is_broadcast):
    with settings(spark, {"spark.tallyloom.broadcastBytes": "1000"}):
        joined_df = spark.range(5).join(broadcast_if_small(spark.range(rows)), "id")
        assert ("Broadcast" in get_physical_plan(joined_df)) == is_broadcast


def test_stream_session_inherits_config_without_modifying_parent(spark):
    provider_key = "spark.sql.streaming.stateStore.providerClass"
    with settings(spark, {"spark.sql.shuffle.partitions": "3"}):
        streaming_spark = stream_session(spark)
    assert "RocksDB" in streaming_spark.conf.get(
        provider_key
    ) and "RocksDB" not in spark.conf.get(provider_key)
    assert streaming_spark.conf.get("spark.sql.shuffle.partitions") == "3"


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, lambda: "second") == [
        3,
        "second",
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
