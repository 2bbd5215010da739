"""Tests for the shared checkpoint directory, temporary config overrides and concurrent actions."""

from types import SimpleNamespace

import pytest

from tillhouse.session import run_concurrently, materialize, settings, get_shared_folder
from tillhouse.streaming.dedup import start_resend_dedup


def make_fake_session(master: str, conf: dict[str, str]):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_uses_configured_checkpoint_dir():
    session = make_fake_session(
        "yarn", {"spark.checkpoint.dir": "hdfs://cluster/work/"}
    )
    assert get_shared_folder(session) == "hdfs://cluster/work"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://host:7077", "local-cluster[2,1,1024]"]
)
def test_shared_folder_requires_checkpoint_dir_on_cluster(master):
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        get_shared_folder(make_fake_session(master, {}))


def test_materialize_prevents_recomputation(spark):
    df = materialize(
        spark.range(3).selectExpr("reflect('java.util.UUID', 'randomUUID')")
    )
    assert df.collect() == df.collect()


def test_settings_are_restored_after_error(spark):
    overrides = {
        "spark.sql.shuffle.partitions": "99",
        "spark.tillhouse.hotKeyRows": "1",
    }
    original_values = [spark.conf.get(key, None) for key in overrides]
    with pytest.raises(KeyError), settings(spark, overrides):
        raise KeyError
    assert [spark.conf.get(key, None) for key in overrides] == original_values


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert run_concurrently(spark, [spark.range(n).count for n in (5, 0, 2)]) == [
        5,
        0,
        2,
    ]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])


def test_stream_does_not_modify_session_config(spark, feed, lake):
    original_conf = spark.conf.getAll
    start_resend_dedup(feed.deliver(), lake).awaitTermination()
    assert spark.conf.getAll == original_conf
