"""The shared work folder: taken from the session, never a local temporary folder on a cluster."""

from __future__ import annotations

import pytest

from shelterlens import session
from shelterlens.session import new_run_dir, work_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    """A stand-in for a cluster's context with no checkpoint folder set."""

    master = "yarn"
    applicationId = "app-test"

    def __init__(self, conf_value=None):
        self._dir = None
        self._conf = _Conf(conf_value)

    def getCheckpointDir(self):
        return self._dir

    def getConf(self):
        return self._conf

    def setCheckpointDir(self, d):
        self._dir = d


class _Session:
    def __init__(self, conf_value=None):
        self.sparkContext = _Context(conf_value)


def test_cluster_without_checkpoint_folder_is_an_error():
    with pytest.raises(RuntimeError):
        work_dir(_Session())


def test_checkpoint_setting_is_used_on_a_cluster():
    assert work_dir(_Session("hdfs://shared/checkpoints")) == "hdfs://shared/checkpoints"


def test_run_folders_are_fresh_and_under_the_work_folder(spark):
    a, b = new_run_dir(spark, "job"), new_run_dir(spark, "job")
    assert a != b and a.startswith(work_dir(spark))


def test_small_tasks_divide_scans_and_restore_the_settings(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(session, "SCAN_BYTES", "1000")
    path = str(tmp_path / "rows")
    spark.range(0, 50000, 1, 8).write.parquet(path)
    keys = ["spark.sql.files.maxPartitionBytes", "spark.sql.adaptive.coalescePartitions.initialPartitionNum"]
    before = [spark.conf.get(k, None) for k in keys]
    usual = spark.read.parquet(path).rdd.getNumPartitions()
    with session.small_tasks(spark):
        assert spark.read.parquet(path).rdd.getNumPartitions() > usual
    assert [spark.conf.get(k, None) for k in keys] == before


def test_key_filter_works_before_the_shuffle_and_leaves_the_settings(spark):
    root = session.new_run_dir(spark, "test_key_filter")
    spark.range(5000).selectExpr("id as k", "repeat('x', 20) as text").write.parquet(f"{root}/rows")
    spark.range(0, 5000, 100).selectExpr("id as k", "1 as n").write.parquet(f"{root}/keys")
    rows, keys = spark.read.parquet(f"{root}/rows"), spark.read.parquet(f"{root}/keys")
    before = spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.expectedNumItems")
    with session.settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "-1"}), session.key_filter(spark, 50):
        joined = rows.join(keys.where("n > 0"), "k", "left_semi")
        assert "might_contain" in joined._jdf.queryExecution().toString()
        assert joined.count() == 50
    assert spark.conf.get("spark.sql.optimizer.runtime.bloomFilter.expectedNumItems") == before
