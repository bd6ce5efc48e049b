"""Tests for intermediate result directories and temporary session settings."""

from pathlib import Path
from unittest.mock import Mock

import pytest

from gaugeflow.session import new_run_folder, get_shared_dir, temporary_settings


def session(master, checkpoint_dir=None):
    spark = Mock()
    spark.conf.get.return_value = checkpoint_dir
    spark.sparkContext.master = master
    spark.sparkContext.getCheckpointDir.return_value = None
    return spark


def test_each_run_gets_unique_folder_under_checkpoint_dir():
    spark = session("yarn", "hdfs://cluster/shared/")
    first = new_run_folder(spark, "job")
    second = new_run_folder(spark, "job")
    assert first != second and first.startswith("hdfs://cluster/shared/job-")


def test_cluster_session_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session("yarn"))


def test_local_session_falls_back_to_local_checkpoint_dir():
    spark = session("local[2]")
    shared_dir = get_shared_dir(spark)
    assert Path(shared_dir).is_dir()
    spark.sparkContext.setCheckpointDir.assert_called_once_with(shared_dir)


def test_temporary_settings_are_reverted_after_exception(spark):
    with pytest.raises(KeyError), temporary_settings(
        spark, {"spark.sql.shuffle.partitions": 3}
    ):
        raise KeyError
    assert spark.conf.get("spark.sql.shuffle.partitions") == "8"
