"""Test scratch path resolution. Sessions are mocked because the checkpoint setting is fixed once Spark starts."""

import tempfile
from unittest.mock import Mock

import pytest

from keelwatch.operators.scratch import CHECKPOINT_SETTING, new_scratch_path


def session(master: str, settings: dict[str, str]) -> Mock:
    return Mock(
        conf=settings, sparkContext=Mock(master=master, getCheckpointDir=lambda: None)
    )


@pytest.mark.parametrize("master", ["yarn", "local[2]"])
def test_uses_configured_checkpoint_dir(master):
    spark = session(master, {CHECKPOINT_SETTING: "hdfs:///shared/"})
    assert new_scratch_path(spark, "trial").startswith("hdfs:///shared/trial-")
    spark.sparkContext.setCheckpointDir.assert_called_once_with("hdfs:///shared/")


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match=CHECKPOINT_SETTING):
        new_scratch_path(session("yarn", {}), "trial")


def test_local_mode_falls_back_to_temp_dir(tmp_path, monkeypatch):
    monkeypatch.setattr(tempfile, "tempdir", str(tmp_path))
    assert new_scratch_path(session("local[2]", {}), "trial").startswith(
        f"{tmp_path}/keelwatch-"
    )
