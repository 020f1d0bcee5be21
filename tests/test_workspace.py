"""Tests for checkpoint directory resolution and temporary data cleanup."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from hazecast.sources import filesystem, workspace


def make_fake_session(master: str, conf: dict):
    spark_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    return SimpleNamespace(sparkContext=spark_context, conf=conf)


def test_cluster_uses_configured_checkpoint_dir():
    spark = make_fake_session("yarn", {"spark.checkpoint.dir": "hdfs:///shared/"})
    assert workspace.get_checkpoint_folder(spark) == "hdfs:///shared"


@pytest.mark.parametrize(
    "master", ["yarn", "spark://head:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_without_checkpoint_dir_raises(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_checkpoint_folder(make_fake_session(master, {}))


def test_materialized_writes_to_checkpoint_dir_and_cleans_up_on_exit(spark):
    with workspace.materialized(spark.range(5), "numbers") as df:
        data_file = Path(urlparse(df.inputFiles()[0]).path)
        assert data_file.is_relative_to(
            urlparse(workspace.get_checkpoint_folder(spark)).path
        )
        assert df.count() == 5
    assert not data_file.exists()


def test_externally_created_dir_is_not_removed(spark, tmp_path):
    filesystem.remove_temporary_folder(spark, str(tmp_path))
    assert tmp_path.exists()
    with pytest.raises(FileExistsError):
        filesystem.make_temporary_folder(spark, str(tmp_path))
