"""Where intermediate tables go: never a machine-local folder on a cluster."""

import pytest

from wardhouse.operators.materialize import shared_dir


class _Conf:
    def __init__(self, values):
        self.values = values

    def get(self, key, default=None):
        return self.values.get(key, default)


class _Context:
    def __init__(self, master, checkpoint=None, conf=None):
        self.master = master
        self.checkpoint = checkpoint
        self.conf = _Conf(conf or {})

    def getCheckpointDir(self):
        return self.checkpoint

    def getConf(self):
        return self.conf

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    def __init__(self, context):
        self.sparkContext = context


def test_cluster_without_a_shared_folder_refuses():
    with pytest.raises(RuntimeError):
        shared_dir(_Session(_Context("yarn")))


def test_cluster_uses_the_configured_folder():
    ctx = _Context("yarn", conf={"spark.checkpoint.dir": "hdfs://shared/checkpoints"})
    assert shared_dir(_Session(ctx)) == "hdfs://shared/checkpoints"


def test_existing_checkpoint_folder_wins():
    assert shared_dir(_Session(_Context("yarn", checkpoint="s3://bucket/ckpt"))) == "s3://bucket/ckpt"


def test_local_session_gets_a_private_folder():
    ctx = _Context("local[2]")
    path = shared_dir(_Session(ctx))
    assert path and ctx.getCheckpointDir() == path
