import pytest

from ravelin.session import scratch_root


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, current=None):
        self.master, self.current, self.set_to = master, current, None

    def getCheckpointDir(self):
        return self.current

    def setCheckpointDir(self, path):
        self.set_to = path
        self.current = f"file:{path}/x"


class _Session:
    def __init__(self, master, conf_value=None, current=None):
        self.sparkContext = _Context(master, current)
        self.conf = _Conf(conf_value)


def test_cluster_session_without_checkpoint_dir_refuses():
    with pytest.raises(RuntimeError):
        scratch_root(_Session("yarn"))


def test_setting_is_read_from_the_session():
    s = _Session("yarn", conf_value="hdfs:///shared/ckpt")
    assert scratch_root(s) == "file:hdfs:///shared/ckpt/x"
    assert s.sparkContext.set_to == "hdfs:///shared/ckpt"


def test_existing_checkpoint_dir_wins():
    assert scratch_root(_Session("yarn", current="hdfs:///a/b")) == "hdfs:///a/b"


def test_local_session_gets_a_temporary_folder():
    s = _Session("local[2]")
    assert scratch_root(s).startswith("file:") and s.sparkContext.set_to
