"""The work folder: shared checkpoint folder when set, private folder only in local mode."""

import pytest

from snapline import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master):
        self.master = master
        self.applicationId = f"app-{master}"
        self.checkpoint = None

    def getCheckpointDir(self):
        return self.checkpoint

    def setCheckpointDir(self, path):
        self.checkpoint = path


class _Session:
    """A stand-in exposing only what work_dir reads."""

    def __init__(self, value, master):
        self.conf = _Conf(value)
        self.sparkContext = _Context(master)


def test_shared_folder_is_used():
    a = session.work_dir(_Session("/shared/ckpt", "yarn"), "raw")
    b = session.work_dir(_Session("/shared/ckpt", "yarn"), "raw")
    assert a.startswith("/shared/ckpt/raw-") and a != b


def test_local_session_without_folder_gets_one_private_base():
    s = _Session(None, "local[2]")
    a, b = session.work_dir(s, "x"), session.work_dir(s, "y")
    assert a.rsplit("/", 1)[0] == b.rsplit("/", 1)[0]
    assert s.sparkContext.checkpoint is not None


def test_cluster_session_without_folder_is_refused():
    with pytest.raises(RuntimeError):
        session.work_dir(_Session(None, "yarn"), "x")
