"""The work folder comes from the session; only local sessions without one get their own."""

import pytest

from tickerlens import session


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, master, app):
        self.master, self.applicationId = master, app


class _Session:
    def __init__(self, value, master, app="app-test"):
        self.conf, self.sparkContext = _Conf(value), _Context(master, app)


def test_setting_wins():
    assert session.work_root(_Session("hdfs://nn/work/", "yarn")) == "hdfs://nn/work"


def test_cluster_without_setting_is_refused():
    with pytest.raises(RuntimeError):
        session.work_root(_Session(None, "yarn"))


def test_local_without_setting_keeps_one_folder():
    stub = _Session(None, "local[2]", app="app-local-stub")
    first = session.work_root(stub)
    assert first == session.work_root(stub) and "tickerlens-" in first
