"""The shared folder for written results comes from the session's settings."""

from __future__ import annotations

import pytest

from tallyho.session import fresh_path, shared_dir


class _Conf:
    def __init__(self, value):
        self.value = value

    def get(self, key, default=None):
        return self.value if key == "spark.checkpoint.dir" else default


class _Context:
    def __init__(self, folder):
        self.folder = folder

    def getCheckpointDir(self):
        return None

    def getConf(self):
        return _Conf(self.folder)


class _Session:
    def __init__(self, folder):
        self.sparkContext = _Context(folder)


def test_shared_dir_requires_a_setting():
    with pytest.raises(ValueError):
        shared_dir(_Session(None))


def test_shared_dir_reads_the_setting():
    assert shared_dir(_Session("hdfs:///shared/ck/")) == "hdfs:///shared/ck"


def test_fresh_paths_are_unique_under_the_shared_folder(spark):
    a, b = fresh_path(spark, "x"), fresh_path(spark, "x")
    assert a != b and a.startswith(shared_dir(spark) + "/x-")
