"""Where jobs write their tables, by the session's settings (stand-ins for sessions, made up for the test)."""

from types import SimpleNamespace

import pytest

from margenta.session import shared_root


def _session(**settings):
    conf = {key.replace("__", "."): value for key, value in settings.items()}
    context = SimpleNamespace(getCheckpointDir=lambda: None)
    return SimpleNamespace(conf=SimpleNamespace(get=lambda key, default=None: conf.get(key, default)), sparkContext=context)


def test_tables_go_to_the_checkpoint_folder():
    assert shared_root(_session(spark__master="spark://host:7077", spark__checkpoint__dir="hdfs:/shared/")) == "hdfs:/shared"


def test_only_local_sessions_fall_back_to_the_warehouse():
    warehouse = {"spark__sql__warehouse__dir": "file:/warehouse"}
    assert shared_root(_session(spark__master="local[4]", **warehouse)) == "file:/warehouse"
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        shared_root(_session(spark__master="spark://host:7077", **warehouse))
