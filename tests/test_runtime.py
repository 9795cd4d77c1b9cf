"""Tests for scratch directories and failure handling in concurrent jobs."""

import atexit
from functools import partial
from pathlib import Path
from types import SimpleNamespace

import pytest

from starmart.runtime import (
    CHECKPOINT_SETTING,
    run_concurrently,
    new_scratch_path,
    get_shared_dir,
)


def session_stub(master: str, conf: dict) -> SimpleNamespace:
    checkpoint_dirs = []
    spark_context = SimpleNamespace(
        master=master,
        setCheckpointDir=checkpoint_dirs.append,
        getCheckpointDir=lambda: next(iter(checkpoint_dirs), None),
    )
    return SimpleNamespace(conf=conf, sparkContext=spark_context)


def test_scratch_paths_are_unique_and_under_configured_dir():
    spark = session_stub("yarn", {CHECKPOINT_SETTING: "hdfs:///shared/"})
    first_path = new_scratch_path(spark, "x")
    second_path = new_scratch_path(spark, "x")
    assert first_path != second_path
    assert first_path.startswith("hdfs:///shared/x-")
    assert spark.sparkContext.getCheckpointDir() == "hdfs:///shared/"


def test_shared_dir_is_required_outside_local_mode():
    assert "starmart-" in new_scratch_path(session_stub("local[2]", {}), "x")
    with pytest.raises(ValueError, match=CHECKPOINT_SETTING):
        new_scratch_path(session_stub("yarn", {}), "x")


def test_exit_cleanup_removes_temp_dir_and_keeps_configured_dir(monkeypatch, tmp_path):
    exit_hooks = []
    monkeypatch.setattr(
        atexit, "register", lambda *a, **kw: exit_hooks.append(partial(*a, **kw))
    )
    temp_dir = Path(get_shared_dir(session_stub("local[2]", {})))
    get_shared_dir(session_stub("local[2]", {CHECKPOINT_SETTING: str(tmp_path)}))
    (temp_dir / "checkpoint").touch()
    for hook in exit_hooks:
        hook()
    assert not temp_dir.exists()
    assert tmp_path.exists()


def test_failed_job_does_not_cancel_other_jobs(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda n: results.append(30 // n), range(30))
    assert len(results) == 29
