"""Tests for the shared folder, scratch storage and concurrent job execution."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from bouncebook.runtime import files
from bouncebook.runtime.concurrent import run_concurrently
from bouncebook.runtime.scratch import (
    CHECKPOINT_DIR,
    materialize,
    scratch_scope,
    shared_folder,
)


def make_cluster_session_stub(conf: dict[str, str]) -> SimpleNamespace:
    """Build a minimal cluster SparkSession stub that can get and set a checkpoint directory."""
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(sparkContext=context, conf=conf)


def test_shared_folder_requires_configured_checkpoint_dir_on_cluster():
    assert (
        shared_folder(make_cluster_session_stub({CHECKPOINT_DIR: "hdfs:///shared"}))
        == "hdfs:///shared"
    )
    with pytest.raises(ValueError, match=CHECKPOINT_DIR):
        shared_folder(make_cluster_session_stub({}))


def test_shared_folder_is_reused_across_sessions(spark):
    assert shared_folder(spark) == shared_folder(spark.newSession())


def test_scratch_scope_cleans_up_only_its_own_tables(spark):
    def write_scratch_file() -> Path:
        return Path(urlparse(materialize(spark.range(1)).inputFiles()[0]).path)

    existing_file = write_scratch_file()
    with scratch_scope(spark):
        scoped_files = [
            write_scratch_file(),
            *run_concurrently(spark, write_scratch_file),
        ]
        assert all(file.exists() for file in scoped_files)
    assert not any(file.exists() for file in scoped_files)
    assert existing_file.exists() and write_scratch_file().exists()


def test_temporary_subfolder_cleanup_preserves_existing_contents(spark, tmp_path):
    (tmp_path / "earlier").mkdir()
    with files.temporary_subfolder(spark, str(tmp_path)) as folder:
        assert Path(folder).is_dir()
    assert [child.name for child in tmp_path.iterdir()] == ["earlier"]


def test_run_concurrently_preserves_result_order_and_propagates_exceptions(spark):
    assert run_concurrently(spark, spark.range(3).count, spark.range(1).count) == [3, 1]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, spark.range(3).count, lambda: 1 / 0)
