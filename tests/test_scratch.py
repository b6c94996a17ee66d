"""Tests for the storage location and cleanup of materialized intermediate results."""

from pathlib import Path
from types import SimpleNamespace
from unittest.mock import Mock
from urllib.parse import urlparse

import pytest

from skyledger.scratch import Workspace, materialize, materialized, get_shared_root


def mock_session_without_scratch_dir(master):
    spark_context = Mock(master=master, **{"getCheckpointDir.return_value": None})
    return SimpleNamespace(conf={}, sparkContext=spark_context)


def get_local_input_files(df):
    return [Path(urlparse(file).path) for file in df.inputFiles()]


def test_materialize_writes_under_shared_root(spark):
    root = Path(urlparse(get_shared_root(spark)).path)
    files = get_local_input_files(materialize(spark.range(3)))
    assert files and all(root in file.parents for file in files)


def test_materialized_context_deletes_only_its_own_directory(spark):
    retained_df = materialize(spark.range(3))
    with materialized(spark.range(5)) as df:
        assert df.count() == 5
        files = get_local_input_files(df)
    assert not any(file.parent.exists() for file in files)
    assert retained_df.count() == 3


def test_workspace_deletes_all_but_retained_results(spark):
    with Workspace() as workspace:
        first_df = workspace.store(spark.range(5))
        other_df = workspace.store(spark.range(1))
        superseded_files = get_local_input_files(first_df)
        other_files = get_local_input_files(other_df)
        result_df = workspace.keep(
            workspace.store(first_df.filter("id > 2"), replacing=first_df)
        )
        assert not any(map(Path.exists, superseded_files)) and all(
            map(Path.exists, other_files)
        )
    assert not any(map(Path.exists, other_files)) and result_df.count() == 2


def test_cluster_requires_checkpoint_dir():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_root(mock_session_without_scratch_dir("yarn"))


def test_local_mode_sets_default_checkpoint_dir():
    session = mock_session_without_scratch_dir("local[2]")
    get_shared_root(session)
    session.sparkContext.setCheckpointDir.assert_called_once()
