from types import SimpleNamespace

import pytest

from cohortwatch.errors import CohortWatchError
from cohortwatch.execution import map_concurrently
from cohortwatch.session import new_scratch_path


def mock_cluster_session(conf):
    """Return a mock cluster session and a list recording the checkpoint directories set on it."""
    checkpoint_dirs = []
    context = SimpleNamespace(
        master="yarn",
        getCheckpointDir=lambda: None,
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(conf=conf, sparkContext=context), checkpoint_dirs


def test_scratch_paths_are_under_shared_checkpoint_dir():
    session, checkpoint_dirs = mock_cluster_session(
        {"spark.checkpoint.dir": "hdfs:///shared/"}
    )
    first_path = new_scratch_path(session, "job")
    second_path = new_scratch_path(session, "job")
    assert first_path.startswith("hdfs:///shared/job-") and first_path != second_path
    assert checkpoint_dirs[0] == "hdfs:///shared/"


def test_cluster_session_does_not_fall_back_to_local_dir():
    session, _ = mock_cluster_session({})
    with pytest.raises(CohortWatchError, match="spark.checkpoint.dir"):
        new_scratch_path(session, "job")


def test_map_concurrently_preserves_order_and_local_properties(spark):
    context = spark.sparkContext
    context.setLocalProperty("team", "advisers")
    actual = map_concurrently(
        spark, lambda n: (n, context.getLocalProperty("team")), range(20)
    )
    context.setLocalProperty("team", None)
    assert actual == [(n, "advisers") for n in range(20)]
