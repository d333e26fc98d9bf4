from types import SimpleNamespace

import pytest

from casetide.workspace import new_scratch_path, get_shared_folder


def session(master, checkpoint_dir):
    """Stub a SparkSession for checkpoint directory selection, since tests can't start a cluster."""
    recorded_dirs = []
    context = SimpleNamespace(
        master=master,
        getCheckpointDir=lambda: None,
        setCheckpointDir=recorded_dirs.append,
        chosen=recorded_dirs,
    )
    return SimpleNamespace(
        sparkContext=context, conf={"spark.checkpoint.dir": checkpoint_dir}
    )


def test_scratch_path_uses_configured_checkpoint_dir():
    cluster_session = session("yarn", "hdfs:///shared/")
    assert new_scratch_path(cluster_session, "report").startswith(
        "hdfs:///shared/report-"
    )
    assert cluster_session.sparkContext.chosen == ["hdfs:///shared/"]
    assert new_scratch_path(cluster_session, "report") != new_scratch_path(
        cluster_session, "report"
    )


def test_cluster_without_checkpoint_dir_raises():
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(session("yarn", None))
