"""Tests for small-file I/O, workspace and checkpoint directories, and task sizing."""

from types import SimpleNamespace

import pytest

from rowtide.cluster import get_checkpoint_dir, compute_num_tasks
from rowtide.files import HadoopPath, read_config_file
from rowtide.workspace import Workspace


def test_create_text_does_not_overwrite_existing_file(folder):
    (folder / "a.txt").create_text("größer")
    with pytest.raises(FileExistsError):
        (folder / "a.txt").create_text("other")
    assert folder.names() == ["a.txt"]
    assert (folder / "a.txt").read_text() == "größer"


def test_reads_manually_edited_config_file(spark, folder, tmp_path):
    (folder / "merge.sql").create_text("first")
    (tmp_path / "merge.sql").write_text("second")
    assert read_config_file(spark, (folder / "merge.sql").qualified()) == "second"


@pytest.mark.parametrize(
    ("given", "opened"),
    [("s3://b/x.sql", "s3a://b/x.sql"), ("hdfs://n/x.sql", "hdfs://n/x.sql")],
)
def test_reads_remote_config_file_via_hadoop_filesystem(
    spark, monkeypatch, given, opened
):
    monkeypatch.setattr(HadoopPath, "read_text", HadoopPath.__str__)
    assert read_config_file(spark, given) == opened


def test_workspace_removes_only_transient_directories(spark):
    with Workspace(spark, "test") as workspace:
        persistent_file = (workspace.root / "kept.txt").create_text("")
        transient_file = (workspace.transient("topic") / "gone.txt").create_text("")
    assert str(persistent_file).startswith(str(get_checkpoint_dir(spark)))
    assert (persistent_file.exists(), transient_file.exists()) == (True, False)


def test_cluster_requires_shared_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=r"spark\.checkpoint\.dir"):
        get_checkpoint_dir(SimpleNamespace(conf={}, sparkContext=spark_context))


@pytest.mark.parametrize(("rows", "tasks"), [(0, 1), (35, 3), (500, 8), (1_001, 11)])
def test_compute_num_tasks(rows, tasks):
    spark = SimpleNamespace(sparkContext=SimpleNamespace(defaultParallelism=8))
    assert compute_num_tasks(spark, rows, fewest_rows=10, most_rows=100) == tasks
