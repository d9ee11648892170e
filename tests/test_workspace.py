from pathlib import Path
from types import SimpleNamespace

import pytest

from tradewatch import workspace
from tradewatch.sources import storage


def make_fake_session(master, shared_dir=None):
    checkpoint_dirs = [None]
    context = SimpleNamespace(
        master=master,
        applicationId="app-1",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    return SimpleNamespace(
        sparkContext=context, conf={workspace.SHARED_DIR_CONFIG_KEY: shared_dir}
    )


def test_intermediate_results_are_written_to_shared_dir(spark):
    shared_dir = spark.conf.get(workspace.SHARED_DIR_CONFIG_KEY)
    assert all(
        shared_dir in file
        for file in workspace.materialize(spark.range(3)).inputFiles()
    )
    cluster_session = make_fake_session("yarn", "hdfs://lake/work/")
    assert workspace.generate_run_subdir_path(cluster_session, "scores").startswith(
        "hdfs://lake/work/"
    )


def test_shared_dir_is_required_except_in_local_mode():
    local_session = make_fake_session("local[2]")
    assert workspace.get_shared_dir(local_session) == workspace.get_shared_dir(
        local_session
    )
    with pytest.raises(RuntimeError, match=workspace.SHARED_DIR_CONFIG_KEY):
        workspace.get_shared_dir(make_fake_session("yarn"))


def test_cleanup_removes_only_results_created_inside_the_context(spark):
    existing_df = workspace.materialize(spark.range(3))
    paths_before = set(Path(workspace.get_run_dir(spark)).iterdir())
    with workspace.reclaiming(spark):
        assert workspace.materialize(existing_df).count() == 3
    assert (
        set(Path(workspace.get_run_dir(spark)).iterdir()) == paths_before
        and existing_df.count() == 3
    )


def test_finds_next_sequence_number_without_directory_listing(spark, tmp_path):
    for count in range(10):
        assert (
            storage.find_next_sequence_number(
                spark, lambda number: f"{tmp_path}/{number}"
            )
            == count
        )
        (tmp_path / str(count)).touch()
