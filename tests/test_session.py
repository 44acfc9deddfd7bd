"""Tests for scratch paths, checkpointing and concurrent actions."""

from pathlib import Path
from types import SimpleNamespace
from urllib.parse import urlparse

import pytest

from spokehouse.session import (
    CheckpointManager,
    checkpoint,
    run_concurrently,
    materialized,
    new_scratch_path,
)
from tests.support import stop, collect_sorted_tuples


def test_scratch_path_is_under_checkpoint_dir(spark):
    assert new_scratch_path(spark).startswith(spark.sparkContext.getCheckpointDir())


def test_scratch_path_requires_checkpoint_dir_on_cluster():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(ValueError, match="spark.checkpoint.dir"):
        new_scratch_path(SimpleNamespace(sparkContext=spark_context, conf={}))


def test_checkpoint_is_unaffected_by_source_changes(spark, tmp_path):
    (tmp_path / "in.txt").write_text("before")
    checkpointed_df = checkpoint(spark.read.text(str(tmp_path)))
    (tmp_path / "in.txt").write_text("after!")
    assert collect_sorted_tuples(checkpointed_df) == [("before",)]


def test_materialized_cleans_up_on_failure(spark):
    with pytest.raises(InterruptedError), materialized(spark.range(3)) as df:
        assert collect_sorted_tuples(df) == [(0,), (1,), (2,)]
        checkpoint_dir = Path(urlparse(df.inputFiles()[0]).path).parent
        stop()
    assert checkpoint_dir.parent.exists() and not checkpoint_dir.exists()


def test_checkpoint_manager_deletes_checkpoints_on_replacement_and_exit(spark):
    with CheckpointManager() as manager:
        first_df = manager.keep(spark.range(3))
        second_df = manager.keep(
            first_df.selectExpr("id + 1 AS id"), replacing=first_df
        )
        checkpoint_dirs = [
            Path(urlparse(df.inputFiles()[0]).path).parent
            for df in (first_df, second_df)
        ]
        assert [path.exists() for path in checkpoint_dirs] == [False, True]
    assert not checkpoint_dirs[1].exists()


def test_run_concurrently_raises_after_other_actions_finish(spark):
    counts = []
    with pytest.raises(InterruptedError):
        run_concurrently(spark, stop, lambda: counts.append(spark.range(5).count()))
    assert counts == [5]
