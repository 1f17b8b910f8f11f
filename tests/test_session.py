import threading
from pathlib import Path
from types import SimpleNamespace

import pytest

from airtide.session import (
    run_staged_steps,
    input_bytes,
    new_work_folder,
    run_concurrently,
    stage,
)


def test_stage_writes_to_checkpoint_dir(spark):
    staged_df = stage(spark.range(0, 1_000, 1, 1))
    (path,) = staged_df.inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in path
    assert (
        input_bytes(staged_df.union(staged_df).filter("id = 1"))
        == 2 * input_bytes(staged_df)
        > 0
    )


def test_staged_steps_keep_only_final_output(spark):
    checkpoint_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    paths_before = set(checkpoint_dir.iterdir())
    result_df = run_staged_steps(
        spark.range(3), [lambda df: stage(df).selectExpr("2 * id AS id")] * 3
    )
    assert sorted(row.id for row in result_df.collect()) == [0, 8, 16]
    assert len(set(checkpoint_dir.iterdir()) - paths_before) == 1


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        new_work_folder(SimpleNamespace(sparkContext=context, conf={}), "anything")


def test_actions_run_concurrently_and_finish_before_error_propagates(spark):
    start_barrier = threading.Barrier(2, timeout=30)
    results = []

    def fail():
        start_barrier.wait()
        raise ValueError("made up for the test")

    def count_rows():
        start_barrier.wait()
        results.append(spark.range(5).count())

    with pytest.raises(ValueError):
        run_concurrently(spark, fail, count_rows)
    assert results == [5]
