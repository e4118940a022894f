"""Tests for staging intermediate results and running tasks concurrently."""

import time
from functools import partial
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from closebook.workspace import (
    SHARED_FOLDER_SETTING,
    get_shared_folder,
    run_concurrently,
    stage,
    stage_with_metrics,
)


def test_stage_writes_to_shared_folder(spark):
    files = stage(spark.range(3), "numbers").inputFiles()
    assert files and all(
        spark.conf.get(SHARED_FOLDER_SETTING) in path for path in files
    )


def test_stage_with_metrics_handles_empty_dataframe(spark):
    staged_df, metrics = stage_with_metrics(
        spark.range(3).where("false"), "nothing", rows=count("*"), last=F.max("id")
    )
    assert (staged_df.count(), metrics) == (0, {"rows": 0, "last": None})


def test_shared_folder_has_no_local_fallback_on_cluster():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match=SHARED_FOLDER_SETTING):
        get_shared_folder(SimpleNamespace(conf={}, sparkContext=context))


def test_failed_task_does_not_cancel_other_tasks(spark):
    results = []
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: 1 / 0, lambda: results.append(spark.range(5).count())
        )
    assert results == [5]


@pytest.mark.parametrize("outer", [1, 2, 6])
def test_nested_tasks_share_concurrency_limit(spark, outer):
    active_actions, active_counts = set(), []

    def run_action(*action_id):
        active_actions.add(action_id)
        time.sleep(0.2)
        active_counts.append(len(active_actions))
        active_actions.remove(action_id)
        return action_id

    def run_task(task_index):
        return run_concurrently(
            spark,
            *(
                partial(run_action, task_index, action_index)
                for action_index in range(6)
            )
        )

    results = run_concurrently(
        spark, *(partial(run_task, task_index) for task_index in range(outer))
    )
    assert results == [
        [(task_index, action_index) for action_index in range(6)]
        for task_index in range(outer)
    ]
    assert 1 < max(active_counts) <= 4
