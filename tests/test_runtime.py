"""Test the shared checkpoint directory, size-limited collects and concurrent actions."""

from unittest.mock import Mock

import pytest

from needscope.runtime import (
    checkpoint_to_shared_dir,
    collect_small,
    run_concurrently,
    get_shared_dir,
    staged,
)


def session_without_a_shared_folder(master):
    session = Mock()
    session.conf.get.return_value = None
    session.sparkContext.getCheckpointDir.return_value = None
    session.sparkContext.master = master
    return session


def test_intermediate_results_use_configured_checkpoint_dir(spark):
    shared_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        shared_dir in path for path in staged(spark.range(3), "numbers").inputFiles()
    )
    assert (
        "ReliableCheckpointRDD"
        in checkpoint_to_shared_dir(spark.range(3)).rdd.toDebugString().decode()
    )
    assert shared_dir in spark.sparkContext.getCheckpointDir()


@pytest.mark.parametrize(
    "master", ["yarn", "spark://master:7077", "local-cluster[2,1,1024]"]
)
def test_cluster_requires_checkpoint_dir(master):
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_dir(session_without_a_shared_folder(master))


def test_local_mode_falls_back_to_temp_dir():
    session = session_without_a_shared_folder("local[2]")
    get_shared_dir(session)
    session.sparkContext.setCheckpointDir.assert_called_once()


def test_oversized_collect_raises_instead_of_truncating(spark):
    assert len(collect_small(spark.range(5), limit=5)) == 5
    with pytest.raises(ValueError, match="at most 5 rows"):
        collect_small(spark.range(6), limit=5)


def test_concurrent_actions_preserve_result_order_and_propagate_errors(spark):
    assert run_concurrently(
        spark, [spark.range(size).count for size in (300, 2, 10)]
    ) == [300, 2, 10]
    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, [spark.range(1).count, lambda: 1 / 0])
