import time
from types import SimpleNamespace

import pytest

from snapmart.errors import SnapmartError
from snapmart.session import (
    CHECKPOINT_DIR_KEY,
    run_concurrently,
    make_unique_path,
    ensure_shared_dir,
)


def test_generated_paths_are_unique_and_under_checkpoint_dir(spark):
    first = make_unique_path(spark, "test")
    second = make_unique_path(spark, "test")
    assert first != second
    assert first.startswith(spark.conf.get(CHECKPOINT_DIR_KEY))


@pytest.mark.parametrize("master", ["yarn", "spark://example:7077"])
def test_cluster_does_not_fall_back_to_local_dir(master):
    context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
    with pytest.raises(SnapmartError, match=CHECKPOINT_DIR_KEY):
        ensure_shared_dir(SimpleNamespace(sparkContext=context, conf={}))


def test_run_concurrently_waits_for_all_steps_before_raising(spark):
    completed = []

    def slow_step():
        time.sleep(0.2)
        completed.append(True)

    with pytest.raises(ZeroDivisionError):
        run_concurrently(spark, lambda: 1 / 0, slow_step)
    assert completed


def test_run_concurrently_cancels_other_spark_jobs_on_error(spark):
    sleep_expr = "java_method('java.lang.Thread', 'sleep', 1L)"
    slow_df = spark.range(60_000, numPartitions=1).selectExpr(sleep_expr)
    start_time = time.monotonic()
    with pytest.raises(ZeroDivisionError):
        run_concurrently(
            spark, lambda: run_concurrently(spark, slow_df.collect), lambda: 1 / 0
        )
    assert time.monotonic() - start_time < 30
