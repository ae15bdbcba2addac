"""Fault tolerance tests: results are unchanged by task retries or executor loss."""

from pyspark import TaskContext

from snapmart.jobs import dashboards
from snapmart.operators.sizing import materialize
from snapmart.plans import cleaning
from snapmart.sources.tables import read_raw
from tests.support.compare import assert_matches_statement
from tests.support.sessions import cramped


def fail_first_task_attempt(df):
    """Return the same rows, but fail each task's first attempt after it emits all its output."""

    def yield_then_fail(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise OSError("failed by the test")

    return df.mapInArrow(yield_then_fail, df.schema)


def simulate_executor_loss(spark):
    """Simulate executor loss by discarding shuffle output and cached partitions."""
    java_context = spark.sparkContext._jsc
    spark_env = java_context.sc().env()
    spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
    for cached_rdd in java_context.getPersistentRDDs().values():
        cached_rdd.unpersist(True)


def test_metrics_exclude_failed_task_attempts(spark):
    table = materialize(
        fail_first_task_attempt(spark.range(100, numPartitions=2)), total="sum(id)"
    )
    assert (table.rows, table.metrics["total"], table.frame.count()) == (100, 4950, 100)


def test_cleaning_is_unaffected_by_scan_retries(spark, awkward_dir):
    clean_df = cleaning.clean(fail_first_task_attempt(read_raw(spark, awkward_dir)))
    assert_matches_statement(clean_df, "clean_employees", awkward_dir)


def test_result_is_readable_after_executor_loss(spark, awkward_dir):
    positions_df = dashboards.pay_position_by_employee(cramped(spark), awkward_dir)
    positions_df.toArrow()
    simulate_executor_loss(spark)
    assert_matches_statement(positions_df, "pay_position_by_employee", awkward_dir)
