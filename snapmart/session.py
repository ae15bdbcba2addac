"""Spark session setup, the shared directory, and the configurable limits used by operators."""

import tempfile
import threading
import uuid
from collections.abc import Callable, Iterator, Mapping
from concurrent.futures import FIRST_EXCEPTION, ThreadPoolExecutor, wait
from contextlib import contextmanager
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import SparkSession

from snapmart.errors import SnapmartError

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
MAX_RECORDS_PER_FILE_KEY = "spark.sql.files.maxRecordsPerFile"
BROADCAST_BYTES_KEY = "spark.snapmart.broadcastBytes"
ROUTING_BYTES_KEY = "spark.snapmart.routingBytes"
TASK_ROWS_KEY = "spark.snapmart.taskRows"

DEFAULT_BROADCAST_BYTES = 64 * 1024 * 1024
DEFAULT_ROUTING_BYTES = 512 * 1024 * 1024
DEFAULT_TASK_ROWS = 200_000

RECOMMENDED_SETTINGS = {
    "spark.ui.enabled": "false",
    "spark.sql.session.timeZone": "UTC",
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    # A warehouse run generates more classes than the default codegen cache size of 100.
    "spark.sql.codegen.cache.maxEntries": "2000",
    # Recording the call site of every column expression triples the time to build a plan.
    "spark.python.sql.dataFrameDebugging.enabled": "false",
}

_shared_dir_lock = threading.Lock()


def build_session(
    master: str | None = None, settings: Mapping[str, str] | None = None
) -> SparkSession:
    """Get or create a session with the recommended settings. Jobs also run in any other session."""
    builder = SparkSession.builder.appName("snapmart")
    if master:
        builder = builder.master(master)
    return builder.config(
        map={**RECOMMENDED_SETTINGS, **(settings or {})}
    ).getOrCreate()


@contextmanager
def default_settings(
    spark: SparkSession, settings: Mapping[str, str]
) -> Iterator[None]:
    """Temporarily apply the settings that are not already set in the session."""
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def get_broadcast_limit(spark: SparkSession) -> int:
    """Return the maximum measured size, in bytes, for broadcasting a materialized DataFrame."""
    return int(spark.conf.get(BROADCAST_BYTES_KEY, str(DEFAULT_BROADCAST_BYTES)))


def get_routing_limit(spark: SparkSession) -> int:
    """Return the maximum size, in bytes, for broadcasting a Bloom filter or a list of file splits.

    This is higher than the broadcast limit because these broadcasts avoid shuffling entire tables.
    """
    return int(spark.conf.get(ROUTING_BYTES_KEY, str(DEFAULT_ROUTING_BYTES)))


def get_task_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per group in a single task. Operators split larger groups."""
    return int(spark.conf.get(TASK_ROWS_KEY, str(DEFAULT_TASK_ROWS)))


def get_file_row_limit(spark: SparkSession) -> int:
    """Return the maximum rows per non-splittable file, or 0 if the session disables the limit."""
    return int(spark.conf.get(MAX_RECORDS_PER_FILE_KEY, str(get_task_row_limit(spark))))


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def ensure_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, set up for ``DataFrame.checkpoint``.

    It must be configured on a cluster. Only local mode falls back to a temporary directory.
    """
    sc = spark.sparkContext
    with _shared_dir_lock:
        checkpoint_dir = sc.getCheckpointDir()
        shared_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or checkpoint_dir
        if not shared_dir:
            if sc.master.partition("[")[0] != "local":
                raise SnapmartError(
                    f"Set {CHECKPOINT_DIR_KEY} to a folder that all executors share."
                )
            shared_dir = tempfile.mkdtemp(prefix="snapmart-")
        if not checkpoint_dir:
            sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def make_unique_path(spark: SparkSession, prefix: str, below: str | None = None) -> str:
    """Return a unique path under ``below``, or under the shared directory by default."""
    return (
        f"{below or ensure_shared_dir(spark) + '/snapmart'}/{prefix}-{uuid.uuid4().hex}"
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order.

    This lets small jobs use capacity that large ones leave idle. The first error cancels the other
    actions and is raised only after all have finished, so the caller can clean up safely.
    """
    sc = spark.sparkContext
    job_tag = f"snapmart-{uuid.uuid4().hex}"

    def run(action: Callable[[], Any]) -> Any:
        sc.addJobTag(job_tag)
        return action()

    with ThreadPoolExecutor(max_workers=len(actions)) as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(run), action)
            for action in actions
        ]
        done, pending = wait(futures, return_when=FIRST_EXCEPTION)
        while pending:
            sc.cancelJobsWithTag(job_tag)
            pending = wait(pending, timeout=1).not_done
    for future in done:
        if error := future.exception():
            raise error
    return [future.result() for future in futures]
