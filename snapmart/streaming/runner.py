"""Write a stream to a warehouse with exactly-once semantics.

Each micro-batch is published as one release, which also records the batch ID. On restart, Spark
replays the last batch from its checkpoint, and the ID shows whether it was already published.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from snapmart.errors import MissingInputError
from snapmart.files import FileSystem
from snapmart.session import default_settings
from snapmart.sources.warehouse import DraftRelease, Release, Warehouse

# Process a backlog in micro-batches of about this size to limit the work lost on failure.
MAX_BYTES_PER_BATCH = 64 * 1024**3

# Late data must not be dropped, so state never expires. Store it in RocksDB rather than on the
# heap, checkpoint only each batch's changes, and disable row count tracking to save lookups.
_STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


@dataclass(frozen=True)
class StreamProgress:
    last_batch: int


def run_stream(
    name: str,
    stream_df: DataFrame,
    warehouse: Warehouse,
    apply_batch: Callable[[DraftRelease, DataFrame], object],
    every: str | None = None,
) -> Release:
    """Process each micro-batch with ``apply_batch``, publish it, and return the final release."""

    def publish_batch(batch_df: DataFrame, batch_id: int) -> None:
        progress = warehouse.current().reports.get(name)
        if progress and StreamProgress(**progress).last_batch >= batch_id:
            # Already published, but the batch must still be consumed to update the state store.
            batch_df.write.format("noop").mode("append").save()
            return
        with warehouse.draft() as draft:
            apply_batch(draft, batch_df)
            draft.report(name, StreamProgress(batch_id))

    checkpoint = f"{warehouse.root}/streams/{name}"
    has_run = name in warehouse.current().reports
    if has_run and not FileSystem(warehouse.spark, checkpoint).exists(checkpoint):
        # Batch IDs would restart at 0, so new batches would be skipped as already published.
        raise MissingInputError(
            f"{name} cannot resume without its checkpoint {checkpoint}."
        )

    writer = (
        stream_df.writeStream.outputMode("update")
        .foreachBatch(publish_batch)
        .option("checkpointLocation", checkpoint)
        .trigger(**({"processingTime": every} if every else {"availableNow": True}))
    )
    # A streaming query copies the session config when it starts.
    with default_settings(stream_df.sparkSession, _STATE_SETTINGS):
        query = writer.start()
    try:
        query.awaitTermination()
    finally:
        query.stop()
    return warehouse.current()
