"""Tests that Arrow batches passed to Python are bounded in bytes and preserve every row."""

import pyarrow as pa
import pytest

from snapmart.llm.tasks import BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES, map_batches
from tests.support.sessions import create_session_with


@pytest.mark.parametrize("settings", [{}, {BATCH_BYTES_CONFIG_KEY: 1_000_000}])
def test_batch_size_is_bounded_for_long_texts(spark, settings):
    def compute_batch_stats(batches):
        for batch in batches:
            yield pa.record_batch({"texts": [batch.num_rows], "size": [batch.nbytes]})

    df = create_session_with(spark, settings).range(300, numPartitions=1)
    df = df.selectExpr("concat(id, repeat('x', 100000)) AS text")
    batch_stats = map_batches(
        df, compute_batch_stats, "texts long, size long"
    ).collect()
    assert sum(stats.texts for stats in batch_stats) == 300
    max_bytes = settings.get(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)
    assert max(stats.size for stats in batch_stats) < max_bytes + 200_000
