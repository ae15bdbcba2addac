"""Helpers for running Arrow UDFs on executors that may not have this package installed."""

from collections.abc import Callable, Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.shipping import ship_library

Batches = Iterable[pa.RecordBatch]

# Sending a batch to a Python worker creates several copies, all of them in off-heap memory.
BATCH_BYTES_CONFIG_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
DEFAULT_BATCH_BYTES = 4_000_000


def map_batches(
    df: DataFrame, func: Callable[[Batches], Iterator[pa.RecordBatch]], schema: str
) -> DataFrame:
    """Apply a function to the Arrow batches of each partition."""
    _prepare_session(df.sparkSession)
    return df.mapInArrow(func, schema)


def map_values(
    column: Column | str, func: Callable[[pa.Array], pa.Array], return_type: str
) -> Column:
    """Apply a function to a column as an Arrow UDF. The other columns stay in the JVM."""
    _prepare_session(SparkSession.active())
    return F.arrow_udf(func, return_type)(column)


def _prepare_session(spark: SparkSession) -> None:
    """Ship the package to executors and set the Arrow batch byte limit if it is not configured."""
    ship_library(spark)
    if spark.conf.get(BATCH_BYTES_CONFIG_KEY, None) is None:
        spark.conf.set(BATCH_BYTES_CONFIG_KEY, DEFAULT_BATCH_BYTES)
