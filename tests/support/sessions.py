"""Test helpers for configuring Spark sessions and inspecting query plans."""

import io
import re
from contextlib import redirect_stdout

from pyspark.sql import DataFrame, SparkSession

from snapmart.session import BROADCAST_BYTES_KEY, TASK_ROWS_KEY


def create_session_with(
    spark: SparkSession, settings: dict[str, object]
) -> SparkSession:
    """Create a new session on the same SparkContext with the given config overrides."""
    session = spark.newSession()
    for key, value in settings.items():
        session.conf.set(key, str(value))
    return session


def cramped(spark: SparkSession) -> SparkSession:
    """Create a session that treats small inputs as large: broadcasts are off and groups are split."""
    return create_session_with(
        spark,
        {
            BROADCAST_BYTES_KEY: 0,
            TASK_ROWS_KEY: 8,
            "spark.sql.autoBroadcastJoinThreshold": -1,
            "spark.sql.shuffle.partitions": 3,
            "spark.sql.session.timeZone": "America/Los_Angeles",
        },
    )


def get_physical_plan(df: DataFrame) -> str:
    """Return the formatted physical plan as a string."""
    with redirect_stdout(io.StringIO()) as output:
        df.explain("formatted")
    return output.getvalue()


def count_shuffled_rows(df: DataFrame) -> float:
    """Execute the query and sum the row counts of the shuffle stages in its final plan."""
    df.collect()
    return sum(
        map(
            float,
            re.findall(r"ShuffleQueryStage.*rowCount=([^)]+)", get_physical_plan(df)),
        )
    )
