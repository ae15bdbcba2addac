"""Size statistics for computed tables, used to choose join and sort strategies.

Spark estimates an aggregate's size from its input. It treats a 40-row table of medians over 100 TB
as huge, and shuffles the 100 TB before runtime statistics are available. ``materialize`` computes
such a table once, checkpoints it to the shared directory so that it survives executor loss, and
measures it in the same job.
"""

from collections.abc import Mapping
from dataclasses import dataclass, replace
from typing import Any, Self

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, BinaryType, NumericType, StringType

from snapmart.session import (
    get_broadcast_limit,
    make_unique_path,
    ensure_shared_dir,
    get_shuffle_partitions,
    get_task_row_limit,
)

_BYTES_PER_VALUE = 16
_MAX_SIZE_ESTIMATE = 2**256


@dataclass(frozen=True)
class SizedFrame:
    """A DataFrame with measured upper bounds on its row count and variable-width column sizes.

    ``text_bytes`` covers strings, binary and numeric arrays. Other nested columns are not measured.
    """

    frame: DataFrame
    rows: int
    text_bytes: Mapping[str, int]
    metrics: Mapping[str, Any]

    @property
    def size(self) -> int:
        """Upper bound in bytes. A renamed variable-width column counts as all of ``text_bytes``."""
        total_text_bytes = sum(self.text_bytes.values())
        variable_bytes = sum(
            self.text_bytes.get(name, total_text_bytes)
            for name in _variable_width_columns(self.frame)
        )
        return variable_bytes + self.rows * len(self.frame.columns) * _BYTES_PER_VALUE

    @property
    def fits_broadcast(self) -> bool:
        return self.size <= get_broadcast_limit(self.frame.sparkSession)

    @property
    def fits_hash_join(self) -> bool:
        """Whether an average shuffle partition of the table is within the broadcast limit."""
        spark = self.frame.sparkSession
        return self.size <= get_broadcast_limit(spark) * get_shuffle_partitions(spark)

    @property
    def fits_task(self) -> bool:
        return (
            self.rows <= get_task_row_limit(self.frame.sparkSession)
            and self.fits_broadcast
        )

    def derive(self, frame: DataFrame) -> Self:
        """Propagate the size bounds to a filter, projection or aggregate of this table."""
        return replace(self, frame=frame)

    def where(self, condition: Column | str, row_count: int | None = None) -> Self:
        """Filter the table. If given, the measured ``row_count`` becomes the new row bound."""
        filtered = self.derive(self.frame.where(condition))
        return filtered if row_count is None else replace(filtered, rows=row_count)

    def select(self, *columns: Column | str) -> Self:
        return self.derive(self.frame.select(*columns))


def materialize(frame: DataFrame, **metrics: str) -> SizedFrame:
    """Compute, checkpoint and measure a table in one job, along with any extra SQL aggregates.

    A table that fits in one task is coalesced to a single partition, so downstream aggregations
    and windows need no shuffle.
    """
    ensure_shared_dir(frame.sparkSession)
    observation = Observation()
    checkpoint_df = _reset_oversized_estimate(
        frame.observe(observation, *_build_metric_columns(frame, metrics)).checkpoint()
    )
    table = _measured(checkpoint_df, observation.get, metrics)
    return table.derive(checkpoint_df.coalesce(1)) if table.fits_task else table


def measure(stored: DataFrame, **metrics: str) -> SizedFrame:
    """Measure an already stored table and compute any extra SQL aggregates."""
    return _measured(
        stored,
        stored.select(*_build_metric_columns(stored, metrics)).first().asDict(),
        metrics,
    )


def _reset_oversized_estimate(checkpoint_df: DataFrame) -> DataFrame:
    """Reset a checkpoint's size estimate if it exceeds ``_MAX_SIZE_ESTIMATE``.

    A checkpoint inherits its plan's estimate, and a join multiplies the estimates of its inputs.
    With iterative self-joins the number of digits doubles each iteration, until planning hangs.
    Writing to Parquet and reading it back resets the estimate to the file size.
    """
    if (
        checkpoint_df._jdf.queryExecution().analyzed().stats().sizeInBytes()
        <= _MAX_SIZE_ESTIMATE
    ):
        return checkpoint_df
    path = make_unique_path(checkpoint_df.sparkSession, "checkpoint")
    checkpoint_df.write.parquet(path)
    return checkpoint_df.sparkSession.read.schema(checkpoint_df.schema).parquet(path)


def _build_metric_columns(frame: DataFrame, metrics: Mapping[str, str]) -> list[Column]:
    byte_sums = {
        f"_bytes_{name}": f"sum({size_sql})"
        for name, size_sql in _variable_width_columns(frame).items()
    }
    aggregates = {"_rows": "count(*)", **byte_sums, **metrics}
    return [F.expr(f"{sql} AS `{name}`") for name, sql in aggregates.items()]


def _measured(
    frame: DataFrame, stats: Mapping[str, Any], metrics: Mapping[str, str]
) -> SizedFrame:
    return SizedFrame(
        frame=frame,
        rows=stats["_rows"],
        text_bytes={
            name: stats[f"_bytes_{name}"] or 0
            for name in _variable_width_columns(frame)
        },
        metrics={name: stats[name] for name in metrics},
    )


def _variable_width_columns(frame: DataFrame) -> dict[str, str]:
    """Map each variable-width column to a SQL expression for the size of one value in bytes."""
    size_exprs = {}
    for field in frame.schema:
        data_type = field.dataType
        if isinstance(data_type, StringType | BinaryType):
            size_exprs[field.name] = f"octet_length(`{field.name}`)"
        elif isinstance(data_type, ArrayType) and isinstance(
            data_type.elementType, NumericType
        ):
            size_exprs[field.name] = f"array_size(`{field.name}`) * {_BYTES_PER_VALUE}L"
    return size_exprs
