"""Running totals and row numbers that do not require a group to fit in one task."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.totals import alias_expressions
from snapmart.session import get_shuffle_partitions, get_task_row_limit

_MAX_SLICES_PER_SHUFFLE_PARTITION = 8


def running_totals(
    table: SizedFrame,
    order_by: Sequence[str | Column],
    measures: Mapping[str, str],
    within: Sequence[str] = (),
) -> DataFrame:
    """Add ``<name>_before`` and ``<name>_total`` for each named integer SQL expression.

    These are the sums over the preceding rows and over the whole group. ``order_by`` must be
    unique within a group. A table that fits in one task uses a plain window. A larger one is range
    partitioned into slices, each summed separately and offset by the totals of preceding slices.
    """
    if table.fits_task:
        return _window_running_totals(table.frame, order_by, measures, within)

    spark = table.frame.sparkSession
    required_slices = max(1, math.ceil(table.rows / get_task_row_limit(spark)))
    num_slices = min(
        required_slices,
        _MAX_SLICES_PER_SHUFFLE_PARTITION * get_shuffle_partitions(spark),
    )
    sliced_df = assign_slices(table.frame, [*within, *order_by], num_slices)
    slice_keys = [*within, "_slice"]

    slice_sums = {f"_slice_{name}": f"sum({sql})" for name, sql in measures.items()}
    slice_totals_df = sliced_df.groupBy(*slice_keys).agg(*alias_expressions(slice_sums))
    offsets_df = _window_running_totals(
        slice_totals_df, ["_slice"], {name: name for name in slice_sums}, within
    )

    partial_sums_df = _window_running_totals(sliced_df, order_by, measures, slice_keys)
    return lookup(
        partial_sums_df, materialize(offsets_df), slice_keys, "inner", nulls_match=True
    ).selectExpr(
        *table.frame.columns,
        *(
            f"_slice_{name}_before + {name}_before AS {name}_before"
            for name in measures
        ),
        *(f"_slice_{name}_total AS {name}_total" for name in measures),
    )


def with_row_number(
    table: SizedFrame,
    order_by: Sequence[str | Column],
    output_col: str,
    within: Sequence[str] = (),
) -> DataFrame:
    """Add a consecutive row number within each group, starting at 1."""
    counts_df = running_totals(table, order_by, {"_row": "1"}, within)
    return counts_df.selectExpr(
        *table.frame.columns, f"CAST(_row_before + 1 AS int) AS {output_col}"
    )


def assign_slices(
    df: DataFrame, order_by: Sequence[str | Column], num_slices: int
) -> DataFrame:
    """Range partition the rows into roughly equal slices and add the partition ID as ``_slice``."""
    partitioned_df = df.repartitionByRange(num_slices, *order_by)
    # Spark picks range boundaries by random sampling. Checkpoint so all readers see the same ones.
    return materialize(
        partitioned_df.withColumn("_slice", F.spark_partition_id())
    ).frame


def _window_running_totals(
    df: DataFrame,
    order_by: Sequence[str | Column],
    measures: Mapping[str, str],
    within: Sequence[str],
) -> DataFrame:
    window = Window.partitionBy(*within).orderBy(*order_by)
    preceding_window = window.rowsBetween(Window.unboundedPreceding, -1)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    sums = {name: F.expr(f"sum({sql})") for name, sql in measures.items()}
    return df.select(
        "*",
        *(
            F.coalesce(agg.over(preceding_window), F.lit(0)).alias(f"{name}_before")
            for name, agg in sums.items()
        ),
        *(agg.over(group_window).alias(f"{name}_total") for name, agg in sums.items()),
    )
