"""Exact ranks within groups of any size.

A window partitioned by group sorts the whole group in one task. Here each band is sorted separately:
a value's rank is its rank within its band plus the lower bands' row count, from a small lookup table.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators.bands import (
    COARSE_RESOLUTION,
    bands_to_cells,
    band_index,
    count_bands,
)
from snapmart.operators.joins import lookup
from snapmart.operators.keys import count_by_key
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.session import get_task_row_limit


def with_ranks(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Add ``value_count`` (group size) and ``lower_values`` (count of strictly lower group values).

    ``value_col`` must be an integer or decimal column. Rows where it is null are dropped.
    """
    banded_df, bands = _band(df, value_col, by)
    joined_df = lookup(banded_df, bands, [*by, "_band"], "inner", nulls_match=True)
    band_window = Window.partitionBy("_band_id").orderBy(value_col)
    row_limit = get_task_row_limit(df.sparkSession)
    ranked_df = joined_df.where(F.col("_rows") <= row_limit).select(
        *df.columns,
        "value_count",
        (F.col("_before") + F.rank().over(band_window) - 1).alias("lower_values"),
    )
    if bands.metrics["largest"] <= row_limit:
        return ranked_df

    # Skewed bands still have few distinct values, so rank those and join the ranks back.
    skewed_df = joined_df.where(F.col("_rows") > row_limit).select(*banded_df.columns)
    cells_df = _value_cells_from_bands(skewed_df, bands, value_col, by)
    ranks = materialize(
        cells_df.selectExpr(*by, value_col, "value_count", "_before AS lower_values")
    )
    skewed_ranked_df = lookup(
        skewed_df.drop("_band"), ranks, [*by, value_col], "inner", nulls_match=True
    )
    return ranked_df.unionByName(skewed_ranked_df)


def value_cells(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return ``_rows``, ``_before`` and ``value_count`` per group and distinct non-null value."""
    return _value_cells_from_bands(*_band(df, value_col, by), value_col, by)


def _band(
    df: DataFrame, value_col: str, by: Sequence[str]
) -> tuple[DataFrame, SizedFrame]:
    """Return the non-null rows with ``_band`` added, and the lookup table of all bands."""
    banded_df = df.where(F.isnotnull(value_col)).withColumn(
        "_band", band_index(value_col, COARSE_RESOLUTION)
    )
    counts_df = count_bands(
        banded_df.selectExpr(*by, "_band", f"{value_col} AS _value", "1 AS _weight"), by
    )
    cells_df = bands_to_cells(counts_df, by).withColumn(
        "_band_id", F.monotonically_increasing_id()
    )
    return banded_df, materialize(
        cells_df.drop("_low", "_high"), largest="coalesce(max(_rows), 0)"
    )


def _value_cells_from_bands(
    banded_df: DataFrame, bands: SizedFrame, value_col: str, by: Sequence[str]
) -> DataFrame:
    running_window = (
        Window.partitionBy(*by, "_band")
        .orderBy(value_col)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    if bands.metrics["largest"] <= get_task_row_limit(banded_df.sparkSession):
        # No band needs pre-aggregation, so the count and the window can share one shuffle.
        banded_df = banded_df.repartition(*by, "_band")
    counts_df = count_by_key(banded_df, [*by, "_band", value_col])
    running_counts_df = counts_df.withColumn(
        "_so_far", F.sum("copies").over(running_window)
    )
    return lookup(
        running_counts_df, bands, [*by, "_band"], "inner", nulls_match=True
    ).selectExpr(
        *by,
        value_col,
        "copies AS _rows",
        "_before + _so_far - copies AS _before",
        "value_count",
    )
