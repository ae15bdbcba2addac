"""Per-group value counts in narrow bands (buckets), the first step of exact quantiles and ranks.

Bands are log-scaled, so they suit any value range and need no scan to choose their boundaries.
The number of bands per group is bounded regardless of row count, and only counts are shuffled.

A *cell* is a contiguous range of a group's sorted values. It has a row count (``_rows``), bounds
(``_low`` and ``_high``), the number of lower values (``_before``) and the size of its group
(``value_count``). A cell can represent a whole band or a single value.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Bands 0.2% wide. Integers up to 500 get one each; decimal(10,2) needs at most 19,000.
FINE_RESOLUTION = 512
# Bands 3% wide, for operators that retain all of a group's bands rather than a few.
COARSE_RESOLUTION = 32


def band_index(value_col: str, resolution: int) -> Column:
    """Return the band index of a finite number. The mapping is monotonically non-decreasing."""
    double_sql = f"CAST({value_col} AS double)"
    return F.expr(
        f"CAST(signum({double_sql}) * ln(1 + abs({double_sql})) * {resolution} AS int)"
    )


def count_bands(values_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Aggregate rows with ``_value`` and ``_weight`` into one row per group and ``_band``."""
    return values_df.groupBy(*by, "_band").agg(*cell_aggregates())


def merge_bands(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Roll up band counts to a coarser grouping."""
    return counts_df.groupBy(*by, "_band").agg(
        F.expr("sum(_rows) AS _rows"),
        F.expr("min(_low) AS _low"),
        F.expr("max(_high) AS _high"),
    )


def bands_to_cells(counts_df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Convert band counts to cells by adding each band's rank offset and its group's total."""
    window = Window.partitionBy(*by).orderBy("_band")
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    group_window = window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    return counts_df.select(
        "*",
        (F.sum("_rows").over(running_window) - F.col("_rows")).alias("_before"),
        F.sum("_rows").over(group_window).alias("value_count"),
    )


def cell_aggregates() -> list[Column]:
    """Return the aggregate expressions for a cell's row count and bounds."""
    return [
        F.expr("sum(_weight) AS _rows"),
        F.expr("min(_value) AS _low"),
        F.expr("max(_value) AS _high"),
    ]


def holds_rank(rank: str) -> str:
    """Return a SQL predicate for whether a cell contains the given zero-based rank."""
    return f"({rank} >= _before AND {rank} < _before + _rows)"
