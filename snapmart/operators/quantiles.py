"""Exact per-group quantiles, computed by counting instead of sorting.

Spark's ``percentile`` collects all distinct values of a group in one task. Here a value is only
shuffled once it is known to be near a target rank:

1. The first scan counts each group's values in bands and keeps the bands containing a target rank.
2. While such a cell has too many rows to sort in one task, another scan splits it into slices
   and keeps the slice containing the rank.
3. A final scan counts the individual values in cells that still contain more than one.

Ages resolve in one scan and salaries in two, regardless of row count.
"""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.operators import bands
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.session import get_task_row_limit

MEDIAN = {"median": 0.5}
QUARTILES = {"q1": 0.25, "median": 0.5, "q3": 0.75}
EXTREMES = {"min_value": 0.0, "max_value": 1.0}

# Above this many bands, an IN filter is not selective enough to be useful.
_MAX_LISTED_BANDS = 2_000


@dataclass(frozen=True)
class Quantile:
    """Quantile ``p`` of ``count`` sorted values whose ranks begin at ``start``.

    Uses linear interpolation at position p*(count-1). ``count`` and ``start`` are SQL expressions.
    The position is represented as an integer ratio, which is exact and cheap to evaluate per cell.
    """

    p: float
    count: str = "value_count"
    start: str = "0"

    @property
    def touches_cell(self) -> str:
        """SQL predicate for whether a cell contains either rank adjacent to the position."""
        return " OR ".join(map(bands.holds_rank, self._ranks))

    def of_cells(self, value_sql: str) -> Column:
        """Return an aggregate interpolating between single-valued cells. Decimals stay exact."""
        numerator, denominator = self._position
        step = 1 / Decimal(denominator)
        scale = -step.as_tuple().exponent
        remainder = f"max({numerator}) % {denominator}"
        fraction = f"CAST({remainder} * {step}BD AS decimal({scale + 1},{scale}))"
        lower, upper = (
            f"max(IF({bands.holds_rank(rank)}, {value_sql}, NULL))"
            for rank in self._ranks
        )
        return F.expr(f"{lower} * (1 - {fraction}) + {upper} * {fraction}")

    @property
    def _position(self) -> tuple[str, int]:
        numerator, denominator = Decimal(str(self.p)).as_integer_ratio()
        return f"(({self.count} - 1) * {numerator})", denominator

    @property
    def _ranks(self) -> tuple[str, str]:
        numerator, denominator = self._position
        return (
            f"{self.start} + {numerator} DIV {denominator}",
            f"{self.start} + ({numerator} + {denominator - 1}) DIV {denominator}",
        )


def quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Mapping[str, float],
    by: Sequence[str] = (),
    weight: str = "1",
    with_total: bool = False,
) -> SizedFrame:
    """Return the group keys, ``value_count`` and one column per named quantile, ignoring nulls.

    Values must be finite and, unless they are doubles, have at most 15 digits. ``weight`` is a
    frequency weight. Groups without values are omitted, but an ungrouped result always has one row.
    ``with_total`` adds a grand total row, flagged ``is_total``, computed from the same scans.
    """
    values_df = df.where(f"{value_col} IS NOT NULL").select(
        *by,
        bands.band_index(value_col, bands.FINE_RESOLUTION).alias("_band"),
        F.expr(f"CAST({value_col} AS double) AS _value"),
        F.expr(f"{weight} AS _weight"),
    )
    counts_df = bands.count_bands(values_df, by)
    if with_total:
        values_df = _add_total_group(values_df, by)
        counts_df = _add_total_group(counts_df, by)
        by = [*by, "is_total"]
        counts_df = bands.merge_bands(counts_df, by)

    targets = {name: Quantile(p) for name, p in probabilities.items()}
    has_target_rank = " OR ".join(
        quantile.touches_cell for quantile in targets.values()
    )

    def prune_cells(cells_df: DataFrame) -> SizedFrame:
        return materialize(
            cells_df.where(has_target_rank),
            largest_open="coalesce(max(IF(_low < _high, _rows, 0)), 0)",
            bands="collect_set(_band)",
        )

    row_limit = get_task_row_limit(df.sparkSession)
    cells = prune_cells(bands.bands_to_cells(counts_df, by))
    while cells.metrics["largest_open"] > row_limit:
        slice_sql = f"floor(try_divide(_value - _low, _high - _low) * {row_limit})"
        cells = prune_cells(_split_cells(cells, values_df, by, slice_sql))
    resolved_df = (
        _split_cells(cells, values_df, by, "_value")
        if cells.metrics["largest_open"]
        else cells.frame
    )

    exact_value = f"CAST(_low AS {df.schema[value_col].dataType.simpleString()})"
    return cells.derive(
        resolved_df.groupBy(*by).agg(
            F.expr("coalesce(max(value_count), 0) AS value_count"),
            *(
                quantile.of_cells(exact_value).alias(name)
                for name, quantile in targets.items()
            ),
        )
    )


def _add_total_group(df: DataFrame, by: Sequence[str]) -> DataFrame:
    """Emit each row twice: once for its own group and once with null keys for the grand total."""
    exploded_df = df.withColumn("is_total", F.expr("explode(array(false, true))"))
    return exploded_df.withColumns(
        {key: F.expr(f"IF(is_total, NULL, {key})") for key in by}
    )


def _split_cells(
    cells: SizedFrame, values_df: DataFrame, by: Sequence[str], slice_sql: str
) -> DataFrame:
    """Rescan the values and split each cell into one cell per distinct value of ``slice_sql``."""
    if len(target_bands := sorted(cells.metrics["bands"])) <= _MAX_LISTED_BANDS:
        # Filter by band first so most values skip the much more expensive join.
        values_df = values_df.where(f"_band IN ({', '.join(map(str, target_bands))})")
    slices_df = (
        lookup(values_df, cells, [*by, "_band"], "inner", nulls_match=True)
        .where("_value BETWEEN _low AND _high")
        .groupBy(
            *by, "_band", "value_count", "_before", F.expr(f"{slice_sql} AS _slice")
        )
        .agg(*bands.cell_aggregates())
    )
    # Each group has few cells. Repartitioning here lets the final aggregation reuse the shuffle.
    slices_df = slices_df.repartition(*by) if by else slices_df.repartition(1)
    running_window = (
        Window.partitionBy(*by, "_before")
        .orderBy("_low")
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    rank_offset = F.expr("_before - _rows") + F.sum("_rows").over(running_window)
    return slices_df.withColumn("_before", rank_offset).drop("_slice")
