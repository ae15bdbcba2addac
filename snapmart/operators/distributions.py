"""Histograms and box plots of integer or decimal columns, using exact arithmetic.

Both accept a ``weight``, so a low-cardinality column can be aggregated once and then summarized
from its value counts without another scan.
"""

from collections.abc import Mapping, Sequence
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.operators.joins import lookup
from snapmart.operators.quantiles import EXTREMES, QUARTILES, quantiles
from snapmart.operators.sizing import SizedFrame, materialize

# Box-plot fences lie 1.5 * IQR outside the quartiles. The decimal type represents them exactly
# for amounts in cents, and is narrow enough for Spark to compare as plain integers.
FENCE_EXPRESSIONS = (
    "CAST(q1 - 1.5 * (q3 - q1) AS decimal(18,5)) AS low_fence",
    "CAST(q3 + 1.5 * (q3 - q1) AS decimal(18,5)) AS high_fence",
)


def histogram(
    df: DataFrame,
    value_col: str,
    num_bins: int,
    marker_quantiles: Mapping[str, float],
    weight: str = "1",
) -> DataFrame:
    """Count a column's values in equal-width bins between its minimum and maximum.

    Returns ``bin_no``, ``bin_low``, ``bin_high``, ``records`` and one column per marker quantile.
    Empty bins are included, and the last bin includes its upper edge. If all values are equal, the
    range is one unit wide. The result is empty if there are no non-null values.
    """
    summary = quantiles(
        df, value_col, {**EXTREMES, **marker_quantiles}, weight=weight
    ).frame.first()

    # Scale by one more digit than the column's scale so all values and both bounds are integers.
    scale_factor = 10 ** (getattr(df.schema[value_col].dataType, "scale", 0) + 1)
    low, high = (int(Decimal(summary[bound] or 0) * scale_factor) for bound in EXTREMES)
    if low == high:
        low, high = low - scale_factor // 2, high + scale_factor // 2
    offset = (
        f"CAST(rint(CAST({value_col} AS double) * {scale_factor}) AS bigint) - ({low}L)"
    )

    def bin_edge_sql(edge_index: str) -> str:
        return f"({low * num_bins}L + ({edge_index}) * {high - low}L) / {num_bins * scale_factor}D"

    binned_df = df.where(F.isnotnull(value_col)).selectExpr(
        f"least(({offset}) * {num_bins} DIV {high - low} + 1, {num_bins}) AS bin_no",
        f"{weight} AS records",
    )
    all_bins_df = df.sparkSession.range(
        num_bins if summary.value_count else 0, numPartitions=1
    )
    return (
        binned_df.unionByName(
            all_bins_df.selectExpr("id + 1 AS bin_no", "0 AS records")
        )
        .groupBy("bin_no")
        .agg(F.expr("sum(records) AS records"))
        .select(
            F.expr("CAST(bin_no AS int) AS bin_no"),
            F.expr(bin_edge_sql("bin_no - 1")).alias("bin_low"),
            F.expr(bin_edge_sql("bin_no")).alias("bin_high"),
            "records",
            *(
                F.lit(summary[name]).cast("double").alias(name)
                for name in marker_quantiles
            ),
        )
    )


def outliers(df: DataFrame, value_col: str, by: Sequence[str]) -> DataFrame:
    """Return rows outside their group's fences, with ``low_fence`` and ``high_fence`` added."""
    fences = _compute_fences(df, value_col, by).select(*by, "low_fence", "high_fence")
    joined_df = lookup(df, fences, by, "inner", nulls_match=True)
    return joined_df.where(f"{value_col} NOT BETWEEN low_fence AND high_fence")


def box_stats(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str = "1"
) -> SizedFrame:
    """Compute ``records``, exact quartiles, both whiskers and the ``outliers`` count per group."""
    fences = _compute_fences(df, value_col, by, weight)
    is_inlier = f"{value_col} BETWEEN low_fence AND high_fence"
    return fences.derive(
        lookup(df.where(F.isnotnull(value_col)), fences, by, "inner", nulls_match=True)
        .groupBy(*by)
        .agg(
            F.expr("first(value_count) AS records"),
            *(F.first(name).alias(name) for name in QUARTILES),
            F.expr(f"min(IF({is_inlier}, {value_col}, NULL)) AS whisker_low"),
            F.expr(f"max(IF({is_inlier}, {value_col}, NULL)) AS whisker_high"),
            F.expr(f"sum(IF({is_inlier}, 0, {weight})) AS outliers"),
        )
    )


def _compute_fences(
    df: DataFrame, value_col: str, by: Sequence[str], weight: str = "1"
) -> SizedFrame:
    quartiles_df = quantiles(df, value_col, QUARTILES, by, weight).frame
    return materialize(quartiles_df.selectExpr("*", *FENCE_EXPRESSIONS))
