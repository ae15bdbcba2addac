"""Iterative removal of IQR outliers from each group until none remain.

Distinct values are ranked once. A group's remaining values always form a contiguous rank range,
so the loop state is two numbers per group, and a group leaves the loop as soon as it converges.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.files import staged
from snapmart.operators.distributions import FENCE_EXPRESSIONS
from snapmart.operators.joins import lookup
from snapmart.operators.quantiles import QUARTILES, Quantile
from snapmart.operators.ranks import value_cells
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.totals import union_all

_GROUP_KEYS = ["_group"]
_RANK_RANGE_COLUMNS = ("_group", "first_rank", "kept", "passes")


def trim_outliers(df: DataFrame, value_column: str, by: Sequence[str]) -> DataFrame:
    """Iteratively remove outliers from an integer or decimal column and summarise each group.

    Returns the group keys, the number of ``passes`` that removed rows, the ``kept`` and
    ``removed`` row counts, and the ``low``, ``median`` and ``high`` of the remaining values.
    """
    # Every pass joins on the group, and a numeric surrogate key is much cheaper than string keys.
    groups = materialize(
        df.select(*by).distinct().withColumn("_group", F.monotonically_increasing_id())
    )
    values_df = lookup(
        df.select(*by, value_column), groups, by, "inner", nulls_match=True
    )
    with staged(
        value_cells(values_df, value_column, _GROUP_KEYS), "ranked-values"
    ) as ranked_df:
        converged_df = _trim_until_stable(ranked_df, value_column)
    return lookup(converged_df, groups, _GROUP_KEYS, "inner").select(
        *by, "passes", "kept", "removed", "low", "median", "high"
    )


def _trim_until_stable(ranked_df: DataFrame, value_column: str) -> DataFrame:
    initial_ranges_df = ranked_df.where("_before = 0").selectExpr(
        "_group", "0L AS first_rank", "value_count AS kept", "0 AS passes"
    )
    rank_ranges = materialize(initial_ranges_df, values="sum(kept)")
    converged_dfs = []
    ranked_value_count = rank_ranges.metrics["values"]
    while True:
        trimmed = materialize(
            _trim_once(ranked_df, rank_ranges, value_column),
            open="sum(IF(has_shrunk, kept, 0))",
        )
        converged_dfs.append(trimmed.frame.where("NOT has_shrunk"))
        if not (active_value_count := trimmed.metrics["open"]):
            return union_all(converged_dfs)
        rank_ranges = trimmed.where("has_shrunk").select(*_RANK_RANGE_COLUMNS)
        if active_value_count < ranked_value_count / 4:
            # Prune converged groups so a few slow-converging ones don't force a full scan per pass.
            ranked_df = materialize(
                lookup(ranked_df, rank_ranges, _GROUP_KEYS, "left_semi")
            ).frame
            ranked_value_count = active_value_count


def _trim_once(
    ranked_df: DataFrame, rank_ranges: SizedFrame, value_column: str
) -> DataFrame:
    """Compute each rank range's quartiles, then narrow it to the values within the IQR fences."""
    quartiles = {
        name: Quantile(p, "kept", "first_rank") for name, p in QUARTILES.items()
    }
    fences = rank_ranges.derive(
        lookup(ranked_df, rank_ranges, _GROUP_KEYS, "inner")
        .where(" OR ".join(quartile.touches_cell for quartile in quartiles.values()))
        .groupBy(*_RANK_RANGE_COLUMNS)
        .agg(
            *(
                quartile.of_cells(value_column).alias(name)
                for name, quartile in quartiles.items()
            )
        )
        .selectExpr(*_RANK_RANGE_COLUMNS, "median", *FENCE_EXPRESSIONS)
    )
    return (
        lookup(ranked_df, fences, _GROUP_KEYS, "inner")
        .where("_before >= first_rank AND _before < first_rank + kept")
        .where(f"{value_column} BETWEEN low_fence AND high_fence")
        .groupBy("_group")
        .agg(
            F.expr("min(_before) AS first_rank"),
            F.expr("sum(_rows) AS kept"),
            F.expr("max(value_count) - sum(_rows) AS removed"),
            F.expr("sum(_rows) < max(kept) AS has_shrunk"),
            F.expr("max(passes) + int(sum(_rows) < max(kept)) AS passes"),
            F.min(value_column).alias("low"),
            F.max("median").alias("median"),
            F.max(value_column).alias("high"),
        )
    )
