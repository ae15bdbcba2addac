"""Single-scan approximate statistics using mergeable sketches.

Each scan task builds its own sketch of up to 200 kB. One task cannot merge a million of them, so
they are merged in two stages: first within buckets of partitions, then across buckets.
"""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, GroupedData
from pyspark.sql import functions as F

from snapmart.operators.sizing import materialize
from snapmart.operators.totals import unpivot_columns, alias_expressions
from snapmart.session import default_settings

# Gives a quantile rank error below 0.04% with 99% confidence.
QUANTILE_SKETCH_SIZE = 8_192
# 2^16 HyperLogLog registers estimate a distinct count with a standard error of 0.4%.
DISTINCT_SKETCH_BITS = 16

_PARTIAL_AGG_BUCKETS = 1_000

# By default, a task falls back to sort-based aggregation once it sees more than 128 groups.
_HIGH_CARDINALITY_CONFIG = {
    "spark.sql.objectHashAggregate.sortBased.fallbackThreshold": "1024"
}


def estimated_quantiles(
    df: DataFrame, value_col: str, probabilities: Mapping[str, float], by: Sequence[str]
) -> DataFrame:
    """Approximate ``quantiles(..., with_total=True)``. Estimates are actual column values."""
    merged_df = (
        _group_by_partition_bucket(df.where(F.isnotnull(value_col)), by)
        .agg(
            F.expr("count(*) AS value_count"),
            F.expr(f"{_quantile_sketch_sql(value_col)} AS sketch"),
        )
        .groupingSets([by, []], *by)
        .agg(
            F.expr("grouping_id() > 0 AS is_total"),
            F.expr("sum(value_count) AS value_count"),
            F.expr("kll_merge_agg_double(sketch) AS sketch"),
        )
    )
    estimates_df = merged_df.select(
        *by,
        "is_total",
        "value_count",
        *alias_expressions(_extract_quantiles_sql(probabilities)),
    )
    with default_settings(df.sparkSession, _HIGH_CARDINALITY_CONFIG):
        return materialize(estimates_df).frame


def estimated_profile(
    df: DataFrame, numeric_cols: Sequence[str], probabilities: Mapping[str, float]
) -> DataFrame:
    """Return ``non_null``, ``distinct_estimate`` and, if numeric, quantiles per ``column_name``."""

    def column_sketches_sql(column: str) -> str:
        kll_sql = (
            _quantile_sketch_sql(column)
            if column in numeric_cols
            else "CAST(NULL AS binary)"
        )
        return f"""struct(count({column}_hash) AS non_null, {kll_sql} AS ranks,
                          hll_sketch_agg({column}_hash, {DISTINCT_SKETCH_BITS}) AS hashes)"""

    # Hash the values first, because the HLL sketch supports neither decimals nor empty strings.
    hashes = {
        f"{name}_hash": f"nvl2({name}, xxhash64({name}), NULL)" for name in df.columns
    }
    partial_sketches_df = _group_by_partition_bucket(
        df.select(*numeric_cols, *alias_expressions(hashes)), by=[]
    ).agg(
        *alias_expressions(
            {column: column_sketches_sql(column) for column in df.columns}
        )
    )
    return (
        unpivot_columns(partial_sketches_df.drop("_bundle"), "column_name", "part")
        .groupBy("column_name")
        .agg(
            F.expr("sum(part.non_null) AS non_null"),
            F.expr("hll_sketch_estimate(hll_union_agg(part.hashes)) AS estimate"),
            F.expr("kll_merge_agg_double(part.ranks) AS sketch"),
        )
        .withColumn("distinct_estimate", F.least("estimate", "non_null"))
        .select(
            "column_name",
            "non_null",
            "distinct_estimate",
            *alias_expressions(_extract_quantiles_sql(probabilities)),
        )
    )


def _group_by_partition_bucket(df: DataFrame, by: Sequence[str]) -> GroupedData:
    return df.withColumn(
        "_bundle", F.spark_partition_id() % _PARTIAL_AGG_BUCKETS
    ).groupBy(*by, "_bundle")


def _quantile_sketch_sql(column: str) -> str:
    return f"kll_sketch_agg_double(double({column}), {QUANTILE_SKETCH_SIZE})"


def _extract_quantiles_sql(probabilities: Mapping[str, float]) -> dict[str, str]:
    """Return SQL extracting each quantile from the ``sketch`` column. Empty sketches yield null."""
    has_values = "kll_sketch_get_n_double(sketch) > 0"
    return {
        name: f"IF({has_values}, kll_sketch_get_quantile_double(sketch, {p}D), NULL)"
        for name, p in probabilities.items()
    }
