"""Helpers for computing multiple aggregates in one scan and reshaping them for reports."""

from collections.abc import Iterable, Mapping, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def alias_expressions(expressions: Mapping[str, str]) -> list[Column]:
    """Convert a mapping of names to SQL expressions into aliased columns."""
    return [F.expr(f"{sql} AS `{name}`") for name, sql in expressions.items()]


def build_conditional_counts(conditions: Mapping[str, str]) -> list[Column]:
    """Build a ``count_if`` aggregate for each named SQL condition."""
    return alias_expressions(
        {name: f"count_if({condition})" for name, condition in conditions.items()}
    )


def build_sums(columns: Iterable[str]) -> list[Column]:
    """Build a ``sum`` aggregate for each column, aliased to the column's name."""
    return alias_expressions({column: f"sum({column})" for column in columns})


def unpivot_columns(
    df: DataFrame, name_column: str, value_column: str, keep: Sequence[str] = ()
) -> DataFrame:
    """Unpivot all columns except those in ``keep`` into name/value rows."""
    columns_to_unpivot = [f"`{column}`" for column in df.columns if column not in keep]
    return df.unpivot(list(keep), columns_to_unpivot, name_column, value_column)


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with nulls."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def outer_join_all(*dfs: DataFrame, keys: Sequence[str] = ()) -> DataFrame:
    """Combine DataFrames with disjoint value columns and one row per key (one row if no keys).

    Equivalent to a null-safe full outer join. Spark evaluates the inputs in parallel.
    """
    unioned_df = union_all(dfs)
    value_columns = (column for column in unioned_df.columns if column not in keys)
    return unioned_df.groupBy(*keys).agg(
        *alias_expressions({name: f"max(`{name}`)" for name in value_columns})
    )


def create_label_df(
    spark: SparkSession, column: str, values: Sequence[str | int]
) -> DataFrame:
    """Create a DataFrame of the labels a report must include even when they have no data."""
    return spark.range(1, numPartitions=1).select(
        F.explode(F.lit(list(values))).alias(column)
    )


def count_rows(dfs: Mapping[str, DataFrame]) -> DataFrame:
    """Return one row with the row count of each named DataFrame, computed in a single job."""
    tagged_df = union_all(
        df.selectExpr(f"{index} AS no") for index, df in enumerate(dfs.values())
    )
    return tagged_df.select(
        build_conditional_counts(
            {name: f"no = {index}" for index, name in enumerate(dfs)}
        )
    )
