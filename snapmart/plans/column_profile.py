"""Column profiling for the raw snapshot: nulls, duplicates, numeric ranges and value counts."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.functions.labels import label_index
from snapmart.functions.numbers import percent
from snapmart.operators.keys import find_duplicate_keys
from snapmart.operators.quantiles import QUARTILES, quantiles
from snapmart.operators.running import running_totals
from snapmart.operators.sizing import materialize
from snapmart.operators.sketches import estimated_profile
from snapmart.operators.sparse import sparse_lookup
from snapmart.operators.totals import (
    unpivot_columns,
    create_label_df,
    alias_expressions,
    outer_join_all,
)
from snapmart.schemas import LANDING, TEXT

NUMERIC_COLUMNS = tuple(column.name for column in LANDING if column.dataType != TEXT)
CATEGORICAL_COLUMNS = (
    "department",
    "job_level",
    "performance_rating",
    "status",
    "work_mode",
    "country",
    "city",
)


def summarise_numeric_columns(raw_df: DataFrame) -> DataFrame:
    """Compute count, mean, standard deviation, min, max and exact quartiles per numeric column."""
    numeric_df = raw_df.select(
        alias_expressions({column: f"double({column})" for column in NUMERIC_COLUMNS})
    )
    stats_sql = """struct(avg({0}) AS mean, stddev_samp({0}) AS std_dev,
                         min({0}) AS min_value, max({0}) AS max_value)"""
    wide_stats_df = numeric_df.select(
        alias_expressions({name: stats_sql.format(name) for name in NUMERIC_COLUMNS})
    )
    stats_df = unpivot_columns(wide_stats_df, "column_name", "moments").select(
        "column_name", "moments.*"
    )
    values_df = unpivot_columns(numeric_df, "column_name", "value")
    quartiles_df = quantiles(values_df, "value", QUARTILES, by=["column_name"]).frame
    return outer_join_all(stats_df, quartiles_df, keys=["column_name"]).selectExpr(
        "column_name",
        "coalesce(value_count, 0) AS value_count",
        "mean",
        "std_dev",
        "min_value",
        *QUARTILES,
        "max_value",
    )


def count_missing_values(raw_df: DataFrame) -> DataFrame:
    """Count null and non-null values per column, and rank the columns that contain nulls."""
    non_null_counts = alias_expressions(
        {column: f"count({column})" for column in raw_df.columns}
    )
    counts_df = raw_df.agg(F.expr("count(*) AS all_rows"), *non_null_counts)
    null_count_rank = "row_number() OVER (ORDER BY missing DESC, column_no)"
    return (
        unpivot_columns(counts_df, "column_name", "non_null", keep=["all_rows"])
        .select(
            "column_name",
            label_index("column_name", raw_df.columns).alias("column_no"),
            "non_null",
            F.expr("all_rows - non_null AS missing"),
            percent("all_rows - non_null", "all_rows").alias("missing_pct"),
        )
        .withColumn(
            "missing_position", F.expr(f"IF(missing > 0, {null_count_rank}, NULL)")
        )
    )


def count_duplicates(raw_df: DataFrame) -> DataFrame:
    """Count total rows, plus duplicate rows and employee ids beyond their first occurrence.

    Exact duplicates must share an id, so only rows with a duplicate id are shuffled in full.
    """
    duplicate_count_sql = "coalesce(sum(copies - 1), 0)"
    duplicate_ids = materialize(
        find_duplicate_keys(raw_df, ["employee_id"]), extra_copies=duplicate_count_sql
    )
    candidates_df = sparse_lookup(
        raw_df, duplicate_ids, ["employee_id"], "left_semi", nulls_match=True
    )
    return outer_join_all(
        raw_df.selectExpr("count(*) AS total_rows"),
        find_duplicate_keys(candidates_df, raw_df.columns).selectExpr(
            f"{duplicate_count_sql} AS duplicate_rows"
        ),
    ).withColumn(
        "duplicate_ids", F.lit(duplicate_ids.metrics["extra_copies"]).cast("bigint")
    )


def count_labels(df: DataFrame) -> DataFrame:
    """Count ``records`` per non-null ``value`` of each categorical column in a single scan."""
    return (
        unpivot_columns(df.select(*CATEGORICAL_COLUMNS), "column_name", "value")
        .where("value IS NOT NULL")
        .groupBy("column_name", "value")
        .agg(F.expr("count(*) AS records"))
    )


def compute_value_counts(raw_df: DataFrame) -> DataFrame:
    """Compute the count, percentage and rank of each non-null value per categorical column."""
    counts = materialize(count_labels(raw_df))
    measures = {"labels": "1", "records": "records"}
    return running_totals(
        counts, [F.desc("records"), "value"], measures, ["column_name"]
    ).select(
        "column_name",
        "value",
        "records",
        percent("records", "records_total").alias("pct"),
        F.expr("int(labels_before + 1) AS position"),
    )


def build_approx_profile(raw_df: DataFrame) -> DataFrame:
    """Return each column's non-null count, approximate distinct count and approximate quartiles."""
    profile_df = estimated_profile(raw_df, NUMERIC_COLUMNS, QUARTILES)
    column_names_df = create_label_df(
        raw_df.sparkSession, "column_name", raw_df.columns
    )
    full_profile_df = outer_join_all(column_names_df, profile_df, keys=["column_name"])
    return full_profile_df.fillna(0, subset=["non_null", "distinct_estimate"])
