"""Compare a new raw snapshot with the published mart it will replace.

The snapshot is deduplicated by id before it is joined to the fact table, so even a placeholder
id on a third of its rows does not skew the join.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart.files import staged
from snapmart.functions.labels import concat_matching_labels
from snapmart.functions.numbers import percent, ratio
from snapmart.operators.keys import deduplicate_by_key
from snapmart.operators.quantiles import MEDIAN, quantiles
from snapmart.operators.running import running_totals
from snapmart.operators.sizing import materialize
from snapmart.operators.totals import alias_expressions, outer_join_all
from snapmart.plans.column_profile import CATEGORICAL_COLUMNS, count_labels
from snapmart.plans.mart import Mart

# Maps each compared field to its mart column. Changed fields are reported in this order.
COMPARED_FIELDS = {
    "department": "department_name",
    "job_level": "job_level_name",
    "country": "country",
    "city": "city",
    "status": "status_name",
    "work_mode": "work_mode_name",
    "performance_rating": "performance_rating",
    "salary": "salary",
}


def diff_employees(raw_df: DataFrame, mart: Mart) -> DataFrame:
    """Classify each id as added, removed, changed, unchanged or ambiguous, and list its changes."""
    new_df = raw_df.select(
        "employee_id",
        *alias_expressions({f"new_{field}": field for field in COMPARED_FIELDS}),
    )
    published_df = mart.facts.withColumn("is_published", F.lit(True))
    joined_df = deduplicate_by_key(new_df, "employee_id").join(
        published_df, "employee_id", "full"
    )
    label_columns = (name for name in COMPARED_FIELDS.values() if name != "salary")
    change_flags = {
        name: F.expr(f"NOT new_{name} <=> {mart_column}")
        for name, mart_column in COMPARED_FIELDS.items()
    }
    return (
        mart.label(joined_df, *label_columns)
        .withColumn(
            "fields",
            F.when(
                F.expr("is_unique AND is_published"),
                concat_matching_labels(change_flags),
            ),
        )
        .selectExpr(
            "employee_id",
            """CASE WHEN NOT is_unique THEN 'ambiguous'
                    WHEN is_published IS NULL THEN 'added'
                    WHEN is_unique IS NULL THEN 'removed'
                    WHEN fields != '' THEN 'changed'
                    ELSE 'unchanged' END AS change_type""",
            "nullif(fields, '') AS changed_fields",
            "IF(is_unique, new_salary - salary, NULL) AS salary_change",
        )
    )


def level_moves(raw_df: DataFrame, mart: Mart) -> DataFrame:
    """Compute the employee count and median new-to-old pay ratio per job level transition."""
    new_df = raw_df.selectExpr("employee_id", "job_level", "salary AS new_salary")
    pay_ratio = F.when(
        F.expr("new_salary > 0 AND salary > 0"), ratio("new_salary", "salary")
    )
    joined_df = (
        deduplicate_by_key(new_df, "employee_id")
        .where("is_unique")
        .join(mart.facts, "employee_id")
    )
    transitions_df = mart.label(joined_df, "job_level_name").select(
        F.expr("job_level_name AS from_level"),
        F.expr("job_level AS to_level"),
        pay_ratio.alias("pay_ratio"),
    )

    transition_keys = ["from_level", "to_level"]
    # Computing medians takes several scans, so stage the join result to avoid recomputing it.
    with staged(transitions_df, "level-moves") as staged_df:
        counts_df = staged_df.groupBy(*transition_keys).agg(
            F.expr("count(*) AS employees")
        )
        medians_df = quantiles(staged_df, "pay_ratio", MEDIAN, by=transition_keys).frame
        transition_stats = materialize(
            outer_join_all(counts_df, medians_df, keys=transition_keys)
        )
    return running_totals(
        transition_stats, ["to_level"], {"leavers": "employees"}, ["from_level"]
    ).select(
        *transition_keys,
        "employees",
        percent("employees", "leavers_total").alias("pct_of_from"),
        F.expr("median AS median_pay_ratio"),
    )


def compute_drift(raw_df: DataFrame, mart: Mart) -> DataFrame:
    """Measure distribution drift per categorical column and find the label that shifted most.

    ``drift_pct`` is the total variation distance: the share of employees to relabel to restore the
    old distribution. Shares exclude nulls; drift is null if either side has no non-null labels.
    """
    column_mapping = {column: COMPARED_FIELDS[column] for column in CATEGORICAL_COLUMNS}
    published_df = mart.label(mart.facts, *column_mapping.values()).select(
        alias_expressions(column_mapping)
    )
    counts = materialize(
        outer_join_all(
            count_labels(published_df).withColumnRenamed("records", "old"),
            count_labels(raw_df).withColumnRenamed("records", "new"),
            keys=["column_name", "value"],
        ).fillna(0)
    )
    return (
        running_totals(
            counts, ["value"], {"old": "old", "new": "new"}, within=["column_name"]
        )
        .withColumn("shift", percent("new", "new_total") - percent("old", "old_total"))
        .withColumn(
            "largest_first", F.expr("IF(shift != 0, struct(-abs(shift), value), NULL)")
        )
        .groupBy("column_name")
        .agg(
            F.expr("sum(abs(shift)) / 2 AS drift_pct"),
            F.expr("count_if(old = 0) AS new_labels"),
            F.expr("count_if(new = 0) AS vanished_labels"),
            F.expr("min_by(value, largest_first) AS most_shifted_label"),
            F.expr("min_by(shift, largest_first) AS largest_shift_pct"),
        )
    )
