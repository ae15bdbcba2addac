"""Clean landing rows by applying four repair rules.

1. Set negative experience to 0.
2. Impute non-positive salaries with the department and level median, or else the global median.
3. Raise ages that are too low for the repaired experience to the minimum valid age.
4. Impute missing ratings with the department mode.

Medians and modes are precomputed as small lookup tables, so applying the repairs takes one scan
and no shuffle.
"""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart import rules, schemas
from snapmart.functions.dates import parse_iso_date, tenure_years
from snapmart.operators.joins import lookup_where
from snapmart.operators.totals import alias_expressions
from snapmart.plans.imputation import (
    EXACT_SALARY_TYPE,
    RepairValues,
    compute_repair_values,
)

# Maps each flag column in the clean table to the issue condition that sets it.
REPAIR_FLAGS = {
    "was_exp_corrected": rules.ISSUES["negative_experience"],
    "was_salary_corrected": rules.ISSUES["nonpositive_salary"],
    "was_age_corrected": rules.ISSUES["age_experience"],
    "was_rating_imputed": rules.ISSUES["missing_rating"],
}
REPAIRED_COLUMNS = ("experience_years", "salary", "age", "performance_rating")


def with_repair_flags(rows: DataFrame) -> DataFrame:
    """Add the four repair flags and their summary. A flag is null where its operand is null."""
    summary_expressions = {
        "was_corrected": " OR ".join(REPAIR_FLAGS),
        "correction_count": " + ".join(f"int({flag})" for flag in REPAIR_FLAGS),
    }
    return rows.select("*", *alias_expressions(REPAIR_FLAGS)).select(
        "*", *alias_expressions(summary_expressions)
    )


def with_hire_fields(rows: DataFrame, as_of: date = rules.SNAPSHOT_DATE) -> DataFrame:
    """Parse ``hire_date`` as a date (null if invalid) and add the hire year and tenure."""
    return rows.withColumn("hire_date", parse_iso_date("hire_date")).withColumns(
        {
            "hire_year": F.year("hire_date"),
            "tenure_years": tenure_years("hire_date", as_of),
        }
    )


def repair_records(
    rows: DataFrame, values: RepairValues, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Apply the repairs to employee records.

    Returns the clean columns, any other input columns, each repaired column's original value as
    ``raw_<column>``, ``exact_salary`` as a decimal, and ``group_median``.
    """
    rows = with_repair_flags(rows)
    rows = lookup_where(
        rows, "was_salary_corrected", values.group_medians, rules.PAY_GROUP
    )
    rows = lookup_where(rows, "was_rating_imputed", values.rating_modes, ["department"])
    median = F.coalesce("group_median", F.lit(values.global_median))
    salary = F.when(F.col("was_salary_corrected"), median).otherwise(F.col("salary"))
    repaired_df = rows.withColumns(
        {
            **{f"raw_{column}": F.col(column) for column in REPAIRED_COLUMNS},
            "experience_years": F.expr(rules.REPAIRED_EXPERIENCE),
            "exact_salary": salary.cast(EXACT_SALARY_TYPE),
            "salary": salary.cast("double"),
            "age": F.expr(
                f"IF(was_age_corrected, {rules.MIN_AGE_FOR_EXPERIENCE}, age)"
            ),
            "performance_rating": F.expr("coalesce(performance_rating, mode_rating)"),
        }
    )
    return with_hire_fields(repaired_df, as_of)


def repair_snapshot(raw: DataFrame, as_of: date = rules.SNAPSHOT_DATE) -> DataFrame:
    """Apply ``repair_records`` using medians and modes computed from the snapshot itself."""
    return repair_records(raw, compute_repair_values(raw), as_of)


def clean(raw: DataFrame, as_of: date = rules.SNAPSHOT_DATE) -> DataFrame:
    """Build the clean table, with one output row per landing row."""
    return repair_snapshot(raw, as_of).selectExpr(*schemas.CLEAN.names)


def build_audit_log(repaired_df: DataFrame) -> DataFrame:
    """Return one row per repair with the employee id, column, rule, and old and new values."""
    audit_entries = F.array(
        _build_numeric_audit_entry(
            "was_exp_corrected", "experience_years", "'set_to_zero'"
        ),
        _build_numeric_audit_entry(
            "was_salary_corrected",
            "salary",
            "IF(group_median IS NULL, 'global_median', 'group_median')",
        ),
        _build_numeric_audit_entry("was_age_corrected", "age", "'experience_floor'"),
        F.expr(
            """struct(was_rating_imputed AS was_applied, 'performance_rating' AS column_name,
                      'department_mode' AS rule, NULL AS old_number, NULL AS new_number,
                      performance_rating AS new_rating)"""
        ),
    )
    return (
        repaired_df.where("was_corrected")
        .withColumn("salary", F.col("exact_salary"))
        .select("employee_id", F.inline(audit_entries))
        .where("was_applied")
        .selectExpr(
            "employee_id",
            "column_name",
            "IF(new_number IS NULL AND new_rating IS NULL, 'unresolved', rule) AS rule_name",
            "CAST(old_number AS decimal(13,3)) AS old_number",
            "CAST(new_number AS decimal(13,3)) AS new_number",
            "new_rating",
        )
    )


def _build_numeric_audit_entry(flag: str, column: str, rule: str) -> Column:
    return F.expr(
        f"""struct({flag} AS was_applied, '{column}' AS column_name, {rule} AS rule,
                   raw_{column} AS old_number, {column} AS new_number, NULL AS new_rating)"""
    )
