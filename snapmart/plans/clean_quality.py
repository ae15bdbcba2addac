"""Data quality checks for the clean layer and reports on the repairs applied.

Checks in a suite share one scan. Distinct ids are counted in a separate scan so that the only
large shuffle contains just the id column.
"""

from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.functions.labels import pass_or_fail
from snapmart.functions.numbers import percent
from snapmart.operators.constraints import ConstrainedTable, count_violations
from snapmart.operators.keys import count_distinct, find_duplicate_keys
from snapmart.operators.totals import (
    unpivot_columns,
    build_conditional_counts,
    alias_expressions,
    outer_join_all,
    union_all,
)
from snapmart.plans.cleaning import with_repair_flags

RAW_ROW_COUNT_CHECK = "Row count - raw"
CLEAN_ROW_COUNT_CHECK = "Row count - clean"
UNIQUE_IDS_CHECK = "Unique employee_ids"

# Constraints that every clean row must satisfy and that the repairs are designed to enforce.
_ROW_CONSTRAINTS = {
    "salary_positive": rules.VALID_SALARY,
    "age_experience": f"NOT ({rules.TOO_YOUNG})",
}

# Any row matching one of these conditions blocks publication of the clean table.
BLOCKING_CHECKS = {
    "Negative salaries": rules.INVALID_SALARY,
    "Age/Exp violations": rules.TOO_YOUNG,
    "Negative experience": rules.ISSUES["negative_experience"],
}

# These checks also report violations as a percentage of all rows.
_RULE_CHECKS = {**BLOCKING_CHECKS, "Negative tenure": "tenure_years < 0"}

_REPAIR_TOTALS = {
    "corrected_rows": "sum(int(was_corrected))",
    "total_corrections": "sum(correction_count)",
}

# Columns checked for nulls.
_EXPECTED_COLUMNS = (
    "employee_id",
    "department",
    "job_level",
    "salary",
    "age",
    "performance_rating",
    "hire_date",
)

_ZERO_COUNT_CHECKS = (
    *_RULE_CHECKS,
    *("Invalid job_level", "Salary > 1M", "future_hire_dates", "invalid_hire_year"),
    *(f"NULL - {column}" for column in _EXPECTED_COLUMNS if column != "age"),
)

_ANY_ISSUE = " OR ".join(rules.ISSUES.values())


def compute_row_checks(
    clean_df: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Return one row of counts for all checks that need only a scan of the clean table."""
    conditions = {
        **_RULE_CHECKS,
        **{
            get_null_check_name(column): f"{column} IS NULL"
            for column in _EXPECTED_COLUMNS
        },
        "Invalid job_level": "NOT has_known_level",
        "Salary < 0": "salary < 0",
        "Salary > 1M": f"salary > {rules.MAX_PLAUSIBLE_SALARY}",
        "future_hire_dates": f"hire_date > DATE '{as_of}'",
        "invalid_hire_year": "hire_year != year(hire_date)",
    }
    return clean_df.withColumn(
        "has_known_level", F.col("job_level").isin(*rules.JOB_LEVELS)
    ).agg(
        F.count("*").alias(CLEAN_ROW_COUNT_CHECK),
        *build_conditional_counts(conditions),
        *alias_expressions(_REPAIR_TOTALS),
    )


def get_null_check_name(column: str) -> str:
    """Return the name of the null check for a column."""
    return f"NULL - {column}"


def check_suite(
    raw_df: DataFrame, clean_df: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Return ``check_name``, ``cnt`` and ``pct`` (rule checks only) for each clean-layer check."""
    counts_df = compute_row_checks(clean_df, as_of).withColumn(
        "all_rows", F.col(CLEAN_ROW_COUNT_CHECK)
    )
    pct = F.when(F.col("check_name").isin(*_RULE_CHECKS), percent("cnt", "all_rows"))
    return union_all(
        [
            raw_df.selectExpr(
                f"'{RAW_ROW_COUNT_CHECK}' AS check_name", "count(*) AS cnt"
            ),
            count_distinct(clean_df, "employee_id", "cnt").withColumn(
                "check_name", F.lit(UNIQUE_IDS_CHECK)
            ),
            unpivot_columns(counts_df, "check_name", "cnt", keep=["all_rows"]).select(
                "check_name", "cnt", pct.alias("pct")
            ),
        ]
    )


def build_scorecard(
    raw_df: DataFrame, clean_df: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Return the actual ``cnt``, ``expected`` count and ``status`` of each quality check.

    Each landing row should produce one clean row with a unique id, exactly the rows with an
    issue should be flagged, and all other checks should report zero violations.
    """
    has_null_id = f"sign(`{get_null_check_name('employee_id')}`)"
    checks = {
        **{name: (f"`{name}`", "0", "NULL") for name in _ZERO_COUNT_CHECKS},
        "Row count - raw vs clean": (f"`{CLEAN_ROW_COUNT_CHECK}`", "raw_rows", "NULL"),
        UNIQUE_IDS_CHECK: ("ids", f"`{CLEAN_ROW_COUNT_CHECK}`", "NULL"),
        "Duplicate IDs": (
            f"`{CLEAN_ROW_COUNT_CHECK}` - ids - bigint({has_null_id})",
            "0",
            "NULL",
        ),
        "Correction flags total": ("corrected_rows", "any_issue", "total_corrections"),
    }
    check_structs = ", ".join(
        f"struct('{name}' AS check_name, {actual} AS cnt, bigint({expected}) AS expected, "
        f"bigint({corrections}) AS corrections)"
        for name, (actual, expected, corrections) in checks.items()
    )
    counts_df = outer_join_all(
        compute_row_checks(clean_df, as_of),
        count_distinct(clean_df, "employee_id", "ids"),
        raw_df.selectExpr(
            "count(*) AS raw_rows", f"count_if({_ANY_ISSUE}) AS any_issue"
        ),
    )
    return (
        counts_df.fillna(0)
        .selectExpr(f"inline(array({check_structs}))")
        .withColumn("status", pass_or_fail("cnt = expected"))
    )


def repeated_ids(df: DataFrame) -> DataFrame:
    """Return duplicate non-null employee ids, with their row counts in ``copies``."""
    return find_duplicate_keys(df.where("employee_id IS NOT NULL"), ["employee_id"])


def check_layer_constraints(layer: str, df: DataFrame) -> DataFrame:
    """Count a layer's violations of the clean table's primary key and row constraints."""
    checks = {"employee_id_not_null": "employee_id IS NOT NULL", **_ROW_CONSTRAINTS}
    table = ConstrainedTable(
        layer, df, checks, unique={"employee_id_unique": ["employee_id"]}
    )
    return count_violations(table).withColumnRenamed("table_name", "layer")


def build_summary_report(df: DataFrame) -> DataFrame:
    """Return nine summary metrics as strings. Requires ``hire_year`` and ``tenure_years``."""
    group_stats_df = df.groupBy("department", "job_level").agg(
        F.expr("count(*) AS records"),
        F.expr("min(hire_year) AS first_year"),
        F.expr("max(hire_year) AS last_year"),
        F.expr("min(tenure_years) AS shortest"),
        F.expr("max(tenure_years) AS longest"),
        F.expr("sum(CAST(tenure_years AS decimal(9,1))) AS tenure_total"),
        F.expr("count(tenure_years) AS tenures"),
    )
    # Use high-precision decimal division, because avg would cause double rounding.
    mean_tenure = (
        "CAST(sum(tenure_total) AS decimal(20,1)) / CAST(sum(tenures) AS decimal(16,0))"
    )
    metric_expressions = {
        "SUMMARY": "coalesce(sum(records), 0)",
        "Departments": "count(DISTINCT department)",
        "Job levels": "count(DISTINCT job_level)",
        "Min hire year": "min(first_year)",
        "Max hire year": "max(last_year)",
        "Min tenure": "min(shortest)",
        "Max tenure": "max(longest)",
        "Avg tenure": f"round({mean_tenure}, 1)",
    }
    metrics_df = outer_join_all(
        group_stats_df.select(alias_expressions(metric_expressions)),
        count_distinct(df, "employee_id", "Unique employees"),
    )
    string_metrics_df = metrics_df.select(
        alias_expressions({name: f"string(`{name}`)" for name in metrics_df.columns})
    )
    return unpivot_columns(string_metrics_df, "metric", "value")


def count_issues(raw_df: DataFrame) -> DataFrame:
    """Count the landing rows affected by each repairable issue and by at least one issue."""
    issues = {**rules.ISSUES, "any_issue": _ANY_ISSUE}
    counts_df = raw_df.agg(
        F.expr("count(*) AS all_rows"), *build_conditional_counts(issues)
    )
    return unpivot_columns(counts_df, "issue", "records", keep=["all_rows"]).select(
        "issue", "records", percent("records", "all_rows").alias("pct")
    )


def count_corrections(raw_df: DataFrame) -> DataFrame:
    """Count rows by the number of repairs they need. The result has at most six rows."""
    return (
        with_repair_flags(raw_df)
        .groupBy("correction_count")
        .agg(F.expr("count(*) AS records"))
        .withColumn("pct", percent("records", "sum(records) OVER ()"))
    )


def compute_repair_impact(repaired_df: DataFrame) -> DataFrame:
    """Compare department payroll, age, experience and top-rating share before and after repairs."""
    best_rating = f"'{rules.BEST_RATING}'"
    return repaired_df.groupBy("department").agg(
        F.expr("count(*) AS records"),
        F.expr("count_if(was_corrected) AS corrected_records"),
        F.expr("CAST(sum(raw_salary) AS decimal(23,3)) AS payroll_before"),
        F.expr("CAST(sum(exact_salary) AS decimal(23,3)) AS payroll_after"),
        F.expr("avg(raw_age) AS avg_age_before"),
        F.expr("avg(age) AS avg_age_after"),
        F.expr("avg(raw_experience_years) AS avg_experience_before"),
        F.expr("avg(experience_years) AS avg_experience_after"),
        F.expr(
            f"avg(100 * int(raw_performance_rating = {best_rating})) AS excellent_pct_before"
        ),
        F.expr(
            f"avg(100 * int(performance_rating = {best_rating})) AS excellent_pct_after"
        ),
    )
