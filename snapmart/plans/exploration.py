"""DataFrames for the exploratory charts of the raw snapshot."""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import date

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.functions.dates import parse_iso_date
from snapmart.functions.labels import label_index
from snapmart.functions.numbers import percent, rounded_percent
from snapmart.operators.distributions import box_stats, histogram, outliers
from snapmart.operators.keys import count_by_key, count_distinct
from snapmart.operators.quantiles import MEDIAN, QUARTILES, quantiles
from snapmart.operators.running import with_row_number, running_totals
from snapmart.operators.sampling import sample_rows
from snapmart.operators.sizing import materialize
from snapmart.operators.totals import (
    unpivot_columns,
    build_conditional_counts,
    alias_expressions,
    outer_join_all,
)
from snapmart.operators.trimming import trim_outliers
from snapmart.plans.cleaning import with_hire_fields

# Histogram bin counts and the scatter plot sample size.
AGE_BINS = 30
TENURE_BINS = 30
SALARY_BINS = 50
SCATTER_POINTS = 10_000

# The main data quality checks, evaluated before cleaning: the age rule uses raw experience values.
_DEFECTS = {
    "nonpositive_salaries": rules.INVALID_SALARY,
    "age_violations": rules.TOO_YOUNG,
    "missing_ratings": rules.ISSUES["missing_rating"],
}
_ANOMALIES = {
    "nonpositive_salary": rules.INVALID_SALARY,
    "age_experience": rules.TOO_YOUNG,
}

PREVIEW_ROWS = 3


@dataclass(frozen=True)
class SnapshotOverview:
    rows: int
    columns: int
    column_types: dict[str, str]
    preview: list[dict[str, object]]
    findings: list[str]

    def __str__(self) -> str:
        types = ", ".join(
            f"{name} {dtype}" for name, dtype in self.column_types.items()
        )
        shape = (
            f"The snapshot has {self.rows:,} rows and {self.columns} columns: {types}."
        )
        return "\n".join(
            [shape, *(f"Preview: {row}" for row in self.preview), *self.findings]
        )


def overview(raw: DataFrame, findings: Row) -> SnapshotOverview:
    """Return the shape, column types, preview rows and formatted ``compute_key_findings`` row."""

    def format_defect(name: str) -> str:
        return f"{findings[name]:,} ({findings[f'{name}_pct'] or 0:.2f}%)"

    median = findings.median_valid_salary
    return SnapshotOverview(
        rows=findings.total_records,
        columns=len(raw.columns),
        column_types=dict(raw.dtypes),
        preview=[row.asDict() for row in raw.take(PREVIEW_ROWS)],
        findings=[
            f"Employees: {findings.unique_employees:,}",
            f"Departments: {findings.departments:,}",
            f"Job levels: {findings.job_levels:,}",
            "Median valid salary: " + ("none" if median is None else f"{median:,.2f}"),
            f"Salaries of zero or less: {format_defect('nonpositive_salaries')}",
            f"Too young for their experience: {format_defect('age_violations')}",
            f"Without a rating: {format_defect('missing_ratings')}",
        ],
    )


def compute_key_findings(raw: DataFrame) -> DataFrame:
    """Return one row with the row count, distinct counts, median salary and defect metrics."""
    count_columns = ("total_records", *_DEFECTS)
    group_counts = raw.groupBy("department", "job_level").agg(
        F.expr("count(*) AS total_records"), *build_conditional_counts(_DEFECTS)
    )
    overall_counts = group_counts.agg(
        F.expr("count(DISTINCT department) AS departments"),
        F.expr("count(DISTINCT job_level) AS job_levels"),
        *alias_expressions(
            {name: f"coalesce(sum({name}), 0)" for name in count_columns}
        ),
    )
    employee_count = count_distinct(raw, "employee_id", "unique_employees")
    median = quantiles(raw.where(rules.VALID_SALARY), "salary", MEDIAN).frame
    defect_columns = (
        (name, percent(name, "total_records").alias(f"{name}_pct")) for name in _DEFECTS
    )
    return outer_join_all(overall_counts, employee_count, median).select(
        "total_records",
        "unique_employees",
        "departments",
        "job_levels",
        F.expr("double(median) AS median_valid_salary"),
        *(column for count_and_pct in defect_columns for column in count_and_pct),
    )


def build_level_pyramid(raw: DataFrame) -> DataFrame:
    """Return each job level's share of all rows, ranked from highest to lowest level."""
    return _compute_label_shares(
        raw, "job_level", rules.JOB_LEVELS[::-1], base=F.count("*")
    )


def compute_rating_distribution(raw: DataFrame) -> DataFrame:
    """Return each rating's share of the rows with a valid rating, ranked from best to worst."""
    rated_count = F.count_if(F.col("performance_rating").isin(*rules.RATINGS))
    return _compute_label_shares(
        raw, "performance_rating", rules.RATINGS, base=rated_count
    )


def compute_rating_shares_by_department(raw: DataFrame) -> DataFrame:
    """Return each department's ``rated`` row count and its percentage breakdown by rating."""
    columns = {rating.lower().replace(" ", "_"): rating for rating in rules.RATINGS}
    return (
        raw.where("department IS NOT NULL AND performance_rating IS NOT NULL")
        .groupBy("department")
        .agg(
            *(
                F.count_if(F.col("performance_rating") == r).alias(c)
                for c, r in columns.items()
            )
        )
        .withColumn("rated", F.expr(" + ".join(columns)))
        .select(
            "department",
            "rated",
            *(percent(c, "rated").alias(f"{c}_pct") for c in columns),
        )
    )


def rank_departments_by_anomalies(raw: DataFrame) -> DataFrame:
    """Rank departments separately by invalid salaries and by age rule violations."""
    per_department = raw.groupBy("department").agg(
        *build_conditional_counts(_ANOMALIES)
    )
    counts = materialize(
        unpivot_columns(
            per_department, "anomaly", "records", keep=["department"]
        ).where("records > 0")
    )
    # Rows with a null department count towards the total but are excluded from the ranking.
    increments = {"departments": "int(department IS NOT NULL)", "records": "records"}
    return (
        running_totals(
            counts, [F.desc("records"), "department"], increments, within=["anomaly"]
        )
        .where("department IS NOT NULL")
        .selectExpr(
            "anomaly",
            "department",
            "records",
            "int(departments_before + 1) AS position",
            "records_total AS total_records",
        )
    )


def sample_age_experience(
    raw: DataFrame, size: int = SCATTER_POINTS, seed: int = rules.SEED
) -> DataFrame:
    """Return a reproducible sample of age and experience values, flagging age rule violations."""
    points = raw.select("employee_id", "department", "age", "experience_years")
    is_violation = F.expr(f"coalesce({rules.TOO_YOUNG}, false)")
    return sample_rows(points, size, seed).withColumn("is_violation", is_violation)


def build_age_histogram(raw: DataFrame) -> DataFrame:
    """Build an equal-width histogram of ages, including the median."""
    return histogram(
        _count_frequencies(raw, ["age"]), "age", AGE_BINS, MEDIAN, weight="copies"
    )


def build_tenure_histogram(
    raw: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Build an equal-width tenure histogram, with quartiles, for employees hired by ``as_of``."""
    tenures = _count_tenure_frequencies(raw, [], as_of)
    return histogram(tenures, "tenure_years", TENURE_BINS, QUARTILES, weight="copies")


def build_salary_histogram(raw: DataFrame) -> DataFrame:
    """Build an equal-width histogram of valid salaries, including the median."""
    return histogram(raw.where(rules.VALID_SALARY), "salary", SALARY_BINS, MEDIAN)


def build_age_boxplot(raw: DataFrame) -> DataFrame:
    """Compute box plot statistics for age per department, ranked by median."""
    return _build_department_boxplot(
        _count_frequencies(raw, ["department", "age"]), "age"
    )


def build_tenure_boxplot(
    raw: DataFrame, as_of: date = rules.SNAPSHOT_DATE
) -> DataFrame:
    """Compute box plot statistics for tenure per department, ranked by median."""
    return _build_department_boxplot(
        _count_tenure_frequencies(raw, ["department"], as_of), "tenure_years"
    )


def build_salary_boxplot(raw: DataFrame) -> DataFrame:
    """Compute box plot statistics for valid salaries per job level, lowest level first."""
    stats = box_stats(
        _filter_valid_salary_and_level(raw), "salary", ["job_level"]
    ).frame
    ranked_stats = stats.withColumn(
        "position", label_index("job_level", rules.JOB_LEVELS)
    )
    return _format_boxplot_report(ranked_stats, "job_level")


def find_salary_outliers(raw: DataFrame) -> DataFrame:
    """Return employees whose salary is outside the box plot fences for their job level."""
    return outliers(
        _filter_valid_salary_and_level(raw), "salary", ["job_level"]
    ).selectExpr(
        "employee_id",
        *rules.PAY_GROUP,
        "salary",
        "double(low_fence) AS low_fence",
        "double(high_fence) AS high_fence",
    )


def compute_salary_bands(raw: DataFrame) -> DataFrame:
    """Compute the range of valid salaries per department and level after trimming outliers."""
    salaries = raw.where(rules.VALID_SALARY).where(rules.HAS_PAY_GROUP)
    return trim_outliers(salaries, "salary", rules.PAY_GROUP).selectExpr(
        *rules.PAY_GROUP,
        "passes AS rounds",
        "kept",
        "removed",
        "low AS band_low",
        "double(median) AS band_median",
        "high AS band_high",
    )


def summarise_hire_dates(raw: DataFrame) -> DataFrame:
    """Return one row with the hire date range and counts of valid, unparseable and null dates."""
    return raw.select("hire_date", parse_iso_date("hire_date").alias("day")).selectExpr(
        "min(day) AS first_hire",
        "max(day) AS last_hire",
        "year(max(day)) - year(min(day)) AS span_years",
        "count(day) AS readable_dates",
        "count(hire_date) - count(day) AS unreadable_dates",
        "count(*) - count(hire_date) AS null_dates",
    )


def build_hiring_heatmap(raw: DataFrame) -> DataFrame:
    """Pivot hire counts into one row per year and one column per month, plus a yearly total."""
    month_conditions = {
        f"m{month:02d}": f"hire_month = {month}" for month in range(1, 13)
    }
    return (
        raw.select(parse_iso_date("hire_date").alias("day"))
        .selectExpr("year(day) AS hire_year", "month(day) AS hire_month")
        .groupBy("hire_year")
        .agg(
            *build_conditional_counts(month_conditions),
            F.expr("count(hire_month) AS hires"),
        )
        .where("hires > 0")
    )


def _compute_label_shares(
    raw: DataFrame, column: str, labels: Sequence[str], base: Column
) -> DataFrame:
    """Return each label's count and percentage of ``base``. Absent labels get null rather than 0."""
    count_exprs = (F.count_if(F.col(column) == label).alias(label) for label in labels)
    counts = raw.agg(base.alias("base"), *count_exprs)
    return unpivot_columns(counts, column, "found", keep=["base"]).select(
        column,
        label_index(column, labels).alias("position"),
        F.expr("nullif(found, 0) AS records"),
        rounded_percent("nullif(found, 0)", "base").alias("pct"),
    )


def _filter_valid_salary_and_level(raw: DataFrame) -> DataFrame:
    return raw.where(rules.VALID_SALARY).where(
        F.col("job_level").isin(*rules.JOB_LEVELS)
    )


def _count_frequencies(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Count values in one scan. Age and tenure have low cardinality; charts need only the counts."""
    return materialize(count_by_key(df, columns)).frame


def _count_tenure_frequencies(
    raw: DataFrame, group_by: Sequence[str], as_of: date
) -> DataFrame:
    tenures = _count_frequencies(
        with_hire_fields(raw, as_of), [*group_by, "tenure_years"]
    )
    return tenures.where("tenure_years >= 0")


def _build_department_boxplot(frequencies: DataFrame, value_column: str) -> DataFrame:
    with_department = frequencies.where("department IS NOT NULL")
    stats = box_stats(with_department, value_column, ["department"], weight="copies")
    return _format_boxplot_report(
        with_row_number(stats, ["median", "department"], "position"), "department"
    )


def _format_boxplot_report(stats: DataFrame, label_column: str) -> DataFrame:
    stat_columns = (*QUARTILES, "whisker_low", "whisker_high")
    as_doubles = alias_expressions({name: f"double({name})" for name in stat_columns})
    return stats.select(label_column, "position", "records", *as_doubles, "outliers")
