"""Queries for the overview and workforce pages: headcounts and filterable dashboard tables.

All fact rows are included, regardless of status. Rows with an orphan key get a null label.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.functions.labels import label_index
from snapmart.functions.numbers import percent, ratio
from snapmart.operators.running import running_totals
from snapmart.operators.sizing import materialize
from snapmart.plans.mart import PAYROLL_TYPE, Mart
from snapmart.star_model import DEPARTMENT, LOCATION, MEASURES

_MODEL_LABELS = (
    "department_name",
    "job_level_name",
    "country",
    "city",
    "hire_date",
    "hire_year",
    "hire_quarter",
    "hire_month",
    "performance_rating",
    "rating_score",
    "status_name",
    "work_mode_name",
)

# Dashboard filter columns, from the most to the least significant bit of ``rollup_mask``.
CUBE_LABELS = ("department_name", "job_level_name", "country", "hire_year")


def denormalise_employees(mart: Mart) -> DataFrame:
    """Return the fact rows with their foreign keys replaced by labels from all seven dimensions."""
    labelled_df = mart.label(mart.facts, *_MODEL_LABELS)
    return labelled_df.selectExpr("employee_id", *_MODEL_LABELS, *MEASURES)


def compute_headline_kpis(mart: Mart) -> DataFrame:
    """Return a single row with the eight KPIs of the overview page."""
    rated_count = "sum(IF(rating_score IS NULL, 0, headcount))"
    return mart.totals(DEPARTMENT.found_key, LOCATION.found_key, "rating_score").agg(
        F.expr("coalesce(sum(headcount), 0) AS headcount"),
        F.sum("payroll").cast(PAYROLL_TYPE).alias("payroll"),
        ratio("sum(payroll)", "sum(headcount)").alias("avg_salary"),
        ratio("sum(tenure_total)", "sum(headcount)").alias("avg_tenure"),
        ratio("sum(age_total)", "sum(headcount)").alias("avg_age"),
        ratio("sum(rating_score * headcount)", rated_count).alias("avg_rating_score"),
        F.count_distinct(DEPARTMENT.found_key).alias("departments"),
        F.count_distinct(LOCATION.found_key).alias("locations"),
    )


def compute_headcount_by(mart: Mart, *labels: str) -> DataFrame:
    """Return ``headcount`` and its ``pct`` of the workforce, grouped by the given labels."""
    share = percent("headcount", "sum(headcount) OVER ()")
    return mart.totals(*labels).select(*labels, "headcount", share.alias("pct"))


def compute_headcount_by_location(mart: Mart) -> DataFrame:
    """Return the headcount per city, with its percentage of the overall and country totals."""
    return (
        compute_headcount_by(mart, "country", "city")
        .withColumn(
            "country_headcount", F.expr("sum(headcount) OVER (PARTITION BY country)")
        )
        .withColumn("pct_of_country", percent("headcount", "country_headcount"))
    )


def build_level_pyramid(mart: Mart) -> DataFrame:
    """Return the headcount per job level, with ``position`` counted from the most senior level."""
    position = label_index("job_level_name", rules.JOB_LEVELS[::-1])
    return compute_headcount_by(mart, "job_level_name").select(
        "job_level_name", position.alias("position"), "headcount", "pct"
    )


def compute_age_distribution(mart: Mart) -> DataFrame:
    """Return the headcount per age, with its percentage and cumulative percentage."""
    age_counts = materialize(
        mart.facts.groupBy("age").agg(F.expr("count(*) AS headcount"))
    )
    return running_totals(age_counts, ["age"], {"headcount": "headcount"}).select(
        "age",
        "headcount",
        percent("headcount", "headcount_total").alias("pct"),
        percent("headcount_before + headcount", "headcount_total").alias(
            "cumulative_pct"
        ),
    )


def cube(mart: Mart) -> DataFrame:
    """Aggregate over every subset of the dashboard filter columns.

    The sixteen grouping sets are computed from the finest-grain aggregate, not the fact rows.
    """
    return (
        mart.totals(*CUBE_LABELS)
        .cube(*CUBE_LABELS)
        .agg(
            F.expr("int(grouping_id()) AS rollup_mask"),
            F.expr("sum(headcount) AS headcount"),
            F.sum("payroll").cast(PAYROLL_TYPE).alias("payroll"),
            ratio("sum(payroll)", "sum(headcount)").alias("avg_salary"),
            ratio("sum(tenure_total)", "sum(headcount)").alias("avg_tenure"),
        )
        .select(
            "rollup_mask",
            *CUBE_LABELS,
            "headcount",
            "payroll",
            "avg_salary",
            "avg_tenure"
        )
    )
