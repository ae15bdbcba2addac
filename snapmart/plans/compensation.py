"""Reports for the compensation page. Salaries are used as stored unless noted otherwise."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.functions.labels import first_matching_label, label_index
from snapmart.functions.numbers import percent, ratio
from snapmart.operators.joins import lookup
from snapmart.operators.quantiles import EXTREMES, MEDIAN, QUARTILES, quantiles
from snapmart.operators.ranks import with_ranks
from snapmart.operators.sizing import materialize
from snapmart.operators.totals import outer_join_all
from snapmart.plans.mart import PAYROLL_TYPE, Mart
from snapmart.schemas import MONEY
from snapmart.session import run_concurrently

# Tenure bands in years. The first matching condition applies.
TENURE_BANDS = {
    "negative": "tenure_years < 0",
    "0-2": "tenure_years < 2",
    "2-5": "tenure_years < 5",
    "5-10": "tenure_years < 10",
    "10+": "tenure_years >= 10",
}

# Keys that define an employee's peer group for salary comparisons.
_PEER_GROUP_KEYS = ("location_key", "job_level_key")


def rank_departments_by_salary(mart: Mart) -> DataFrame:
    """Rank departments by mean salary. The null department is left unranked."""
    # Twenty decimal places distinguish means that would compare equal as doubles.
    exact_mean = F.col("payroll").cast(PAYROLL_TYPE) / F.col("headcount").cast(
        "decimal(17,0)"
    )
    rank_window = Window.orderBy(F.isnull("department_name"), exact_mean.desc())
    return mart.totals("department_name").select(
        "department_name",
        "headcount",
        ratio("payroll", "headcount").alias("avg_salary"),
        F.when(F.isnotnull("department_name"), F.rank().over(rank_window)).alias(
            "salary_rank"
        ),
    )


def compute_level_benchmark(mart: Mart) -> DataFrame:
    """Compute the salary mean, range and exact quartiles for each job level."""
    level_column = "job_level_name"
    salary_quantiles = quantiles(
        mart.label(mart.facts, level_column),
        "salary",
        EXTREMES | QUARTILES,
        by=[level_column],
    )
    return outer_join_all(
        mart.totals(level_column), salary_quantiles.frame, keys=[level_column]
    ).select(
        level_column,
        "headcount",
        ratio("payroll", "headcount").alias("avg_salary"),
        F.col("min_value").cast(MONEY).alias("min_salary"),
        *(F.expr(f"double({name}) AS {name}_salary") for name in QUARTILES),
        F.col("max_value").cast(MONEY).alias("max_salary"),
    )


def compute_payroll_breakdown(mart: Mart) -> DataFrame:
    """Compute payroll by department and level, with department subtotals and percent of total."""
    department_payroll = F.expr("sum(payroll) OVER (PARTITION BY department_name)")
    return (
        mart.totals("department_name", "job_level_name")
        .withColumn("pct_of_total", percent("payroll", "sum(payroll) OVER ()"))
        .select(
            "department_name",
            "job_level_name",
            "headcount",
            F.col("payroll").cast(PAYROLL_TYPE),
            ratio("payroll", "headcount").alias("avg_salary"),
            department_payroll.cast(PAYROLL_TYPE).alias("department_payroll"),
            "pct_of_total",
        )
    )


def compute_pay_by_tenure(mart: Mart) -> DataFrame:
    """Compute the headcount and mean salary for each tenure band."""
    band = first_matching_label(
        {name: F.expr(condition) for name, condition in TENURE_BANDS.items()}
    )
    return (
        mart.facts.groupBy(band.alias("tenure_band"))
        .agg(F.expr("count(*) AS headcount"), F.expr("sum(salary) AS payroll"))
        .select(
            "tenure_band",
            label_index("tenure_band", list(TENURE_BANDS), start=0).alias("position"),
            "headcount",
            ratio("payroll", "headcount").alias("avg_salary"),
        )
    )


def compare_pay_to_peers(mart: Mart) -> DataFrame:
    """Compute each valid salary's ratio to median and percentile within its location and level."""
    valid_df = mart.facts.where(rules.VALID_SALARY).select(
        "employee_id", "salary", *_PEER_GROUP_KEYS
    )
    ranked_df, medians = run_concurrently(
        valid_df.sparkSession,
        lambda: with_ranks(valid_df, "salary", _PEER_GROUP_KEYS),
        lambda: materialize(
            quantiles(valid_df, "salary", MEDIAN, _PEER_GROUP_KEYS).frame.drop(
                "value_count"
            )
        ),
    )
    return lookup(ranked_df, medians, _PEER_GROUP_KEYS, "inner").select(
        "employee_id",
        "salary",
        F.expr("value_count AS peers"),
        F.expr("double(median) AS peer_median"),
        ratio("salary", "median").alias("pay_ratio"),
        ratio("lower_values", "greatest(value_count - 1, 1)").alias("pay_percentile"),
    )
