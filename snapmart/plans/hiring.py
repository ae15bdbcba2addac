"""Hiring reports. Each fact row is one hire; rows missing from the date dimension are excluded."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.functions.numbers import percent
from snapmart.operators.totals import create_label_df, outer_join_all
from snapmart.plans.mart import Mart

_YEAR_WINDOW = "OVER (PARTITION BY hire_year)"


def compute_yearly_trend(mart: Mart) -> DataFrame:
    """Compute yearly hires, the running total and year-over-year change, zero-filling gap years."""
    gap_end_year = "coalesce(lead(hire_year) OVER (ORDER BY hire_year) - 1, hire_year)"
    previous_hires = "lag(hires) OVER (ORDER BY hire_year)"
    return (
        _count_hires(mart, "hire_year")
        .selectExpr("hire_year AS first_year", f"{gap_end_year} AS last_year", "hires")
        .withColumn("hire_year", F.expr("explode(sequence(first_year, last_year))"))
        .selectExpr("hire_year", "IF(hire_year = first_year, hires, 0) AS hires")
        .select(
            "*",
            F.expr("sum(hires) OVER (ORDER BY hire_year) AS cumulative_hires"),
            percent(f"hires - {previous_hires}", previous_hires).alias("change_pct"),
        )
    )


def count_hires_by_country(mart: Mart) -> DataFrame:
    """Count hires and cities per year and country, with each country's share of the year's hires."""
    return (
        _count_hires(mart, "hire_year", "country", "city")
        .groupBy("hire_year", "country")
        .agg(F.expr("sum(hires) AS hires"), F.expr("count(city) AS cities"))
        .withColumn("pct_of_year", percent("hires", f"sum(hires) {_YEAR_WINDOW}"))
    )


def count_hires_by_department(mart: Mart) -> DataFrame:
    """Count hires per year and department, with each department's share of the year's hires."""
    pct_of_year = percent("hires", f"sum(hires) {_YEAR_WINDOW}")
    return _count_hires(mart, "hire_year", "department_name").withColumn(
        "pct_of_year", pct_of_year
    )


def count_hires_by_quarter(mart: Mart) -> DataFrame:
    """Count hires in each of the four quarters across all years."""
    quarters = create_label_df(mart.facts.sparkSession, "hire_quarter", [1, 2, 3, 4])
    return (
        outer_join_all(
            quarters, _count_hires(mart, "hire_quarter"), keys=["hire_quarter"]
        )
        .fillna({"hires": 0})
        .withColumn("pct", percent("hires", "sum(hires) OVER ()"))
    )


def compute_cohort_turnover(mart: Mart) -> DataFrame:
    """Compute the termination rate of each hire-year cohort, per department and overall."""
    cohort_pct = percent(
        f"sum(terminated) {_YEAR_WINDOW}", f"sum(hired) {_YEAR_WINDOW}"
    )
    return (
        _count_hires(mart, "hire_year", "department_name", "status_name")
        .groupBy("hire_year", "department_name")
        .agg(
            F.expr("sum(hires) AS hired"),
            F.expr(
                f"sum(IF(status_name = '{rules.TERMINATED}', hires, 0)) AS terminated"
            ),
        )
        .withColumns(
            {"terminated_pct": percent("terminated", "hired"), "cohort_pct": cohort_pct}
        )
    )


def _count_hires(mart: Mart, period: str, *labels: str) -> DataFrame:
    totals = mart.totals(period, *labels)
    return totals.where(F.isnotnull(period)).selectExpr(
        period, *labels, "headcount AS hires"
    )
