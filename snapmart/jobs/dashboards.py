"""Jobs that compute the dashboard reports from a mart.

All fact rows are included regardless of status. Facts with no matching dimension row are kept and
appear under a null label. Only the hiring reports exclude facts that have no date.

``filters`` work like dashboard slicers: with ``{"country": ["Norland"]}``, all of a report's
counts, shares and ranks are computed within that country.
"""

from pyspark.sql import DataFrame, SparkSession

from snapmart import table_names
from snapmart.plans import compensation, hiring, performance, recommendations, workforce
from snapmart.plans.mart import Filters, Mart
from snapmart.sources.warehouse import Warehouse


def refresh_dashboard_model(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return one denormalised row per employee, for tools that filter a flat table."""
    model_df = workforce.denormalise_employees(Mart.at(spark, source))
    with Warehouse.at(spark, warehouse).draft() as draft:
        return draft.write(table_names.DASHBOARD_MODEL, model_df)


def workforce_cube(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return a cube of totals by department, level, country and hire year.

    ``rollup_mask`` has one bit per dimension, in that order, set when the dimension is rolled up.
    """
    cube_df = workforce.cube(Mart.at(spark, source))
    with Warehouse.at(spark, warehouse).draft() as draft:
        return draft.write(table_names.WORKFORCE_CUBE, cube_df)


def headline_kpis(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return overview KPIs: headcount, payroll, four averages, and departments and sites in use."""
    return workforce.compute_headline_kpis(Mart.at(spark, source, filters))


def headcount_by_department(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the headcount and share of each department."""
    return workforce.compute_headcount_by(
        Mart.at(spark, source, filters), "department_name"
    )


def workforce_by_location(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return each city's headcount and its share of the company and country totals."""
    return workforce.compute_headcount_by_location(Mart.at(spark, source, filters))


def workforce_by_job_level(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the headcount and share of each job level, with its position in the hierarchy."""
    return workforce.build_level_pyramid(Mart.at(spark, source, filters))


def status_distribution(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the headcount and share of each employment status."""
    return workforce.compute_headcount_by(
        Mart.at(spark, source, filters), "status_name"
    )


def work_mode_mix(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the headcount and share of each work mode."""
    return workforce.compute_headcount_by(
        Mart.at(spark, source, filters), "work_mode_name"
    )


def age_distribution(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the headcount, share and cumulative share of each age."""
    return workforce.compute_age_distribution(Mart.at(spark, source, filters))


def performance_distribution(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the headcount, share and score of each performance rating."""
    mart = Mart.at(spark, source, filters)
    return workforce.compute_headcount_by(mart, "performance_rating", "rating_score")


def average_rating_by_department(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return each department's mean rating score and its share of top ratings."""
    return performance.compute_department_scores(Mart.at(spark, source, filters))


def high_performers(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return all top-rated employees with their department, level, location, status and pay."""
    return performance.get_top_rated_employees(Mart.at(spark, source, filters))


def department_salary_ranking(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Rank departments by mean salary. Ties share a rank."""
    return compensation.rank_departments_by_salary(Mart.at(spark, source, filters))


def salary_benchmark_by_level(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the mean, range and exact quartiles of each job level's salaries."""
    return compensation.compute_level_benchmark(Mart.at(spark, source, filters))


def payroll_cost(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return payroll by department and level, exact to the cent, with totals and shares."""
    return compensation.compute_payroll_breakdown(Mart.at(spark, source, filters))


def salary_by_tenure_band(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the mean salary per tenure band: under 2, under 5, under 10 and 10+ years."""
    return compensation.compute_pay_by_tenure(Mart.at(spark, source, filters))


def pay_position_by_employee(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return each employee's salary ratio and percentile among peers at the same level and site."""
    return compensation.compare_pay_to_peers(Mart.at(spark, source, filters))


def hiring_trend_and_growth(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return hires per year, with the year-over-year change and cumulative growth."""
    return hiring.compute_yearly_trend(Mart.at(spark, source, filters))


def hiring_by_location(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return hires per country and year, with the city count and share of the year's hires."""
    return hiring.count_hires_by_country(Mart.at(spark, source, filters))


def hiring_seasonality(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the distribution of hires by quarter across all years."""
    return hiring.count_hires_by_quarter(Mart.at(spark, source, filters))


def hiring_split_by_department(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return hires per department and year, with the share of the year's hires."""
    return hiring.count_hires_by_department(Mart.at(spark, source, filters))


def turnover_by_hire_cohort(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return the termination rate per department and hire year, with the year's overall rate."""
    return hiring.compute_cohort_turnover(Mart.at(spark, source, filters))


def dashboard_recommendations(
    spark: SparkSession, source: str, filters: Filters | None = None
) -> DataFrame:
    """Return one finding and recommendation each for retention, pay, performance and hiring."""
    return recommendations.findings(Mart.at(spark, source, filters))
