"""Section definitions for the dashboard and exploration reports and their stored tables."""

import inspect
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.jobs import dashboards, profiling
from snapmart.sources.tables import Tables


@dataclass(frozen=True)
class Section:
    """A titled report section showing a job's result. Up to two ``keys`` identify each row."""

    title: str
    job: Callable[..., DataFrame]
    keys: Sequence[str] = ()
    plotted: str | None = None
    """The column to chart. If None, each column is treated as a separate metric."""

    @property
    def name(self) -> str:
        return self.job.__name__

    @property
    def labels(self) -> list[Column]:
        """The key columns, cast to string and aliased as ``label`` and ``sublabel``."""
        aliased_keys = zip(("label", "sublabel"), [*self.keys, "NULL", "NULL"])
        return [
            F.expr(f"CAST({key} AS string) AS {alias}") for alias, key in aliased_keys
        ]

    def compute(self, tables: Tables, **options: object) -> DataFrame:
        """Run the job on already opened tables, passing only the options it accepts."""
        params = inspect.signature(self.job).parameters
        return self.job(
            tables.spark, tables, **{k: v for k, v in options.items() if k in params}
        )


_DEPARTMENT = ("department_name",)
_LEVEL = ("job_level_name",)
_PAY_RANKING = Section(
    "Pay per department",
    dashboards.department_salary_ranking,
    _DEPARTMENT,
    "avg_salary",
)

DASHBOARD_PAGES = {
    "overview": (
        Section("Key figures", dashboards.headline_kpis),
        Section(
            "Departments", dashboards.headcount_by_department, _DEPARTMENT, "headcount"
        ),
        _PAY_RANKING,
        Section(
            "Work modes", dashboards.work_mode_mix, ("work_mode_name",), "headcount"
        ),
    ),
    "workforce": (
        Section("Ages", dashboards.age_distribution, ("age",), "headcount"),
        Section(
            "Sites", dashboards.workforce_by_location, ("country", "city"), "headcount"
        ),
        Section("Job levels", dashboards.workforce_by_job_level, _LEVEL, "headcount"),
    ),
    "compensation": (
        _PAY_RANKING,
        Section(
            "Pay per level", dashboards.salary_benchmark_by_level, _LEVEL, "avg_salary"
        ),
        Section(
            "Pay by tenure",
            dashboards.salary_by_tenure_band,
            ("tenure_band",),
            "avg_salary",
        ),
        Section(
            "Ratings",
            dashboards.performance_distribution,
            ("performance_rating",),
            "headcount",
        ),
    ),
    "hiring": (
        Section(
            "Hires per year",
            dashboards.hiring_trend_and_growth,
            ("hire_year",),
            "hires",
        ),
        Section(
            "Hires per quarter",
            dashboards.hiring_seasonality,
            ("hire_quarter",),
            "hires",
        ),
        Section(
            "Hires per department",
            dashboards.hiring_split_by_department,
            ("hire_year", *_DEPARTMENT),
            "hires",
        ),
    ),
    "recommendations": (
        Section("Findings", dashboards.dashboard_recommendations, ("topic",), "excess"),
    ),
}

EXPLORATION = (
    Section("At a glance", profiling.explore_raw_snapshot),
    Section("Numeric columns", profiling.profile_numeric_summary, ("column_name",)),
    Section("Gaps", profiling.profile_missing_values, ("column_name",)),
    Section("Repeats", profiling.profile_duplicates),
    Section("Labels", profiling.profile_value_counts, ("column_name", "value")),
    Section("Job levels", profiling.profile_level_pyramid, ("job_level",)),
    Section("Ages", profiling.age_histogram, ("bin_no",)),
    Section("Ages per department", profiling.age_box_by_department, ("department",)),
    Section("Tenures", profiling.tenure_histogram, ("bin_no",)),
    Section(
        "Tenures per department", profiling.tenure_box_by_department, ("department",)
    ),
    Section("Hire dates", profiling.hire_date_span),
    Section("Hires per month", profiling.hiring_heatmap, ("hire_year",)),
    Section("Salaries", profiling.salary_histogram, ("bin_no",)),
    Section("Salaries per level", profiling.salary_box_by_level, ("job_level",)),
    Section("Ratings", profiling.profile_rating_distribution, ("performance_rating",)),
    Section(
        "Ratings per department", profiling.rating_mix_by_department, ("department",)
    ),
    Section(
        "Where the defects are",
        profiling.anomalies_by_department,
        ("anomaly", "department"),
    ),
)
