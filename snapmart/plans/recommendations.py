"""Recommendations report: the worst segment relative to a benchmark for each of four topics.

Segments are ranked by their gap in headcount or payroll rather than by rate, so a large department
a few points above the company rate outranks a two-person department with one termination.
"""

from collections.abc import Callable
from dataclasses import dataclass
from itertools import count

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.functions.numbers import percent, ratio
from snapmart.operators.totals import union_all
from snapmart.plans.mart import Mart

NO_FINDING = "No segment stands out from the benchmark."
NO_ACTION = "No action is needed."


@dataclass(frozen=True)
class Topic:
    """A benchmark comparison applied to every segment, with message templates for the result."""

    name: str
    grouping: tuple[str, ...]
    segments: Callable[[DataFrame], DataFrame]
    """Maps the grouping's totals to one row per ``segment`` with ``employees``, the ``actual``
    amount, the amount ``expected`` at the benchmark, and their shared denominator ``base``."""
    finding: str
    """Format string taking the segment, its percentage and the benchmark percentage."""
    recommendation: str
    """Format string taking the segment."""
    more_is_worse: bool = True


def _benchmark_terminations(totals: DataFrame) -> DataFrame:
    return _compare_to_company_rate(
        totals,
        segment="work_mode_name || ' ' || job_level_name",
        counted=f"status_name = '{rules.TERMINATED}'",
        among="true",
    )


def _benchmark_pay(totals: DataFrame) -> DataFrame:
    """Compare each country's payroll to that expected at company-wide mean pay per job level."""
    level_window = "OVER (PARTITION BY job_level_name)"
    return (
        totals.where("is_paid")
        .withColumn(
            "level_mean",
            ratio(f"sum(payroll) {level_window}", f"sum(headcount) {level_window}"),
        )
        .groupBy(F.expr("country AS segment"))
        .agg(
            F.expr("sum(headcount) AS employees"),
            F.expr("sum(payroll) AS actual"),
            F.expr("sum(headcount * level_mean) AS expected"),
        )
        .withColumn("base", F.col("expected"))
    )


def _benchmark_lowest_ratings(totals: DataFrame) -> DataFrame:
    return _compare_to_company_rate(
        totals,
        segment="department_name",
        counted=f"performance_rating = '{rules.WORST_RATING}'",
        among="performance_rating IS NOT NULL",
    )


def _benchmark_hires(totals: DataFrame) -> DataFrame:
    return totals.where("hire_quarter IS NOT NULL").selectExpr(
        "'Q' || hire_quarter AS segment",
        "headcount AS employees",
        "headcount AS actual",
        "sum(headcount) OVER () / 4 AS expected",
        "sum(headcount) OVER () AS base",
    )


TOPICS = (
    Topic(
        name="retention",
        grouping=("work_mode_name", "job_level_name", "status_name"),
        segments=_benchmark_terminations,
        finding="Of the %s employees, %.1f%% were terminated, against %.1f%% company-wide.",
        recommendation="Start retention work with %s employees: exit reasons, growth, flexibility.",
    ),
    Topic(
        name="compensation",
        grouping=("country", "job_level_name", "is_paid"),
        segments=_benchmark_pay,
        finding="Pay in %s is %.1f%% of the company's for the same levels, not %.0f%%.",
        recommendation="Check the pay bands of %s against the local market.",
        more_is_worse=False,
    ),
    Topic(
        name="performance",
        grouping=("department_name", "performance_rating"),
        segments=_benchmark_lowest_ratings,
        finding="In %s, %.1f%% have the lowest rating, against %.1f%% company-wide.",
        recommendation="Direct coaching to %s, and calibrate its ratings with the others.",
    ),
    Topic(
        name="hiring",
        grouping=("hire_quarter",),
        segments=_benchmark_hires,
        finding="%s takes %.1f%% of all hires, against %.0f%% if they were spread evenly.",
        recommendation="Plan recruiting and onboarding capacity for the peak in %s.",
    ),
)


def findings(mart: Mart) -> DataFrame:
    """Return one row per topic with its ``segment``, metrics, ``finding`` and ``recommendation``.

    All topics share a single scan of the fact table.
    """
    flagged_mart = mart.with_facts(
        mart.facts.withColumn("is_paid", F.expr(rules.VALID_SALARY))
    )
    totals = flagged_mart.totals_by_each(
        [topic.grouping for topic in TOPICS], ["headcount", "payroll"]
    )
    return union_all(map(_build_finding, totals, TOPICS, count(1)))


def _compare_to_company_rate(
    totals: DataFrame, segment: str, counted: str, among: str
) -> DataFrame:
    """Count matches of a SQL predicate per segment, with the count expected at the company rate."""
    company_rate = ratio("sum(actual) OVER ()", "sum(base) OVER ()")
    return (
        totals.groupBy(F.expr(f"{segment} AS segment"))
        .agg(
            F.expr("sum(headcount) AS employees"),
            F.expr(f"sum(IF({counted}, headcount, 0)) AS actual"),
            F.expr(f"sum(IF({among}, headcount, 0)) AS base"),
        )
        .withColumn("expected", F.col("base") * company_rate)
    )


def _build_finding(totals: DataFrame, topic: Topic, number: int) -> DataFrame:
    excess = "actual - expected" if topic.more_is_worse else "expected - actual"
    worst_segment = (
        topic.segments(totals)
        .withColumn("excess", F.expr(f"double({excess})"))
        .where("segment IS NOT NULL AND excess >= 1")
        .selectExpr("max_by(struct(*), struct(excess, segment)) AS worst")
        .select(
            "worst.segment",
            "worst.employees",
            percent("worst.actual", "worst.base").alias("segment_pct"),
            percent("worst.expected", "worst.base").alias("benchmark_pct"),
            "worst.excess",
        )
    )
    has_finding = F.isnotnull("segment")
    finding = F.format_string(topic.finding, "segment", "segment_pct", "benchmark_pct")
    recommendation = F.format_string(topic.recommendation, "segment")
    return worst_segment.select(
        F.lit(number).alias("finding_no"),
        F.lit(topic.name).alias("topic"),
        "*",
        F.when(has_finding, finding).otherwise(NO_FINDING).alias("finding"),
        F.when(has_finding, recommendation)
        .otherwise(NO_ACTION)
        .alias("recommendation"),
    )
