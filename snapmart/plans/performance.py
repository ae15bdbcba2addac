"""Performance reports: rating scores per department and top-rated employees."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.functions.numbers import percent, ratio
from snapmart.plans.mart import Mart

_TOP_SCORE = rules.RATING_SCORES[rules.BEST_RATING]


def compute_department_scores(mart: Mart) -> DataFrame:
    """Compute each department's mean score and top-rated percentage, ignoring null scores."""
    rated_count = "sum(IF(rating_score IS NULL, 0, headcount))"
    top_rated_count = f"sum(IF(rating_score = {_TOP_SCORE}, headcount, 0))"
    return (
        mart.totals("department_name", "rating_score")
        .groupBy("department_name")
        .agg(
            F.expr("sum(headcount) AS headcount"),
            F.expr(f"{rated_count} AS rated"),
            ratio("sum(rating_score * headcount)", rated_count).alias(
                "avg_rating_score"
            ),
            percent(top_rated_count, rated_count).alias("high_performer_pct"),
        )
    )


def get_top_rated_employees(mart: Mart) -> DataFrame:
    """Return top-rated employees with department, level, location, status, salary and tenure."""
    labels = ("department_name", "job_level_name", "country", "city", "status_name")
    with_rating = mart.label(mart.facts, "performance_rating")
    top_rated = with_rating.where(F.col("performance_rating") == rules.BEST_RATING)
    return mart.label(top_rated, *labels).select(
        "employee_id", *labels, "salary", "tenure_years"
    )
