"""Imputation values for invalid salaries and missing ratings.

All values are computed from the raw snapshot, before cleaning.
"""

from dataclasses import dataclass
from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.operators.joins import lookup
from snapmart.operators.keys import count_by_key
from snapmart.operators.quantiles import MEDIAN, quantiles
from snapmart.operators.running import running_totals
from snapmart.operators.sampling import with_random_key
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.sketches import estimated_quantiles
from snapmart.operators.totals import create_label_df, outer_join_all
from snapmart.rules import PAY_GROUP
from snapmart.session import run_concurrently

# The scale is 3 because a median of amounts in cents can end in half a cent.
EXACT_SALARY_TYPE = "decimal(11,3)"

# Salaries with a null department or job level contribute only to the global median.
_IS_VALID_SCOPE = f"is_total OR {rules.HAS_PAY_GROUP}"


@dataclass(frozen=True)
class RepairValues:
    """Imputation values computed from a snapshot."""

    group_medians: SizedFrame
    global_median: Decimal | None
    rating_modes: SizedFrame


def compute_repair_values(raw: DataFrame) -> RepairValues:
    """Materialize a snapshot's salary medians and rating modes, with their size statistics."""
    medians, modes = run_concurrently(
        raw.sparkSession,
        lambda: materialize(
            _compute_medians(raw), overall="max(IF(is_total, median, NULL))"
        ),
        lambda: materialize(rating_modes(raw).select("department", "mode_rating")),
    )
    group_medians = medians.where("NOT is_total").select(
        *PAY_GROUP, F.expr("median AS group_median")
    )
    return RepairValues(group_medians, medians.metrics["overall"], modes)


def compute_salary_medians(raw: DataFrame) -> DataFrame:
    """Compute the median valid salary per department and job level, plus the global median."""
    return _format_median_report(_compute_medians(raw))


def estimate_salary_medians(raw: DataFrame) -> DataFrame:
    """Approximate ``compute_salary_medians`` using one scan instead of two."""
    valid = raw.where(rules.VALID_SALARY)
    return _format_median_report(
        estimated_quantiles(valid, "salary", MEDIAN, PAY_GROUP).where(_IS_VALID_SCOPE)
    )


def rating_modes(raw: DataFrame) -> DataFrame:
    """Return each department's most frequent rating. Ties go to the first in code-point order."""
    # The first and last of the most frequent ratings differ if and only if there is a tie.
    return (
        count_by_key(
            raw.where("department IS NOT NULL"), ["department", "performance_rating"]
        )
        .selectExpr("department", "performance_rating AS rating", "copies")
        .groupBy("department")
        .agg(
            F.expr(
                "min(IF(rating IS NULL, NULL, struct(-copies, rating))) AS first_top"
            ),
            F.expr("max(IF(rating IS NULL, NULL, struct(copies, rating))) AS last_top"),
            F.expr("sum(IF(rating IS NULL, 0, copies)) AS rated_rows"),
            F.expr("sum(IF(rating IS NULL, copies, 0)) AS missing_rows"),
        )
        .selectExpr(
            "department",
            "first_top.rating AS mode_rating",
            "coalesce(last_top.copies, 0) AS mode_rows",
            "rated_rows",
            "missing_rows",
            "NOT first_top.rating <=> last_top.rating AS is_tie",
        )
    )


def sample_missing_ratings(raw: DataFrame, seed: int = rules.SEED) -> DataFrame:
    """Sample a rating for each unrated row from its department's rating distribution.

    Unlike mode imputation, this preserves the distribution. Each rating gets an integer range as
    wide as its count, and each row draws a random integer (``ticket``). The range join uses as many
    buckets (``book``) as the department has distinct ratings, so a row joins to only a few ranges.
    """
    rated = raw.where("department IS NOT NULL AND performance_rating IS NOT NULL")
    rating_counts = materialize(
        count_by_key(rated, ["department", "performance_rating"])
    )
    increments = {"tickets": "copies", "labels": "1"}
    ranges = running_totals(
        rating_counts, ["performance_rating"], increments, within=["department"]
    ).selectExpr(
        "*",
        "tickets_before + copies - 1 AS last_ticket",
        "(tickets_total - 1) DIV labels_total + 1 AS book_size",
    )
    sampling_params = ranges.where("labels_before = 0").select(
        "department", "tickets_total", "book_size"
    )
    bucketed_ranges = ranges.selectExpr(
        "department",
        "explode(sequence(tickets_before DIV book_size, last_ticket DIV book_size)) AS book",
        "tickets_before AS first_ticket",
        "last_ticket",
        "performance_rating AS imputed_rating",
    )

    unrated = raw.where("performance_rating IS NULL").select(
        "employee_id", "department"
    )
    random_draws = (
        lookup(
            with_random_key(unrated, seed, "draw"),
            rating_counts.derive(sampling_params),
            ["department"],
        )
        .selectExpr("*", "pmod(draw, tickets_total) AS ticket")
        .selectExpr("*", "ticket DIV book_size AS book")
    )
    return (
        lookup(random_draws, materialize(bucketed_ranges), ["department", "book"])
        .where("ticket IS NULL OR ticket BETWEEN first_ticket AND last_ticket")
        .select("employee_id", "department", "imputed_rating")
    )


def _compute_medians(raw: DataFrame) -> DataFrame:
    valid = raw.where(rules.VALID_SALARY)
    medians = quantiles(valid, "salary", MEDIAN, PAY_GROUP, with_total=True).frame
    return medians.where(_IS_VALID_SCOPE).withColumn(
        "median", F.col("median").cast(EXACT_SALARY_TYPE)
    )


def _format_median_report(medians: DataFrame) -> DataFrame:
    with_scope = medians.withColumn("scope", F.expr("IF(is_total, 'global', 'group')"))
    global_placeholder = create_label_df(medians.sparkSession, "scope", ["global"])
    return outer_join_all(
        with_scope, global_placeholder, keys=["scope", *PAY_GROUP]
    ).selectExpr(
        "scope",
        *PAY_GROUP,
        "coalesce(value_count, 0) AS salaries",
        "double(median) AS median_salary",
    )
