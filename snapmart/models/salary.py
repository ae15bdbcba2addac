"""Predict an employee's salary from department, level, location, rating and experience.

Pay effects are multiplicative, so the model is a ridge regression on log salary. This also keeps
predictions positive and limits the influence of a few outlier salaries in the millions.
"""

from dataclasses import dataclass

from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.models.training import (
    AdditiveModel,
    Features,
    is_held_out,
    bucket_years_sql,
)
from snapmart.operators.joins import lookup
from snapmart.operators.quantiles import MEDIAN, quantiles
from snapmart.operators.sizing import materialize
from snapmart.plans.mart import Mart

# Shrinks each coefficient towards zero with the weight of about this many average employees.
_REGULARIZATION = 1.0

# The baseline predicts the median of these groups, as the cleaning step does.
_BASELINE_GROUP = ("department_key", "job_level_key")

_IS_TRAINING = f"{rules.VALID_SALARY} AND NOT is_holdout"


@dataclass(frozen=True)
class SalaryModelReport:
    holdout_rows: int
    model_error: float | None
    baseline_error: float | None
    """Mean absolute errors on the holdout set."""


def build_features(max_years: int) -> Features:
    """Define the model features, capping experience and tenure at ``max_years``."""
    return Features(
        labels={
            "of_department": "department_name",
            "of_level": "job_level_name",
            "of_country": "country",
            "of_site": "country || '/' || city",
            "of_rating": "performance_rating",
        },
        numbers={
            "per_year_of_experience": bucket_years_sql(
                "experience_years", 1, max_years
            ),
            "per_3_years_of_tenure": bucket_years_sql("tenure_years", 3, max_years),
        },
    )


def fit_model(mart: Mart, features: Features) -> AdditiveModel | None:
    """Fit log salary on training rows with a valid salary. Return None if there are none."""
    training_groups = materialize(
        _prepare_employee_features(mart, features)
        .where(_IS_TRAINING)
        .groupBy(*features.names)
        .agg(F.expr("count(*) AS weight"), F.expr("avg(ln(salary)) AS label")),
        employees="sum(weight)",
        spread="stddev_pop(label)",
    )
    if not training_groups.rows:
        return None
    regression = LinearRegression(
        weightCol="weight",
        # MLlib divides the penalty by the standard deviation of the label.
        regParam=_REGULARIZATION
        * training_groups.metrics["spread"]
        / training_groups.metrics["employees"],
        standardization=False,
        solver="l-bfgs",
    )
    return features.fit(regression, training_groups)


def expected_salaries(
    mart: Mart, features: Features, model: AdditiveModel | None
) -> DataFrame:
    """Return every fact row with ``is_holdout`` and ``expected_salary`` (null without a model)."""
    employees = _prepare_employee_features(mart, features)
    scored = (
        model.with_score(employees)
        if model
        else employees.withColumn("score", F.lit(None))
    )
    passthrough_cols = ("employee_id", *_BASELINE_GROUP, "salary", "is_holdout")
    return scored.select(*passthrough_cols, F.exp("score").alias("expected_salary"))


def evaluate(scored: DataFrame) -> SalaryModelReport:
    """Compute the mean absolute error of the model and the median baseline on the holdout set."""
    training = scored.where(_IS_TRAINING)
    medians = materialize(
        quantiles(training, "salary", MEDIAN, _BASELINE_GROUP, with_total=True).frame,
        overall="max(IF(is_total, median, NULL))",
    )
    metrics = (
        lookup(scored.where("is_holdout"), medians, _BASELINE_GROUP)
        .withColumn("baseline", F.coalesce("median", F.lit(medians.metrics["overall"])))
        .selectExpr(
            "count(*) AS holdout_rows",
            "avg(abs(expected_salary - salary)) AS model_error",
            "avg(abs(double(baseline) - salary)) AS baseline_error",
        )
    )
    return SalaryModelReport(**metrics.first().asDict())


def _prepare_employee_features(mart: Mart, features: Features) -> DataFrame:
    dimension_cols = (
        "department_name",
        "job_level_name",
        "country",
        "city",
        "performance_rating",
    )
    is_holdout = F.expr(rules.VALID_SALARY) & is_held_out()
    return features.add_to(mart.label(mart.facts, *dimension_cols)).withColumn(
        "is_holdout", is_holdout
    )
