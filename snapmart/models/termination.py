"""Score each employee's similarity to terminated employees using logistic regression.

Age is deliberately excluded. The model captures correlation in one snapshot, not causation.
"""

import math
from dataclasses import dataclass

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.models.training import (
    AdditiveModel,
    Features,
    is_held_out,
    bucket_years_sql,
)
from snapmart.operators.sizing import materialize
from snapmart.plans.mart import Mart

# Default salary floor, needed because the logarithm is undefined for non-positive values.
DEFAULT_MIN_SALARY = 10_000

# The weight of the ridge penalty relative to the loss of one employee.
_REGULARIZATION = 10.0

# Number of equal-width risk bins used to compute the area under the ROC curve.
_RISK_BINS = 10_000


@dataclass(frozen=True)
class RiskModelReport:
    holdout_rows: int
    area_under_roc: float | None
    mean_risk: float | None
    terminated_share: float | None


def predictors(max_years: int, min_salary: int) -> Features:
    """Define the features, capping years at ``max_years`` and flooring salary at ``min_salary``."""
    return Features(
        labels={
            "of_department": "department_name",
            "of_level": "job_level_name",
            "of_country": "country",
            "of_rating": "performance_rating",
            "of_work_mode": "work_mode_name",
        },
        numbers={
            # Buckets of about 10%. Given level and country, this measures pay relative to peers.
            "per_pay_step": f"floor(10 * ln(greatest(double(salary), {min_salary}, 1)))",
            "per_5_years_of_experience": bucket_years_sql(
                "experience_years", 5, max_years
            ),
            "per_2_years_of_tenure": bucket_years_sql("tenure_years", 2, max_years),
        },
    )


def learn(mart: Mart, features: Features) -> AdditiveModel:
    """Fit the log odds of termination on the employees outside the holdout set."""
    training_groups = materialize(
        _prepare_employee_features(mart, features)
        .where("NOT is_holdout")
        .groupBy(*features.names, F.expr("int(is_terminated) AS label"))
        .agg(F.expr("count(*) AS weight")),
        active="coalesce(sum(weight * (1 - label)), 0)",
        terminated="coalesce(sum(weight * label), 0)",
    )
    active_count = training_groups.metrics["active"]
    terminated_count = training_groups.metrics["terminated"]
    if not (active_count and terminated_count):
        # With fewer than two classes, only the base rate can be estimated, using Laplace smoothing.
        return AdditiveModel(
            intercept=math.log((terminated_count + 1) / (active_count + 1))
        )
    regression = LogisticRegression(
        weightCol="weight",
        regParam=_REGULARIZATION / (active_count + terminated_count),
        standardization=False,
        tol=1e-4,
    )
    return features.fit(regression, training_groups)


def termination_risks(
    mart: Mart, features: Features, model: AdditiveModel
) -> DataFrame:
    """Return ``is_terminated``, ``is_holdout`` and ``risk`` per active or terminated employee."""
    return model.with_score(_prepare_employee_features(mart, features)).selectExpr(
        "employee_id", "is_terminated", "is_holdout", "1 / (1 + exp(-score)) AS risk"
    )


def evaluate(scored: DataFrame) -> RiskModelReport:
    """Compute ROC AUC, mean predicted risk and the observed termination rate on the holdout set."""
    metrics = (
        scored.where("is_holdout")
        .groupBy(F.expr(f"floor(risk * {_RISK_BINS}) AS step"))
        .agg(
            F.expr("count_if(is_terminated) AS terminated"),
            F.expr("count_if(NOT is_terminated) AS active"),
            F.expr("sum(risk) AS risks"),
        )
        .withColumn(
            "active_below", F.expr("sum(active) OVER (ORDER BY step) - active / 2")
        )
        .selectExpr(
            "coalesce(sum(terminated + active), 0) AS holdout_rows",
            """try_divide(sum(terminated * active_below), double(sum(terminated)) * sum(active))
               AS area_under_roc""",
            "sum(risks) / sum(terminated + active) AS mean_risk",
            "sum(terminated) / sum(terminated + active) AS terminated_share",
        )
    )
    return RiskModelReport(**metrics.first().asDict())


def _prepare_employee_features(mart: Mart, features: Features) -> DataFrame:
    employees = mart.label(mart.facts, "status_name", *features.labels.values())
    status = F.col("status_name")
    return features.add_to(
        employees.where(status.isin(rules.ACTIVE, rules.TERMINATED))
    ).withColumns(
        {"is_terminated": status == rules.TERMINATED, "is_holdout": is_held_out()}
    )
