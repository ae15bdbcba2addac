"""Jobs that train a model on a mart, publish its weights and scores, and report holdout metrics."""

from pyspark.sql import DataFrame, SparkSession

from snapmart import table_names
from snapmart.models import salary, termination
from snapmart.models.training import DEFAULT_MAX_YEARS
from snapmart.plans.mart import Mart
from snapmart.sources.warehouse import Warehouse


def salary_expectation_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    max_years: int = DEFAULT_MAX_YEARS,
) -> DataFrame:
    """Predict each employee's salary, a closer benchmark than the department and level median.

    The report compares the errors of the model and the median baseline on the 20% holdout set.
    """
    mart = Mart.at(spark, source)
    features = salary.build_features(max_years)
    model = salary.fit_model(mart, features)
    predictions_df = salary.expected_salaries(mart, features, model)
    with Warehouse.at(spark, warehouse).draft() as draft:
        if model:
            draft.write(table_names.SALARY_WEIGHTS, model.weights(spark))
        else:
            draft.drop(table_names.SALARY_WEIGHTS)
        scored_df = draft.write(table_names.EXPECTED_SALARIES, predictions_df)
        draft.report("salary_model", salary.evaluate(scored_df))
    return scored_df.select("employee_id", "salary", "is_holdout", "expected_salary")


def termination_risk_model(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    max_years: int = DEFAULT_MAX_YEARS,
    min_salary: int = termination.DEFAULT_MIN_SALARY,
) -> DataFrame:
    """Estimate the probability of termination for each active or terminated employee.

    The report gives the ROC AUC and the calibration on the 20% holdout set.
    """
    mart = Mart.at(spark, source)
    features = termination.predictors(max_years, min_salary)
    model = termination.learn(mart, features)
    predictions_df = termination.termination_risks(mart, features, model)
    with Warehouse.at(spark, warehouse).draft() as draft:
        draft.write(table_names.TERMINATION_WEIGHTS, model.weights(spark))
        scored_df = draft.write(table_names.TERMINATION_RISKS, predictions_df)
        draft.report("termination_model", termination.evaluate(scored_df))
    return scored_df
