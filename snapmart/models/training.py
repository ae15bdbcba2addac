"""Shared model code: the holdout split, feature definitions, and training on weighted aggregates.

Employees with identical features are aggregated into one weighted row before being passed to MLlib.
The features are coarse, so the row count plateaus as the workforce grows, and the fact table is
scanned once regardless of how many iterations the solver runs.
"""

import json
from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.ml import Estimator, Pipeline
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import rules
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.totals import alias_expressions
from snapmart.session import get_shuffle_partitions

# One in this many employees is assigned to the holdout set.
HOLDOUT_MODULUS = 5

# Default cap on years of experience or tenure, so that an erroneous value cannot dominate
# a score.
DEFAULT_MAX_YEARS = 50

# Maximum size of an MLlib vector. Used as the vocabulary size so every category gets a coefficient.
_MAX_VECTOR_SIZE = 2**31 - 1
_CELLS_PER_TASK = 20_000


def is_held_out() -> Column:
    """Return whether an employee is in the holdout set, based on a deterministic hash of the ID."""
    return F.expr(f"pmod(xxhash64({rules.SEED}, employee_id), {HOLDOUT_MODULUS}) = 0")


def bucket_years_sql(column: str, bucket_width: int, max_years: int) -> str:
    """Return SQL that clamps years to [0, max_years] and maps them to a bucket index."""
    return f"floor(least(greatest(double({column}), 0), {max_years}) / {bucket_width})"


@dataclass(frozen=True)
class AdditiveModel:
    """A fitted linear model with one effect per category and one slope per numeric feature."""

    intercept: float
    effects: Mapping[str, Mapping[str | None, float]] = field(default_factory=dict)
    slopes: Mapping[str, float] = field(default_factory=dict)

    def with_score(self, df: DataFrame) -> DataFrame:
        """Add ``score``, joining in the weight of each category. Unseen categories contribute 0."""
        weights = materialize(self.weights(df.sparkSession))
        numeric_terms = (
            F.col(feature) * slope for feature, slope in self.slopes.items()
        )
        df = df.withColumn("score", sum(numeric_terms, start=F.lit(self.intercept)))
        for feature in self.effects:
            effects = weights.where(
                F.col("feature") == feature, len(self.effects[feature])
            )
            effects = effects.select(F.col("label").alias(feature), "weight")
            df = lookup(df, effects, [feature], nulls_match=True)
            df = df.withColumn("score", F.expr("score + coalesce(weight, 0)")).drop(
                "weight"
            )
        return df

    def weights(self, spark: SparkSession) -> DataFrame:
        """Return the coefficients as a DataFrame of ``feature``, ``label`` and ``weight``."""
        rows = [
            ("intercept", None, self.intercept),
            *((feature, None, slope) for feature, slope in self.slopes.items()),
            *(
                (name, *effect)
                for name in self.effects
                for effect in self.effects[name].items()
            ),
        ]
        rows_json = json.dumps(
            [dict(zip(("feature", "label", "weight"), row)) for row in rows]
        )
        schema = "array<struct<feature: string, label: string, weight: double>>"
        return spark.range(1, numPartitions=1).select(
            F.inline(F.from_json(F.lit(rows_json), schema))
        )


@dataclass(frozen=True)
class Features:
    """The predictors of an additive model, as named SQL expressions."""

    labels: Mapping[str, str]
    """Categorical string features, with one effect per category. Null is its own category."""
    numbers: Mapping[str, str]
    """Numeric features (small integers), with one slope each."""

    @property
    def names(self) -> Sequence[str]:
        return [*self.labels, *self.numbers]

    def add_to(self, df: DataFrame) -> DataFrame:
        return df.select("*", *alias_expressions({**self.labels, **self.numbers}))

    def fit(self, estimator: Estimator, training_data: SizedFrame) -> AdditiveModel:
        """Fit a linear estimator on aggregated rows with the features, ``label`` and ``weight``."""
        # Encode each category as a "feature=value" token, or just "feature" for a null.
        tokens = F.array(
            *(F.concat_ws("=", F.lit(name), name) for name in self.labels)
        ).alias("tags")
        stages = [
            CountVectorizer(
                inputCol="tags", outputCol="one_hot", vocabSize=_MAX_VECTOR_SIZE
            ),
            VectorAssembler(inputCols=["one_hot", *self.numbers], outputCol="features"),
            estimator,
        ]
        num_partitions = min(
            1 + training_data.rows // _CELLS_PER_TASK,
            get_shuffle_partitions(training_data.frame.sparkSession),
        )
        train_df = training_data.frame.repartition(
            num_partitions, *self.names
        ).persist()
        try:
            vectorizer, _, model = (
                Pipeline(stages=stages).fit(train_df.select("*", tokens)).stages
            )
        finally:
            train_df.unpersist()

        coefficients = iter(model.coefficients.toArray().tolist())
        effects = {feature: {} for feature in self.labels}
        for token in vectorizer.vocabulary:
            feature, has_value, value = token.partition("=")
            effects[feature][value if has_value else None] = next(coefficients)
        return AdditiveModel(
            model.intercept, effects, dict(zip(self.numbers, coefficients))
        )
