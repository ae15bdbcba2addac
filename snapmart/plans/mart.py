"""Query the star schema by joining dimension labels to fact rows or fact aggregates."""

from collections.abc import Callable, Iterable, Mapping, Sequence
from functools import cache, partial
from typing import Self

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import table_names
from snapmart.errors import SnapmartError
from snapmart.functions.labels import rating_score
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize, measure
from snapmart.operators.totals import alias_expressions, build_sums
from snapmart.session import run_concurrently
from snapmart.sources.tables import open_tables
from snapmart.star_model import DIMENSIONS, HIRE_DATE, RATING, Dimension

# Report labels mapped to SQL expressions on the date dimension.
_CALENDAR_LABELS = {
    "hire_date": "full_date",
    "hire_year": "year(full_date)",
    "hire_quarter": "quarter(full_date)",
    "hire_month": "month(full_date)",
}

# The dimension that each label comes from.
_DIMENSION_BY_LABEL = {
    **{
        name: d
        for d in DIMENSIONS
        if d is not HIRE_DATE
        for name in d.attributes.values()
    },
    **dict.fromkeys(_CALENDAR_LABELS, HIRE_DATE),
    "rating_score": RATING,
    **{d.found_key: d for d in DIMENSIONS},
}

# Measures are additive so they can be re-aggregated. Spark prunes those a report does not use.
_MEASURE_AGGREGATES = {
    "headcount": "count(*)",
    "payroll": "sum(salary)",
    "tenure_total": "sum(CAST(tenure_years AS decimal(8,1)))",
    "age_total": "sum(age)",
}
ADDITIVE_MEASURES = tuple(_MEASURE_AGGREGATES)

PAYROLL_TYPE = "decimal(20,2)"

# Allowed values per label for filtering fact rows, such as {"hire_year": [2024, 2025]}.
Filters = Mapping[str, list]


class Mart:
    """A star schema, built by this pipeline or externally. Facts may have orphan foreign keys.

    ``read`` returns a table by name. A dimension's size is measured on its first join. Small
    dimensions are broadcast; otherwise fact rows with a skewed key are spread across all tasks.
    """

    def __init__(self, read: Callable[[str], DataFrame]) -> None:
        self._read = cache(read)
        self._measured = cache(lambda dimension: measure(self.dimension(dimension)))

    @classmethod
    def at(
        cls, spark: SparkSession, location: str, filters: Filters | None = None
    ) -> Self:
        """Open the mart from a warehouse or a plain directory of tables."""
        mart = cls(open_tables(spark, location).read)
        return mart.narrowed(filters) if filters else mart

    @property
    def facts(self) -> DataFrame:
        return self._read(table_names.FACT)

    def dimension(self, dimension: Dimension) -> DataFrame:
        return self._read(dimension.table)

    def narrowed(self, filters: Filters) -> Self:
        """Return a mart with only the fact rows that match all filters. Dimensions are unchanged.

        The filters select dimension rows, whose key range is pushed down to the fact table scan.
        """
        if unknown_labels := sorted(filters.keys() - _DIMENSION_BY_LABEL.keys()):
            raise SnapmartError(
                f"Cannot filter on {unknown_labels}, only on {sorted(_DIMENSION_BY_LABEL)}."
            )
        facts = self.facts
        for key, dimension_lookup in self._members(list(filters)).items():
            filtered = dimension_lookup.frame
            for label in filters.keys() & filtered.columns:
                filtered = filtered.where(F.col(label).isin(filters[label]))
            keys = measure(filtered.select(key), low=f"min({key})", high=f"max({key})")
            in_range = F.col(key).between(
                F.lit(keys.metrics["low"]), F.lit(keys.metrics["high"])
            )
            facts = lookup(facts.where(in_range), keys, [key], "left_semi")
        return self.with_facts(facts)

    def with_facts(self, facts: DataFrame) -> Self:
        """Return a mart with the same dimensions and the given fact table."""
        mart = type(self)(
            lambda table: facts if table == table_names.FACT else self._read(table)
        )
        mart._measured = self._measured
        return mart

    def label(self, df: DataFrame, *labels: str) -> DataFrame:
        """Join dimension labels to ``df`` on the fact's foreign keys. Orphan keys get nulls."""
        for key, dimension_lookup in self._members(labels).items():
            df = lookup(df, dimension_lookup, [key])
        return df

    def totals(self, *labels: str) -> DataFrame:
        """Aggregate ``headcount``, ``payroll``, ``tenure_total`` and ``age_total`` by ``labels``.

        The result size depends on dimension cardinality rather than the fact row count, so reports
        can safely apply unpartitioned windows to it.

        Facts are pre-aggregated by their integer keys, so only the aggregates are joined. Dates
        are the exception: a year has 365 keys, so joining first produces far fewer groups.
        """
        date_labels = [label for label in labels if label in _CALENDAR_LABELS]
        other_labels = [label for label in labels if label not in _CALENDAR_LABELS]
        keys = [
            dimension.fact_key for dimension in _get_dimensions_for_labels(other_labels)
        ]
        key_totals = (
            self.label(self.facts, *date_labels)
            .groupBy(*date_labels, *keys)
            .agg(*alias_expressions(_MEASURE_AGGREGATES))
        )
        if not other_labels:
            return key_totals
        return (
            self.label(key_totals, *other_labels)
            .groupBy(*labels)
            .agg(*build_sums(ADDITIVE_MEASURES))
        )

    def totals_by_each(
        self,
        groupings: Sequence[Sequence[str]],
        measures: Sequence[str] = ADDITIVE_MEASURES,
    ) -> list[DataFrame]:
        """Compute ``totals`` for several groupings of labels or fact columns in a single scan."""
        key_by_name = {
            name: (
                _DIMENSION_BY_LABEL[name].fact_key
                if name in _DIMENSION_BY_LABEL
                else name
            )
            for grouping in groupings
            for name in grouping
        }
        keys = sorted(set(key_by_name.values()))
        grouping_sets = [
            tuple(sorted({key_by_name[name] for name in grouping}))
            for grouping in groupings
        ]
        grouped_by = F.array(*(F.when(F.grouping(key) == 0, key) for key in keys))
        aggregated = self.facts.groupingSets(sorted(set(grouping_sets)), *keys).agg(
            F.array_join(grouped_by, ",").alias("grouped_by"),
            *alias_expressions({name: _MEASURE_AGGREGATES[name] for name in measures}),
        )
        key_totals, _ = run_concurrently(
            aggregated.sparkSession,
            lambda: materialize(aggregated).frame,
            lambda: self._members(
                [name for name in key_by_name if name in _DIMENSION_BY_LABEL]
            ),
        )

        def aggregate_grouping(
            grouping: Sequence[str], grouping_set: Sequence[str]
        ) -> DataFrame:
            grouping_totals = key_totals.where(
                F.col("grouped_by") == ",".join(grouping_set)
            )
            labelled = self.label(
                grouping_totals,
                *(name for name in grouping if name in _DIMENSION_BY_LABEL),
            )
            return labelled.groupBy(*grouping).agg(*build_sums(measures))

        return list(map(aggregate_grouping, groupings, grouping_sets))

    def _members(self, labels: Sequence[str]) -> dict[str, SizedFrame]:
        """Map each required foreign key to a lookup table of its dimension's requested labels."""

        def build_lookup(dimension: Dimension) -> tuple[str, SizedFrame]:
            label_columns = (
                _build_label_column(label)
                for label in labels
                if _DIMENSION_BY_LABEL[label] is dimension
            )
            join_key = F.expr(f"{dimension.key} AS {dimension.fact_key}")
            return dimension.fact_key, self._measured(dimension).select(
                join_key, *label_columns
            )

        tasks = [
            partial(build_lookup, dimension)
            for dimension in _get_dimensions_for_labels(labels)
        ]
        return dict(run_concurrently(self.facts.sparkSession, *tasks)) if tasks else {}


def _get_dimensions_for_labels(labels: Iterable[str]) -> list[Dimension]:
    return list(dict.fromkeys(_DIMENSION_BY_LABEL[label] for label in labels))


def _build_label_column(label: str) -> Column:
    if label == "rating_score":
        return rating_score("performance_rating").alias(label)
    if label == _DIMENSION_BY_LABEL[label].found_key:
        return F.expr(f"{_DIMENSION_BY_LABEL[label].key} AS {label}")
    return F.expr(f"{_CALENDAR_LABELS.get(label, label)} AS {label}")
