"""Expressions that map labels to numbers and conditions to labels."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

from snapmart.rules import RATING_SCORES


def label_index(column: str, labels: Sequence[str], start: int = 1) -> Column:
    """Return the value's index in ``labels``, counting from ``start``, or null if not listed."""
    return _map_values(
        column, {label: index for index, label in enumerate(labels, start)}
    )


def rating_score(column: str) -> Column:
    """Map a performance rating to its score, or to null if the rating is unknown."""
    return _map_values(column, RATING_SCORES).cast("smallint")


def first_matching_label(conditions: Mapping[str, Column]) -> Column:
    """Return the name of the first true condition, or null if none is true."""
    return F.coalesce(
        *(F.when(condition, name) for name, condition in conditions.items())
    )


def concat_matching_labels(conditions: Mapping[str, Column]) -> Column:
    """Return the names of all true conditions, in order, as a comma-separated string."""
    return F.concat_ws(
        ",", *(F.when(condition, name) for name, condition in conditions.items())
    )


def pass_or_fail(condition: str) -> Column:
    """Return PASS where a SQL condition is true, otherwise FAIL."""
    return F.expr(f"IF({condition}, 'PASS', 'FAIL')")


def _map_values(column: str, mapping: Mapping[str, int]) -> Column:
    return F.try_element_at(
        F.create_map(*(F.lit(item) for entry in mapping.items() for item in entry)),
        column,
    )
