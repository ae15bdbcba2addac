"""Column expressions shared by the corpus operators."""

from collections.abc import Callable
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# A word is a sequence of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

INPUT_ROW = "input_row"


def null_to_empty(text: Column | str) -> Column:
    """Replace null with an empty string."""
    return F.coalesce(text, F.lit(""))


def words(text: Column | str) -> Column:
    """Split text into words, in order. Null yields an empty array."""
    return F.regexp_extract_all(null_to_empty(text), F.lit(WORD_PATTERN), 0)


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters, leaving all other characters unchanged."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def evaluate_once(value: Column, func: Callable[[Column], Column]) -> Column:
    """Return ``func(value)``, evaluating ``value`` only once per row.

    A named column does not guarantee this: Spark inlines a column's expression into filters and
    into lambdas, where it is re-evaluated for every array element.
    """
    return F.transform(F.array(value), lambda x: func(x))[0]


def pack_input_row(df: DataFrame, *working_columns: Column | str) -> DataFrame:
    """Select the working columns and pack the input row into a struct to avoid name collisions."""
    return df.select(F.struct("*").alias(INPUT_ROW), *working_columns)


def unpack_input_row(packed_df: DataFrame, *result_columns: str) -> DataFrame:
    """Reverse ``pack_input_row`` and add the result columns, replacing inputs of the same name."""
    input_columns = packed_df.schema[INPUT_ROW].dataType.names
    columns = {
        name.lower(): F.col(INPUT_ROW).getField(name).alias(name)
        for name in input_columns
    }
    return packed_df.select(
        *(columns | {name: F.col(name) for name in result_columns}).values()
    )
