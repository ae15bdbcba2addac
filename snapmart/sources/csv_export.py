"""Lossless CSV round trips: null is written as an empty field and an empty string as ``""``."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from snapmart.functions.csv_fields import CSV_OPTIONS, KEEP_EMPTY_STRING_OPTIONS
from snapmart.session import get_file_row_limit


def write_csv(df: DataFrame, path: str) -> None:
    """Write a DataFrame to a new directory of UTF-8 CSV files, each with a header.

    Multiline CSV files are not splittable, so the number of rows per file is capped. A larger
    export produces more files rather than larger ones.
    """
    df.write.options(
        **CSV_OPTIONS, maxRecordsPerFile=get_file_row_limit(df.sparkSession)
    ).csv(
        path, header=True, ignoreLeadingWhiteSpace=False, ignoreTrailingWhiteSpace=False
    )


def read_csv(spark: SparkSession, paths: list[str], schema: StructType) -> DataFrame:
    """Read CSV files written by ``write_csv``. Each file is read in full by a single task."""
    return spark.read.options(**CSV_OPTIONS, **KEEP_EMPTY_STRING_OPTIONS).csv(
        paths, schema, header=True, multiLine=True, mode="FAILFAST", enforceSchema=False
    )
