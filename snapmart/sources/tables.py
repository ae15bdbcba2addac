"""Read input tables by name from a warehouse or a plain directory of Parquet tables."""

from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import dataclass
from typing import Self

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import DateType, StructField, StructType

from snapmart import schemas, table_names
from snapmart.errors import MissingInputError
from snapmart.files import FileSystem
from snapmart.sources.csv_files import as_records, read_lines
from snapmart.sources.warehouse import Release, Warehouse
from snapmart.star_model import DIMENSIONS, HIRE_DATE, Dimension


def _build_source_dimension_schema(dimension: Dimension) -> StructType:
    attribute_type = DateType() if dimension is HIRE_DATE else schemas.TEXT
    attribute_fields = [
        StructField(name, attribute_type) for name in dimension.attributes.values()
    ]
    return StructType([StructField(dimension.key, schemas.LONG), *attribute_fields])


_SOURCE_FACT_SCHEMA = StructType(
    [
        StructField("employee_id", schemas.TEXT),
        *(StructField(dimension.fact_key, schemas.LONG) for dimension in DIMENSIONS),
        StructField("salary", schemas.MONEY),
        StructField("age", schemas.INT),
        StructField("experience_years", schemas.INT),
        StructField("tenure_years", schemas.TENURE),
    ]
)

# Maps each supported source table to its name and schema in a plain directory.
SOURCE_TABLES = {
    table_names.LANDING: (table_names.LANDING, schemas.LANDING),
    table_names.CSV_RECORDS: (table_names.CSV_RECORDS, schemas.CSV_RECORDS),
    table_names.CHANGES: (table_names.CHANGES, schemas.CHANGES),
    table_names.FACT: ("mart_fact", _SOURCE_FACT_SCHEMA),
    **{
        d.table: (d.delivered_table, _build_source_dimension_schema(d))
        for d in DIMENSIONS
    },
}


class TableFolder:
    """A directory containing one ``<name>.parquet`` file or subdirectory per table."""

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = folder.rstrip("/")
        self._files = FileSystem(spark, folder)
        self._opened: dict[str, DataFrame] = {}

    def has(self, table: str) -> bool:
        # Some file systems raise an error when checking a path whose parent is a file.
        if table not in SOURCE_TABLES or not self._files.is_folder(self.folder):
            return False
        return self._files.exists(f"{self.folder}/{_get_parquet_name(table)}")

    def read(self, table: str) -> DataFrame:
        """Read a table, reusing the DataFrame across calls so its files are listed only once."""
        if table not in self._opened:
            reader = self.spark.read.schema(self._schema(table))
            self._opened.setdefault(
                table, reader.parquet(f"{self.folder}/{_get_parquet_name(table)}")
            )
        return self._opened[table]

    def stream(self, table: str, max_bytes_per_batch: int | None = None) -> DataFrame:
        """Return a streaming DataFrame over a table's existing and newly added files."""
        reader = self.spark.readStream.schema(self._schema(table))
        if max_bytes_per_batch:
            reader = reader.option("maxBytesPerTrigger", max_bytes_per_batch)
        # Use a glob so the source can also be a single file; a plain path must be a directory.
        return reader.parquet(f"{self.folder}/{{{_get_parquet_name(table)}}}")

    def _schema(self, table: str) -> StructType:
        if not self.has(table):
            raise MissingInputError(f"{self.folder} has no table {table}.")
        return SOURCE_TABLES[table][1]


Tables = Release | TableFolder


@dataclass(frozen=True)
class TablesLocation:
    """A path and release number for reopening tables. Release 0 denotes a plain directory."""

    location: str
    release: int

    @classmethod
    def of(cls, tables: Tables) -> Self:
        is_folder = isinstance(tables, TableFolder)
        return cls(tables.folder, 0) if is_folder else cls(tables.root, tables.number)

    def open(self, spark: SparkSession) -> Tables:
        if self.release:
            return Warehouse(spark, self.location).release(self.release)
        return TableFolder(spark, self.location)


def open_tables(spark: SparkSession, location: str | Tables) -> Tables:
    """Return the current release if ``location`` is a warehouse, otherwise a ``TableFolder``.

    Already opened tables are returned unchanged, so multiple jobs can share the same state.
    """
    if isinstance(location, Tables):
        return location
    release = Warehouse(spark, location).current()
    return release if release.number else TableFolder(spark, location)


@contextmanager
def open_export(spark: SparkSession, source: str) -> Iterator[DataFrame]:
    """Yield the CSV records of an export, for use only inside the ``with`` block."""
    tables = TableFolder(spark, source)
    if tables.has(table_names.CSV_RECORDS):
        yield tables.read(table_names.CSV_RECORDS)
    else:
        with as_records(read_lines(spark, source)) as records_df:
            yield records_df


def read_landing(tables: Tables) -> DataFrame:
    """Read the employee columns of the landing table, excluding any columns added by a merge."""
    return tables.read(table_names.LANDING).selectExpr(*schemas.LANDING.names)


def read_raw(spark: SparkSession, location: str) -> DataFrame:
    """Read the raw, uncleaned snapshot from ``location``."""
    return read_landing(open_tables(spark, location))


def _get_parquet_name(table: str) -> str:
    return f"{SOURCE_TABLES[table][0]}.parquet"
