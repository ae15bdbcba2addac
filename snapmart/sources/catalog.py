"""Expose a release to SQL users and BI tools as views over its files."""

from pyspark.sql.types import StructField

from snapmart.sources.warehouse import Release


def create_temp_views(release: Release) -> None:
    """Register each table in a release as a temporary view with the same name."""
    for table in release.tables:
        release.read(table).createOrReplaceTempView(table)


def register_views(release: Release, database: str) -> list[str]:
    """Create a catalog view for each Parquet table in a release and return the view names.

    The views include the table and column comments. They own no files, so registering the next
    release replaces them without modifying any data.
    """
    release.spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote_identifier(database)}")
    tables = [
        name
        for name, metadata in release.tables.items()
        if metadata.format == "parquet"
    ]
    for table in tables:
        columns_ddl = ", ".join(map(_format_column_ddl, release.schema(table)))
        release.spark.sql(
            f"CREATE OR REPLACE VIEW {_quote_identifier(database)}.{table} ({columns_ddl})"
            f"{_format_comment_clause(release.tables[table].comment)} AS {_rows(release, table)}"
        )
    return [f"{database}.{table}" for table in tables]


def _rows(release: Release, table: str) -> str:
    schema = release.schema(table)
    if not release.folders(table):
        nulls = ", ".join(
            f"CAST(NULL AS {f.dataType.simpleString()}) AS {f.name}" for f in schema
        )
        return f"SELECT {nulls} WHERE false"
    return " UNION ALL ".join(
        f"SELECT {', '.join(schema.names)} FROM parquet.{_quote_identifier(path)}"
        for path in release.folders(table)
    )


def _format_column_ddl(field: StructField) -> str:
    return field.name + _format_comment_clause(field.metadata.get("comment"))


def _format_comment_clause(text: str | None) -> str:
    return (
        " COMMENT '{}'".format(text.replace("\\", "\\\\").replace("'", "\\'"))
        if text
        else ""
    )


def _quote_identifier(name: str) -> str:
    return "`{}`".format(name.replace("`", "``"))
