"""Jobs that build the star schema or its individual tables.

They read the source's clean table. If it is missing, or stale after a load or merge, they clean the
landing table first. ``as_of`` defaults to the date used by the source's last cleaning run.
"""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import table_names
from snapmart.layers import clean, mart
from snapmart.operators.totals import union_all
from snapmart.plans import dimensions, facts, mart_quality
from snapmart.session import run_concurrently
from snapmart.sources.tables import open_tables, read_landing
from snapmart.sources.warehouse import Release, Warehouse
from snapmart.star_model import HIRE_DATE, LABEL_DIMENSIONS, LOCATION, RATING, Dimension


def build_star_schema(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: date | None = None,
    strict: bool = False,
) -> DataFrame:
    """Publish the seven dimensions and the fact table together, and return their row counts.

    Rows rejected from the fact table are quarantined with their reasons, or fail a ``strict``
    build. Nothing is published unless all key and column constraints hold and the fact and rejected
    row counts add up to the clean row count.
    """
    with Warehouse.at(spark, warehouse).draft() as draft:
        mart.rebuild(draft, open_tables(spark, source), as_of, strict)
    return mart_quality.row_counts(
        {table: draft.read(table) for table in mart.STAR_TABLES}
    )


def build_fact_employee(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Publish and return the fact table: seven foreign keys and four measures per employee.

    The keys are only valid with their dimensions, so the whole star schema is published with it.
    """
    with Warehouse.at(spark, warehouse).draft() as draft:
        mart.rebuild(draft, open_tables(spark, source), as_of)
    return draft.read(table_names.FACT)


def mart_rejected_rows(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    as_of: date | None = None,
) -> DataFrame:
    """Quarantine the clean rows that the mart rejects; return their id, name and all reasons."""
    tables = open_tables(spark, source)
    clean_df, duplicate_ids = run_concurrently(
        spark,
        lambda: clean.read_or_derive(tables, as_of),
        lambda: clean.read_duplicate_ids(tables),
    )
    with Warehouse.at(spark, warehouse).draft() as draft:
        rejected_df = draft.write_sparse(
            table_names.REJECTED, facts.rejected_rows(clean_df, duplicate_ids)
        )
    return rejected_df.select("employee_id", "full_name", "reasons")


def reconcile_layers(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Reconcile row counts from the landing table to the fact table in a single summary row.

    Counts come from the stored layers. If the layers are missing, or the landing table has changed
    since they were built, they are rebuilt first.
    """
    tables = open_tables(spark, source)
    raw_df = read_landing(tables)
    if not (clean.is_current(tables) and all(map(tables.has, mart.RECONCILED_TABLES))):
        with Warehouse.at(spark, warehouse).draft() as draft:
            clean.rebuild(draft, tables, clean.resolve_snapshot_date(tables))
            mart.rebuild(draft, source=draft)
        tables = draft
    return mart_quality.layer_reconciliation(
        raw_df, *map(tables.read, mart.RECONCILED_TABLES)
    )


def build_label_dimensions(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish the department, job level, status and work mode dimensions; return all members."""
    release = _publish_dimensions(spark, source, warehouse, LABEL_DIMENSIONS)
    return union_all(
        release.read(dimension.table)
        .toDF("member_key", "member_name")
        .selectExpr(f"'{dimension.name}' AS dimension", "*")
        for dimension in LABEL_DIMENSIONS
    )


def build_dim_location(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return the location dimension, with a surrogate key per country and city pair."""
    return _publish_dimensions(spark, source, warehouse, [LOCATION]).read(
        LOCATION.table
    )


def build_dim_performance_rating(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return the rating dimension, with a numeric score for averaging in reports."""
    return _publish_dimensions(spark, source, warehouse, [RATING]).read(RATING.table)


def build_dim_date(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Publish and return the date dimension: one row per day from the first hire to the last."""
    calendar_df = dimensions.calendar(clean.read_labels(open_tables(spark, source)))
    with Warehouse.at(spark, warehouse).draft() as draft:
        mart.require_no_facts(draft)
        return draft.write(HIRE_DATE.table, calendar_df)


def upsert_dim_location(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Upsert the snapshot's locations into the warehouse's dimension, falling back to the source's.

    Existing keys are preserved so published facts remain valid; this is verified before the
    dimension is published. The result also flags new locations and includes the landing row count
    of each location.
    """
    tables = open_tables(spark, source)
    incoming_df = (
        read_landing(tables)
        .groupBy(*LOCATION.attributes)
        .agg(F.count("*").alias("records"))
    )
    with Warehouse.at(spark, warehouse).draft() as draft:
        existing_df = (draft if draft.has(LOCATION.table) else tables).read(
            LOCATION.table
        )
        locations_df = dimensions.extended(LOCATION, existing_df, incoming_df)
        draft.write(LOCATION.table, dimensions.as_published(LOCATION, locations_df))
        mart.require_no_orphans(draft, LOCATION)
    return locations_df


def _publish_dimensions(
    spark: SparkSession,
    source: str,
    warehouse: str | None,
    target_dimensions: Sequence[Dimension],
) -> Release:
    labels_df = clean.read_labels(open_tables(spark, source))
    with Warehouse.at(spark, warehouse).draft() as draft:
        mart.require_no_facts(draft)
        mart.write_dimensions(
            draft,
            dimensions.dimension_values(labels_df, target_dimensions),
            target_dimensions,
        )
    return draft
