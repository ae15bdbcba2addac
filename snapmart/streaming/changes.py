"""Streaming jobs that clean and monitor the employee change feed.

Delivery is at-least-once and duplicates can arrive arbitrarily late, so both streams deduplicate
without a watermark, which would evict state or drop late data. The cleaning stream deduplicates
against its output table. The monitor only outputs counts, so it uses Spark's state store.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart import rules, schemas, table_names
from snapmart.functions.dates import MICROS_PER_DAY, utc_date
from snapmart.operators.totals import alias_expressions, build_sums
from snapmart.plans import cleaning, imputation
from snapmart.sources.tables import TableFolder, read_landing
from snapmart.sources.warehouse import DraftRelease, Warehouse
from snapmart.streaming.runner import MAX_BYTES_PER_BATCH, run_stream

_REPAIR_INPUT_COLUMNS = ("hire_date", *rules.PAY_GROUP, *cleaning.REPAIRED_COLUMNS)

# Conditions counted per day and department.
_MONITORED_CONDITIONS = {
    "changes": "true",
    **rules.ISSUES,
    "late_changes": f"unix_micros(received_at) - unix_micros(changed_at) > {MICROS_PER_DAY}",
}
_MONITOR_KEY = ("change_day", "department")


def stream_clean_changes(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
    as_of: date = rules.SNAPSHOT_DATE,
) -> DataFrame:
    """Repair each change using the snapshot's medians and modes, and append it exactly once.

    Imputed values depend only on the snapshot, so the result is independent of arrival time.
    Deletes have nothing to repair and are skipped.
    """
    tables = TableFolder(spark, source)
    repair_values = imputation.compute_repair_values(read_landing(tables))
    upserts_df = _stream_upserts(tables).selectExpr(
        "change_id", "employee_id", "changed_at", *_REPAIR_INPUT_COLUMNS
    )

    def append_repaired(draft: DraftRelease, batch_df: DataFrame) -> None:
        new_df = _filter_new_changes(draft.read(table_names.CLEAN_CHANGES), batch_df)
        draft.append(
            table_names.CLEAN_CHANGES,
            cleaning.repair_records(new_df, repair_values, as_of),
        )

    target = Warehouse.at(spark, warehouse)
    target.ensure(table_names.CLEAN_CHANGES, schemas.CLEAN_CHANGES)
    release = run_stream(
        "stream_clean_changes", upserts_df, target, append_repaired, every
    )
    return release.read(table_names.CLEAN_CHANGES)


def stream_issue_monitor(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Count changes, the four data quality issues and late arrivals per day and department.

    Changes are grouped by UTC event date, regardless of how late they arrive.
    """
    flagged_df = _stream_upserts(TableFolder(spark, source)).select(
        "change_id",
        utc_date("changed_at").alias("change_day"),
        "department",
        *alias_expressions(
            {
                name: f"IF({condition}, 1L, 0L)"
                for name, condition in _MONITORED_CONDITIONS.items()
            }
        ),
    )
    increments_df = _deduplicate_stream(flagged_df).drop("change_id")

    def update_counts(draft: DraftRelease, batch_df: DataFrame) -> None:
        grouped = (
            draft.read(table_names.DAILY_ISSUES)
            .unionByName(batch_df)
            .groupBy(*_MONITOR_KEY)
        )
        draft.write(
            table_names.DAILY_ISSUES, grouped.agg(*build_sums(_MONITORED_CONDITIONS))
        )

    target = Warehouse.at(spark, warehouse)
    target.ensure(table_names.DAILY_ISSUES, increments_df.schema)
    release = run_stream(
        "stream_issue_monitor", increments_df, target, update_counts, every
    )
    return release.read(table_names.DAILY_ISSUES)


def _stream_upserts(tables: TableFolder) -> DataFrame:
    return tables.stream(table_names.CHANGES, MAX_BYTES_PER_BATCH).where(
        "NOT is_deleted"
    )


def _filter_new_changes(target_df: DataFrame, batch_df: DataFrame) -> DataFrame:
    """Deduplicate a batch and drop changes that already exist in the target table.

    IDs increase over time, so filtering on the batch's ID range lets Parquet skip most of the data.
    """
    if target_df.isEmpty():
        return batch_df.distinct()
    min_id, max_id = batch_df.selectExpr("min(change_id)", "max(change_id)").first()
    existing_df = target_df.select("change_id").where(
        F.col("change_id").between(min_id, max_id)
    )
    return batch_df.distinct().join(existing_df, "change_id", "left_anti")


def _deduplicate_stream(stream_df: DataFrame) -> DataFrame:
    """Deduplicate by ``change_id``, emitting each change in the first micro-batch that contains it.

    Streaming ``dropDuplicates`` shuffles every duplicate to one task, while an aggregation combines
    them map-side. The timestamps are batch timestamps, which Spark preserves on replay.
    """
    value_aggs = alias_expressions(
        {name: f"max({name})" for name in stream_df.drop("change_id").columns}
    )
    return (
        stream_df.withColumn("batch_time", F.current_timestamp())
        .groupBy("change_id")
        .agg(*value_aggs, F.expr("min(batch_time) = max(batch_time) AS is_new"))
        .where("is_new")
        .drop("is_new")
    )
