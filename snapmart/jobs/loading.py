"""Jobs that ingest the CSV export into the warehouse or report why a file is rejected.

``source`` is a CSV file, a directory or glob of CSV files, or a directory containing the
``export_records`` table, which holds such files already split into records.
"""

from pyspark.sql import DataFrame, SparkSession

from snapmart import table_names
from snapmart.layers import raw
from snapmart.operators.sizing import materialize
from snapmart.plans import ingest
from snapmart.sources.tables import open_export, read_landing
from snapmart.sources.warehouse import Warehouse


def load_raw_csv(
    spark: SparkSession, source: str, warehouse: str | None = None, strict: bool = False
) -> DataFrame:
    """Overwrite the landing table with the typed rows of an export and return them.

    A single bad record rejects the whole file, so the sender can correct it and there is no
    partial load to reconcile. Its bad records go to a quarantine table. The load is published
    only if the written row count equals the accepted record count and, in ``strict`` mode, only
    if no file is rejected.
    """
    with Warehouse.at(spark, warehouse).draft() as draft:
        raw.replace_landing(draft, source, strict)
    return read_landing(draft)


def load_reconciliation(spark: SparkSession, source: str) -> DataFrame:
    """Return each export file's received, bad and loadable record counts and validation result."""
    with open_export(spark, source) as records:
        summary_df = ingest.summarise_file_validation(
            records, ingest.bad_records(records)
        )
        return materialize(summary_df.drop("first_bad_record_no")).frame


def load_bad_records(
    spark: SparkSession, source: str, warehouse: str | None = None
) -> DataFrame:
    """Quarantine and return records that do not match the landing schema, each with its reason."""
    with open_export(spark, source) as records, Warehouse.at(
        spark, warehouse
    ).draft() as draft:
        return draft.write_sparse(table_names.BAD_RECORDS, ingest.bad_records(records))


def infer_export_schema(spark: SparkSession, source: str) -> DataFrame:
    """Infer the type of each field in each file from all of its values.

    The counts show whether a field really is text or only has a few non-numeric values.
    """
    with open_export(spark, source) as records:
        return materialize(ingest.infer_field_types(records)).frame
