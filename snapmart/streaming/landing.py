"""Streaming ingestion of export files into the landing table."""

from contextlib import nullcontext

from pyspark.sql import DataFrame, SparkSession

from snapmart import schemas, table_names
from snapmart.layers import raw
from snapmart.sources.csv_files import as_records, stream_lines
from snapmart.sources.tables import TableFolder
from snapmart.sources.warehouse import DraftRelease, Warehouse
from snapmart.streaming.runner import MAX_BYTES_PER_BATCH, run_stream


def stream_load_csv(
    spark: SparkSession,
    source: str,
    warehouse: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Append each new export file to the landing table atomically and exactly once.

    ``source`` is either a folder that CSV files are moved into, or a folder with an
    ``export_records`` table that receives the records of complete files. Rejected files and their
    bad records are recorded. Returns the landing rows with their ``file_name``.
    """
    tables = TableFolder(spark, source)
    if tables.has(table_names.CSV_RECORDS):
        # No batch size limit, as it could split one file's records across micro-batches.
        stream_df, to_records = tables.stream(table_names.CSV_RECORDS), nullcontext
    else:
        stream_df, to_records = (
            stream_lines(spark, source, MAX_BYTES_PER_BATCH),
            as_records,
        )

    def ingest_batch(draft: DraftRelease, batch_df: DataFrame) -> None:
        raw.append_files(draft, to_records(batch_df))

    target = Warehouse.at(spark, warehouse)
    target.ensure(table_names.LANDING, schemas.TRACED_LANDING, schemas.LANDING_COMMENT)
    landing_df = run_stream(
        "stream_load_csv", stream_df, target, ingest_batch, every
    ).read(table_names.LANDING)
    return landing_df.selectExpr("file_name", *schemas.LANDING.names)
