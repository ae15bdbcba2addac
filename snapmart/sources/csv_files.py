"""Split input CSV files into records in parallel, even within a single large file.

Spark reads a multiline CSV file in a single task, because it cannot tell whether a split starts
inside a quoted field. This module reads such files in splits anyway. Only a line with an odd number
of quotes enters or leaves a quoted field, so pairing those few lines identifies the multiline
records. All other lines are already complete records and need no shuffle.
"""

import re
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from snapmart.errors import IncompleteDataError, MissingInputError
from snapmart.files import FileSystem, staged
from snapmart.functions import csv_fields
from snapmart.operators.joins import lookup
from snapmart.operators.running import running_totals
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.sparse import split_by_bloom_filter
from snapmart.session import get_routing_limit

_LINE_COLUMNS = (
    "_metadata.file_path AS file_uri",
    "_metadata.file_block_start AS split_start",
    "value AS line",
)
_SPLIT_KEYS = ["file_uri", "split_start"]

# Matches CSV files, optionally compressed, that Spark skips as hidden. Excludes macOS "._"
# sidecar files, which contain no records.
_HIDDEN_CSV_PATTERN = re.compile(
    r"/(_|\.(?!_))[^/]*\.csv(\.(gz|bz2|zst|lz4|snappy|deflate))?\Z", re.I
)


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Read the lines of a CSV file, directory or glob pattern as input for ``as_records``."""
    if not FileSystem(spark, path).has_match(path):
        raise MissingInputError(f"{path} does not exist.")
    require_no_hidden_files(spark, path)
    text_df = spark.read.text(path, lineSep="\n")
    if text_df.isEmpty():
        raise MissingInputError(f"There is nothing to read in {path}.")
    return text_df.selectExpr(*_LINE_COLUMNS)


def stream_lines(
    spark: SparkSession, pattern: str, max_bytes_per_batch: int
) -> DataFrame:
    """Stream lines from incoming files for ``as_records``. Micro-batches contain whole files."""
    require_no_hidden_files(spark, pattern)
    reader = spark.readStream.option("maxBytesPerTrigger", max_bytes_per_batch)
    return reader.text(pattern, lineSep="\n").selectExpr(*_LINE_COLUMNS)


def require_no_hidden_files(spark: SparkSession, path: str) -> None:
    """Raise if an export has hidden CSV files that Spark would skip, to prevent a partial load."""
    fs = FileSystem(spark, path)
    matched_paths = fs.matches(
        f"{path.rstrip('/')}/[_.]*" if fs.is_folder(path) else path
    )
    if hidden := sorted(filter(_HIDDEN_CSV_PATTERN.search, matched_paths)):
        raise IncompleteDataError(
            f"Spark reads no file whose name starts with _ or a dot. Rename: {', '.join(hidden)}"
        )


@contextmanager
def as_records(lines: DataFrame) -> Iterator[DataFrame]:
    """Assemble lines into records with ``file_name``, ``record_no`` and ``record_text`` columns.

    The yielded DataFrame is only valid inside the ``with`` block. ``record_no`` is the zero-based
    number of the record's first line. A record may span any number of lines, but the job fails if
    it exceeds Spark's maximum row size.
    """
    derived_columns = {
        "line_id": F.monotonically_increasing_id(),
        "has_odd_quotes": csv_fields.has_odd_quotes(F.col("line")),
    }
    # Line IDs depend on how Spark splits the files, so downstream steps must share one staged copy.
    with staged(lines.withColumns(derived_columns), "csv-lines") as staged_df:
        splits = _describe_splits(staged_df)
        records_df = _number_lines(staged_df, splits)
        if splits.metrics["odd_lines"]:
            records_df = _merge_multiline_records(records_df)
        yield records_df.selectExpr(
            "file_name",
            "line_no AS record_no",
            "IF(endswith(line, char(13)), left(line, length(line) - 1), line) AS record_text",
        )


def _describe_splits(lines: DataFrame) -> SizedFrame:
    """Return each split's ``file_name``, line counts and the first of its consecutive line IDs."""
    return materialize(
        lines.groupBy(*_SPLIT_KEYS).agg(
            # Escape literal plus signs in the path so url_decode does not turn them into spaces.
            F.expr("url_decode(replace(file_uri, '+', '%2B')) AS file_name"),
            F.expr("count(*) AS lines"),
            F.expr("count_if(has_odd_quotes) AS odd_lines"),
            F.expr("min(line_id) AS first_id"),
        ),
        odd_lines="sum(odd_lines)",
    )


def _number_lines(lines: DataFrame, splits: SizedFrame) -> DataFrame:
    """Assign each line an index within its file (``line_no``) and across the export (``place``)."""
    per_file_df = running_totals(
        splits, ["split_start"], {"file": "lines"}, within=["file_uri"]
    )
    offsets = materialize(
        running_totals(
            splits.derive(per_file_df), _SPLIT_KEYS, {"export": "lines"}
        ).selectExpr(
            *_SPLIT_KEYS,
            "file_name",
            "file_before - first_id AS to_line_no",
            "export_before - first_id AS to_place",
        )
    )
    if offsets.size <= get_routing_limit(lines.sparkSession):
        joined_df = lines.join(F.broadcast(offsets.frame), _SPLIT_KEYS)
    else:
        joined_df = lookup(lines, offsets, _SPLIT_KEYS, "inner")
    index_exprs = ("line_id + to_line_no AS line_no", "line_id + to_place AS place")
    return joined_df.selectExpr("file_name", *index_exprs, "line", "has_odd_quotes")


def _merge_multiline_records(lines: DataFrame) -> DataFrame:
    """Merge each multiline record into one row, materialized to avoid recomputation."""
    record_parts = materialize(_find_multiline_record_parts(lines))
    candidates_df, single_line_df = split_by_bloom_filter(
        lines, record_parts, ["place"]
    )
    ordered = "array_sort(collect_list(struct(line_no, line))).line"
    merged = materialize(
        lookup(materialize(candidates_df).frame, record_parts, ["place"])
        .groupBy("file_name", F.coalesce("first_place", "place").alias("place"))
        .agg(
            F.min("line_no").alias("line_no"),
            F.expr(f"array_join({ordered}, char(10)) AS line"),
        )
        .drop("place")
    )
    return single_line_df.select(*merged.frame.columns).union(merged.frame)


def _find_multiline_record_parts(lines: DataFrame) -> DataFrame:
    """Return the ``place`` of each line in a multiline record, with the record's ``first_place``.

    A record spans from an opening line to the next line with an odd quote count, provided that line
    can close it. Any other line with an odd quote count remains a separate malformed record and
    does not affect subsequent records.
    """
    line = F.col("line")
    odd_lines = materialize(
        lines.where("has_odd_quotes").select(
            "file_name",
            "place",
            F.expr("line_no = 0 AS is_header"),
            csv_fields.can_start_multiline_record(line).alias("can_start"),
            csv_fields.can_end_multiline_record(line).alias("can_end"),
        )
    )
    # A line that can both start and end a record toggles the parser state: it closes the open
    # record, or else opens one. Any other line resets the state, regardless of preceding lines.
    is_reset = "int(is_header OR NOT (can_start AND can_end))"
    counts = running_totals(
        odd_lines, ["place"], {"odd": "1", "settling": is_reset}, ["file_name"]
    )
    runs = odd_lines.derive(
        counts.withColumn("run", F.expr(f"settling_before + {is_reset}"))
    )
    toggles = {"turns": "int(can_start AND NOT is_header)"}
    start_id = "IF(can_start AND turns_before % 2 = 0, odd_before, NULL)"
    end_id = "IF(can_end, odd_before - 1, NULL)"
    return (
        running_totals(runs, ["place"], toggles, ["file_name", "run"])
        .withColumn(
            "pair", F.expr(f"explode(array_compact(array({start_id}, {end_id})))")
        )
        .groupBy("file_name", "pair")
        .agg(
            F.expr("min(place) AS first_place"),
            F.expr("max(place) AS last_place"),
            # Headers are not validated, so never merge one with a line that could start a record.
            F.expr("any(is_header) AND every(can_start) AS is_doubtful"),
        )
        .where("first_place < last_place AND NOT is_doubtful")
        .select(
            F.explode(F.sequence("first_place", "last_place")).alias("place"),
            "first_place",
        )
    )
