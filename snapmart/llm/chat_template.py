"""Lossless chat template formatting and parsing, with a loss mask, using native Spark expressions.

Each turn is rendered as ``<|im_start|>role``, a newline, the text, ``<|im_end|>`` and a newline.
To prevent special token injection, one backslash is inserted wherever ``<`` is followed by zero or
more backslashes and then ``|``. All other text is unchanged. Roles are URL-encoded.
"""

import re
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.columns import evaluate_once, null_to_empty

TURN_START = "<|im_start|>"
TURN_END = "<|im_end|>\n"
TRAINED_ROLE = "assistant"


def escape(text: Column) -> Column:
    """Escape every ``<|`` so that the text cannot contain a special token."""
    return F.regexp_replace(text, r"<(\\*\|)", r"<\\$1")


def unescape(text: Column) -> Column:
    """Reverse ``escape`` to restore the original text."""
    return F.regexp_replace(text, r"<\\(\\*\|)", "<$1")


def format_conversations(
    turns_df: DataFrame, key_columns: Sequence[str], constants: Sequence[str] = ()
) -> DataFrame:
    """Group ``turn``, ``role`` and ``text`` rows by key into one formatted row per conversation.

    Returns the key columns, the ``constants`` (columns with one value per conversation), the
    formatted ``text``, and ``loss_spans``: the zero-based ``start`` and the ``length`` of each
    assistant message, in UTF-8 bytes. A null role or text is treated as empty. ``turn`` must be
    unique within a conversation.
    """
    parts_df = turns_df.select(
        *key_columns,
        *constants,
        "turn",
        F.col("role").eqNullSafe(TRAINED_ROLE).alias("trained"),
        F.concat(
            F.lit(TURN_START), F.url_encode(null_to_empty("role")), F.lit("\n")
        ).alias("head"),
        escape(null_to_empty("text")).alias("body"),
    )
    body_length = F.octet_length("body")
    running_window = (
        Window.partitionBy(*key_columns)
        .orderBy("turn")
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    body_end = F.sum(F.octet_length("head") + body_length + len(TURN_END)).over(
        running_window
    ) - len(TURN_END)
    span = F.struct(
        (F.col("end") - body_length).cast("int").alias("start"),
        body_length.alias("length"),
    )
    turn_struct = F.struct(
        "turn",
        F.concat("head", "body", F.lit(TURN_END)).alias("text"),
        F.when(F.col("trained"), span).alias("span"),
    )
    return (
        parts_df.withColumn("end", body_end)
        .groupBy(*key_columns)
        .agg(
            F.sort_array(F.collect_list(turn_struct)).alias("turns"),
            *(F.first(name).alias(name) for name in constants),
        )
        .select(
            *key_columns,
            *constants,
            F.array_join("turns.text", "").alias("text"),
            F.array_compact("turns.span").alias("loss_spans"),
        )
    )


def parse_turns(text: Column | str) -> Column:
    """Parse a formatted conversation into the ``role`` and original ``text`` of each turn."""
    turn_pattern = rf"(?s){re.escape(TURN_START)}([^\n]*)\n(.*?){re.escape(TURN_END)}"
    return F.zip_with(
        F.regexp_extract_all(text, F.lit(turn_pattern), 1),
        F.regexp_extract_all(text, F.lit(turn_pattern), 2),
        lambda role, body: F.struct(
            F.url_decode(role).alias("role"), unescape(body).alias("text")
        ),
    )


def extract_loss_texts(text: Column | str, loss_spans: Column | str) -> Column:
    """Extract the original text of each loss span from a formatted conversation."""

    def extract_span(encoded: Column, span: Column) -> Column:
        return unescape(
            F.substring(encoded, span["start"] + 1, span["length"]).cast("string")
        )

    return evaluate_once(
        F.encode(text, "UTF-8"),
        lambda encoded: F.transform(
            loss_spans, lambda span: extract_span(encoded, span)
        ),
    )
