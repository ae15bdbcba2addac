"""Boilerplate line removal using a log-template tree.

As in the Drain log parser (He et al., 2017), each line is routed through a fixed-depth tree: first
by token count, then by its leading tokens. Within a leaf, the fields with the highest document
frequency at the same position are constants, and the rest are variables. This gives the line's
template, such as ``Posted by <*> in the travel section``. Lines are dropped if their template
recurs across documents or if they have an exact duplicate in another document.

Drain compares each line with the templates seen so far, so a leaf is processed sequentially and the
result depends on input order. This module counts fields instead. Every step is an aggregation or a
lookup, a skewed leaf is spread across all tasks, and the result is independent of row order and
partitioning.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.files import staged
from snapmart.llm.arrays import (
    RaggedArray,
    WordSpans,
    mix64,
    split_batches,
    positions_within_rows,
)
from snapmart.llm.columns import (
    INPUT_ROW,
    pack_input_row,
    evaluate_once,
    unpack_input_row,
    words,
)
from snapmart.llm.tasks import Batches, map_batches
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import SizedFrame, materialize
from snapmart.operators.sparse import sparse_lookup
from snapmart.operators.totals import union_all

WILDCARD = "<*>"

_WILDCARD_HASH = 1
_NULL_ID_SENTINEL = 2**63 - 1
# A hash of the text distinguishes rows that share an id.
_ROW_KEY_COLUMNS = ["owner", "text_key"]
_LINE_KEY_COLUMNS = [*_ROW_KEY_COLUMNS, "line_no"]
_LINES_SCHEMA = "owner long, text_key long, line_no long, leaf long, wording long"
_FIELDS_SCHEMA = f"{_LINES_SCHEMA}, tokens long, fields array<long>"


@dataclass(frozen=True)
class TemplateTree:
    """A line template miner with configurable parsing and recurrence thresholds.

    A line's leaf is determined by its token count and first ``depth`` tokens. Every token is a
    field, regardless of line length. Tokens containing a digit, ``@`` or ``://`` are masked as
    wildcards up front, unless they make up most of the line, as in a numeric table.

    A line's candidate template consists of its fields with the highest document frequency in the
    leaf, with ties going to earlier positions. It covers the fraction ``similarity`` of the tokens,
    but at least ``min_constants``, or every token of a shorter line. Even a frequent name therefore
    stays variable as long as the surrounding words are more frequent. A template recurs if it is a
    candidate in at least ``min_documents`` documents, and then also matches other lines containing
    all its fields. The leaf's unmatched lines are recounted until no more templates are found, so
    that the values of a frequent template do not hide a rare one.

    Any other line, regardless of length, is its own template if it appears verbatim, including
    numbers and addresses, in at least ``min_copies`` documents.

    Lines are split on line feeds, and blank lines are never dropped. Rows with the same id count as
    one document, as do all rows with a null id. Other columns do not affect matching.
    """

    depth: int = 2
    similarity: float = 0.6
    min_constants: int = 4
    min_documents: int = 5
    min_copies: int = 2

    def __post_init__(self) -> None:
        if self.depth < 1 or self.min_documents < 2 or self.min_copies < 2:
            raise ValueError("Needed: depth >= 1, min_documents >= 2, min_copies >= 2.")

    def drop_recurring_lines(
        self, docs_df: DataFrame, keep_first: bool = True
    ) -> DataFrame:
        """Remove recurring lines from each row's ``text`` and add ``n_dropped_lines``.

        With ``keep_first``, a template's lines are kept in the document with the smallest id, so a
        group of duplicates is not removed entirely. Null text stays null, a text that loses all its
        lines becomes empty, and empty input produces empty output. ``n_dropped_lines`` replaces any
        input column of the same name.
        """
        matched_lines, templates = self._match(docs_df)
        recurring_df = lookup(matched_lines.frame, templates, ["template"], "inner")
        if keep_first:
            recurring_df = recurring_df.where("owner != first")
        lines_to_drop = materialize(
            recurring_df.groupBy(*_ROW_KEY_COLUMNS).agg(
                F.collect_set("line_no").alias("gone")
            )
        )

        def join_remaining_lines(lines: Column) -> Column:
            remaining_indices = F.array_except(
                F.sequence(F.lit(0).cast("long"), F.size(lines) - 1), "gone"
            )
            return F.array_join(
                F.transform(remaining_indices, lambda line_no: lines[line_no]), "\n"
            )

        text = F.col(INPUT_ROW)["text"]
        cleaned_text = F.when(
            F.isnotnull("gone"),
            evaluate_once(F.split(text, "\n"), join_remaining_lines),
        )
        cleaned_df = sparse_lookup(
            pack_input_row(docs_df, *_row_keys()), lines_to_drop, _ROW_KEY_COLUMNS
        ).withColumns(
            {
                "text": F.coalesce(cleaned_text, text),
                "n_dropped_lines": F.coalesce(F.array_size("gone"), F.lit(0)).cast(
                    "long"
                ),
            }
        )
        return unpack_input_row(cleaned_df, "text", "n_dropped_lines")

    def recurring_templates(self, docs_df: DataFrame) -> DataFrame:
        """Return each recurring ``template`` with its ``documents`` count and an ``example`` line.

        Templates are rendered as text, with ``<*>`` wherever the matching lines differ.
        """
        matched_lines, templates = self._match(docs_df)
        lines_df = docs_df.select(*_row_keys(), "text").select(
            *_ROW_KEY_COLUMNS,
            F.posexplode(F.split("text", "\n")).alias("line_no", "example"),
        )
        lines_df = lines_df.withColumn("line_no", F.col("line_no").cast("long"))
        examples_df = materialize(
            sparse_lookup(lines_df, matched_lines, _LINE_KEY_COLUMNS, "inner")
        ).frame
        token_or_wildcard = F.when(
            F.min("token") == F.max("token"), F.min("token")
        ).otherwise(WILDCARD)
        ordered_tokens = F.sort_array(F.collect_list(F.struct("place", "token")))[
            "token"
        ]
        rendered_df = (
            examples_df.select(
                "template", F.posexplode(words("example")).alias("place", "token")
            )
            .groupBy("template", "place")
            .agg(token_or_wildcard.alias("token"))
            .groupBy("template")
            .agg(F.array_join(ordered_tokens, " ").alias("shown"))
        )
        return (
            examples_df.groupBy("template")
            .agg(F.min_by("example", F.struct(*_LINE_KEY_COLUMNS)).alias("example"))
            .join(rendered_df, "template")
            .join(templates.frame, "template")
            .select(F.col("shown").alias("template"), "documents", "example")
        )

    def _match(self, docs_df: DataFrame) -> tuple[SizedFrame, SizedFrame]:
        """Return the recurring lines, each with one ``template``, and per-template document stats."""
        texts_df = docs_df.select(*_row_keys(), "text")
        with staged(
            map_batches(texts_df, self._outline, _LINES_SCHEMA), "lines"
        ) as lines_df:
            # Skip leaves with too few lines to form a template, which excludes most prose lines.
            frequent_leaves_df = (
                lines_df.groupBy("leaf")
                .count()
                .where(F.col("count") >= self.min_documents)
            )
            # Parse the texts again, as storing every token hash would take more space than the texts.
            parsed_df = map_batches(texts_df, self._parse, _FIELDS_SCHEMA).drop(
                "wording"
            )
            parsed_df = sparse_lookup(
                parsed_df,
                materialize(frequent_leaves_df.drop("count")),
                ["leaf"],
                "left_semi",
            )
            with staged(parsed_df, "fields") as staged_df:
                templated_df = union_all(list(self._templated(staged_df)))
            duplicate_hashes = materialize(
                _find_frequent_keys(lines_df, "wording", self.min_copies).select(
                    "wording"
                )
            )
            duplicates_df = sparse_lookup(
                lines_df, duplicate_hashes, ["wording"], "left_semi"
            )
            matched_lines = materialize(
                templated_df.unionByName(
                    duplicates_df.select(*_LINE_KEY_COLUMNS, "wording"),
                    allowMissingColumns=True,
                )
                .groupBy(*_LINE_KEY_COLUMNS)
                .agg(F.coalesce(F.min("template"), F.min("wording")).alias("template"))
            )
        return matched_lines, materialize(
            _count_documents_per_key(matched_lines.frame, "template")
        )

    def _templated(self, lines_df: DataFrame) -> Iterator[DataFrame]:
        """Yield disjoint, materialized subsets of the lines that match a recurring ``template``."""
        lines_df = lines_df.withColumn("places", F.sequence(F.lit(1), F.size("fields")))
        while True:
            candidates_df = materialize(self._proposals(lines_df)).frame
            recurring = materialize(
                _find_frequent_keys(candidates_df, "template", self.min_documents)
            )
            accepted_df = lookup(candidates_df, recurring, ["template"], "inner")
            yield accepted_df.select(*_LINE_KEY_COLUMNS, "template")
            if not recurring.rows:
                return

            template_columns = (
                self._commonest(name).alias(f"own_{name}")
                for name in ("places", "fields")
            )
            representatives_df = accepted_df.where("owner = first").select(
                "leaf", "template", *template_columns
            )
            templates = materialize(representatives_df.distinct())
            leaves = templates.derive(templates.frame.select("leaf").distinct())
            rejected_df = lookup(
                candidates_df, recurring, ["template"], "left_anti"
            ).drop("template")
            remaining_lines = materialize(
                lookup(rejected_df, leaves, ["leaf"], "left_semi")
            )
            if not remaining_lines.rows:
                return

            matched_lines = materialize(
                _match_templates(remaining_lines.frame, templates)
            )
            yield matched_lines.frame
            lines_df = lookup(
                remaining_lines.frame, matched_lines, _LINE_KEY_COLUMNS, "left_anti"
            )

    def _proposals(self, lines_df: DataFrame) -> DataFrame:
        """Compute a candidate ``template`` for each line that has enough frequent fields.

        Those fields are returned in descending order of document frequency.
        """
        key_columns = [*_LINE_KEY_COLUMNS, "leaf", "tokens"]
        fields_df = lines_df.select(
            *key_columns, F.inline(F.arrays_zip("places", "fields"))
        )
        fields_df = fields_df.toDF(*key_columns, "place", "field")
        field_counts = materialize(
            _find_frequent_keys(fields_df, "field", self.min_documents).drop("first")
        )
        sort_key = F.struct((-F.col("documents")).alias("rank"), "place", "field")
        return (
            lookup(fields_df, field_counts, ["field"], "inner")
            .groupBy(*key_columns)
            .agg(F.sort_array(F.collect_set(sort_key)).alias("ranked"))
            .where(F.size("ranked") >= self._needed())
            .selectExpr(
                *key_columns, "ranked.place AS places", "ranked.field AS fields"
            )
            .withColumn("template", F.xxhash64(self._commonest("fields")))
        )

    def _needed(self) -> Column:
        """Return the number of constant fields required for a line's template."""
        similarity_count = F.ceil(self.similarity * F.col("tokens"))
        return F.least(
            F.greatest(similarity_count, F.lit(max(self.min_constants, 1))), "tokens"
        ).cast("int")

    def _commonest(self, ranked_column: str) -> Column:
        return F.slice(ranked_column, 1, self._needed())

    def _outline(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Yield the leaf and content hash of each non-blank line."""
        return (
            batch.drop_columns(["tokens", "fields"]) for batch in self._parse(batches)
        )

    def _parse(self, batches: Batches) -> Iterator[pa.RecordBatch]:
        """Parse each non-blank line into its leaf and a (token, position, leaf) hash per field."""
        for batch in split_batches(batches):
            tokens, line_hashes, row_indices, line_numbers = _tokenize_lines(
                batch["text"]
            )
            position_hashes = _positional_hashes(tokens)
            prefix_hashes = position_hashes.where(
                positions_within_rows(tokens.lengths) < self.depth
            ).sums()
            leaf_hashes = mix64(prefix_hashes + tokens.lengths.view(np.uint64))
            field_hashes = mix64(
                position_hashes.values + np.repeat(leaf_hashes, tokens.lengths)
            )
            yield pa.record_batch(
                {
                    **{
                        name: batch[name].take(row_indices) for name in _ROW_KEY_COLUMNS
                    },
                    "line_no": line_numbers,
                    "leaf": leaf_hashes.view(np.int64),
                    "wording": line_hashes.view(np.int64),
                    "tokens": tokens.lengths,
                    "fields": RaggedArray(field_hashes, tokens.offsets).as_longs(),
                }
            )


def _row_keys() -> list[Column]:
    doc_id = F.coalesce(F.col("doc_id").cast("long"), F.lit(_NULL_ID_SENTINEL))
    return [doc_id.alias("owner"), F.xxhash64("text").alias("text_key")]


def _count_documents_per_key(df: DataFrame, key: str) -> DataFrame:
    """Count the distinct ``documents`` per key, with the smallest document id as ``first``."""
    aggregations = F.count("*").alias("documents"), F.min("owner").alias("first")
    return df.select(key, "owner").distinct().groupBy(key).agg(*aggregations)


def _find_frequent_keys(df: DataFrame, key: str, min_documents: int) -> DataFrame:
    return _count_documents_per_key(df, key).where(F.col("documents") >= min_documents)


def _match_templates(lines_df: DataFrame, templates: SizedFrame) -> DataFrame:
    """Return lines with all fields of a ``template``, using its rarest field as the join key."""
    rarest_field = F.element_at("own_fields", -1).alias("field")
    keyed_templates = templates.select(
        "template", "own_places", "own_fields", rarest_field
    )
    fields_df = lines_df.select(
        *_LINE_KEY_COLUMNS, "fields", F.explode("fields").alias("field")
    )
    return (
        sparse_lookup(fields_df, keyed_templates, ["field"], "inner")
        .where(F.size(F.array_except("own_fields", "fields")) == 0)
        .groupBy(*_LINE_KEY_COLUMNS)
        .agg(F.min_by("template", "own_places").alias("template"))
    )


def _positional_hashes(tokens: RaggedArray) -> RaggedArray:
    """Hash each token together with its position in the line."""
    return RaggedArray(
        mix64(tokens.values + positions_within_rows(tokens.lengths).view(np.uint64)),
        tokens.offsets,
    )


def _tokenize_lines(
    texts: pa.Array,
) -> tuple[RaggedArray, np.ndarray, np.ndarray, np.ndarray]:
    """Return each non-blank line's masked token hashes, unmasked hash, row index and line number."""
    word_spans = WordSpans.of(texts)
    data = word_spans.data
    newline_offsets = np.flatnonzero(data == ord("\n"))
    tokens_per_line = np.diff(
        np.searchsorted(word_spans.starts, newline_offsets), prepend=0
    )
    non_blank_lines = np.flatnonzero(tokens_per_line)
    tokens = RaggedArray.of(
        word_spans.hashes().values, tokens_per_line[non_blank_lines]
    )
    line_hashes = _positional_hashes(tokens).sums()

    is_variable_marker = ((data >= ord("0")) & (data <= ord("9"))) | (data == ord("@"))
    is_variable_marker[:-2] |= (
        (data[:-2] == ord(":")) & (data[1:-1] == ord("/")) & (data[2:] == ord("/"))
    )
    is_variable = np.zeros(len(tokens.values), bool)
    is_variable[
        np.searchsorted(word_spans.ends, np.flatnonzero(is_variable_marker))
    ] = True
    should_mask = 2 * tokens.where(is_variable).lengths <= tokens.lengths
    tokens.values[is_variable & np.repeat(should_mask, tokens.lengths)] = _WILDCARD_HASH

    first_lines = np.searchsorted(newline_offsets, word_spans.text_starts)
    row_indices = np.searchsorted(first_lines, non_blank_lines, side="right") - 1
    return tokens, line_hashes, row_indices, non_blank_lines - first_lines[row_indices]
