"""Language identification by cross-parsing (Ziv and Merhav, 1993).

A text is greedily split into the longest phrases that occur in a language's training text. For c
phrases and n bytes of training text, c log2(n) estimates the cost in bits of encoding the text in
that language. The language with the lowest cost is predicted.
"""

from collections.abc import Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from snapmart.llm.arrays import (
    RaggedArray,
    WordSpans,
    positions_within_rows,
    iter_chunk_slices,
)
from snapmart.llm.columns import pack_input_row, null_to_empty, unpack_input_row
from snapmart.llm.suffix_automaton import PADDING, SuffixAutomaton
from snapmart.llm.tasks import map_values
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import materialize
from snapmart.operators.sparse import sparse_lookup

UNDETERMINED = "und"

_HAS_LETTER = r"\p{L}"
_EXCERPT_CHARS = 100
# Parsing is vectorized over fixed-size passages, so long texts cost no more per byte.
_PASSAGE_BYTES = 256
_CHUNK_BYTES = 8 * 1024 * 1024
# The automata are broadcast and take about 20 bytes per byte of training text.
_MAX_TRAINING_BYTES = 32 * 1024 * 1024

# Map ASCII digits, punctuation and whitespace to a space, as they carry little language signal.
_BYTE_NORMALIZATION_TABLE = np.array(
    [b if b > 127 or chr(b).isalpha() else ord(" ") for b in range(256)], np.uint8
)


@dataclass(frozen=True)
class LanguageModel:
    """A language classifier with one suffix automaton per language, ordered by language name."""

    automata: Mapping[str, SuffixAutomaton]

    def identify(self, docs_df: DataFrame) -> DataFrame:
        """Add ``lang_pred`` and a confidence ``score`` (0 to 1), based only on the full ``text``.

        The score is the predicted language's share of the total odds, where each extra phrase
        halves a language's odds. Ties are broken by language name. The result is ``und`` with
        score 0 if the text is null or has no letters, or if the model has no languages. No shuffle
        is needed, each input row is returned once, and result columns replace input columns of the
        same name.
        """
        model_broadcast = docs_df.sparkSession.sparkContext.broadcast(self)

        def predict_batch(texts: pa.Array) -> pa.Array:
            chunk_predictions = [
                model_broadcast.value._predict(texts[chunk])
                for chunk in iter_chunk_slices(texts, _CHUNK_BYTES)
            ]
            return pa.concat_arrays(chunk_predictions)

        prediction = F.struct(
            F.lit(UNDETERMINED).alias("lang_pred"), F.lit(0.0).alias("score")
        )
        if self.automata:
            model_output = map_values(
                "text", predict_batch, "lang_pred string, score double"
            )
            prediction = F.when(
                null_to_empty("text").rlike(_HAS_LETTER), model_output
            ).otherwise(prediction)
        predictions_df = pack_input_row(docs_df, prediction.alias("guess")).select(
            "*", "guess.*"
        )
        return unpack_input_row(predictions_df, "lang_pred", "score")

    def _predict(self, texts: pa.Array) -> pa.Array:
        passages, passage_counts = _split_into_passages(_normalize_texts(texts))
        automata = self.automata.values()
        phrase_counts = [
            RaggedArray.of(automaton.count_phrases(passages), passage_counts).sums()
            for automaton in automata
        ]
        bits_per_phrase = np.log2([automaton.text_bytes + 1 for automaton in automata])
        cost = np.stack(phrase_counts, axis=1) * (
            bits_per_phrase / bits_per_phrase.mean()
        )
        odds = np.exp2(cost.min(axis=1, keepdims=True) - cost)
        predicted_langs = pa.array(list(self.automata), pa.string()).take(
            cost.argmin(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predicted_langs, 1 / odds.sum(axis=1)], ["lang_pred", "score"]
        )


def fit_language_model(
    labelled_df: DataFrame,
    documents_per_language: int = 1000,
    excerpts_per_language: int = 1000,
) -> LanguageModel:
    """Fit a model on the rows with a non-null ``lang`` and a ``text`` that contains a letter.

    Training uses a bounded sample per language: ``documents_per_language`` distinct texts, then
    ``excerpts_per_language`` distinct 100-character excerpts from anywhere in those texts. Both are
    sampled by content hash, so ids, row order and duplicate rows do not affect the result.
    """
    valid_df = labelled_df.where(
        F.isnotnull("lang") & F.col("text").rlike(_HAS_LETTER)
    ).select(F.col("lang").cast("string"), F.xxhash64("text").alias("draw"), "text")
    sampled_keys = materialize(
        _sample_per_language(valid_df.select("lang", "draw"), documents_per_language)
    )
    excerpt_array = F.regexp_extract_all(
        "text", F.lit(f"(?s).{{1,{_EXCERPT_CHARS}}}"), 0
    )
    excerpts_df = (
        sparse_lookup(valid_df, sampled_keys, ["lang", "draw"], "left_semi")
        .select("lang", F.explode(excerpt_array).alias("excerpt"))
        .where(F.col("excerpt").rlike(_HAS_LETTER))
        .withColumn("draw", F.xxhash64("excerpt"))
    )
    training_texts = materialize(
        _sample_per_language(excerpts_df, excerpts_per_language)
        .groupBy("lang")
        .agg(F.array_join(F.sort_array(F.collect_list("excerpt")), " ").alias("text"))
    )
    if training_texts.size > _MAX_TRAINING_BYTES:
        raise ValueError(
            f"For {training_texts.rows:,} languages, lower excerpts_per_language."
        )
    return LanguageModel(
        {
            lang: SuffixAutomaton.of(
                _normalize_texts(pa.array([text])).values.tobytes()
            )
            for lang, text in sorted(training_texts.frame.collect())
        }
    )


def _sample_per_language(df: DataFrame, sample_size: int) -> DataFrame:
    """Return the ``sample_size`` distinct rows with the lowest ``draw`` hash for each language.

    Rows are prefiltered so that only about twice the sample size is sorted.
    """
    distinct_df = materialize(df.distinct()).frame
    lang_counts = materialize(
        distinct_df.groupBy("lang").agg(F.count("*").alias("available"))
    )
    is_candidate = (F.col("draw") / 2.0**64 + 0.5) * F.col(
        "available"
    ) <= 2 * sample_size + 100
    rank = F.row_number().over(Window.partitionBy("lang").orderBy("draw"))
    ranked_df = (
        lookup(distinct_df, lang_counts, ["lang"], "inner")
        .where(is_candidate)
        .withColumn("rank", rank)
    )
    return ranked_df.where(F.col("rank") <= sample_size).select(*df.columns)


def _normalize_texts(texts: pa.Array) -> RaggedArray:
    """Return the lowercased bytes of each text, with one space after each run of letters."""
    lowercased = WordSpans.of(pc.utf8_lower(texts))
    normalized = _BYTE_NORMALIZATION_TABLE[lowercased.data]
    keep_mask = normalized != ord(" ")
    keep_mask[1:] |= keep_mask[:-1].copy()
    return RaggedArray(normalized, lowercased.text_starts).where(keep_mask)


def _split_into_passages(texts: RaggedArray) -> tuple[np.ndarray, np.ndarray]:
    """Return a padded byte matrix with one column per passage, and each text's passage count."""
    passage_counts = -(-texts.lengths // _PASSAGE_BYTES)
    remaining_bytes = np.repeat(
        texts.lengths, passage_counts
    ) - _PASSAGE_BYTES * positions_within_rows(passage_counts)
    passages = np.full((len(remaining_bytes), _PASSAGE_BYTES), PADDING, np.uint8)
    passages[np.arange(_PASSAGE_BYTES) < remaining_bytes[:, None]] = texts.values
    return np.ascontiguousarray(passages.T), passage_counts
