"""A quality classifier that learns from few labels by co-training (Blum and Mitchell, 1998).

One classifier uses document content and the other uses page metadata (``quality_views``). In each
round, both score every unlabelled document, and each is refitted with the other's high-confidence
pseudo-labels. Held-out labels are used to calibrate and combine the two.

The text is read once. Spark stores and scores the feature views of all documents; the two small
regressions are fitted on a bounded number of rows.
"""

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from snapmart.files import staged
from snapmart.llm import quality_views
from snapmart.llm.arrays import (
    RaggedArray,
    WordSpans,
    to_binary_array,
    split_batches,
    utf8_bytes,
)
from snapmart.llm.quality_views import (
    LogisticModel,
    extract_content_features,
    extract_metadata_features,
)
from snapmart.llm.tasks import Batches, map_batches, map_values
from snapmart.operators.joins import lookup
from snapmart.operators.sizing import materialize
from snapmart.operators.totals import union_all

_VIEW_WIDTHS = {
    "content": quality_views.CONTENT_WIDTH,
    "metadata": quality_views.METADATA_WIDTH,
}
_VIEWS_SCHEMA = "doc_id long, has_words boolean, content binary, metadata binary"
_TEACHER_VIEWS = {"content": "metadata", "metadata": "content"}
# The L2 penalties differ because content features range from 0 to 255 and metadata ones are binary.
_PENALTIES = {"content": 1000.0, "metadata": 1.0}
# A view accepts a pseudo-label only if its own probability for that class exceeds this threshold.
_UNCERTAINTY_THRESHOLD = 0.25
_CALIBRATION_FOLDS = 4
_MIN_PER_CLASS_FOR_HOLDOUT = 2 * _CALIBRATION_FOLDS


@dataclass(frozen=True)
class CoTraining:
    """Co-training configuration.

    Training samples at most ``max_labels`` labelled rows by a seeded hash and holds out a quarter
    of each class for calibration. In round n, each view pseudo-labels at most n times
    ``pseudo_labels`` documents, or n times half the training labels if that is fewer, matching the
    class distribution of the labels. These are sampled from the documents whose predicted class
    has a probability of at least ``confidence``. ``metadata`` lists the categorical columns that
    describe a page, such as its source, host or language.
    """

    metadata: Sequence[str] = ("source", "lang")
    exchanges: int = 3
    confidence: float = 0.9
    max_labels: int = 12_000
    pseudo_labels: int = 1_000
    seed: int = 0

    def score(self, docs: DataFrame, labels: DataFrame) -> DataFrame:
        """Train on ``labels`` with ``doc_id`` and ``quality`` (1 or 0), then score every document.

        Returns one row per input row: ``doc_id``, ``score`` (the probability that it is good),
        ``kept`` (score >= 0.5), and the per-view ``content_score`` and ``metadata_score``.

        Text that is null or has no words scores 0 and is excluded from training. Null metadata is
        its own category. Multiple labels for an id are resolved by majority vote, and ties are left
        unlabelled; label values other than 0 and 1 are ignored. Without any labels, all texts with
        words score 0.5. Duplicate rows get the same score, null ids are preserved, other columns
        are ignored, and empty input produces no rows.
        """
        with staged(self._views(docs), "quality-views") as views:
            examples = lookup(
                views.where("has_words"),
                materialize(_majority_vote_labels(labels)),
                ["doc_id"],
            )
            classifiers, ensemble = self._train(examples)
            logits = views.select("doc_id", "has_words", *_log_odds(classifiers))
            weighted_logits = (
                F.col(view) * float(w)
                for view, w in zip(_VIEW_WIDTHS, ensemble.weights)
            )
            ensemble_logit = sum(weighted_logits, F.lit(ensemble.bias))
            scores = logits.select(
                "doc_id",
                _score(ensemble_logit).alias("score"),
                (F.col("has_words") & (ensemble_logit >= 0)).alias("kept"),
                *(_score(F.col(view)).alias(f"{view}_score") for view in _VIEW_WIDTHS),
            )
            return materialize(scores).frame

    def _views(self, docs: DataFrame) -> DataFrame:
        def extract_features(batches: Batches) -> Iterator[pa.RecordBatch]:
            for chunk in split_batches(batches):
                words = WordSpans.of(chunk["text"])
                yield pa.record_batch(
                    {
                        "doc_id": chunk["doc_id"],
                        "has_words": np.diff(
                            np.searchsorted(words.starts, words.text_starts)
                        )
                        > 0,
                        "content": _matrix_to_column(extract_content_features(words)),
                        "metadata": _matrix_to_column(
                            extract_metadata_features(words, chunk["categories"])
                        ),
                    }
                )

        categories = F.array(*(F.xxhash64(F.lit(name), name) for name in self.metadata))
        pages = docs.select(
            F.col("doc_id").cast("long"),
            "text",
            categories.cast("array<long>").alias("categories"),
        )
        sample_key = (
            F.xxhash64(F.lit(self.seed), "doc_id", *_VIEW_WIDTHS) / 2.0**64 + 0.5
        )
        return map_batches(pages, extract_features, _VIEWS_SCHEMA).withColumn(
            "draw", sample_key
        )

    def _train(
        self, examples: DataFrame
    ) -> tuple[dict[str, LogisticModel], LogisticModel]:
        labelled = examples.where("label IS NOT NULL")
        sample = _sample_rows(labelled, labelled.count(), self.max_labels).toArrow()
        train, held_out = _split_train_calibration(
            sample.sort_by([("label", "ascending"), ("draw", "ascending")])
        )

        def fit(view: str, *tables: pa.Table) -> LogisticModel:
            features = np.vstack(
                [_column_to_matrix(table[view], view) for table in tables]
            )
            targets = np.concatenate([table["label"].to_numpy() for table in tables])
            model = LogisticModel.fit(features, targets, _PENALTIES[view])
            return model.calibrated(
                _column_to_matrix(held_out[view], view), held_out["label"].to_numpy()
            )

        classifiers = {view: fit(view, train) for view in _VIEW_WIDTHS}
        positive_rate = (sample["label"].to_numpy().sum() + 1) / (len(sample) + 2)
        for round_number in range(1, self.exchanges + 1):
            budget = round_number * min(self.pseudo_labels, len(train) // 2)
            quotas = {
                1: round(budget * positive_rate),
                0: round(budget * (1 - positive_rate)),
            }
            pseudo_labelled = self._pseudo_labels(
                examples.where("label IS NULL"), classifiers, quotas
            )
            classifiers = {
                view: fit(view, train, pseudo_labelled[view]) for view in _VIEW_WIDTHS
            }

        logits = [
            classifiers[view].log_odds(_column_to_matrix(held_out[view], view))
            for view in _VIEW_WIDTHS
        ]
        return classifiers, LogisticModel.calibrating(
            np.stack(logits, 1), held_out["label"].to_numpy()
        )

    def _pseudo_labels(
        self,
        unlabelled: DataFrame,
        classifiers: Mapping[str, LogisticModel],
        quotas: Mapping[int, int],
    ) -> dict[str, pa.Table]:
        """Return, for each view, the other view's high-confidence predictions as soft labels.

        Rows on which the views strongly disagree are excluded. Training on them would only swap
        the views' predictions, and hard labels would treat each view's errors as ground truth.
        """
        scored = unlabelled.select(
            "draw", F.struct(*_VIEW_WIDTHS).alias("views"), *_log_odds(classifiers)
        )
        confidence_filters = {
            (student, label): (_sigmoid(sign * F.col(teacher)) >= self.confidence)
            & (_sigmoid(sign * F.col(student)) > _UNCERTAINTY_THRESHOLD)
            for student, teacher in _TEACHER_VIEWS.items()
            for label, sign in ((1, 1), (0, -1))
        }
        counts = scored.select(
            *(F.count_if(is_confident) for is_confident in confidence_filters.values())
        ).first()
        # Prefilter just enough high-confidence rows for all four samples in one additional scan.
        prefilters = [
            is_confident & _sample_prefilter(count, quotas[label])
            for ((_, label), is_confident), count in zip(
                confidence_filters.items(), counts
            )
        ]
        candidates = materialize(scored.where(F.greatest(*prefilters))).frame
        pseudo_labelled = union_all(
            _sample_rows(candidates.where(is_confident), count, quotas[label]).select(
                F.lit(student).alias("pupil"),
                _sigmoid(F.col(_TEACHER_VIEWS[student])).alias("label"),
                "draw",
                "views.*",
            )
            for ((student, label), is_confident), count in zip(
                confidence_filters.items(), counts
            )
        )
        table = pseudo_labelled.toArrow().sort_by("draw")
        return {
            view: table.filter(table["pupil"].to_numpy() == view)
            for view in _VIEW_WIDTHS
        }


def _majority_vote_labels(labels: DataFrame) -> DataFrame:
    votes = labels.select(F.col("doc_id").cast("long"), F.col("quality").cast("double"))
    positive_rates = (
        votes.where("quality IN (0, 1)")
        .groupBy("doc_id")
        .agg(F.avg("quality").alias("good"))
    )
    return positive_rates.where("good != 0.5").selectExpr(
        "doc_id", "int(good > 0.5) AS label"
    )


def _sample_prefilter(row_count: int, sample_size: int) -> Column:
    """Return a filter that keeps ``sample_size`` rows plus a safety margin, to reduce sorting."""
    return F.col("draw") <= (2 * sample_size + 100) / max(row_count, 1)


def _sample_rows(df: DataFrame, row_count: int, sample_size: int) -> DataFrame:
    return (
        df.where(_sample_prefilter(row_count, sample_size))
        .orderBy("draw")
        .limit(sample_size)
    )


def _split_train_calibration(sorted_sample: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split rows sorted by label into stratified training and calibration sets.

    If either class is too small for a holdout, both sets contain all rows.
    """
    if (
        np.bincount(sorted_sample["label"].to_numpy(), minlength=2).min()
        < _MIN_PER_CLASS_FOR_HOLDOUT
    ):
        return sorted_sample, sorted_sample
    is_held_out = np.arange(len(sorted_sample)) % _CALIBRATION_FOLDS == 0
    return sorted_sample.filter(~is_held_out), sorted_sample.filter(is_held_out)


def _log_odds(classifiers: Mapping[str, LogisticModel]) -> list[Column]:
    """Return one column of predicted log-odds per view, named after the view."""

    def score_view(view: str, classifier: LogisticModel) -> Column:
        def score_batch(features: pa.Array) -> pa.Array:
            return pa.array(classifier.log_odds(_column_to_matrix(features, view)))

        return map_values(view, score_batch, "double").alias(view)

    return [score_view(view, classifier) for view, classifier in classifiers.items()]


def _sigmoid(log_odds: Column) -> Column:
    return 1 / (1 + F.exp(-log_odds))


def _score(log_odds: Column) -> Column:
    return F.when(F.col("has_words"), _sigmoid(log_odds)).otherwise(0.0)


def _matrix_to_column(matrix: np.ndarray) -> pa.Array:
    return to_binary_array(RaggedArray.of(matrix.ravel(), np.full(*matrix.shape)))


def _column_to_matrix(column: pa.Array | pa.ChunkedArray, view: str) -> np.ndarray:
    array = column.combine_chunks() if isinstance(column, pa.ChunkedArray) else column
    return utf8_bytes(array).values.reshape(-1, _VIEW_WIDTHS[view])
