"""Feature extraction for the two co-training views, and the per-view classifier.

The content view encodes a document's text but not its length or origin. The metadata view encodes
the page's origin and layout but none of its words. Both are compact byte vectors, so they can be
stored for the whole corpus and reread in every co-training round.
"""

import zlib
from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa

from snapmart.llm.arrays import RaggedArray, WordSpans, mix64

_HASH_BUCKETS = 256
_CATEGORY_BUCKETS = 128
_LAYOUT_BINS = 16

# The range of log-spaced bin thresholds for each page layout metric.
_LAYOUT_RANGES = {
    "bytes": (32, 100_000),
    "lines": (1.5, 1000),
    "words_per_line": (2, 200),
    "bytes_per_word": (3, 14),
    "compressed_share": (0.05, 1.0),
}

CONTENT_WIDTH = 2 * _HASH_BUCKETS
METADATA_WIDTH = _CATEGORY_BUCKETS + _LAYOUT_BINS * len(_LAYOUT_RANGES)

_MAX_NEWTON_STEPS, _TOLERANCE = 30, 1e-4


def extract_content_features(words: WordSpans) -> np.ndarray:
    """Return sqrt-scaled relative frequencies of hashed byte bigrams and words for each text."""
    bigram_buckets = (mix64(np.arange(2**16)) % _HASH_BUCKETS).astype(np.uint8)
    bigrams = np.roll(words.data, 1).astype(np.uint16) << 8 | words.data
    hashes = words.hashes()
    frequencies = (
        _encode_bucket_frequencies(
            RaggedArray(bigram_buckets[bigrams], words.text_starts)
        ),
        _encode_bucket_frequencies(
            RaggedArray(
                (hashes.values % _HASH_BUCKETS).astype(np.uint8), hashes.offsets
            )
        ),
    )
    return np.hstack(frequencies)


def extract_metadata_features(words: WordSpans, categories: pa.Array) -> np.ndarray:
    """Return multi-hot hashed categories and thermometer-encoded layout metrics for each page."""
    texts = RaggedArray(words.data, words.text_starts)
    n_words = np.maximum(np.diff(np.searchsorted(words.starts, words.text_starts)), 1)
    n_lines = texts.where(words.data == ord("\n")).lengths
    layout = {
        "bytes": texts.lengths,
        "lines": n_lines,
        "words_per_line": n_words / n_lines,
        "bytes_per_word": texts.lengths / n_words,
        "compressed_share": [len(zlib.compress(text, 1)) for text in texts]
        / texts.lengths,
    }
    layout_features = [
        layout[name][:, None] > np.geomspace(*_LAYOUT_RANGES[name], _LAYOUT_BINS)
        for name in layout
    ]
    buckets = (
        categories.flatten().to_numpy().reshape(len(texts), -1) % _CATEGORY_BUCKETS
    )
    category_features = np.zeros((len(texts), _CATEGORY_BUCKETS), bool)
    np.put_along_axis(category_features, buckets, True, axis=1)
    return np.hstack([category_features, *layout_features]).astype(np.uint8)


@dataclass(frozen=True)
class LogisticModel:
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, penalty: float) -> Self:
        """Fit by Newton's method with an L2 penalty. With no rows, the model predicts 0.5."""
        means = features.sum(axis=0, dtype=float) / max(len(features), 1)
        design = np.column_stack([features - means, np.ones(len(features))])
        penalties = np.append(np.full(len(means), penalty), 0.01)
        estimate = np.zeros(len(penalties))

        def loss(weights: np.ndarray) -> float:
            logits = design @ weights
            return (
                np.logaddexp(0, logits) - targets * logits
            ).sum() + penalties @ weights**2 / 2

        for _ in range(_MAX_NEWTON_STEPS):
            predicted = sigmoid(design @ estimate)
            current_loss = loss(estimate)
            gradient = design.T @ (predicted - targets) + penalties * estimate
            scaled = design * np.sqrt(predicted * (1 - predicted))[:, None]
            step = np.linalg.solve(scaled.T @ scaled + np.diag(penalties), gradient)
            if gradient @ step < _TOLERANCE:
                break
            while loss(estimate - step) > current_loss:
                step /= 2
            estimate -= step
        return cls(estimate[:-1], float(estimate[-1] - means @ estimate[:-1]))

    @classmethod
    def calibrating(cls, scores: np.ndarray, labels: np.ndarray) -> Self:
        """Fit Platt scaling from score columns to log-odds.

        Smoothed targets keep the predictions conservative when there are few labels.
        """
        n_good = (labels == 1).sum()
        n_bad = (labels == 0).sum()
        return cls.fit(
            scores,
            np.where(labels == 1, (n_good + 1) / (n_good + 2), 1 / (n_bad + 2)),
            1.0,
        )

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        return np.einsum("ij,j->i", features, self.weights) + self.bias

    def calibrated(self, features: np.ndarray, labels: np.ndarray) -> Self:
        """Return a model with the same ranking and probabilities calibrated on held-out rows."""
        calibrator = self.calibrating(self.log_odds(features)[:, None], labels)
        return type(self)(
            self.weights * calibrator.weights,
            self.bias * calibrator.weights[0] + calibrator.bias,
        )


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _encode_bucket_frequencies(buckets: RaggedArray) -> np.ndarray:
    counts = np.stack([np.bincount(row, minlength=_HASH_BUCKETS) for row in buckets])
    return np.rint(
        255 * np.sqrt(counts / np.maximum(buckets.lengths, 1)[:, None])
    ).astype(np.uint8)
