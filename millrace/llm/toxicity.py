"""Toxicity scoring with logistic regression over hashed word n-grams and skip-grams.

The model is trained with FTRL-proximal (McMahan et al., 2013). Per-coordinate learning rates fit
rare insults quickly, and L1 regularisation keeps the weights sparse enough that scoring needs only
a broadcast and a scan.
"""

import math
import string
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, find_run_starts, iter_text_slices
from millrace.llm.training import sigmoid
from millrace.llm.words import hash_ngrams, hash_strings, split_words

# Features are unigrams, bigrams, skip-grams with a gap of one or two words, and prefix stems, which
# let variants of an insult share a weight. Each feature kind has its own hash range.
_GRAM_OFFSETS = ((0,), (0, 1), (0, 2), (0, 3))
_STEM_LENGTHS = (4, 6)
_HASH_BITS_PER_KIND = 20
_NUM_FEATURES = (len(_GRAM_OFFSETS) + len(_STEM_LENGTHS)) << _HASH_BITS_PER_KIND
_FEATURE_BITS = _NUM_FEATURES.bit_length()

_MIN_EXAMPLES_PER_FEATURE = 3
_PRIOR_EXAMPLES = 5
_UNIT_LOG_ODDS = 3.0
_MIN_FEATURE_VALUE = 0.01


@dataclass(frozen=True)
class Ftrl:
    """An FTRL-proximal optimiser for logistic regression.

    The per-coordinate learning rate is ``alpha / (beta + sqrt(sum of squared gradients))``.
    Training runs ``epochs`` passes, or up to ten times as many if needed to reach ``min_updates``.
    """

    alpha: float = 2.0
    beta: float = 1.0
    l1: float = 1.0
    l2: float = 0.01
    epochs: int = 3
    min_updates: int = 10_000

    def fit(
        self, rows: Sequence[np.ndarray], values: np.ndarray, labels: np.ndarray
    ) -> np.ndarray:
        """Fit weights on rows of distinct feature indices, where feature i has ``values[i]``."""
        z, grad_sq_sums = np.zeros((2, len(values)))
        required_epochs = math.ceil(self.min_updates / max(len(rows), 1))
        rng = np.random.default_rng(0)
        for _ in range(min(max(self.epochs, required_epochs), 10 * self.epochs)):
            for row_idx in rng.permutation(len(rows)):
                active = rows[row_idx]
                inputs = values[active]
                old_sq_sums = grad_sq_sums[active]
                weights = self._weights(z[active], old_sq_sums)
                gradient = (sigmoid(weights @ inputs) - labels[row_idx]) * inputs
                new_sq_sums = grad_sq_sums[active] = old_sq_sums + gradient**2
                z[active] += (
                    gradient
                    - (new_sq_sums**0.5 - old_sq_sums**0.5) / self.alpha * weights
                )
        return self._weights(z, grad_sq_sums)

    def _weights(self, z: np.ndarray, grad_sq_sums: np.ndarray) -> np.ndarray:
        soft_thresholded = np.sign(z) * np.maximum(np.abs(z) - self.l1, 0)
        return -soft_thresholded / (
            (self.beta + grad_sq_sums**0.5) / self.alpha + self.l2
        )


@dataclass(frozen=True)
class ToxicityModel:
    """A sparse model of hashed features with nonzero weights, bounded in size by the hash range."""

    features: np.ndarray
    weights: np.ndarray
    bias: float


def fit_toxicity(
    examples: DataFrame, learner: Ftrl = Ftrl(), max_bytes: int = 64 * 2**20
) -> ToxicityModel:
    """Train a model on ``sample_examples`` output, where label 1 means toxic.

    FTRL is sequential, so up to ``max_bytes`` of examples are collected to the driver, dropping
    the longest if they exceed the limit. With no examples, every text scores 0.5.
    """
    texts, labels = collect_examples(examples, max_bytes)
    features, values = _compute_feature_values(_iter_feature_rows(texts), labels)
    feature_to_index = np.full(_NUM_FEATURES, -1, np.int32)
    feature_to_index[features] = np.arange(len(features))
    bias_index = np.int32(len(features))
    indexed_rows = (feature_to_index[row] for row in _iter_feature_rows(texts))
    rows = [np.append(row[row >= 0], bias_index) for row in indexed_rows]
    values = np.append(values, 1.0)
    weights = learner.fit(rows, values, labels) * values
    nonzero = np.flatnonzero(weights[:-1])
    return ToxicityModel(
        features[nonzero], weights[nonzero].astype(np.float32), float(weights[-1])
    )


def collect_examples(
    examples: DataFrame, max_bytes: int
) -> tuple[pa.Array, np.ndarray]:
    """Collect texts and labels of the shortest examples that fit in ``max_bytes``, in rank order."""
    text_bytes = F.octet_length("text")
    sizes = np.sort(examples.select(text_bytes).toArrow().column(0).to_numpy())
    sizes_over_limit = sizes[np.cumsum(sizes) > max_bytes]
    if len(sizes_over_limit):
        examples = examples.filter(text_bytes < int(sizes_over_limit[0]))
    table = examples.toArrow().sort_by("rank")
    return table["text"].combine_chunks(), table["label"].to_numpy()


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is toxic. No shuffle is required.

    Each feature counts once regardless of text length, so long texts do not dilute an insult.
    Null or empty text is scored using only the bias.
    """
    broadcast_model = docs.sparkSession.sparkContext.broadcast(
        (model.features, model.weights, model.bias)
    )

    def score_batch(texts: pa.Array) -> pa.Array:
        model_features, weights, bias = broadcast_model.value
        dense_weights = np.zeros(_NUM_FEATURES, np.float32)
        dense_weights[model_features] = weights
        features, text_indices = _extract_features(texts)
        return pa.array(
            sigmoid(
                bias + np.bincount(text_indices, dense_weights[features], len(texts))
            )
        )

    return docs.withColumn("score", map_texts(score_batch, "double", F.col("text")))


def _extract_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's distinct features and their text indices, sorted by text index."""
    words = split_words(texts)
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, string.punctuation))
    hashes = hash_strings(normalised)[words.codes]
    text_indices = words.owners
    hashes_by_kind = [
        hash_ngrams(hashes, text_indices, offsets) for offsets in _GRAM_OFFSETS
    ]
    for length in _STEM_LENGTHS:
        stems = pc.utf8_slice_codeunits(normalised, 0, length).dictionary_encode()
        hashes_by_kind.append(
            (hash_strings(stems.dictionary)[stems.indices][words.codes], text_indices)
        )
    packed_pairs = []
    for kind, (gram_hashes, gram_text_indices) in enumerate(hashes_by_kind):
        buckets = (gram_hashes >> np.uint64(64 - _HASH_BITS_PER_KIND)).view(np.int64)
        packed_pairs.append(
            gram_text_indices << _FEATURE_BITS | kind << _HASH_BITS_PER_KIND | buckets
        )
    pairs = np.sort(np.concatenate(packed_pairs))
    pairs = pairs[find_run_starts(pairs)]
    return (pairs & (2**_FEATURE_BITS - 1)).astype(np.int32), pairs >> _FEATURE_BITS


def _iter_feature_rows(texts: pa.Array) -> Iterator[np.ndarray]:
    for chunk in iter_text_slices(texts):
        features, text_indices = _extract_features(chunk)
        yield from np.split(
            features, np.searchsorted(text_indices, np.arange(1, len(chunk)))
        )


def _compute_feature_values(
    rows: Iterable[np.ndarray], labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Select informative features and scale each by its squared smoothed log odds ratio.

    A text has thousands of neutral features for each predictive one. Without scaling, the neutral
    features would overfit the examples before the predictive ones gained any weight.
    """
    counts = np.zeros((2, _NUM_FEATURES), np.int32)
    for row, label in zip(rows, labels):
        counts[int(label), row] += 1
    features = np.flatnonzero(counts[0] + counts[1] >= _MIN_EXAMPLES_PER_FEATURE)
    clean_counts, toxic_counts = counts[:, features]
    toxic_rate = (labels.sum() + 1) / (len(labels) + 2)
    odds_ratio = (toxic_counts / toxic_rate + _PRIOR_EXAMPLES) / (
        clean_counts / (1 - toxic_rate) + _PRIOR_EXAMPLES
    )
    values = (np.log(odds_ratio) / _UNIT_LOG_ODDS) ** 2
    return (
        features[values >= _MIN_FEATURE_VALUE].astype(np.int32),
        values[values >= _MIN_FEATURE_VALUE],
    )
