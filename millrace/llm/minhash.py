"""Shingling, MinHash signatures for tensored LSH banding, and exact Jaccard comparison."""

from collections.abc import Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import count

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from millrace.llm.batches import find_run_starts, sizes_to_offsets
from millrace.llm.words import (
    GOLDEN_GAMMA,
    hash_ngrams,
    hash_strings,
    mix64,
    split_words,
)

SIGNATURE_SCHEMA = "n_shingles long, digest binary, halves array<long>"

_MATRIX_COLUMNS = 4096


@dataclass(frozen=True)
class SimilarityConfig:
    """Similarity threshold and LSH settings for near-duplicate detection.

    Two texts are near duplicates if their sets of ``shingle_words``-word shingles have a Jaccard
    similarity of at least ``threshold``. A signature consists of half keys of ``half_size``
    minhashes each. Every pair of half keys forms the key of one hash table (Andoni and Indyk,
    2006), so m half keys yield m(m - 1)/2 bands. The smallest m is used for which the false
    negative probability at the threshold is at most ``max_miss``.
    """

    shingle_words: int = 5
    threshold: float = 0.8
    half_size: int = 4
    max_miss: float = 1e-5

    def __post_init__(self) -> None:
        if not (
            0 < self.threshold <= 1 and self.max_miss > 0 and self.shingle_words > 0
        ):
            raise ValueError(
                "the threshold must be in (0, 1], and the other settings positive"
            )

    @property
    def halves(self) -> int:
        """The number of half keys in a signature."""
        return next(
            n_halves
            for n_halves in count(2)
            if self.miss_chance(n_halves) <= self.max_miss
        )

    def miss_chance(self, n_halves: int) -> float:
        """Return the probability that a pair at the threshold shares fewer than two half keys."""
        p_match = self.threshold**self.half_size
        return (1 - p_match) ** n_halves + n_halves * p_match * (1 - p_match) ** (
            n_halves - 1
        )

    def is_met(self, intersection_size, union_size):
        """Check the Jaccard threshold using exact integer arithmetic on arrays or columns."""
        ratio = Fraction(str(self.threshold))
        return intersection_size * ratio.denominator >= union_size * ratio.numerator


def build_shingle_sets(texts: pa.Array, shingle_words: int) -> list[np.ndarray]:
    """Return the sorted, distinct 64-bit shingle hashes of each text after ASCII lowercasing.

    A text shorter than ``shingle_words`` is padded to one shingle. A text with no words has none.
    """
    words = split_words(pc.ascii_lower(texts))
    hashes = hash_strings(words.vocabulary)[words.codes]
    padding = np.where(words.counts > 0, np.maximum(shingle_words - words.counts, 0), 0)
    hashes = np.insert(hashes, np.repeat(np.cumsum(words.counts), padding), 0)
    text_ids = np.repeat(np.arange(len(texts)), words.counts + padding)
    ngrams, text_ids = hash_ngrams(hashes, text_ids, range(shingle_words))
    by_text = map(
        np.sort, np.split(ngrams, np.searchsorted(text_ids, np.arange(1, len(texts))))
    )
    return [shingles[find_run_starts(shingles)] for shingles in by_text]


def signatures(texts: pa.Array, similarity: SimilarityConfig) -> pa.Array:
    """Compute a ``SIGNATURE_SCHEMA`` struct per text. The digest identifies its shingle set."""
    shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    non_empty, n_halves = sizes > 0, similarity.halves
    starts = sizes_to_offsets(sizes)[non_empty]
    shingles = np.concatenate(shingle_sets).astype(np.uint32) | 1
    seeds = (
        np.arange(1, n_halves * similarity.half_size + 1, dtype=np.uint64)
        * GOLDEN_GAMMA
    )
    # The shingle hashes are already well mixed, so an odd multiplier is an adequate permutation.
    multipliers = (mix64(seeds).astype(np.uint32) | 1).reshape(n_halves, -1)
    half_keys = np.tile(seeds[:n_halves, None], len(starts))
    permuted = np.empty_like(shingles)
    for half_key, key_multipliers in zip(half_keys, multipliers):
        for multiplier in key_multipliers:
            np.multiply(shingles, multiplier, out=permuted)
            half_key[:] = mix64(half_key + np.minimum.reduceat(permuted, starts))
    offsets = np.append(0, np.cumsum(non_empty * n_halves)).astype(np.int32)
    columns = {
        "n_shingles": pa.array(sizes),
        "digest": pa.array(map(xxhash.xxh3_128_digest, shingle_sets), pa.binary()),
        "halves": pa.ListArray.from_arrays(offsets, half_keys.T.ravel().view(np.int64)),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def cluster_shingle_sets(
    shingle_sets: Sequence[np.ndarray], similarity: SimilarityConfig
) -> np.ndarray:
    """Label each set with the smallest index in its connected component of similar sets.

    Compares all pairs, so it is intended for a small number of sets. Sets must be non-empty.
    """
    sizes = np.array([len(shingle_set) for shingle_set in shingle_sets])
    intersections = _compute_intersection_sizes(np.concatenate(shingle_sets), sizes)
    adjacency = similarity.is_met(intersections, sizes[:, None] + sizes - intersections)
    labels = np.arange(len(shingle_sets))
    while True:
        min_labels = np.where(adjacency, labels, labels[:, None]).min(axis=1)
        if np.array_equal(min_labels, labels):
            return labels
        labels = min_labels[min_labels]


def _compute_intersection_sizes(shingles: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Compute pairwise intersection sizes from the incidence matrix. The diagonal is not valid."""
    order = np.argsort(shingles)
    counts = np.diff(find_run_starts(shingles[order]), append=len(shingles))
    set_ids = np.repeat(np.arange(len(sizes)), sizes)[order][
        np.repeat(counts > 1, counts)
    ]
    counts = counts[counts > 1]
    columns = np.repeat(np.arange(len(counts)), counts)
    intersections = np.zeros((len(sizes), len(sizes)), np.int64)
    for start in range(0, len(counts), _MATRIX_COLUMNS):
        width = min(_MATRIX_COLUMNS, len(counts) - start)
        chunk = slice(*np.searchsorted(columns, [start, start + width]))
        incidence = np.zeros((len(sizes), width), np.float32)
        incidence[set_ids[chunk], columns[chunk] - start] = 1
        intersections += (incidence @ incidence.T).astype(np.int64)
    return intersections
