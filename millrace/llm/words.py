"""Tokenize batches of texts into flat word arrays and hash their n-grams."""

from collections.abc import Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

# A word is a run of characters other than ASCII whitespace.
WORD_PATTERN = r"[^\x20\x09-\x0D]+"

# The increment and the two multipliers of the SplitMix64 generator.
GOLDEN_GAMMA = np.uint64(0x9E3779B97F4A7C15)
_MIX64_MULTIPLIERS = np.uint64(0xBF58476D1CE4E5B9), np.uint64(0x94D049BB133111EB)


class TokenizedTexts(NamedTuple):
    """Dictionary-encoded words of a batch of texts, in their original order.

    Per-word operations run on ``vocabulary``, so each distinct word is processed once.
    """

    vocabulary: pa.Array
    codes: np.ndarray
    counts: np.ndarray

    @property
    def owners(self) -> np.ndarray:
        """The index of the source text for each word."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split an array of per-word values into one array per text."""
        return np.split(values, np.cumsum(self.counts)[:-1])


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Tokenize texts into words matching ``WORD_PATTERN``. The input must not contain nulls."""
    word_lists = pc.ascii_split_whitespace(pc.ascii_trim_whitespace(texts))
    word_lists = pc.if_else(
        pc.equal(pc.list_element(word_lists, 0), ""), None, word_lists
    )
    words = word_lists.flatten().dictionary_encode()
    counts = pc.list_value_length(word_lists).fill_null(0).to_numpy().astype(np.int64)
    return TokenizedTexts(words.dictionary, words.indices.to_numpy(), counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash of each string, deterministic across processes."""
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def mix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finalizer, a bijection where each input bit affects every output bit."""
    values = (values ^ (values >> np.uint64(30))) * _MIX64_MULTIPLIERS[0]
    values = (values ^ (values >> np.uint64(27))) * _MIX64_MULTIPLIERS[1]
    return values ^ (values >> np.uint64(31))


def hash_ngrams(
    word_hashes: np.ndarray, text_indices: np.ndarray, offsets: Sequence[int]
) -> tuple[np.ndarray, np.ndarray]:
    """Hash the n-gram formed by the ascending ``offsets`` from each word position.

    Offsets (0, 1, 2) give trigrams and (0, 2) skip-grams. N-grams that cross a text boundary are
    dropped. Returns the hashes and their text indices.
    """
    num_positions = max(len(word_hashes) - offsets[-1], 0)
    ngram_hashes = np.full(num_positions, offsets[-1], np.uint64)
    for offset in offsets:
        ngram_hashes = (
            ngram_hashes * GOLDEN_GAMMA + word_hashes[offset : offset + num_positions]
        )
    is_same_text = text_indices[:num_positions] == text_indices[offsets[-1] :]
    return mix64(ngram_hashes[is_same_text]), text_indices[:num_positions][is_same_text]
