"""Word embeddings from random indexing (Kanerva et al., 2000; Sahlgren, 2005), pooled per text.

Every term has a sparse random index vector. Its embedding is that vector plus the sum of its
neighbours' index vectors, so terms in similar contexts get similar embeddings. Each word maps to
two terms: its spelling, and its word shape, which generalises to out-of-vocabulary (OOV) words.
"""

import string
from collections.abc import Callable, Iterable, Iterator, Sequence
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import to_list_array, to_matrix, iter_text_slices
from millrace.llm.words import TokenizedTexts, hash_strings, mix64, split_words

TermHasher = Callable[[pa.Array], np.ndarray]

_SIGNS = np.array([1, -1, 1, -1], np.int32)
_OOV_BUCKETS = 1024
_POOLING_CHUNK_SIZE = 8192


@dataclass(frozen=True)
class EmbeddingSpace:
    """An embedding table with one vector per sorted term hash, followed by shared OOV buckets."""

    terms: np.ndarray
    vectors: np.ndarray


def fit_embedding_spaces(
    docs: DataFrame, dimensions: int, max_terms: int
) -> list[EmbeddingSpace]:
    """Fit the spelling and word-shape embeddings, each on its ``max_terms`` most frequent terms.

    Term counts and context sums are aggregated in Spark. One row per retained term is collected.
    """
    return [
        _fit_embedding_space(docs.select("text"), hasher, dimensions, max_terms)
        for hasher in _TERM_HASHERS
    ]


def pool_embeddings(texts: pa.Array, spaces: Sequence[EmbeddingSpace]) -> np.ndarray:
    """Return one row per text with its pooled embeddings from each space and its log word count."""
    words = split_words(texts)
    columns = []
    for hasher, space in zip(_TERM_HASHERS, spaces, strict=True):
        term_rows = _lookup_term_rows(space.terms, hasher(words.vocabulary))[
            words.codes
        ]
        columns += _pool_vectors(space.vectors, words.by_text(term_rows), words.counts)
    return np.column_stack([*columns, np.log1p(words.counts)])


def pooled_feature_scales(dimensions: int) -> np.ndarray:
    """Return scales for the ``pool_embeddings`` columns so the mean vectors do not dominate.

    Spellings mostly capture topic and shapes capture style, so the shape mean gets more weight.
    """
    spelling_scales, shape_scales = (
        [weight / dimensions**0.5] * dimensions for weight in (0.5, 2)
    )
    return np.array([*spelling_scales, 1, 1, *shape_scales, 1, 1, 1])


def _pool_vectors(
    vectors: np.ndarray, term_rows: list[np.ndarray], counts: np.ndarray
) -> list[np.ndarray]:
    """Return each text's mean vector and mean cosine similarities of adjacent and all word pairs.

    Distinct words have dissimilar vectors, so high similarity indicates repetition.
    """
    sums = np.zeros((len(counts), vectors.shape[1]))
    adjacent_sums = np.zeros(len(counts))
    for text_idx, count in enumerate(counts):
        for start in range(0, count, _POOLING_CHUNK_SIZE):
            chunk = vectors.take(
                term_rows[text_idx][start : start + _POOLING_CHUNK_SIZE + 1], axis=0
            )
            sums[text_idx] += chunk[:_POOLING_CHUNK_SIZE].sum(axis=0)
            adjacent_sums[text_idx] += np.einsum("ij,ij", chunk[:-1], chunk[1:])
    pairwise_means = ((sums**2).sum(axis=1) - counts) / np.maximum(
        counts * (counts - 1.0), 1
    )
    return [
        sums / np.maximum(counts, 1)[:, None],
        adjacent_sums / np.maximum(counts - 1, 1),
        pairwise_means,
    ]


def _spellings(vocabulary: pa.Array) -> np.ndarray:
    return hash_strings(pc.utf8_lower(pc.utf8_rtrim(vocabulary, ".,;:")))


def _hash_word_shapes(vocabulary: pa.Array) -> np.ndarray:
    """Hash a word's case, length bucket and the character classes of its first and last two bytes."""
    byte_classes = np.minimum(np.arange(256), 128)
    for char_class in (string.ascii_lowercase, string.ascii_uppercase, string.digits):
        byte_classes[list(char_class.encode())] = ord(char_class[0])
    lengths = pc.binary_length(vocabulary).to_numpy().astype(np.int64)
    ends = np.cumsum(lengths)
    data = np.frombuffer(vocabulary.buffers()[2] or b"", np.uint8)
    shapes = 2 * np.log2(lengths).astype(np.int64) + np.asarray(
        pc.utf8_is_upper(vocabulary)
    )
    for offset_from_end in (lengths, np.minimum(lengths, 2), 1):
        shapes = shapes << 8 | byte_classes[data[ends - offset_from_end]]
    return mix64(shapes.view(np.uint64))


_TERM_HASHERS = (_spellings, _hash_word_shapes)


def _lookup_term_rows(terms: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    positions = np.searchsorted(terms, hashes)
    in_vocabulary = np.append(terms, np.uint64(0))[positions] == hashes
    return np.where(
        in_vocabulary,
        positions,
        len(terms) + (hashes % np.uint64(_OOV_BUCKETS)).view(np.int64),
    )


def _fit_embedding_space(
    docs: DataFrame, view: TermHasher, dimensions: int, max_terms: int
) -> EmbeddingSpace:
    partial_counts_df = docs.mapInArrow(
        partial(_count_terms, view=view), "term long, uses long"
    )
    term_counts_df = partial_counts_df.groupBy("term").agg(F.sum("uses").alias("uses"))
    top_terms = (
        term_counts_df.orderBy(F.desc("uses"), "term").limit(max_terms).toArrow()
    )
    terms = np.sort(top_terms["term"].to_numpy().view(np.uint64))

    sum_partition = partial(
        _sum_contexts, view=view, terms=terms, dimensions=dimensions
    )
    sum_exprs = ", ".join(f"sum(context[{axis}])" for axis in range(dimensions))
    context_sums = docs.mapInArrow(
        sum_partition, "row long, context array<int>"
    ).groupBy("row")
    context_sums = context_sums.agg(
        F.expr(f"array({sum_exprs})").alias("context")
    ).toArrow()
    index_vectors = _build_index_vectors(len(terms) + _OOV_BUCKETS, dimensions)
    context = np.zeros(index_vectors.shape)
    context[context_sums["row"].to_numpy()] = to_matrix(
        context_sums["context"], dimensions
    )
    # Remove the common component: frequent words co-occur with everything and carry no signal.
    common = _l2_normalise(context.sum(axis=0, keepdims=True))
    vectors = _l2_normalise(
        _l2_normalise(index_vectors)
        + _l2_normalise(context - context @ common.T * common)
    )
    return EmbeddingSpace(terms, vectors.astype(np.float32))


def _generate_index_axes(num_rows: int, dimensions: int) -> np.ndarray:
    """Return the axis assigned to each entry of ``_SIGNS`` in each row's index vector."""
    axes = np.tile(np.arange(dimensions, dtype=np.int16), (num_rows, 1))
    return np.random.default_rng(0).permuted(axes, axis=1)[:, : len(_SIGNS)].T.copy()


def _build_index_vectors(num_rows: int, dimensions: int) -> np.ndarray:
    index_vectors = np.zeros((num_rows, dimensions), np.float32)
    index_vectors[np.arange(num_rows), _generate_index_axes(num_rows, dimensions)] = (
        _SIGNS[:, None]
    )
    return index_vectors


def _tokenize_batches(batches: Iterable[pa.RecordBatch]) -> Iterator[TokenizedTexts]:
    return (
        split_words(texts)
        for batch in batches
        for texts in iter_text_slices(batch["text"])
    )


def _count_terms(
    batches: Iterable[pa.RecordBatch], view: TermHasher
) -> Iterator[pa.RecordBatch]:
    for words in _tokenize_batches(batches):
        terms = view(words.vocabulary).view(np.int64)
        yield pa.record_batch({"term": terms, "uses": np.bincount(words.codes)})


def _sum_contexts(
    batches: Iterable[pa.RecordBatch],
    view: TermHasher,
    terms: np.ndarray,
    dimensions: int,
) -> Iterator[pa.RecordBatch]:
    context = np.zeros((len(terms) + _OOV_BUCKETS, dimensions), np.int32)
    axes = _generate_index_axes(len(context), dimensions)
    flat_context = context.reshape(-1)
    for words in _tokenize_batches(batches):
        term_rows = _lookup_term_rows(terms, view(words.vocabulary))[words.codes]
        in_same_text = np.diff(words.owners) == 0
        left = term_rows[:-1][in_same_text]
        right = term_rows[1:][in_same_text]
        for axis, sign in zip(axes, _SIGNS):
            np.add.at(flat_context, right * dimensions + axis[left], sign)
            # Rotate the right neighbour's vector to distinguish left from right context.
            np.add.at(
                flat_context, left * dimensions + (axis[right] + 1) % dimensions, sign
            )
    nonzero_rows = np.flatnonzero(context.any(axis=1))
    yield pa.record_batch(
        {"row": nonzero_rows, "context": to_list_array(context[nonzero_rows])}
    )


def _l2_normalise(vectors: np.ndarray) -> np.ndarray:
    return vectors / np.maximum(np.linalg.norm(vectors, axis=1, keepdims=True), 1e-12)
