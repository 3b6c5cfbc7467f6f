"""Quality scoring with pooled random-indexing word embeddings and a small calibrated network."""

from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import to_list_array, to_matrix, map_texts
from millrace.llm.network import Network, fit_network
from millrace.llm.random_indexing import (
    EmbeddingSpace,
    fit_embedding_spaces,
    pool_embeddings,
    pooled_feature_scales,
)

MIN_QUALITY_SCORE = 0.3


@dataclass(frozen=True)
class QualityModel:
    """Word embeddings and a classifier. Model size depends on the settings, not the corpus."""

    spaces: list[EmbeddingSpace]
    network: Network


def fit_quality(
    examples: DataFrame,
    dimensions: int = 48,
    max_terms: int = 16_384,
    hidden_units: int = 32,
    calibration_share: float = 0.2,
) -> QualityModel:
    """Fit a model on the output of ``sample_examples``, where label 1 means high quality.

    Texts stay on the executors; only one pooled vector per text is collected to train the network.
    With no examples, the model scores every text 0.5.
    """
    spaces = fit_embedding_spaces(examples, dimensions, max_terms)
    feature_scales = pooled_feature_scales(dimensions)
    pooled = map_texts(
        lambda texts: to_list_array(pool_embeddings(texts, spaces)),
        "array<double>",
        F.col("text"),
    )
    table = (
        examples.select("rank", "label", pooled.alias("inputs"))
        .toArrow()
        .sort_by("rank")
    )
    pa.default_memory_pool().release_unused()
    inputs = to_matrix(table["inputs"], len(feature_scales))
    labels = table["label"].to_numpy()
    network = fit_network(
        inputs, labels, hidden_units, calibration_share, feature_scales
    )
    return QualityModel(spaces, network)


def score_quality(docs: DataFrame, model: QualityModel) -> DataFrame:
    """Add ``score``, the probability that the full text is high quality. Requires no shuffle.

    A null or empty text gets the network's score for the zero vector.
    """
    return docs.withColumn("score", _score(model))


def drop_low_quality(
    docs: DataFrame, model: QualityModel, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the rows that score at least ``min_score``, with their columns unchanged."""
    return docs.filter(_score(model) >= min_score)


def _score(model: QualityModel) -> Column:
    def score_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            model.network.probabilities(pool_embeddings(texts, model.spaces))
        )

    return map_texts(score_batch, "double", F.col("text"))
