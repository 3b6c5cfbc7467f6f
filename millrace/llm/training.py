"""Size-limited sampling of labelled texts for classifier training."""

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.keys import text_or_empty
from millrace.operators.frames import filter_not_null
from millrace.sources.workspace import materialize

MAX_EXAMPLES = 12_000


def sample_examples(
    docs: DataFrame, labels: DataFrame, max_examples: int = MAX_EXAMPLES
) -> DataFrame:
    """Materialize up to ``max_examples`` documents as ``rank``, ``label`` and full ``text``.

    ``labels`` has ``doc_id`` and ``label``; rows with a null in either are ignored. Duplicate ids
    are reduced to one example with the maximum label and the maximum text. ``rank`` defines a
    pseudo-random order that is deterministic across runs.
    """
    rank = F.xxhash64("doc_id").alias("rank")
    sampled_labels = (
        filter_not_null(labels, "doc_id", "label")
        .groupBy("doc_id")
        .agg((F.max("label") > 0).cast("double").alias("label"))
        .join(docs.select("doc_id").distinct(), "doc_id", "left_semi")
        .orderBy(rank)
        .limit(max_examples)
    )
    return materialize(
        docs.select("doc_id", text_or_empty().alias("text"))
        .join(F.broadcast(sampled_labels), "doc_id")
        .groupBy(rank, "label")
        .agg(F.max("text").alias("text"))
    )


def sigmoid(logits: np.ndarray) -> np.ndarray:
    """Compute the logistic function, using tanh to avoid overflow."""
    return 0.5 + 0.5 * np.tanh(0.5 * logits)
