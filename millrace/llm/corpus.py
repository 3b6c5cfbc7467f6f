"""Corpus table access and settings shared by the queries and the pipeline."""

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm.quality_classifier import QualityModel, fit_quality
from millrace.llm.token_store import read_token_store, write_token_store
from millrace.llm.tokenizing import Encoding
from millrace.llm.toxicity import ToxicityModel, fit_toxicity
from millrace.llm.training import sample_examples
from millrace.sources.tables import get_table_path
from millrace.sources.workspace import new_scratch_path

TOKENIZER_FILE = "word_bpe_49k.json"
EOS_TOKEN_ID = 2


def read_corpus_table(
    spark: SparkSession, data_dir: str, name: str = "documents"
) -> DataFrame:
    """Read the ``documents``, ``labels`` or ``benchmark`` table."""
    return spark.read.parquet(get_table_path(data_dir, name))


def is_toxicity_holdout() -> Column:
    """Return whether ``doc_id`` is in the third of ids held out for toxicity evaluation."""
    return _assign_fold(3) == 1


def is_quality_holdout() -> Column:
    """Return whether ``doc_id`` is in the fifth of ids held out for quality evaluation."""
    return _assign_fold(5) == 0


def fit_toxicity_model(docs: DataFrame, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model on the labels in ``data_dir``, excluding the holdout set."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "toxic", is_toxicity_holdout()
    )
    return fit_toxicity(sample_examples(docs, labels))


def fit_quality_model(docs: DataFrame, data_dir: str) -> QualityModel:
    """Fit the quality model on the labels in ``data_dir``, excluding the holdout set."""
    labels = _read_training_labels(
        docs.sparkSession, data_dir, "quality", is_quality_holdout()
    )
    return fit_quality(sample_examples(docs, labels))


def cycling_weights(source: Column) -> Column:
    """Return a weight that cycles through 1, 2, 3 with the source's position (``place``)."""
    return source["place"] % 3 + 1


def round_trip_token_store(
    docs: DataFrame, store_dir: str | None = None, tokenizer_dir: str | None = None
) -> DataFrame:
    """Write a token store and read it back as ``doc_id``, ``start``, ``n_tokens``, ``ids_crc32``.

    ``store_dir`` defaults to a new scratch directory in shared storage. ``tokenizer_dir``
    defaults to the environment variable ``TOKENIZER_DIR``.
    """
    spark = docs.sparkSession
    store_dir = store_dir or new_scratch_path(spark, "tokens")
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    write_token_store(
        docs, store_dir, Encoding.from_file(tokenizer_path, EOS_TOKEN_ID, by_words=True)
    )
    return (
        read_token_store(spark, store_dir)
        .withColumn("ids_crc32", F.crc32("ids"))
        .drop("ids")
    )


def _assign_fold(num_folds: int) -> Column:
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % num_folds


def _read_training_labels(
    spark: SparkSession, data_dir: str, name: str, is_holdout: Column
) -> DataFrame:
    labels = read_corpus_table(spark, data_dir, "labels")
    return labels.filter(~is_holdout).select("doc_id", F.col(name).alias("label"))
