"""Corpus pipeline from raw documents to token ids: filter, deduplicate, decontaminate, mix, encode.

Each stage takes ``(spark, docs, sf_dir)`` and processes the full output of the previous stage.
``sf_dir`` is a data directory with the tables ``documents``, ``labels`` and ``benchmark``. All
stages except the last preserve the input columns, and empty input always produces empty output.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace import cli
from millrace.llm import corpus
from millrace.llm.decontamination import drop_contaminated
from millrace.llm.mixing import mix_documents
from millrace.llm.near_duplicates import drop_near_duplicates
from millrace.llm.quality_classifier import drop_low_quality
from millrace.sources.workspace import new_scratch_path, scratch_scope


def keep_good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents rejected by the quality classifier. Null text is scored as empty text.

    If no document has a training label, all documents are kept.
    """
    return drop_low_quality(docs, corpus.fit_quality_model(docs, sf_dir))


def keep_one_per_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the lowest id in each near-duplicate cluster (five-word shingles, similarity 0.8).

    Documents with no words are not clustered and are kept. Identical rows are deduplicated.
    """
    return drop_near_duplicates(docs)


def keep_uncontaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain a benchmark passage. Null and empty texts are kept."""
    return drop_contaminated(docs, corpus.read_corpus_table(spark, sf_dir, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Downsample or upsample whole documents to match source weights that cycle through 1, 2, 3.

    A document appears at most three times. The null source sorts last. Documents with no words
    are dropped.
    """
    return mix_documents(docs, corpus.cycling_weights)


def store_token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write every row, including duplicates, to a token store and list the entries read back.

    The ``store`` column holds the store path. Null or empty text encodes to just the end token id.
    """
    store_path = new_scratch_path(spark, "tokens")
    return corpus.round_trip_token_store(docs, store_path).withColumn(
        "store", F.lit(store_path)
    )


STAGES = [
    ("quality_classifier", keep_good_quality),
    ("near_duplicates", keep_one_per_group),
    ("decontamination", keep_uncontaminated),
    ("source_mixing", mix_sources),
    ("token_output", store_token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on ``documents``, writing each result to Parquet and reading it back."""
    docs = corpus.read_corpus_table(spark, sf_dir)
    root = new_scratch_path(spark, "pipeline")
    for name, stage in STAGES:
        with scratch_scope():
            result = stage(spark, docs, sf_dir)
            result.write.parquet(f"{root}/{name}")
        docs = spark.read.schema(result.schema).parquet(f"{root}/{name}")
    return docs


if __name__ == "__main__":
    cli.main(commands={"run": {"pipeline": cli.Job(run)}})
