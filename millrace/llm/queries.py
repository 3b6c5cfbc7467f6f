"""Queries that apply each corpus operator to a data directory's ``documents``, one row per document."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from millrace.llm import corpus
from millrace.llm.corpus import read_corpus_table
from millrace.llm.decontamination import find_leaks
from millrace.llm.license_scan import find_licenses
from millrace.llm.line_dedup import remove_cross_site_lines
from millrace.llm.minhash import SimilarityConfig
from millrace.llm.mixing import plan_mix
from millrace.llm.near_duplicates import group_near_duplicates
from millrace.llm.quality_classifier import MIN_QUALITY_SCORE, score_quality
from millrace.llm.quality_rules import COUNT_COLUMNS, apply_quality_rules
from millrace.llm.secret_scan import RANDOM_KIND, RULES, find_secrets
from millrace.llm.toxicity import score_toxicity
from millrace.operators.frames import prevent_filter_pushdown


def toxicity_scores(
    spark: SparkSession, data_dir: str, min_score: float = 0.7
) -> DataFrame:
    """Return the probability that each document is toxic."""
    docs = read_corpus_table(spark, data_dir)
    scored_df = score_toxicity(docs, corpus.fit_toxicity_model(docs, data_dir))
    return _select_predictions(scored_df, corpus.is_toxicity_holdout(), min_score)


def quality_scores(
    spark: SparkSession, data_dir: str, min_score: float = MIN_QUALITY_SCORE
) -> DataFrame:
    """Return the probability that each document is high quality."""
    docs = read_corpus_table(spark, data_dir)
    scored_df = score_quality(docs, corpus.fit_quality_model(docs, data_dir))
    return _select_predictions(scored_df, corpus.is_quality_holdout(), min_score)


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's secret spans, counts by kind and a digest of the rule matches."""
    secrets_df = find_secrets(read_corpus_table(spark, data_dir)).select(
        "doc_id", "secrets"
    )

    def count_spans(kind: str) -> Column:
        spans = F.filter("secrets", lambda span: span["kind"] == kind)
        return F.size(spans).cast("long").alias(f"n_{kind}")

    def format_spans(spans: Column) -> Column:
        formatted = F.transform(
            spans,
            lambda span: F.concat_ws(":", span["kind"], span["start"], span["end"]),
        )
        return F.array_join(formatted, ",")

    rule_spans = F.filter("secrets", lambda span: span["kind"] != RANDOM_KIND)
    return prevent_filter_pushdown(secrets_df).select(
        "doc_id",
        *(count_spans(rule.kind) for rule in RULES),
        F.sha2(format_spans(rule_spans), 256).alias("base_sha256"),
        format_spans(F.col("secrets")).alias("spans"),
        count_spans(RANDOM_KIND),
    )


def compute_token_checksums(
    spark: SparkSession,
    data_dir: str,
    folder: str | None = None,
    tokenizer_dir: str | None = None,
) -> DataFrame:
    """Write all documents to a token store and verify each one by reading it back."""
    return corpus.round_trip_token_store(
        read_corpus_table(spark, data_dir), folder, tokenizer_dir
    )


def find_benchmark_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents that contain benchmark passages and list the matching items."""
    benchmark_df = read_corpus_table(spark, data_dir, "benchmark")
    return find_leaks(read_corpus_table(spark, data_dir), benchmark_df).select(
        "doc_id",
        (F.size("leaks") > 0).alias("contaminated"),
        F.size("leaks").cast("long").alias("n_items"),
        F.array_join(F.col("leaks.item_id").cast("array<string>"), ",").alias("items"),
        F.array_min("leaks.edits").alias("fewest_edits"),
    )


def remove_boilerplate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines shared by many sources from each document's text."""
    cleaned_df = remove_cross_site_lines(read_corpus_table(spark, data_dir))
    return cleaned_df.select("doc_id", "text", "n_removed")


def find_near_duplicate_groups(
    spark: SparkSession, data_dir: str, shingle_words: int = 3, threshold: float = 0.85
) -> DataFrame:
    """Assign each document to its near-duplicate group."""
    docs = read_corpus_table(spark, data_dir)
    return group_near_duplicates(docs, SimilarityConfig(shingle_words, threshold))


def compute_source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the words each document contributes to a mix with source weights cycling 1, 2, 3."""
    mix = plan_mix(read_corpus_table(spark, data_dir), corpus.cycling_weights)
    return mix.documents.select(
        "doc_id", "size", "source_size", "target", "taken", "source"
    )


def build_license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the licenses each document mentions or quotes, and its highest notice containment."""

    def format_labels(labels: Column) -> Column:
        return F.array_join(F.sort_array(F.array_distinct(labels)), ",")

    return find_licenses(read_corpus_table(spark, data_dir)).select(
        "doc_id",
        "n_words",
        F.size("mentions").cast("long").alias("n_base"),
        F.array_min("mentions.word").alias("first_word"),
        F.array_max("mentions.word").alias("last_word"),
        format_labels(F.col("mentions.label")).alias("base_labels"),
        format_labels(F.concat("mentions.label", "notices.label")).alias("labels"),
        F.zeroifnull(F.array_max("notices.containment")).alias("score"),
    )


def build_quality_rule_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each document's metrics and whether it passes the quality rules."""
    evaluated_df = apply_quality_rules(read_corpus_table(spark, data_dir))
    result_columns = "base_failed", "kept", "n_removed_lines", "n_words_left"
    return evaluated_df.select("doc_id", *COUNT_COLUMNS, *result_columns)


def _select_predictions(
    scored_df: DataFrame, is_holdout: Column, min_score: float
) -> DataFrame:
    predicted = (F.col("score") >= min_score).cast("int").alias("predicted")
    return scored_df.select("doc_id", is_holdout.alias("held_out"), "score", predicted)
