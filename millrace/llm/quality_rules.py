"""Heuristic quality filters for short, repetitive and boilerplate-heavy documents."""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import total
from millrace.llm.batches import map_texts, sizes_to_offsets
from millrace.llm.keys import (
    document_key,
    group_size,
    pack_rows,
    salted_join,
    unpack_rows,
)
from millrace.llm.lines import find_positions_to_remove, remove_lines
from millrace.llm.words import (
    GOLDEN_GAMMA,
    TokenizedTexts,
    hash_strings,
    mix64,
    split_words,
)
from millrace.sources.workspace import materialize

COUNT_COLUMNS = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")

_SYMBOL_PATTERN = "[#*$%&|<>]"
_METRICS_SCHEMA = ", ".join(
    [
        *(f"{name} long" for name in COUNT_COLUMNS),
        "lines array<long>",
        "line_words array<long>",
    ]
)


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds for the original text, boilerplate detection and the text left after cleaning.

    A line is boilerplate for a host if it appears in more than ``max_line_documents`` of the host's
    documents and in more than ``max_line_share`` of them. The share threshold protects short lines,
    which recur by chance on large hosts. For lines of at least ``long_line_words`` words, its
    denominator is capped at ``section_documents``, so section-level boilerplate is removed
    regardless of host size.
    """

    min_words: int = 50
    max_repeat_percent: int = 50
    max_line_documents: int = 5
    max_line_share: float = 0.01
    min_words_left: int = 25
    min_percent_left: int = 30
    long_line_words: int = 4
    section_documents: int = 500


def apply_quality_rules(
    docs: DataFrame,
    thresholds: QualityThresholds = QualityThresholds(),
    host_col: str = "source",
) -> DataFrame:
    """Remove per-host boilerplate lines from ``text`` and add quality metrics and filter flags.

    ``COUNT_COLUMNS`` are computed on the original text: words, code points in words, symbols,
    duplicate lines, and words in repeated trigrams. ``base_failed`` flags short or repetitive
    texts. ``n_removed_lines`` and ``n_words_left`` report the effect of boilerplate removal.
    ``kept`` is true if the text passes the base checks and enough of it remains after removal.

    Line comparison ignores case, whitespace, numeric values and punctuation around words. Exact
    copies and duplicate rows count as one document, and all null hosts count as one host. A null
    or empty text is left unchanged, with counts of 0 and ``kept`` set to false.
    """
    metrics = materialize(
        docs.select(
            document_key("text", host_col),
            F.xxhash64(host_col).alias("host"),
            map_texts(_compute_text_metrics, _METRICS_SCHEMA, F.col("text")).alias(
                "measures"
            ),
        )
        .dropDuplicates(["key"])
        .select("key", "host", "measures.*")
    )
    exploded_lines = F.posexplode(
        F.arrays_zip(F.col("lines").alias("line"), "line_words")
    )
    lines = (
        metrics.select("key", "host", exploded_lines.alias("position", "own"))
        .select("key", "host", "position", "own.*")
        .filter(F.col("line").isNotNull())
        .withColumn("line", F.xxhash64("host", "line"))
    )
    removals = find_positions_to_remove(
        lines, _find_frequent_lines(metrics, lines, thresholds)
    )

    n_words = F.col("n_words")
    n_left = F.col("n_words_left")
    n_removed = total(
        F.transform("removed", lambda position: F.col("line_words")[position])
    )
    repetitive = 100 * F.col("n_repeat_words") > thresholds.max_repeat_percent * n_words
    base_failed = (n_words < thresholds.min_words) | repetitive
    too_few_left = (n_left < thresholds.min_words_left) | (
        100 * n_left < thresholds.min_percent_left * n_words
    )
    doc_stats = metrics.join(removals, "key", "left").withColumn(
        "n_words_left", n_words - F.zeroifnull(n_removed)
    )
    output_columns = {
        "text": remove_lines(F.col("row.text"), F.col("removed")),
        **{name: F.col(name) for name in COUNT_COLUMNS},
        "base_failed": base_failed,
        "kept": ~base_failed & ~too_few_left,
        "n_removed_lines": F.zeroifnull(F.array_size("removed")).cast("long"),
        "n_words_left": n_left,
    }
    return unpack_rows(
        pack_rows(docs, "text", host_col).join(doc_stats, "key"), output_columns
    )


def _find_frequent_lines(
    metrics: DataFrame, lines: DataFrame, thresholds: QualityThresholds
) -> DataFrame:
    doc_count = F.count_distinct("key.content")
    repeated_lines = materialize(
        lines.groupBy("host", "line", "line_words")
        .agg(doc_count.alias("documents"), F.count("*").alias("rows"))
        .filter(F.col("documents") > thresholds.max_line_documents)
    )
    host_counts = materialize(
        metrics.groupBy("host").agg(doc_count.alias("on_host"), group_size())
    )
    is_long = F.col("line_words") >= thresholds.long_line_words
    capped_doc_count = F.least("on_host", F.lit(thresholds.section_documents))
    denominator = F.when(is_long, capped_doc_count).otherwise(F.col("on_host"))
    return materialize(
        salted_join(repeated_lines, host_counts, "host", "line")
        .filter(F.col("documents") > thresholds.max_line_share * denominator)
        .select("line", F.col("rows").alias("group_size"))
    )


def _compute_text_metrics(texts: pa.Array) -> pa.Array:
    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_text_ids = pc.list_parent_indices(line_lists).to_numpy()
    words = split_words(lines)
    word_text_ids = np.repeat(line_text_ids, words.counts)
    is_blank = words.counts == 0

    def sum_by_text(values: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
        return np.bincount(text_ids, values, len(texts)).astype(np.int64)

    line_codes = _factorize_rows(
        line_text_ids, lines.dictionary_encode().indices.to_numpy()
    )
    is_duplicate = np.diff(np.maximum.accumulate(line_codes), prepend=-1) == 0
    hashes = pa.array(_hash_lines(words), mask=is_blank)
    columns = {
        "n_words": sum_by_text(words.counts, line_text_ids),
        "word_chars": sum_by_text(
            pc.utf8_length(words.vocabulary).to_numpy()[words.codes], word_text_ids
        ),
        "n_symbols": pc.count_substring_regex(texts, _SYMBOL_PATTERN).cast(pa.int64()),
        "n_dup_lines": sum_by_text(is_duplicate & ~is_blank, line_text_ids),
        "n_repeat_words": sum_by_text(
            _in_repeated_window(words.codes, word_text_ids), word_text_ids
        ),
        "lines": pa.ListArray.from_arrays(line_lists.offsets, hashes),
        "line_words": pa.ListArray.from_arrays(line_lists.offsets, words.counts),
    }
    return pa.StructArray.from_arrays(list(columns.values()), list(columns))


def _factorize_rows(*columns: np.ndarray) -> np.ndarray:
    """Encode the distinct rows of 32-bit columns as integers, in order of first appearance."""
    rows = np.stack(columns, axis=1, dtype=np.int32)
    row_type = pa.binary(4 * len(columns))
    values = pa.Array.from_buffers(
        row_type, len(rows), [None, pa.py_buffer(rows.reshape(-1))]
    )
    return values.dictionary_encode().indices.to_numpy()


def _in_repeated_window(codes: np.ndarray, text_ids: np.ndarray) -> np.ndarray:
    starts = np.flatnonzero(text_ids[:-2] == text_ids[2:])
    trigrams = _factorize_rows(
        text_ids[starts], codes[starts], codes[starts + 1], codes[starts + 2]
    )
    repeated_starts = starts[np.bincount(trigrams)[trigrams] > 1]
    mask = np.zeros(len(codes), dtype=bool)
    mask[repeated_starts[:, None] + np.arange(3)] = True
    return mask


def _hash_lines(words: TokenizedTexts) -> np.ndarray:
    """Compute an order-sensitive hash of each line's normalised words."""
    normalised = pc.utf8_lower(pc.utf8_trim(words.vocabulary, string.punctuation))
    hashes = hash_strings(pc.replace_substring_regex(normalised, "[0-9]+", "0"))[
        words.codes
    ]
    starts = sizes_to_offsets(words.counts)
    positions = np.arange(len(hashes)) - np.repeat(starts, words.counts)
    prefix_sums = np.insert(
        np.cumsum(mix64(hashes + positions.view(np.uint64) * GOLDEN_GAMMA)), 0, 0
    )
    return (prefix_sums[starts + words.counts] - prefix_sums[starts]).view(np.int64)
