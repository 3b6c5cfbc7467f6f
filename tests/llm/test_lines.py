"""Tests for cross-site line deduplication and quality rules, checked against exact counts."""

import random
import re
from collections import Counter

import pyarrow.parquet as pq
import pytest

from millrace.llm.line_dedup import remove_cross_site_lines
from millrace.llm.quality_rules import QualityThresholds, apply_quality_rules
from millrace.llm.queries import build_quality_rule_report, remove_boilerplate
from millrace.llm.statements import REMOVE_BOILERPLATE_SQL
from tests.building import make_df
from tests.comparing import assert_matches_sql
from tests.llm.corpora import (
    DOCUMENT_SCHEMA,
    LONG_TEXT,
    EDGE_CASE_TEXTS,
    collect_ordered_by_id,
    documents,
    generate_text,
)


def test_boilerplate_removal_matches_sql_on_sample(spark, sample_dir):
    cleaned_df = remove_boilerplate(spark, sample_dir)
    assert_matches_sql(cleaned_df, REMOVE_BOILERPLATE_SQL, sample_dir)
    assert not cleaned_df.filter("n_removed > 0").isEmpty()


@pytest.mark.parametrize("sketch_bits", [4, 8, 12])
def test_site_threshold_is_exact_at_any_sketch_precision(spark, sketch_bits):
    def make_text(site, site_counts):
        return "\n".join(
            f"on {site_count} sites" for site_count in site_counts if site < site_count
        )

    site_counts = [1, 5, *range(190, 211), 600]
    docs = documents(
        spark, [make_text(site, site_counts) for site in range(600)], sources=600
    )
    cleaned_df = remove_cross_site_lines(docs, min_sites=200, sketch_bits=sketch_bits)
    below_threshold = [site_count for site_count in site_counts if site_count < 200]
    assert collect_ordered_by_id(cleaned_df, "text") == [
        make_text(site, below_threshold) for site in range(600)
    ]


def test_threshold_counts_distinct_sites_not_documents(spark):
    rows = [
        (0, "own\n\n  menu\r\nown\nmenu\n", "a"),
        (1, "own\n\nMENU", "a"),
        (2, "menu", None),
        (3, "unplaced", None),
        (4, "unplaced", None),
        (5, None, "b"),
    ]
    cleaned_df = remove_cross_site_lines(
        make_df(spark, DOCUMENT_SCHEMA, rows), min_sites=2
    )
    assert collect_ordered_by_id(cleaned_df, "text") == [
        "own\n\nown\n",
        rows[1][1],
        "",
        "unplaced",
        "unplaced",
        None,
    ]
    assert collect_ordered_by_id(cleaned_df, "n_removed") == [2, 0, 1, 0, 0, 0]


def compute_reference_metrics(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = [line for line in text.split("\n") if line.strip(" \t\v\f\r")]
    trigrams = list(zip(words, words[1:], words[2:]))
    counts = Counter(trigrams)
    repeated_positions = {
        start + n
        for start, trigram in enumerate(trigrams)
        if counts[trigram] > 1
        for n in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        sum(character in "#*$%&|<>" for character in text),
        len(lines) - len(set(lines)),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_brute_force(spark, sample_dir, tmp_path):
    rng = random.Random(0)
    parts = ["a", "b", "é#", "<|>", " ", " ", "\n", "\r\n", "\t"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 300))) for _ in range(300)]
    texts += pq.read_table(f"{sample_dir}/documents.parquet")["text"].to_pylist()
    texts += [*EDGE_CASE_TEXTS, LONG_TEXT]
    documents(spark, texts, sources=20).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    rows = build_quality_rule_report(spark, str(tmp_path)).collect()
    for row in rows:
        assert row[1:7] == compute_reference_metrics(texts[row.doc_id] or "")
        assert not (row.base_failed and row.kept)
    assert sum(row.kept for row in rows) > 0.99 * sum(
        not row.base_failed for row in rows
    )


def test_removes_frequent_lines_per_host_and_rejects_mostly_boilerplate_docs(spark):
    footer = generate_text("footer", 100)
    bodies = [generate_text(n, 60) for n in range(6)] + [generate_text(6, 30)]
    rows = [(n, f"{body}\n{footer} Page {n}.", "shop") for n, body in enumerate(bodies)]
    rows += [
        (7, f"{footer.upper()}  page 100", "shop"),
        (8, f"{footer} Page 1.", "blog"),
    ]
    rows += [(9 + n, generate_text("copied", 60), "shop") for n in range(9)]
    result_df = apply_quality_rules(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_ordered_by_id(result_df, "text") == [
        *bodies,
        "",
        *(row[1] for row in rows[8:]),
    ]
    assert (
        collect_ordered_by_id(result_df, "kept")
        == [True] * 6 + [False, False] + [True] * 10
    )

    lenient_df = apply_quality_rules(
        make_df(spark, DOCUMENT_SCHEMA, rows), QualityThresholds(max_line_share=0.9)
    )
    assert all(collect_ordered_by_id(lenient_df, "kept"))


def test_long_line_frequency_limit_does_not_scale_with_host_size(spark):
    # Synthetic boilerplate: two lines just over the limit, one at it, and one too short to qualify.
    footer = generate_text("footer", 200)
    notice = generate_text("notice", 4)
    endings = (
        [footer] * 6
        + [notice] * 6
        + [generate_text("rare", 200)] * 5
        + ["Thank you."] * 6
    )
    bodies = [generate_text(n, 60) for n in range(3000)]
    texts = [f"{body}\n{ending}" for body, ending in zip(bodies, endings)] + bodies[
        len(endings) :
    ]
    rows = [
        (n, text, "large" if n < 1000 else f"s{n % 20}") for n, text in enumerate(texts)
    ]
    result_df = apply_quality_rules(make_df(spark, DOCUMENT_SCHEMA, rows))
    assert collect_ordered_by_id(result_df, "kept") == [False] * 6 + [True] * 2994
    assert collect_ordered_by_id(result_df, "text") == bodies[:12] + texts[12:]
