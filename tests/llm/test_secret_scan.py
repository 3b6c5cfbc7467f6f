"""Tests for the secret scan, checked against Python's re module. All credentials are fake."""

import hashlib
import random
import re
from statistics import NormalDist

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm.queries import secret_report
from millrace.llm.randomness import (
    ALPHABETS,
    run_randomness_tests,
    benjamini_hochberg_cutoff,
    normal_cdf,
)
from millrace.llm.secret_scan import find_secrets
from tests.llm.corpora import EDGE_CASE_TEXTS, collect_ordered_by_id, documents

ASSIGNMENT_PATTERN = r"""(?ai)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)"""
SECRET_RULES = [
    ("assign", ASSIGNMENT_PATTERN, 2, 6),
    ("access", "AKIA[A-Z0-9]+", 0, 20),
    ("hex", "[0-9a-f]+", 0, 24),
]


def find_rule_spans(text):
    matches = [
        (match.start(), rule_index, f"{kind}:{match.start()}:{match.end()}")
        for rule_index, (kind, pattern, group, min_length) in enumerate(SECRET_RULES)
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return [span for *_, span in sorted(matches)]


def test_secret_rules_match_brute_force(spark, tmp_path):
    rng = random.Random(0)
    parts = [
        "token",
        "API_KEY",
        "ſecret",
        "passwd'",
        "=",
        ": ",
        ' = "',
        "abc",
        "AKIA",
        "😀",
        "\n",
    ]
    parts += ["0123456789ab", "ZYXWVUTS", " "]
    texts = ["".join(rng.choices(parts, k=80)) for _ in range(300)]
    texts += [*EDGE_CASE_TEXTS, "token=token:abcdefg", "😀 password=abcdef " * 3000]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    for row in secret_report(spark, str(tmp_path)).collect():
        spans = find_rule_spans(texts[row.doc_id])
        assert row.base_sha256 == hashlib.sha256(",".join(spans).encode()).hexdigest()
        assert re.findall(r"(?:assign|access|hex):[0-9:]+", row.spans) == spans
        assert list(row[1:4]) == [
            sum(s.startswith(kind) for s in spans) for kind, *_ in SECRET_RULES
        ]


def find_high_entropy_spans(spark, texts):
    spans_per_doc = collect_ordered_by_id(
        find_secrets(documents(spark, texts), rules=[]), "secrets"
    )
    return [
        [(span.start, span.end, span.encoding) for span in spans]
        for spans in spans_per_doc
    ]


def test_detects_random_tokens_in_every_encoding(spark):
    rng = random.Random(0)
    samples = [
        (name, "".join(rng.choices(ALPHABETS[name], k=40)))
        for name in [*ALPHABETS] * 50
    ]
    spans_per_doc = find_high_entropy_spans(
        spark, [f"é {token} é" for _, token in samples]
    )
    assert (
        np.mean([[span[:2] for span in spans] == [(2, 42)] for spans in spans_per_doc])
        > 0.98
    )
    assert {span[2] for spans in spans_per_doc for span in spans} == set(ALPHABETS)


def test_non_random_tokens_are_not_flagged(spark):
    benign_tokens = [
        "internationalizations",
        "Donaudampfschifffahrtsgesellschaft",
        "AbstractSingletonProxyFactoryBean",
        "MAXIMUM_NUMBER_OF_RETRIES",
        "usr/local/lib/python3/site-packages",
        "a-very-long-article-title-from-2022",
        "0" * 40,
        "abcdefghijklmnopqrstuvwxyz0123456789",
        "deadbeef" * 5,
        "mixed+up_alphabets/are-no-encoding",
    ]
    assert find_high_entropy_spans(spark, benign_tokens) == [[]] * len(benign_tokens)


def test_short_token_needs_stronger_evidence_among_many_candidates(spark):
    long_token = "".join(random.Random(0).choices(ALPHABETS["base62"], k=60))
    short_token = long_token[:20]
    benign_candidates = " internationalizations" * 300
    spans_per_doc = find_high_entropy_spans(
        spark,
        [short_token, short_token + benign_candidates, long_token + benign_candidates],
    )
    assert [len(spans) for spans in spans_per_doc] == [1, 0, 1]


def test_randomness_statistics_match_numpy(spark):
    token = "3f9a0c77d1e4b82655aa09fe"
    alphabet = ALPHABETS["hex"]
    values = np.array([alphabet.index(character) for character in token])
    products = (values[1:] - 7.5) * (values[:-1] - 7.5)
    chi_squared = ((np.bincount(values) - 1.5) ** 2 / 1.5).sum()
    expected = [
        (np.cbrt(chi_squared / 15) - 1 + 2 / 135) / np.sqrt(2 / 135),
        ((values < 10).sum() - 15) ** 2 / 15 + ((values >= 10).sum() - 9) ** 2 / 9,
        (2 * (products < 0).sum() - 23) / np.sqrt(23),
        products.sum() / np.arange(16).var() / np.sqrt(23),
    ]
    stats, tail_probability, cutoff = (
        spark.range(1)
        .select(
            run_randomness_tests(F.lit(token), F.lit(alphabet)),
            normal_cdf(F.lit(-1.5)),
            benjamini_hochberg_cutoff(F.lit([0.9, 0.03, 0.02, 0.036]), 0.05),
        )
        .first()
    )
    assert list(stats) == pytest.approx(expected)
    assert (
        tail_probability == pytest.approx(NormalDist().cdf(-1.5), abs=2e-5)
        and cutoff == 0.036
    )
