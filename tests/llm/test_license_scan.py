"""Tests for the license scan, checking the filtered containment join against brute force."""

import random
import re
from itertools import pairwise

import pytest

from millrace.llm.license_scan import find_licenses
from millrace.llm.queries import build_license_report
from millrace.sources.workspace import materialize
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import LONG_TEXT, collect_ordered_by_id, documents, generate_text


@pytest.mark.parametrize("percent", [50, 80, 100])
def test_containment_join_matches_brute_force(spark, percent):
    rng = random.Random(percent)

    def random_words(count):
        return rng.choices("abcdef", weights=[9, 5, 3, 2, 1, 1], k=count)

    templates = [(f"t{n}", random_words(rng.randint(3, 12))) for n in range(25)]
    texts = [random_words(rng.randint(0, 90)) for _ in range(80)]
    expected = [
        sorted(
            (start, label, len(overlap) / len(bigrams))
            for start in range(0, len(text), 12)
            for label, template in templates
            for bigrams in [set(pairwise(template))]
            for overlap in [bigrams & set(pairwise(text[start : start + 25]))]
            if 100 * len(overlap) >= percent * len(bigrams)
        )
        for text in texts
    ]
    licenses_df = find_licenses(
        documents(spark, [" ".join(text) for text in texts]),
        [(label, " ".join(template)) for label, template in templates],
        min_containment=percent / 100,
        block_step=12,
    )
    assert collect_ordered_by_id(licenses_df, "notices") == expected and any(expected)


def test_report_includes_phrases_and_notices(spark, tmp_path):
    # A license sentence, with one word changed for the test.
    altered_notice = """ * Redistribution and use in source and object forms, with or without
                  * modification, are permitted provided that the following conditions are met:"""
    texts = [
        None,
        "CC-BY cc_by, see the MIT\nlicense",
        "ÉMIT license; mİt license; summit license; apache licensed; cc",
        f"{generate_text(0, 55)} {altered_notice}",
        f"{LONG_TEXT} Licensed under the Apache License, Version 2.0.",
        "Rights of all kinds are reserved. The GNU General Public",
    ]
    documents(spark, texts).write.parquet(str(tmp_path / "documents.parquet"))
    assert_same_rows(
        build_license_report(spark, str(tmp_path)),
        [
            (0, 0, 0, None, None, "", "", 0.0),
            (1, 8, 3, 0, 6, "cc-by,mit", "cc-by,mit", 0.0),
            (2, 9, 0, None, None, "", "", 0.0),
            (3, 76, 0, None, None, "", "bsd", 0.9),
            (4, 250_008, 1, 250_003, 250_003, "apache", "apache,apache-2.0", 1.0),
            (5, 10, 0, None, None, "", "", 0.0),
        ],
    )


def test_plan_builds_case_folded_bigrams_only_for_candidate_words(spark, executed):
    docs = materialize(documents(spark, ["All rights reserved"]))
    find_licenses(docs, [("kept", "all rights reserved")])
    (scan_plan,) = (plan for plan in executed() if "regexp_extract_all" in plan)
    assert "regexp_extract_all(coalesce(text" in scan_plan
    assert re.search(
        r"CASE WHEN lower\(.* IN \(reserved,rights\) THEN translate\(concat", scan_plan
    )


def test_matching_is_case_insensitive_for_ascii_only(spark):
    # Synthetic data. Unicode would lowercase the Kelvin sign to "k" and the final sigma to "ς".
    templates = [("kelvin", "ok key"), ("accent", "Été libre"), ("sigma", "ΟΔΟΣ x")]
    texts = [
        "OK, Key",
        "o\u212a key ok \u212aey",
        "été libre ÉTé LIBRE",
        "οδος x ΟΔΟΣ X",
    ]
    licenses_df = find_licenses(documents(spark, texts), templates, templates)
    assert collect_ordered_by_id(licenses_df, "mentions") == [
        [(0, "kelvin")],
        [],
        [(2, "accent")],
        [(2, "sigma")],
    ]
    assert collect_ordered_by_id(licenses_df, "notices") == [
        [(0, label, 1.0)] if label else []
        for label in ("kelvin", None, "accent", "sigma")
    ]


def test_words_split_on_non_alphanumeric_ascii(spark):
    chars = [*map(chr, range(128)), "\xa0", "—", "😀"]
    licenses_df = find_licenses(documents(spark, [f"a{char}b" for char in chars]))
    assert collect_ordered_by_id(licenses_df, "n_words") == [
        1 + (c.isascii() and not c.isalnum()) for c in chars
    ]


def test_handles_edge_case_rows_and_phrases_at_end_of_text(spark):
    rows = [
        (None, "CC by"),
        (1, "by CC"),
        (1, "by CC"),
        (1, None),
        (2, ""),
        (3, " ... "),
    ]
    docs = make_df(spark, "doc_id long, text string", rows)
    assert_same_rows(
        find_licenses(docs, [("pair", "cc by")], [("one", "cc"), ("two", "cc by")]),
        [
            (None, 2, [(0, "one"), (0, "two")], [(0, "pair", 1.0)]),
            *[(1, 2, [(1, "one")], [])] * 2,
            *[(doc_id, 0, [], []) for doc_id in (1, 2, 3)],
        ],
    )


def test_rejects_template_longer_than_block(spark):
    with pytest.raises(ValueError, match="2 to 64 words"):
        find_licenses(documents(spark, []), [("long", generate_text(0, 65))])
