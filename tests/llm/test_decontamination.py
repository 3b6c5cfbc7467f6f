"""Tests for decontamination, checking the q-gram filter against brute-force alignment."""

import random

import numpy as np
import pyarrow.parquet as pq
import pytest

from millrace.llm import qgrams
from millrace.llm.decontamination import LeakSearchConfig, drop_contaminated, find_leaks
from millrace.llm.qgrams import PassageIndex, to_code_points
from millrace.llm.queries import find_benchmark_leaks
from tests.building import make_df
from tests.llm.corpora import LONG_TEXT, collect_ordered_by_id, documents, generate_text


def min_edit_distance(passage, text):
    costs = [0] * (len(text) + 1)
    for passage_char in passage:
        row = [costs[0] + 1]
        for pos, text_char in enumerate(text):
            row.append(
                min(
                    costs[pos] + (text_char != passage_char),
                    costs[pos + 1] + 1,
                    row[-1] + 1,
                )
            )
        costs = row
    return min(costs)


def add_typos(rng, text, count):
    for _ in range(count):
        pos = rng.randrange(len(text))
        text = text[:pos] + rng.choice(["", "x", "x" + text[pos]]) + text[pos + 1 :]
    return text


@pytest.mark.parametrize("piece_hits", [2**21, 1])
def test_qgram_filter_matches_brute_force(monkeypatch, piece_hits):
    monkeypatch.setattr(qgrams, "_PIECE_HITS", piece_hits)
    rng = random.Random(piece_hits)

    def random_letters(count):
        return "".join(rng.choices("abc", k=count))

    passages = [*(random_letters(rng.randint(12, 40)) for _ in range(6)), "ab" * 15]
    edit_budgets = [(len(passage) - 4) // 4 for passage in passages]
    index = PassageIndex(passages, edit_budgets, q=4)
    match_count = 0
    for _ in range(60):
        noisy_passage = add_typos(rng, rng.choice(passages), rng.randint(0, 9))
        text = (
            random_letters(rng.choice([0, 3, 200]))
            + noisy_passage
            + random_letters(rng.choice([0, 3, 200]))
        )
        distances = enumerate(min_edit_distance(passage, text) for passage in passages)
        expected = {
            passage_id: edits
            for passage_id, edits in distances
            if edits <= edit_budgets[passage_id]
        }
        assert index.search(to_code_points(text)) == expected
        match_count += len(expected)
    assert match_count > 30


@pytest.mark.parametrize(
    "search", [LeakSearchConfig(), LeakSearchConfig(block_passages=8)]
)
def test_detects_reformatted_edited_and_partial_leaks(spark, search):
    short_item = generate_text("short", 20)
    long_item = generate_text("long item", 200)
    items = [
        (1, short_item),
        (2, long_item),
        (3, "Yes."),
        (4, "Die große Straße führt nach Süden"),
    ]
    benchmark = make_df(spark, "item_id long, text string", items)
    texts = [
        f"{generate_text(0, 50)} Yes.",
        short_item.upper().replace(" ", "!!\n"),
        generate_text(1, 50) + add_typos(random.Random(0), short_item, 5),
        f"{LONG_TEXT} {long_item[300:500]}",
        f"{long_item} {short_item}",
        short_item[: len(short_item) // 2],
        items[3][1].upper(),
    ]
    leaks = collect_ordered_by_id(
        find_leaks(documents(spark, texts), benchmark, search), "leaks"
    )
    assert [[leak.item_id for leak in doc_leaks] for doc_leaks in leaks] == [
        [],
        [1],
        [1],
        [2],
        [1, 2],
        [],
        [4],
    ]
    assert leaks[1][0].edits == 0 < leaks[2][0].edits <= 5
    assert collect_ordered_by_id(
        drop_contaminated(documents(spark, texts), benchmark, search), "doc_id"
    ) == [0, 5]


@pytest.mark.parametrize("piece_hits", [2**21, 1])
def test_qgram_filter_matches_brute_force_on_overlapping_passages(
    monkeypatch, piece_hits
):
    monkeypatch.setattr(qgrams, "_PIECE_HITS", piece_hits)
    monkeypatch.setattr(qgrams, "_ALIGNED_AT_ONCE", 50)
    rng = random.Random(piece_hits)
    # The strings and their typos are synthetic test data.
    *items, filler = ("".join(rng.choices("abc", k=size)) for size in (30, 45, 60))
    items.append("ab" * 12)
    passages = [
        (n, start, 20)
        for n, item in enumerate(items)
        for start in range(len(item) - 19)
    ]
    passages += [(0, 0, 30), (1, 37, 8)]
    edit_budgets = [length // 6 for _, _, length in passages]
    index = PassageIndex(items, edit_budgets, 4, np.array(passages))
    match_count = 0
    for _ in range(25):
        noisy_passage = add_typos(
            rng, rng.choice(items)[rng.randint(0, 9) :], rng.randint(0, 6)
        )
        text = rng.choice(["", filler]) + noisy_passage + rng.choice(["", filler])
        distances = enumerate(
            min_edit_distance(items[n][start : start + length], text)
            for n, start, length in passages
        )
        expected = {
            passage_id: edits
            for passage_id, edits in distances
            if edits <= edit_budgets[passage_id]
        }
        assert index.search(to_code_points(text)) == expected
        match_count += len(expected)
    assert match_count > 50


def test_quotes_are_found_at_every_offset(spark):
    # Synthetic items. A 13-word quote from the second is much shorter than a passage.
    items = [
        generate_text("quoted", 60),
        " ".join(word[:2] for word in generate_text("terse", 40).split()),
    ]
    quotes = [
        (item_id, " ".join(words[start : start + count]))
        for item_id, words in enumerate(map(str.split, items))
        for count in range(13, 26)
        for start in range(len(words) - count + 1)
    ]
    quotes += [(0, items[0][start : start + 64]) for start in range(len(items[0]) - 63)]
    docs = documents(
        spark,
        [f"{generate_text(0, 9)} {quote} {generate_text(1, 9)}" for _, quote in quotes],
    )
    benchmark = make_df(spark, "item_id long, text string", list(enumerate(items)))
    leaks = collect_ordered_by_id(find_leaks(docs, benchmark), "leaks")
    actual = [[(leak.item_id, leak.edits) for leak in doc_leaks] for doc_leaks in leaks]
    assert actual == [[(item_id, 0)] for item_id, _ in quotes]
    assert drop_contaminated(docs, benchmark).isEmpty()


def test_detects_leak_with_edits_clustered_mid_item(spark):
    # The item and its edits are synthetic test data.
    item = generate_text("middle", 40).replace(" ", "")[:100]
    docs = documents(
        spark, [item[:45] + "x" * count + item[45 + count :] for count in (8, 11)]
    )
    leaks_df = find_leaks(
        docs, make_df(spark, "item_id long, text string", [(1, item)])
    )
    assert collect_ordered_by_id(leaks_df, "leaks") == [[(1, 1, 8)], []]


@pytest.mark.parametrize("rate", [0.1, 0.2])
def test_short_items_match_up_to_max_edit_rate(spark, rate):
    # The items and their evenly spaced typos are synthetic test data.
    def substitute_chars(item, count):
        positions = {(n + 1) * len(item) // (count + 1) for n in range(count)}
        return "".join(
            "x" if pos in positions else char for pos, char in enumerate(item)
        )

    items = [generate_text(size, 40).replace(" ", "")[:size] for size in range(24, 65)]
    edit_budgets = [int(rate * len(item)) for item in items]
    texts = [
        substitute_chars(item, budget + excess)
        for excess in (0, 1)
        for item, budget in zip(items, edit_budgets)
    ]
    benchmark = make_df(spark, "item_id long, text string", list(enumerate(items)))
    leaks_df = find_leaks(
        documents(spark, texts), benchmark, LeakSearchConfig(max_edit_rate=rate)
    )
    expected_leaks = [
        [(item_id, 1, edits)] for item_id, edits in enumerate(edit_budgets)
    ]
    assert collect_ordered_by_id(leaks_df, "leaks") == expected_leaks + [[]] * len(
        items
    )


def test_skipped_items_are_logged_and_match_with_lower_min_chars(spark, caplog):
    items = [(1, "Yes."), (1, "Yes."), (2, None), (3, generate_text(3, 20))]
    benchmark = make_df(spark, "item_id long, text string", items)
    docs = documents(spark, ["yes"])
    assert collect_ordered_by_id(find_leaks(docs, benchmark), "leaks") == [[]]
    assert "skipped 2 benchmark items below 24 characters" in caplog.text
    assert collect_ordered_by_id(
        find_leaks(docs, benchmark, LeakSearchConfig(min_chars=1)), "leaks"
    ) == [[(1, 1, 0)]]


def test_empty_benchmark_yields_no_leaks(spark):
    leaks_df = find_leaks(
        documents(spark, ["text"]), make_df(spark, "item_id long, text string", [])
    )
    assert collect_ordered_by_id(leaks_df, "leaks") == [[]]


def test_sample_leaks_are_consistent_with_substring_search(spark, sample_dir):
    docs = pq.read_table(f"{sample_dir}/documents.parquet").sort_by("doc_id")
    items = pq.read_table(f"{sample_dir}/benchmark.parquet")["text"].to_pylist()
    flags = collect_ordered_by_id(
        find_benchmark_leaks(spark, sample_dir), "contaminated"
    )
    for text, flagged in zip(
        map(str.casefold, docs["text"].to_pylist()), flags, strict=True
    ):
        has_full_match = any(item.casefold() in text for item in items)
        has_partial_match = any(
            excerpt.casefold() in text
            for item in items
            for excerpt in (item[:40], item[-40:])
        )
        assert has_full_match <= flagged <= has_partial_match
    assert any(flags)
