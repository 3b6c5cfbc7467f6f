"""Tests that apportionment matches sequential allocation and source mixes meet their targets."""

import random
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from millrace.llm import apportionment
from millrace.llm.apportionment import allocate_capped_shares, apportion_sainte_lague
from millrace.llm.corpus import cycling_weights
from millrace.llm.mixing import MixConfig, mix_documents, plan_mix
from millrace.llm.queries import compute_source_mix
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import DOCUMENT_SCHEMA, documents


def assert_matches_sequential_allocation(spark, votes, house, shard_seats):
    votes, seats, expected = np.array(votes, float), np.zeros(len(votes), int), {}
    for rank in range(house):
        party = int(np.argmax(votes / (2 * seats + 1)))
        expected.setdefault((rank // shard_seats, party), [int(seats[party]), 0])[
            1
        ] += 1
        seats[party] += 1
    parties = make_df(
        spark, "party long, votes double", list(enumerate(votes.tolist()))
    )
    allocation_df = apportion_sainte_lague(parties, house, shard_seats)
    assert_same_rows(
        allocation_df, [(*key, *seat_range) for key, seat_range in expected.items()]
    )


@pytest.mark.parametrize(
    "votes", [[53, 24, 23], [1, 1, 1, 1], [3, 0, 1, 9, 1], [1e9, 1], [2.5]]
)
def test_allocates_seats_by_highest_quotient(spark, votes):
    assert_matches_sequential_allocation(spark, votes, house=200, shard_seats=1)


@pytest.mark.parametrize("votes", [[9, 3, 1, 1, 0.001], [5000, *[1, 2, 3] * 40]])
def test_bands_within_shard_do_not_affect_allocation(spark, monkeypatch, votes):
    monkeypatch.setattr(apportionment, "_STEPS_PER_CHUNK", 4)
    assert_matches_sequential_allocation(spark, votes, house=50_123, shard_seats=9000)


def test_capped_shares_redistribute_excess(spark):
    def compute_shares(weights, caps):
        rows = [(n, *party) for n, party in enumerate(zip(weights, caps))]
        parties = make_df(spark, "party long, weight long, ceiling long", rows)
        share = allocate_capped_shares(parties, 100, F.col("weight"), F.col("ceiling"))
        return [value for _, value in sorted(parties.select("party", share).collect())]

    assert compute_shares([1, 1, 1, 1, 0], [4, 30, 99, 99, 99]) == [4, 30, 33, 33, 0]
    assert compute_shares([1, 1], [1, 0]) == [1, 0]
    assert compute_shares([None, -1, 2], [500] * 3) == [0, 0, 100]


@pytest.fixture(scope="module")
def uneven(spark):
    rng = random.Random(0)
    sources = ["hot"] * 600 + ["Z"] * 100 + ["é"] * 150 + ["😀"] * 3 + [None] * 80
    rows = [(n, "w " * rng.randint(0, 400), source) for n, source in enumerate(sources)]
    return make_df(
        spark, DOCUMENT_SCHEMA, [*rows, (-1, "w " * 30_000, "hot"), (-2, None, "￿")]
    )


def test_shards_quotas_and_documents_are_consistent(uneven):
    mix = plan_mix(uneven, cycling_weights, MixConfig(shard_words=10_000))
    docs, quotas, pieces = (
        df.toPandas() for df in (mix.documents, mix.quotas, mix.pieces)
    )
    sources = docs.fillna({"source": "null"}).groupby("source")
    sizes = sources["size"].sum()
    targets = sources["target"].first()
    sampled_words = sources["taken"].sum()
    assert list(sources["source_size"].first()) == list(sizes)
    assert targets.sum() == pytest.approx(sizes.sum())
    assert (
        targets["hot"] == pytest.approx(2 * targets["Z"])
        and targets["😀"] == 3 * sizes["😀"]
    )
    assert (abs(sampled_words - targets) <= mix.block_words).all()
    assert (docs["taken"] <= 3 * docs["size"]).all()
    epochs = (docs["taken"] / docs["size"]).dropna().groupby(docs["source"])
    assert (epochs.max() - epochs.min() <= 1).all()

    blocks = quotas.groupby("shard")["blocks"].sum()
    assert set(blocks.iloc[:-1]) == {10_000 // mix.block_words}
    hot_source_blocks = (
        quotas[quotas["source"] == "hot"].sort_values("shard")["blocks"].iloc[:-1]
    )
    assert hot_source_blocks.max() - hot_source_blocks.min() <= 2
    shortfall = blocks * mix.block_words - pieces.groupby("shard")["n_words"].sum()
    assert shortfall.min() == 0 and shortfall.sum() < 3 * mix.block_words
    joined = pieces.merge(docs, on="doc_id")
    assert (joined["first_word"] + joined["n_words"] <= joined["size"]).all()


def test_sampling_depends_on_seed_not_partitioning(uneven, configure):
    def collect_sampled_words(docs, seed):
        mix = plan_mix(docs, cycling_weights, MixConfig(seed=seed))
        return sorted(mix.documents.select("doc_id", "taken").collect())

    baseline = collect_sampled_words(uneven, 0)
    configure({"spark.sql.shuffle.partitions": 3})
    assert (
        collect_sampled_words(uneven.repartition(7), 0)
        == baseline
        != collect_sampled_words(uneven, 1)
    )


def test_mix_upsamples_and_downsamples_whole_documents(spark):
    docs = documents(spark, ["a b c d"] * 300, sources=3)
    mixed = mix_documents(docs, {"s0": 5, "s1": 1}).collect()
    counts = Counter(row.source for row in mixed)
    assert (
        counts.keys() == {"s0", "s1"}
        and abs(counts["s0"] - 250) + abs(counts["s1"] - 50) <= 2
    )
    assert set(Counter(row for row in mixed if row.source == "s0").values()) == {2, 3}


def test_samples_nothing_from_corpus_without_words(spark):
    mix = plan_mix(documents(spark, [None, " "]), cycling_weights)
    assert_same_rows(mix.documents.select("size", "target", "taken"), [(0, 0.0, 0)] * 2)


def test_null_and_empty_sources_are_weighted_separately(spark):
    docs = make_df(
        spark,
        DOCUMENT_SCHEMA,
        [(n, "a b c d", name) for n, name in enumerate([None, "", "x"])],
    )
    mix = plan_mix(docs, {None: 2, "": 1})
    assert_same_rows(mix.documents.select("doc_id", "taken"), [(0, 8), (1, 4), (2, 0)])


def test_weight_function_can_use_source_name_and_size(spark):
    def sqrt_size_weight(source):
        return F.when(source["name"] != "s2", F.sqrt(source["size"]))

    docs = documents(spark, ["w " * 100, "w " * 900, "w " * 200], sources=3)
    sampled_df = plan_mix(docs, sqrt_size_weight).documents.select("doc_id", "taken")
    assert_same_rows(sampled_df, [(0, 300), (1, 900), (2, 0)])


def test_mix_is_empty_without_weights(spark):
    assert mix_documents(documents(spark, ["a b"]), {}).collect() == []


def test_mix_meets_targets_with_too_many_sources_to_broadcast(spark, as_if_large):
    row_id = F.col("id")
    docs = spark.range(9000).select(
        row_id.alias("doc_id"),
        F.repeat(F.lit("w "), (row_id % 7 + 1).cast("int")).alias("text"),
        F.when(row_id % 3 > 0, row_id.cast("string")).alias("source"),
    )
    sources = (
        plan_mix(docs, cycling_weights, MixConfig(shard_words=10_000))
        .documents.groupBy("source", "target")
        .agg(F.sum("taken").alias("taken"), F.sum("size").alias("words"))
        .toPandas()
    )
    assert len(sources) == 6001 and sources["taken"].sum() == sources["words"].sum()
    assert (abs(sources["taken"] - sources["target"]) <= 1).all()
    assert (sources["taken"] <= 3 * sources["words"]).all()


def test_sample_mix_is_within_one_percent_of_targets(spark, sample_dir):
    sources = compute_source_mix(spark, sample_dir).toPandas().groupby("source")
    assert list(sources["taken"].sum()) == pytest.approx(
        list(sources["target"].first()), rel=0.01
    )
