"""Tests for near-duplicate grouping, checked against brute-force pairwise comparison."""

import random
import re
from itertools import combinations

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from millrace.llm import verification
from millrace.llm.components import connected_components
from millrace.llm.keys import group_size, salted_join
from millrace.llm.minhash import SimilarityConfig, signatures
from millrace.llm.near_duplicates import group_near_duplicates, lsh_bucket_keys
from millrace.llm.queries import find_near_duplicate_groups
from tests.building import make_df
from tests.comparing import assert_same_rows
from tests.llm.corpora import EDGE_CASE_TEXTS, documents, replace_words, generate_text


def find_component_roots(num_nodes, edges):
    components = [{node} for node in range(num_nodes)]
    for src, dst in edges:
        if components[src] is not components[dst]:
            components[src] |= components[dst]
            for node in components[dst]:
                components[node] = components[src]
    return [min(component) for component in components]


def brute_force_deduplicate(texts, shingle_size, threshold_percent):
    def build_shingles(text):
        words = re.findall(rb"[^\x20\x09-\x0D]+", (text or "").encode().lower())
        starts = range(max(len(words) - shingle_size + 1, bool(words)))
        return {b" ".join(words[start : start + shingle_size]) for start in starts}

    def meets_jaccard_threshold(left, right):
        overlap = len(left & right)
        return overlap and 100 * overlap >= threshold_percent * (
            len(left) + len(right) - overlap
        )

    shingles = list(map(build_shingles, texts))
    pairs = combinations(range(len(shingles)), 2)
    roots = find_component_roots(
        len(shingles),
        [(a, b) for a, b in pairs if meets_jaccard_threshold(shingles[a], shingles[b])],
    )
    return [(n, len(shingles[n]), root, n == root) for n, root in enumerate(roots)]


def test_sample_groups_match_brute_force(spark, sample_dir):
    texts = (
        pq.read_table(f"{sample_dir}/documents.parquet")
        .sort_by("doc_id")["text"]
        .to_pylist()
    )
    assert_same_rows(
        find_near_duplicate_groups(spark, sample_dir),
        brute_force_deduplicate(texts, 3, 85),
    )


@pytest.mark.parametrize(
    "width, percent, slice_size", [(3, 85, 2), (5, 80, 16), (5, 80, 128)]
)
def test_clusters_and_chains_near_threshold_match_brute_force(
    spark, width, percent, slice_size
):
    rng = random.Random(slice_size)
    original = generate_text("original", 120)
    texts = [
        replace_words(original, rng.sample(range(120), rng.randint(1, 5)), n)
        for n in range(150)
    ]
    texts += [
        replace_words(generate_text("choices", 99), rng.sample(range(5, 95, 9), 3), "")
        for _ in range(60)
    ]
    texts += [
        replace_words(generate_text("chain", 100), range(0, 3 * n, 3), "")
        for n in range(33)
    ]
    texts += [generate_text("tie", count + width - 1) for count in (100, percent)]
    texts += [generate_text("miss", count + width - 1) for count in (100, percent - 1)]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "one two", "É", "é"]
    rng.shuffle(texts)
    similarity = SimilarityConfig(width, percent / 100)
    groups = group_near_duplicates(documents(spark, texts), similarity, slice_size)
    assert_same_rows(groups, brute_force_deduplicate(texts, width, percent))


def test_verification_cost_is_linear_for_near_duplicates_and_boilerplate(
    spark, monkeypatch
):
    def links_spy(tiles, *args):
        tile_row_counts.append(tiles.count())
        return original_links(tiles, *args)

    original_links = verification._links
    tile_row_counts = []
    rng = random.Random(0)
    monkeypatch.setattr(verification, "_links", links_spy)
    texts = [
        replace_words(generate_text("news", 200), [rng.randrange(200)], n)
        for n in range(1500)
    ]
    texts += [
        f"{generate_text('terms', 100)} {generate_text(n, 30)}" for n in range(1500)
    ]
    texts += [generate_text("copy", 50)] * 1500
    groups = group_near_duplicates(documents(spark, texts), slice_size=16)
    assert groups.where("kept").count() == 1502 and sum(tile_row_counts) < 3 * 3000


def test_half_key_collision_rate_matches_theory():
    similarity = SimilarityConfig(1, 0.8)
    texts = [
        " ".join(f"{n}w{k}" for k in range(size))
        for n in range(400)
        for size in (100, 80)
    ]
    half_keys = np.array(
        signatures(pa.array(texts), similarity).field("halves").to_pylist()
    )
    collisions = (half_keys[::2] == half_keys[1::2]).sum(axis=1)
    assert collisions.mean() == pytest.approx(0.8**4 * similarity.halves, rel=0.03)
    assert collisions.var() == pytest.approx(collisions.mean() * (1 - 0.8**4), rel=0.25)
    assert collisions.min() >= 2


def test_each_half_key_pair_yields_distinct_lsh_bucket_key(spark):
    (keys,) = spark.range(1).select(lsh_bucket_keys(F.lit(list(range(20))))).first()
    assert len(set(keys)) == len(keys) == 190


def test_connected_components_on_path_star_and_random_graphs(spark):
    rng = random.Random(0)
    path = rng.sample(range(60), 60)
    edges = [*zip(path, path[1:]), *((299, leaf) for leaf in range(200, 300))]
    edges += [(rng.randrange(60, 200), rng.randrange(60, 200)) for _ in range(90)]
    expected = [
        pair
        for pair in enumerate(find_component_roots(300, edges))
        if pair[0] != pair[1]
    ]
    assert_same_rows(
        connected_components(make_df(spark, "node long, parent long", edges)), expected
    )


def test_salted_join_spreads_hot_key_across_partitions(spark, configure):
    configure(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": 32}
    )
    skewed_df = spark.range(9000).withColumn("k", F.greatest("id", F.lit(3000)))
    groups_df = skewed_df.groupBy("k").agg(group_size(), F.min("id").alias("least"))
    joined_df = salted_join(skewed_df, groups_df, "k", "id").withColumn(
        "task", F.spark_partition_id()
    )
    partition_sizes = joined_df.toPandas()["task"].value_counts()
    assert partition_sizes.sum() == 9000 and partition_sizes.max() < 900
