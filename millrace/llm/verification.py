"""Verify near-duplicate candidates on full shingle sets without enumerating LSH bucket pairs.

Sets are compared in tiles: size-limited groups that one task checks with a matrix product and
reduces to a spanning forest. Candidates are first grouped into families by the lowest node id they
share a bucket with. This takes linear time and resolves nearly every bucket. The remaining nodes
are compared in progressively wider passes, so no edge between candidates is missed. These passes
track half keys: nodes that share a bucket share two half keys, and a node has far fewer half keys
than buckets.
"""

from itertools import count

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts, iter_text_slices
from millrace.llm.components import (
    connected_components,
    merge_components,
    with_components,
)
from millrace.llm.keys import group_size, salted_join
from millrace.llm.minhash import (
    SimilarityConfig,
    cluster_shingle_sets,
    build_shingle_sets,
)
from millrace.sources.workspace import materialize

_SHINGLES_PER_PLACE = 2000
_FAN_OUT = 8
_WIDENING = 4
_PARTIES_PER_LIST = 4096


def verified_components(
    candidates: DataFrame, similarity: SimilarityConfig, slice_size: int
) -> DataFrame:
    """Return the ``component`` of each ``node`` that has a path to a lower node id.

    ``candidates`` is a materialized table of ``node``, ``text``, ``n_shingles``, ``family`` and
    ``halves``. A tile holds two slices of about ``slice_size`` texts each, fewer for long texts.
    """
    load = F.greatest(F.lit(1), F.col("n_shingles") / _SHINGLES_PER_PLACE) / slice_size
    members = candidates.select("node", "family", "n_shingles", load.alias("load"))
    families = materialize(
        members.groupBy("family").agg(_slices().alias("slices"), group_size())
    )
    members = materialize(
        salted_join(members, families, "family", "node").withColumn(
            "slice", _slice("slices")
        )
    )
    components = connected_components(
        _links(_build_family_tiles(members), candidates, similarity)
    )

    unresolved = _find_unresolved_nodes(
        members.join(candidates.select("node", "halves"), "node"), components
    )
    if not unresolved.isEmpty():
        unresolved = _prune_by_overlap_bound(unresolved, candidates, similarity)
    for max_offset in (_WIDENING**step for step in count()):
        if unresolved.isEmpty():
            return components
        pairings, max_slices = _find_candidate_pairings(unresolved)
        # Compare all remaining pairs now if that costs no more than the next pass would.
        is_last_pass = max_slices <= 2 * max_offset * _WIDENING + 1
        tiles = _build_pairing_tiles(
            pairings, max_slices if is_last_pass else max_offset
        )
        components = merge_components(components, _links(tiles, candidates, similarity))
        if is_last_pass:
            return components
        unresolved = _find_unresolved_nodes(unresolved, components)


def _slices(condition: Column | None = None) -> Column:
    load = F.col("load") if condition is None else F.when(condition, F.col("load"))
    return F.ceil(F.sum(load))


def _slice(num_slices: Column | str) -> Column:
    return F.pmod(F.xxhash64("node"), num_slices)


def _build_family_tiles(members: DataFrame) -> DataFrame:
    """Arrange each family's slices as a tree and build a tile from each slice and its parent."""
    slice_id = F.col("slice")
    slice_ids = F.array_prepend(
        F.sequence(slice_id * _FAN_OUT + 1, (slice_id + 1) * _FAN_OUT), slice_id
    )
    valid_ids = F.filter(slice_ids, lambda index: index < F.col("slices"))
    tiles = F.transform(valid_ids, lambda index: F.xxhash64("family", index))
    return members.select(
        "node", F.col("node").alias("component"), F.explode(tiles).alias("tile")
    )


def _links(
    tiles: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return each tile's spanning forest as (``node``, ``parent``) edges between components."""

    def build_edges(tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("component")
        slices = iter_text_slices(tile["text"].combine_chunks())
        shingle_sets = [
            shingles
            for texts in slices
            for shingles in build_shingle_sets(texts, similarity.shingle_words)
        ]
        parents = tile["component"].take(cluster_shingle_sets(shingle_sets, similarity))
        return pa.table({"node": tile["component"], "parent": parents})

    tile_texts = tiles.join(candidates.select("node", "text"), "node")
    return tile_texts.groupBy("tile").applyInArrow(
        build_edges, "node long, parent long"
    )


def _find_unresolved_nodes(nodes: DataFrame, components: DataFrame) -> DataFrame:
    """Return nodes that may have undiscovered edges, with the half keys (``halves``) to check.

    Also adds each node's ``component`` and ``smallest``, the minimum shingle count among nodes
    with any of those half keys.
    """

    def has_multiple_values(column: str) -> Column:
        return F.min(column) != F.max(column)

    node_columns = ["node", "component", "family", "slice", "n_shingles", "load"]
    assigned_nodes = materialize(with_components(nodes.drop("component"), components))
    node_half_keys = assigned_nodes.select(
        *node_columns, F.explode("halves").alias("half")
    )
    is_unresolved = has_multiple_values("component") & (
        has_multiple_values("family") | has_multiple_values("slice")
    )
    unresolved_keys = materialize(
        node_half_keys.groupBy("half")
        .agg(
            is_unresolved.alias("undecided"),
            F.min("n_shingles").alias("smallest"),
            group_size(),
        )
        .filter("undecided")
    )
    return materialize(
        salted_join(node_half_keys, unresolved_keys, "half", "node")
        .groupBy(*node_columns)
        .agg(
            F.collect_list("half").alias("halves"), F.min("smallest").alias("smallest")
        )
        .filter(F.size("halves") > 1)
    )


def _prune_by_overlap_bound(
    nodes: DataFrame, candidates: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Filter out nodes that share too few shingles with all other components combined.

    This exact bound removes texts that only share boilerplate, in linear time.
    """

    def build_shingle_arrays(texts: pa.Array) -> pa.Array:
        shingle_sets = build_shingle_sets(texts, similarity.shingle_words)
        return pa.array(
            [shingles.view(np.int64) for shingles in shingle_sets], pa.list_(pa.int64())
        )

    nodes = materialize(
        nodes.join(candidates.select("node", "text"), "node")
        .withColumn(
            "shingles", map_texts(build_shingle_arrays, "array<long>", F.col("text"))
        )
        .drop("text")
    )
    node_shingles = nodes.select(
        "node", "component", F.explode("shingles").alias("shingle")
    )
    shared_shingles = materialize(
        node_shingles.groupBy("shingle")
        .agg(
            (F.min("component") != F.max("component")).alias("is_common"), group_size()
        )
        .filter("is_common")
    )
    overlap_counts = (
        salted_join(node_shingles, shared_shingles, "shingle", "node")
        .groupBy("node")
        .count()
    )
    set_size = F.col("n_shingles")
    max_overlap = F.col("count")
    min_union = F.greatest(set_size, set_size + F.col("smallest") - max_overlap)
    nodes_with_overlap = nodes.drop("shingles").join(overlap_counts, "node")
    return materialize(
        nodes_with_overlap.filter(similarity.is_met(max_overlap, min_union))
    )


def _find_candidate_pairings(nodes: DataFrame) -> tuple[DataFrame, int]:
    """Return one row per node and comparison group (``other``) that it shares a half key with.

    A comparison group (``party``) is either a large component or the remaining nodes of a family;
    only the latter is paired with itself. Each side of a pairing (``meeting``) is split into
    slices. Also returns the maximum slice count on the smaller side of any pairing.
    """
    large_components = materialize(
        nodes.groupBy("component")
        .agg(group_size(), (F.sum("load") > 0.5).alias("is_large"))
        .filter("is_large")
    )
    # Node ids are non-negative, so negative group ids are free for each family's remaining nodes.
    group_id = F.when(F.col("is_large"), F.col("component")).otherwise(
        -1 - F.col("family")
    )
    flagged_nodes = salted_join(nodes, large_components, "component", "node", "left")
    members = materialize(flagged_nodes.withColumn("party", group_id))
    group_id = F.col("party")
    other_group_id = F.col("other")
    pairings = materialize(
        _with_other_parties(members)
        .filter((group_id != other_group_id) | (group_id < 0))
        .withColumn(
            "meeting",
            F.xxhash64(
                F.least(group_id, other_group_id), F.greatest(group_id, other_group_id)
            ),
        )
    )
    slice_counts = materialize(
        pairings.groupBy("meeting").agg(
            _slices(group_id <= other_group_id).alias("lesser"),
            _slices(group_id >= other_group_id).alias("greater"),
            group_size(),
        )
    )
    (max_slices,) = slice_counts.agg(F.max(F.least("lesser", "greater"))).first()
    return salted_join(pairings, slice_counts, "meeting", "node"), max_slices or 0


def _with_other_parties(members: DataFrame) -> DataFrame:
    """Pair each node with every group (``other``) that shares one of its half keys.

    Most of a node's half keys match the same groups, so group ids are shuffled in bounded arrays.
    """
    num_batches = (
        members.agg(F.approx_count_distinct("party")).first()[0] // _PARTIES_PER_LIST
        + 1
    )
    node_columns = ["node", "component", "load", "party"]
    node_half_keys = members.select(*node_columns, F.explode("halves").alias("half"))
    groups_by_key = materialize(
        node_half_keys.groupBy(
            "half", F.pmod(F.xxhash64("party"), num_batches).alias("list")
        )
        .agg(F.collect_set("party").alias("others"), group_size())
        .withColumn("group_size", F.sum("group_size").over(Window.partitionBy("half")))
    )
    return (
        salted_join(node_half_keys, groups_by_key, "half", "node")
        .groupBy(*node_columns, "list")
        .agg(F.array_distinct(F.flatten(F.collect_list("others"))).alias("others"))
        .select(*node_columns, F.explode("others").alias("other"))
    )


def _build_pairing_tiles(pairings: DataFrame, max_offset: int) -> DataFrame:
    """Pair slices whose ids differ by at most ``max_offset``, modulo the smaller side's count.

    The cost is linear for a fixed ``max_offset``. All pairs are covered once the offsets span the
    smaller side.
    """
    group_id = F.col("party")
    other_group_id = F.col("other")
    num_slices = F.when(group_id <= other_group_id, F.col("lesser")).otherwise(
        F.col("greater")
    )
    num_other_slices = F.col("lesser") + F.col("greater") - num_slices
    slice_id = _slice(num_slices)
    period = F.least("lesser", "greater")

    def get_slices_at_offset(offset: Column) -> Column:
        return F.sequence(
            F.pmod(slice_id + offset, period), num_other_slices - 1, period
        )

    def get_tile_id(other_slice_id: Column) -> Column:
        return F.xxhash64(
            F.sort_array(
                F.array(
                    F.array(group_id, slice_id), F.array(other_group_id, other_slice_id)
                )
            )
        )

    offsets = F.sequence(
        F.lit(-max_offset), F.least(F.lit(max_offset), period - max_offset - 1)
    )
    tiles = F.transform(
        F.flatten(F.transform(offsets, get_slices_at_offset)), get_tile_id
    )
    return pairings.select("node", "component", F.explode(tiles).alias("tile"))
