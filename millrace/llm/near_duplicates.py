"""Groups near-duplicate documents using MinHash with tensored banding and exact verification."""

from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.batches import map_texts
from millrace.llm.components import with_components
from millrace.llm.keys import document_key, group_size, pack_rows, salted_join
from millrace.llm.minhash import SIGNATURE_SCHEMA, SimilarityConfig, signatures
from millrace.llm.verification import verified_components
from millrace.sources.workspace import materialize

SLICE_SIZE = 128


def group_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return ``doc_id``, ``n_shingles``, ``component_id`` and ``kept`` for each input row.

    ``component_id`` is the smallest id in the document's connected component, and ``kept`` flags
    the document with that id. Texts that are null or have no words match nothing and are kept.
    Null ids sort last. Duplicate rows get identical results.

    Identical shingle sets are deduplicated before the search, so exact copies add no search cost.
    Only texts with a candidate match are materialized for verification. ``slice_size`` controls
    how the verification work is split.
    """
    return _assign_duplicate_groups(docs, similarity, slice_size).drop("key")


def drop_near_duplicates(
    docs: DataFrame,
    similarity: SimilarityConfig = SimilarityConfig(),
    slice_size: int = SLICE_SIZE,
) -> DataFrame:
    """Return each group's canonical document with its columns unchanged, without duplicate rows."""
    canonical = _assign_duplicate_groups(docs, similarity, slice_size).filter("kept")
    distinct_docs = pack_rows(docs, "text").dropDuplicates(["key"])
    return distinct_docs.join(
        canonical.select("key").distinct(), "key", "left_semi"
    ).select("row.*")


def lsh_bucket_keys(half_keys: Column) -> Column:
    """Hash each pair of sorted half keys to a bucket. Half keys already encode their position."""

    def hash_pairs(half_key: Column, index: Column) -> Column:
        following = F.slice(half_keys, index + 2, F.size(half_keys))
        return F.transform(following, lambda other: F.xxhash64(half_key, other))

    return F.flatten(F.transform(half_keys, hash_pairs))


def _assign_duplicate_groups(
    docs: DataFrame, similarity: SimilarityConfig, slice_size: int
) -> DataFrame:
    signature = map_texts(
        partial(signatures, similarity=similarity), SIGNATURE_SCHEMA, F.col("text")
    )
    doc_signatures = materialize(
        docs.select(document_key("text"), signature.alias("signature")).select(
            "key", "signature.*"
        )
    )
    nodes = materialize(
        doc_signatures.filter(F.col("n_shingles") > 0)
        .groupBy("digest", "n_shingles")
        .agg(
            _min_document_key().alias("key"),
            F.first("halves").alias("halves"),
            group_size(),
        )
        .withColumn("node", F.monotonically_increasing_id())
    )
    components = verified_components(_candidates(docs, nodes), similarity, slice_size)

    members = materialize(
        with_components(nodes.drop("halves", "n_shingles"), components)
    )
    canonical = materialize(
        members.groupBy("component").agg(
            _min_document_key().alias("head"), group_size()
        )
    )
    members = salted_join(members, canonical, "component", "node").select(
        "digest", "head", "group_size"
    )
    canonical_key = F.coalesce("head", "key")
    return salted_join(
        doc_signatures.drop("halves"), materialize(members), "digest", "key", "left"
    ).select(
        "key",
        "key.doc_id",
        "n_shingles",
        canonical_key["doc_id"].alias("component_id"),
        (canonical_key == F.col("key")).alias("kept"),
    )


def _min_document_key() -> Column:
    return F.min_by("key", F.struct(F.col("key.doc_id").isNull(), "key"))


def _candidates(docs: DataFrame, nodes: DataFrame) -> DataFrame:
    """Return the nodes that share an LSH bucket, with their text and shared ``halves``.

    ``family`` is the smallest node id in any of the node's buckets.

    Two nodes share a bucket only if they share both of its half keys. Half keys unique to one node
    are therefore dropped first, so most nodes never generate a bucket key.
    """
    half_keys = nodes.select("node", F.explode("halves").alias("half"))
    shared_half_keys = materialize(
        salted_join(
            half_keys, _find_duplicate_groups(half_keys, "half"), "half", "node"
        )
        .groupBy("node")
        .agg(F.sort_array(F.collect_list("half")).alias("halves"))
        .filter(F.size("halves") > 1)
    )
    node_buckets = shared_half_keys.select(
        "node", F.explode(lsh_bucket_keys(F.col("halves"))).alias("bucket")
    )
    shared_buckets = _find_duplicate_groups(
        node_buckets, "bucket", F.min("node").alias("least")
    )
    candidates = (
        salted_join(node_buckets, shared_buckets, "bucket", "node")
        .groupBy("node")
        .agg(F.min("least").alias("family"))
        .join(shared_half_keys, "node")
        .join(nodes.select("node", "key", "n_shingles"), "node")
    )
    texts = docs.select(document_key("text"), "text").dropDuplicates(["key"])
    return materialize(texts.join(candidates, "key").drop("key"))


def _find_duplicate_groups(
    df: DataFrame, column: str, *aggregates: Column
) -> DataFrame:
    groups = df.groupBy(column).agg(group_size(), *aggregates)
    return materialize(groups.filter(F.col("group_size") > 1))
