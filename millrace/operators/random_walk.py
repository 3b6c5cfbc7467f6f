"""PageRank by power iteration: the stationary distribution of a random walk with teleportation."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.operators.joins import skew_aware_join
from millrace.sources.workspace import materialize


def stationary_shares(
    nodes: DataFrame,
    edges: DataFrame,
    damping: float,
    tolerance: float = 1e-11,
    edges_per_task: int = 1_000_000,
    checkpoint_interval: int = 8,
) -> DataFrame:
    """Compute the stationary probability (``share``) of each ``node``.

    With probability ``damping`` the walk follows an edge (``source``, ``target``, ``probability``);
    otherwise, and at dangling nodes, it teleports to a uniformly random node. Ranks are written to
    shared storage every ``checkpoint_interval`` iterations, and the iterations in between reuse one
    shuffle of the edges. The edges of high-degree nodes are salted, and the node's rank is
    replicated to each salt bucket.
    """
    num_buckets = F.ceil(F.count("*") / edges_per_task).alias("slices")
    bucket_counts_df = edges.groupBy(F.col("source").alias("node")).agg(num_buckets)
    initial_values = {"weight": F.lit(1.0), "before": F.lit(0.0)}
    state_df = materialize(
        nodes.join(bucket_counts_df, "node", "left").withColumns(initial_values)
    )
    salted_edges = _salt_edges(edges, state_df.select("node", "slices"))
    while True:
        num_nodes, total_weight, dangling_weight, delta = state_df.selectExpr(
            "count(*)",
            "sum(weight)",
            "sum(if(slices IS NULL, weight, 0))",
            "sum(abs(weight - before))",
        ).first()
        ranks_df = state_df.select(
            "node", "slices", (F.col("weight") / F.lit(total_weight)).alias("share")
        )
        if not num_nodes or delta < tolerance:
            return ranks_df.drop("slices")
        teleport_prob = (
            1 - damping + damping * dangling_weight / total_weight
        ) / num_nodes
        inflows_df = ranks_df.select(
            "node", "slices", (F.col("share") - teleport_prob).alias("inflow")
        )
        for _ in range(checkpoint_interval):
            inflows_df = _propagate_inflows(
                salted_edges, inflows_df, damping, teleport_prob
            )
        state_df = materialize(
            ranks_df.join(
                inflows_df.drop("slices").hint("merge"), "node", "left"
            ).select(
                "node",
                "slices",
                (F.zeroifnull("inflow") + teleport_prob).alias("weight"),
                F.col("share").alias("before"),
            )
        )


def _salt_edges(edges: DataFrame, nodes: DataFrame) -> DataFrame:
    """Add each edge's source salt bucket (``slice``) and its target's bucket count."""
    for endpoint in ("source", "target"):
        edges = skew_aware_join(
            edges, nodes.toDF(endpoint, f"{endpoint}_slices"), [endpoint]
        )
    salt = F.pmod(F.xxhash64("target"), "source_slices")
    return materialize(edges.withColumn("slice", salt).drop("source_slices"))


def _propagate_inflows(
    salted_edges: DataFrame, inflows_df: DataFrame, damping: float, teleport_prob: float
) -> DataFrame:
    """Sum each node's incoming edge contributions, given the previous iteration's inflows."""
    salts = F.explode(F.sequence(F.lit(0), F.col("slices") - 1)).alias("slice")
    replicated_df = inflows_df.select(F.col("node").alias("source"), salts, "inflow")
    contribution = (
        damping * F.col("probability") * (F.zeroifnull("inflow") + teleport_prob)
    )
    return (
        salted_edges.join(replicated_df.hint("merge"), ["source", "slice"], "left")
        .groupBy(F.col("target").alias("node"), F.col("target_slices").alias("slices"))
        .agg(F.sum(contribution).alias("inflow"))
    )
