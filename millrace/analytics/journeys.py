"""Viewer transitions between categories, modelled as a Markov chain."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from millrace.analytics.views import has_category, select_views_with_valid_time
from millrace.functions.numbers import floor_to
from millrace.operators.frames import filter_not_null
from millrace.operators.joins import skew_aware_join
from millrace.operators.random_walk import stationary_shares
from millrace.operators.sequences import with_next_value
from millrace.sources.workspace import materialize

# Sort each viewer's views in time blocks of this size to spread hot keys (bots) across tasks.
_BLOCK_SECONDS = 60


def compute_transitions(views: DataFrame) -> DataFrame:
    """Compute the count and probability of each category-to-category transition."""
    transitions = _count_transitions(views)
    return _with_transition_probability(
        transitions, _count_outgoing_transitions(transitions)
    )


def compute_stationary_distribution(
    views: DataFrame, damping: float = 0.85
) -> DataFrame:
    """Compute the stationary distribution of a damped random walk over category transitions."""
    transitions = _count_transitions(views)
    outgoing_counts = materialize(_count_outgoing_transitions(transitions))
    edges = _with_transition_probability(transitions, outgoing_counts).selectExpr(
        "from_category AS source", "to_category AS target", "probability"
    )
    nodes = outgoing_counts.withColumnRenamed("from_category", "node")
    shares = stationary_shares(nodes.select("node"), materialize(edges), damping)
    return nodes.join(shares, "node").selectExpr(
        "node AS category", "moves_out", "share AS steady_share"
    )


def _count_transitions(views: DataFrame) -> DataFrame:
    """Count consecutive category pairs. A viewer's last view has a null ``to_category``."""
    valid_views = filter_not_null(views, "user_key").filter(has_category())
    distinct_views = select_views_with_valid_time(
        valid_views, "user_key", "category"
    ).distinct()
    time_block = floor_to("view_time", _BLOCK_SECONDS)
    views_with_next = with_next_value(
        distinct_views,
        ["user_key"],
        ["view_time", "category"],
        time_block,
        "category",
        "to_category",
    )
    pairs = views_with_next.groupBy(
        F.col("category").alias("from_category"), "to_category"
    )
    return materialize(pairs.agg(F.count("to_category").alias("move_count")))


def _count_outgoing_transitions(transitions: DataFrame) -> DataFrame:
    return transitions.groupBy("from_category").agg(
        F.sum("move_count").alias("moves_out")
    )


def _with_transition_probability(
    transitions: DataFrame, outgoing_counts: DataFrame
) -> DataFrame:
    joined = skew_aware_join(
        filter_not_null(transitions, "to_category"), outgoing_counts, ["from_category"]
    )
    return joined.selectExpr(
        *transitions.columns, "move_count / moves_out AS probability"
    )
