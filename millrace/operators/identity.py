"""Row IDs and pseudorandom values that are deterministic across runs and task attempts.

``rand(seed)`` and ``randomSplit`` depend on partitioning and row order, so a task retried after
executor loss may produce different values. Hashing a row ID avoids this.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.frames import get_shuffle_partitions

_COPIES_PER_CHUNK = 100_000


def with_row_ids(rows: DataFrame) -> DataFrame:
    """Add a ``row_id`` by hashing each row's content and its index among its duplicates.

    Duplicates are counted and then re-expanded, with large groups chunked across partitions.
    """
    counts_df = rows.groupBy(*rows.columns).agg(F.count("*").alias("_copies"))
    num_copies = F.col("_copies")
    chunk_start = F.col("_first")
    chunks_df = counts_df.withColumn(
        "_first", F.explode(F.sequence(F.lit(1), num_copies, F.lit(_COPIES_PER_CHUNK)))
    )
    num_partitions = get_shuffle_partitions(rows.sparkSession)
    rebalanced_df = chunks_df.filter(num_copies <= _COPIES_PER_CHUNK).union(
        chunks_df.filter(num_copies > _COPIES_PER_CHUNK).repartition(
            num_partitions, *chunks_df.columns
        )
    )
    copy_indices = F.sequence(
        chunk_start, F.least(chunk_start + _COPIES_PER_CHUNK - 1, num_copies)
    )
    exploded_df = rebalanced_df.withColumn("_copy", F.explode(copy_indices))
    row_json = F.to_json(F.struct(*rows.columns))
    return exploded_df.select(
        *rows.columns, F.xxhash64(row_json, "_copy").alias("row_id")
    )


def uniform_draw(seed: int) -> Column:
    """Return a uniform pseudorandom value in [0, 1), determined by ``seed`` and ``row_id``."""
    return F.shiftrightunsigned(F.xxhash64("row_id", F.lit(seed)), 11) / float(2**53)
