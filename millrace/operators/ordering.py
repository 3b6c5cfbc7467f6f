"""Ranking and row numbering without shuffling an entire table or group into one partition."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from millrace.sources.workspace import materialize

SortOrder = Sequence[Column | str]


def with_global_row_number(df: DataFrame, order: SortOrder, name: str) -> DataFrame:
    """Add a global 1-based row number in the given sort order.

    Rows are range-partitioned and numbered locally; only the counts, one row per partition, go to a
    single task. Ties land in the same partition, so end ``order`` with a unique column.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumns(
            {
                "_range": F.spark_partition_id(),
                "_position": F.monotonically_increasing_id(),
            }
        )
    )
    partition_sizes_df = sorted_df.groupBy("_range").agg(
        F.count("*").alias("size"), F.max("_position").alias("last_position")
    )
    last_row_number = F.sum("size").over(Window.orderBy("_range"))
    offsets_df = partition_sizes_df.select(
        "_range", (last_row_number - F.col("last_position")).alias("_shift")
    )
    row_number = F.col("_position") + F.col("_shift")
    return sorted_df.join(F.broadcast(offsets_df), "_range").select(
        *df.columns, row_number.alias(name)
    )


def with_exclusive_prefix_sum(
    df: DataFrame, order: SortOrder, weight_col: str
) -> DataFrame:
    """Add ``total_before``, the total weight of all rows that sort strictly before each row.

    Tied rows must have equal weights. They are distinguished by ``tie_place``, in the range
    [0, ``tie_count``). Like ``with_global_row_number``, this range-partitions the data and sends
    only the partition totals to a single task.
    """
    sorted_df = materialize(
        df.orderBy(*order).withColumn("_range", F.spark_partition_id())
    )
    partition_totals_df = sorted_df.groupBy("_range").agg(
        F.sum(weight_col).alias("total")
    )
    partition_offset = F.sum("total").over(Window.orderBy("_range")) - F.col("total")
    window = Window.partitionBy("_range").orderBy(*order)
    tie_count = F.count("*").over(
        window.rangeBetween(Window.currentRow, Window.currentRow)
    )
    prefix_sum = (
        F.col("_earlier")
        + F.sum(weight_col).over(window)
        - tie_count * F.col(weight_col)
    )
    offsets_df = F.broadcast(
        partition_totals_df.select("_range", partition_offset.alias("_earlier"))
    )
    return sorted_df.join(offsets_df, "_range").select(
        *df.columns,
        prefix_sum.alias("total_before"),
        tie_count.alias("tie_count"),
        (F.row_number().over(window) - F.rank().over(window)).alias("tie_place"),
    )


def top_n_per_group(
    df: DataFrame, keys: Sequence[str], order: SortOrder, n: int, name: str
) -> DataFrame:
    """Return the top ``n`` rows of each group, numbered from 1.

    Spark applies the limit in each task before the shuffle, so skewed groups are truncated early.
    """
    rank = F.row_number().over(Window.partitionBy(*keys).orderBy(*order))
    return df.withColumn(name, rank).filter(F.col(name) <= n)
