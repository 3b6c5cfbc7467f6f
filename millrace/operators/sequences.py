"""Window calculations over a key's ordered rows, for keys too large for one task.

The rows of a key are cut into blocks, such as days. The window runs within each block, and a
second one carries a single row per block across the cuts. ``block`` must never decrease along
``order``, and keys must not be null.
"""

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from millrace.operators.frames import filter_not_null

LagFunction = Callable[[str], Column]


def cumulative_window(window: WindowSpec) -> WindowSpec:
    """The frame from the window's first row to the current one."""
    return window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def with_next_value(
    rows: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    block: Column,
    value: Column | str,
    name: str,
) -> DataFrame:
    """Add the ``value``, which must not be null, of the key's next row; null on its last row."""
    within = Window.partitionBy(*keys, "_block").orderBy(*order)
    across = Window.partitionBy(*keys).orderBy("_block")
    linked = rows.withColumn("_block", block).withColumns(
        {
            name: F.lead(value).over(within),
            "_first": F.first(value).over(cumulative_window(within)),
        }
    )
    inner = linked.filter(F.isnotnull(name))
    block_ends = linked.filter(F.isnull(name)).withColumn(
        name, F.lead("_first").over(across)
    )
    return inner.unionByName(block_ends).drop("_block", "_first")


def with_running_sum(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    block: Column,
    value: str,
    name: str,
    whole_keys: bool = False,
) -> DataFrame:
    """Add the sum of ``value`` over the key's rows up to and including this one.

    Set ``whole_keys`` if each key's rows already lie in one partition. The totals of the blocks are
    then carried on in place, which takes no shuffle and no second pass.
    """
    # Left to itself, the join would filter its two sides differently, and they would share no work.
    blocked = filter_not_null(rows.withColumn("_block", block), *keys, "_block")
    within = Window.partitionBy(*keys, "_block").orderBy(order)
    if whole_keys:
        across = Window.partitionBy(*keys).orderBy("_block", order)
        before = across.rowsBetween(Window.unboundedPreceding, -1)
        is_last = F.lead("_block").over(within).isNull()
        summed = blocked.withColumns(
            {name: F.sum(value).over(cumulative_window(within)), "_last": is_last}
        )
        carry = F.zeroifnull(F.sum(F.when(F.col("_last"), F.col(name))).over(before))
        return summed.select(*rows.columns, (carry + F.col(name)).alias(name))
    earlier = (
        Window.partitionBy(*keys)
        .orderBy("_block")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    carried = (
        blocked.groupBy(*keys, "_block")
        .agg(F.sum(value).alias("_carried"))
        .withColumn("_carried", F.coalesce(F.sum("_carried").over(earlier), F.lit(0)))
    )
    return (
        blocked.withColumn(name, F.sum(value).over(cumulative_window(within)))
        .join(carried, [*keys, "_block"])
        .select(*rows.columns, (F.col("_carried") + F.col(name)).alias(name))
    )


def with_run_number(
    rows: DataFrame,
    keys: Sequence[str],
    order: str,
    continues: Callable[[LagFunction], Column],
    name: str,
) -> DataFrame:
    """Number the stretches of consecutive rows that belong together, from 1 within each key.

    ``continues`` receives a function that gives a column's value in the previous row, and says
    whether this row extends that row's stretch. The keys must bound the size of their groups.
    """
    window = Window.partitionBy(*keys).orderBy(order)
    extends = continues(lambda column: F.lag(column).over(window))
    starts = rows.withColumn(name, F.when(extends, 0).otherwise(1))
    return starts.withColumn(name, F.sum(name).over(cumulative_window(window)))
