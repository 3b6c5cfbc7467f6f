"""Find and remove lines by hash, so that aggregations only process the hashes."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.llm.arrays import indices, let
from millrace.llm.keys import salted_join


def split_lines(text: Column) -> Column:
    """Split text on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def find_positions_to_remove(lines: DataFrame, lines_to_remove: DataFrame) -> DataFrame:
    """Collect the positions of matching lines into ``removed`` for each ``key`` with a match.

    ``lines`` has ``key``, ``position`` and ``line``; ``lines_to_remove`` has ``line`` and
    ``group_size``.
    """
    matched = salted_join(
        lines.select("key", "position", "line"), lines_to_remove, "line", "key"
    )
    return matched.groupBy("key").agg(F.collect_set("position").alias("removed"))


def remove_lines(text: Column, positions: Column) -> Column:
    """Remove the lines at ``positions``. The text is unchanged if ``positions`` is null."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_positions = F.array_except(indices(F.size(lines)), positions)
        return F.array_join(
            F.transform(remaining_positions, lambda position: lines[position]), "\n"
        )

    return F.when(positions.isNull(), text).otherwise(
        let(split_lines(text), join_remaining_lines)
    )
