"""Document join keys, and salted joins that handle skew such as a third of the rows on one key."""

from collections import defaultdict
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from millrace.operators.frames import get_shuffle_partitions

_MIN_ROWS_PER_SALT = 16


def text_or_empty(column: str = "text") -> Column:
    """Return a text column with nulls replaced by empty strings."""
    return F.coalesce(column, F.lit(""))


def document_key(*content_columns: str) -> Column:
    """Build a non-null join key from ``doc_id`` and a hash of ``content_columns``.

    Only duplicate rows share a key, even if ids are null or not unique.
    """
    # Make the hash nullable to match a materialized key. Otherwise a join would cast it and add a shuffle.
    content_hash = F.nullif(F.xxhash64(*content_columns), F.lit(0))
    return F.struct("doc_id", content_hash.alias("content")).alias("key")


def pack_rows(docs: DataFrame, *content_columns: str) -> DataFrame:
    """Pack each row into a ``key`` and a ``row`` struct to avoid column name collisions."""
    return docs.select(document_key(*content_columns), F.struct("*").alias("row"))


def unpack_rows(df: DataFrame, new_columns: Mapping[str, Column]) -> DataFrame:
    """Expand the ``row`` struct and add ``new_columns``, replacing columns of the same name."""
    row_columns = {
        name.lower(): (name, F.col("row")[name])
        for name in df.schema["row"].dataType.names
    }
    columns = row_columns | {name: (name, expr) for name, expr in new_columns.items()}
    return df.select(*(column.alias(name) for name, column in columns.values()))


def group_size() -> Column:
    """Return the row count aggregate that ``salted_join`` requires in ``groups``."""
    return F.count("*").alias("group_size")


def salted_join(
    df: DataFrame, groups: DataFrame, on: str, salt_by: str, how: str = "inner"
) -> DataFrame:
    """Join ``df`` to ``groups``, salting skewed keys; ``how`` is ``inner`` or ``left``.

    ``groups`` is a materialized table whose ``group_size`` is the row count for each value of
    ``on``. The N largest groups are salted by a hash of ``salt_by``, where N is the number of
    shuffle partitions. This bounds the list of hot keys, and every other group is smaller than an
    average partition.
    """
    num_salts = _salt_count(groups, on)
    salted = df.withColumn("salt", F.pmod(F.xxhash64(salt_by), num_salts))
    replicated = groups.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), num_salts - 1))
    )
    # Force a sort-merge join: Spark's size estimates ignore the replication and could pick a broadcast.
    return salted.join(
        replicated.drop("group_size").hint("merge"), [on, "salt"], how
    ).drop("salt")


def _salt_count(groups: DataFrame, on: str) -> Column:
    """Return the number of salts for a row's join key. Powers of two keep the expression short."""
    num_partitions = get_shuffle_partitions(groups.sparkSession)
    size = F.col("group_size")
    large_groups = groups.filter(size > _MIN_ROWS_PER_SALT).select(F.xxhash64(on), size)
    keys_by_salt_count = defaultdict(list)
    for key, num_rows in large_groups.orderBy(size.desc()).take(num_partitions):
        keys_by_salt_count[
            min(2 ** (num_rows // _MIN_ROWS_PER_SALT).bit_length(), num_partitions)
        ].append(key)
    cases = [
        F.when(F.xxhash64(on).isin(keys), num_salts)
        for num_salts, keys in keys_by_salt_count.items()
    ]
    return F.coalesce(*cases, F.lit(1)).cast("long")
