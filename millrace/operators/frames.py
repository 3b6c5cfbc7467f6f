"""Utilities for building DataFrames and estimating their size."""

import json
from collections.abc import Iterable, Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, AtomicType, BinaryType, StringType, StructType

_ROW_BYTES = 32
_FIELD_BYTES = 8


def filter_not_null(df: DataFrame, *columns: str) -> DataFrame:
    """Drop rows with a null in any of ``columns``. Unlike ``dropna``, this pushes down to the scan."""
    return df.filter(" AND ".join(f"`{column}` IS NOT NULL" for column in columns))


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, keeping duplicates."""
    return reduce(lambda acc, df: acc.unionByName(df), dfs)


def prevent_filter_pushdown(df: DataFrame) -> DataFrame:
    """Block predicate pushdown so downstream filters do not re-evaluate an expensive projection."""
    return df.select(F.inline(F.array(F.struct("*"))))


def create_literal_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: StructType | str
) -> DataFrame:
    """Create a small DataFrame of numeric and string literals without using Python workers."""
    if isinstance(schema, str):
        schema = StructType.fromDDL(schema)
    rows_json = json.dumps([dict(zip(schema.names, row, strict=True)) for row in rows])
    single_row_df = spark.range(1, numPartitions=1)
    return single_row_df.select(
        F.inline(F.from_json(F.lit(rows_json), ArrayType(schema)))
    )


def get_shuffle_partitions(spark: SparkSession) -> int:
    """Return the session's configured number of shuffle partitions."""
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def estimate_size_in_bytes(df: DataFrame) -> int:
    """Estimate the in-memory size of a DataFrame with a flat schema. Triggers a Spark job."""
    return df.agg(F.sum(row_bytes(df))).first()[0] or 0


def row_bytes(df: DataFrame) -> Column:
    """Return an expression estimating each row's in-memory size. Requires a flat schema."""
    size_exprs = [f"{_ROW_BYTES + _FIELD_BYTES * len(df.columns)}L"]
    for field in df.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            size_exprs.append(f"coalesce(octet_length(`{field.name}`), 0)")
        elif not isinstance(field.dataType, AtomicType):
            raise TypeError(f"cannot measure the nested column {field.name}")
    return F.expr(" + ".join(size_exprs))
